"""Plans that run each streaming job until it has drained the topic's backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.times import SECONDS_PER_DAY
from shelfrank.jobs.publishing import publish_reviews
from shelfrank.model.online import get_current_vectors
from shelfrank.operators.events import EVENT_FIELDS
from shelfrank.plans.inputs import (
    EVENTS_CTE,
    MODEL_CTE,
    PUBLISHABLE_CTE,
    raw_reviews,
    load_saved_model,
    read_serving_store,
)
from shelfrank.sizing import input_bytes, task_count
from shelfrank.sources.event_log import read_event_log
from shelfrank.sources.tables import SCHEMAS, read_table, table_path
from shelfrank.sources.topics import FolderTopic, stream_parquet
from shelfrank.streaming import aggregates, conversions, ingest, live_model, sessions
from shelfrank.streaming.runner import StreamRun
from shelfrank.workspace import work_folder

# Stored backlog bytes per state partition, as (min, max). The minimum is the size that justifies
# the overhead of a partition's checkpoint files.
_STATE_PARTITION_BYTES = (1 << 20, 128 << 20)

# Micro-batch size limit per core, so that interrupting a long backlog loses only one batch of progress.
_BATCH_BYTES_PER_CORE = 1 << 30


def _prepare_backlog_run(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str, StreamRun]:
    """Return the topic stream, a new output path and a ``StreamRun`` configured to drain the backlog."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    topic = FolderTopic(
        table_path(data_dir, "topic_messages"), {"maxBytesPerTrigger": str(batch_bytes)}
    )
    num_partitions = task_count(
        spark, input_bytes(topic.read(spark)), *_STATE_PARTITION_BYTES
    )
    work_dir = work_folder(spark, "stream")
    run = StreamRun(
        f"{work_dir}/checkpoint", once=True, state_partitions=num_partitions
    )
    return topic.stream(run.session(spark)), f"{work_dir}/output", run


def _count_event_copies(log: DataFrame) -> DataFrame:
    return log.groupBy(*EVENT_FIELDS).agg(F.expr("count(*) AS copies"))


def ingest_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic from its earliest offset into a JSON Lines log, and read the log back."""
    messages, log_path, run = _prepare_backlog_run(spark, data_dir)
    ingest.ingest_events(messages, log_path, run)
    return read_event_log(spark, log_path)


INGEST_EVENT_STREAM_SQL = (
    f"WITH {EVENTS_CTE} SELECT user_id, product_id, score, event_time FROM messages"
)


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in two batches over three runs sharing a checkpoint, and count log lines per event."""
    messages = read_table(spark, data_dir, "topic_messages")
    in_first_batch = (
        F.col("msg_offset")
        <= messages.selectExpr("coalesce(avg(msg_offset), 0)").first()[0]
    )
    _, log_path, run = _prepare_backlog_run(spark, data_dir)
    topic = FolderTopic(work_folder(spark, "topic"))
    for batch in (
        messages.where(in_first_batch),
        None,
        messages.where(~in_first_batch),
    ):
        if batch is not None:
            topic.append(batch)
        ingest.ingest_events(topic.stream(run.session(spark)), log_path, run)
    return _count_event_copies(read_event_log(spark, log_path))


INGEST_RESUME_AFTER_STOP_SQL = f"""
WITH {EVENTS_CTE}
SELECT user_id, product_id, score, event_time, count(*) AS copies FROM messages GROUP BY ALL
"""


def republish_and_ingest(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Publish and ingest all reviews ``num_runs`` times into one log, and count log lines per event."""
    work_dir = work_folder(spark, "republish")
    topic = FolderTopic(f"{work_dir}/topic")
    log_path = f"{work_dir}/event_log"
    run = StreamRun(f"{work_dir}/checkpoint", once=True)
    for _ in range(num_runs):
        publish_reviews(raw_reviews(spark, data_dir), topic)
        ingest.ingest_events(topic.stream(run.session(spark)), log_path, run)
    return _count_event_copies(read_event_log(spark, log_path))


REPUBLISH_AND_INGEST_SQL = f"""
WITH {PUBLISHABLE_CTE}
SELECT user_id, product_id, score, TRY_CAST(event_time AS INTEGER) AS event_time, 2 * count(*) AS copies
FROM publishable GROUP BY ALL
"""


def stream_validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message to the valid events table or to quarantine, and return the status of each offset."""
    messages, output_path, run = _prepare_backlog_run(spark, data_dir)
    ingest.route_events(messages, output_path, run)
    valid_offsets = (
        ingest.valid_events_table(spark, output_path)
        .read()
        .selectExpr("msg_offset", "'valid' AS status")
    )
    return valid_offsets.union(
        ingest.message_quarantine(spark, output_path)
        .read()
        .select("msg_offset", "status")
    )


STREAM_VALIDATE_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT msg_offset,
       CASE WHEN coalesce(user_id, product_id) IS NULL AND coalesce(score, event_time) IS NULL THEN 'unreadable'
            WHEN user_id IS NULL OR product_id IS NULL THEN 'missing_id'
            WHEN score IS NULL THEN 'missing_score'
            WHEN event_time IS NULL THEN 'missing_time'
            WHEN score < 1 OR score > 5 THEN 'score_out_of_range'
            ELSE 'valid' END AS status
FROM messages
"""


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid events, write them to the event log, and read the log back."""
    messages, log_path, run = _prepare_backlog_run(spark, data_dir)
    ingest.ingest_unique_events(messages, log_path, run)
    return read_event_log(spark, log_path)


STREAM_DEDUPLICATE_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT DISTINCT user_id, product_id, score, event_time FROM valid
"""


def stream_daily_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate each product's daily event count and mean score from the stream."""
    messages, output_path, run = _prepare_backlog_run(spark, data_dir)
    aggregates.track_daily_ratings(messages, output_path, run)
    return aggregates.daily_ratings_table(spark, output_path).read()


STREAM_DAILY_PRODUCT_RATINGS_SQL = f"""
WITH {EVENTS_CTE}
SELECT product_id, DATE '1970-01-01' + floor(event_time / 86400)::INTEGER AS event_day, count(*) AS events,
       avg(score) AS mean_score, count(*) FILTER (score <= 2) AS low_scores
FROM valid GROUP BY ALL
"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most reviewed products in each 24-hour window, sliding by six hours."""
    messages, output_path, run = _prepare_backlog_run(spark, data_dir)
    aggregates.track_trending(messages, output_path, run)
    return aggregates.trending_table(spark, output_path).read()


STREAM_TRENDING_PRODUCTS_SQL = f"""
WITH {EVENTS_CTE},
counts AS (
    SELECT (floor(event_time / 21600)::BIGINT - back) * 21600 AS window_start, product_id, count(*) AS events
    FROM valid, range(4) AS steps(back) GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY events DESC, product_id)::INTEGER AS rank,
       product_id, events
FROM counts QUALIFY rank <= 5
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's reviews, starting a new session after more than 30 minutes of inactivity."""
    messages, output_path, run = _prepare_backlog_run(spark, data_dir)
    sessions.track_sessions(messages, output_path, run)
    return sessions.read_sessions(spark, output_path)


STREAM_USER_SESSIONS_SQL = f"""
WITH {EVENTS_CTE},
gaps AS (
    SELECT *, event_time::BIGINT - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap FROM valid
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no FROM gaps
)
SELECT user_id, min(event_time)::BIGINT AS first_time, max(event_time)::BIGINT AS last_time,
       count(*) AS events, avg(score) AS mean_score
FROM numbered GROUP BY user_id, session_no
"""


def stream_upsert_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest rating for each user-product pair from the stream."""
    messages, output_path, run = _prepare_backlog_run(spark, data_dir)
    aggregates.track_latest_ratings(messages, output_path, run)
    return aggregates.latest_ratings_table(spark, output_path).read()


STREAM_UPSERT_LATEST_RATINGS_SQL = f"""
WITH {EVENTS_CTE}
SELECT user_id, product_id, score, event_time, msg_offset, count(*) OVER (PARTITION BY user_id, product_id) AS events
FROM valid
QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_time DESC, msg_offset DESC) = 1
"""


def stream_lookup_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended products that users reviewed within an hour of looking up their list."""
    messages, output_path, run = _prepare_backlog_run(spark, data_dir)
    requests = stream_parquet(
        messages.sparkSession,
        table_path(data_dir, "lookup_requests"),
        SCHEMAS["lookup_requests"],
    )
    conversions.track_conversions(
        messages, requests, read_serving_store(spark, data_dir), output_path, run
    )
    return conversions.conversions_table(spark, output_path).read()


STREAM_LOOKUP_CONVERSIONS_SQL = f"""
WITH {EVENTS_CTE}
SELECT msg_offset, request_id, user_id, product_id, list_position(recommendations, product_id) AS rank
FROM valid JOIN stored_recommendations USING (user_id) JOIN lookup_requests USING (user_id)
WHERE list_contains(recommendations, product_id)
  AND event_time::BIGINT * 1000000 - epoch_us(requested_at) BETWEEN 1 AND 3600000000
QUALIFY row_number() OVER (PARTITION BY msg_offset ORDER BY requested_at DESC, request_id DESC) = 1
"""


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the saved model's daily RMSE and coverage on live events to show when retraining is needed."""
    messages, output_path, run = _prepare_backlog_run(spark, data_dir)
    live_model.track_model_error(
        messages, load_saved_model(spark, data_dir), output_path, run
    )
    return live_model.read_model_error(spark, output_path)


STREAM_MODEL_ERROR_SQL = f"""
WITH {EVENTS_CTE}, {MODEL_CTE}
SELECT sent_at::DATE AS sent_day, count(*) AS events, count(*) - count(u) AS unknown_user,
       count(*) - count(p) AS unknown_product, count(list_dot_product(u, p)) AS scored,
       sqrt(avg((score - list_dot_product(u, p)) ** 2)) AS rmse
FROM valid LEFT JOIN users USING (user_id) LEFT JOIN products USING (product_id) GROUP BY sent_day
"""


def stream_live_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen products per active user, refreshed from the saved vectors as reviews arrive."""
    messages, output_path, run = _prepare_backlog_run(spark, data_dir)
    live_model.serve_live_recommendations(
        messages, load_saved_model(spark, data_dir), output_path, run
    )
    return live_model.read_live_recommendations(spark, output_path)


def stream_online_factor_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply online updates to the saved model in weekly steps, and return each ID's vector and event count."""
    messages, output_path, run = _prepare_backlog_run(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    live_model.learn_online(
        messages, model, output_path, run, step_seconds=7 * SECONDS_PER_DAY
    )
    return get_current_vectors(
        model, live_model.read_learned_vectors(spark, output_path)
    )
