"""Queries for publishing review events and processing the event log."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import publishing
from shelfrank.jobs.maintenance import merge_ratings
from shelfrank.operators import events
from shelfrank.operators.reviews import with_event_time
from shelfrank.plans.inputs import (
    EVENTS_CTE,
    IS_VALID_EVENT,
    LOGGED_CTE,
    PUBLISHABLE_CTE,
    RATINGS_CTE,
    export_reviews_csv,
    read_logged_events,
    ratings,
    raw_reviews,
    read_topic_events,
)
from shelfrank.sources.event_log import read_events_by_day, write_events_by_day
from shelfrank.sources.review_csv import read_reviews_csv
from shelfrank.sources.tables import read_table
from shelfrank.sources.topics import FolderTopic
from shelfrank.workspace import work_folder


def publish_review_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on a CSV export of all reviews, and read its messages back."""
    topic = FolderTopic(work_folder(spark, "topic"))
    publishing.publish_reviews(
        read_reviews_csv(spark, export_reviews_csv(spark, data_dir)), topic
    )
    return events.decode_events(topic.read(spark), time_type="bigint").select(
        *events.EVENT_FIELDS
    )


PUBLISH_REVIEW_EVENTS_SQL = (
    f"WITH {PUBLISHABLE_CTE} SELECT * EXCLUDE (review_id) FROM publishable"
)


def publish_first_events(
    spark: SparkSession, data_dir: str, n: int = events.DEFAULT_EVENT_LIMIT
) -> DataFrame:
    """Publish only the first ``n`` publishable reviews."""
    topic = FolderTopic(work_folder(spark, "topic"))
    return publishing.publish_reviews(raw_reviews(spark, data_dir), topic, limit=n)


PUBLISH_FIRST_EVENTS_SQL = (
    f"WITH {PUBLISHABLE_CTE} FROM publishable ORDER BY review_id LIMIT 1000"
)


def backfill_unlogged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the reviews with the event log, and publish any missing occurrences."""
    topic = FolderTopic(work_folder(spark, "topic"))
    return publishing.backfill(
        raw_reviews(spark, data_dir), read_logged_events(spark, data_dir), topic
    )


BACKFILL_UNLOGGED_REVIEWS_SQL = f"""
WITH {PUBLISHABLE_CTE}, {LOGGED_CTE},
wanted AS (
    SELECT user_id, product_id, score, TRY_CAST(event_time AS INTEGER) AS event_time, count(*) AS expected
    FROM publishable GROUP BY ALL
),
present AS (SELECT user_id, product_id, score, event_time, count(*) AS n FROM logged GROUP BY ALL)
SELECT user_id, product_id, score, event_time, expected, coalesce(n, 0) AS logged,
       expected - coalesce(n, 0) AS missing
FROM wanted LEFT JOIN present USING (user_id, product_id, score, event_time)
WHERE event_time IS NOT NULL AND expected > coalesce(n, 0)
"""


def recent_events(
    spark: SparkSession, data_dir: str, limit: int = events.RECENT_EVENTS
) -> DataFrame:
    """Return the most recently logged events, newest file first, for display on a dashboard."""
    return events.get_recent_events(
        read_table(spark, data_dir, "event_log_files"), limit
    )


RECENT_EVENTS_SQL = f"""
WITH {LOGGED_CTE}
SELECT row_number() OVER (ORDER BY modified_at DESC, file_name, place)::INTEGER AS rank,
       file_name, user_id, product_id, score, event_time
FROM logged QUALIFY rank <= 20
"""


def compact_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log's small files into a columnar table by event day, and read it back."""
    path = work_folder(spark, "events-by-day")
    write_events_by_day(read_logged_events(spark, data_dir), path)
    return read_events_by_day(spark, path)


COMPACT_EVENT_LOG_SQL = f"""
WITH {LOGGED_CTE}
SELECT user_id, product_id, score, event_time, DATE '1970-01-01' + floor(event_time / 86400)::INTEGER AS event_day
FROM logged
"""


def merge_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a table of current ratings from the reviews, and upsert the event log into it."""
    path = work_folder(spark, "current-ratings")
    merge_ratings(with_event_time(ratings(spark, data_dir)), "review", path)
    return merge_ratings(
        events.filter_valid_events(read_logged_events(spark, data_dir)), "event", path
    )


MERGE_LATEST_RATINGS_SQL = f"""
WITH {RATINGS_CTE}, {LOGGED_CTE}
FROM (
    SELECT user_id, product_id, score, event_time, 'review' AS source FROM dated
    UNION ALL
    SELECT user_id, product_id, score::FLOAT, event_time, 'event' FROM logged WHERE {IS_VALID_EVENT}
)
QUALIFY row_number() OVER (
    PARTITION BY user_id, product_id ORDER BY event_time DESC, source = 'event' DESC, score DESC
) = 1
"""


def event_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily event arrival delays, which indicate how long late data can change results."""
    return events.delay_report(read_topic_events(spark, data_dir))


EVENT_DELAY_REPORT_SQL = f"""
WITH {EVENTS_CTE},
delays AS (
    SELECT sent_at::DATE AS sent_day, epoch(date_trunc('second', sent_at))::BIGINT - event_time AS delay FROM valid
)
SELECT sent_day, count(*) AS events, count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 3600) AS late,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay, max(delay) AS max_delay
FROM delays GROUP BY sent_day
"""
