"""Running aggregates of valid events, maintained in Spark's state store and upserted into tables.

Each micro-batch writes only the rows it updated. These contain totals rather than increments, so
replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.times import SECONDS_PER_DAY, utc_day
from shelfrank.operators.events import decode_events, filter_valid_events
from shelfrank.operators.lists import LIST_LENGTH
from shelfrank.operators.ordering import top_per_group
from shelfrank.sources.versions import VersionedTable
from shelfrank.streaming.runner import StreamRun

LOW_SCORE = 2
TREND_WINDOW_SECONDS = SECONDS_PER_DAY
TREND_SLIDE_SECONDS = SECONDS_PER_DAY // 4


def daily_ratings_table(spark: SparkSession, path: str) -> VersionedTable:
    schema = "product_id string, event_day date, events bigint, mean_score double, low_scores bigint"
    return VersionedTable(spark, path, schema, key=["product_id", "event_day"])


def track_daily_ratings(
    messages: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the event count, mean score and low-score count per product and UTC event date."""
    daily_ratings = (
        filter_valid_events(decode_events(messages))
        .groupBy("product_id", utc_day("event_time").alias("event_day"))
        .agg(
            F.expr("count(*) AS events"),
            F.expr("avg(score) AS mean_score"),
            F.expr(f"count_if(score <= {LOW_SCORE}) AS low_scores"),
        )
    )
    table = daily_ratings_table(messages.sparkSession, path)
    return run.for_each_batch(daily_ratings, lambda updates, _: table.upsert(updates))


def latest_ratings_table(spark: SparkSession, path: str) -> VersionedTable:
    schema = (
        "user_id string, product_id string, score int, event_time int, msg_offset bigint,"
        " events bigint"
    )
    return VersionedTable(spark, path, schema, key=["user_id", "product_id"])


def track_latest_ratings(
    messages: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the latest rating (by event time, then offset) and event count per user-product pair."""
    latest_ratings = (
        filter_valid_events(decode_events(messages))
        .groupBy("user_id", "product_id")
        .agg(
            F.expr("max(struct(event_time, msg_offset, score)) AS latest"),
            F.expr("count(*) AS events"),
        )
        .select("user_id", "product_id", "latest.*", "events")
    )
    table = latest_ratings_table(messages.sparkSession, path)
    return run.for_each_batch(latest_ratings, lambda updates, _: table.upsert(updates))


def trending_table(spark: SparkSession, path: str) -> VersionedTable:
    schema = "window_start bigint, rank int, product_id string, events bigint"
    return VersionedTable(spark, path, schema, key=["window_start"])


def track_trending(
    messages: DataFrame,
    path: str,
    run: StreamRun,
    n: int = LIST_LENGTH,
    window_seconds: int = TREND_WINDOW_SECONDS,
    slide_seconds: int = TREND_SLIDE_SECONDS,
) -> StreamingQuery:
    """Maintain the top ``n`` products by event count for each sliding event-time window.

    Counts only increase, so a window's new top ``n`` comes from its previous top ``n`` and the products
    updated in the batch. No other counts need to be read.
    """
    window = F.window(
        F.timestamp_seconds("event_time"),
        f"{window_seconds} seconds",
        f"{slide_seconds} seconds",
    )
    counts = (
        filter_valid_events(decode_events(messages))
        .groupBy(window, "product_id")
        .agg(F.expr("count(*) AS events"))
        .selectExpr(
            "unix_seconds(window.start) AS window_start", "product_id", "events"
        )
    )

    def rerank(updates: DataFrame, _: str) -> None:
        table = trending_table(updates.sparkSession, path)
        previous_top_n = table.read().selectExpr(
            "window_start", "product_id", "events", "false"
        )
        candidates = (
            updates.selectExpr("*", "true AS changed")
            .union(previous_top_n)
            .groupBy("window_start", "product_id")
            .agg(F.expr("max(events) AS events"), F.expr("max(changed) AS changed"))
        )
        top_n = top_per_group(candidates, "window_start", "events DESC, product_id", n)
        flagged = top_n.withColumn(
            "changed", F.expr("max(changed) OVER (PARTITION BY window_start)")
        )
        table.upsert(flagged.where("changed"))

    return run.for_each_batch(counts, rerank)
