"""Deduplicate reviews and events to the latest rating per user and product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["user_id", "product_id"]

# The latest record takes precedence. Ties prefer events over reviews, then the higher score.
_PRECEDENCE = "struct(event_time, source = 'event' AS is_event, score)"


def get_latest_ratings(records: DataFrame, source: str) -> DataFrame:
    """Return the latest record per user-product pair, tagged with ``source`` (``review`` or ``event``)."""
    latest = records.groupBy(*PAIR).agg(
        F.expr("max(struct(event_time, score)) AS winner")
    )
    return latest.selectExpr(
        *PAIR, "float(winner.score) AS score", "bigint(winner.event_time) AS event_time"
    ).withColumn("source", F.lit(source))


def filter_newer_ratings(updates: DataFrame, current: DataFrame) -> DataFrame:
    """Return the updates that supersede the current rating or belong to a new user-product pair."""
    current_precedence = current.selectExpr(*PAIR, f"{_PRECEDENCE} AS standing")
    joined = updates.join(current_precedence, PAIR, "left")
    return joined.where(f"standing IS NULL OR {_PRECEDENCE} > standing").drop(
        "standing"
    )
