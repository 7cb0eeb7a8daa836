"""Sessionization: group each user's review events into sessions separated by an inactivity gap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.times import SECONDS_PER_DAY
from shelfrank.operators.events import decode_events, filter_valid_events
from shelfrank.sources.versions import VersionedTable
from shelfrank.streaming.runner import StreamRun
from shelfrank.workspace import materialize

SESSION_GAP_SECONDS = 1_800

_SPAN_SCHEMA = "day int, user_id string, first_time bigint, last_time bigint, events bigint, score_sum bigint"
_USER_DAY = ["user_id", "day"]


def _span_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of session spans, which are sessions split at each UTC midnight."""
    return VersionedTable(spark, path, _SPAN_SCHEMA, _USER_DAY, clustered_by="day")


def read_sessions(
    spark: SparkSession, path: str, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return ``user_id, first_time, last_time, events, mean_score`` per session, including open sessions.

    ``gap`` must match the value passed to :func:`track_sessions`. Only spans near a day boundary need merging.
    """
    spans = _span_table(spark, path).read()
    midnight = f"day * {SECONDS_PER_DAY}L"
    near_boundary = F.expr(
        f"first_time - {midnight} < {gap} OR last_time + {gap} - {midnight} >= {SECONDS_PER_DAY}"
    )
    sessions = merge_spans(spans.where(near_boundary), gap, ["user_id"]).unionByName(
        spans.where(~near_boundary).drop("day")
    )
    return sessions.selectExpr(
        "* EXCEPT (score_sum)", "score_sum / events AS mean_score"
    )


def track_sessions(
    messages: DataFrame, path: str, run: StreamRun, gap: int = SESSION_GAP_SECONDS
) -> StreamingQuery:
    """Maintain each user's sessions, starting a new one after more than ``gap`` seconds of inactivity.

    Spark's session windows require a watermark in every output mode except complete. Instead, each
    micro-batch is merged with the stored spans for the same users and days, so an arbitrarily late event
    can still extend a session or merge two, at a cost that does not grow with the history.
    """

    def upsert_spans(events: DataFrame, batch_tag: str) -> None:
        table = _span_table(events.sparkSession, path)
        batch_spans = materialize(aggregate_event_spans(events, gap))
        stored_spans = table.read_near(batch_spans).join(
            batch_spans, _USER_DAY, "left_semi"
        )
        table.upsert(
            merge_spans(batch_spans.unionByName(stored_spans), gap, _USER_DAY),
            batch_tag,
        )

    return run.for_each_batch(
        filter_valid_events(decode_events(messages)).drop("payload"), upsert_spans
    )


def aggregate_event_spans(events: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate events by user, day and time bucket of ``gap`` seconds.

    Events in one such group always belong to the same session. The number of spans per user is bounded
    by the number of buckets, regardless of event volume.
    """
    spans = events.selectExpr(
        "user_id",
        f"int(floor(event_time / {SECONDS_PER_DAY})) AS day",
        f"floor(event_time / {gap}) AS part",
        "bigint(event_time) AS first_time",
        "bigint(event_time) AS last_time",
        "1L AS events",
        "score AS score_sum",
    )
    return _combine_parts(spans, _USER_DAY)


def merge_spans(spans: DataFrame, gap: int, group_cols: list[str]) -> DataFrame:
    """Merge the spans in each group that overlap or are at most ``gap`` seconds apart."""
    window_spec = f"PARTITION BY {', '.join(group_cols)} ORDER BY first_time"
    prev_max_end = f"max(last_time) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = spans.withColumn(
        "is_start", F.expr(f"first_time - {prev_max_end} > {gap}")
    )
    return _combine_parts(
        flagged.withColumn("part", F.expr(f"count_if(is_start) OVER ({window_spec})")),
        group_cols,
    )


def _combine_parts(spans: DataFrame, group_cols: list[str]) -> DataFrame:
    combined = spans.groupBy(*group_cols, "part").agg(
        F.expr("min(first_time) AS first_time"),
        F.expr("max(last_time) AS last_time"),
        F.expr("sum(events) AS events"),
        F.expr("sum(score_sum) AS score_sum"),
    )
    return combined.drop("part")
