"""Conversions: reviews of a recommended product shortly after the user requested recommendations.

A stream-stream join would pair every request from a high-volume user with every one of their events.
Instead, an as-of join matches each event to at most one request, partitioned by user and period.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.times import to_epoch_seconds
from shelfrank.operators.events import decode_events, filter_valid_events
from shelfrank.operators.skew import join_lookup
from shelfrank.sources.versions import VersionedTable
from shelfrank.streaming.runner import StreamRun
from shelfrank.workspace import cached, run_concurrently, materialize

CONVERSION_SECONDS = 3_600

_REQUEST_SCHEMA = "user_id string, period bigint, second bigint, requested_at timestamp_ntz, request_id bigint"
_EVENT_SCHEMA = "user_id string, period bigint, second bigint, msg_offset bigint, product_id string, rank int"


def conversions_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of converting events, each with its latest request and the product's rank."""
    schema = "msg_offset bigint, request_id bigint, user_id string, product_id string, rank int"
    return VersionedTable(spark, f"{folder}/conversions", schema, key=["msg_offset"])


def track_conversions(
    messages: DataFrame,
    requests: DataFrame,
    store: DataFrame,
    folder: str,
    run: StreamRun,
    within: int = CONVERSION_SECONDS,
) -> StreamingQuery:
    """Join the message and request streams, regardless of arrival order or lateness.

    Requests from users in the store and events for recommended products are persisted under ``folder``.
    Each batch matches its own events and rematches stored events that could be attributed to its requests.
    Only the affected periods are read.
    """
    events = filter_valid_events(decode_events(messages)).selectExpr(
        "user_id", "bigint(event_time) AS second", "msg_offset", "product_id"
    )
    events_and_requests = events.unionByName(
        requests.withColumn("second", to_epoch_seconds("requested_at")),
        allowMissingColumns=True,
    )

    def attribute_conversions(batch: DataFrame, tag: str) -> None:
        spark = batch.sparkSession
        request_table = VersionedTable(
            spark, f"{folder}/requests", _REQUEST_SCHEMA, clustered_by="period"
        )
        event_table = VersionedTable(
            spark, f"{folder}/listed_events", _EVENT_SCHEMA, clustered_by="period"
        )
        with cached(batch):
            relevant = materialize(
                join_lookup(batch, store, "user_id")
                .withColumn(
                    "rank", F.expr("int(array_position(recommendations, product_id))")
                )
                .where("request_id IS NOT NULL OR rank > 0")
                .withColumn("period", F.expr(f"floor(second / {within})"))
                .drop("recommendations")
            )
        new_requests, new_events = run_concurrently(
            spark,
            lambda: request_table.upsert(relevant.where("request_id IS NOT NULL"), tag),
            lambda: event_table.upsert(relevant.where("rank > 0"), tag),
        )
        affected_keys = _user_period_keys(new_events, within, 0).union(
            _user_period_keys(new_requests, within, 0, 1)
        )
        affected_events = materialize(_read_user_periods(event_table, affected_keys))
        candidate_requests = _read_user_periods(
            request_table, _user_period_keys(affected_events, within, -1, 0)
        )
        conversions_table(spark, folder).upsert(
            join_latest_request(affected_events, candidate_requests, within), tag
        )

    return run.for_each_batch(events_and_requests, attribute_conversions)


def join_latest_request(
    events: DataFrame, requests: DataFrame, within: int
) -> DataFrame:
    """Inner-join each event to the id of its user's latest request in the preceding ``within`` seconds.

    Both sides need ``user_id`` and ``second``. Each is first reduced to one row per user and second, so
    a window partition never has more rows than there are seconds in two periods.
    """
    request_times = (
        requests.groupBy("user_id", "second")
        .agg(F.expr("max(struct(second, requested_at, request_id)) AS request"))
        .withColumn("period", F.expr(f"explode({_periods_sql(within, 0, 1)})"))
    )
    event_times = events.selectExpr(
        "user_id", "second", f"floor(second / {within}) AS period"
    ).distinct()
    # Sort events before requests in the same second, because a request must be strictly earlier.
    window_spec = "PARTITION BY user_id, period ORDER BY second, request NULLS FIRST"
    matches = (
        request_times.unionByName(event_times, allowMissingColumns=True)
        .withColumn("latest", F.expr(f"max(request) OVER ({window_spec})"))
        .where(f"request IS NULL AND latest.second >= second - {within}")
        .select("user_id", "second", "latest.request_id")
    )
    return join_lookup(events, matches, ["user_id", "second"])


def _periods_sql(period_seconds: int, *offsets: int) -> str:
    return f"array({', '.join(f'floor(second / {period_seconds}) + {offset}' for offset in offsets)})"


def _user_period_keys(df: DataFrame, period_seconds: int, *offsets: int) -> DataFrame:
    return df.selectExpr(
        "user_id", f"explode({_periods_sql(period_seconds, *offsets)}) AS period"
    )


def _read_user_periods(table: VersionedTable, keys: DataFrame) -> DataFrame:
    return join_lookup(
        table.read_near(keys), keys.distinct(), ["user_id", "period"], "left_semi"
    ).drop("period")
