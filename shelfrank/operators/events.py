"""Review events (``user_id, product_id, score, event_time``) and their JSON serialization.

Encoding, decoding and validation support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import is_not_blank, truncate_to_integer
from shelfrank.functions.times import to_epoch_seconds
from shelfrank.operators.ordering import limit_ordered_rows, add_cumulative_counts
from shelfrank.operators.reviews import HIGHEST_SCORE, LOWEST_SCORE, filter_score_range
from shelfrank.sizing import fits_broadcast
from shelfrank.workspace import materialize

EVENT_FIELDS = ("user_id", "product_id", "score", "event_time")

# Schema of a message or log line, and the glob pattern for log file names.
WIRE_SCHEMA = "user_id string, product_id string, score int, time {time_type}"
LOG_FILE_PATTERN = "part-*.json"

DEFAULT_EVENT_LIMIT = 1_000
RECENT_EVENTS, MOST_RECENT_EVENTS = 20, 100
LATE_AFTER_SECONDS = 3_600

_IS_LOG_FILE = f"file_name LIKE '{LOG_FILE_PATTERN.replace('*', '%')}'"


def to_events(reviews: DataFrame) -> DataFrame:
    """Convert publishable reviews to rows of ``review_id`` and the event fields.

    Score and time are truncated to integers. Validating the score range is left to consumers.
    """
    event = F.struct(
        truncate_to_integer("score", "int").alias("score"),
        truncate_to_integer("review_time").alias("event_time"),
    )
    with_ids = reviews.where("user_id <> '' AND product_id <> ''")
    events = with_ids.select(
        "review_id", "user_id", "product_id", _expand_struct(event)
    )
    return events.where("score IS NOT NULL AND event_time IS NOT NULL")


def limit_events(
    events: DataFrame, n: int = DEFAULT_EVENT_LIMIT, order_by: str = "review_id"
) -> DataFrame:
    """Return the first ``n`` events by ``order_by``. A limit of zero returns no rows."""
    if n < 0:
        raise ValueError(f"the number of events must not be negative, but is {n}")
    return limit_ordered_rows(events, n, order_by)


def to_wire_fields(events: DataFrame) -> DataFrame:
    """Select the event fields under the names used in messages and log lines."""
    return events.selectExpr("user_id", "product_id", "score", "event_time AS time")


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a UTF-8 JSON ``payload``."""
    return to_wire_fields(events).selectExpr("binary(to_json(struct(*))) AS payload")


def decode_events(
    messages: DataFrame, payload_column: str = "payload", time_type: str = "int"
) -> DataFrame:
    """Add the event fields, parsed from the binary or string column ``payload_column``.

    No rows are dropped. Missing or mistyped fields are null, and all four are null unless the payload
    is a complete UTF-8 JSON object. Parsing the time as a 32-bit ``int`` also nulls millisecond
    timestamps; ``bigint`` preserves them, along with dates after January 2038.
    """
    text = f"string({payload_column})"
    # from_json returns partial results on a syntax error in a nested object, so validate those payloads first.
    is_safe_to_parse = (
        f"locate('{{', {text}, 2) = 0 OR json_object_keys({text}) IS NOT NULL"
    )
    schema = WIRE_SCHEMA.format(time_type=time_type)
    event = F.expr(
        f"from_json(if({is_safe_to_parse}, try_validate_utf8({text}), NULL), '{schema}')"
    )
    return messages.select("*", _expand_struct(event)).withColumnRenamed(
        "time", "event_time"
    )


def _expand_struct(struct: Column) -> Column:
    """Expand a struct through a generator, so that filters on its fields do not recompute it."""
    return F.inline_outer(F.array(struct))


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with all four fields non-null and a score from 1 to 5."""
    return filter_score_range(
        events.where(" AND ".join(f"{name} IS NOT NULL" for name in EVENT_FIELDS))
    )


def with_status(events: DataFrame) -> DataFrame:
    """Add a ``status`` column: ``valid``, or the first reason :func:`filter_valid_events` would drop the row."""
    status = f"""
        CASE WHEN {" AND ".join(f"{name} IS NULL" for name in EVENT_FIELDS)} THEN 'unreadable'
             WHEN user_id IS NULL OR product_id IS NULL THEN 'missing_id'
             WHEN score IS NULL THEN 'missing_score'
             WHEN event_time IS NULL THEN 'missing_time'
             WHEN score NOT BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE} THEN 'score_out_of_range'
             ELSE 'valid' END
    """
    return events.withColumn("status", F.expr(status))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Replace the ``line`` column with the parsed event fields, skipping blank lines."""
    return decode_events(lines.where(is_not_blank("line")), "line").drop("line")


def parse_log_files(log_files: DataFrame) -> DataFrame:
    """Parse all events from a DataFrame of whole log files, ignoring temporary and copied files."""
    lines = log_files.where(_IS_LOG_FILE).selectExpr(
        r"explode(split(file_text, '\n')) AS line"
    )
    return decode_lines(lines)


def get_recent_events(log_files: DataFrame, limit: int = RECENT_EVENTS) -> DataFrame:
    """Return the ``limit`` most recently logged events, ranked by newest file and then by line order."""
    if not 1 <= limit <= MOST_RECENT_EVENTS:
        raise ValueError(
            f"limit must be from 1 to {MOST_RECENT_EVENTS}, but is {limit}"
        )
    non_blank_lines = r"filter(split(file_text, '\n'), line -> line RLIKE r'(?U)\S')"
    lines = _select_latest_files(log_files.where(_IS_LOG_FILE), limit).selectExpr(
        "file_name",
        "modified_at",
        f"posexplode(slice({non_blank_lines}, 1, {limit})) AS (place, line)",
    )
    recent_lines = lines.orderBy(F.desc("modified_at"), "file_name", "place").limit(
        limit
    )
    rank_expr = (
        "row_number() OVER (ORDER BY modified_at DESC, file_name, place) AS rank"
    )
    return decode_lines(recent_lines.selectExpr(rank_expr, "file_name", "line"))


def _select_latest_files(log_files: DataFrame, min_files: int) -> DataFrame:
    """Prune older files without reading them, provided at least ``min_files`` non-blank files remain."""
    if fits_broadcast(log_files):
        return log_files
    modified_times = log_files.select("modified_at").orderBy(F.desc("modified_at"))
    for file_limit in (4 * min_files, 100 * min_files):
        cutoff = (
            modified_times.limit(file_limit).selectExpr("min(modified_at)").scalar()
        )
        latest_files = log_files.where(F.col("modified_at") >= cutoff)
        if latest_files.where(is_not_blank("file_text")).count() >= min_files:
            return latest_files
    return log_files


def find_unlogged_events(expected: DataFrame, logged: DataFrame) -> DataFrame:
    """Return events logged fewer times than expected, with the difference in ``missing``.

    Events whose timestamp overflows 32 bits are excluded, since they can never appear in the log.
    """
    loggable = expected.withColumn("event_time", F.expr("try_cast(event_time AS int)"))
    combined = loggable.selectExpr(*EVENT_FIELDS, "true AS is_expected").union(
        logged.selectExpr(*EVENT_FIELDS, "false")
    )
    return (
        combined.where("event_time IS NOT NULL")
        .groupBy(*EVENT_FIELDS)
        .agg(
            F.expr("count_if(is_expected) AS expected"),
            F.expr("count_if(NOT is_expected) AS logged"),
        )
        .where("expected > logged")
        .selectExpr("*", "expected - logged AS missing")
    )


def replicate_missing_events(
    unlogged: DataFrame, run_length: int = 10_000
) -> DataFrame:
    """Repeat each event ``missing`` times, splitting large counts across tasks in chunks of ``run_length``."""
    chunks = unlogged.selectExpr(
        "*", f"explode(sequence(0, missing - 1, {run_length})) AS made"
    )
    return (
        chunks.repartition(*EVENT_FIELDS, "made")
        .withColumn(
            "copy", F.expr(f"explode(sequence(1, least(missing - made, {run_length})))")
        )
        .select(*EVENT_FIELDS)
    )


def delay_report(events: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Summarize the delay in seconds between event time and arrival on the topic, by send date.

    The median and 90th percentile are exact, computed from counts per distinct delay.
    """
    delay = (to_epoch_seconds("sent_at") - F.col("event_time")).alias("delay")
    histogram = events.groupBy(F.expr("date(sent_at) AS sent_day"), delay).agg(
        F.expr("count(*) AS n")
    )
    return (
        add_cumulative_counts(materialize(histogram), "sent_day", "delay")
        .groupBy("sent_day")
        .agg(
            F.expr("sum(n) AS events"),
            F.expr("sum(if(delay < 0, n, 0)) AS early"),
            F.expr(f"sum(if(delay > {late_after}, n, 0)) AS late"),
            F.expr("min(delay) FILTER (WHERE 2 * up_to >= total) AS median_delay"),
            F.expr("min(delay) FILTER (WHERE 10 * up_to >= 9 * total) AS p90_delay"),
            F.expr("max(delay) AS max_delay"),
        )
    )
