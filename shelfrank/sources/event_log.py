"""Readers and writers for the JSON Lines event log and its compacted table, which is clustered by day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.functions.times import utc_day
from shelfrank.operators.events import LOG_FILE_PATTERN, decode_lines, to_wire_fields
from shelfrank.sources import files, versions
from shelfrank.sources.tables import SCHEMAS, create_empty_table

EVENTS_BY_DAY_SCHEMA = (
    "user_id string, product_id string, score int, event_time int, event_day date"
)

# Cap the file size regardless of batch size, because listing recent events reads the latest files in full.
LINES_PER_FILE = 500_000


def write_event_log(events: DataFrame, path: str) -> DataStreamWriter:
    """Return a stream writer that appends events as JSON Lines, omitting null fields."""
    writer = to_wire_fields(events).writeStream.format("json").outputMode("append")
    return writer.options(
        path=path, ignoreNullFields=True, maxRecordsPerFile=LINES_PER_FILE
    )


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read one event per non-blank log line, or return an empty DataFrame if the log is missing.

    Files left by an interrupted batch are ignored because they are not in the sink's commit log.
    """
    if not files.exists(spark, path):
        return decode_lines(create_empty_table(spark, "line string"))
    lines = spark.read.text(path, lineSep="\n", pathGlobFilter=LOG_FILE_PATTERN)
    return decode_lines(lines.selectExpr("value AS line"))


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the log as ``file_name, modified_at, file_text``, or return an empty DataFrame if it is missing.

    Files are not opened if the query omits ``file_text`` or filters them out by ``modified_at``.
    """
    if not files.exists(spark, path):
        return create_empty_table(spark, SCHEMAS["event_log_files"])
    log_files = spark.read.load(
        path, format="binaryFile", pathGlobFilter=LOG_FILE_PATTERN
    )
    return log_files.selectExpr(
        "_metadata.file_name",
        "modificationTime AS modified_at",
        "string(content) AS file_text",
    )


def write_events_by_day(events: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``events``, partitioned by month and clustered by UTC day.

    Replayed reviews span years of nearly empty days, so daily partitions would recreate the small files
    problem. Within each month, rebalancing coalesces low-volume days into a shared sorted file, gives
    high-volume days their own files and splits heavily skewed days across several tasks.
    """
    events_by_day = (
        events.withColumn("event_day", utc_day("event_time"))
        .hint("rebalance", "event_day")
        .withColumn("event_month", F.trunc("event_day", "month"))
        .sortWithinPartitions("event_month", "event_day")
    )
    version_dir = versions.reserve_version_folder(events.sparkSession, path)
    events_by_day.write.options(**versions.WRITE_MARKER).parquet(
        version_dir, partitionBy="event_month"
    )


def read_events_by_day(
    spark: SparkSession,
    path: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read the compacted events, optionally filtered to an inclusive date range.

    Months outside the range are skipped by partition pruning, and days outside it by Parquet statistics.
    """
    live_versions = versions.live_versions(spark, path)
    if not live_versions:
        return create_empty_table(spark, EVENTS_BY_DAY_SCHEMA)
    events = spark.read.schema(f"{EVENTS_BY_DAY_SCHEMA}, event_month date").parquet(
        live_versions[0].folder
    )
    day = F.col("event_day")
    month = F.col("event_month")
    if start_date is not None:
        events = events.where(
            (day >= start_date) & (month >= start_date.replace(day=1))
        )
    if end_date is not None:
        events = events.where((day <= end_date) & (month <= end_date))
    return events.drop("event_month")
