"""Ingest the topic into raw, validated or deduplicated event logs."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.events import (
    EVENT_FIELDS,
    decode_events,
    filter_valid_events,
    with_status,
)
from shelfrank.sources.event_log import write_event_log
from shelfrank.sources.topics import MESSAGE_SCHEMA
from shelfrank.sources.versions import VersionedTable
from shelfrank.streaming.runner import StreamRun
from shelfrank.workspace import cached


def ingest_events(messages: DataFrame, log_path: str, run: StreamRun) -> StreamingQuery:
    """Append one JSON line to the log for every message, exactly once across restarts.

    Nothing is filtered, validated or deduplicated; an unparseable message is logged as ``{}``.
    """
    return run.start(write_event_log(decode_events(messages), log_path))


def ingest_unique_events(
    messages: DataFrame, log_path: str, run: StreamRun
) -> StreamingQuery:
    """Append valid events to the log, dropping duplicates no matter how late they arrive."""
    events = filter_valid_events(decode_events(messages)).select(*EVENT_FIELDS)
    deduplicated = events.mapInArrow(
        _deduplicate_batches, events.schema
    ).dropDuplicates()
    return run.start(write_event_log(deduplicated, log_path))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch first, since streaming deduplication shuffles every retried copy."""
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()


def valid_events_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of valid events written by :func:`route_events`, with their message offsets."""
    schema = "msg_offset bigint, user_id string, product_id string, score int, event_time int"
    return VersionedTable(spark, f"{folder}/clean", schema)


def message_quarantine(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of messages rejected by :func:`route_events`, with their raw payload and ``status``."""
    return VersionedTable(
        spark, f"{folder}/quarantine", f"{MESSAGE_SCHEMA}, status string"
    )


def route_events(messages: DataFrame, folder: str, run: StreamRun) -> StreamingQuery:
    """Append each message to either the clean log or the quarantine, exactly once across restarts."""

    def route_batch(batch: DataFrame, tag: str) -> None:
        spark = batch.sparkSession
        with cached(batch):
            valid_events_table(spark, folder).upsert(
                batch.where("status = 'valid'"), tag
            )
            message_quarantine(spark, folder).upsert(
                batch.where("status <> 'valid'"), tag
            )

    return run.for_each_batch(with_status(decode_events(messages)), route_batch)
