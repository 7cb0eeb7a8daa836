"""Parallel record reader for multiline CSV files of any size.

Spark reads a multiline CSV file in a single task, because a split cannot tell whether it starts inside quotes.
Here, each split is parsed speculatively from its more likely start state, and its end state is computed for both.
Chaining these summaries, a few bytes per split, resolves the actual start state of every split. Only mispredicted
splits are parsed again, so speculation affects performance but never correctness.
"""

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from shelfrank.workspace import materialize_with_metrics, session_settings

# Only a quote at the start of a field opens a quoted field; elsewhere in unquoted text it is a literal character.
_UNQUOTED = '(?:[^,"][^,]*)?'
_REST_OF_QUOTED = f'(?:[^"]|"")*"{_UNQUOTED}'
_FIELD = f'(?:"{_REST_OF_QUOTED}|{_UNQUOTED})'

# Patterns for a line that ends a record, when it starts outside quotes and inside quotes respectively.
_CLOSING_LINES = (f"^{_FIELD}(?:,{_FIELD})*$", f"^{_REST_OF_QUOTED}(?:,{_FIELD})*$")

# Matches a line that starts inside quotes and closes them at the end of a field, as well-formed CSV requires.
_CLEAN_CLOSE = r'^(?:[^"]|"")*"(?:,|\r?$)'

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

# Each task writes two files (records and fragments). Spark falls back to sorting once this many writers are open.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

# Whether a split was assumed to start inside quotes, plus its end state and record count for each start state.
_SPLIT_SUMMARY_TYPE = pa.struct(
    {
        "assumed": pa.bool_(),
        "inside": pa.list_(pa.bool_()),
        "records": pa.list_(pa.int64()),
    }
)
_JOINED_SCHEMA = (
    "file long, start long, split long, file_name string, number long, is_piece boolean, text binary,"
    " outcome struct<assumed: boolean, inside: array<boolean>, records: array<long>>"
)


def read_records(spark: SparkSession, path: str, parse_expr: Column) -> DataFrame:
    """Read CSV records as ``file_name, number, parsed``.

    ``parse_expr`` must accept any text in the ``record`` column. Each record may end in LF or CRLF, and
    quoted bytes are preserved. Records are numbered from 0 within each file; blank lines are skipped.
    """
    # A second scan must produce the same splits, even if executors are added or removed in between. It cannot
    # skip any files either, because their total size determines the split boundaries.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with session_settings(
        spark, {_MIN_PARTITIONS_KEY: min_partitions} | _UNSORTED_WRITE
    ):
        lines = spark.read.text(path, lineSep="\n").selectExpr(
            "xxhash64(_metadata.file_path) AS file",
            "_metadata.file_block_start AS start",
            "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
            "_metadata.file_name",
            "binary(value) AS line",
        )
        records, summaries, has_fragments = _scan(lines, parse_expr, known={})
        start_states = _resolve_split_start_states(summaries)
        records = _renumber_within_file(records, summaries, start_states)
        mispredicted = [
            summary
            for summary in summaries
            if summary.assumed != start_states[summary.split][0]
        ]
        if mispredicted:
            known = {summary.split: not summary.assumed for summary in mispredicted}
            is_mispredicted = F.col("split").isin(set(known))
            rescanned, summaries, rescan_has_fragments = _scan(
                lines.where(is_mispredicted), parse_expr, known
            )
            if {s.split: s.records for s in summaries} != {
                s.split: s.records for s in mispredicted
            }:
                raise RuntimeError(
                    f"the files at {path}, or their splits, changed while they were read"
                )
            records = records.where(~is_mispredicted).unionByName(
                _renumber_within_file(rescanned, summaries, start_states)
            )
            has_fragments |= rescan_has_fragments
    complete_records = records.where("NOT is_piece").select(
        "file_name", "number", "parsed"
    )
    if not has_fragments:
        return complete_records
    sorted_texts_expr = (
        "transform(sort_array(collect_list(piece)), each -> string(each.text))"
    )
    grouped_fragments = records.where("is_piece").groupBy(
        "piece.file", "file_name", "number"
    )
    reassembled = grouped_fragments.agg(
        F.expr(rf"array_join({sorted_texts_expr}, '\n') AS text")
    )
    return complete_records.union(
        _with_record(reassembled).select("file_name", "number", parse_expr)
    )


def _with_record(df: DataFrame) -> DataFrame:
    """Add ``record``: ``text`` without the carriage return of a CRLF ending."""
    length_expr = "octet_length(text) - int(endswith(binary(text), x'0D'))"
    return df.withColumn(
        "record", F.expr(f"string(substr(binary(text), 1, {length_expr}))")
    )


def _scan(
    lines: DataFrame, parse_expr: Column, known: dict[int, bool]
) -> tuple[DataFrame, list[Row], bool]:
    """Return a table of parsed records and fragments, a summary of each split, and whether any fragments exist.

    ``known`` maps each split with a resolved start state to whether it starts inside quotes.
    """
    joined = lines.mapInArrow(
        lambda batches: _parse_splits(batches, known), _JOINED_SCHEMA
    )
    summary = F.struct("file", "start", "split", "task", "outcome.*")
    observation = Observation()
    records = (
        joined.withColumn("task", F.spark_partition_id())
        .observe(
            observation,
            F.collect_list(F.when(joined.outcome.isNotNull(), summary)).alias(
                "outcomes"
            ),
        )
        .where("outcome IS NULL")
    )
    materialized, metrics = materialize_with_metrics(
        _with_record(records).select(
            "task",
            "split",
            "file_name",
            "number",
            F.when(~F.col("is_piece"), parse_expr).alias("parsed"),
            F.expr(
                "if(is_piece, struct(file, start, monotonically_increasing_id(), text), NULL) AS piece"
            ),
            "is_piece",
        ),
        partition_by=["is_piece"],
        pieces="count(piece)",
    )
    return materialized, observation.get["outcomes"], metrics["pieces"] > 0


def _resolve_split_start_states(summaries: list[Row]) -> dict[int, tuple[bool, int]]:
    """Map each split to whether it starts inside quotes and how many records in its file start before it."""
    start_states, state_by_file = {}, {}
    for summary in sorted(summaries, key=lambda summary: summary.start):
        in_quotes, record_offset = start_states[summary.split] = state_by_file.get(
            summary.file, (False, 0)
        )
        state_by_file[summary.file] = (
            summary.inside[in_quotes],
            record_offset + summary.records[in_quotes],
        )
    return start_states


def _renumber_within_file(
    records: DataFrame, summaries: list[Row], start_states: dict[int, tuple[bool, int]]
) -> DataFrame:
    """Make ``number`` relative to the start of the file instead of the split.

    Uses a literal map because later filters would be pushed below a join and drop a header before it is validated.
    """
    offsets_by_task = [
        [] for _ in range(max((summary.task for summary in summaries), default=0) + 1)
    ]
    for summary in summaries:
        offsets_by_task[summary.task].append(
            f"{summary.split}L, {start_states[summary.split][1]}L"
        )
    maps = ", ".join(f"map({', '.join(entries)})" for entries in offsets_by_task)
    return records.withColumn(
        "number",
        F.expr(f"number + CAST(array({maps}) AS array<map<long, long>>)[task][split]"),
    )


def _parse_splits(
    batches: Iterator[pa.RecordBatch], known: dict[int, bool]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's records, parsed from its assumed start state, followed by one summary row."""
    for split, runs in groupby(
        _iter_split_runs(batches), lambda run: run.source["split"]
    ):
        first_run = next(runs)
        assumed_state = (
            known[split] if split in known else first_run.seems_to_begin_inside()
        )
        in_quotes, record_counts = [False, True], [0, 0]
        for run in chain([first_run], runs):
            records = _join_lines(
                run, in_quotes[assumed_state], record_counts[assumed_state]
            )
            yield records
            for start_state in (False, True):
                states, is_record_start = run.follow(in_quotes[start_state])
                in_quotes[start_state] = bool(states[-1])
                record_counts[start_state] += int(is_record_start.sum())
        summary = {
            "assumed": assumed_state,
            "inside": in_quotes,
            "records": record_counts,
        }
        yield pa.RecordBatch.from_pylist(
            [first_run.source | {"outcome": summary}], records.schema
        )


def _join_lines(run: "_Run", in_quotes: bool, record_offset: int) -> pa.RecordBatch:
    """Join a run's lines into records. Those that cross a run boundary become fragments to reassemble later."""
    states, is_record_start = run.follow(in_quotes)
    bounds = np.union1d(np.flatnonzero(~states), [0, len(is_record_start)])
    start_indices = bounds[:-1]
    lines = pa.ListArray.from_arrays(bounds.astype(np.int32), run.rows["line"])
    records = {name: run.rows[name].take(start_indices) for name in run.source} | {
        "number": record_offset + np.cumsum(is_record_start)[start_indices] - 1,
        "is_piece": states[start_indices] | states[bounds[1:]],
        "text": pc.binary_join(lines, b"\n"),
        "outcome": pa.nulls(len(start_indices), _SPLIT_SUMMARY_TYPE),
    }
    return pa.record_batch(records).filter(
        is_record_start[start_indices] | states[start_indices]
    )


class _Run:
    """A batch of consecutive lines from one file split."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.source = {
            name: rows[name][0].as_py()
            for name in ("file", "start", "split", "file_name")
        }
        self._blank, *self._closes = (
            pc.match_substring_regex(rows["line"], pattern).to_numpy(
                zero_copy_only=False
            )
            for pattern in (r"^\r?$", *_CLOSING_LINES)
        )

    def follow(self, in_quotes: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the in-quotes state before each line and after the last, and a mask of lines that start a record.

        Each line either resets the state regardless of its previous value, toggles it, or leaves it unchanged.
        """
        closes_from_outside, closes_from_inside = self._closes
        toggle_parity = np.append(
            False, np.logical_xor.accumulate(closes_from_inside & ~closes_from_outside)
        )
        is_reset = np.append(True, closes_from_outside == closes_from_inside)
        last_reset = np.maximum.accumulate(np.arange(len(is_reset)) * is_reset)
        states = (np.append(in_quotes, ~closes_from_outside) ^ toggle_parity)[
            last_reset
        ] ^ toggle_parity
        return states, ~states[:-1] & ~self._blank

    def seems_to_begin_inside(self) -> bool:
        """Return whether starting inside quotes gives fewer malformed lines. Always false at the start of a file."""
        odd_quotes = pc.count_substring(self.rows["line"], '"').to_numpy() % 2 == 1
        valid_close = pc.match_substring_regex(
            self.rows["line"], _CLEAN_CLOSE
        ).to_numpy(zero_copy_only=False)

        def count_malformed_lines(in_quotes: bool) -> int:
            states, _ = self.follow(in_quotes)
            starts_quoted = states[:-1]
            ends_quoted = states[1:]
            return int(
                (
                    ((starts_quoted != ends_quoted) != odd_quotes)
                    | (starts_quoted & ~ends_quoted & ~valid_close)
                ).sum()
            )

        return self.source["start"] > 0 and count_malformed_lines(
            True
        ) < count_malformed_lines(False)


def _iter_split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[_Run]:
    for batch in filter(len, batches):
        split_ids = batch["split"].to_numpy()
        boundaries = np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1
        for start, stop in zip([0, *boundaries], [*boundaries, len(batch)]):
            yield _Run(batch[start:stop])
