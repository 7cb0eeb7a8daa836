"""Detect and remove documents that contain passages from an evaluation benchmark."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.documents import unique_column_name
from shelfrank.llm.qgram_filter import MatchRule, PassageIndex
from shelfrank.llm.texts import to_list_array, chunk_bounds
from shelfrank.workspace import materialize, materialize_with_metrics

# Target size, in characters, of each benchmark shard that is indexed and broadcast.
SHARD_CHARS = 1_000_000

_MATCH_FIELDS = ("start", "end", "edits", "coverage")
_MATCHES_SCHEMA = "array<struct<item_id: long, start: long, end: long, edits: long, coverage: double>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Add ``contaminated`` and ``matches``, an array of ``item_id, start, end, edits, coverage``.

    A document matches an item if it contains one of the item's windows within the maximum edit distance: by
    default any 64 characters with up to 6 edits, ignoring case, punctuation and whitespace. Texts are searched
    in full and never shuffled. A benchmark larger than ``shard_chars`` is sharded, with one pass per shard.

    Rows are checked independently, regardless of id. Null or empty texts are never flagged, and an empty
    benchmark flags nothing. Items are deduplicated, and those shorter than ``rule.q`` characters never match.
    """
    result, column = _with_matches(docs, benchmark, rule, shard_chars)
    return result.withColumns(
        {"contaminated": F.size(column) > 0, "matches": F.sort_array(column)}
    ).drop(column)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving the input schema."""
    result, column = _with_matches(docs, benchmark, rule, SHARD_CHARS)
    return result.where(F.size(column) == 0).drop(column)


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, shard_chars: int
) -> tuple[DataFrame, str]:
    items = (
        benchmark.selectExpr("bigint(item_id) AS item_id", "text")
        .where("text <> ''")
        .distinct()
    )
    items, metrics = materialize_with_metrics(
        items, chars="coalesce(sum(length(text)), 0)"
    )
    num_shards = math.ceil(metrics["chars"] / shard_chars)
    column = unique_column_name(docs, "found")
    docs = docs.withColumn(column, F.array().cast(_MATCHES_SCHEMA))
    for shard in range(num_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        shard_matches = _make_search_fn(shard_items, rule)(F.col("text").cast("binary"))
        # Materialize between passes so that a task never holds more than one shard's index.
        docs = (materialize(docs) if shard else docs).withColumn(
            column, F.concat(column, shard_matches)
        )
    return docs, column


def _make_search_fn(items: DataFrame, rule: MatchRule):
    rows = items.select("item_id", F.col("text").cast("binary")).toArrow()
    index = PassageIndex(_decode_texts(rows["text"]), rule)
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        (rows["item_id"].combine_chunks(), index)
    )

    @F.arrow_udf(_MATCHES_SCHEMA)
    def search(column: pa.Array) -> pa.Array:
        item_ids, passage_index = broadcast_index.value
        chunks = []
        for start, stop in chunk_bounds(column):
            hits = passage_index.search(_decode_texts(column[start:stop]))
            fields = [
                item_ids.take(hits["item"].to_numpy()),
                *(hits[name].to_numpy() for name in _MATCH_FIELDS),
            ]
            matches = pa.StructArray.from_arrays(fields, ["item_id", *_MATCH_FIELDS])
            chunks.append(
                to_list_array(
                    matches, np.bincount(hits["text"], minlength=stop - start)
                )
            )
        return pa.concat_arrays(chunks)

    return search


def _decode_texts(column: pa.Array | pa.ChunkedArray) -> list[str]:
    return [(raw or b"").decode(errors="replace") for raw in column.to_pylist()]
