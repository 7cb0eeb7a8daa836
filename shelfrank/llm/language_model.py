"""Score texts with count-based language models whose tables grow with the corpus.

A model tokenizes text into units and stores each unit's log probability in a table. A bounded number of
the most frequent units (the head) are broadcast and summed map-side. The rest (the tail) are joined to
the table, so hot keys are never shuffled. The result does not depend on the head/tail cutoff.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.texts import Texts, Units, to_list_array, chunk_bounds
from shelfrank.workspace import materialize, materialize_with_metrics

# Maximum number of model table rows to broadcast, at 16 bytes each.
HEAD_UNITS = 1 << 20

# Buffer size at which a task merges its partial counts and flushes them if needed, to bound memory use.
_MAX_PENDING_COUNTS = 1 << 21

Tokenizer = Callable[[Texts], Units]


@dataclass(frozen=True)
class UnitModel:
    """A count-based model. ``table`` has ``key, seen, log10_p``; out-of-vocabulary units get ``unknown_log10``."""

    cut: Tokenizer
    table: DataFrame
    training_units: int
    unknown_log10: float


def count_units(
    docs: DataFrame, training_filter: Column, tokenizer: Tokenizer
) -> DataFrame:
    """Count occurrences of each unit (``key``) in the training texts (``n``) and in all texts (``seen``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[np.ndarray] = []
        for batch in batches:
            for start, stop in chunk_bounds(batch["text"]):
                units = tokenizer(Texts(batch["text"][start:stop], lower=True))
                train_mask = np.repeat(
                    batch["trains"][start:stop].to_numpy(zero_copy_only=False),
                    units.counts,
                )
                for is_training in (True, False):
                    keys, counts = np.unique(
                        units.keys[train_mask == is_training].view(np.int64),
                        return_counts=True,
                    )
                    pending.append(np.stack((keys, counts * is_training, counts)))
                if sum(part.shape[1] for part in pending) > _MAX_PENDING_COUNTS:
                    pending = [_merge_counts(pending)]
                    if pending[0].shape[1] > _MAX_PENDING_COUNTS * 3 // 4:
                        yield _counts_to_batch(pending.pop())
        if pending:
            yield _counts_to_batch(_merge_counts(pending))

    flagged_docs = docs.select(
        "text", F.coalesce(training_filter, F.lit(False)).alias("trains")
    )
    partial_counts = flagged_docs.mapInArrow(
        count_partition, "key long, n long, seen long"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("seen").alias("seen")
    )


def _merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    """Sum partial counts by key. Each array has the rows ``key, n, seen``."""
    keys, train_counts, totals = np.concatenate(partial_counts, axis=1)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return np.stack(
        (
            keys[starts],
            np.add.reduceat(train_counts[order], starts),
            np.add.reduceat(totals[order], starts),
        )
    )


def _counts_to_batch(counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(counts), names=["key", "n", "seen"])


def words_and_end(texts: Texts) -> Units:
    """Tokenize each text into words and append an end token with key 0."""
    words = texts.words
    return Units(np.insert(words.keys, np.cumsum(words.counts), 0), words.counts + 1)


def fit_word_unigrams(docs: DataFrame, training_filter: Column) -> UnitModel:
    """Fit a baseline unigram model with add-one smoothing: p = (c + 1) / (N + V + 1) for a token with count c."""
    counts = count_units(docs.where(training_filter), F.lit(True), words_and_end).drop(
        "n"
    )
    counts, totals = materialize_with_metrics(
        counts, tokens="coalesce(sum(seen), 0)", kinds="count(*)"
    )
    unknown_log10 = -math.log10(totals["tokens"] + totals["kinds"] + 1)
    table = counts.withColumn("log10_p", F.log10(F.col("seen") + 1) + unknown_log10)
    return UnitModel(words_and_end, table, totals["tokens"], unknown_log10)


def score_texts(
    docs: DataFrame, models: Mapping[str, UnitModel], head_units: int = HEAD_UNITS
) -> DataFrame:
    """Score each row of ``docs``, returning ``doc_id`` and three columns per model.

    ``<name>_units`` is the text's unit count, ``<name>_known`` is its in-vocabulary unit count, and
    ``<name>_log10`` is its log probability. Duplicate rows and null ids are scored like any other row.
    """
    sc = docs.sparkSession.sparkContext
    heads = sc.broadcast(
        {
            name: _collect_head_log_probs(model.table, head_units)
            for name, model in models.items()
        }
    )
    tokenizers = {name: model.cut for name, model in models.items()}

    def sum_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunk_bounds(batch["text"]):
                texts = Texts(batch["text"][start:stop], lower=True)
                sums = {
                    name: _sum_head(tokenizer(texts), heads.value[name])
                    for name, tokenizer in tokenizers.items()
                }
                yield pa.record_batch({"doc_id": batch["doc_id"][start:stop], **sums})

    fields = ", ".join(
        f"{name} struct<units: long, head: double, tail: array<long>>"
        for name in models
    )
    head_sums = docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        sum_heads, f"doc_id long, {fields}"
    )
    scores = partial_scores = materialize(
        head_sums.withColumn("row_id", F.monotonically_increasing_id())
    )
    heads.unpersist()
    columns = ["doc_id"]
    for name, model in models.items():
        scores = scores.join(_sum_tail(partial_scores, name, model), "row_id", "left")
        columns += [
            f"{name}.units AS {name}_units",
            f"{name}.units - coalesce({name}_unknown, 0) AS {name}_known",
            f"{name}.head + coalesce({name}_tail, 0) AS {name}_log10",
        ]
    return scores.selectExpr(*columns)


def _collect_head_log_probs(table: DataFrame, max_units: int) -> pd.Series:
    """Collect log probabilities for up to ``max_units`` of the most frequent units, indexed by key."""
    bucket_expr = "int(4 * log2(seen))"
    total_rows = 0
    for bucket, count in sorted(
        table.groupBy(F.expr(bucket_expr)).count().collect(), reverse=True
    ):
        total_rows += count
        if total_rows > max_units:
            table = table.where(f"{bucket_expr} > {bucket}")
            break
    head = table.select("key", "log10_p").toArrow()
    return pd.Series(head["log10_p"].to_numpy(), index=head["key"].to_numpy())


def _sum_head(units: Units, head: pd.Series) -> pa.StructArray:
    keys = units.keys.view(np.int64)
    indices = head.index.get_indexer(keys)
    missing = np.flatnonzero(indices < 0)
    log_probs = head.to_numpy()[indices] if len(head) else np.zeros(len(keys))
    log_probs[missing] = 0
    tail_counts = np.diff(np.searchsorted(missing, np.cumsum(units.counts)), prepend=0)
    arrays = [
        units.counts,
        units.sums(log_probs),
        to_list_array(keys[missing], tail_counts),
    ]
    return pa.StructArray.from_arrays(arrays, ["units", "head", "tail"])


def _sum_tail(partial_scores: DataFrame, name: str, model: UnitModel) -> DataFrame:
    tail_units = partial_scores.select("row_id", F.explode(f"{name}.tail").alias("key"))
    return (
        tail_units.join(model.table, "key", "left")
        .groupBy("row_id")
        .agg(
            F.sum(F.coalesce("log10_p", F.lit(model.unknown_log10))).alias(
                f"{name}_tail"
            ),
            F.count_if(F.isnull("log10_p")).alias(f"{name}_unknown"),
        )
    )
