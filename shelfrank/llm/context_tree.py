"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995; Volf, 2002).

A byte is decomposed into eight binary decisions. Each decision, identified by the preceding bits,
has a tree of byte contexts. A node averages its own Krichevsky-Trofimov estimate with the product
of its children's probabilities. These block probabilities depend only on counts, not on the order
of the texts, so the whole tree can be computed from one distributed count of byte n-grams.

An n-gram is packed into an integer: the predicted byte is lowest, with its context above, nearest first.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.language_model import UnitModel, count_units
from shelfrank.llm.texts import Texts, Units, sliding_uint64
from shelfrank.workspace import (
    materialize_with_cleanup,
    materialize,
    materialize_with_metrics,
)

DEPTH = 5

# This byte never occurs in valid UTF-8. It pads the context before a text and marks the text's end.
BOUNDARY = 0xFF

_BITS = range(8)
_GRAMS_PER_GROUP = 50_000
_MIN_GROUPS = 64


def byte_grams(texts: Texts, depth: int) -> Units:
    """Extract one n-gram per byte of each text, plus one for the end-of-text marker."""
    data = np.concatenate((np.full(7, BOUNDARY, np.uint8), texts.data))
    data[texts.offsets[1:] + 6] = BOUNDARY
    grams = sliding_uint64(data, ">")[:-7].astype(np.uint64)
    for position in range(depth):
        pad_indices = (texts.offsets[:-1] + position)[texts.sizes > position]
        grams[pad_indices] |= ~np.uint64(_context_mask(position))
    grams &= np.uint64(_context_mask(depth))
    return Units(grams, texts.sizes)


def fit_context_tree(
    docs: DataFrame, is_training: Column, depth: int = DEPTH
) -> UnitModel:
    """Fit on the rows where ``is_training`` is true and compute a log probability for every n-gram in ``docs``.

    ASCII letters are lowercased. Counts are frozen during scoring, so scores are order-independent.
    With no training rows every byte costs eight bits, as does any n-gram not in ``docs``.
    """
    if not 0 <= depth <= 6:
        raise ValueError("depth must be from 0 to 6 bytes")
    tokenize = partial(byte_grams, depth=depth)
    counts, metrics = materialize_with_metrics(
        count_units(docs, is_training, tokenize),
        grams="count(*)",
        n="coalesce(sum(n), 0)",
    )
    log10_p = f"log10({' * '.join(f'base{bit}' for bit in _BITS)}) AS log10_p"
    table = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _compute_mixtures(counts, depth, metrics["grams"]).selectExpr(
            "key", "seen", log10_p
        ),
    )
    return UnitModel(tokenize, table, metrics["n"], -math.log10(256))


def bits_per_byte(log10_probability: Column, num_units: Column) -> Column:
    """Return a text's code length in bits per byte, counting the end-of-text marker as one byte."""
    return -log10_probability / math.log10(2) / num_units


def _context_mask(depth: int) -> int:
    """Return the bitmask for an n-gram's predicted byte and ``depth`` bytes of context."""
    return (1 << 8 * (depth + 1)) - 1


def _compute_mixtures(grams: DataFrame, depth: int, num_grams: int) -> DataFrame:
    """Compute the root prediction per n-gram and bit as ``base + gain * p``, where p comes from deeper nodes.

    Each call weights the two deepest levels and recurses on the rest. N-grams that share a node at those
    levels differ in at most two bytes, so no context group or join key has more than 65,536 rows.
    """
    levels = range(depth, max(depth - 2, -1), -1)
    num_groups = max(_MIN_GROUPS, math.ceil(num_grams / _GRAMS_PER_GROUP))
    group_id = F.expr(
        f"pmod(xxhash64((key & {_context_mask(levels[-1])}) >> 8), {num_groups})"
    )
    value_columns = [
        f"{name}{bit}" for name in ("base", "gain", "below") for bit in _BITS
    ]
    schema = "key long, n long, seen long, " + ", ".join(
        f"{name} double" for name in value_columns
    )
    weighted = (
        grams.withColumn("part", group_id)
        .groupBy("part")
        .applyInArrow(lambda rows: _weight_nodes(rows, levels), schema)
    )
    weighted = materialize(weighted)
    if depth < 2:
        return weighted

    suffix = F.expr(f"key & {_context_mask(depth - 2)}")
    sums = [
        F.sum(name).alias(name)
        for name in ("n", "seen", *(f"below{bit}" for bit in _BITS))
    ]
    suffixes, metrics = materialize_with_metrics(
        weighted.groupBy(suffix.alias("key")).agg(*sums), grams="count(*)"
    )
    upper = (
        _compute_mixtures(suffixes, depth - 2, metrics["grams"])
        .withColumnRenamed("key", "suffix")
        .alias("upper")
    )
    return (
        weighted.withColumn("suffix", suffix)
        .alias("lower")
        .join(upper, "suffix")
        .selectExpr(
            "key",
            "lower.seen",
            *(
                f"upper.base{bit} + upper.gain{bit} * lower.base{bit} AS base{bit}"
                for bit in _BITS
            ),
            *(f"upper.gain{bit} * lower.gain{bit} AS gain{bit}" for bit in _BITS),
        )
    )


def _weight_nodes(rows: pa.Table, levels: range) -> pa.Table:
    """Weight the nodes at ``levels``, deepest first, along the context paths of a group's n-grams.

    ``below`` is the weighted log probability of an n-gram's node. It is stored on one n-gram per node and
    is 0 on the rest, so summing over n-grams gives the log of the product over children. It is absent
    from the input at the leaf level.
    """
    keys = rows["key"].to_numpy()
    n = rows["n"].to_numpy()
    result = {name: rows[name] for name in ("key", "n", "seen")}
    for bit in _BITS:
        is_one = (keys >> (7 - bit)) & 1
        subtree_log_p = (
            rows[f"below{bit}"].to_numpy()
            if f"below{bit}" in rows.column_names
            else None
        )
        base = np.zeros(len(keys))
        gain = np.ones(len(keys))
        for level in levels:
            _, first_rows, node = np.unique(
                (keys & _context_mask(level)) >> (8 - bit),
                return_index=True,
                return_inverse=True,
            )
            ones = np.bincount(node, n * is_one)
            total = np.bincount(node, n)
            kt_log_p = _log_kt(total - ones, ones)
            if subtree_log_p is None:
                weighted_log_p, kt_weight = kt_log_p, 1.0
            else:
                log_sum = np.logaddexp(kt_log_p, np.bincount(node, subtree_log_p))
                weighted_log_p = log_sum - math.log(2)
                kt_weight = np.exp(kt_log_p - log_sum)[node]
            kt_prediction = (
                np.where(is_one, ones[node], (total - ones)[node]) + 0.5
            ) / (total[node] + 1)
            base = kt_weight * kt_prediction + (1 - kt_weight) * base
            gain = (1 - kt_weight) * gain
            subtree_log_p = np.zeros(len(keys))
            subtree_log_p[first_rows] = weighted_log_p
        result |= {f"base{bit}": base, f"gain{bit}": gain, f"below{bit}": subtree_log_p}
    return pa.table(result)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of any sequence with these counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct])[inverse]
