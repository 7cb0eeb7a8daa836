"""Exact Jaccard self-join that finds sets matching an earlier set, using only SQL functions.

It applies the prefix, length and positional filters of Xiao et al. (2008) and the bitmap filter of
Sandes et al. (2020), then verifies candidates on the full sets. One earlier match per set is enough, so a
large cluster of near-duplicates is compared with its first few members and never expanded into all pairs.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.ordering import top_per_group
from shelfrank.operators.skew import SkewedRows, join_lookup
from shelfrank.workspace import materialize

# The bitmap filter is weak for sets larger than the bitmap, so they use a longer prefix and need more overlap in it.
_BITMAP_BITS = 128
_EXTRA_PREFIX = 2

# The first pass pairs a set with this many of the lowest-id sets per token and verifies only the closest candidates.
_NUM_LEADERS = 4
_INITIAL_ATTEMPTS = 2

_POSTING_COLUMNS = ("id", "size", "place", "bits", "upper_bits")

# SQL expressions over two postings, ``own`` and ``other``. The Hamming distance is a lower bound on the size
# of their sets' symmetric difference. It uses 128-bit bitmaps if both have them, and 64-bit bitmaps otherwise.
_SMALLER = "least(own.size, other.size)"
_BOTH = "(own.size + other.size)"
_UPPER_BITS_XOR_SQL = (
    f"if({_SMALLER} > {_BITMAP_BITS // 2}, own.upper_bits ^ other.upper_bits, 0)"
)
_HAMMING_DISTANCE_SQL = f"bit_count(own.bits ^ other.bits ^ {_UPPER_BITS_XOR_SQL}) + bit_count({_UPPER_BITS_XOR_SQL})"
_PREFIX_SLACK_SQL = f"if({_SMALLER} > {_BITMAP_BITS}, {_EXTRA_PREFIX}, 0)"


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that matches sets with a Jaccard similarity of at least ``threshold``, in exact arithmetic."""

    threshold: Fraction

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def summary(self, hashes: str, ranks: str) -> list[str]:
        """Return SQL expressions for a set's ``size, prefix, bits, upper_bits``.

        ``hashes`` holds each token's 32-bit hash, and ``ranks`` a sort key that increases with token
        frequency. Collisions in either only produce extra candidates.
        """
        numer, denom = self.threshold.as_integer_ratio()
        size = f"bigint(size({hashes}))"
        last_prefix_pos = f"{size} * {denom - numer} div {denom} + if({size} > {_BITMAP_BITS}, {_EXTRA_PREFIX}, 0)"
        toggle_bit = "bits ^ shiftleft(1L, token)"
        upper_bits = f"aggregate({hashes}, 0L, (bits, token) -> if(token < 0, {toggle_bit}, bits))"
        return [
            f"{size} AS size",
            f"slice(sort_array({ranks}), 1, int({last_prefix_pos}) + 1) AS prefix",
            f"aggregate({hashes}, 0L, (bits, token) -> {toggle_bit}) AS bits",
            f"if({size} > {_BITMAP_BITS // 2}, {upper_bits}, 0) AS upper_bits",
        ]

    def screen(self, summaries: DataFrame) -> DataFrame:
        """Return the prefix postings that pass the filters against at least one other set.

        ``summaries`` has an ``id`` and the columns of :meth:`summary`. A semi-join avoids emitting pairs.
        Postings of hot tokens bypass the filters, because joining them would skew the work onto one task.
        """
        # Making the columns non-nullable removes null checks from the join's inner loop.
        non_null_cols = (
            f"coalesce({name}, 0) AS {name}"
            for name in _POSTING_COLUMNS
            if name != "place"
        )
        postings = summaries.selectExpr(
            *non_null_cols, "posexplode(prefix) AS (place, token)"
        )
        is_hot = SkewedRows(postings, "token").is_hot()
        cold = postings.where(~is_hot)
        # No column is renamed or reordered, so both sides have the same plan and reuse one shuffle.
        join_condition = F.expr(
            f"own.token = other.token AND {self._filters()} AND own.id <> other.id"
        )
        return (
            cold.alias("own")
            .join(cold.alias("other"), join_condition, "left_semi")
            .union(postings.where(is_hot))
        )

    def later_matches(self, postings: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the ``id`` of every set that matches a set with a lower id, possibly with duplicates.

        ``postings`` is the output of :meth:`screen`, and ``sets`` has ``id, tokens`` for each of its ids.
        """
        leaders = top_per_group(postings, "token", "id", _NUM_LEADERS)
        pairs = self._candidates(
            join_lookup(
                _pack_postings(postings, "own"),
                _pack_postings(leaders, "other"),
                "token",
            )
        )
        matched = materialize(
            self._verified(
                top_per_group(pairs, "id", "distance, other_id", _INITIAL_ATTEMPTS),
                sets,
            )
        )

        unmatched = postings.join(matched, "id", "left_anti")
        remaining = self._candidates(
            join_lookup(
                _pack_postings(postings, "other"),
                _pack_postings(unmatched, "own"),
                "token",
            )
        )
        return matched.union(self._verified(remaining, sets))

    def _filters(self) -> str:
        """Return a SQL predicate that any two matching sets satisfy at their first shared tokens."""
        numer, denom = self.threshold.as_integer_ratio()
        # This first check rejects nearly every pair and is branchless, which avoids branch mispredictions.
        prefilter = f"{denom + numer}L * bit_count(own.bits ^ other.bits) <= {denom - numer} * {_BOTH}"
        bitmap_filter = (
            f"{denom + numer}L * ({_HAMMING_DISTANCE_SQL}) <= {denom - numer} * {_BOTH}"
        )
        length_filter = f"{denom + numer} * {_SMALLER} >= {numer} * {_BOTH}"
        min_suffix_size = "least(own.size - own.place, other.size - other.place)"
        positional_filter = f"{denom + numer} * ({min_suffix_size} + {_PREFIX_SLACK_SQL}) >= {numer} * {_BOTH}"
        return f"{prefilter} AND {bitmap_filter} AND {length_filter} AND {positional_filter}"

    def _candidates(self, posting_pairs: DataFrame) -> DataFrame:
        return (
            posting_pairs.where(f"{self._filters()} AND other.id < own.id")
            .groupBy(F.expr("own.id AS id"), F.expr("other.id AS other_id"))
            .agg(
                F.expr(f"count(*) > min({_PREFIX_SLACK_SQL}) AS shares_enough"),
                F.expr(f"min({_HAMMING_DISTANCE_SQL}) AS distance"),
            )
            .where("shares_enough")
        )

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        numer, denom = self.threshold.as_integer_ratio()
        other_sets = sets.selectExpr("id AS other_id", "tokens AS other_tokens")
        set_pairs = join_lookup(
            materialize(pairs.select("id", "other_id")), other_sets, "other_id"
        ).join(sets, "id")
        overlap = "size(array_intersect(tokens, other_tokens))"
        is_match = f"{denom + numer}L * {overlap} >= {numer}L * (size(tokens) + size(other_tokens))"
        return set_pairs.where(is_match).select("id")


def _pack_postings(postings: DataFrame, alias: str) -> DataFrame:
    return postings.select("token", F.struct(*_POSTING_COLUMNS).alias(alias))
