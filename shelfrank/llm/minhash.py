"""MinHash signatures for shingle sets, and a task-local similarity join over one bounded block of rows."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.texts import (
    Texts,
    Units,
    split_by_weight,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

_BATCH_ELEMENTS = 1 << 21


@dataclass(frozen=True)
class SimilarityParams:
    """Parameters for linking texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    ``coordinates`` is the signature length. ``miss_rate`` bounds the probability that a pair exactly at the
    threshold matches in too few coordinates to be compared. More similar pairs are missed far less often,
    and there are no false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-9

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.needed_matches < 1
        ):
            raise ValueError(
                "the threshold must be at most 1, and high enough for this number of coordinates"
            )

    @cached_property
    def needed_matches(self) -> int:
        """The highest match threshold whose binomial lower tail is within ``miss_rate``."""
        tail, n, p = 0.0, self.coordinates, self.threshold
        for matches in range(n):
            tail += math.comb(n, matches) * p**matches * (1 - p) ** (n - matches)
            if tail > self.miss_rate:
                return matches
        return n

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def is_met(self, overlaps: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self._ratio
        return denominator * overlaps >= numerator * (summed_sizes - overlaps)

    def sets(self, column: pa.Array) -> Units:
        return Texts(column, lower=True).words.shingles(self.shingle_words).distinct()

    def signatures(self, sets: Units) -> np.ndarray:
        """Return each non-empty set's MinHash signature. Each key encodes both a coordinate and its value."""
        starts = counts_to_offsets(sets.counts)[:-1][sets.counts > 0]
        factors = mix64(np.arange(self.coordinates)) | np.uint64(1)
        permuted = np.empty_like(sets.keys)
        minima = [
            np.minimum.reduceat(np.multiply(sets.keys, factor, out=permuted), starts)
            for factor in factors
        ]
        return mix64(np.column_stack(minima) ^ factors).view(np.int64)


class _EncodedSets:
    """Dictionary-encoded sets. Elements unique to one set count towards its size but are not stored."""

    def __init__(self, sets: Units):
        codes, distinct = pd.factorize(sets.keys)
        self.sizes = sets.counts
        self.common = Units(codes, sets.counts).where(np.bincount(codes)[codes] > 1)
        self._starts = counts_to_offsets(self.common.counts)
        self._marks = np.zeros(len(distinct), bool)

    def elements(self, row: int) -> np.ndarray:
        return self.common.keys[self._starts[row] : self._starts[row + 1]]

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        counts = self.common.counts[candidates]
        overlap_sizes = np.zeros(len(candidates), np.int64)
        self._marks[self.elements(row)] = True
        for start, stop in split_by_weight(counts, _BATCH_ELEMENTS):
            candidate_keys = self.common.keys[
                concat_ranges(self._starts[candidates[start:stop]], counts[start:stop])
            ]
            overlap_sizes[start:stop] = Units(candidate_keys, counts[start:stop]).sums(
                self._marks[candidate_keys]
            )
        self._marks[self.elements(row)] = False
        return overlap_sizes

    @cached_property
    def _postings(self) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(self.common.keys, kind="stable")
        return self.common.owners[order], counts_to_offsets(
            np.bincount(self.common.keys, minlength=len(self._marks))
        )

    def sharing(self, row: int) -> np.ndarray:
        """Find the rows that share an element with ``row`` by merging its posting lists."""
        row_ids, starts = self._postings
        keys = self.elements(row)
        return np.flatnonzero(
            np.bincount(
                row_ids[concat_ranges(starts[keys], starts[keys + 1] - starts[keys])]
            )
        )


def link_block(block: pa.Table, params: SimilarityParams) -> pa.Table:
    """Merge the cluster labels of similar rows in the block and return ``node, label``.

    Each row has ``node, label, text, is_visitor, centrality`` and ``keys`` (its posting lists, shortest
    first). A match cannot occur only in the longest ``needed_matches - 1`` lists, so prefix filtering
    generates candidates from the shorter lists and checks the skipped lists only for those candidates.
    Rows that already share a label are not compared. If any rows have ``is_visitor`` set, they act as
    the probe side and are compared with the remaining rows (the build side).
    """
    block = block.sort_by(
        [
            ("is_visitor", "ascending"),
            ("centrality", "descending"),
            ("node", "descending"),
        ]
    )
    postings = Units(
        pc.list_flatten(block["keys"]).to_numpy(),
        pc.list_value_length(block["keys"]).to_numpy(),
    )
    suffix_sizes = np.repeat(np.cumsum(postings.counts), postings.counts) - np.arange(
        len(postings.keys)
    )
    signatures = _EncodedSets(postings)
    prefixes = _EncodedSets(postings.where(suffix_sizes >= params.needed_matches))
    shingles = _EncodedSets(params.sets(block["text"].combine_chunks()))
    labels = block["label"].to_numpy().copy()
    n_build_rows = len(block) - pc.sum(block["is_visitor"]).as_py()

    for row in range(n_build_rows if n_build_rows < len(block) else 1, len(block)):
        candidates = prefixes.sharing(row)
        candidates = candidates[candidates < min(row, n_build_rows)]
        max_overlaps = np.minimum(
            shingles.common.counts[candidates], shingles.common.counts[row]
        )
        candidates = candidates[
            params.is_met(
                max_overlaps, shingles.sizes[candidates] + shingles.sizes[row]
            )
        ]
        # The first match usually links the row to a whole cluster, so verify candidates in growing batches.
        batch_size = 4
        while len(candidates := candidates[labels[candidates] != labels[row]]):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            batch = batch[signatures.overlaps(row, batch) >= params.needed_matches]
            matches = batch[
                params.is_met(
                    shingles.overlaps(row, batch),
                    shingles.sizes[batch] + shingles.sizes[row],
                )
            ]
            for label in {*labels[matches[1:]], labels[row]} if len(matches) else ():
                labels[labels == label] = labels[matches[0]]
    return pa.table({"node": block["node"], "label": labels})
