"""Vectorised views of an Arrow column of texts, for use inside tasks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in runs of about this size, which keeps a task's arrays small and in the cache.
CHUNK_BYTES = 1 << 20

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes with the SplitMix64 finaliser, which has no collisions."""
    x = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive integers from each ``start``, all in one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def split_by_weight(weights: np.ndarray, budget: int) -> list[tuple[int, int]]:
    """Cut items into consecutive ``start, stop`` groups that exceed ``budget`` by one item at most."""
    if not len(weights):
        return []
    stops = np.flatnonzero(np.diff(counts_to_offsets(weights)[:-1] // budget)) + 1
    return list(zip([0, *stops], [*stops, len(weights)]))


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """For each position of ``data``, the eight bytes from there on as one integer."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


@dataclass(frozen=True)
class Units:
    """Keys of the words, shingles or other units of some texts, in order, and how many each text has."""

    keys: np.ndarray
    counts: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Add up one value per unit for each text."""
        totals = np.zeros(
            len(self.counts),
            np.result_type(values, np.int64) if values.dtype == bool else values.dtype,
        )
        filled = self.counts > 0
        totals[filled] = np.add.reduceat(
            values, counts_to_offsets(self.counts)[:-1][filled], dtype=totals.dtype
        )
        return totals

    def repeats(self, keep: str | bool = "first") -> np.ndarray:
        """Mark the units that occurred earlier in their text or, with ``keep=False``, anywhere else in it."""
        within_text = self.keys ^ np.repeat(
            mix64(np.arange(len(self.counts))), self.counts
        )
        return pd.Series(within_text, copy=False).duplicated(keep=keep).to_numpy()

    def where(self, wanted: np.ndarray) -> "Units":
        return Units(self.keys[wanted], self.sums(wanted))

    def distinct(self) -> "Units":
        return self.where(~self.repeats())

    def shingles(self, width: int) -> "Units":
        """Each run of ``width`` units as one; a shorter text gives one shingle, an empty text none."""
        starts = counts_to_offsets(self.counts + width - 1)
        spaced = np.zeros(starts[-1] + width, np.uint64)
        spaced[concat_ranges(starts[:-1], self.counts)] = self.keys
        keys = spaced[: starts[-1]]
        for step in range(1, width):
            keys = keys * _GOLDEN_GAMMA + spaced[step : starts[-1] + step]
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return Units(mix64(keys[concat_ranges(starts[:-1], counts)]), counts)


class Texts:
    """Texts as one array of UTF-8 bytes, ``data``, in which a line break follows each text."""

    def __init__(self, column: pa.Array, lower: bool = False):
        """With ``lower``, the letters A to Z are made small."""
        strings = column.cast(pa.string()).fill_null("")
        closed = pc.binary_join_element_wise(
            pc.ascii_lower(strings) if lower else strings, "", "\n"
        )
        self.sizes = pc.binary_length(closed).to_numpy().astype(np.int64)
        self.offsets = counts_to_offsets(self.sizes)
        self.data = np.frombuffer(closed.buffers()[2], np.uint8, self.offsets[-1])

    @classmethod
    def of(cls, texts: Sequence[str | None], lower: bool = False) -> "Texts":
        return cls(pa.array(texts, pa.string()), lower)

    def count(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        return np.diff(np.searchsorted(np.flatnonzero(marks), self.offsets))

    @cached_property
    def in_word(self) -> np.ndarray:
        return (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        return edges[0::2].copy(), edges[1::2].copy()

    @cached_property
    def line_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the lines that have a word."""
        ends = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate(([0], ends[:-1] + 1))
        worded = np.diff(np.searchsorted(self.word_spans[0], ends), prepend=0) > 0
        return starts[worded], ends[worded]

    @cached_property
    def words(self) -> Units:
        return self._hashed(*self.word_spans)

    @cached_property
    def lines(self) -> Units:
        return self._hashed(*self.line_spans)

    def _hashed(self, starts: np.ndarray, ends: np.ndarray) -> Units:
        """A 64-bit hash of each non-empty span, taken eight bytes at a time."""
        eights = sliding_uint64(self.data)
        lengths = ends - starts
        keys = (
            mix64(eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * _GOLDEN_GAMMA
        )
        longer = np.flatnonzero(lengths > 8)
        further = (lengths[longer] - 1) >> 3
        steps = concat_ranges(np.ones(len(longer), np.int64), further)
        places = np.repeat(starts[longer], further) + 8 * steps
        pieces = (
            eights[places]
            & _LOW_BYTE_MASKS[np.minimum(np.repeat(ends[longer], further) - places, 8)]
        )
        keys[longer] += Units(pieces, further).sums(mix64(pieces ^ mix64(steps)))
        return Units(keys, np.diff(np.searchsorted(starts, self.offsets)))


def chunk_bounds(column: pa.Array) -> list[tuple[int, int]]:
    """Rows of ``column`` in consecutive runs of about ``RUN_BYTES``; a text is never cut."""
    return split_by_weight(
        pc.binary_length(column).fill_null(0).to_numpy() + 64, CHUNK_BYTES
    )


def iter_text_chunks(column: pa.Array, lower: bool = False) -> Iterator[Texts]:
    for start, stop in chunk_bounds(column):
        yield Texts(column[start:stop], lower)
