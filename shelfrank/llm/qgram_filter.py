"""Approximate matching of short passages using the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

If a window of w characters occurs in a text with at most e edits, then at least w + 1 - q (e + 1) of
its q-grams occur unchanged, all on e + 1 adjacent diagonals. Bands that reach this threshold are
verified with a banded alignment. The filter has no false negatives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from shelfrank.llm.texts import (
    split_by_weight,
    sliding_uint64,
    counts_to_offsets,
    concat_ranges,
)

_SPACE = ord(" ")
_BARRIER = 0
_SLOT_FACTOR = np.uint64(0x9E3779B97F4A7C15)

# Batch sizes for q-gram hits and alignments, to bound memory use per task.
_HITS_AT_ONCE = 1 << 19
_ALIGNMENTS_AT_ONCE = 1 << 14

_NO_ALIGNMENTS = np.empty((3, 0), np.int64)
_MERGED = {"start": "min", "end": "max", "edits": "min"}


@dataclass(frozen=True)
class MatchRule:
    """Sliding window match parameters. An item shorter than ``window`` is treated as a single window.

    With a ``stride`` above 1, a partial quote can be missed depending on its start offset in the item.
    """

    window: int = 64
    stride: int = 1
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self):
        if not 1 <= self.q <= 8 or not 1 <= self.stride <= self.window:
            raise ValueError(
                "q must be from 1 to 8, and the stride from 1 to the window"
            )
        if self.q * (int(self.error_rate * self.window) + 1) > self.window:
            raise ValueError(
                "so many edits can spoil every q-gram of a window; lower q or the error rate"
            )

    def edits(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the edit budget, capped for short items so that at least one q-gram stays intact."""
        return np.minimum(
            np.floor(self.error_rate * lengths), lengths // self.q - 1
        ).astype(np.int64)


@cache
def _build_normalisation_table() -> np.ndarray:
    """Build a lookup table that lowercases alphanumeric code points and maps the others to a space."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[:0x20000] = [
        ord(char.lower()[0]) if char.isalnum() else _SPACE
        for char in map(chr, range(0x20000))
    ]
    return table


def normalise_texts(
    texts: Sequence[str], padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase each text, collapse non-alphanumeric runs to one space and append ``padding`` zeros.

    Returns the normalised code points, their original positions and the start offset of each text.
    """
    joined = "".join(text + " " * padding for text in texts)
    chars = _build_normalisation_table().take(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    )
    offsets = counts_to_offsets(
        np.array([len(text) + padding for text in texts], np.int64)
    )
    chars[concat_ranges(offsets[1:] - padding, np.full(len(texts), padding))] = _BARRIER
    keep_mask = chars != _SPACE
    keep_mask[1:] |= chars[:-1] > _SPACE
    return chars[keep_mask], np.flatnonzero(keep_mask), offsets


class PassageIndex:
    """Index of the items' q-grams and sliding windows. Items shorter than ``q`` characters cannot be matched."""

    def __init__(self, items: Sequence[str], rule: MatchRule):
        self._rule = rule
        self._max_edits = int(rule.edits(rule.window))
        # A band spans two adjacent bins of diagonals, so any e + 1 adjacent diagonals fall within one band.
        self._bin_bits = self._max_edits.bit_length()
        self._chars, source_positions, offsets = normalise_texts(items, 1)
        starts = np.searchsorted(source_positions, offsets[:-1])
        ends = np.searchsorted(source_positions, offsets[1:]) - 1
        lengths = ends - starts - (self._chars[ends - 1] == _SPACE)

        self._widths = np.minimum(lengths, rule.window)
        self._budgets = rule.edits(self._widths)
        self._needed = self._widths + 1 - rule.q * (self._budgets + 1)
        self._windows = np.where(
            lengths >= rule.q, -((self._widths - lengths) // rule.stride) + 1, 0
        )
        self._window_items = np.repeat(np.arange(len(items)), self._windows)
        window_offsets = rule.stride * concat_ranges(
            np.zeros(len(items), np.int64), self._windows
        )
        last_starts = (starts + lengths - self._widths)[self._window_items]
        self._window_starts = np.minimum(
            starts[self._window_items] + window_offsets, last_starts
        )
        self._window_ends = self._window_starts + self._widths[self._window_items]

        qgram_counts = np.maximum(lengths - rule.q + 1, 0)
        positions = concat_ranges(starts, qgram_counts)
        self._slot_bits = min(len(positions).bit_length() + 5, 23)
        slots = self._slots(self._chars)[positions]
        order = np.argsort(slots, kind="stable")
        self._places = positions[order]
        self._place_items = np.repeat(np.arange(len(items)), qgram_counts)[order]
        self._slot_starts = counts_to_offsets(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._occupied = np.diff(self._slot_starts) > 0

    def search(self, texts: Sequence[str]) -> pd.DataFrame:
        """Return ``text, item, start, end, edits, coverage`` for each matching pair, sorted by text and item.

        ``start`` and ``end`` bound the matching windows as code point offsets into the original text, accurate to
        within their edit distance. ``edits`` is the lowest edit distance, and ``coverage`` the fraction of windows matched.
        """
        chars, source_positions, offsets = normalise_texts(texts, self._max_edits + 1)
        results = [
            self._locate(self._verify(chars, *batch), source_positions, offsets)
            for batch in self._candidates(chars)
        ]
        matches = (
            pd.concat(
                results or [self._locate(_NO_ALIGNMENTS, source_positions, offsets)]
            )
            .groupby(["text", "item"], as_index=False)
            .agg(_MERGED | {"window": "nunique"})
        )
        return matches.assign(
            coverage=matches["window"] / self._windows[matches["item"]]
        ).drop(columns="window")

    def _verify(
        self, chars: np.ndarray, windows: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        alignments = [_NO_ALIGNMENTS]
        for start in range(0, len(windows), _ALIGNMENTS_AT_ONCE):
            batch = slice(start, start + _ALIGNMENTS_AT_ONCE)
            alignments.append(self._align(chars, windows[batch], diagonals[batch]))
        return np.concatenate(alignments, axis=1)

    def _locate(
        self, alignments: np.ndarray, source_positions: np.ndarray, offsets: np.ndarray
    ) -> pd.DataFrame:
        """Return ``text, item, window, start, end, edits``, merging repeated matches of a window within a text."""
        windows, ends, edits = alignments
        items = self._window_items[windows]
        widths = self._widths[items]
        start, middle, last = (
            source_positions.take(ends - delta, mode="clip")
            for delta in (widths, (widths + 1) // 2, 1)
        )
        text_ids = np.searchsorted(offsets, middle, side="right") - 1
        text_end = offsets[text_ids + 1] - self._max_edits - 1
        spans = {
            "start": np.maximum(start - offsets[text_ids], 0),
            "end": np.minimum(last + 1, text_end) - offsets[text_ids],
        }
        matches = pd.DataFrame(
            {
                "text": text_ids,
                "item": items,
                "window": windows,
                "edits": edits,
                **spans,
            }
        )
        return matches.groupby(["text", "item", "window"], as_index=False).agg(_MERGED)

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram at each position. Collisions can only increase hit counts."""
        hashes = sliding_uint64((chars ^ (chars >> 8)).astype(np.uint8)) << np.uint64(
            64 - 8 * self._rule.q
        )
        hashes ^= hashes >> np.uint64(29)
        hashes *= _SLOT_FACTOR
        hashes >>= np.uint64(64 - self._slot_bits)
        return hashes.view(np.int64)

    def _candidates(self, chars: np.ndarray):
        """Yield batches of candidate windows, each window with the first diagonal of a band that has enough hits."""
        slots = self._slots(chars)
        positions = np.flatnonzero(self._occupied.take(slots))
        slots = slots[positions]
        slot_starts = self._slot_starts.take(slots)
        counts = self._slot_starts.take(slots + 1) - slot_starts
        for start, stop in split_by_weight(counts, _HITS_AT_ONCE):
            batch = slice(start, stop + self._rule.window + self._max_edits)
            entries = concat_ranges(slot_starts[batch], counts[batch])
            yield self._filter(
                np.repeat(positions[batch], counts[batch]), entries, len(chars)
            )

    def _filter(
        self, text_positions: np.ndarray, entries: np.ndarray, text_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        item_positions = self._places.take(entries)
        diagonal_offset = len(self._chars)
        item_shift = (text_length + diagonal_offset + 2).bit_length()
        bins = (
            self._place_items.take(entries) << item_shift
            | (text_positions - item_positions + diagonal_offset) >> self._bin_bits
        )
        sorted_bins = np.sort(bins)
        nth_hit = (
            np.arange(len(bins)) + self._needed.take(sorted_bins >> item_shift) - 1
        )
        bands = np.unique(
            sorted_bins[
                (nth_hit < len(bins))
                & (sorted_bins.take(nth_hit, mode="clip") - sorted_bins <= 1)
            ]
        )

        hits = np.flatnonzero(
            pd.Series(bins, copy=False).isin(np.concatenate((bands, bands + 1)))
        )
        band_ids = pd.Index(bands).get_indexer(
            np.concatenate((bins[hits], bins[hits] - 1))
        )
        item_positions = np.tile(item_positions[hits], 2)[band_ids >= 0]
        band_ids = band_ids[band_ids >= 0]
        band_ids, windows = self._windows_with_enough(
            band_ids, item_positions, bands >> item_shift
        )
        return (
            windows,
            ((bands[band_ids] & ((1 << item_shift) - 1)) << self._bin_bits)
            - diagonal_offset,
        )

    def _windows_with_enough(
        self, band_ids: np.ndarray, positions: np.ndarray, band_items: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (band, window) pairs that reach the q-gram hit threshold.

        With a band's hits sorted by position, a window contains n hits if it contains both hit i and hit i + n - 1.
        Such windows are consecutive, which avoids counting each q-gram once per overlapping window.
        """
        band_ids, positions = np.divmod(
            np.sort(band_ids * len(self._chars) + positions), len(self._chars)
        )
        n_windows = len(self._window_items)
        lower_bounds = band_ids * n_windows + np.searchsorted(
            self._window_ends, positions + self._rule.q
        )
        upper_bounds = band_ids * n_windows + np.searchsorted(
            self._window_starts, positions, side="right"
        )
        nth_hit = np.arange(len(positions)) + self._needed[band_items[band_ids]] - 1
        starts = np.maximum(
            lower_bounds.take(nth_hit, mode="clip"), np.append(0, upper_bounds)[:-1]
        )
        return np.divmod(
            concat_ranges(
                starts,
                np.maximum(upper_bounds - starts, 0) * (nth_hit < len(positions)),
            ),
            n_windows,
        )

    def _align(
        self, chars: np.ndarray, windows: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Run a banded alignment and return rows ``window, end, edits`` for windows within their edit budget."""
        items = self._window_items[windows]
        starts = self._window_starts[windows]
        widths = self._widths[items]
        n_diagonals = (2 << self._bin_bits) + 2 * self._max_edits
        text_starts = starts + diagonals - self._max_edits
        positions = text_starts + np.arange(n_diagonals + widths.max())[:, None]
        text = np.where(positions >= 0, chars.take(positions, mode="clip"), _BARRIER)
        costs = np.zeros(
            (n_diagonals, len(windows)),
            np.min_scalar_type(self._rule.window + self._max_edits + 1),
        )
        # Power-of-two gaps combine to cover any run of insertions within the edit budget.
        gaps = [1 << bit for bit in range(self._bin_bits)]
        min_width = widths.min()
        for row in range(widths.max()):
            next_costs = costs + (
                text[row : row + n_diagonals]
                != self._chars.take(starts + row, mode="clip")
            ).view(np.uint8)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for gap in gaps:
                np.minimum(
                    next_costs[gap:], next_costs[:-gap] + gap, out=next_costs[gap:]
                )
            if row >= min_width:
                finished = np.flatnonzero(row >= widths)
                next_costs[:, finished] = costs[:, finished]
            costs = next_costs
        edits = costs.min(axis=0)
        return np.stack((windows, text_starts + widths + costs.argmin(axis=0), edits))[
            :, edits <= self._budgets[items]
        ]
