"""Vectorised writing style statistics for batches of texts."""

from functools import cache

import numpy as np
import pandas as pd

from shelfrank.llm.stop_words import STOP_WORDS
from shelfrank.llm.texts import Texts, Units, counts_to_offsets, concat_ranges

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b'.!?"'
REPEAT_WINDOW = 3


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Return per-text counts keyed by statistic name. Words and lines are compared without normalisation."""
    data = texts.data
    words = texts.words
    lines = texts.lines
    starts, ends = texts.word_spans
    equals_previous = np.zeros(len(words.keys), bool)
    equals_previous[1:] = (words.keys[1:] == words.keys[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    return {
        "n_words": words.counts,
        "word_chars": words.sums(ends - starts) - texts.count(data & 0xC0 == 0x80),
        "n_symbols": texts.count(byte_lookup_table(SYMBOLS).take(data)),
        "n_dup_lines": lines.sums(lines.repeats()),
        "n_repeat_words": _words_in_repeated_windows(words),
        "n_lines": lines.counts,
        "n_closed_lines": lines.sums(
            byte_lookup_table(SENTENCE_ENDS)[data[texts.line_spans[1] - 1]]
        ),
        "n_stop_words": words.sums(_stop_word_keys().get_indexer(words.keys) >= 0),
        "n_doubled_words": words.sums(equals_previous),
        "n_capitals": texts.count(data - np.uint8(ord("A")) < 26),
        "n_digits": texts.count(data - np.uint8(ord("0")) < 10),
        "n_exclamations": texts.count(data == ord("!")),
    }


@cache
def _stop_word_keys() -> pd.Index:
    case_variants = sorted(STOP_WORDS | {word.capitalize() for word in STOP_WORDS})
    return pd.Index(Texts.of(case_variants).words.keys)


def _words_in_repeated_windows(words: Units) -> np.ndarray:
    windows = words.shingles(REPEAT_WINDOW)
    repeat_starts = concat_ranges(counts_to_offsets(words.counts)[:-1], windows.counts)[
        windows.repeats(keep=False)
    ]
    is_covered = np.zeros(len(words.keys), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return words.sums(is_covered)
