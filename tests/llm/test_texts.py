import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.llm.expressions import prefix_scan, running_sum, substrings
from shelfrank.llm.texts import Texts, chunk_bounds
from tests.helpers import table
from tests.llm.corpus import words_of


@given(
    st.lists(st.none() | st.text("ab\0é \n\t", max_size=60), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_shingles_map_one_to_one_to_keys(texts, width):
    expected = [
        [tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))]
        for w in map(words_of, texts)
    ]
    shingles = Texts.of(texts).words.shingles(width)
    flattened = list(itertools.chain(*expected))
    assert shingles.counts.tolist() == [len(doc_shingles) for doc_shingles in expected]
    assert (
        len(set(zip(flattened, shingles.keys)))
        == len(set(flattened))
        == len(set(shingles.keys))
    )


def test_long_word_keys_depend_on_every_byte_and_on_chunk_order():
    words = ["a" * i + "b" + "a" * (39 - i) for i in range(40)] + [
        "a" * n for n in range(1, 41)
    ]
    assert len(np.unique(Texts.of([" ".join(words)]).words.keys)) == 80


def test_chunks_cover_all_rows_without_splitting_texts():
    assert chunk_bounds(
        pa.array(["x" * 3_000_000, None, "y", "z" * 2_000_000, ""])
    ) == [(0, 1), (1, 4), (4, 5)]


def test_prefix_scans_handle_arrays_of_any_length(spark):
    arrays = [[(7 * i) % 11 for i in range(n)] for n in (0, 1, 2, 3, 8, 9, 100)]
    df = table(spark, "x array<int>", [(array,) for array in arrays])
    for values, sums, maxima in df.select(
        "x", running_sum(F.col("x")), prefix_scan(F.col("x"), F.greatest)
    ).collect():
        assert sums == list(itertools.accumulate(values))
        assert maxima == list(itertools.accumulate(values, max))


def test_substrings_use_code_point_offsets_across_chunks(spark):
    text = "a😀\né" * 1024
    spans = [(0, 0), (0, 5), (1020, 1030), (1024, 2048), (5, 4096), (4096, 4096)]
    df = table(
        spark,
        "text string, spans array<struct<start: long, end: long>>",
        [(text, spans)],
    )
    assert df.select(substrings(F.col("text"), F.col("spans"))).first()[0] == [
        text[a:b] for a, b in spans
    ]
