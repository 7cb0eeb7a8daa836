import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.context_tree import bits_per_byte, fit_context_tree
from shelfrank.llm.language_model import fit_word_unigrams, score_texts
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_docs,
    prose,
    with_clashing_columns,
    words_of,
)


class SequentialTree:
    """Bit-by-bit reference implementation of context-tree weighting; predictions are ratios of tree probabilities."""

    def __init__(self, texts, depth):
        self.depth, self.seen = depth, defaultdict(list)
        for text in texts:
            for prefix, context, bit in self.decisions(text):
                self.seen[prefix].append((context, bit))

    def decisions(self, text):
        data = b"\xff" * self.depth + ascii_lower(text).encode() + b"\xff"
        for i in range(self.depth, len(data)):
            bits = f"{data[i]:08b}"
            yield from (
                (bits[:k], data[i - self.depth : i][::-1], int(bits[k]))
                for k in range(8)
            )

    def weighted(self, events, level=0):
        estimate = 1.0
        counts = [0, 0]
        children = defaultdict(list)
        for context, bit in events:
            estimate *= (counts[bit] + 0.5) / (sum(counts) + 1)
            counts[bit] += 1
            children[context[level : level + 1]].append((context, bit))
        if level == self.depth:
            return estimate
        return (
            estimate
            + math.prod(self.weighted(child, level + 1) for child in children.values())
        ) / 2

    def log10(self, text):
        return sum(
            math.log10(
                self.weighted([*self.seen[prefix], (context, bit)])
                / self.weighted(self.seen[prefix])
            )
            for prefix, context, bit in self.decisions(text)
        )


ROWS = [
    *enumerate(["abra cadabra Abra", "cadabra abba", "bra bra", *EDGE_CASE_TEXTS]),
    (0, "bra bra"),
    (None, "zebra"),
]
ROWS += ROWS[:2]
TRAINING = [text for doc_id, text in ROWS if doc_id is not None and doc_id % 2 == 0]


@pytest.mark.parametrize("depth, head_units", [(0, 1000), (2, 0), (5, 20)])
def test_context_tree_matches_sequential_reference_for_any_head_size(
    spark, depth, head_units
):
    docs = with_clashing_columns(
        make_docs(spark, ROWS), "key", "trains", "row_id", "tree"
    )
    scores = score_texts(
        docs,
        {"tree": fit_context_tree(docs, F.expr("doc_id % 2 = 0"), depth)},
        head_units,
    )
    reference = SequentialTree(TRAINING, depth)
    sizes = [len((text or "").encode()) + 1 for _, text in ROWS]
    assert_same_rows(
        scores,
        [
            (doc_id, n, n, reference.log10(text))
            for (doc_id, text), n in zip(ROWS, sizes)
        ],
    )


@pytest.mark.parametrize("head_units", [0, 3, 1000])
def test_unigram_baseline_matches_reference_counts(spark, head_units):
    docs = make_docs(spark, ROWS)
    model = fit_word_unigrams(docs, F.expr("doc_id % 2 = 0"))
    counts = Counter(
        token for text in TRAINING for token in [*words_of(ascii_lower(text)), None]
    )
    expected = []
    for doc_id, text in ROWS:
        token_counts = [counts[token] for token in [*words_of(ascii_lower(text)), None]]
        score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(c > 0 for c in token_counts), score)
        )
    assert model.training_units == counts.total()
    assert_same_rows(score_texts(docs, {"words": model}, head_units), expected)


def test_held_out_prose_compresses_better_than_shuffled_text_and_long_texts_are_not_truncated(
    spark,
):
    rng = random.Random(0)
    held_out_text = prose(rng, 300)
    long_text = prose(rng, 250_000)
    docs = make_docs(
        spark,
        enumerate(
            [
                held_out_text,
                "".join(rng.sample(held_out_text, len(held_out_text))),
                long_text,
            ]
        ),
    )
    scores = score_texts(
        docs, {"tree": fit_context_tree(docs, F.expr("doc_id = 2"), 3)}
    ).orderBy("doc_id")
    prose_row, shuffled_row, long_row = scores.withColumn(
        "bits", bits_per_byte(scores.tree_log10, scores.tree_units)
    ).collect()
    assert prose_row.bits < 2 < 6 < shuffled_row.bits
    assert long_row.tree_units == len(long_text.encode()) + 1


def test_untrained_model_scores_eight_bits_per_byte_and_empty_input_returns_no_rows(
    spark,
):
    for rows in ([(1, "abc")], []):
        docs = make_docs(spark, rows)
        scores = score_texts(docs, {"tree": fit_context_tree(docs, F.lit(False), 2)})
        assert_same_rows(scores, [(1, 4, 4, -4 * math.log10(256))] * len(rows))
