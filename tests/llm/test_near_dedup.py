import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm.minhash import SimilarityParams
from shelfrank.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_docs,
    prose,
    mutate_words,
    with_clashing_columns,
    words_of,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_dedup(rows, params):
    width = params.shingle_words
    threshold = Fraction(str(params.threshold))
    shingles = {}
    for doc_id, text in rows:
        words = words_of(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        if (overlap := len(left & right)) and overlap >= threshold * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if component == high else component
                for doc_id, component in components.items()
            }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def make_edge_case_corpus():
    """Build a near-threshold cluster whose outliers have near-duplicates, a long chain, exact copies and singletons."""
    rng = random.Random(0)
    original = prose(rng, 200)
    chain = [prose(rng, 150)]
    cluster = [mutate_words(rng, original, rng.randint(1, 9)) for _ in range(120)]
    for _ in range(60):
        chain.append(mutate_words(rng, chain[-1], 3))
    near_duplicates = [mutate_words(rng, text, 2) for text in cluster[:40]]
    texts = [
        *cluster,
        *near_duplicates,
        *chain,
        *[prose(rng, 30)] * 100,
        *(prose(rng, 80) for _ in range(40)),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return list(enumerate([*texts, "TWO  WORDS"], -5))


@pytest.mark.parametrize("likeness", [SimilarityParams(), SimilarityParams(3, 0.85)])
def test_matches_brute_force(spark, likeness):
    rows = make_edge_case_corpus()
    groups = find_near_duplicate_groups(make_docs(spark, rows), likeness)
    assert_same_rows(groups.select(*COLUMNS), brute_force_near_dedup(rows, likeness))


def test_splitting_large_clusters_into_blocks_preserves_connected_components(
    spark, as_if_large
):
    rows = make_edge_case_corpus()
    groups = find_near_duplicate_groups(make_docs(spark, rows), block_weight=4000)
    assert_same_rows(
        groups.select(*COLUMNS), brute_force_near_dedup(rows, SimilarityParams())
    )


def test_minhash_collisions_follow_binomial_distribution():
    texts = [
        " ".join(f"p{pair}w{i}" for i in range(start, start + 90))
        for pair in range(2000)
        for start in (0, 10)
    ]
    params = SimilarityParams(1, 0.8)
    signatures = params.signatures(params.sets(pa.array(texts)))
    collisions = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.4)
    assert collisions.std() == pytest.approx(np.sqrt(128 * 0.8 * 0.2), abs=0.3)
    assert collisions.min() >= params.needed_matches


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    retained_rows = [
        (1, make_text("a", 12)),
        (3, make_text("b", 11)),
        (4, make_text("b", 14)),
        (5, make_text("c", 200_000)),
        (7, None),
        (None, "z"),
    ]
    duplicate_rows = [
        retained_rows[0],
        (2, make_text("a", 14)),
        (None, make_text("a", 12)),
        (6, make_text("c", 190_000)),
    ]
    docs = with_clashing_columns(
        make_docs(spark, retained_rows + duplicate_rows),
        "rank",
        "text_hash",
        "node",
        "kept",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text", "rank"),
        [(*row, "mine") for row in retained_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_docs(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_minhash_signatures():
    with pytest.raises(ValueError, match="coordinates"):
        SimilarityParams(threshold=0.05)
