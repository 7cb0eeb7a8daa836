import random

import numpy as np
import pytest

from shelfrank.llm import qgram_filter
from shelfrank.llm.decontamination import drop_contaminated, find_contamination
from shelfrank.llm.qgram_filter import MatchRule, PassageIndex
from shelfrank.llm.tables import SCHEMAS
from tests.helpers import assert_same_rows, table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs, prose, with_clashing_columns


def substring_edit_distance(window, text):
    """Return the minimum edit distance from ``window`` to any substring of ``text``, computing every DP cell."""
    chars = np.array(list(text), "U1")
    columns = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in window:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (chars != char))
        costs = np.minimum.accumulate(next_costs - columns) + columns
    return costs.min()


def add_typos(rng, text, edits):
    """Apply ``edits`` random character edits to ``text``, some of which may be no-ops."""
    for _ in range(edits):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index] + rng.choice(["", "a", "é"]) + text[index + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [50, 1 << 19])
@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(window=30, stride=7, error_rate=0.15, q=4)]
)
def test_search_matches_brute_force_alignment(monkeypatch, rule, hits_at_once):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)

    def random_string(length):
        return "".join(rng.choices("abcé", k=length))

    items = [*(random_string(size) for size in (3, 9, 25, 64, 65, 150)), "ab" * 40]
    texts = [
        random_string(rng.choice([0, 90]))
        + add_typos(rng, item[rng.choice([0, 0, 30]) :], edits)
        + random_string(rng.choice([0, 50]))
        for item in items
        for edits in range(0, 24, 2)
    ]
    expected = []
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            width = min(len(item), rule.window)
            starts = {*range(0, len(item) - width, rule.stride), len(item) - width}
            distances = [
                substring_edit_distance(item[start : start + width], text)
                for start in starts
            ]
            if match_distances := [
                int(distance) for distance in distances if distance <= rule.edits(width)
            ]:
                expected.append(
                    (t, i, min(match_distances), len(match_distances) / len(starts))
                )
    matches = PassageIndex(items, rule).search(texts)[
        ["text", "item", "edits", "coverage"]
    ]
    assert 20 < len(expected) < len(texts)
    assert_same_rows(matches.itertuples(index=False), expected)


@pytest.mark.parametrize("edits", [0, 6])
def test_finds_excerpt_from_any_item_offset(edits):
    rng = random.Random(3)
    item = "".join(rng.choices("bcdefghijklmnopqrstuvw", k=200))
    excerpts = [
        f"xyz {add_typos(rng, item[start : start + 64], edits)} zyx"
        for start in range(len(item) - 63)
    ]
    matches = PassageIndex([item], MatchRule()).search(excerpts)
    assert matches["text"].tolist() == list(range(len(excerpts)))
    assert matches["edits"].max() <= edits


def test_match_does_not_cross_text_boundaries():
    item = prose(random.Random(1), 30)[:64]
    assert PassageIndex([item], MatchRule()).search([item[:32], item[32:]]).empty


@pytest.mark.parametrize("shard_chars", [300, 1_000_000])
def test_finds_reformatted_and_partial_passages_among_edge_case_rows(
    spark, shard_chars
):
    rng = random.Random(2)
    items = [prose(rng, 40) for _ in range(4)]
    prefix = "😀 " + prose(rng, 200_000) + "  "
    contaminated = {
        prefix + items[0]: [0],
        f"{prose(rng, 30)} {items[1].upper().replace(' ', '!!\n')} {items[2][40:160]} {prose(rng, 9)}": [
            1,
            2,
        ],
        add_typos(rng, items[3], 8): [3],
    }
    rows = [
        *enumerate([*contaminated, prose(rng, 500), items[0][:40], *EDGE_CASE_TEXTS]),
        (None, items[0]),
        (None, items[0]),
    ]
    docs = with_clashing_columns(make_docs(spark, rows), "found", "matches")
    benchmark = table(
        spark,
        SCHEMAS["benchmark"],
        [*enumerate([*items, None, "", "the", "?!"]), (0, items[0])],
    )
    result = find_contamination(docs, benchmark, shard_chars=shard_chars)
    contaminated[items[0]] = [0]
    expected = [
        (doc_id, text in contaminated, contaminated.get(text, []), "mine")
        for doc_id, text in rows
    ]
    assert_same_rows(
        result.select("doc_id", "contaminated", "matches.item_id", "found"), expected
    )
    assert result.where("doc_id = 0").first().matches == [
        (0, len(prefix), len(prefix) + len(items[0]) - 1, 0, 1.0)
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and clean_docs.count() == len(rows) - 5


def test_handles_empty_tables(spark):
    benchmark = table(
        spark, SCHEMAS["benchmark"], [(1, "what is the capital of the moon")]
    )
    assert find_contamination(make_docs(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(make_docs(spark, [(1, "text")]), benchmark.limit(0)).count()
        == 1
    )


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError, match="q-gram"):
        MatchRule(error_rate=0.2)
