import random
from fractions import Fraction

import pytest

from shelfrank.llm.documents import prefilter_by_bitmap
from shelfrank.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_native_plan,
    make_docs,
    prose,
    mutate_words,
    with_clashing_columns,
    words_of,
)


def brute_force_line_dedup(rows, threshold):
    seen_token_sets = []
    result = []
    cutoff = Fraction(str(threshold))
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for line_index, line in enumerate(lines):
            if tokens := set(words_of(line.lower())):
                if any(
                    len(tokens & other) * cutoff.denominator
                    >= cutoff.numerator * len(tokens | other)
                    for other in seen_token_sets
                ):
                    removed.append(line_index)
                seen_token_sets.append(tokens)
        result.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                removed,
            )
        )
    return result


def make_edge_case_corpus():
    """Build line clusters above and below both the similarity threshold and the bitmap size, plus common-word lines."""
    rng, lines = random.Random(0), ["", " \t"] * 5
    for size, copies in ((10, 150), (40, 60), (128, 25), (135, 25), (400, 20)):
        words = [f"t{size}x{i}" for i in range(size)]
        for _ in range(copies):
            shortened = " ".join(words[rng.randint(0, size // 8) :])
            lines.append(mutate_words(rng, shortened, rng.randint(0, size // 5)))
    lines += [
        "\t".join(rng.choices("abcdefghijkA", k=rng.randint(1, 12))) for _ in range(300)
    ]
    lines += [prose(rng, rng.randint(1, 60)) for _ in range(200)]
    rng.shuffle(lines)
    return [(i - 40, "\n".join(lines[i::100])) for i in range(100)]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_matches_brute_force(spark, threshold):
    rows = make_edge_case_corpus()
    deduplicated = dedup_lines(make_docs(spark, rows), threshold, rarity_bits=12)
    assert_same_rows(
        deduplicated.select("doc_id", "text", "removed_lines"),
        brute_force_line_dedup(rows, threshold),
    )
    assert_native_plan(deduplicated)


def test_result_is_unaffected_by_token_skew_and_poor_rarity_ordering(
    spark, as_if_large
):
    rows = make_edge_case_corpus()
    deduplicated = dedup_lines(make_docs(spark, rows), rarity_bits=1)
    assert_same_rows(
        deduplicated.select("doc_id", "text", "removed_lines"),
        brute_force_line_dedup(rows, 0.8),
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(100_000))
    rows = [
        (1, "a b c d\n\nA B C D e\na b c f"),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, long_text + " more"),
        (None, "d c b a"),
    ]
    docs = with_clashing_columns(
        make_docs(spark, [*rows, rows[0]]),
        "finding",
        "kept",
        "text_hash",
        "removed_lines",
    )
    first_row = (1, "a b c d\n\na b c f", [2], "mine")
    assert_same_rows(
        dedup_lines(docs, rarity_bits=6).select(
            "doc_id", "text", "removed_lines", "finding"
        ),
        [
            first_row,
            first_row,
            *((i, text, [], "mine") for i, text in rows[1:4]),
            *((i, "", [0], "mine") for i in (5, None)),
        ],
    )
    remaining = drop_repeated_lines(docs)
    assert remaining.columns == docs.columns
    assert sorted(row.doc_id for row in remaining.collect()) == [1, 1, 4]


def test_tokenizes_on_ascii_whitespace_only(spark):
    separators = [" ", "\t", "\v", "\f", "\r", "  ", "\N{NO-BREAK SPACE}"]
    rows = [
        (i, sep.join(["Één", "two", "THREE"]) + f"\n{sep}")
        for i, sep in enumerate(separators)
    ]
    deduplicated = dedup_lines(make_docs(spark, rows), rarity_bits=6)
    assert_same_rows(
        deduplicated.select("doc_id", "removed_lines"),
        [(i, [0] if 0 < i < 6 else []) for i in range(7)],
    )


def test_removes_thousands_of_near_duplicate_lines_from_one_document(spark):
    lines = [" ".join(f"w{line}x{i}" for i in range(10)) for line in range(5_000)]
    text = "\n".join([*lines, *(f"{line} more" for line in lines)])
    (deduplicated,) = dedup_lines(
        make_docs(spark, [(1, text)]), rarity_bits=6
    ).collect()
    assert deduplicated.text.split("\n") == lines
    assert deduplicated.removed_lines == list(range(5_000, 10_000))


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_docs(spark, []), rarity_bits=6).collect() == []


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    all_keys = spark.range(-10_000, 10_000).selectExpr("id * 1000000007 AS doc_order")
    target_keys = all_keys.where("doc_order % 10 = 0")
    filtered = prefilter_by_bitmap(all_keys, target_keys)
    assert target_keys.subtract(filtered).isEmpty()
    assert filtered.count() < 1.01 * target_keys.count()
