"""Test the built-in corpus queries on generated tables against reference implementations and held-out labels."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

from shelfrank.llm import queries
from shelfrank.llm.co_training import CoTrainingParams, classify, co_train
from shelfrank.llm.tables import read_corpus_table
from shelfrank.llm.views import extract_view_features
from shelfrank.plans.catalog import equivalent_sql
from shelfrank.sources.tables import table_path
from tests.helpers import assert_same_rows
from tests.llm.corpus import words_of
from tests.llm.test_pii import passes_luhn, find_well_formed_spans
from tests.llm.test_quality_rules import compute_expected_counts


@pytest.fixture(scope="module")
def texts(spark, shop_dir) -> dict[int, str]:
    return dict(
        read_corpus_table(spark, shop_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


def test_language_model_beats_byte_entropy_on_held_out_documents(
    spark, shop_dir, texts
):
    rows = queries.language_model_scores(spark, shop_dir).collect()
    token_counts = {doc_id: len(words_of(text)) + 1 for doc_id, text in texts.items()}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    train_tokens = sum(
        count for doc_id, count in token_counts.items() if doc_id not in held_out
    )
    actual = [
        (row.doc_id, row.held_out, row.n_tokens, row.train_tokens) for row in rows
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, doc_id in held_out, count, train_tokens)
            for doc_id, count in token_counts.items()
        ],
    )
    byte_counts = np.array(
        list(Counter("".join(texts.values()).encode().lower()).values())
    )
    entropy = (
        -(byte_counts @ np.log2(byte_counts / byte_counts.sum())) / byte_counts.sum()
    )
    assert (
        np.median([row.bits_per_byte for row in rows if row.held_out]) < 0.6 * entropy
    )


def test_co_training_beats_majority_baseline_on_held_out_labels(spark, shop_dir):
    labels = read_corpus_table(spark, shop_dir, "labels")
    views = extract_view_features(read_corpus_table(spark, shop_dir, "documents"))
    model = co_train(
        views, labels.where("doc_id % 2 = 0"), params=CoTrainingParams(per_round=100)
    )
    held_out = (
        classify(views, {"good": model})
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert sum(
        (row.good.combined >= 0.5) != row.quality for row in held_out
    ) < 0.4 * sum(1 - r.quality for r in held_out)


def test_quality_counts_match_reference_and_both_filters_mostly_agree(
    spark, shop_dir, texts
):
    rule_results = queries.quality_rule_results(spark, shop_dir).collect()
    assert_same_rows(
        [row[:6] for row in rule_results],
        [(doc_id, *compute_expected_counts(text)) for doc_id, text in texts.items()],
    )
    kept_by_doc_id = dict(
        queries.quality_scores(spark, shop_dir).select("doc_id", "kept").collect()
    )
    assert (
        np.mean(
            [
                row.kept == kept_by_doc_id[row.doc_id]
                for row in rule_results
                if not row.base_failed
            ]
        )
        > 0.98
    )


def test_source_mix_is_within_half_a_document_of_each_target(spark, shop_dir, texts):
    mix = queries.source_mix(spark, shop_dir).toPandas()
    assert dict(zip(mix.doc_id, mix["size"])) == {
        doc_id: len(words_of(text)) for doc_id, text in texts.items()
    }
    sources = mix.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    weights = np.arange(len(sources)) % 3 + 1
    assert sources.target.tolist() == pytest.approx(
        mix["size"].sum() * weights / weights.sum()
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert sorted(np.concatenate(mix.steps)) == list(
        range(int((mix.taken / mix["size"]).sum()))
    )


def test_contamination_flags_documents_containing_benchmark_items(
    spark, shop_dir, texts
):
    benchmark = read_corpus_table(spark, shop_dir, "benchmark").collect()
    items = [(item_id, words_of(text.lower())) for item_id, text in benchmark]
    normalized = {
        doc_id: " ".join(words_of(text.lower())) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, sorted(i for i, item in items if " ".join(item) in text))
        for doc_id, text in normalized.items()
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, shop_dir).select(
            "doc_id", "matches.item_id"
        ),
        expected,
    )


def test_page_texts_match_article_content(spark, shop_dir):
    expected = []
    for page_id, url, page in read_corpus_table(spark, shop_dir, "pages").collect():
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, shop_dir), expected)


def test_pii_report_lists_well_formed_spans_access_tokens_and_adjacent_cards(
    spark, shop_dir, texts
):
    for row in queries.pii_report(spark, shop_dir).collect():
        text = texts[row.doc_id]
        base_spans = find_well_formed_spans(text)
        token_spans = [
            ("secret", *match.span(1))
            for match in re.finditer(r'token = "(\w+)"', text, re.I)
        ]
        card_spans = [
            ("card", *match.span())
            for match in re.finditer(r"\b[0-9]{16}\b", text)
            if passes_luhn(match[0])
        ]
        expected_spans = sorted(
            {*base_spans, *token_spans, *card_spans}, key=lambda span: span[1]
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        )


@pytest.mark.parametrize("query", [queries.deduplicated_lines, queries.near_duplicates])
def test_similarity_joins_match_equivalent_sql(spark, shop_dir, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{table_path(shop_dir, 'documents')}'"
        )
        assert_same_rows(
            query(spark, shop_dir), connection.sql(equivalent_sql(query)).fetchall()
        )
