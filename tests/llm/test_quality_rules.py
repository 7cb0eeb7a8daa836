import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm.boosting import fit_forest
from shelfrank.llm.learning import calibrate, collect_labelled_sample, sigmoid
from shelfrank.llm.quality_rules import (
    REPORTED_COUNTS,
    drop_low_quality,
    fit_quality_rules,
    score_quality,
)
from shelfrank.llm.tables import SCHEMAS
from shelfrank.llm.text_statistics import text_counts
from shelfrank.llm.texts import Texts
from tests.helpers import assert_same_rows, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs,
    junk,
    prose,
    with_clashing_columns,
    words_of,
)


def compute_expected_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(st.none() | st.text("aA#😀  \n\r", max_size=50), min_size=1, max_size=5)
)
def test_text_counts_match_reference(texts):
    counts = text_counts(Texts.of(texts))
    assert list(zip(*(counts[name] for name in REPORTED_COUNTS))) == [
        compute_expected_counts(text) for text in texts
    ]


def test_forest_enforces_monotonic_constraints_and_fits_unconstrained_features():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    labels = (
        np.sin(8 * x[:, 0]) + np.sin(8 * x[:, 1]) + 4 * np.abs(x[:, 2] - 0.5) > 1.2
    ).astype(float)
    assert (
        (fit_forest(x[:3000], labels[:3000]).logits(x[3000:]) > 0) == labels[3000:]
    ).mean() > 0.93
    forest = fit_forest(x, labels, [1, -1, 0])
    for feature, sign in ((0, 1), (1, -1)):
        sweeps = np.repeat(x[:200], 50, axis=0)
        sweeps[:, feature] = np.tile(np.linspace(0, 1, 50), 200)
        deltas = sign * np.diff(forest.logits(sweeps).reshape(200, 50))
        assert deltas.min() >= -1e-12 and deltas.max() > 0


def test_forest_sql_logits_match_numpy(spark):
    x = np.random.default_rng(1).normal(size=(300, 2))
    forest = fit_forest(x, (x[:, 0] * x[:, 1] > 0).astype(float))
    scored = table(spark, "a double, b double", x.tolist()).selectExpr(
        "a", forest.logit_sql(["a", "b"])
    )
    assert_same_rows(scored, zip(x[:, 0].tolist(), forest.logits(x).tolist()))


def test_calibration_recovers_true_weight_and_bias():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(20_000, 1)) * 10
    calibrator = calibrate(
        scores, (rng.random(20_000) < sigmoid(0.2 * scores[:, 0] - 1)).astype(float)
    )
    assert abs(calibrator.weights[0] - 0.2) < 0.01 and abs(calibrator.bias + 1) < 0.06


def test_drops_held_out_low_quality_documents_despite_label_noise(spark):
    rng = random.Random(0)
    docs = make_docs(
        spark,
        [
            (i, (junk if i % 5 == 0 else prose)(rng, rng.randint(60, 300)))
            for i in range(800)
        ],
    )
    labels = table(
        spark,
        SCHEMAS["labels"],
        [(i, int((i % 5 != 0) != (i % 37 == 1)), 0) for i in range(500)],
    )
    filtered = drop_low_quality(docs, fit_quality_rules(docs, labels))
    assert filtered.columns == docs.columns
    assert {row.doc_id for row in filtered.where("doc_id >= 500").collect()} == {
        i for i in range(500, 800) if i % 5
    }


def test_sample_is_bounded_and_ignores_null_conflicting_and_unknown_labels(spark):
    docs = make_docs(spark, [(i, "text") for i in (1, 1, 2, 3, 4, 5, None)])
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (5, 1),
        (9, 1),
        (None, 1),
    ]
    labels = table(spark, "doc_id long, quality int", label_rows)
    assert sorted(
        collect_labelled_sample(docs, docs.n_chars, labels, "quality", 10)[
            "doc_id"
        ].to_pylist()
    ) == [1, 4, 5]
    assert len(collect_labelled_sample(docs, docs.n_chars, labels, "quality", 2)) == 2


def test_applies_only_base_rules_to_edge_case_rows_without_labels(spark):
    rng = random.Random(1)
    half_repeated = " ".join(
        f"w{i}" for i in [*range(25), *range(25), *range(100, 150)]
    )
    passing = [prose(rng, 50), half_repeated, " ".join(f"w{i}" for i in range(300_000))]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(rng, 49), half_repeated[:-5], *passing]),
        (None, passing[0]),
        (0, None),
    ]
    docs = with_clashing_columns(make_docs(spark, rows), "record", "kept")
    model = fit_quality_rules(docs, table(spark, SCHEMAS["labels"], []))
    scored = score_quality(docs, model).select(
        "doc_id", *REPORTED_COUNTS, "base_failed", "kept", "record"
    )
    assert_same_rows(
        scored,
        [
            (i, *compute_expected_counts(t), t not in passing, t in passing, "mine")
            for i, t in rows
        ],
    )
    assert score_quality(make_docs(spark, []), model).collect() == []
