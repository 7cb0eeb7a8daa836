"""Test fold-in, refitting and scoring against NumPy reference implementations."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark import Broadcast

from shelfrank.jobs.experiments import refit_from
from shelfrank.model import baskets
from shelfrank.model.arrays import to_lists
from shelfrank.model.evaluate import rmse
from shelfrank.model.least_squares import sum_equations_by_key, minimize_non_negative
from shelfrank.model.params import AlsParams
from shelfrank.plans import scoring, training
from shelfrank.plans.inputs import ratings, load_saved_model, read_topic_events
from shelfrank.sources.versions import read_replaced_table
from tests.helpers import (
    RATINGS_SCHEMA,
    assert_same_rows,
    by_id,
    fit_nonnegative_ridge,
    collect_sorted_rows,
    table,
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    arrays(float, (4, 7, 6), elements=st.sampled_from([0, 0, 0.01, 0.5, 1, 3, 40])),
    arrays(float, (4, 7), elements=st.integers(-2, 5)),
    st.sampled_from([1e-6, 0.1, 100]),
)
def test_solutions_satisfy_kkt_conditions(fixed_factors, scores, ridge):
    gram_matrices = fixed_factors.transpose(0, 2, 1) @ fixed_factors + ridge * np.eye(6)
    rhs = np.einsum("nri,nr->ni", fixed_factors, scores)
    solutions = minimize_non_negative(gram_matrices, rhs)
    gradients = np.einsum("nij,nj->ni", gram_matrices, solutions) - rhs
    assert (solutions >= 0).all() and (gradients > -1e-6).all()
    assert np.abs(gradients[solutions > 0]).max(initial=0) < 1e-6


def solve_side(observations: list[tuple], fixed_factors: dict) -> dict:
    """Fit a non-negative vector per ID from ``(id, other_id, score)`` rows, scaling the L2 penalty by its row count."""
    grouped = defaultdict(list)
    for id_, other_id, score in observations:
        grouped[id_].append((fixed_factors[other_id], score))
    return {
        id_: fit_nonnegative_ridge(*zip(*rows), ridge=0.1 * len(rows))
        for id_, rows in grouped.items()
    }


@pytest.mark.parametrize("pending", [2, 100])
def test_task_sums_product_equations_from_solved_user_factors_across_batches(
    monkeypatch, pending
):
    monkeypatch.setattr(baskets, "_PENDING_PRODUCTS", pending)
    rng = np.random.default_rng(0)
    product_factors = np.vstack([np.zeros(3), rng.uniform(-0.5, 1, (11, 3))])
    batches, expected = [], defaultdict(float)
    for basket_sizes in ([1], [1] * 20, [2, 5], [1, 12, 1, 3]):
        user_baskets = [
            {
                int(product): rng.uniform(-2, 5, rng.integers(1, 3))
                for product in rng.permutation(12)[:size]
            }
            for size in basket_sizes
        ]
        entries = [
            [
                {"product": p, "n": len(s), "total": s.sum(), "squares": s @ s}
                for p, s in basket.items()
            ]
            for basket in user_baskets
        ]
        batches.append(pa.record_batch({"entries": entries}))
        observations = [
            (user, p, score)
            for user, basket in enumerate(user_baskets)
            for p in basket
            for score in basket[p]
        ]
        user_factors = solve_side(observations, product_factors)
        for user, product, score in observations:
            row = np.append(user_factors[user], score)
            expected[product] += np.append(0.1, np.outer(row, row)[np.triu_indices(4)])

    catalogue = baskets._Catalogue(
        pa.table({"product": range(12), "features": to_lists(product_factors)})
    )
    (summed,) = sum_equations_by_key(
        baskets._build_product_equations(iter(batches), catalogue, AlsParams(rank=3))
    )
    assert sorted(summed["product"].to_pylist()) == sorted(expected)
    for row in summed.to_pylist():
        assert [row["ridge"], *row["moments"]] == pytest.approx(
            expected[row["product"]], abs=1e-4
        )


def test_user_fold_in_returns_optimal_factors(spark, odd_dir, at_any_size):
    model = load_saved_model(spark, odd_dir)
    users = by_id(model.users(), "user_id")
    products = by_id(model.products(), "product_id")
    events = (
        read_topic_events(spark, odd_dir)
        .select("user_id", "product_id", "score")
        .collect()
    )
    events = [
        event
        for event in events
        if event.user_id not in users and event.product_id in products
    ]
    expected = solve_side(events, products)

    actual = scoring.fold_in_new_users(spark, odd_dir).collect()
    assert actual and sorted(row.user_id for row in actual) == sorted(expected)
    for user, count, features, loss in actual:
        errors = [
            score - expected[user] @ products[p] for u, p, score in events if u == user
        ]
        assert count == len(errors)
        assert features == pytest.approx(expected[user], abs=1e-5)
        assert loss == pytest.approx(
            np.square(errors).sum() + 0.1 * count * np.square(expected[user]).sum()
        )


def test_product_fold_in_returns_optimal_factors(spark, odd_dir):
    model = load_saved_model(spark, odd_dir)
    users = by_id(model.users(), "user_id")
    products = by_id(model.products(), "product_id")
    events = (
        read_topic_events(spark, odd_dir)
        .select("product_id", "user_id", "score")
        .collect()
    )
    expected = solve_side(
        [e for e in events if e.user_id in users and e.product_id not in products],
        users,
    )
    actual = by_id(scoring.fold_in_new_products(spark, odd_dir), "product_id")
    assert actual and actual.keys() == expected.keys()
    assert all(
        actual[product] == pytest.approx(expected[product], abs=1e-5)
        for product in actual
    )


def test_refit_matches_reference_als(spark, odd_dir, tmp_path, at_any_size):
    initial_df = load_saved_model(spark, odd_dir).products()
    ratings_df = ratings(spark, odd_dir).select("user_id", "product_id", "score")
    history_df = refit_from(
        ratings_df, initial_df, str(tmp_path), AlsParams(max_iter=3)
    )

    products, expected = by_id(initial_df, "product_id"), []
    observations = [row for row in ratings_df.collect() if row.product_id in products]
    for iteration in (1, 2, 3):
        users = solve_side(observations, products)
        products = solve_side([(p, u, score) for u, p, score in observations], users)
        squared_error = sum(
            (score - users[u] @ products[p]) ** 2 for u, p, score in observations
        )
        penalty = 0.1 * sum(
            users[u] @ users[u] + products[p] @ products[p] for u, p, _ in observations
        )
        expected.append(
            (
                iteration,
                float(squared_error + penalty),
                math.sqrt(squared_error / len(observations)),
            )
        )
    assert_same_rows(history_df, expected, tolerance=1e-6)

    saved_factors = read_replaced_table(spark, str(tmp_path)).collect()
    assert len(saved_factors) == len(users) + len(products)
    for side, id_, features in saved_factors:
        assert features == pytest.approx(
            (users if side == "user" else products)[id_], abs=1e-4
        )


def test_refit_writes_factors_without_reading_unpersisted_broadcast(
    spark, tmp_path, monkeypatch
):
    # An unpersisted broadcast stays readable in local mode, but may not on cluster executors.
    monkeypatch.setattr(Broadcast, "unpersist", Broadcast.destroy)
    ratings_df = table(
        spark, RATINGS_SCHEMA, [("u", "p", 5), ("u", "q", 2), ("v", "p", 4)]
    )
    initial_df = table(
        spark,
        "product_id string, features array<float>",
        [("p", [1.0, 0.5]), ("q", [0.25, 1.0])],
    )
    assert (
        refit_from(
            ratings_df, initial_df, str(tmp_path), AlsParams(rank=2, max_iter=2)
        ).count()
        == 2
    )
    saved_ids_df = read_replaced_table(spark, str(tmp_path)).select("side", "id")
    assert_same_rows(
        saved_ids_df, [("product", "p"), ("product", "q"), ("user", "u"), ("user", "v")]
    )


def test_loss_is_non_increasing_over_ten_iterations(spark, shop_dir):
    history = sorted(training.warm_start_refit(spark, shop_dir).collect())
    assert [row.round_no for row in history] == list(range(1, 11))
    assert all(
        current.loss <= previous.loss for previous, current in zip(history, history[1:])
    )


def test_rmse_counts_unscored_rows_but_excludes_them_from_error(spark):
    scored_df = table(
        spark, "score float, prediction double", [(5, 4), (1, 4), (3, None)]
    )
    assert_same_rows(rmse(scored_df), [(3, 2, math.sqrt(5))])
    assert collect_sorted_rows(rmse(scored_df.where("score = 3"))) == [(1, 0, None)]


@pytest.mark.parametrize("tables", ["shop_dir", "odd_dir"])
def test_error_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    errors = defaultdict(list)
    for row in scoring.score_reviews(spark, data_dir).collect():
        errors[int(row.score)].append(abs(row.score - row.prediction))
    quantiles = sorted(scoring.approx_error_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in quantiles] == [
        (stars, pct) for stars in sorted(errors) for pct in (50, 90, 99)
    ]
    for stars, pct, scored_count, abs_error in quantiles:
        assert scored_count == len(errors[stars])
        ranks = 1 + np.flatnonzero(
            np.isclose(sorted(errors[stars]), abs_error, rtol=0, atol=1e-9)
        )
        assert (
            np.abs(ranks - scored_count * pct / 100).min() <= 1 + 0.005 * scored_count
        )
