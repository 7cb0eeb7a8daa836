"""Tests for health checks and offline recommender comparison, using synthetic ratings with known results."""

import pytest

from shelfrank.functions.times import SECONDS_PER_DAY
from shelfrank.jobs.comparison import compare_recommenders
from shelfrank.model.params import AlsParams
from shelfrank.operators import monitoring
from shelfrank.operators.reviews import clean_reviews, with_event_time
from tests.helpers import RATINGS_SCHEMA, assert_same_rows, make_reviews, table

TIMESTAMPED_RATINGS_SCHEMA = f"{RATINGS_SCHEMA}, event_time bigint"


def test_rating_concentration_for_uniform_users_and_skewed_products(spark):
    ratings_df = table(
        spark, RATINGS_SCHEMA, [(f"u{i}", "hit" if i else "flop", 5) for i in range(10)]
    )
    expected = [("user", 10, 10, 1.0, 0.1, 0.0), ("product", 2, 10, 0.5, 0.9, 0.4)]
    assert_same_rows(monitoring.rating_concentration(ratings_df), expected)


def test_review_bursts_flags_rater_spike_but_not_steady_traffic_or_single_user_spam(
    spark,
):
    baseline = [
        (f"u{i}", "p", 5, day * SECONDS_PER_DAY) for day in range(60) for i in range(2)
    ]
    spike = [(f"angry{i}", "p", 1, 40 * SECONDS_PER_DAY) for i in range(6)]
    spam = [("noisy", "p", 1, 30 * SECONDS_PER_DAY)] * 50
    bursts = monitoring.review_bursts(
        table(spark, TIMESTAMPED_RATINGS_SCHEMA, baseline + spike + spam)
    )
    assert_same_rows(
        bursts.selectExpr("unix_date(day)", "raters", "mean_score", "usual"),
        [(40, 8, 2.0, 57 / 28)],
    )


def test_review_bursts_flags_only_spikes_in_first_weeks_of_high_volume_product(spark):
    days = {"steady": range(60), "launched_later": range(30, 60), "spiked": range(60)}
    rows = [
        (f"u{i}", name, 5, day * SECONDS_PER_DAY)
        for name in days
        for day in days[name]
        for i in range(100)
    ]
    spike = [(f"fan{i}", "spiked", 5, 10 * SECONDS_PER_DAY) for i in range(41)]
    bursts = monitoring.review_bursts(
        table(spark, TIMESTAMPED_RATINGS_SCHEMA, rows + spike)
    )
    assert_same_rows(
        bursts.selectExpr("product_id", "unix_date(day)", "raters", "usual"),
        [("spiked", 10, 141, 100.0)],
    )


def test_rating_drift_requires_both_periods_and_nonzero_variance(spark):
    history = [
        ("u", "worse", 5),
        ("u", "worse", 4),
        ("u", "flat", 3),
        ("u", "flat", 3),
        ("u", "gone", 1),
    ]
    live = [
        ("u", "worse", 1),
        ("u", "worse", 2),
        ("u", "flat", 3),
        ("u", "flat", 3),
        ("u", "new", 1),
    ]
    drift = monitoring.rating_drift(
        table(spark, RATINGS_SCHEMA, history), table(spark, RATINGS_SCHEMA, live)
    )
    assert_same_rows(
        drift,
        [("worse", 2, 4.5, 2, 1.5, -3 / 0.5**0.5), ("flat", 2, 3.0, 2, 3.0, None)],
    )


def test_personalized_methods_hit_holdout_in_all_cohorts_and_popularity_only_in_largest(
    spark,
):
    cohort_sizes = {"big": 120, "small": 40}
    rows = [
        (f"{cohort}{user}", f"{cohort}{(user + step) % 4}", "5", str(step))
        for cohort, num_users in cohort_sizes.items()
        for user in range(num_users)
        for step in range(4)
    ]
    edge_cases = [
        ("once", "big0", "1", "7"),
        ("big0", "small0", "5", "yesterday"),
        (None, "big0", "5", "9"),
        rows[0],
    ]
    timestamped_df = with_event_time(
        clean_reviews(make_reviews(spark, rows + edge_cases))
    )
    metrics_df = compare_recommenders(
        timestamped_df, 1, AlsParams(2, 2), AlsParams(2, 6, implicit=True, alpha=5)
    )
    report = {row.method: row for row in metrics_df.collect()}

    assert len(report) == 4 and {row.users for row in report.values()} == {160}
    assert report["popular"][2:] == (0.75, 0.75, 4)
    assert report["implicit_factors"][2:] == report["neighbors"][2:] == (1.0, 1.0, 8)


def test_explicit_factors_rank_by_rating_and_hits_are_scored_by_reciprocal_rank(spark):
    def make_history(user: str, *products: str) -> list[tuple]:
        scores = {"great": "5", "poor": "1"}
        return [
            (user, product, scores.get(product, "3"), str(time))
            for time, product in enumerate(products)
        ]

    rows = [
        row
        for i in range(30)
        for row in make_history(f"critic{i}", "a", ("great", "fair", "poor")[i % 3])
    ]
    rows += [
        row
        for holdout in ("great", "fair", "poor")
        for row in make_history(f"buys_{holdout}", "a", "b", holdout)
    ]
    timestamped_df = with_event_time(clean_reviews(make_reviews(spark, rows)))
    metrics_df = compare_recommenders(
        timestamped_df, 2, AlsParams(1, 3), AlsParams(1, 1, implicit=True)
    )
    assert metrics_df.where("method = 'explicit_factors'").first()[1:] == pytest.approx(
        (3, 2 / 3, (1 + 1 / 2) / 3, 2)
    )
