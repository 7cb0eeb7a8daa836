"""Tests for model training and related jobs, covering holdout accuracy and written outputs."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from shelfrank.jobs import experiments
from shelfrank.jobs.refresh import run_refresh
from shelfrank.jobs.training import (
    TrainingPaths,
    holdout_errors,
    predict_holdout,
    train_recommender,
)
from shelfrank.model import baskets
from shelfrank.model.als import TrainingSet
from shelfrank.model.evaluate import rmse
from shelfrank.model.factors import FactorModel, drop_cold_start, score_pairs
from shelfrank.model.params import AlsParams
from shelfrank.operators.lists import explode_recommendations
from shelfrank.operators.reviews import with_event_time
from shelfrank.operators.splits import split_ratings
from shelfrank.plans import training
from shelfrank.plans.events import merge_latest_ratings
from shelfrank.plans.inputs import ratings, raw_reviews, load_saved_model
from shelfrank.sources.models import load_model, save_model
from shelfrank.sources.store import read_recommendations
from tests.helpers import (
    PAIRS_SCHEMA,
    RATINGS_SCHEMA,
    assert_same_rows,
    brute_force_top_k,
    by_id,
    fit_nonnegative_ridge,
    make_model,
    get_physical_plan,
    make_low_rank_ratings,
    make_reviews,
    root_mean_square,
    table,
)

FAST_ALS_PARAMS = AlsParams(rank=2, max_iter=4, reg_param=0.01)


class HoldoutSplit:
    """Plain Python reference for a split: training rows and holdout rows, excluding cold-start IDs."""

    def __init__(self, ratings_df):
        self.rows = split_ratings(ratings_df).collect()
        self.train = [row for row in self.rows if row.split == "train"]
        self.users = Counter(row.user_id for row in self.train)
        self.products = Counter(row.product_id for row in self.train)
        self.mean = np.mean([row.score for row in self.train])
        self.scorable = [
            row
            for row in self.rows
            if row.split != "train"
            and row.user_id in self.users
            and row.product_id in self.products
        ]

    def count(self, split: str) -> int:
        return sum(row.split == split for row in self.scorable)

    def baseline(self, split: str) -> float:
        return root_mean_square(
            row.score - self.mean for row in self.scorable if row.split == split
        )


@pytest.fixture(scope="module")
def holdout(spark, shop_dir) -> HoldoutSplit:
    return HoldoutSplit(ratings(spark, shop_dir))


@pytest.fixture(scope="module")
def planted(spark):
    return table(spark, RATINGS_SCHEMA, make_low_rank_ratings())


def test_fitted_vectors_are_non_negative_accurate_and_converged(
    spark, shop_dir, holdout
):
    factors = training.fit_factor_model(spark, shop_dir).collect()
    users, products = (
        {r.id: np.array(r.features) for r in factors if r.side == s}
        for s in ("user", "product")
    )
    assert {r.id: r.ratings for r in factors if r.side == "user"} == holdout.users
    assert {r.id: r.ratings for r in factors if r.side == "product"} == holdout.products
    assert all(len(row.features) == 10 and min(row.features) >= 0 for row in factors)
    train_rmse = root_mean_square(
        r.score - users[r.user_id] @ products[r.product_id] for r in holdout.train
    )
    assert train_rmse < 0.6 * np.std([row.score for row in holdout.train])
    for user, count in holdout.users.most_common()[::100]:
        user_samples = [
            (products[r.product_id], r.score)
            for r in holdout.train
            if r.user_id == user
        ]
        assert users[user] == pytest.approx(
            fit_nonnegative_ridge(*zip(*user_samples), ridge=0.1 * count), abs=1e-2
        )


def test_holdout_predictions_cover_scorable_ratings_and_beat_mean_baseline(
    spark, shop_dir, holdout
):
    predictions = training.holdout_predictions(spark, shop_dir).collect()
    expected = [
        (r.review_id, r.user_id, r.product_id, r.split, r.score)
        for r in holdout.scorable
    ]
    assert_same_rows([row[:5] for row in predictions], expected)
    for split in ("validation", "test"):
        split_rmse = root_mean_square(
            row.score - row.prediction for row in predictions if row.split == split
        )
        assert split_rmse <= 0.9 * holdout.baseline(split)


@pytest.mark.parametrize("tables", ["shop_dir", "odd_dir"])
def test_cold_start_predictions_fall_back_to_bias_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    split = HoldoutSplit(ratings(spark, data_dir))
    user_bias = Counter()
    for _ in range(10):
        product_bias = Counter()
        for _, user, product, score, *_ in split.train:
            product_bias[product] += (score - split.mean - user_bias[user]) / (
                split.products[product] + 10
            )
        user_bias = Counter()
        for _, user, product, score, *_ in split.train:
            user_bias[user] += (score - split.mean - product_bias[product]) / (
                split.users[user] + 10
            )
    scorable_ids = {row.review_id for row in split.scorable}
    expected = {
        row.review_id: split.mean
        + user_bias[row.user_id]
        + product_bias[row.product_id]
        for row in split.rows
        if row.split != "train" and row.review_id not in scorable_ids
    }

    predictions = training.predictions_with_baseline_fallback(spark, data_dir).collect()
    assert sorted(
        row.review_id for row in predictions if row.source == "factors"
    ) == sorted(scorable_ids)
    assert {
        row.review_id: row.prediction for row in predictions if row.source == "baseline"
    } == pytest.approx(expected)


def test_metrics_report_counts_hyperparameters_and_rmse(spark, shop_dir, holdout):
    (metrics,) = training.training_run_metrics(spark, shop_dir).collect()
    distinct_counts = [
        len({row[column] for row in holdout.rows})
        for column in ("user_id", "product_id")
    ]
    assert metrics[:7] == (len(holdout.rows), *distinct_counts, 10, 10, 0.1, 5)
    assert (metrics.model_saved, metrics.model_save_error) == (True, None)
    assert (
        load_model(spark, metrics.model_path).user_labels.count()
        == metrics.distinct_users
    )
    for split in ("validation", "test"):
        assert metrics[f"{split}_scored"] == holdout.count(split)
        assert metrics[f"{split}_rmse"] <= 0.9 * holdout.baseline(split)


def test_recommends_five_personalized_highly_rated_products_per_training_user(
    spark, shop_dir, holdout
):
    recommendations = sorted(training.train_recommender(spark, shop_dir).collect())
    assert [row[:2] for row in recommendations] == [
        (user, rank) for user in sorted(holdout.users) for rank in range(1, 6)
    ]
    scores_by_product = defaultdict(list)
    for row in holdout.train:
        scores_by_product[row.product_id].append(row.score)
    assert (
        np.mean([np.mean(scores_by_product[row.product_id]) for row in recommendations])
        > holdout.mean
    )
    assert len({row.product_id for row in recommendations if row.rank == 1}) > 1


def test_training_overwrites_outputs_consistently(spark, odd_dir, tmp_path):
    paths = TrainingPaths.under(str(tmp_path))
    first_run = train_recommender(
        raw_reviews(spark, odd_dir),
        paths,
        FAST_ALS_PARAMS,
        limit=50,
        split_method="random",
    )
    assert first_run.metrics["rows"] == 50
    second_run = train_recommender(
        raw_reviews(spark, odd_dir), paths, AlsParams(rank=3, max_iter=2), top_n=3
    )

    model = load_model(spark, paths.model)
    expected = brute_force_top_k(
        by_id(model.users(), "user_id"), by_id(model.products(), "product_id"), 3
    )
    assert_same_rows(second_run.recommendations, expected)
    assert_same_rows(
        explode_recommendations(read_recommendations(spark, paths.store)),
        [r[:3] for r in expected],
    )
    assert json.loads(Path(paths.metrics).read_text()) == second_run.metrics


def test_training_continues_when_model_save_fails(spark, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    paths = TrainingPaths(
        *(str(tmp_path / name) for name in ("file/model", "metrics.json", "store"))
    )
    train_recommender(
        make_reviews(spark, [("u", "p", "5", "1")]), paths, FAST_ALS_PARAMS
    )
    metrics = json.loads(Path(paths.metrics).read_text())
    assert metrics["model_saved"] is False and metrics["model_save_error"]
    assert (metrics["test_rmse"], metrics["test_scored"]) == (None, 0)
    assert_same_rows(read_recommendations(spark, paths.store), [("u", ["p"])])


def test_predictions_and_rmse_match_mllib(planted):
    dataset = TrainingSet.of(planted)
    als = ALS(
        rank=2,
        maxIter=2,
        userCol="user_index",
        itemCol="product_index",
        ratingCol="score",
    )
    als = (
        als.setNumBlocks(1)
        .setColdStartStrategy("drop")
        .fit(dataset.ratings.where("user_id <> 'u0'"))
    )
    model = FactorModel(
        2,
        dataset.users.drop("ratings"),
        als.userFactors.withColumnRenamed("id", "user_index"),
        dataset.products.drop("ratings"),
        als.itemFactors.withColumnRenamed("id", "product_index"),
    )
    actual_df = drop_cold_start(score_pairs(planted, model))
    mllib_df = als.transform(dataset.ratings)
    assert_same_rows(actual_df.select(*mllib_df.columns), mllib_df, tolerance=1e-5)
    assert rmse(actual_df).first().rmse == pytest.approx(
        RegressionEvaluator(labelCol="score").evaluate(mllib_df), rel=1e-5
    )


@pytest.mark.parametrize(
    "params", [AlsParams(max_iter=3), AlsParams(max_iter=3, implicit=True, alpha=10)]
)
def test_small_and_large_data_code_paths_fit_same_factors(
    spark, shop_dir, request, params
):
    dataset = TrainingSet.of(split_ratings(ratings(spark, shop_dir)))
    small = dataset.fit(params)
    request.getfixturevalue("as_if_large")
    large = dataset.fit(params)
    for side in ("user_factors", "product_factors"):
        small_rows, large_rows = (
            [(row[0], *row[1]) for row in getattr(model, side).collect()]
            for model in (small, large)
        )
        assert_same_rows(small_rows, large_rows, tolerance=1e-4)


def test_fit_evaluates_input_once_and_holdout_scoring_uses_two_joins(spark, planted):
    rows_evaluated = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_evaluation(_):
        rows_evaluated.add(1)
        return True

    dataset = TrainingSet.of(split_ratings(planted.where(count_evaluation("score"))))
    assert (
        get_physical_plan(predict_holdout(dataset, dataset.fit(FAST_ALS_PARAMS))).count(
            "Join"
        )
        == 2
    )
    assert rows_evaluated.value == planted.count()


def test_fit_is_accurate_with_hot_product_keys(spark, as_if_large):
    ratings_df = table(
        spark, RATINGS_SCHEMA, make_low_rank_ratings(users=500, products=12)
    )
    dataset = TrainingSet.of(split_ratings(ratings_df))
    metrics = holdout_errors(
        dataset, dataset.fit(AlsParams(rank=2, max_iter=3, reg_param=0.01))
    )
    assert metrics["test_rmse"] < 0.5 * HoldoutSplit(ratings_df).baseline("test")


def test_implicit_fit_recommends_products_from_same_cluster(spark, at_any_size):
    pairs = [
        (f"u{u}", f"p{p}")
        for u in range(400)
        for p in range(12)
        if u % 2 == p % 2 and u % 12 != p
    ]
    model = TrainingSet.of(table(spark, PAIRS_SCHEMA, pairs)).fit(
        AlsParams(2, 4, implicit=True, alpha=5), "true"
    )
    users = by_id(model.users(), "user_id")
    products = by_id(model.products(), "product_id")
    recommendations = brute_force_top_k(users, products, 1, set(pairs))
    assert {user: product for user, _, product, _ in recommendations} == {
        f"u{u}": f"p{u % 12}" for u in range(400)
    }


def test_implicit_recommendations_exclude_training_pairs_and_beat_random_baseline(
    spark, shop_dir, holdout
):
    recommendations = sorted(
        training.implicit_feedback_recommender(spark, shop_dir).collect()
    )
    assert [row[:2] for row in recommendations] == [
        (user, rank) for user in sorted(holdout.users) for rank in range(1, 6)
    ]
    top_k_pairs, train_pairs, holdout_pairs = (
        {(r.user_id, r.product_id) for r in rows}
        for rows in (recommendations, holdout.train, holdout.scorable)
    )
    assert len(top_k_pairs - train_pairs) == len(recommendations)
    num_rated = Counter(user for user, _ in train_pairs)
    assert len(top_k_pairs & holdout_pairs) >= 3 * sum(
        5 / (len(holdout.products) - num_rated[user]) for user, _ in holdout_pairs
    )


@pytest.mark.parametrize(
    "setting", [{"rank": 0}, {"max_iter": 0}, {"reg_param": -1}, {"alpha": 0}]
)
def test_rejects_invalid_hyperparameters(setting):
    with pytest.raises(ValueError):
        AlsParams(**setting)


def test_tuning_selects_lowest_validation_rmse(spark, shop_dir, holdout):
    trials = {
        row[:2]: row for row in training.tune_factor_model(spark, shop_dir).collect()
    }
    assert sorted(trials) == [
        (rank, reg) for rank in (5, 10) for reg in (0.01, 0.1, 0.3)
    ]
    best_trial = min(trials.values(), key=lambda row: row.validation_rmse)
    assert all(
        row.chosen == (row is best_trial) == (row.test_rmse is not None)
        for row in trials.values()
    )
    assert {row.validation_scored for row in trials.values()} == {
        holdout.count("validation")
    }
    assert all(
        trials[rank, 0.3].train_rmse > trials[rank, 0.1].train_rmse for rank in (5, 10)
    )
    assert best_trial.test_rmse <= 0.9 * holdout.baseline("test")


def test_tuning_without_validation_ratings_saves_the_simplest_model(spark, tmp_path):
    ratings_df = table(spark, RATINGS_SCHEMA, [("u", "p", 5)])
    report_df = experiments.tune_model(
        ratings_df, str(tmp_path), (3, 2), (0.1, 0.5), AlsParams(max_iter=1)
    )
    assert [row[:3] for row in report_df.where("chosen").collect()] == [(2, 0.5, 0)]
    assert load_model(spark, str(tmp_path)).rank == 2


def test_tuning_reuses_baskets_across_fits(planted, tmp_path):
    with patch.object(
        baskets, "_to_baskets", wraps=baskets._to_baskets
    ) as to_baskets_spy:
        report_df = experiments.tune_model(
            planted, str(tmp_path), (2, 3), (0.1,), AlsParams(max_iter=2)
        )
    assert report_df.count() == 2 and to_baskets_spy.call_count == 1


def test_backtest_trains_only_on_prior_years(spark, shop_dir):
    rows_by_year = defaultdict(list)
    for row in with_event_time(ratings(spark, shop_dir)).collect():
        rows_by_year[datetime.fromtimestamp(row.event_time, timezone.utc).year].append(
            row
        )
    report = sorted(training.backtest_by_year(spark, shop_dir).collect())
    assert [row.test_year for row in report] == sorted(rows_by_year)[1:]
    for test_year, *metrics, _ in report:
        train_rows = [
            row
            for year in rows_by_year
            if year < test_year
            for row in rows_by_year[year]
        ]
        users, products = {row.user_id for row in train_rows}, {
            row.product_id for row in train_rows
        }
        scores = [
            row.score
            for row in rows_by_year[test_year]
            if row.user_id in users and row.product_id in products
        ]
        baseline_rmse = root_mean_square(
            scores - np.mean([row.score for row in train_rows])
        )
        assert metrics == pytest.approx(
            [len(train_rows), len(rows_by_year[test_year]), len(scores), baseline_rmse]
        )
    assert report[-1].rmse < report[-1].baseline_rmse


def test_retraining_includes_logged_events(spark, shop_dir):
    merged = HoldoutSplit(merge_latest_ratings(spark, shop_dir))
    predictions = training.retrain_with_logged_events(spark, shop_dir).collect()
    assert_same_rows(
        [r[:4] for r in predictions],
        [(r.user_id, r.product_id, r.split, r.score) for r in merged.scorable],
    )
    baseline_rmse = root_mean_square(row.score - merged.mean for row in predictions)
    assert (
        root_mean_square(row.score - row.prediction for row in predictions)
        <= 0.9 * baseline_rmse
    )


def test_promotion_compares_on_ratings_scorable_by_both_models(
    spark, shop_dir, holdout
):
    saved_model = load_saved_model(spark, shop_dir)
    users = by_id(saved_model.users(), "user_id")
    products = by_id(saved_model.products(), "product_id")
    common_rows = [
        r
        for r in holdout.scorable
        if r.split == "validation" and r.user_id in users and r.product_id in products
    ]
    baseline_rmse = root_mean_square(r.score - holdout.mean for r in common_rows)
    saved_rmse = root_mean_square(
        r.score - users[r.user_id] @ products[r.product_id] for r in common_rows
    )

    (decision,) = training.promote_better_model(spark, shop_dir).collect()
    assert decision[:3] == pytest.approx((len(common_rows), baseline_rmse, saved_rmse))
    assert decision.new_rmse <= 0.9 * baseline_rmse
    assert decision.promoted == (decision.new_rmse < decision.saved_rmse)


def test_promotes_model_only_when_rmse_improves(spark, planted, tmp_path):
    path = str(tmp_path)
    save_model(
        make_model(
            spark, {f"u{i}": [1] for i in range(60)}, {f"p{i}": [1] for i in range(40)}
        ),
        path,
    )
    assert (
        experiments.promote_if_better(planted, path, FAST_ALS_PARAMS).first().promoted
    )
    assert (
        not experiments.promote_if_better(planted, path, AlsParams(3, 1, reg_param=9))
        .first()
        .promoted
    )
    assert load_model(spark, path).rank == FAST_ALS_PARAMS.rank
    decisions = [
        json.loads(file.read_text())
        for file in sorted(tmp_path.glob("*/decision.json"))
    ]
    assert [decision["promoted"] for decision in decisions] == [True, False]
    assert decisions[1]["saved_rmse"] == pytest.approx(decisions[0]["new_rmse"])


def test_refresh_totals_reconcile_with_source_reviews(spark, shop_dir, holdout):
    (totals,) = training.end_to_end_refresh(spark, shop_dir).collect()
    is_number = re.compile(
        r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    ).fullmatch
    scores = [
        int(Decimal(row.score))
        for row in raw_reviews(spark, shop_dir).collect()
        if row.user_id
        and row.product_id
        and is_number(row.score or "")
        and is_number(row.review_time or "")
    ]
    assert totals[:3] == (len(scores), len(scores), sum(scores))
    assert totals[3:6] == (
        len(holdout.rows),
        len(holdout.users),
        5 * len(holdout.users),
    )
    assert all(
        totals[f"{split}_rmse"] <= 0.9 * holdout.baseline(split)
        for split in ("validation", "test")
    )


def test_refresh_stops_at_the_first_failure(spark, tmp_path):
    csv_path = tmp_path / "reviews.csv"
    output_dir = tmp_path / "out"
    with pytest.raises(FileNotFoundError):
        run_refresh(spark, str(csv_path), str(output_dir))
    assert not output_dir.exists()
    csv_path.write_text("UserId,ProductId,Score,Time\nu,p,9,1\n")
    with pytest.raises(ValueError, match="no ratings to train on"):
        run_refresh(spark, str(csv_path), str(output_dir))
    assert [child.name for child in output_dir.iterdir()] == ["topic"]
