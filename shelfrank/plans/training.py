"""Plans for training and comparing models on the review history."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import comparison, experiments, refresh, training
from shelfrank.model.als import TrainingSet
from shelfrank.model.baseline import fit_baseline
from shelfrank.model.params import IMPLICIT_PARAMS
from shelfrank.model.recommend import recommend_top_n
from shelfrank.operators.indexing import count_ratings, union_sides
from shelfrank.operators.reviews import with_event_time, rated_pairs
from shelfrank.operators.splits import TRAIN, split_ratings
from shelfrank.plans.events import merge_latest_ratings
from shelfrank.plans.inputs import (
    RATINGS_CTE,
    export_reviews_csv,
    ratings,
    raw_reviews,
    load_saved_model,
)
from shelfrank.sources.models import read_metrics, save_model
from shelfrank.sources.review_csv import read_reviews_csv
from shelfrank.workspace import work_folder


def train_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a CSV export of all reviews and return the top five products for each user in the model."""
    reviews = read_reviews_csv(spark, export_reviews_csv(spark, data_dir))
    run = training.train_recommender(
        reviews, training.TrainingPaths.under(work_folder(spark, "training"))
    )
    return run.recommendations.selectExpr(
        "user_id", "rank", "product_id", "float(prediction) AS prediction"
    )


def training_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, and return the contents of the run's metrics file."""
    work_dir = work_folder(spark, "training")
    paths = training.TrainingPaths(
        model=f"{work_dir}/model", metrics=f"{work_dir}/metrics.json"
    )
    training.train_recommender(raw_reviews(spark, data_dir), paths)
    return read_metrics(spark, paths.metrics)


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, train and ingest in one run, and summarize the outputs."""
    outputs = refresh.run_refresh(
        spark, export_reviews_csv(spark, data_dir), work_folder(spark, "refresh")
    )
    return refresh.summarize_refresh(spark, outputs)


def fit_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train split and return the factor vector and rating count for each user and product."""
    dataset = TrainingSet.of(
        split_ratings(ratings(spark, data_dir).drop("review_id", "review_time"))
    )
    model = dataset.fit()
    train_ratings = dataset.ratings.where(TRAIN)
    return union_sides(
        model.users().join(count_ratings(train_ratings, "user_index"), "user_index"),
        model.products().join(
            count_ratings(train_ratings, "product_index"), "product_index"
        ),
        "ratings",
        "features",
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train split and predict each validation and test rating that can be scored."""
    dataset = TrainingSet.of(
        split_ratings(ratings(spark, data_dir).drop("review_time"))
    )
    return training.predict_holdout(dataset, dataset.fit()).selectExpr(
        "review_id",
        "user_id",
        "product_id",
        "split",
        "score",
        "float(prediction) AS prediction",
    )


def predictions_with_baseline_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every holdout rating with the factor model, falling back to the baseline if either ID is unknown."""
    dataset = TrainingSet.of(
        split_ratings(ratings(spark, data_dir).drop("review_time"))
    )
    return training.predict_all_holdout(dataset).select(
        "review_id", "split", "score", "prediction", "source"
    )


def retrain_with_logged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on reviews merged with the event log, and return its holdout predictions."""
    latest_ratings = merge_latest_ratings(spark, data_dir)
    return training.retrain(latest_ratings, work_folder(spark, "model")).selectExpr(
        "user_id", "product_id", "split", "score", "float(prediction) AS prediction"
    )


def tune_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search two ranks and three regularization values, and save the model with the lowest validation error."""
    return experiments.tune_model(ratings(spark, data_dir), work_folder(spark, "model"))


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest yearly retraining by evaluating each year with a model trained on all previous years."""
    return experiments.backtest(with_event_time(ratings(spark, data_dir)))


def promote_better_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a working copy of the saved model with a newly trained one if that lowers validation error."""
    model_path = save_model(
        load_saved_model(spark, data_dir), work_folder(spark, "model")
    ).require_saved()
    return experiments.promote_if_better(ratings(spark, data_dir), model_path)


def warm_start_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on current ratings starting from the saved product vectors, and return loss and error per iteration."""
    product_vectors = load_saved_model(spark, data_dir).products()
    return experiments.refit_from(
        ratings(spark, data_dir), product_vectors, work_folder(spark, "vectors")
    )


def implicit_feedback_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviews as implicit feedback, ignoring scores, and return each user's top five unseen products."""
    dataset = TrainingSet.of(
        rated_pairs(split_ratings(ratings(spark, data_dir)).where(TRAIN))
    )
    model = dataset.fit(IMPLICIT_PARAMS, where="true")
    recommendations = recommend_top_n(
        model.users(), model.products(), exclude=dataset.ratings
    )
    return recommendations.selectExpr(
        "user_id", "rank", "product_id", "float(prediction) AS affinity"
    )


def compare_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hit rates on each user's last product for popularity, neighborhood, and explicit and implicit ALS."""
    return comparison.compare_recommenders(with_event_time(ratings(spark, data_dir)))


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global mean plus a regularized bias for each user and product."""
    return fit_baseline(ratings(spark, data_dir)).by_id()


_BASELINE_ITERATION = """
products_{now} AS MATERIALIZED (
    SELECT product_id, count(*) AS n, sum(score - mean - shift) / (count(*) + 10) AS shift
    FROM centred JOIN users_{before} USING (user_id) GROUP BY product_id
),
users_{now} AS MATERIALIZED (
    SELECT user_id, count(*) AS n, sum(score - mean - shift) / (count(*) + 10) AS shift
    FROM centred JOIN products_{now} USING (product_id) GROUP BY user_id
)"""

BIAS_BASELINE_SQL = f"""
WITH {RATINGS_CTE},
centred AS MATERIALIZED (SELECT user_id, product_id, score, avg(score) OVER () AS mean FROM ratings),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS shift FROM centred),
{",".join(_BASELINE_ITERATION.format(before=i, now=i + 1) for i in range(10))}
SELECT side, id, n AS ratings, shift + (SELECT max(mean) FROM centred) AS baseline
FROM (SELECT 'user', * FROM users_10 UNION ALL SELECT 'product', * FROM products_10) AS offsets(side, id, n, shift)
"""
