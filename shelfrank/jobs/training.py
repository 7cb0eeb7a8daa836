"""Training job that builds a saved model, a recommendation store and metrics from reviews."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from shelfrank.model.als import TrainingSet
from shelfrank.model.baseline import fit_baseline
from shelfrank.model.evaluate import rmse
from shelfrank.model.factors import FactorModel, score_indexed, score_pairs
from shelfrank.model.params import AlsParams
from shelfrank.model.recommend import recommend_lists
from shelfrank.operators.lists import LIST_LENGTH
from shelfrank.operators.reviews import clean_reviews, limit_reviews
from shelfrank.operators.splits import HELD_OUT, TRAIN, split_ratings
from shelfrank.sources.models import save_model, write_metrics
from shelfrank.sources.store import write_recommendations
from shelfrank.workspace import run_concurrently, materialize


@dataclass(frozen=True)
class TrainingPaths:
    """Output paths of a training run. Recommendations are skipped if ``store`` is not set."""

    model: str
    metrics: str
    store: str | None = None

    @classmethod
    def under(cls, base_dir: str) -> "TrainingPaths":
        return cls(
            f"{base_dir}/model",
            f"{base_dir}/metrics.json",
            f"{base_dir}/recommendations",
        )


@dataclass(frozen=True)
class TrainingRun:
    """Result of a training run: the fitted model, the saved metrics and the store's ranked recommendations."""

    model: FactorModel
    metrics: dict[str, Any]
    recommendations: DataFrame | None


def train_recommender(
    reviews: DataFrame,
    paths: TrainingPaths,
    params: AlsParams = AlsParams(),
    top_n: int = LIST_LENGTH,
    limit: int = 0,
    split_method: str = "hash",
) -> TrainingRun:
    """Clean, index and split the reviews, fit on the train split, and overwrite all three outputs.

    A positive ``limit`` uses only the first ``limit`` ratings in file order. Every user in the model
    gets recommendations, which may include products they have already rated. A failure to save the
    model is recorded in the metrics and does not fail the run; an empty training set does.
    """
    if top_n < 1:
        raise ValueError(f"top_n must be at least 1, but is {top_n}")
    spark = reviews.sparkSession
    ratings = split_ratings(
        limit_reviews(clean_reviews(reviews), limit), method=split_method
    )
    dataset = TrainingSet.of(ratings.select("user_id", "product_id", "score", "split"))
    model = dataset.fit(params)

    recommendations, save_result, error_metrics, counts = run_concurrently(
        spark,
        lambda: rebuild_store(model, paths.store, top_n) if paths.store else None,
        lambda: save_model(model, paths.model),
        lambda: holdout_errors(dataset, model),
        lambda: dataset.stats().first().asDict(),
    )
    hyperparams = {
        name: getattr(params, name) for name in ("rank", "max_iter", "reg_param")
    }
    save_status = {
        "model_path": save_result.path,
        "model_saved": save_result.saved,
        "model_save_error": save_result.error,
    }
    metrics = counts | hyperparams | {"top_n": top_n} | save_status | error_metrics
    write_metrics(spark, metrics, paths.metrics)
    return TrainingRun(model, metrics, recommendations)


def rebuild_store(
    model: FactorModel, store_path: str, top_n: int = LIST_LENGTH
) -> DataFrame:
    """Overwrite the store with every known user's top-N products, and return them with predictions."""
    recommendations = materialize(
        recommend_lists(model.users(), model.products(), top_n)
    )
    write_recommendations(recommendations, store_path)
    exploded = recommendations.selectExpr(
        "user_id", "predictions", "posexplode(recommendations) AS (place, product_id)"
    )
    return exploded.selectExpr(
        "user_id", "place + 1 AS rank", "product_id", "predictions[place] AS prediction"
    )


def predict_holdout(dataset: TrainingSet, model: FactorModel) -> DataFrame:
    """Return the validation and test ratings that the model can score, with a ``prediction`` column."""
    return score_indexed(dataset.ratings.where(HELD_OUT), model)


def predict_all_holdout(
    dataset: TrainingSet, params: AlsParams = AlsParams()
) -> DataFrame:
    """Fit ALS and the baseline on the train split, and predict every validation and test rating.

    ``source`` is ``factors`` if both ids were seen in training, or ``baseline`` for cold-start rows.
    """
    model, baseline = run_concurrently(
        dataset.ratings.sparkSession,
        lambda: dataset.fit(params),
        lambda: fit_baseline(dataset.ratings.where(TRAIN)),
    )
    return baseline.score(
        score_pairs(dataset.ratings.where(HELD_OUT), model)
    ).selectExpr(
        "* EXCEPT (prediction, baseline)",
        "coalesce(prediction, baseline) AS prediction",
        "if(prediction IS NULL, 'baseline', 'factors') AS source",
    )


def holdout_errors(dataset: TrainingSet, model: FactorModel) -> dict[str, Any]:
    """Return ``<split>_rmse`` and ``<split>_scored`` for validation and test; RMSE is None if nothing was scored."""
    metrics = {
        "validation_rmse": None,
        "test_rmse": None,
        "validation_scored": 0,
        "test_scored": 0,
    }
    for row in rmse(predict_holdout(dataset, model), "split").collect():
        metrics |= {f"{row.split}_rmse": row.rmse, f"{row.split}_scored": row.scored}
    return metrics


def retrain(
    ratings: DataFrame, model_path: str, params: AlsParams = AlsParams()
) -> DataFrame:
    """Fit on already cleaned ratings, overwrite the saved model, and return the holdout predictions."""
    dataset = TrainingSet.of(
        split_ratings(ratings.select("user_id", "product_id", "score"))
    )
    model = dataset.fit(params)
    save_model(model, model_path).require_saved()
    return predict_holdout(dataset, model)
