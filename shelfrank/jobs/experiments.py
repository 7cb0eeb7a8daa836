"""Jobs that compare models: tuning, backtesting, refitting and promotion."""

import itertools
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.times import utc_day
from shelfrank.model.als import TrainingSet
from shelfrank.model.alternating import create_als_solver
from shelfrank.model.evaluate import rmse, root_mean_squared_error
from shelfrank.model.factors import (
    FactorModel,
    drop_cold_start,
    score_indexed,
    score_pairs,
)
from shelfrank.model.params import AlsParams
from shelfrank.operators.indexing import union_sides
from shelfrank.operators.skew import join_lookup
from shelfrank.operators.splits import TRAIN, split_ratings
from shelfrank.sources import models
from shelfrank.sources.tables import create_small_table
from shelfrank.sources.versions import VersionedTable
from shelfrank.workspace import run_concurrently

TUNED_RANKS = (5, 10)
TUNED_REG_PARAMS = (0.01, 0.1, 0.3)

TUNING_SCHEMA = (
    "rank int, reg_param double, validation_scored bigint, train_rmse double,"
    " validation_rmse double, test_rmse double, chosen boolean"
)
BACKTEST_SCHEMA = (
    "test_year int, train_ratings bigint, test_ratings bigint, scored bigint,"
    " baseline_rmse double, rmse double"
)
DECISION_SCHEMA = "compared bigint, baseline_rmse double, saved_rmse double, new_rmse double, promoted boolean"
CONVERGENCE_SCHEMA = "round_no int, loss double, rmse double"
VECTORS_SCHEMA = "side string, id string, features array<float>"

_RATING = ("user_id", "product_id", "score")


def tune_model(
    ratings: DataFrame,
    model_path: str,
    ranks: Sequence[int] = TUNED_RANKS,
    reg_params: Sequence[float] = TUNED_REG_PARAMS,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Run a grid search, save the model with the lowest validation RMSE, and return all trial metrics.

    Ties go to the simpler model: the lower rank, then the stronger regularization. Only the selected
    model is evaluated on the test split, so that its test RMSE remains an unbiased estimate.
    """
    spark = ratings.sparkSession
    dataset = TrainingSet.of(split_ratings(ratings.select(*_RATING)))

    def run_trial(rank: int, reg_param: float) -> tuple[FactorModel, dict]:
        model = dataset.fit(replace(params, rank=rank, reg_param=reg_param))
        report = {
            "rank": rank,
            "reg_param": reg_param,
            "validation_scored": 0,
            "chosen": False,
        }
        for row in rmse(
            score_indexed(dataset.ratings.where("split <> 'test'"), model), "split"
        ).collect():
            report |= {f"{row.split}_rmse": row.rmse, f"{row.split}_scored": row.scored}
        return model, report

    def trial_sort_key(trial: tuple[FactorModel, dict]) -> tuple:
        _, report = trial
        return (
            report.get("validation_rmse") or 0.0,
            report["rank"],
            -report["reg_param"],
        )

    param_grid = itertools.product(ranks, reg_params)
    trials = run_concurrently(
        spark,
        *(partial(run_trial, *trial_params) for trial_params in param_grid),
        at_once=6,
    )
    best_model, best_report = min(trials, key=trial_sort_key)
    test_metrics = rmse(
        score_indexed(dataset.ratings.where("split = 'test'"), best_model)
    ).first()
    best_report |= {"chosen": True, "test_rmse": test_metrics.rmse}
    models.save_model(best_model, model_path).require_saved()
    return create_small_table(spark, [report for _, report in trials], TUNING_SCHEMA)


def backtest(dated_ratings: DataFrame, params: AlsParams = AlsParams()) -> DataFrame:
    """For each UTC year after the first, train on all earlier years and compute that year's RMSE.

    ``baseline_rmse`` is the error of predicting the training mean for the same ratings.
    """
    spark = dated_ratings.sparkSession
    dataset = TrainingSet.of(
        dated_ratings.select(*_RATING, F.year(utc_day("event_time")).alias("year"))
    )
    yearly_stats = sorted(
        dataset.ratings.groupBy("year").agg(F.count("*"), F.sum("score")).collect()
    )

    def evaluate_year(year_index: int) -> dict:
        year, test_count, _ = yearly_stats[year_index]
        train_count = sum(count for _, count, _ in yearly_stats[:year_index])
        train_mean = (
            sum(score_sum for _, _, score_sum in yearly_stats[:year_index])
            / train_count
        )
        model = dataset.fit(params, f"year < {year}")
        error_metrics = score_indexed(
            dataset.ratings.where(f"year = {year}"), model
        ).agg(
            F.expr("count(*) AS scored"),
            root_mean_squared_error(f"{train_mean}D").alias("baseline_rmse"),
            root_mean_squared_error().alias("rmse"),
        )
        split_sizes = {
            "test_year": year,
            "train_ratings": train_count,
            "test_ratings": test_count,
        }
        return split_sizes | error_metrics.first().asDict()

    results = run_concurrently(
        spark,
        *(partial(evaluate_year, i) for i in range(1, len(yearly_stats))),
        at_once=6,
    )
    return create_small_table(spark, results, BACKTEST_SCHEMA)


def refit_from(
    ratings: DataFrame,
    product_factors: DataFrame,
    vectors_path: str,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Warm-start ALS from existing product factors, and write the user and product factors with their ids.

    Returns the loss and RMSE after each iteration. Ratings of products without a factor vector are
    excluded; if no ratings remain, no iterations run.
    """
    spark = ratings.sparkSession
    initial_factors = product_factors.selectExpr("product_id AS product", "features")
    matched_ratings = join_lookup(
        ratings.select(*_RATING).toDF("user", "product", "score"),
        initial_factors,
        "product",
        "left_semi",
    )
    solver = create_als_solver(matched_ratings, initial_factors, params)
    history = []
    if solver.size:
        for iteration in range(1, params.max_iter + 1):
            if iteration == params.max_iter:
                user_factors = solver.users().toDF("user_id", "features")
            history.append({"round_no": iteration, **asdict(solver.advance())})
        vectors = union_sides(
            user_factors, solver.products().toDF("product_id", "features"), "features"
        )
        VersionedTable(spark, vectors_path, VECTORS_SCHEMA).replace(vectors)
    return create_small_table(spark, history, CONVERGENCE_SCHEMA)


def promote_if_better(
    ratings: DataFrame, model_path: str, params: AlsParams = AlsParams()
) -> DataFrame:
    """Train and stage a challenger, and promote it only if its RMSE beats the model at ``model_path``.

    Both are evaluated on the validation ratings that both can score. The decision is written to
    ``decision.json`` in the challenger's directory and returned.
    """
    spark = ratings.sparkSession
    champion = models.load_model(spark, model_path)
    dataset = TrainingSet.of(split_ratings(ratings.select(*_RATING)))
    challenger = dataset.fit(params)

    predictions = dataset.ratings.where("split = 'validation'").withColumn(
        "baseline", dataset.ratings.where(TRAIN).selectExpr("avg(score)").scalar()
    )
    for name, model in (("saved", champion), ("new", challenger)):
        predictions = drop_cold_start(
            score_pairs(predictions, model)
        ).withColumnRenamed("prediction", name)
    error_metrics = predictions.agg(
        F.expr("count(*) AS compared"),
        *(
            root_mean_squared_error(name).alias(f"{name}_rmse")
            for name in ("baseline", "saved", "new")
        ),
    )
    decision, challenger_dir = run_concurrently(
        spark,
        error_metrics.selectExpr(
            "*", "coalesce(new_rmse < saved_rmse, false) AS promoted"
        ).first,
        lambda: models.stage_model(challenger, model_path),
    )
    models.write_metrics(spark, decision.asDict(), f"{challenger_dir}/decision.json")
    if decision.promoted:
        models.promote_model(spark, challenger_dir)
    return models.read_metrics(
        spark, f"{challenger_dir}/decision.json", DECISION_SCHEMA
    )
