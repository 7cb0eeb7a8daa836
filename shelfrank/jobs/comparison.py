"""Offline comparison of recommenders using leave-last-out evaluation."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.model.als import TrainingSet
from shelfrank.model.params import IMPLICIT_PARAMS, AlsParams
from shelfrank.model.recommend import recommend_top_n
from shelfrank.operators.co_rating import co_rated_neighbors, recommend_from_neighbors
from shelfrank.operators.lists import LIST_LENGTH
from shelfrank.operators.lookups import recommend_popular_unrated
from shelfrank.operators.splits import split_leave_last_out
from shelfrank.workspace import run_concurrently, materialize


def compare_recommenders(
    dated_ratings: DataFrame,
    n: int = LIST_LENGTH,
    explicit_params: AlsParams = AlsParams(),
    implicit_params: AlsParams = IMPLICIT_PARAMS,
) -> DataFrame:
    """Evaluate each method's top ``n`` unrated products against each user's last rated product.

    The last product is held out only for users who have rated at least three products.

    Returns ``method, users, hit_rate, mean_reciprocal_rank, listed_products``. A low rating error
    does not imply a good ranking, so use these metrics to choose which method to serve.
    """
    split_df = materialize(split_leave_last_out(dated_ratings))
    holdout = split_df.where("split = 'test'").select("user_id", "product_id")
    history = split_df.where("split <> 'test'").select("user_id", "product_id", "score")
    rated_pairs = history.drop("score")
    dataset = TrainingSet.of(history)

    def recommend_with_als(params: AlsParams) -> DataFrame:
        model = dataset.fit(params, where="true")
        return recommend_top_n(
            model.users().join(holdout, "user_id", "left_semi"),
            model.products(),
            n,
            rated_pairs,
        )

    methods = {
        "popular": lambda: recommend_popular_unrated(
            holdout.select("user_id"), rated_pairs, n
        ),
        "neighbors": lambda: recommend_from_neighbors(
            rated_pairs, materialize(co_rated_neighbors(rated_pairs)), n
        ),
        "explicit_factors": partial(recommend_with_als, explicit_params),
        "implicit_factors": partial(recommend_with_als, implicit_params),
    }
    reports = run_concurrently(
        dated_ratings.sparkSession,
        *(partial(_measure, *method, holdout) for method in methods.items()),
    )
    return reduce(DataFrame.union, reports)


def _measure(
    method: str, recommend: Callable[[], DataFrame], hidden: DataFrame
) -> DataFrame:
    """Compute ranking metrics on the holdout set ``hidden``; users without recommendations count as misses."""
    joined = hidden.toDF("user_id", "hidden_id").join(recommend(), "user_id", "left")
    user_count_sql = "count_if(coalesce(rank, 1) = 1)"
    return materialize(
        joined.agg(
            F.lit(method).alias("method"),
            F.expr(f"{user_count_sql} AS users"),
            F.expr(
                f"try_divide(count_if(product_id = hidden_id), {user_count_sql}) AS hit_rate"
            ),
            F.expr(
                f"try_divide(sum(if(product_id = hidden_id, 1 / rank, 0)), {user_count_sql}) AS mean_reciprocal_rank"
            ),
            F.expr("count(DISTINCT product_id) AS listed_products"),
        )
    )
