"""Train a factor model from scratch with alternating least squares (ALS)."""

import math
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.model.alternating import create_als_solver
from shelfrank.model.factors import FactorModel
from shelfrank.model.least_squares import build_normal_equations, solve_side
from shelfrank.model.params import AlsParams
from shelfrank.operators.indexing import build_id_indexes, encode_ids
from shelfrank.operators.splits import TRAIN
from shelfrank.workspace import (
    SharedResultCache,
    cached,
    run_concurrently,
    materialize,
    materialize_with_metrics,
)


@dataclass(frozen=True)
class TrainingSet:
    """Integer-indexed ratings and their id lookup tables, prepared once and reused across fits."""

    ratings: DataFrame
    users: DataFrame
    products: DataFrame
    _shared: dict[tuple[str, str], SharedResultCache] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, ratings: DataFrame) -> "TrainingSet":
        """Index all of ``ratings`` in one scan. Ids absent from a fit's rows are indexed but get no vector."""
        with cached(ratings):
            users, products = build_id_indexes(ratings)
            return cls(
                materialize(encode_ids(ratings, users, products)), users, products
            )

    def stats(self) -> DataFrame:
        """Return ``rows, distinct_users, distinct_products``, reading only the id lookup tables."""
        user_stats = self.users.selectExpr(
            "coalesce(sum(ratings), 0) AS rows", "count(*) AS distinct_users"
        )
        return user_stats.withColumn(
            "distinct_products", self.products.selectExpr("count(*)").scalar()
        )

    def fit(self, params: AlsParams = AlsParams(), where: str = TRAIN) -> FactorModel:
        """Fit a model to the ratings that meet the SQL condition ``where``."""
        cache = self._shared.setdefault(
            (where, _target_sql(params)), SharedResultCache()
        )
        factors = fit_als(self.ratings.where(where), params, cache)
        return FactorModel.labelled(params.rank, self.users, self.products, *factors)


def fit_als(
    train: DataFrame,
    params: AlsParams = AlsParams(),
    cache: SharedResultCache | None = None,
) -> list[DataFrame]:
    """Fit ALS on rows of ``user_index, product_index, score`` and return the user and product factors.

    Each iteration solves for all products and then for all users. Initialisation depends only on the seed
    and the user, so the model is reproducible at any scale and on any cluster, up to rounding.
    Fits with the same rows and target scores can share a ``cache`` so the data is prepared only once.
    """
    cache = cache or SharedResultCache()
    ratings = train.selectExpr(
        "user_index AS user", "product_index AS product", _target_sql(params)
    )
    initial_vector = _seeded_vector(params)
    observations = ratings.withColumn("features", initial_vector)
    base_equations = cache.once(
        ("start", params.rank, params.seed),
        lambda: materialize(
            build_normal_equations(observations, "product", params.rank, 1)
        ),
    )
    equations = base_equations.withColumn(
        "ridge", F.col("ridge") * params.solvable_reg_param
    )
    initial_products = solve_side(
        equations,
        ratings.select("user").distinct().withColumn("features", initial_vector),
        params,
    )
    initial_products, metrics = materialize_with_metrics(
        initial_products.select("product", "features"), products="count(*)"
    )
    if not metrics["products"]:
        raise ValueError("there are no ratings to train on")

    solver = create_als_solver(ratings, initial_products, params, cache)
    for _ in range(params.max_iter - 1):
        solver.advance()
    factors = solver.users().toDF("user_index", "features"), solver.products().toDF(
        "product_index", "features"
    )
    return run_concurrently(
        train.sparkSession, *(partial(materialize, df) for df in factors)
    )


def _target_sql(params: AlsParams) -> str:
    """Return the SQL expression for the training target, ``score``."""
    return (
        f"{(1 + params.alpha) / params.alpha}D AS score" if params.implicit else "score"
    )


def _seeded_vector(params: AlsParams) -> Column:
    """Return a deterministic initial vector of roughly unit norm for each ``user``."""
    scale = math.sqrt(3 / params.rank) / 2**32
    components = (
        f"pmod(xxhash64({params.seed}, bigint(user), {i}), {2**32}) * {scale}D"
        for i in range(params.rank)
    )
    return F.expr(f"array({', '.join(components)})")
