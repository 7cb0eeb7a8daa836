"""Incremental model updates from new ratings between full training runs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import mean_vector
from shelfrank.model.factors import FactorModel
from shelfrank.model.least_squares import moments, build_normal_equations, solve_vectors
from shelfrank.model.params import AlsParams
from shelfrank.operators.indexing import SIDES, union_sides
from shelfrank.operators.skew import join_lookup
from shelfrank.workspace import materialize

LEARNED_SCHEMA = "side string, id string, events bigint, features array<float>"

# At this weight, a single rating corrects about half of its own error for vectors of typical norm.
INERTIA = 6.0


def fold_in(
    ratings: DataFrame,
    model: FactorModel,
    side: str,
    reg_param: float = AlsParams.reg_param,
) -> DataFrame:
    """Fit factors for the unknown ids of ``side`` from their ratings with known ids on the other side.

    Returns ``<side>_id, ratings, features, loss``. The other side's factors are held fixed.
    """
    factors = {"user_id": model.users(), "product_id": model.products()}
    key = f"{side}_id"
    (other_key,) = factors.keys() - {key}
    df = join_lookup(
        join_lookup(ratings, factors[key].select(key), key, "left_anti"),
        factors[other_key],
        other_key,
    )
    solved = solve_vectors(
        build_normal_equations(df, key, model.rank, reg_param), model.rank
    )
    return solved.select(key, "ratings", "features", "loss")


@dataclass(frozen=True)
class OnlineLearner:
    """Updates factors from new ratings, regularising them toward their previous values.

    Each step minimises the squared error of its ratings plus ``inertia`` times the squared update norm,
    first for users and then for products. Unlike a gradient step, this cannot overshoot regardless
    of how many ratings a product has in the step. New ids are initialised to their side's mean vector.
    """

    rank: int
    inertia: float
    saved: DataFrame
    typical: dict[str, list[float]]

    @classmethod
    def starting_from(
        cls, model: FactorModel, inertia: float = INERTIA
    ) -> "OnlineLearner":
        if inertia <= 0:
            raise ValueError("inertia must be positive")
        saved_factors = union_sides(model.users(), model.products(), "features")
        means = dict(
            saved_factors.groupBy("side")
            .agg(mean_vector("features", model.rank))
            .collect()
        )
        default_vectors = {
            side: means.get(side, [model.rank**-0.5] * model.rank) for side in SIDES
        }
        return cls(model.rank, inertia, saved_factors, default_vectors)

    def step(self, ratings: DataFrame, learned_factors: DataFrame) -> DataFrame:
        """Return updated ``learned_factors`` rows for the ids in ``ratings``, with cumulative ``events`` counts."""
        priors = materialize(self._priors(ratings, learned_factors))
        product_priors = priors.where("side = 'product'").selectExpr(
            "id", "prior AS features"
        )
        updated_users = materialize(
            self._move("user", ratings, priors, "product_id", product_priors)
        )
        return updated_users.union(
            self._move("product", ratings, priors, "user_id", updated_users)
        )

    def _priors(self, ratings: DataFrame, learned_factors: DataFrame) -> DataFrame:
        join_keys = ["side", "id"]
        default_vector = F.when(
            F.col("side") == "user", F.lit(self.typical["user"])
        ).otherwise(F.lit(self.typical["product"]))
        return (
            union_sides(ratings, ratings)
            .distinct()
            .join(learned_factors, join_keys, "left")
            .join(self.saved.withColumnRenamed("features", "saved"), join_keys, "left")
            .select(
                *join_keys,
                "events",
                F.coalesce("features", "saved", default_vector).alias("prior"),
            )
        )

    def _move(
        self,
        side: str,
        ratings: DataFrame,
        priors: DataFrame,
        join_key: str,
        fixed_factors: DataFrame,
    ) -> DataFrame:
        observations = join_lookup(
            ratings, fixed_factors.selectExpr(f"id AS {join_key}", "features"), join_key
        )
        equations = (
            observations.groupBy(F.expr(f"{side}_id AS id"))
            .agg(F.expr("count(*) AS arrived"), moments(self.rank))
            .join(priors.where(f"side = '{side}'"), "id")
            .selectExpr(
                "side",
                "id",
                "coalesce(events, 0) + arrived AS events",
                "moments",
                "prior",
                f"{self.inertia}D AS ridge",
            )
        )
        return solve_vectors(equations, self.rank).select(
            "side", "id", "events", "features"
        )


def get_current_vectors(model: FactorModel, learned_factors: DataFrame) -> DataFrame:
    """Return each id's learned vector, falling back to its saved vector with ``events`` set to 0."""
    saved_factors = union_sides(
        model.users(), model.products(), "0L AS events", "features"
    )
    return learned_factors.union(
        saved_factors.join(learned_factors, ["side", "id"], "left_anti")
    )
