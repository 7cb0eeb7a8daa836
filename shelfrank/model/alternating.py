"""Solvers for ALS iterations. No single task ever holds all ratings of a popular product.

Two execution strategies compute the same result: one broadcasts a small catalogue, the other uses joins.
"""

from pyspark.sql import DataFrame

from shelfrank.model.baskets import BasketAlsSolver
from shelfrank.model.least_squares import Progress, build_normal_equations, solve_side
from shelfrank.model.params import AlsParams
from shelfrank.operators.skew import SkewedRows
from shelfrank.sizing import fits_broadcast, vectors_fit_broadcast
from shelfrank.workspace import SharedResultCache, materialize, materialize_with_metrics


class JoinAlsSolver:
    """ALS solver that runs one join and one partial aggregation per side in each iteration."""

    def __init__(self, ratings: DataFrame, products: DataFrame, params: AlsParams):
        # Co-locate each user's ratings so their moments are fully aggregated before the shuffle.
        ratings, metrics = materialize_with_metrics(
            ratings.hint("rebalance", "user"), ratings="count(*)"
        )
        self.size = metrics["ratings"]
        self._by_partner = {
            "user": SkewedRows(ratings, "product"),
            "product": SkewedRows(ratings, "user"),
        }
        self._params = params
        self._products = products
        self._users = None

    def products(self) -> DataFrame:
        return self._products

    def users(self) -> DataFrame:
        if self._users is None:
            self._users = materialize(
                self._solve("user", self._products).select("user", "features")
            )
        return self._users

    def advance(self) -> Progress:
        updated_products, metrics = materialize_with_metrics(
            self._solve("product", self.users()),
            **{name: f"sum({name})" for name in Progress.SUMS},
        )
        self._products, self._users = (
            updated_products.select("product", "features"),
            None,
        )
        return Progress.of(metrics, self.size, self._params)

    def _solve(self, key: str, fixed_factors: DataFrame) -> DataFrame:
        observations = self._by_partner[key].join(fixed_factors)
        if not fits_broadcast(self._products):
            # Too few ratings per id in each task for partial aggregation to help: the moments are larger than the ratings.
            observations = observations.hint("rebalance", key)
        equations = build_normal_equations(
            observations, key, self._params.rank, self._params.solvable_reg_param
        )
        return solve_side(equations, fixed_factors, self._params)


def create_als_solver(
    ratings: DataFrame,
    products: DataFrame,
    params: AlsParams,
    cache: SharedResultCache | None = None,
) -> BasketAlsSolver | JoinAlsSolver:
    """Create a solver for ``user, product, score``, initialised with ``product, features`` for every rated product.

    ``products()`` returns the current product factors, ``users()`` the optimal user factors given those, and
    ``advance()`` updates the product factors with the users held fixed. ``size`` is the number of ratings.
    Solvers that share a ``cache`` must use the same ratings.
    """
    if vectors_fit_broadcast(products, "product", "features"):
        return BasketAlsSolver(ratings, products, params, cache or SharedResultCache())
    return JoinAlsSolver(ratings, products, params)
