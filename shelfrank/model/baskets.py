"""Alternating least squares for a product catalogue that is small enough to broadcast.

Each user's ratings are aggregated once into a basket with one entry per product, so basket size is
bounded by the catalogue size even for bulk accounts. An iteration scans the baskets without
shuffling ratings: each task solves its user factors and emits only partial sums per product.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.model.arrays import to_lists, to_matrix
from shelfrank.model.least_squares import (
    Progress,
    minimize,
    minimize_non_negative,
    solve_side,
    unpack_moments,
)
from shelfrank.model.params import AlsParams
from shelfrank.sizing import ROWS_PER_TASK, parallelism, task_count
from shelfrank.workspace import SharedResultCache, materialize_with_metrics

# A task flushes its partial sums once it has buffered more than this many products.
_PENDING_PRODUCTS = 100_000

# Minimum ratings per task; smaller tasks are not worth the scheduling overhead in every iteration.
_LEAST_TASK_RATINGS = 25_000


class BasketAlsSolver:
    """ALS solver that runs each iteration as one query, updating the broadcast product factors."""

    def __init__(
        self,
        ratings: DataFrame,
        products: DataFrame,
        params: AlsParams,
        cache: SharedResultCache,
    ):
        baskets, metrics = cache.once(
            "baskets",
            lambda: materialize_with_metrics(
                _to_baskets(ratings), ratings="coalesce(sum(ratings), 0)"
            ),
        )
        self.size = metrics["ratings"]
        self._spark = ratings.sparkSession
        self._params = params
        self._key_type = dict(products.dtypes)["product"]
        num_tasks = task_count(
            self._spark, self.size, _LEAST_TASK_RATINGS, ROWS_PER_TASK.get(self._spark)
        )
        self._baskets = baskets.coalesce(num_tasks)
        self._catalogue = products.toArrow().combine_chunks()

    def products(self) -> DataFrame:
        return self._spark.createDataFrame(self._catalogue).coalesce(1)

    def users(self) -> DataFrame:
        # This DataFrame may be evaluated after later iterations, so it needs its own broadcast.
        # An executor can hold a stale reference to an unpersisted broadcast whose file is gone and never refetch it.
        return self._users(self._spark.sparkContext.broadcast(self._catalogue))

    def _users(self, catalogue_bc: Broadcast) -> DataFrame:
        params = self._params

        def compute_user_factors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            catalogue = _Catalogue(catalogue_bc.value)
            for batch in filter(len, batches):
                user_factors = _Entries.of(batch, catalogue).fit_users(
                    catalogue, params
                )
                yield pa.record_batch(
                    {"user": batch["user"], "features": to_lists(user_factors)}
                )

        return self._baskets.mapInArrow(
            compute_user_factors, f"user {self._key_type}, features array<float>"
        )

    def advance(self) -> Progress:
        catalogue_bc = self._spark.sparkContext.broadcast(self._catalogue)
        params = self._params
        partials = self._baskets.select("entries").mapInArrow(
            lambda batches: _build_product_equations(
                batches, _Catalogue(catalogue_bc.value), params
            ),
            f"product {self._key_type}, ridge double, moments array<double>",
        )
        solved = solve_side(
            partials.repartition("product"),
            self._users(catalogue_bc),
            params,
            in_parts=True,
        ).toArrow()
        self._catalogue = solved.select(["product", "features"]).combine_chunks()
        catalogue_bc.unpersist()
        return Progress.of(
            {name: pc.sum(solved[name]).as_py() for name in Progress.SUMS},
            self.size,
            params,
        )


def _to_baskets(ratings: DataFrame) -> DataFrame:
    """Aggregate ``user, product, score`` rows into one ``user, ratings, entries`` row per user."""
    pair_stats = ratings.groupBy("user", "product").agg(
        F.expr("count(*) AS n"),
        F.expr("sum(score) AS total"),
        F.expr("sum(double(score) * score) AS squares"),
    )
    # Solving baskets is CPU-heavy relative to their size, so their partitions must not be coalesced.
    by_user = pair_stats.repartition(parallelism(ratings.sparkSession), "user").groupBy(
        "user"
    )
    return by_user.agg(
        F.expr("sum(n) AS ratings"),
        F.expr("collect_list(struct(product, n, total, squares)) AS entries"),
    )


class _Catalogue:
    """Broadcast product factors, unpacked once per task. ``vectors`` has one column per product."""

    def __init__(self, products: pa.Table):
        self.ids = products["product"].combine_chunks()
        self.vectors = np.ascontiguousarray(to_matrix(products["features"]).T)
        self.gram = self.vectors @ self.vectors.T


@dataclass(frozen=True)
class _Entries:
    """A flattened batch of baskets. ``lengths`` holds basket sizes; ``place`` holds each entry's catalogue index."""

    lengths: np.ndarray
    place: np.ndarray
    n: np.ndarray
    total: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, baskets: pa.RecordBatch, catalogue: _Catalogue) -> "_Entries":
        product_ids, *sums = map(
            pc.list_flatten(baskets["entries"]).field,
            ("product", "n", "total", "squares"),
        )
        index_columns = pc.list_value_length(baskets["entries"]), pc.index_in(
            product_ids, catalogue.ids
        )
        return cls(
            *(column.to_numpy().astype(np.intp) for column in index_columns),
            *(column.to_numpy().astype(np.float64) for column in sums),
        )

    def fit_users(self, catalogue: _Catalogue, params: AlsParams) -> np.ndarray:
        """Solve for the user factors, returning one row per basket."""
        user_factors = np.empty((len(self.lengths), params.rank), np.float32)
        has_closed_form = (self.lengths == 1) & (not params.implicit)
        user_factors[has_closed_form] = self._only(has_closed_form)._fit_to_one_product(
            catalogue, params
        )
        user_factors[~has_closed_form] = self._only(~has_closed_form)._fit_by_equations(
            catalogue, params
        )
        return user_factors

    def terms(self, fixed_factors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the per-entry terms of each packed moment. ``fixed_factors`` has one column per entry."""
        for i, coordinate in enumerate(fixed_factors):
            weighted = self.n * coordinate
            yield from (weighted * other for other in fixed_factors[i:])
            yield self.total * coordinate
        yield self.squares

    def _only(self, basket_mask: np.ndarray) -> "_Entries":
        idx = np.flatnonzero(basket_mask.repeat(self.lengths))
        return _Entries(
            self.lengths[basket_mask],
            self.place[idx],
            self.n[idx],
            self.total[idx],
            self.squares[idx],
        )

    def _fit_to_one_product(
        self, catalogue: _Catalogue, params: AlsParams
    ) -> np.ndarray:
        """Solve single-product baskets in closed form by scaling the coordinates that match the score's sign."""
        direction = np.maximum(
            np.sign(self.total) * catalogue.vectors.take(self.place, axis=1), 0
        )
        return (
            direction
            * np.abs(self.total)
            / (self.n * (np.square(direction).sum(0) + params.solvable_reg_param))
        ).T

    def _fit_by_equations(self, catalogue: _Catalogue, params: AlsParams) -> np.ndarray:
        offsets = self.lengths.cumsum() - self.lengths
        sums = [
            np.add.reduceat(term, offsets)
            for term in self.terms(catalogue.vectors.take(self.place, axis=1))
        ]
        gram, rhs, _ = unpack_moments(np.array(sums).T, params.rank)
        ridge = params.solvable_reg_param * np.add.reduceat(self.n, offsets)
        lhs = gram + ridge[:, None, None] * np.eye(params.rank)
        if params.implicit:
            return minimize(lhs + catalogue.gram / params.alpha, rhs)
        return minimize_non_negative(lhs, rhs)


class _ProductMomentAccumulator:
    """Running rating count and moments per product. Adding a batch updates only the products in that batch."""

    def __init__(self, catalogue: _Catalogue, params: AlsParams):
        self._ids = catalogue.ids
        self._reg_param = params.solvable_reg_param
        self._slots = np.full(len(self._ids), -1)
        self._places = np.empty(0, np.intp)
        self._sums = np.zeros((1 + (params.rank + 1) * (params.rank + 2) // 2, 0))

    def __len__(self) -> int:
        return len(self._places)

    def add(self, entries: _Entries, users: np.ndarray) -> None:
        self._make_room(np.unique(entries.place[self._slots[entries.place] < 0]))
        slots = self._slots[entries.place]
        fixed_factors = np.ascontiguousarray(users.T, np.float64).repeat(
            entries.lengths, axis=1
        )
        for sums, term in zip(
            self._sums,
            itertools.chain([entries.n], entries.terms(fixed_factors)),
            strict=True,
        ):
            np.add.at(sums, slots, term)

    def equations(self) -> pa.RecordBatch:
        counts = self._sums[0, : len(self)]
        moments = self._sums[1:, : len(self)]
        return pa.record_batch(
            {
                "product": self._ids.take(self._places),
                "ridge": self._reg_param * counts,
                "moments": to_lists(moments.T),
            }
        )

    def _make_room(self, product_indices: np.ndarray) -> None:
        self._slots[product_indices] = len(self) + np.arange(len(product_indices))
        self._places = np.append(self._places, product_indices)
        if len(self) > (capacity := self._sums.shape[1]):
            self._sums = np.pad(
                self._sums, [(0, 0), (0, min(2 * len(self), len(self._ids)) - capacity)]
            )


def _build_product_equations(
    baskets: Iterator[pa.RecordBatch], catalogue: _Catalogue, params: AlsParams
) -> Iterator[pa.RecordBatch]:
    """Solve the user factors for a partition of baskets and yield partial sums as ``product, ridge, moments``."""
    accumulator = _ProductMomentAccumulator(catalogue, params)
    for batch in filter(len, baskets):
        entries = _Entries.of(batch, catalogue)
        accumulator.add(entries, entries.fit_users(catalogue, params))
        if len(accumulator) > _PENDING_PRODUCTS:
            yield accumulator.equations()
            accumulator = _ProductMomentAccumulator(catalogue, params)
    if len(accumulator):
        yield accumulator.equations()
