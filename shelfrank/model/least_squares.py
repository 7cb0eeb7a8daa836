"""Batched non-negative least squares.

Fitting one id requires only a fixed number of sums over its ratings, its *moments*. Spark computes
these with a standard partial aggregation, so an id may have any number of ratings and the same
aggregation works on a stream. Only the small per-id linear system is solved in NumPy.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.model.arrays import to_lists, to_matrix
from shelfrank.model.params import AlsParams

_INPUT_COLUMNS = ("moments", "ridge", "prior")
_OUTPUT_SCHEMA = (
    "features array<float>, squared_error double, loss double, partner_length double"
)

# Swapping all infeasible variables at once is fast but can cycle. After this many iterations, swap
# one at a time, which is guaranteed to terminate.
_BLOCK_SWAPS = 8


@dataclass(frozen=True)
class Progress:
    """Training loss and RMSE after an iteration."""

    loss: float
    rmse: float

    # Columns of the solved products that are summed to compute these metrics.
    SUMS = ("loss", "partner_length", "squared_error")

    @classmethod
    def of(cls, sums: Mapping[str, float], count: int, params: AlsParams) -> "Progress":
        return cls(
            sums["loss"] + params.reg_param * sums["partner_length"],
            math.sqrt(sums["squared_error"] / count),
        )


def moments(rank: int, vector_col: str = "features", target: str = "score") -> Column:
    """Build an aggregate that sums all pairwise products of the vector components and the target."""
    terms = [f"double(get({vector_col}, {i}))" for i in range(rank)] + [
        f"double({target})"
    ]
    sums = (f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.triu_indices(rank + 1)))
    return F.expr(f"array({', '.join(sums)}) AS moments")


def sum_equations_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum ``ridge`` and ``moments`` across batches, grouped by the key in the first column."""
    total = None
    for batch in filter(len, batches):
        combined = batch if total is None else pa.concat_batches([total, batch])
        keys = combined.column(0).dictionary_encode()
        order, offsets = np.argsort(keys.indices, kind="stable"), np.append(
            0, np.bincount(keys.indices).cumsum()[:-1]
        )
        columns = combined["ridge"].to_numpy(), to_matrix(combined["moments"])
        ridge, sums = (np.add.reduceat(column[order], offsets) for column in columns)
        total = pa.record_batch(
            [keys.dictionary, ridge, to_lists(sums)], schema=batch.schema
        )
    if total is not None:
        yield total


def unpack_moments(
    packed: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows of :func:`moments` into Gram matrices, right-hand sides and sums of squared targets."""
    indices = np.zeros((rank + 1, rank + 1), dtype=np.intp)
    indices[np.triu_indices(rank + 1)] = np.arange(packed.shape[1])
    indices = np.maximum(indices, indices.T)
    return (
        packed[:, indices[:rank, :rank]],
        packed[:, indices[rank, :rank]],
        packed[:, -1],
    )


def build_normal_equations(
    df: DataFrame, key: str, rank: int, reg_param: float, *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``score`` and the fixed side's ``features`` by ``key`` into the input for :func:`solve_vectors`.

    The ridge weight is ``reg_param`` times the key's number of ``ratings``. ``extra_aggs`` are
    additional aggregates to include in the output.
    """
    sums = df.groupBy(key).agg(
        F.expr("count(*) AS ratings"), moments(rank), *extra_aggs
    )
    return sums.withColumn("ridge", F.expr(f"ratings * {reg_param}D"))


def solve_vectors(
    equations: DataFrame,
    rank: int,
    shared_gram: np.ndarray | float = 0.0,
    non_negative: bool = True,
    in_parts: bool = False,
) -> DataFrame:
    """Solve each row for the vector, non-negative by default, that minimises ``squared_error`` plus a penalty.

    The penalty is the positive ``ridge`` column times the squared distance from the ``prior``
    column, or from zero if it is absent. ``shared_gram`` is added to every row's system.
    Those columns and ``moments`` are replaced by ``features``, ``squared_error``, ``loss`` (error
    plus penalty) and ``partner_length`` (the sum of squared norms of the fixed side's vectors).
    With ``in_parts``, rows are partial sums that are merged first; they must be partitioned by key.
    """
    passthrough_fields = [
        field for field in equations.schema if field.name not in _INPUT_COLUMNS
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    schema = ", ".join(
        [
            *(f"{f.name} {f.dataType.simpleString()}" for f in passthrough_fields),
            _OUTPUT_SCHEMA,
        ]
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            sum_equations_by_key(batches) if in_parts else filter(len, batches)
        ):
            gram, rhs, target_sum_squares = unpack_moments(
                to_matrix(batch["moments"]), rank
            )
            ridge = batch["ridge"].to_numpy()
            prior = to_matrix(batch["prior"]) if "prior" in batch.column_names else 0.0
            vectors = (minimize_non_negative if non_negative else minimize)(
                gram + shared_gram + ridge[:, None, None] * np.eye(rank),
                rhs + ridge[:, None] * prior,
            )
            explained = np.einsum(
                "ni,ni->n", vectors, 2 * rhs - np.einsum("nij,nj->ni", gram, vectors)
            )
            squared_error = np.maximum(target_sum_squares - explained, 0)
            yield pa.RecordBatch.from_pydict(
                {name: batch[name] for name in passthrough_cols}
                | {
                    "features": to_lists(vectors.astype(np.float32)),
                    "squared_error": squared_error,
                    "loss": squared_error
                    + ridge * np.square(vectors - prior).sum(axis=1),
                    "partner_length": np.einsum("nii->n", gram),
                }
            )

    return equations.mapInArrow(solve_batches, schema)


def solve_side(
    equations: DataFrame,
    fixed_factors: DataFrame,
    params: AlsParams,
    in_parts: bool = False,
) -> DataFrame:
    """Run :func:`solve_vectors` for one ALS side. Implicit mode also treats all ``fixed_factors`` as negatives."""
    if not params.implicit:
        return solve_vectors(equations, params.rank, in_parts=in_parts)
    packed = np.array(
        fixed_factors.agg(moments(params.rank, target="0")).first(), float
    )
    return solve_vectors(
        equations,
        params.rank,
        unpack_moments(packed, params.rank)[0] / params.alpha,
        False,
        in_parts,
    )


def minimize(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the ``x`` that minimises ``xAx - 2bx`` for each positive definite ``A`` and its ``b``."""
    return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]


def minimize_non_negative(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``xAx - 2bx`` for each positive definite ``A`` and its ``b``.

    Uses block principal pivoting (Kim and Park, 2011): choose a set of free variables, solve for
    them, and swap the variables that violate the KKT conditions.
    """
    num_systems, rank = rhs.shape
    solutions = np.zeros((num_systems, rank))
    pending_rows = np.arange(num_systems)
    free = np.ones((num_systems, rank), dtype=bool)
    iteration = 0
    while len(pending_rows):
        pending_lhs = lhs[pending_rows]
        pending_rhs = rhs[pending_rows]
        restricted_lhs = np.where(
            free[:, :, None] & free[:, None, :], pending_lhs, np.eye(rank)
        )
        estimate = np.linalg.solve(restricted_lhs, (pending_rhs * free)[:, :, None])[
            :, :, 0
        ]
        gradient = np.einsum("nij,nj->ni", pending_lhs, estimate) - pending_rhs
        tolerance = 1e-11 * np.abs(pending_rhs).max(axis=1, keepdims=True)
        infeasible = np.where(free, estimate < 0, gradient < -tolerance)
        solutions[pending_rows] = estimate
        if (iteration := iteration + 1) > _BLOCK_SWAPS:
            infeasible &= infeasible.cumsum(axis=1) == 1
        unconverged = infeasible.any(axis=1)
        pending_rows = pending_rows[unconverged]
        free = (free ^ infeasible)[unconverged]
    return np.abs(solutions)
