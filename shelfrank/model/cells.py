"""Vector search when neither side can be broadcast.

Candidates are partitioned into cells around sampled pivots. A query is routed only to cells that are
likely to contain its matches (:func:`search_near_cells`) or cannot be pruned (:func:`search_all_cells`).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import norm
from shelfrank.model.arrays import to_matrix
from shelfrank.model.matching import MATCH_SCHEMA, Block
from shelfrank.operators.ordering import top_per_group
from shelfrank.operators.skew import TILE, join_lookup, tile_groups
from shelfrank.sizing import ROWS_PER_TASK, parallelism
from shelfrank.workspace import materialize, materialize_with_metrics

# Capped because every task receives all pivots. Beyond the cap, cells grow and are split into tiles.
_MAX_CELLS = 100_000

_ROUTED_SCORES = 1 << 19
_TILES_PER_TASK = 40

# Allows for floating-point error in the bounds and in the scores they are compared with.
_MARGIN = 1e-6

# Maps a batch, its squared norms and its dot products with the pivots to selected (row, cell) indices.
_CellSelector = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class Cells:
    """Pivot vectors, and the candidates annotated with the ``cell`` and ``distance`` of their nearest pivot."""

    pivots: np.ndarray
    members: DataFrame

    @classmethod
    def of(
        cls, candidates: DataFrame, min_size: int, num_cells: int | None = None
    ) -> "Cells":
        """Group ``candidate, vector`` rows into ``num_cells`` cells, or cells averaging at least ``min_size`` rows."""
        candidates, metrics = materialize_with_metrics(candidates, rows="count(*)")
        num_rows = max(metrics["rows"], 1)
        num_cells = min(
            num_cells or min(math.ceil(num_rows / min_size), math.isqrt(num_rows)),
            _MAX_CELLS,
        )
        sampled = (
            candidates.selectExpr("vector", "xxhash64(candidate) >>> 32 AS draw")
            .where(f"draw < {2**32 * (2 * num_cells + 50) / num_rows}D")
            .orderBy("draw")
            .limit(num_cells)
        )
        pivots = np.unique(
            np.array([row.vector for row in sampled.collect()] or [[0.0]]), axis=0
        )
        half_sq_norms = np.square(pivots).sum(axis=1) / 2

        def select_nearest_cell(batch, sq_norms, dot_products):
            return np.arange(len(batch)), (dot_products - half_sq_norms).argmax(axis=1)

        return cls(
            pivots[: metrics["rows"]],
            materialize(_route_to_cells(candidates, pivots, select_nearest_cell)),
        )


def search_near_cells(
    queries: DataFrame,
    cells: Cells,
    k: int,
    num_probes: int,
    exclude: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` matches from the ``num_probes`` cells with the highest-scoring pivots."""

    def select_top_cells(batch, sq_norms, dot_products):
        num_selected = min(num_probes, dot_products.shape[1])
        top_cells = np.argpartition(-dot_products, num_selected - 1, axis=1)[
            :, :num_selected
        ]
        return np.repeat(np.arange(len(batch)), num_selected), top_cells.ravel()

    return _match_in_cells(
        _route_to_cells(queries, cells.pivots, select_top_cells),
        cells,
        k,
        exclude,
        decimals,
    )


def search_all_cells(
    queries: DataFrame,
    cells: Cells,
    k: int,
    exclude: DataFrame | None,
    decimals: int | None,
    tolerance: float,
) -> DataFrame:
    """Return each query's top ``k`` matches, exact or within a relative ``tolerance`` of the true scores.

    The first pass probes two cells to get a score threshold. The second pass prunes every cell whose
    upper bound, derived from its radius and maximum vector norm, is below that threshold.
    """
    initial = search_near_cells(queries, cells, k, 2, exclude, decimals)
    cutoffs = initial.where(f"rank = {k}").selectExpr(
        "query", f"greatest(score, score / {1 - tolerance}D) AS needed"
    )
    queries_with_cutoff = queries.join(cutoffs, "query", "left").fillna(
        -math.inf, ["needed"]
    )

    pivots = cells.pivots
    pivot_sq_norms = np.square(pivots).sum(axis=1)
    radii, max_norms = np.zeros((2, len(pivots)))
    cell_stats = cells.members.groupBy("cell").agg(
        F.max("distance"), F.max(norm("vector", pivots.shape[1]))
    )
    for cell, *stats in cell_stats.collect():
        radii[cell], max_norms[cell] = stats
    rounding_margin = 0.0 if decimals is None else 10.0**-decimals

    def prune_cells(batch, sq_norms, dot_products):
        distances = np.sqrt(np.maximum(sq_norms + pivot_sq_norms - 2 * dot_products, 0))
        radius_bound = dot_products + np.sqrt(sq_norms) * radii
        distance_bound = (
            sq_norms + max_norms**2 - np.maximum(distances - radii, 0) ** 2
        ) / 2
        upper_bound = (
            np.minimum(radius_bound, distance_bound)
            + _MARGIN * (sq_norms + max_norms**2)
            + rounding_margin
        )
        return np.nonzero(upper_bound >= batch["needed"].to_numpy()[:, None])

    return _match_in_cells(
        _route_to_cells(queries_with_cutoff, pivots, prune_cells),
        cells,
        k,
        exclude,
        decimals,
    )


def merge_matches(matches: DataFrame, k: int, decimals: int | None) -> DataFrame:
    """Merge per-block matches into the overall top ``k`` for each query."""
    score_expr = "score" if decimals is None else f"rint(score * 1e{decimals})"
    return top_per_group(matches, "query", f"{score_expr} DESC, candidate", k)


def _route_to_cells(
    df: DataFrame, pivots: np.ndarray, select_cells: _CellSelector
) -> DataFrame:
    """Replicate each row once per selected ``cell``, adding the ``distance`` to that cell's pivot."""
    pivot_sq_norms = np.square(pivots).sum(axis=1)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(pivots) else ():
            chunk_size = max(_ROUTED_SCORES // len(pivots), 16)
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                vectors = to_matrix(chunk["vector"])
                sq_norms = np.square(vectors).sum(axis=1, keepdims=True)
                dot_products = vectors @ pivots.T
                row_idx, cell_idx = select_cells(chunk, sq_norms, dot_products)
                sq_distances = (
                    sq_norms[row_idx, 0]
                    + pivot_sq_norms[cell_idx]
                    - 2 * dot_products[row_idx, cell_idx]
                )
                routed = chunk.take(row_idx).append_column(
                    "cell", pa.array(cell_idx, pa.int32())
                )
                yield routed.append_column(
                    "distance", pa.array(np.sqrt(np.maximum(sq_distances, 0)))
                )

    return df.mapInArrow(
        route_batches, df.selectExpr("*", "0 AS cell", "0D AS distance").schema
    )


def _match_in_cells(
    probes: DataFrame,
    cells: Cells,
    k: int,
    exclude: DataFrame | None,
    decimals: int | None,
) -> DataFrame:
    spark = probes.sparkSession
    probes, members = tile_groups(
        materialize(probes.select("query", "vector", "cell")),
        cells.members.drop("distance"),
        "cell",
        ("query", "candidate"),
        math.ceil(ROWS_PER_TASK.get(spark) / _TILES_PER_TASK),
    )
    if exclude is not None:
        candidate_tiles = members.where("left_tile = 0").select(
            "candidate", "cell", "right_tile"
        )
        join_keys = ["query", "cell", "right_tile"]
        excluded = join_lookup(exclude, candidate_tiles, "candidate").groupBy(
            *join_keys
        )
        probes = probes.join(
            excluded.agg(F.expr("collect_set(candidate) AS excluded")),
            join_keys,
            "left",
        )

    def match_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return Block.of(candidates).best_matches(queries, k, decimals)

    def group_by_tile(df: DataFrame):
        # Matching is CPU-heavy relative to its input size, so its partitions must not be coalesced.
        return df.repartition(parallelism(spark), "cell", *TILE).groupBy("cell", *TILE)

    matches = (
        group_by_tile(probes)
        .cogroup(group_by_tile(members))
        .applyInArrow(match_tile, MATCH_SCHEMA)
    )
    return merge_matches(matches, k, decimals)
