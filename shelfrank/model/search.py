"""Top-k maximum inner product search between query and candidate vectors.

Queries are ``query string, vector`` and candidates ``candidate string, vector``, with unique ids.
Results are ``query, rank, candidate, score``. Only the top scores are materialized as rows.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.model.cells import (
    Cells,
    merge_matches,
    search_all_cells,
    search_near_cells,
)
from shelfrank.model.matching import LIST_SCHEMA, MATCH_SCHEMA, Block
from shelfrank.operators.ordering import top_per_group
from shelfrank.operators.skew import join_lookup
from shelfrank.sizing import (
    ROWS_PER_TASK,
    byte_setting,
    input_bytes,
    parallelism,
    vectors_fit_broadcast,
)
from shelfrank.workspace import materialize

# Stored vector bytes multiplied by the number of vectors they are scored against: about 0.1 s of work.
_WORK_PER_TASK = 300_000_000

# A scanned block should contain far more rows than the matches it emits.
_SCANNED_ROWS = 200_000

_EXACT_CELLS_PER_TASK = 200
_APPROXIMATE_CELL_ROWS = 400
PROBES = 6


class Searcher:
    """Reusable top-k search over a fixed set of candidates.

    Candidates within the size limit are broadcast once and queries are scored in batches. Otherwise
    each search partitions them into cells. Queries may have an ``excluded`` array of candidates to skip.
    """

    def __init__(self, candidates: DataFrame):
        self._candidates = candidates
        self._offered = _broadcast_if_small(candidates, "candidate")

    def matches(
        self,
        queries: DataFrame,
        k: int,
        exclude: DataFrame | None = None,
        decimals: int | None = None,
        tolerance: float = 0.0,
    ) -> DataFrame:
        """Return each query's top ``k`` candidates, breaking ties by id.

        If given, the pairs in ``exclude`` override the ``excluded`` column. With ``decimals``, scores are
        compared after rounding. The search is exact unless ``tolerance`` is set, which allows a positive
        score to be up to that fraction below the true score at its rank.
        """
        _validate_k(k)
        if not 0 <= tolerance < 1:
            raise ValueError(
                f"the tolerance must be at least 0 and below 1, not {tolerance}"
            )
        if self._offered is None:
            if exclude is None and "excluded" in queries.columns:
                exclude = queries.selectExpr("query", "explode(excluded) AS candidate")
            return _top_matches_by_cells(
                queries.drop("excluded"),
                self._candidates,
                k,
                exclude,
                decimals,
                tolerance,
            )
        if exclude is not None:
            # The semi join bounds each exclusion list by the candidate table, which passed the size check.
            relevant = join_lookup(
                exclude, self._candidates.select("candidate"), "candidate", "left_semi"
            )
            excluded = relevant.groupBy("query").agg(
                F.expr("collect_set(candidate) AS excluded")
            )
            queries = queries.drop("excluded").join(excluded, "query", "left")
        return self._scan(
            queries,
            k,
            partial(Block.best_matches, decimals=decimals, tolerance=tolerance),
            MATCH_SCHEMA,
        )

    def lists(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact top ``k`` as one ``query, candidates, scores`` row per query, even if it has no matches."""
        _validate_k(k)
        if self._offered is not None:
            return self._scan(queries, k, Block.best_lists, LIST_SCHEMA)
        sorted_matches = F.expr(
            "sort_array(collect_list(struct(rank, candidate, score))) AS best"
        )
        with_matches = queries.join(
            self.matches(queries, k).groupBy("query").agg(sorted_matches),
            "query",
            "left",
        )
        return with_matches.selectExpr(
            "query",
            "coalesce(best.candidate, array()) AS candidates",
            "coalesce(best.score, array()) AS scores",
        )

    def _scan(
        self,
        queries: DataFrame,
        k: int,
        search_fn: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        candidates_bc = self._offered
        max_duplicates = None if "excluded" in queries.columns else k

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = Block.of(candidates_bc.value, max_duplicates)
            for batch in batches:
                yield from search_fn(block, pa.table(batch), k).to_batches()

        return _repartition_for_scoring(
            queries, "query", len(candidates_bc.value)
        ).mapInArrow(search_partition, schema)


def top_matches_broadcast_queries(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Find top matches as in :meth:`Searcher.matches`, for when the queries are the smaller side.

    Queries within the size limit are broadcast. Each task finds their top matches in its own partition
    of the candidates, and the partial results are merged.
    """
    _validate_k(k)
    queries_bc = _broadcast_if_small(queries, "query")
    if queries_bc is None:
        return Searcher(candidates).matches(queries, k)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidate_batch in _rebatch(batches, _SCANNED_ROWS):
            yield from Block.of(candidate_batch, k).best_matches(
                queries_bc.value, k
            ).to_batches()

    partitioned = _repartition_for_scoring(
        candidates, "candidate", len(queries_bc.value)
    )
    return merge_matches(
        partitioned.mapInArrow(search_partition, MATCH_SCHEMA), k, None
    )


def approximate_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    probes: int = PROBES,
    cell_count: int | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k`` candidates from the ``probes`` most promising cells.

    Scores are exact. Every cell contains at least its pivot, so ``k`` probes always yield ``k`` results.
    More cells make the search cheaper but reduce recall. The default cell size is 400 candidates or the
    square root of the candidate count, whichever is larger.
    """
    _validate_k(k)
    cells = Cells.of(
        _limit_duplicate_vectors(candidates, k), _APPROXIMATE_CELL_ROWS, cell_count
    )
    return search_near_cells(queries, cells, k, max(probes, k))


def _top_matches_by_cells(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude: DataFrame | None,
    decimals: int | None,
    tolerance: float,
) -> DataFrame:
    if exclude is None:
        candidates = _limit_duplicate_vectors(candidates, k)
    cell_rows = math.ceil(
        ROWS_PER_TASK.get(queries.sparkSession) / _EXACT_CELLS_PER_TASK
    )
    return search_all_cells(
        materialize(queries),
        Cells.of(candidates, cell_rows),
        k,
        exclude,
        decimals,
        tolerance,
    )


def _limit_duplicate_vectors(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids per distinct vector, since the rest can never reach the top ``k``."""
    return top_per_group(candidates, "vector", "candidate", k).drop("rank")


def _broadcast_if_small(vectors: DataFrame, id_column: str) -> Broadcast | None:
    """Broadcast the vectors as an Arrow table, or return None if they exceed the configured size limit."""
    if not vectors_fit_broadcast(vectors, id_column, "vector"):
        return None
    return vectors.sparkSession.sparkContext.broadcast(
        vectors.toArrow().combine_chunks()
    )


def _repartition_for_scoring(
    vectors: DataFrame, key: str, broadcast_rows: int
) -> DataFrame:
    """Repartition an input that has too few splits for its workload, since scoring costs far more than reading."""
    spark = vectors.sparkSession
    size_bytes = input_bytes(vectors)
    num_tasks = min(
        1 + size_bytes * broadcast_rows // _WORK_PER_TASK, parallelism(spark)
    )
    num_splits = max(
        1,
        math.ceil(
            size_bytes / byte_setting(spark, "spark.sql.files.maxPartitionBytes")
        ),
    )
    return vectors if num_splits >= num_tasks else vectors.repartition(num_tasks, key)


def _rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= target_rows:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def _validate_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"a list needs at least one place, not {k}")
