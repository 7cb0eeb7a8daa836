"""Task-local top-k search of one candidate block for a batch of queries."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.model.arrays import to_matrix

MATCH_SCHEMA = "query string, rank int, candidate string, score double"
LIST_SCHEMA = "query string, candidates array<string>, scores array<double>"

_ARROW_SCHEMA = pa.schema(
    {
        "query": pa.string(),
        "rank": pa.int32(),
        "candidate": pa.string(),
        "score": pa.float64(),
    }
)

# The first tile is small, to get a cheap initial score threshold for each query. Later tiles double in size.
_FIRST_TILE, _WIDEST_TILE = 128, 4096

# Number of scores computed per chunk, sized to fit in the CPU cache.
_CACHED_SCORES = 1 << 16

# Allows for floating-point error, relative to a query's maximum possible score.
_MARGIN = 1e-12


@dataclass(frozen=True)
class Block:
    """Candidates sorted by id, with their vectors split into tiles by descending norm."""

    ids: pa.Array
    tiles: list["_Tile"]

    @classmethod
    def of(cls, candidates: pa.Table, copies: int | None = None) -> "Block":
        """Build a reusable search block from ``candidate, vector`` rows.

        Set ``copies`` when no search needs more than that many ids per distinct vector; later ids are skipped.
        """
        by_id = candidates.sort_by("candidate")
        tiles = (
            list(_build_tiles(to_matrix(by_id["vector"]), copies or len(by_id)))
            if len(by_id)
            else []
        )
        return cls(by_id["candidate"].combine_chunks(), tiles)

    def best_matches(
        self,
        queries: pa.Table,
        k: int,
        decimals: int | None = None,
        tolerance: float = 0.0,
    ) -> pa.Table:
        """Return each query's top ``k`` candidates by dot product, skipping those in its ``excluded`` list.

        Ties are broken by ascending id. A score may be below the true score at its rank by a relative ``tolerance``.
        """
        top_idx, scores = self._search(queries, k, decimals, tolerance)
        rows, ranks = np.nonzero(scores > -np.inf)
        columns = [
            queries["query"].take(rows),
            ranks + 1,
            self.ids.take(top_idx[rows, ranks]),
            scores[rows, ranks],
        ]
        return pa.table(columns, schema=_ARROW_SCHEMA)

    def best_lists(self, queries: pa.Table, k: int) -> pa.Table:
        """Return the exact top ``k`` matches as one row per query, ordered by descending score."""
        top_idx, scores = self._search(queries, k, None, 0.0)
        valid = scores > -np.inf
        offsets = np.append(0, np.cumsum(valid.sum(axis=1))).astype(np.int32)
        lists = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.ids.take(top_idx[valid]), scores[valid])
        )
        return pa.table(
            [queries["query"], *lists], names=["query", "candidates", "scores"]
        )

    def _search(
        self, queries: pa.Table, k: int, decimals: int | None, tolerance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` candidate positions and scores, padding the scores with ``-inf``.

        A dot product is bounded by the product of the two norms, so a query stops at the first tile
        whose norms are too small to enter its top ``k`` (Teflioudi et al., 2015).
        """
        top_idx = np.full((len(queries), k), -1)
        scores = np.full((len(queries), k), -np.inf)
        if not len(queries) or not self.tiles:
            return top_idx, scores
        query_vectors = to_matrix(queries["vector"])
        query_norms = np.linalg.norm(query_vectors, axis=1)
        margins = _MARGIN * query_norms * self.tiles[0].longest + (
            0 if decimals is None else 10.0**-decimals
        )
        excluded = self._banned(queries)
        for tile in self.tiles:
            thresholds = scores[:, -1] - margins
            rows = np.flatnonzero(
                (1 - tolerance) * query_norms * tile.longest >= thresholds
            )
            if not len(rows):
                break
            if tile is not self.tiles[0]:
                rows = rows[
                    tile.highest_scores(query_vectors[rows]) >= thresholds[rows]
                ]
            hit_idx, hit_scores = tile.best(query_vectors, rows, excluded, k, decimals)
            hit_idx = np.hstack([top_idx[rows], hit_idx])
            hit_scores = np.hstack([scores[rows], hit_scores])
            order = np.lexsort((hit_idx, -_round_scores(hit_scores, decimals)))[:, :k]
            top_idx[rows], scores[rows] = np.take_along_axis(
                hit_idx, order, 1
            ), np.take_along_axis(hit_scores, order, 1)
        return top_idx, scores

    def _banned(self, queries: pa.Table) -> np.ndarray:
        """Return excluded pairs as a ``(2, n)`` array of query rows and candidate positions, sorted by query row."""
        if "excluded" not in queries.column_names:
            return np.empty((2, 0), dtype=np.intp)
        positions = pc.index_in(
            pc.list_flatten(queries["excluded"]), self.ids
        ).fill_null(-1)
        return np.stack(
            [
                pc.list_parent_indices(queries["excluded"]).to_numpy(),
                positions.to_numpy(),
            ]
        )


@dataclass(frozen=True)
class _Tile:
    """A subset of candidates sorted by ``positions``. The vectors at ``copies`` duplicate those at ``originals``."""

    positions: np.ndarray
    vectors: np.ndarray
    longest: float
    copies: np.ndarray
    originals: np.ndarray

    def highest_scores(self, query_vectors: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [scores.max(axis=1) for _, scores in self._score_pieces(query_vectors)]
        )

    def best(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        excluded: np.ndarray,
        k: int,
        decimals: int | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` positions and scores for the queries in ``rows``, padding the scores with ``-inf``."""
        query_vectors = queries[rows]
        excluded = excluded[
            :, np.isin(excluded[0], rows) & np.isin(excluded[1], self.positions)
        ]
        excluded_rows = np.searchsorted(rows, excluded[0])
        excluded_cols = np.searchsorted(self.positions, excluded[1])
        top_idx = np.empty((len(query_vectors), k), dtype=np.intp)
        for start, chunk in self._score_pieces(query_vectors):
            scores = _round_scores(chunk, decimals)
            row_idx = np.arange(len(chunk))
            # Matrix multiplication may round identical columns differently, but duplicate vectors must tie.
            scores[:, self.copies] = scores[:, self.originals]
            chunk_slice = slice(
                *np.searchsorted(excluded_rows, [start, start + len(scores)])
            )
            scores[excluded_rows[chunk_slice] - start, excluded_cols[chunk_slice]] = (
                -np.inf
            )
            for rank in range(k):
                max_idx = scores.argmax(axis=1)
                top_idx[start + row_idx, rank] = np.where(
                    scores[row_idx, max_idx] > -np.inf, max_idx, -1
                )
                scores[row_idx, max_idx] = -np.inf
        # Recompute with a fixed summation order so a pair gets the same score in every tile and task.
        exact_scores = (query_vectors[:, None, :] * self.vectors[top_idx]).sum(axis=2)
        return self.positions[top_idx], np.where(top_idx >= 0, exact_scores, -np.inf)

    def _score_pieces(
        self, query_vectors: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        chunk_size = _CACHED_SCORES // len(self.vectors)
        for start in range(0, len(query_vectors), chunk_size):
            yield start, query_vectors[start : start + chunk_size] @ self.vectors.T


def _build_tiles(vectors: np.ndarray, max_copies: int) -> Iterator[_Tile]:
    norms = np.linalg.norm(vectors, axis=1)
    norm_order = np.argsort(-norms, kind="stable")
    remaining = norm_order[
        _count_preceding_duplicates(vectors[norm_order]) < max_copies
    ]
    tile_size = _FIRST_TILE
    while len(remaining):
        # Vectors with similar norms would be pruned together, so put them in the same tile.
        tile_size = max(
            tile_size,
            np.count_nonzero(
                norms[remaining[:_WIDEST_TILE]] >= 0.99 * norms[remaining[0]]
            ),
        )
        positions = np.sort(remaining[:tile_size])
        _, first_idx, inverse = np.unique(
            vectors[positions], axis=0, return_index=True, return_inverse=True
        )
        dup_idx = np.setdiff1d(np.arange(len(positions)), first_idx)
        yield _Tile(
            positions,
            vectors[positions],
            norms[remaining[0]],
            dup_idx,
            first_idx[inverse.ravel()[dup_idx]],
        )
        remaining = remaining[tile_size:]
        tile_size = min(2 * tile_size, _WIDEST_TILE)


def _count_preceding_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the consecutive duplicates immediately preceding each vector."""
    indices = np.arange(len(vectors))
    is_run_start = (vectors != np.roll(vectors, 1, axis=0)).any(axis=1)
    return indices - np.maximum.accumulate(indices * is_run_start)


def _round_scores(scores: np.ndarray, decimals: int | None) -> np.ndarray:
    return scores if decimals is None else scores.round(decimals)
