"""Test data builders, result assertions and reference implementations of the numerical routines."""

import itertools
import math
from collections.abc import Iterable

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.model.factors import FactorModel
from shelfrank.sources.tables import SCHEMAS, create_small_table, table_path

REVIEWS_SCHEMA = "review_id bigint, user_id string, product_id string, score string, review_time string"
RATINGS_SCHEMA = "user_id string, product_id string, score float"
PAIRS_SCHEMA = "user_id string, product_id string"
STORE_SCHEMA = SCHEMAS["stored_recommendations"]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_small_table(spark, [dict(zip(columns, row)) for row in rows], schema)


def make_reviews(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build reviews from ``user_id, product_id, score, review_time`` tuples, with ids starting at 0."""
    return table(spark, REVIEWS_SCHEMA, [(i, *row) for i, row in enumerate(rows)])


def make_vectors(spark: SparkSession, side: str, vectors: dict) -> DataFrame:
    rows = [(id_, [float(x) for x in vector]) for id_, vector in vectors.items()]
    return table(spark, f"{side}_id string, features array<float>", rows)


def make_model(spark: SparkSession, users: dict, products: dict) -> FactorModel:
    """Build a model from the given vectors. An id mapped to None gets a label but no factors."""
    tables = {}
    for side, vectors in (("user", users), ("product", products)):
        factors = [
            (i, [float(x) for x in v])
            for i, v in enumerate(vectors.values())
            if v is not None
        ]
        tables[f"{side}_labels"] = table(
            spark, SCHEMAS[f"{side}_labels"], enumerate(vectors)
        )
        tables[f"{side}_factors"] = table(spark, SCHEMAS[f"{side}_factors"], factors)
    return FactorModel(len(factors[0][1]), **tables)


def by_id(vectors: DataFrame, id_column: str) -> dict[str, np.ndarray]:
    return {row[id_column]: np.array(row.features) for row in vectors.collect()}


def collect_sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Collect rows as sorted tuples, rounding floats in the sort key to tolerate floating-point error."""

    def sort_key(row: tuple) -> list:
        return [
            (x is None, round(x, 5) if isinstance(x, float) else repr(x)) for x in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates, with floats compared within ``tolerance``."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in itertools.zip_longest(
        actual, expected, fillvalue=()
    ):
        matches = [
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in itertools.zip_longest(actual_row, expected_row, fillvalue=...)
        ]
        assert all(
            matches
        ), f"{actual_row} is not {expected_row}; {len(actual)} rows for {len(expected)} expected"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def brute_force_top_k(
    queries: dict, candidates: dict, k: int, exclude=frozenset(), decimals=12
) -> list[tuple]:
    """Return the top ``k`` ``query, rank, candidate, score`` rows per query by scoring and sorting every pair."""
    ranked = []
    for query, vector in queries.items():
        scores = {
            c: float(vector @ v)
            for c, v in candidates.items()
            if (query, c) not in exclude
        }
        top_k = sorted(scores, key=lambda c: (-round(scores[c], decimals), c))[:k]
        ranked += [(query, rank, c, scores[c]) for rank, c in enumerate(top_k, 1)]
    return ranked


def fit_nonnegative_ridge(features, scores, ridge: float, prior=0.0) -> np.ndarray:
    """Fit a non-negative ridge regression by coordinate descent."""
    features = np.array(features)
    lhs = features.T @ features + ridge * np.eye(features.shape[1])
    rhs = features.T @ np.array(scores) + ridge * prior
    vector, max_delta = np.zeros(len(rhs)), 1.0
    while max_delta > 1e-10:
        prev_vector = vector.copy()
        for i in range(len(vector)):
            vector[i] = max(0.0, vector[i] + (rhs[i] - lhs[i] @ vector) / lhs[i, i])
        max_delta = np.abs(vector - prev_vector).max()
    return vector


def make_low_rank_ratings(
    users: int = 60, products: int = 40, seed: int = 0
) -> list[tuple]:
    """Sample about half the entries of a rank-2 rating matrix, with all scores between 1 and 5."""
    rng = np.random.default_rng(seed)
    scores = rng.uniform(0.75, 1.55, (users, 2)) @ rng.uniform(
        0.75, 1.55, (2, products)
    )
    sampled_indices = zip(*np.nonzero(rng.random(scores.shape) < 0.5))
    return [
        (f"u{u}", f"p{p}", float(np.float32(scores[u, p]))) for u, p in sampled_indices
    ]


def root_mean_square(errors: Iterable[float]) -> float:
    return float(np.sqrt(np.mean(np.square(list(errors)))))
