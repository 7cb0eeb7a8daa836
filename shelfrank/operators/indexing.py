"""Lookup tables that map string ids to the dense integer indices used by matrix factorisation.

A ``side`` is ``"user"`` or ``"product"``; its columns are ``<side>_id`` and ``<side>_index``. The
lookup tables are DataFrames applied through joins, so they can be of any size.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.ordering import add_row_index
from shelfrank.operators.skew import join_lookup
from shelfrank.workspace import run_concurrently

SIDES = ("user", "product")


def count_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Count ``ratings`` for each value of the ``key`` column."""
    return ratings.groupBy(key).agg(F.expr("count(*) AS ratings"))


def index_by_frequency(counts: DataFrame, side: str) -> DataFrame:
    """Add a zero-based ``<side>_index`` ordered by ``ratings`` descending, breaking ties by id."""
    return add_row_index(
        counts, [F.desc("ratings"), F.asc(f"{side}_id")], f"{side}_index"
    )


def build_id_index(ratings: DataFrame, side: str) -> DataFrame:
    """Return ``<side>_id, <side>_index int, ratings`` for each id, indexed by descending rating count."""
    counts = count_ratings(ratings.where(f"{side}_id IS NOT NULL"), f"{side}_id")
    overflow_error = f"raise_error('more {side}s than a 32-bit index can number')"
    index_expr = (
        f"coalesce(try_cast({side}_index AS int), {overflow_error}) AS {side}_index"
    )
    return index_by_frequency(counts, side).selectExpr(
        f"{side}_id", index_expr, "ratings"
    )


def build_id_indexes(ratings: DataFrame) -> list[DataFrame]:
    """Build the user and product lookup tables concurrently."""
    return run_concurrently(
        ratings.sparkSession,
        *(partial(build_id_index, ratings, side) for side in SIDES),
    )


def encode_ids(ratings: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``user_index`` and ``product_index``, dropping rows with an unindexed id."""
    with_product = join_lookup(
        ratings, products.select("product_id", "product_index"), "product_id"
    )
    return join_lookup(with_product, users.select("user_id", "user_index"), "user_id")


def to_ratings(indexed: DataFrame) -> DataFrame:
    """Return the sparse rating matrix as triples. Repeated pairs are not deduplicated."""
    return indexed.selectExpr("user_index", "product_index", "score AS rating")


def extend_labels(labels: DataFrame, ratings: DataFrame, side: str) -> DataFrame:
    """Extend ``labels`` with the ids found only in ``ratings``, flagged as ``is_new``.

    Existing indices never change and gaps are not reused, so a saved model stays valid. New ids are
    assigned indices above the current maximum, by descending rating count.
    """
    id_column = f"{side}_id"
    index_column = f"{side}_index"
    unlabelled = count_ratings(ratings, id_column).join(labels, id_column, "left_anti")
    next_index = labels.selectExpr(f"coalesce(max({index_column}) + 1, 0)").scalar()
    new_labels = index_by_frequency(unlabelled, side).withColumn(
        index_column, F.col(index_column) + next_index
    )
    existing_labels = labels.selectExpr(index_column, id_column, "false AS is_new")
    return existing_labels.union(new_labels.selectExpr(index_column, id_column, "true"))


def union_sides(users: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Union users and products as ``side, id`` plus the SQL expressions in ``columns``."""
    user_rows = users.selectExpr("'user' AS side", "user_id AS id", *columns)
    return user_rows.union(products.selectExpr("'product'", "product_id", *columns))
