"""Idempotent jobs that keep tables up to date between training runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.model.factors import FactorModel
from shelfrank.model.recommend import recommend_lists
from shelfrank.operators.indexing import extend_labels, union_sides
from shelfrank.operators.latest import PAIR, get_latest_ratings, filter_newer_ratings
from shelfrank.operators.lists import LIST_LENGTH
from shelfrank.operators.profiles import monthly_sketches
from shelfrank.operators.reviews import rejected_reviews
from shelfrank.sources.review_csv import parse_review_files, unusable_review_files
from shelfrank.sources.store import read_recommendations, upsert_recommendations
from shelfrank.sources.tables import SCHEMAS
from shelfrank.sources.versions import VersionedTable, replace_table
from shelfrank.workspace import run_concurrently

CURRENT_RATINGS_SCHEMA = (
    "user_id string, product_id string, score float, event_time bigint, source string"
)


def quarantine_reviews(reviews: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine table with reviews rejected from training, including all fields and the reason."""
    return replace_table(rejected_reviews(reviews), path)


def load_exports(export_files: DataFrame, report_path: str) -> DataFrame:
    """Parse reviews from whole CSV files, and report files with missing columns at ``report_path``."""
    replace_table(unusable_review_files(export_files), report_path)
    return parse_review_files(export_files)


def write_reach_sketches(dated_ratings: DataFrame, path: str) -> DataFrame:
    """Overwrite the monthly sketches used to estimate reach over any range of months."""
    return replace_table(monthly_sketches(dated_ratings), path)


def current_ratings(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table that holds the latest rating per user and product."""
    return VersionedTable(spark, path, CURRENT_RATINGS_SCHEMA, key=PAIR)


def merge_ratings(records: DataFrame, source: str, path: str) -> DataFrame:
    """Upsert timestamped reviews or valid events into the current ratings table, and return it.

    Only records that supersede the stored rating for their key are written, so merge order does not matter.
    """
    table = current_ratings(records.sparkSession, path)
    table.upsert(
        filter_newer_ratings(get_latest_ratings(records, source), table.read())
    )
    return table.read()


def label_table(spark: SparkSession, base_dir: str, side: str) -> VersionedTable:
    """Return the user or product id-to-index table; ``is_new`` flags ids added by the last extension."""
    table_name = f"{side}_labels"
    return VersionedTable(
        spark, f"{base_dir}/{table_name}", f"{SCHEMAS[table_name]}, is_new boolean"
    )


def extend_dictionaries(
    user_labels: DataFrame, product_labels: DataFrame, ratings: DataFrame, base_dir: str
) -> DataFrame:
    """Write both id-to-index tables with new ids from ``ratings`` added; return ``side, id, idx, is_new``."""
    spark = ratings.sparkSession

    def write_extended_labels(side: str, labels: DataFrame) -> DataFrame:
        extended_labels = label_table(spark, base_dir, side).replace(
            extend_labels(labels, ratings, side)
        )
        return extended_labels.withColumnRenamed(f"{side}_index", "idx")

    label_dfs = run_concurrently(
        spark,
        partial(write_extended_labels, "user", user_labels),
        partial(write_extended_labels, "product", product_labels),
    )
    return union_sides(*label_dfs, "idx", "is_new")


def refresh_active_users(
    events: DataFrame, model: FactorModel, store_path: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Upsert recommendations for known users that appear in ``events``, and return the updated store.

    ``action`` indicates whether a user's row was ``inserted``, ``updated`` or ``kept``.
    """
    spark = events.sparkSession
    existing_users = read_recommendations(spark, store_path).selectExpr(
        "user_id", "true AS stored"
    )
    active_users = model.users().join(
        events.select("user_id").distinct(), "user_id", "left_semi"
    )
    recommendations = recommend_lists(active_users, model.products(), n)
    actions = (
        upsert_recommendations(recommendations, store_path)
        .join(existing_users, "user_id", "left")
        .selectExpr("user_id", "if(stored, 'updated', 'inserted') AS action")
    )
    updated_store = read_recommendations(spark, store_path).join(
        actions, "user_id", "left"
    )
    return updated_store.withColumn("action", F.expr("coalesce(action, 'kept')"))
