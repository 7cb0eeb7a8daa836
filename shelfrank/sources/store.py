"""The recommendation store: ``user_id, recommendations``, with each list ranked best first."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.lists import DEFAULT_EXPORTED_USERS, to_recommendation_map
from shelfrank.sources import files
from shelfrank.sources.tables import SCHEMAS, create_empty_table
from shelfrank.sources.versions import VersionedTable, live_versions, version_folders

STORE_SCHEMA = SCHEMAS["stored_recommendations"]


def _store_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, STORE_SCHEMA, key=["user_id"])


def _is_plain_table(spark: SparkSession, path: str) -> bool:
    return (
        files.exists(spark, path)
        and not live_versions(spark, path)
        and not version_folders(spark, path)
    )


def write_recommendations(recommendations: DataFrame, path: str) -> None:
    """Overwrite the store. Lookups are served from the old version until the new one is committed."""
    _store_table(recommendations.sparkSession, path).replace(recommendations)


def upsert_recommendations(recommendations: DataFrame, path: str) -> DataFrame:
    """Upsert recommendations by ``user_id`` and return the written rows."""
    spark = recommendations.sparkSession
    if (
        not live_versions(spark, path)
        and not read_recommendations(spark, path).isEmpty()
    ):
        raise ValueError(
            f"{path} is a plain table; copy it with write_recommendations first"
        )
    return _store_table(spark, path).upsert(recommendations)


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Read a store, or a plain Parquet table with the same schema. A missing store reads as empty."""
    if _is_plain_table(spark, path):
        return spark.read.schema(STORE_SCHEMA).parquet(path)
    return _store_table(spark, path).read()


def write_recommendation_object(
    store: DataFrame, path: str, max_users: int = DEFAULT_EXPORTED_USERS
) -> None:
    """Overwrite ``path`` with a JSON object mapping the first ``max_users`` user ids to their recommendations."""
    text = to_recommendation_map(store, max_users).first()["json"]
    files.write_text(store.sparkSession, path, text)


def read_recommendation_object(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_recommendation_object` as a store. A missing file reads as empty."""
    if not files.exists(spark, path):
        return create_empty_table(spark, STORE_SCHEMA)
    parse_expr = (
        "from_json(value, 'map<string, array<string>>', map('mode', 'FAILFAST'))"
    )
    text_df = spark.read.text(path, wholetext=True)
    return text_df.selectExpr(f"explode({parse_expr}) AS (user_id, recommendations)")
