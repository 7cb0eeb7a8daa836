"""Convert recommendations between ranked rows and per-user lists, and export them as JSON."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIST_LENGTH = 5
DEFAULT_EXPORTED_USERS = 50

# The JSON object is built in a single task, so larger exports must read the store directly.
MAX_EXPORTED_USERS = 100_000


def to_product_lists(ranked: DataFrame) -> DataFrame:
    """Collect top-N ``user_id, rank, product_id`` rows into one list per user, ordered by rank."""
    sorted_list_sql = "sort_array(collect_list(struct(rank, product_id))).product_id AS recommendations"
    return ranked.groupBy("user_id").agg(F.expr(sorted_list_sql))


def explode_recommendations(store: DataFrame) -> DataFrame:
    """Explode lists into ``user_id, rank, product_id`` rows. Nulls are dropped, leaving gaps in rank."""
    entries = store.selectExpr(
        "user_id", "posexplode(recommendations) AS (place, product_id)"
    )
    non_null_entries = entries.where("product_id IS NOT NULL")
    return non_null_entries.selectExpr("user_id", "place + 1 AS rank", "product_id")


def get_recommended_pairs(store: DataFrame, *columns: str) -> DataFrame:
    """Return distinct recommended ``user_id, product_id`` pairs, plus the SQL expressions in ``columns``."""
    product_sql = "explode(array_distinct(recommendations)) AS product_id"
    return store.selectExpr("user_id", *columns, product_sql).where(
        "product_id IS NOT NULL"
    )


def with_list_size(store: DataFrame) -> DataFrame:
    """Replace each list with its ``list_size`` and a comma-separated ``products`` string for display."""
    return store.selectExpr(
        "* EXCEPT (recommendations)",
        "array_size(recommendations) AS list_size",
        "array_join(recommendations, ',') AS products",
    )


def limit_users(store: DataFrame, max_users: int = DEFAULT_EXPORTED_USERS) -> DataFrame:
    """Return the first ``max_users`` users with a non-null list, ordered by id."""
    if not 0 <= max_users <= MAX_EXPORTED_USERS:
        raise ValueError(
            f"max_users must be from 0 to {MAX_EXPORTED_USERS}, but is {max_users}"
        )
    return (
        store.where("recommendations IS NOT NULL").orderBy("user_id").limit(max_users)
    )


def to_recommendation_map(
    store: DataFrame, max_users: int = DEFAULT_EXPORTED_USERS
) -> DataFrame:
    """Return one row whose ``json`` column maps the first ``max_users`` user ids to their lists."""
    entries_sql = "sort_array(collect_list(struct(user_id, recommendations)))"
    return limit_users(store, max_users).selectExpr(
        f"to_json(map_from_entries({entries_sql})) AS json"
    )
