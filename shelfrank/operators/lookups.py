"""Look up recommendations for requests. Ids are matched exactly, without normalization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.indexing import count_ratings, index_by_frequency
from shelfrank.operators.lists import LIST_LENGTH, explode_recommendations
from shelfrank.operators.ordering import top_per_group
from shelfrank.operators.reviews import rated_pairs
from shelfrank.operators.skew import join_lookup
from shelfrank.workspace import run_concurrently, materialize

_FOUND = "recommendations IS NOT NULL AS found"


def recommendations_for_user(store: DataFrame, user_id: str) -> DataFrame:
    """Return one ``user_id, found, recommendations`` row. The id filter is pushed down to the store scan."""
    stored = store.where(F.col("user_id") == user_id)
    result = stored.agg(
        F.lit(user_id).alias("user_id"),
        F.expr("first(recommendations) AS recommendations"),
    )
    return result.selectExpr("user_id", _FOUND, "recommendations")


def recommendations_for_users(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``found`` and ``recommendations`` to each request. An empty list counts as found."""
    joined = join_lookup(requests, store, "user_id", "left")
    return joined.selectExpr(*requests.columns, _FOUND, "recommendations")


def get_most_requested_user(requests: DataFrame) -> str | None:
    """Return the user id with the most distinct requests, breaking ties by lowest id."""
    requests_with_user = requests.where("user_id IS NOT NULL")
    counts = requests_with_user.groupBy("user_id").agg(
        F.expr("count(DISTINCT request_id) AS requests")
    )
    top_user = counts.orderBy(F.desc("requests"), "user_id").first()
    return top_user.user_id if top_user else None


def daily_hit_rate(
    requests: DataFrame, store: DataFrame, known_users: DataFrame
) -> DataFrame:
    """Compute the store's daily hit rate and the number of misses a fresh export would recover.

    Requests are pre-aggregated by day and user, so a hot user adds only one row per day to the joins.
    """
    daily_user_counts = (
        requests.selectExpr(
            "request_id", "date(requested_at) AS request_day", "user_id"
        )
        .distinct()
        .groupBy("request_day", "user_id")
        .agg(F.expr("count(*) AS n"))
    )
    stored_users = store.where("recommendations IS NOT NULL").selectExpr(
        "user_id", "true AS stored"
    )
    return (
        daily_user_counts.join(stored_users, "user_id", "left")
        .join(known_users.selectExpr("user_id", "true AS known"), "user_id", "left")
        .groupBy("request_day")
        .agg(
            F.expr("sum(n) AS requests"),
            F.expr("sum(if(stored, n, 0)) AS found"),
            F.expr("sum(if(stored, n, 0)) / sum(n) AS hit_rate"),
            F.expr("sum(if(stored IS NULL AND known, n, 0)) AS recoverable"),
            F.expr("count(user_id) FILTER (WHERE stored IS NULL) AS missed_users"),
        )
    )


def with_popular_fallback(
    requests: DataFrame, store: DataFrame, ratings: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return ranked recommendations per requesting user, with ``source`` set to ``stored`` or ``popular``."""
    users = requests.where("user_id <> ''").select("user_id").distinct()
    cleaned_lists = store.selectExpr(
        "user_id",
        f"slice(array_distinct(array_compact(recommendations)), 1, {n}) AS recommendations",
    )
    user_lists, pairs = run_concurrently(
        requests.sparkSession,
        lambda: materialize(users.join(cleaned_lists, "user_id", "left")),
        lambda: materialize(rated_pairs(ratings)),
    )
    fallback_users = user_lists.where(
        "coalesce(array_size(recommendations), 0) = 0"
    ).select("user_id")
    popular = recommend_popular_unrated(fallback_users, pairs, n).selectExpr(
        "*", "'popular' AS source"
    )
    return (
        explode_recommendations(user_lists)
        .selectExpr("*", "'stored' AS source")
        .unionByName(popular)
    )


def recommend_popular_unrated(
    users: DataFrame, pairs: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``n`` unrated products, ranked by number of raters.

    In the popularity ranking, each of a user's first ``n`` unrated products is at most ``n`` positions
    after the start or after a product they rated. Only those positions are candidates, so the cost
    scales with the number of ratings rather than with users times products.
    """
    popularity = index_by_frequency(
        count_ratings(pairs, "product_id"), "product"
    ).selectExpr("product_id", "product_index AS place")
    user_counts = count_ratings(pairs, "user_id").join(users, "user_id", "left_semi")
    rated_positions = (
        join_lookup(
            join_lookup(pairs, popularity, "product_id"), user_counts, "user_id"
        )
        .where(f"place < ratings + {n}")
        .select("user_id", "place")
        .union(users.selectExpr("user_id", "-1L"))
    )
    unrated_positions = (
        rated_positions.selectExpr(
            "user_id", f"posexplode(sequence(place, place + {n})) AS (step, place)"
        )
        .groupBy("user_id", "place")
        .agg(F.expr("min(step) AS step"))
        .where("step > 0")
    )
    top_positions = top_per_group(unrated_positions, "user_id", "place", n)
    return join_lookup(top_positions, popularity, "place").select(
        "user_id", "rank", "product_id"
    )
