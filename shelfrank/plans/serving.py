"""Plans for serving, refreshing and evaluating the recommendation store."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.maintenance import refresh_active_users
from shelfrank.model.recommend import normalize_vectors, explain_lists, recommend_top_n
from shelfrank.operators import lookups, store_reports
from shelfrank.operators.lists import (
    DEFAULT_EXPORTED_USERS,
    to_product_lists,
    with_list_size,
)
from shelfrank.plans.inputs import (
    EVENTS_CTE,
    MODEL_CTE,
    RATINGS_CTE,
    STORE_CTE,
    ratings,
    load_saved_model,
    read_serving_store,
    read_topic_events,
)
from shelfrank.sources import store
from shelfrank.sources.tables import create_empty_table, read_table
from shelfrank.workspace import work_folder


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def serve_recommendation_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each logged request in the store and flag whether the user was found."""
    requests = (
        _read_requests(spark, data_dir).select("request_id", "user_id").distinct()
    )
    return with_list_size(
        lookups.recommendations_for_users(read_serving_store(spark, data_dir), requests)
    )


SERVE_RECOMMENDATION_LOOKUPS_SQL = f"""
WITH {STORE_CTE}
SELECT DISTINCT request_id, user_id, list_size IS NOT NULL AS found, list_size, products
FROM lookup_requests LEFT JOIN lists USING (user_id)
"""


def lookup_one_user(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Return the stored recommendations for one user, defaulting to the most requested user."""
    if user_id is None:
        user_id = lookups.get_most_requested_user(_read_requests(spark, data_dir))
    if user_id is None:
        return create_empty_table(
            spark, "user_id string, found boolean, list_size int, products string"
        )
    return with_list_size(
        lookups.recommendations_for_user(read_serving_store(spark, data_dir), user_id)
    )


LOOKUP_ONE_USER_SQL = f"""
WITH {STORE_CTE},
asked AS (
    SELECT user_id FROM lookup_requests WHERE user_id IS NOT NULL
    GROUP BY user_id ORDER BY count(DISTINCT request_id) DESC, user_id LIMIT 1
)
SELECT user_id, list_size IS NOT NULL AS found, list_size, products
FROM asked LEFT JOIN lists USING (user_id)
"""


def export_recommendation_object(
    spark: SparkSession, data_dir: str, max_users: int = DEFAULT_EXPORTED_USERS
) -> DataFrame:
    """Export recommendations for the first ``max_users`` users as one JSON object for a lookup service."""
    path = f"{work_folder(spark, 'export')}/recommendations.json"
    store.write_recommendation_object(
        read_serving_store(spark, data_dir), path, max_users
    )
    return with_list_size(store.read_recommendation_object(spark, path))


EXPORT_RECOMMENDATION_OBJECT_SQL = (
    f"WITH {STORE_CTE} FROM lists ORDER BY user_id LIMIT 50"
)


def lookups_with_popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requesting user's stored list, falling back to popular products they have not rated."""
    return lookups.with_popular_fallback(
        _read_requests(spark, data_dir),
        read_serving_store(spark, data_dir),
        ratings(spark, data_dir),
    )


LOOKUPS_WITH_POPULAR_FALLBACK_SQL = f"""
WITH {RATINGS_CTE}, {STORE_CTE},
asking AS (SELECT DISTINCT user_id FROM lookup_requests WHERE user_id <> ''),
own AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY min(place))::INTEGER AS rank, product_id
    FROM asking JOIN entries USING (user_id) WHERE product_id IS NOT NULL GROUP BY user_id, product_id
),
popular AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY raters DESC, product_id)::INTEGER AS rank,
           product_id
    FROM (
        FROM (FROM asking ANTI JOIN own USING (user_id)),
             (SELECT product_id, count(*) AS raters FROM pairs GROUP BY product_id)
    ) ANTI JOIN pairs USING (user_id, product_id)
)
FROM (SELECT *, 'stored' AS source FROM own UNION ALL SELECT *, 'popular' FROM popular) WHERE rank <= 5
"""


def daily_lookup_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily lookup hit rate and the number of misses that a new export would fix."""
    known_users = load_saved_model(spark, data_dir).users()
    return lookups.daily_hit_rate(
        _read_requests(spark, data_dir),
        read_serving_store(spark, data_dir),
        known_users,
    )


DAILY_LOOKUP_HIT_RATE_SQL = f"""
WITH {STORE_CTE}, {MODEL_CTE}
SELECT requested_at::DATE AS request_day, count(*) AS requests, count(list_size) AS found,
       count(list_size) / count(*) AS hit_rate,
       count(user_index) FILTER (list_size IS NULL) AS recoverable,
       count(DISTINCT user_id) FILTER (list_size IS NULL) AS missed_users
FROM (SELECT DISTINCT * FROM lookup_requests) LEFT JOIN lists USING (user_id) LEFT JOIN users USING (user_id)
GROUP BY request_day
"""


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each stored recommendation using the most similar product that the user liked."""
    model = load_saved_model(spark, data_dir)
    return explain_lists(
        read_serving_store(spark, data_dir),
        ratings(spark, data_dir),
        model.products(),
        model.rank,
    )


EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH {RATINGS_CTE}, {STORE_CTE}, {MODEL_CTE},
listed AS (SELECT DISTINCT user_id, product_id FROM entries WHERE product_id IS NOT NULL),
liked AS (
    SELECT DISTINCT user_id, product_id AS because_id, p AS q
    FROM ratings JOIN products USING (product_id) WHERE score >= 4
),
reasons AS (
    SELECT user_id, product_id, because_id, list_cosine_similarity(p, q) AS similarity
    FROM listed JOIN products USING (product_id) JOIN liked USING (user_id)
    WHERE because_id <> product_id AND list_max(p) > 0 AND list_max(q) > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY round(similarity, 9) DESC, because_id) = 1
)
FROM listed LEFT JOIN reasons USING (user_id, product_id)
"""


def refresh_store_for_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the store, upsert lists for users with new events, and return each list with the action taken."""
    path = work_folder(spark, "store")
    store.write_recommendations(read_serving_store(spark, data_dir), path)
    refreshed = refresh_active_users(
        read_topic_events(spark, data_dir), load_saved_model(spark, data_dir), path
    )
    return with_list_size(refreshed).select("user_id", "products", "action")


REFRESH_STORE_FOR_ACTIVE_USERS_SQL = f"""
WITH {EVENTS_CTE}, {STORE_CTE}, {MODEL_CTE},
fresh AS (
    SELECT user_id, string_agg(product_id, ',' ORDER BY rank) AS products
    FROM best SEMI JOIN valid USING (user_id) GROUP BY user_id
)
SELECT *, if(user_id IN (SELECT user_id FROM stored_recommendations), 'updated', 'inserted') AS action
FROM fresh
UNION ALL
SELECT user_id, lists.products, 'kept'
FROM stored_recommendations ANTI JOIN fresh USING (user_id) LEFT JOIN lists USING (user_id)
"""


def recommendation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each user's list would change if the store were rebuilt from the saved model."""
    model = load_saved_model(spark, data_dir)
    new_lists = to_product_lists(recommend_top_n(model.users(), model.products()))
    return store_reports.list_churn(read_serving_store(spark, data_dir), new_lists)


RECOMMENDATION_CHURN_SQL = f"""
WITH {STORE_CTE}, {MODEL_CTE},
served AS (
    SELECT DISTINCT user_id, product_id, true AS was FROM entries WHERE place <= 5 AND product_id IS NOT NULL
),
compared AS (FROM served FULL JOIN best USING (user_id, product_id))
SELECT user_id, (count(rank) FILTER (was))::INTEGER AS kept, (count(rank) - kept)::INTEGER AS added,
       (count(was) - kept)::INTEGER AS removed
FROM (SELECT user_id FROM stored_recommendations UNION SELECT user_id FROM users)
LEFT JOIN compared USING (user_id) GROUP BY user_id
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the top five served recommendations against users' subsequent positive ratings."""
    return store_reports.ranking_quality(
        read_serving_store(spark, data_dir), read_topic_events(spark, data_dir)
    )


RANKING_QUALITY_SQL = f"""
WITH {EVENTS_CTE}, {STORE_CTE},
likes AS (
    SELECT user_id, product_id, min(place) FILTER (place <= 5) AS place
    FROM valid JOIN lists USING (user_id) LEFT JOIN entries USING (user_id, product_id)
    WHERE score >= 4 GROUP BY user_id, product_id
),
judged AS (
    SELECT count(*) AS liked, count(place) AS hits, coalesce(sum(1 / log2(place + 1)), 0) AS gain,
           sum(1 / log2(ideal + 1)) FILTER (ideal <= 5) AS best_gain
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id) AS ideal FROM likes) GROUP BY user_id
)
SELECT count(*) AS users, avg((hits > 0)::INTEGER) AS hit_rate, avg(hits / 5) AS precision_at_5,
       avg(hits / liked) AS recall_at_5, avg(gain / best_gain) AS ndcg_at_5
FROM judged
"""


def list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intra-list diversity of each served list from the saved model's product vectors."""
    model = load_saved_model(spark, data_dir)
    unit_vectors = normalize_vectors(model.products(), "product", model.rank)
    return store_reports.list_diversity(
        read_serving_store(spark, data_dir), unit_vectors, model.rank
    )


LIST_DIVERSITY_SQL = f"""
WITH {STORE_CTE}, {MODEL_CTE},
listed AS (SELECT DISTINCT user_id, product_id, p FROM entries JOIN products USING (product_id) WHERE list_max(p) > 0)
SELECT user_id, count(DISTINCT a.product_id)::INTEGER AS compared,
       1 - avg(list_cosine_similarity(a.p, b.p)) AS diversity
FROM listed a JOIN listed b USING (user_id) WHERE a.product_id <> b.product_id GROUP BY user_id
"""


def product_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each product is recommended with how often it is rated, to show popularity bias."""
    return store_reports.product_exposure(
        read_serving_store(spark, data_dir), ratings(spark, data_dir)
    )


PRODUCT_EXPOSURE_SQL = f"""
WITH {RATINGS_CTE}, {STORE_CTE},
listed AS (
    SELECT product_id, count(DISTINCT user_id) AS n, count(*) FILTER (place = 1) AS firsts
    FROM entries WHERE product_id IS NOT NULL GROUP BY product_id
),
counts AS (
    SELECT product_id, coalesce(n, 0) AS lists, coalesce(firsts, 0) AS first_places, coalesce(r, 0) AS raters
    FROM listed FULL JOIN (SELECT product_id, count(*) AS r FROM pairs GROUP BY product_id) USING (product_id)
)
SELECT *, lists / nullif(sum(lists) OVER (), 0) AS list_share, raters / nullif(sum(raters) OVER (), 0) AS rater_share
FROM counts
"""


def validate_recommendation_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the store before serving and report data quality issues per user."""
    model = load_saved_model(spark, data_dir)
    return store_reports.validate_store(
        read_serving_store(spark, data_dir), model.user_labels, model.product_labels
    )


VALIDATE_RECOMMENDATION_STORE_SQL = f"""
WITH {STORE_CTE},
findings AS (
    SELECT user_id, 'unlabelled_user' AS problem FROM stored_recommendations ANTI JOIN user_labels USING (user_id)
    UNION ALL SELECT user_id, 'null_list' FROM stored_recommendations WHERE recommendations IS NULL
    UNION ALL SELECT user_id, 'wrong_length' FROM lists WHERE list_size <> 5
    UNION ALL SELECT user_id, 'null_entry' FROM entries WHERE product_id IS NULL
    UNION ALL (
        SELECT user_id, 'repeated_entry' FROM entries WHERE product_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, product_id) > 1
    )
    UNION ALL
    SELECT user_id, 'unlabelled_product' FROM entries ANTI JOIN product_labels USING (product_id)
    WHERE product_id IS NOT NULL
)
SELECT user_id, problem, count(*)::INTEGER AS occurrences FROM findings GROUP BY user_id, problem
"""
