"""Queries that use the saved model for prediction, evaluation, recommendation and similarity search."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.training import rebuild_store
from shelfrank.model import evaluate, recommend
from shelfrank.model.factors import drop_cold_start, score_pairs
from shelfrank.model.online import fold_in
from shelfrank.model.segments import cluster_users
from shelfrank.operators.indexing import union_sides
from shelfrank.plans.inputs import (
    MODEL_CTE,
    RATINGS_CTE,
    SCORED_CTE,
    ratings,
    load_saved_model,
    read_topic_events,
)
from shelfrank.sources.models import load_model, save_model
from shelfrank.workspace import work_folder


def _score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_pairs(ratings(spark, data_dir), load_saved_model(spark, data_dir))


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save, overwrite and reload the model, then return each label with a checksum of its vector."""
    model = load_saved_model(spark, data_dir)
    path = save_model(model, work_folder(spark, "model")).require_saved()
    reloaded_model = load_model(spark, save_model(model, path).require_saved())
    users = reloaded_model.user_labels.join(
        reloaded_model.user_factors, "user_index", "left"
    )
    products = reloaded_model.product_labels.join(
        reloaded_model.product_factors, "product_index", "left"
    )
    checksum_expr = " + ".join(
        f"features[{i}] * {i + 1}D" for i in range(reloaded_model.rank)
    )
    return union_sides(
        users.withColumnRenamed("user_index", "idx"),
        products.withColumnRenamed("product_index", "idx"),
        "idx",
        "features IS NOT NULL AS has_vector",
        f"{checksum_expr} AS weighted_sum",
    )


SAVE_AND_RELOAD_MODEL_SQL = """
SELECT side, id, idx, features IS NOT NULL AS has_vector,
       list_dot_product(features::DOUBLE[], range(1, 11)::DOUBLE[]) AS weighted_sum
FROM (
    SELECT 'user' AS side, user_id AS id, user_index AS idx, features
    FROM user_labels LEFT JOIN user_factors USING (user_index)
    UNION ALL
    SELECT 'product', product_id, product_index, features
    FROM product_labels LEFT JOIN product_factors USING (product_index)
)
"""


def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's prediction for each rating, excluding cold-start users and products."""
    predictions = drop_cold_start(_score_ratings(spark, data_dir))
    return predictions.select(
        "review_id", "user_index", "product_index", "score", "prediction"
    )


SCORE_REVIEWS_SQL = f"""
WITH {SCORED_CTE}
SELECT review_id, user_index, product_index, score, prediction FROM scored WHERE prediction IS NOT NULL
"""


def saved_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current ratings that the model can score, and compute its RMSE on them."""
    return evaluate.rmse(_score_ratings(spark, data_dir))


SAVED_MODEL_RMSE_SQL = f"""
WITH {SCORED_CTE}
SELECT count(*) AS ratings, count(prediction) AS scored, sqrt(avg((score - prediction) ** 2)) AS rmse
FROM scored
"""


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model's coverage, RMSE and MAE, bucketed by the number of ratings per user."""
    return evaluate.error_by_activity(_score_ratings(spark, data_dir))


ERROR_BY_USER_ACTIVITY_SQL = f"""
WITH {SCORED_CTE}
SELECT band, count(DISTINCT user_id) AS users, count(*) AS ratings, count(prediction) AS scored,
       sqrt(avg((score - prediction) ** 2)) AS rmse, avg(abs(score - prediction)) AS mae
FROM (SELECT *, (2 ** floor(log2(count(*) OVER (PARTITION BY user_id))))::BIGINT AS band FROM scored)
GROUP BY band
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the model's absolute error for each star rating."""
    return evaluate.error_quantiles(drop_cold_start(_score_ratings(spark, data_dir)))


def top_products_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the recommendation store with the model's top five products for each known user."""
    return rebuild_store(load_saved_model(spark, data_dir), work_folder(spark, "store"))


TOP_PRODUCTS_PER_USER_SQL = f"WITH {MODEL_CTE} FROM best"


def approx_top_products_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's approximate top five products, stopping early when little improvement is possible."""
    model = load_saved_model(spark, data_dir)
    return recommend.recommend_nearly_top_n(model.users(), model.products())


def top_unrated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user's top five products, excluding those they have already rated."""
    model = load_saved_model(spark, data_dir)
    return recommend.recommend_top_n(
        model.users(), model.products(), exclude=ratings(spark, data_dir)
    )


TOP_UNRATED_PRODUCTS_SQL = f"""
WITH {RATINGS_CTE}, {MODEL_CTE}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, product_id)::INTEGER AS rank,
       product_id, prediction
FROM predictions ANTI JOIN pairs USING (user_id, product_id) QUALIFY rank <= 5
"""


def top_users_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five users by predicted rating."""
    model = load_saved_model(spark, data_dir)
    return recommend.find_top_users(model.products(), model.users())


TOP_USERS_PER_PRODUCT_SQL = f"""
WITH {MODEL_CTE}
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY prediction DESC, user_id)::INTEGER AS rank,
       user_id, prediction
FROM predictions QUALIFY rank <= 5
"""


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five nearest neighbours by cosine similarity of their factor vectors."""
    model = load_saved_model(spark, data_dir)
    return recommend.find_similar_products(model.products(), model.rank)


SIMILAR_PRODUCTS_SQL = f"""
WITH {MODEL_CTE},
cosines AS (
    SELECT a.product_id, b.product_id AS similar_id, list_cosine_similarity(a.p, b.p) AS similarity
    FROM products a JOIN products b ON a.product_id <> b.product_id
    WHERE list_max(a.p) > 0 AND list_max(b.p) > 0
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY round(similarity, 9) DESC, similar_id)::INTEGER AS rank,
       similar_id, similarity
FROM cosines QUALIFY rank <= 5
"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five approximate nearest neighbours by factor vector similarity."""
    model = load_saved_model(spark, data_dir)
    return recommend.find_similar_users(model.users(), model.rank)


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster known users into eight segments by their factor vectors."""
    model = load_saved_model(spark, data_dir)
    return cluster_users(model.users(), model.rank)


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factor vectors for cold-start users from their events, without retraining."""
    user_factors = fold_in(
        read_topic_events(spark, data_dir), load_saved_model(spark, data_dir), "user"
    )
    return user_factors.withColumnRenamed("ratings", "events")


def fold_in_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factor vectors for cold-start products so they can be recommended immediately."""
    product_factors = fold_in(
        read_topic_events(spark, data_dir), load_saved_model(spark, data_dir), "product"
    )
    return product_factors.withColumnRenamed("ratings", "events")
