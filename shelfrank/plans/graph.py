"""Queries on the user-product rating graph, ignoring scores."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import co_rating, graph
from shelfrank.operators.overlap import find_overlapping_accounts
from shelfrank.operators.reviews import rated_pairs
from shelfrank.plans.inputs import RATINGS_CTE, ratings
from shelfrank.workspace import materialize


def _load_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(rated_pairs(ratings(spark, data_dir)))


def co_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five neighbours by Jaccard similarity of their raters."""
    return co_rating.co_rated_neighbors(_load_rated_pairs(spark, data_dir))


_NEIGHBORS_CTE = f"""{RATINGS_CTE},
reach AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS raters FROM pairs),
shared AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS shared_users,
           count(*) / (a.raters + b.raters - count(*)) AS similarity
    FROM reach a JOIN reach b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.raters, b.raters HAVING count(*) >= 2
),
neighbors AS (
    SELECT product_id,
           row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_id)::INTEGER AS rank,
           other_id, shared_users, similarity
    FROM shared QUALIFY rank <= 5
)"""

CO_RATED_PRODUCTS_SQL = f"WITH {_NEIGHBORS_CTE} FROM neighbors"


def neighbor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per user by item-based collaborative filtering, without a model."""
    pairs = _load_rated_pairs(spark, data_dir)
    return co_rating.recommend_from_neighbors(
        pairs, materialize(co_rating.co_rated_neighbors(pairs))
    )


NEIGHBOR_RECOMMENDATIONS_SQL = f"""
WITH {_NEIGHBORS_CTE},
candidates AS (
    SELECT user_id, other_id AS product_id, sum(similarity) AS strength
    FROM pairs JOIN neighbors USING (product_id) GROUP BY user_id, other_id
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(strength, 9) DESC, product_id)::INTEGER AS rank,
       product_id, strength
FROM candidates ANTI JOIN pairs USING (user_id, product_id) QUALIFY rank <= 5
"""


def approx_overlapping_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs sharing at least half their products; overlap is exact, but a few pairs may be missed."""
    return find_overlapping_accounts(_load_rated_pairs(spark, data_dir))


def rating_graph_k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core of the rating graph in which every user and product has degree five or more."""
    return graph.compute_k_core(rated_pairs(ratings(spark, data_dir)))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components; model scores are not comparable across them."""
    return graph.find_rating_components(ratings(spark, data_dir))
