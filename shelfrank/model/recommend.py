"""Top-N recommendations, audiences and nearest neighbours from ``<side>_id, features`` tables.

Ranks start at 1, and exact searches break ties by id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import divide_by_scalar, dot, norm
from shelfrank.model import search
from shelfrank.operators.lists import LIST_LENGTH, get_recommended_pairs
from shelfrank.operators.ordering import top_per_group
from shelfrank.operators.reviews import LIKED_SCORE, rated_pairs
from shelfrank.operators.skew import join_lookup

# Cosine similarities that are equal to this many decimal places are treated as ties.
COSINE_DECIMALS = 9

# Maximum relative score loss allowed in approximate top-N search. Actual losses are rare and much smaller.
TOLERANCE = 0.2


def recommend_top_n(
    users: DataFrame,
    products: DataFrame,
    n: int = LIST_LENGTH,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``n`` predictions as ``user_id, rank, product_id, prediction``.

    The ``user_id, product_id`` pairs in ``exclude`` are skipped and do not count towards ``n``.
    """
    if exclude is not None:
        exclude = exclude.selectExpr("user_id AS query", "product_id AS candidate")
    matches = build_product_searcher(products).matches(
        _to_search_input("query", users, "user"), n, exclude
    )
    return matches.toDF("user_id", "rank", "product_id", "prediction")


def recommend_lists(
    users: DataFrame, products: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return ``user_id, recommendations, predictions`` for every user, with empty arrays if there are no products."""
    lists = build_product_searcher(products).lists(
        _to_search_input("query", users, "user"), n
    )
    return lists.toDF("user_id", "recommendations", "predictions")


def recommend_nearly_top_n(
    users: DataFrame,
    products: DataFrame,
    n: int = LIST_LENGTH,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Approximate :func:`recommend_top_n` by terminating each user's search early.

    The search stops once no remaining product could beat the user's current top ``n`` by more than the
    relative ``tolerance``. Every product remains eligible, and the returned predictions are exact.
    """
    matches = build_product_searcher(products).matches(
        _to_search_input("query", users, "user"), n, tolerance=tolerance
    )
    return matches.toDF("user_id", "rank", "product_id", "prediction")


def build_product_searcher(products: DataFrame) -> search.Searcher:
    return search.Searcher(_to_search_input("candidate", products, "product"))


def find_top_users(
    products: DataFrame, users: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return each product's top ``n`` users by prediction as ``product_id, rank, user_id, prediction``."""
    matches = search.top_matches_broadcast_queries(
        _to_search_input("query", products, "product"),
        _to_search_input("candidate", users, "user"),
        n,
    )
    return matches.toDF("product_id", "rank", "user_id", "prediction")


def find_similar_products(
    products: DataFrame, rank: int, n: int = LIST_LENGTH
) -> DataFrame:
    """Return each product's ``n`` nearest neighbours by cosine as ``product_id, rank, similar_id, similarity``."""
    normalized = normalize_vectors(products, "product", rank)
    matches = build_product_searcher(normalized).matches(
        _to_search_input("query", normalized, "product"),
        n + 1,
        decimals=COSINE_DECIMALS,
    )
    return _top_n_excluding_self(matches, n).toDF(
        "product_id", "rank", "similar_id", "similarity"
    )


def find_similar_users(
    users: DataFrame,
    rank: int,
    n: int = LIST_LENGTH,
    probes: int = search.PROBES,
    cell_count: int | None = None,
) -> DataFrame:
    """Find each user's ``n`` approximate nearest neighbours by cosine similarity.

    Returns ``user_id, rank, neighbor_id, similarity``. Each search covers ``probes`` of the
    ``cell_count`` cells; see ``approximate_top_matches``.
    """
    normalized = normalize_vectors(users, "user", rank)
    matches = search.approximate_top_matches(
        _to_search_input("query", normalized, "user"),
        _to_search_input("candidate", normalized, "user"),
        n + 1,
        probes,
        cell_count,
    )
    return _top_n_excluding_self(matches, n).toDF(
        "user_id", "rank", "neighbor_id", "similarity"
    )


def explain_lists(
    store: DataFrame, ratings: DataFrame, products: DataFrame, rank: int
) -> DataFrame:
    """Explain each stored recommendation with the most similar other product that the user liked.

    Returns ``user_id, product_id, because_id, similarity``; the last two are null if there is nothing
    to compare. The user's short recommendation list is joined to each liked product, so a bulk
    account's rows stay distributed across partitions and are partially aggregated before the shuffle.
    """
    normalized = normalize_vectors(products, "product", rank)
    liked = rated_pairs(ratings.where(f"score >= {LIKED_SCORE}"))
    liked_vectors = join_lookup(liked, normalized, "product_id").selectExpr(
        "user_id", "product_id AS because_id", "features AS liked_features"
    )
    candidates = get_recommended_pairs(
        join_lookup(liked_vectors, store, "user_id"), "because_id", "liked_features"
    )
    distance_expr = f"-rint(similarity * 1e{COSINE_DECIMALS}) AS distance"
    most_similar = (
        join_lookup(
            candidates.where("because_id <> product_id"), normalized, "product_id"
        )
        .withColumn("similarity", dot("liked_features", "features", rank))
        .groupBy("user_id", "product_id")
        .agg(F.expr(f"min(struct({distance_expr}, because_id, similarity)) AS best"))
    )
    explained = get_recommended_pairs(store).join(
        most_similar, ["user_id", "product_id"], "left"
    )
    return explained.select(
        "user_id", "product_id", "best.because_id", "best.similarity"
    )


def normalize_vectors(vectors: DataFrame, side: str, rank: int) -> DataFrame:
    """Scale vectors to unit length so that dot products equal cosine similarities. Zero vectors are dropped."""
    with_norm = vectors.withColumn("length", norm("features", rank)).where("length > 0")
    return with_norm.select(
        f"{side}_id", divide_by_scalar("features", "length", rank).alias("features")
    )


def _to_search_input(id_alias: str, vectors: DataFrame, side: str) -> DataFrame:
    return vectors.selectExpr(f"{side}_id AS {id_alias}", "features AS vector")


def _top_n_excluding_self(matches: DataFrame, n: int) -> DataFrame:
    return top_per_group(matches.where("query <> candidate"), "query", "rank", n)
