"""Validation checks and metrics for a recommendation store."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import dot, mean_vector
from shelfrank.operators.lists import (
    LIST_LENGTH,
    get_recommended_pairs,
    explode_recommendations,
)
from shelfrank.operators.reviews import LIKED_SCORE, rated_pairs
from shelfrank.operators.skew import join_lookup
from shelfrank.workspace import materialize, materialize_with_metrics


def validate_store(
    store: DataFrame,
    user_labels: DataFrame,
    product_labels: DataFrame,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Return ``user_id, problem, occurrences`` for each check that a user's recommendations fail."""
    checks = f"""
        stack(5,
            'unlabelled_user', int(user_index IS NULL),
            'null_list', int(entries IS NULL),
            'wrong_length', int(entries <> {n}),
            'null_entry', entries - array_size(filled),
            'repeated_entry', array_size(filled) - array_size(array_distinct(filled))
        ) AS (problem, occurrences)
    """
    list_violations = (
        store.selectExpr(
            "user_id",
            "array_size(recommendations) AS entries",
            "array_compact(recommendations) AS filled",
        )
        .join(user_labels, "user_id", "left")
        .selectExpr("user_id", checks)
        .where("occurrences > 0")
    )
    product_violations = (
        join_lookup(
            explode_recommendations(store), product_labels, "product_id", "left_anti"
        )
        .groupBy("user_id")
        .agg(F.lit("unlabelled_product"), F.expr("int(count(*))"))
    )
    return list_violations.union(product_violations)


def list_churn(
    old_store: DataFrame, new_store: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Count the products kept, added and removed in the top ``n`` for each user in either store."""

    def select_top_n(store: DataFrame, alias: str) -> DataFrame:
        products_expr = f"array_distinct(array_compact(slice(recommendations, 1, {n})))"
        return store.selectExpr("user_id", f"{products_expr} AS {alias}")

    return (
        select_top_n(old_store, "before")
        .join(select_top_n(new_store, "after"), "user_id", "full")
        .selectExpr(
            "*", "coalesce(array_size(array_intersect(before, after)), 0) AS kept"
        )
        .selectExpr(
            "user_id",
            "kept",
            "coalesce(array_size(after), 0) - kept AS added",
            "coalesce(array_size(before), 0) - kept AS removed",
        )
    )


def ranking_quality(
    store: DataFrame, feedback: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute hit rate, precision, recall and NDCG at ``k``.

    A hit is a recommended product that the user later liked in ``feedback``. Metrics are averaged
    over users who have a recommendation list and at least one liked product.
    """
    liked_pairs = materialize(rated_pairs(feedback.where(f"score >= {LIKED_SCORE}")))
    top_k_ranks = (
        explode_recommendations(store)
        .where(f"rank <= {k}")
        .groupBy("user_id", "product_id")
        .agg(F.expr("min(rank) AS place"))
    )
    user_metrics = (
        liked_pairs.join(top_k_ranks, ["user_id", "product_id"], "left")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS liked"),
            F.expr("count(place) AS hits"),
            F.expr("coalesce(sum(1 / log2(place + 1)), 0) AS gain"),
        )
        .join(store.where("recommendations IS NOT NULL"), "user_id", "left_semi")
    )
    idcg_values = accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1))
    idcg_expr = f"array({', '.join(f'{idcg}D' for idcg in idcg_values)})[int(least(liked, {k})) - 1]"
    return user_metrics.selectExpr(
        "count(*) AS users",
        "avg(int(hits > 0)) AS hit_rate",
        f"avg(hits / {k}) AS precision_at_{k}",
        f"avg(hits / liked) AS recall_at_{k}",
        f"avg(gain / {idcg_expr}) AS ndcg_at_{k}",
    )


def list_diversity(store: DataFrame, unit_vectors: DataFrame, rank: int) -> DataFrame:
    """Compute intra-list diversity per user: one minus the mean pairwise cosine similarity.

    Only products in ``unit_vectors`` count towards ``compared``; users with fewer than two such
    products are excluded. The mean similarity is derived from the squared norm of the list's mean
    vector, which avoids generating product pairs.
    """
    centroids = (
        join_lookup(get_recommended_pairs(store), unit_vectors, "product_id")
        .groupBy("user_id")
        .agg(
            F.expr("int(count(*)) AS compared"),
            mean_vector("features", rank).alias("centre"),
        )
        .where("compared > 1")
    )
    diversity = (1 - dot("centre", "centre", rank)) * F.expr(
        "compared / (compared - 1)"
    )
    return centroids.select(
        "user_id", "compared", F.greatest(diversity, F.lit(0.0)).alias("diversity")
    )


def product_exposure(store: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each product's recommendation and rater counts, with their shares of the totals."""
    recommended = get_recommended_pairs(
        store, "get(recommendations, 0) AS leader"
    ).selectExpr("product_id", "true AS listed", "product_id = leader AS leads")
    counts, totals = materialize_with_metrics(
        recommended.union(
            rated_pairs(ratings).selectExpr("product_id", "false", "false")
        )
        .groupBy("product_id")
        .agg(
            F.expr("count_if(listed) AS lists"),
            F.expr("count_if(leads) AS first_places"),
            F.expr("count_if(NOT listed) AS raters"),
        ),
        lists="coalesce(sum(lists), 0)",
        raters="coalesce(sum(raters), 0)",
    )
    return counts.selectExpr(
        "*",
        f"try_divide(lists, {totals['lists']}) AS list_share",
        f"try_divide(raters, {totals['raters']}) AS rater_share",
    )
