"""Summary statistics for ratings by product, user and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import is_epoch_seconds
from shelfrank.functions.times import utc_month
from shelfrank.operators.reviews import LIKED_SCORE, rated_pairs
from shelfrank.operators.skew import join_lookup
from shelfrank.workspace import materialize

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

# Ten-digit epoch seconds span fewer than 4,000 months, so this unpartitioned window is always small.
_CUMULATIVE_WINDOW = "OVER (ORDER BY month_start)"


def product_profile(ratings: DataFrame) -> DataFrame:
    """Compute each product's rating and rater counts, mean, exact median, standard deviation and liked share.

    All metrics except the rater count come from a score histogram, so after the first aggregation a
    popular product costs no more than any other.
    """
    full_window = "OVER (PARTITION BY product_id)"
    running_window = "OVER (PARTITION BY product_id ORDER BY score)"
    lower_median = "min(score) FILTER (WHERE 2 * up_to >= total)"
    upper_median = "min(score) FILTER (WHERE 2 * up_to > total)"
    score_stats = (
        ratings.groupBy("product_id", F.expr("double(score) AS score"))
        .agg(F.expr("count(*) AS n"))
        .selectExpr(
            "*",
            f"sum(n) {running_window} AS up_to",
            f"sum(n) {full_window} AS total",
            f"sum(n * score) {full_window} / sum(n) {full_window} AS mean",
        )
        .groupBy("product_id")
        .agg(
            F.expr("sum(n) AS ratings"),
            F.expr("max(mean) AS mean_score"),
            F.expr(f"({lower_median} + {upper_median}) / 2 AS median_score"),
            F.expr("sqrt(sum(n * pow(score - mean, 2)) / sum(n)) AS score_stddev"),
            F.expr(f"sum(if(score >= {LIKED_SCORE}, n, 0)) / sum(n) AS liked_share"),
        )
    )
    rater_counts = (
        rated_pairs(ratings).groupBy("product_id").agg(F.expr("count(*) AS raters"))
    )
    return score_stats.join(rater_counts, "product_id").select(
        "product_id",
        "ratings",
        "raters",
        "mean_score",
        "median_score",
        "score_stddev",
        "liked_share",
    )


def user_profile(ratings: DataFrame) -> DataFrame:
    """Compute each user's activity, mean score and ``peer_score`` (other users' mean for the same products).

    Peer scores are derived by subtracting the user's contribution from each product's totals, which
    avoids a self-join between users.
    """
    event_time = F.when(
        is_epoch_seconds("review_time"), F.expr("try_cast(review_time AS bigint)")
    )
    pair_stats = (
        ratings.withColumn("time", event_time)
        .groupBy("user_id", "product_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(score) AS total"),
            F.expr("min(time) AS first_time"),
            F.expr("max(time) AS last_time"),
        )
    )
    product_totals = ratings.groupBy("product_id").agg(
        F.expr("count(*) AS product_n"), F.expr("sum(score) AS product_total")
    )
    return (
        join_lookup(pair_stats, materialize(product_totals), "product_id")
        .withColumn(
            "peer_mean", F.expr("try_divide(product_total - total, product_n - n)")
        )
        .groupBy("user_id")
        .agg(
            F.expr("sum(n) AS ratings"),
            F.expr("count(*) AS products"),
            F.expr("sum(total) / sum(n) AS mean_score"),
            F.expr(
                "sum(n * peer_mean) / sum(n) FILTER (WHERE peer_mean IS NOT NULL) AS peer_score"
            ),
            F.expr("min(first_time) AS first_time"),
            F.expr("max(last_time) AS last_time"),
        )
    )


def monthly_trend(ratings: DataFrame) -> DataFrame:
    """Compute rating count, mean score, new products, and active, new and cumulative users per UTC month."""
    activity = materialize(
        ratings.withColumn("month_start", utc_month("event_time"))
        .selectExpr(
            "month_start",
            "score",
            "stack(2, true, user_id, false, product_id) AS (is_user, id)",
        )
        .groupBy("is_user", "id", "month_start")
        .agg(F.expr("count(*) AS n"), F.expr("sum(score) AS total"))
    )
    monthly_stats = (
        activity.where("is_user")
        .groupBy("month_start")
        .agg(
            F.expr("sum(n) AS ratings"),
            F.expr("sum(total) / sum(n) AS mean_score"),
            F.expr("count(*) AS users"),
        )
    )
    first_seen_counts = (
        activity.groupBy("is_user", "id")
        .agg(F.expr("min(month_start) AS month_start"))
        .groupBy("month_start")
        .agg(
            F.expr("count_if(is_user) AS new_users"),
            F.expr("count_if(NOT is_user) AS new_products"),
        )
    )
    trend = monthly_stats.join(first_seen_counts, "month_start", "left").fillna(
        0, ["new_users", "new_products"]
    )
    return trend.selectExpr("*", f"sum(new_users) {_CUMULATIVE_WINDOW} AS total_users")


def monthly_sketches(ratings: DataFrame) -> DataFrame:
    """Compute the rating count and HyperLogLog sketches of users and products per UTC month."""
    return ratings.groupBy(utc_month("event_time").alias("month_start")).agg(
        F.expr("count(*) AS ratings"),
        F.expr(f"hll_sketch_agg(user_id, {SKETCH_BITS}) AS user_sketch"),
        F.expr(f"hll_sketch_agg(product_id, {SKETCH_BITS}) AS product_sketch"),
    )


def monthly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and products per month, plus cumulative distinct users."""
    return sketches.selectExpr(
        "month_start",
        "ratings",
        "hll_sketch_estimate(user_sketch) AS users",
        "hll_sketch_estimate(product_sketch) AS products",
        f"hll_sketch_estimate(hll_union_agg(user_sketch) {_CUMULATIVE_WINDOW}) AS total_users",
    )


def combined_reach(sketches: DataFrame, *periods: str) -> DataFrame:
    """Estimate distinct users and products across all months, or grouped by the ``periods`` SQL expressions."""
    return sketches.groupBy(*map(F.expr, periods)).agg(
        F.expr("sum(ratings) AS ratings"),
        F.expr("hll_sketch_estimate(hll_union_agg(user_sketch)) AS users"),
        F.expr("hll_sketch_estimate(hll_union_agg(product_sketch)) AS products"),
    )
