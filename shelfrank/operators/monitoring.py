"""Data quality checks to run on ratings before training: sparsity, bursts and drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.times import utc_day


def rating_concentration(ratings: DataFrame) -> DataFrame:
    """Measure how concentrated ratings are across ids for each ``side`` (user or product).

    ``single_share`` is the share of ids with only one rating, which give a model almost no signal.
    ``top_share`` is the share of ratings held by the most frequent id. ``gini`` is 0 for a uniform
    distribution and approaches 1 as one id dominates. Only distinct counts are sorted, and ``n``
    ratings produce fewer than ``sqrt(2n)`` of them.
    """
    histogram = (
        ratings.selectExpr(
            "stack(2, 'user', user_id, 'product', product_id) AS (side, id)"
        )
        .groupBy("side", "id")
        .agg(F.expr("count(*) AS n"))
        .groupBy("side", "n")
        .agg(F.expr("count(*) AS ids"))
    )
    cumsum_asc, cumsum_desc = (
        f"sum(ids) OVER (PARTITION BY side ORDER BY n {order})"
        for order in ("ASC", "DESC")
    )
    return (
        histogram.withColumn("lead", F.expr(f"double({cumsum_asc} - {cumsum_desc})"))
        .groupBy("side")
        .agg(
            F.expr("sum(ids) AS ids"),
            F.expr("sum(ids * n) AS ratings"),
            F.expr("sum(if(n = 1, ids, 0)) / sum(ids) AS single_share"),
            F.expr("max(n) / sum(ids * n) AS top_share"),
            F.expr("sum(ids * n * lead) / sum(ids) / sum(ids * n) AS gini"),
        )
    )


def review_bursts(
    ratings: DataFrame,
    days: int = 28,
    min_days: int = 7,
    min_raters: int = 3,
    z_threshold: float = 4.0,
) -> DataFrame:
    """Detect spikes in a product's daily rater count, which may indicate a campaign or an attack.

    The baseline, ``usual``, is the daily mean over the preceding ``days``, or since the product's first
    rating if that is more recent. Days with less than ``min_days`` of history are skipped. A burst exceeds
    the baseline by more than ``z_threshold`` Poisson standard deviations. Each account counts once per
    day, using its mean score.
    """
    daily = (
        ratings.groupBy("product_id", utc_day("event_time").alias("day"), "user_id")
        .agg(F.expr("avg(score) AS score"))
        .groupBy("product_id", "day")
        .agg(F.expr("count(*) AS raters"), F.expr("avg(score) AS mean_score"))
    )
    window = "PARTITION BY product_id ORDER BY day_no"
    prior_sum = f"coalesce(sum(raters) OVER ({window} RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING), 0)"
    return (
        daily.withColumn("day_no", F.unix_date("day"))
        .selectExpr(
            "*",
            f"{prior_sum} AS earlier",
            f"least(day_no - min(day_no) OVER ({window}), {days}) AS observed",
        )
        .withColumn("usual", F.try_divide("earlier", "observed"))
        .where(
            f"observed >= {min_days} AND raters >= {min_raters} AND raters > usual + {z_threshold}D * sqrt(usual)"
        )
        .select(*daily.columns, "usual")
    )


def rating_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """Compare mean scores between ``history`` and ``live`` for each product with scores in both.

    ``t_statistic`` is Welch's t-statistic. An absolute value above about 3 indicates that a model trained
    on the history is stale for that product. It is null when the standard error is zero or undefined.
    """
    scores = history.selectExpr(
        "product_id", "double(score) AS past", "double(NULL) AS live"
    ).union(live.selectExpr("product_id", "NULL", "score"))
    standard_error = "sqrt(try_divide(var_samp(past), count(past)) + try_divide(var_samp(live), count(live)))"
    return (
        scores.groupBy("product_id")
        .agg(
            F.expr("count(past) AS past_ratings"),
            F.expr("avg(past) AS past_mean"),
            F.expr("count(live) AS live_ratings"),
            F.expr("avg(live) AS live_mean"),
            F.expr(
                f"try_divide(avg(live) - avg(past), {standard_error}) AS t_statistic"
            ),
        )
        .where("past_ratings > 0 AND live_ratings > 0")
    )
