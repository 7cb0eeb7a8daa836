"""Parse and validate the text fields of raw reviews to produce ratings for training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import is_decimal, is_epoch_seconds
from shelfrank.operators.ordering import limit_ordered_rows

LOWEST_SCORE, HIGHEST_SCORE = 1, 5
LIKED_SCORE = 4
QUICK_RUN_RATINGS = 5_000

# Required fields in validation order, mapped to the rejection reason used when each is missing.
_REQUIRED_FIELDS = {
    "user_id": "missing_user",
    "product_id": "missing_product",
    "score": "missing_score",
    "review_time": "missing_time",
}


def drop_incomplete(reviews: DataFrame) -> DataFrame:
    """Drop reviews with a null or empty id, score or time. Whitespace-only values count as non-empty."""
    return reviews.where(
        " AND ".join(f"string({name}) <> ''" for name in _REQUIRED_FIELDS)
    )


def parse_score(reviews: DataFrame) -> DataFrame:
    """Cast ``score`` to float, dropping reviews where it is not a decimal number."""
    return reviews.where(is_decimal("score")).withColumn(
        "score", F.expr("try_cast(score AS float)")
    )


def filter_score_range(
    df: DataFrame, min_score: float = LOWEST_SCORE, max_score: float = HIGHEST_SCORE
) -> DataFrame:
    """Keep rows with a score from ``min_score`` to ``max_score`` inclusive. Fractional scores are allowed."""
    return df.where(f"score >= {min_score} AND score <= {max_score}")


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Return complete reviews with a score from 1 to 5, without normalizing ids or deduplicating."""
    return filter_score_range(parse_score(drop_incomplete(reviews)))


def rejected_reviews(reviews: DataFrame) -> DataFrame:
    """Return exactly the reviews :func:`clean_reviews` drops, unchanged, with the first rejection ``reason``."""
    missing_reasons = [
        F.expr(f"if(coalesce(string({name}), '') = '', '{reason}', NULL)")
        for name, reason in _REQUIRED_FIELDS.items()
    ]
    in_range = F.expr(
        f"try_cast(score AS float) BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE}"
    )
    score_reason = F.when(~is_decimal("score"), "score_not_number").when(
        ~in_range, "score_out_of_range"
    )
    return reviews.withColumn(
        "reason", F.coalesce(*missing_reasons, score_reason)
    ).where("reason IS NOT NULL")


def limit_reviews(
    ratings: DataFrame, n: int = QUICK_RUN_RATINGS, order_by: str = "review_id"
) -> DataFrame:
    """Return the first ``n`` ratings for a quick training run, or all ratings if ``n <= 0``."""
    return limit_ordered_rows(ratings, n, order_by) if n > 0 else ratings


def with_event_time(ratings: DataFrame) -> DataFrame:
    """Parse ``review_time`` into ``event_time``, dropping ratings where it is not in epoch seconds."""
    valid_ratings = ratings.where(is_epoch_seconds("review_time"))
    return valid_ratings.withColumn(
        "event_time", F.expr("try_cast(review_time AS bigint)")
    )


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, product_id`` pairs."""
    return ratings.select("user_id", "product_id").distinct()


def dataset_stats(ratings: DataFrame) -> DataFrame:
    """Return one row with exact counts of ratings, distinct users and distinct products."""
    return ratings.selectExpr(
        "count(*) AS rows",
        "count(DISTINCT user_id) AS distinct_users",
        "count(DISTINCT product_id) AS distinct_products",
    )
