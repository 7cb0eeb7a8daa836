"""Queries for loading, cleaning, indexing, splitting and profiling the review history."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import maintenance
from shelfrank.operators import indexing, profiles, reviews, splits
from shelfrank.plans.inputs import DECIMAL_PATTERN, RATINGS_CTE, ratings, raw_reviews
from shelfrank.sources import review_csv
from shelfrank.sources.tables import read_table
from shelfrank.workspace import work_folder


def load_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports with different schemas into one table, and report incompatible files."""
    exports = read_table(spark, data_dir, "review_files")
    return maintenance.load_exports(exports, work_folder(spark, "unusable-exports"))


def unusable_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV exports that cannot be loaded, with the columns missing from each header."""
    return review_csv.unusable_review_files(read_table(spark, data_dir, "review_files"))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews valid for training: all required fields present and a numeric score from 1 to 5."""
    return ratings(spark, data_dir)


CLEAN_REVIEWS_SQL = f"WITH {RATINGS_CTE} FROM ratings"


def quarantine_bad_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine reviews that are invalid for training, and return the rejection reason for each."""
    path = work_folder(spark, "review-quarantine")
    quarantined = maintenance.quarantine_reviews(raw_reviews(spark, data_dir), path)
    return quarantined.selectExpr("review_id", "reason", "score AS raw_score")


QUARANTINE_BAD_REVIEWS_SQL = f"""
WITH {RATINGS_CTE}
SELECT review_id,
       CASE WHEN coalesce(user_id, '') = '' THEN 'missing_user'
            WHEN coalesce(product_id, '') = '' THEN 'missing_product'
            WHEN coalesce(score, '') = '' THEN 'missing_score'
            WHEN coalesce(review_time, '') = '' THEN 'missing_time'
            WHEN NOT regexp_full_match(score, {DECIMAL_PATTERN}) THEN 'score_not_number'
            ELSE 'score_out_of_range' END AS reason,
       score AS raw_score
FROM raw_reviews ANTI JOIN ratings USING (review_id)
"""


def limit_training_reviews(
    spark: SparkSession, data_dir: str, n: int = reviews.QUICK_RUN_RATINGS
) -> DataFrame:
    """Return the first ``n`` ratings in file order, for a quick training run."""
    return reviews.limit_reviews(ratings(spark, data_dir).drop("review_time"), n)


LIMIT_TRAINING_REVIEWS_SQL = f"""
WITH {RATINGS_CTE}
SELECT review_id, user_id, product_id, score FROM ratings ORDER BY review_id LIMIT 5000
"""


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings, distinct users and distinct products available for training."""
    return reviews.dataset_stats(ratings(spark, data_dir))


DATASET_STATS_SQL = f"""
WITH {RATINGS_CTE}
SELECT count(*) AS "rows", count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT product_id) AS distinct_products
FROM ratings
"""

_INDEXES_CTE = f"""{RATINGS_CTE},
user_ids AS (
    SELECT user_id, (row_number() OVER (ORDER BY count(*) DESC, user_id) - 1)::INTEGER AS user_index,
           count(*) AS ratings
    FROM ratings GROUP BY user_id
),
product_ids AS (
    SELECT product_id,
           (row_number() OVER (ORDER BY count(*) DESC, product_id) - 1)::INTEGER AS product_index,
           count(*) AS ratings
    FROM ratings GROUP BY product_id
)"""


def user_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense index to each user with a rating, by descending rating count."""
    return indexing.build_id_index(ratings(spark, data_dir), "user")


USER_ID_INDEX_SQL = f"WITH {_INDEXES_CTE} FROM user_ids"


def product_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense index to each rated product, by descending rating count."""
    return indexing.build_id_index(ratings(spark, data_dir), "product")


PRODUCT_ID_INDEX_SQL = f"WITH {_INDEXES_CTE} FROM product_ids"


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the ratings as ``(user_index, product_index, rating)`` triples for model training."""
    ratings_df = ratings(spark, data_dir)
    return indexing.to_ratings(
        indexing.encode_ids(ratings_df, *indexing.build_id_indexes(ratings_df))
    )


RATING_MATRIX_SQL = f"""
WITH {_INDEXES_CTE}
SELECT user_index, product_index, score AS rating
FROM ratings JOIN user_ids USING (user_id) JOIN product_ids USING (product_id)
"""


def extend_id_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new users and products to the saved ID mappings, preserving existing indexes."""
    return maintenance.extend_dictionaries(
        read_table(spark, data_dir, "user_labels"),
        read_table(spark, data_dir, "product_labels"),
        ratings(spark, data_dir),
        work_folder(spark, "labels"),
    )


EXTEND_ID_LABELS_SQL = f"""
WITH {RATINGS_CTE},
saved AS (
    SELECT 'user' AS side, user_id AS id, user_index AS idx FROM user_labels
    UNION ALL SELECT 'product', product_id, product_index FROM product_labels
),
seen AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS n FROM ratings GROUP BY user_id
    UNION ALL SELECT 'product', product_id, count(*) FROM ratings GROUP BY product_id
)
SELECT *, false AS is_new FROM saved
UNION ALL
SELECT side, id, coalesce(top, -1) + row_number() OVER (PARTITION BY side ORDER BY n DESC, id), true
FROM seen ANTI JOIN saved USING (side, id)
LEFT JOIN (SELECT side, max(idx) AS top FROM saved GROUP BY side) USING (side)
"""


def split_ratings_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings 80/10/10 at random, assigning each rating independently."""
    return splits.split_ratings(ratings(spark, data_dir), method="random").drop(
        "score", "review_time"
    )


def split_ratings_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings 80/10/10 by user-product hash, which is stable across clusters and as data grows."""
    return splits.split_ratings(ratings(spark, data_dir)).drop("score", "review_time")


SPLIT_RATINGS_STABLE_SQL = (
    f"WITH {RATINGS_CTE} SELECT review_id, user_id, product_id, split FROM splits"
)


def split_leave_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings chronologically, holding out each user's two most recently rated products."""
    return splits.split_leave_last_out(
        reviews.with_event_time(ratings(spark, data_dir))
    )


SPLIT_LEAVE_LAST_OUT_SQL = f"""
WITH {RATINGS_CTE},
latest AS (
    FROM dated
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_time DESC, review_id DESC) = 1
)
SELECT user_id, product_id, score, event_time,
       CASE WHEN count(*) OVER (PARTITION BY user_id) < 3 THEN 'train'
            WHEN row_number() OVER backwards = 1 THEN 'test'
            WHEN row_number() OVER backwards = 2 THEN 'validation'
            ELSE 'train' END AS split
FROM latest WINDOW backwards AS (PARTITION BY user_id ORDER BY event_time DESC, review_id DESC)
"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many held-out ratings are excluded from error metrics due to IDs unseen in training."""
    return splits.cold_start_report(splits.split_ratings(ratings(spark, data_dir)))


COLD_START_REPORT_SQL = f"""
WITH {RATINGS_CTE},
held_out AS (
    SELECT split,
           user_id IN (SELECT user_id FROM splits WHERE split = 'train') AS has_user,
           product_id IN (SELECT product_id FROM splits WHERE split = 'train') AS has_product
    FROM splits WHERE split <> 'train'
)
SELECT split,
       if(has_user, if(has_product, 'scored', 'cold_product'), if(has_product, 'cold_user', 'cold_both')) AS status,
       count(*) AS ratings, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM held_out GROUP BY split, has_user, has_product
"""


def product_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's rating and rater counts, and its score mean, median and standard deviation."""
    return profiles.product_profile(ratings(spark, data_dir))


PRODUCT_RATING_PROFILE_SQL = f"""
WITH {RATINGS_CTE}
SELECT product_id, count(*) AS ratings, count(DISTINCT user_id) AS raters, avg(score) AS mean_score,
       median(score::DOUBLE) AS median_score, stddev_pop(score) AS score_stddev,
       avg((score >= 4)::INTEGER) AS liked_share
FROM ratings GROUP BY product_id
"""


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's activity and compare their scores with other users' on the same products."""
    return profiles.user_profile(ratings(spark, data_dir))


USER_RATING_PROFILE_SQL = f"""
WITH {RATINGS_CTE},
peers AS (
    SELECT *, avg(score) OVER (
        PARTITION BY product_id ORDER BY user_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ) AS peer_mean
    FROM ratings LEFT JOIN (SELECT review_id, event_time FROM dated) USING (review_id)
)
SELECT user_id, count(*) AS ratings, count(DISTINCT product_id) AS products, avg(score) AS mean_score,
       avg(peer_mean) AS peer_score, min(event_time) AS first_time, max(event_time) AS last_time
FROM peers GROUP BY user_id
"""


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly review volume, mean score and counts of new users and products."""
    return profiles.monthly_trend(reviews.with_event_time(ratings(spark, data_dir)))


MONTHLY_REVIEW_TREND_SQL = f"""
WITH {RATINGS_CTE},
marked AS (
    SELECT *, month_start = min(month_start) OVER (PARTITION BY user_id) AS user_is_new,
           month_start = min(month_start) OVER (PARTITION BY product_id) AS product_is_new
    FROM (SELECT *, date_trunc('month', day)::DATE AS month_start FROM dated)
),
months AS (
    SELECT month_start, count(*) AS ratings, avg(score) AS mean_score, count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (user_is_new) AS new_users,
           count(DISTINCT product_id) FILTER (product_is_new) AS new_products
    FROM marked GROUP BY month_start
)
SELECT *, (sum(new_users) OVER (ORDER BY month_start))::BIGINT AS total_users FROM months
"""


def _build_reach_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    timestamped_ratings = reviews.with_event_time(ratings(spark, data_dir))
    return maintenance.write_reach_sketches(
        timestamped_ratings, work_folder(spark, "reach")
    )


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct users and products, and cumulative users, from saved monthly sketches."""
    return profiles.monthly_reach(_build_reach_sketches(spark, data_dir))


def approx_yearly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly distinct users and products by merging the monthly sketches."""
    return profiles.combined_reach(
        _build_reach_sketches(spark, data_dir), "year(month_start) AS year"
    )
