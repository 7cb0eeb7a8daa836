"""Health checks on the ratings that feed the model."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import monitoring
from shelfrank.operators.reviews import with_event_time
from shelfrank.plans.inputs import EVENTS_CTE, RATINGS_CTE, ratings, read_topic_events


def rating_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew in rating counts across users and across products."""
    return monitoring.rating_concentration(ratings(spark, data_dir))


RATING_CONCENTRATION_SQL = f"""
WITH {RATINGS_CTE},
counts AS (
    SELECT 'user' AS side, count(*) AS n FROM ratings GROUP BY user_id
    UNION ALL SELECT 'product', count(*) FROM ratings GROUP BY product_id
)
SELECT side, count(*) AS ids, sum(n)::BIGINT AS ratings, avg((n = 1)::INTEGER) AS single_share,
       max(n) / sum(n) AS top_share, 2 * sum(place * n) / count(*) / sum(n) - 1 - 1 / count(*) AS gini
FROM (SELECT *, row_number() OVER (PARTITION BY side ORDER BY n) AS place FROM counts) GROUP BY side
"""


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each product's daily rater count relative to the previous four weeks."""
    return monitoring.review_bursts(with_event_time(ratings(spark, data_dir)))


REVIEW_BURSTS_SQL = f"""
WITH {RATINGS_CTE},
daily AS (
    SELECT product_id, day, count(*) AS raters, avg(score) AS mean_score
    FROM (SELECT product_id, day, avg(score) AS score FROM dated GROUP BY product_id, day, user_id) GROUP BY ALL
),
compared AS (
    SELECT daily.*, (
        SELECT coalesce(sum(earlier.raters), 0) FROM daily earlier
        WHERE earlier.product_id = daily.product_id AND daily.day - earlier.day BETWEEN 1 AND 28
    ) / least(day - first_day, 28) AS usual
    FROM daily JOIN (SELECT product_id, min(day) AS first_day FROM daily GROUP BY ALL) USING (product_id)
    WHERE raters >= 3 AND day - first_day >= 7
)
FROM compared WHERE raters > usual + 4 * sqrt(usual)
"""


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product's score drift between historical ratings and live topic events."""
    return monitoring.rating_drift(
        ratings(spark, data_dir), read_topic_events(spark, data_dir)
    )


RATING_DRIFT_SQL = f"""
WITH {RATINGS_CTE}, {EVENTS_CTE},
past AS (SELECT product_id, count(*) AS n, avg(score) AS mean, var_samp(score) AS spread FROM ratings GROUP BY ALL),
live AS (SELECT product_id, count(*) AS n, avg(score) AS mean, var_samp(score) AS spread FROM valid GROUP BY ALL)
SELECT product_id, past.n AS past_ratings, past.mean AS past_mean, live.n AS live_ratings, live.mean AS live_mean,
       (live.mean - past.mean) / nullif(sqrt(past.spread / past.n + live.spread / live.n), 0) AS t_statistic
FROM past JOIN live USING (product_id)
"""
