"""Shared query inputs and their equivalent SQL common table expressions (CTEs)."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.model.factors import RANK, FactorModel
from shelfrank.operators import events, reviews
from shelfrank.sources.models import read_model_tables
from shelfrank.sources.review_csv import write_reviews_csv
from shelfrank.sources.store import read_recommendations
from shelfrank.sources.tables import read_table, table_path
from shelfrank.workspace import work_folder


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_reviews")


def export_reviews_csv(spark: SparkSession, data_dir: str) -> str:
    """Export the full review history as CSV, the jobs' input format, and return the path."""
    path = work_folder(spark, "reviews-csv")
    write_reviews_csv(raw_reviews(spark, data_dir), path)
    return path


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.clean_reviews(
        raw_reviews(spark, data_dir).drop("summary", "review_text")
    )


DECIMAL_PATTERN = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"

RATINGS_CTE = f"""
ratings AS (
    SELECT review_id, user_id, product_id, TRY_CAST(score AS FLOAT) AS score, review_time
    FROM raw_reviews
    WHERE user_id <> '' AND product_id <> '' AND review_time <> ''
      AND regexp_full_match(score, {DECIMAL_PATTERN}) AND TRY_CAST(score AS FLOAT) BETWEEN 1 AND 5
),
pairs AS (SELECT DISTINCT user_id, product_id FROM ratings),
dated AS (
    SELECT *, TRY_CAST(review_time AS BIGINT) AS event_time,
           DATE '1970-01-01' + TRY_CAST(event_time // 86400 AS INTEGER) AS day
    FROM ratings WHERE regexp_full_match(review_time, '[0-9]{{1,10}}')
),
splits AS (
    SELECT *, CASE WHEN draw < 0.8 THEN 'train' WHEN draw < 0.9 THEN 'validation' ELSE 'test' END AS split
    FROM (
        SELECT *, ('0x' || md5('42:' || user_id || ':' || product_id)[1:8])::BIGINT / 4294967296 AS draw
        FROM ratings
    )
)"""

PUBLISHABLE_CTE = f"""
publishable AS (
    FROM (
        SELECT review_id, user_id, product_id,
               TRY_CAST(trunc(TRY_CAST(score AS DECIMAL(38, 18))) AS INTEGER) AS score,
               TRY_CAST(trunc(TRY_CAST(review_time AS DECIMAL(38, 18))) AS BIGINT) AS event_time
        FROM raw_reviews
        WHERE user_id <> '' AND product_id <> '' AND regexp_full_match(score, {DECIMAL_PATTERN})
          AND regexp_full_match(review_time, {DECIMAL_PATTERN})
    )
    WHERE score IS NOT NULL AND event_time IS NOT NULL
)"""


def read_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's messages and return the valid events."""
    return events.filter_valid_events(
        events.decode_events(read_table(spark, data_dir, "topic_messages"))
    )


_EVENT_FIELDS = """
    doc ->> '$.user_id' AS user_id,
    doc ->> '$.product_id' AS product_id,
    if(json_type(doc, '$.score') LIKE '%BIGINT', TRY_CAST(doc ->> '$.score' AS INTEGER), NULL) AS score,
    if(json_type(doc, '$.time') LIKE '%BIGINT', TRY_CAST(doc ->> '$.time' AS INTEGER), NULL) AS event_time
"""

IS_VALID_EVENT = (
    "user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL"
    " AND score BETWEEN 1 AND 5"
)

EVENTS_CTE = f"""
messages AS (
    SELECT msg_offset, sent_at, {_EVENT_FIELDS}
    FROM (SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS doc FROM topic_messages)
),
valid AS (FROM messages WHERE {IS_VALID_EVENT})"""


def read_logged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all event log records, including invalid ones."""
    return events.parse_log_files(read_table(spark, data_dir, "event_log_files"))


LOGGED_CTE = rf"""
logged AS (
    SELECT file_name, modified_at, place, {_EVENT_FIELDS}
    FROM (
        SELECT *, TRY_CAST(line AS JSON) AS doc
        FROM (
            SELECT file_name, modified_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
            FROM (SELECT *, string_split(file_text, chr(10)) AS lines FROM event_log_files)
            WHERE file_name LIKE 'part-%.json'
        )
        WHERE regexp_matches(line, '\S')
    )
)"""


def load_saved_model(spark: SparkSession, data_dir: str) -> FactorModel:
    return read_model_tables(spark, data_dir, RANK)


MODEL_CTE = """
users AS (
    SELECT user_index, user_id, features::DOUBLE[] AS u FROM user_labels JOIN user_factors USING (user_index)
),
products AS (
    SELECT product_index, product_id, features::DOUBLE[] AS p
    FROM product_labels JOIN product_factors USING (product_index)
),
predictions AS (SELECT user_id, product_id, list_dot_product(u, p) AS prediction FROM users, products),
best AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, product_id)::INTEGER AS rank,
           product_id, prediction
    FROM predictions QUALIFY rank <= 5
)"""

SCORED_CTE = f"""{RATINGS_CTE}, {MODEL_CTE},
scored AS (
    SELECT *, list_dot_product(u, p) AS prediction
    FROM ratings LEFT JOIN users USING (user_id) LEFT JOIN products USING (product_id)
)"""


def read_serving_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_recommendations(spark, table_path(data_dir, "stored_recommendations"))


STORE_CTE = """
entries AS (
    SELECT user_id, generate_subscripts(recommendations, 1) AS place, unnest(recommendations) AS product_id
    FROM stored_recommendations
),
lists AS (
    SELECT user_id, len(recommendations)::INTEGER AS list_size,
           coalesce(list_aggregate(recommendations, 'string_agg', ','), '') AS products
    FROM stored_recommendations WHERE recommendations IS NOT NULL
)"""
