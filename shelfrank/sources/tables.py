"""The shop's Parquet tables and their schemas."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "raw_reviews": (
        "review_id bigint, user_id string, product_id string, score string, review_time string,"
        " summary string, review_text string"
    ),
    "review_files": "file_name string, file_text string",
    "topic_messages": "msg_offset bigint, sent_at timestamp_ntz, payload binary",
    "event_log_files": "file_name string, modified_at timestamp_ntz, file_text string",
    "user_labels": "user_index bigint, user_id string",
    "product_labels": "product_index bigint, product_id string",
    "user_factors": "user_index bigint, features array<float>",
    "product_factors": "product_index bigint, features array<float>",
    "stored_recommendations": "user_id string, recommendations array<string>",
    "lookup_requests": "request_id bigint, requested_at timestamp_ntz, user_id string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_small_table(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimizer. Missing fields are null."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS blank) LIMIT 0"
    )
