"""Schemas and reader for the corpus Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a Parquet file or directory. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
