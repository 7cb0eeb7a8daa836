"""Helpers for joining results back to a document table whose ids may be null or duplicated."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.expressions import or_empty
from shelfrank.workspace import materialize

# Composite key that identifies and orders documents: the id (nulls last), then a hash of the text.
DOCUMENT_KEY = ("doc_order", "text_hash")

_NULL_ID_SENTINEL = (1 << 63) - 1

# Number of 64-bit slots in the id bitmap sent to tasks: 2 MiB regardless of input size.
_BITMAP_SLOTS = 1 << 18


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns from ``doc_id`` and ``text``."""
    return [part.alias(name) for part, name in zip(_key_parts(), DOCUMENT_KEY)]


def _key_parts() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)),
        F.xxhash64(or_empty("text")),
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, record: Column) -> DataFrame:
    """Add each field of the struct ``record`` as a column."""
    temp_name = unique_column_name(df, "record")
    with_record = df.withColumn(temp_name, record)
    fields = with_record.schema[temp_name].dataType.names
    return with_record.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_fields: Callable[[Column], Column],
    how: str = "left",
) -> DataFrame:
    """Join ``findings`` to ``docs`` and add the fields of the struct ``build_fields(finding)``.

    ``findings`` must have at most one row per ``DOCUMENT_KEY``; ``finding`` is that row as a struct, or
    null if unmatched. With ``how="inner"``, unmatched documents are dropped. The join key includes the id,
    so duplicate texts are spread across tasks.
    """
    temp_name = unique_column_name(docs, "finding")
    finding = F.col(temp_name)
    join_condition = [
        part == finding[key] for part, key in zip(_key_parts(), DOCUMENT_KEY)
    ]
    joined = docs.join(
        findings.select(F.struct("*").alias(temp_name)), join_condition, how
    )
    return with_struct_fields(joined, build_fields(finding)).drop(temp_name)


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep all rows whose ``doc_order`` is in ``keys_df``, plus some false positives, without shuffling ``df``.

    Use before a join to keep unmatched texts out of its shuffle. The bitmap saturates at tens of millions
    of ids; the false positive rate then rises, but the join still removes those rows.
    """
    slot = F.pmod(F.xxhash64("doc_order"), F.lit(_BITMAP_SLOTS)).cast("int")
    bitmask = F.expr("shiftleft(1L, hash(doc_order))")
    empty_slots = df.sparkSession.range(_BITMAP_SLOTS).selectExpr(
        "int(id) AS slot", "0L AS marks"
    )
    slots = (
        empty_slots.union(keys_df.select(slot, bitmask))
        .groupBy("slot")
        .agg(F.expr("bit_or(marks) AS marks"))
    )
    bitmap = materialize(
        slots.selectExpr(
            "sort_array(collect_list(struct(slot, marks))).marks AS bitmap"
        )
    )
    return df.where(F.get(bitmap.scalar(), slot).bitwiseAND(bitmask) != 0)


def select_unique_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``DOCUMENT_KEY`` in ``keys_df``; the join and deduplication share a shuffle.

    Ties between rows with the same id and text are broken by the remaining columns.
    """
    *key_names, rank_name = (
        unique_column_name(docs, name) for name in (*DOCUMENT_KEY, "rank")
    )
    keyed = docs.withColumns(dict(zip(key_names, _key_parts())))
    tie_breaker = F.to_json(
        F.struct(*(docs[f"`{name}`"] for name in docs.columns if name != "text"))
    )
    matched = keyed.join(
        keys_df.select(*DOCUMENT_KEY).toDF(*key_names), key_names, "left_semi"
    )
    ranked = matched.withColumn(
        rank_name,
        F.row_number().over(Window.partitionBy(*key_names).orderBy(tie_breaker)),
    )
    return ranked.where(F.col(rank_name) == 1).drop(*key_names, rank_name)
