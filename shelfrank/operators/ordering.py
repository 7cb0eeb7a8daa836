"""Ranks, row numbers and cumulative counts that never sort a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.workspace import materialize_with_metrics

# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33

# orderBy().limit(n) merges n rows from every partition in a single task, so n must stay small.
_MAX_SORTED_LIMIT = 20_000


def top_per_group(df: DataFrame, partition_by: str, order_by: str, n: int) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``rank``.

    ``partition_by`` and ``order_by`` are SQL expressions. Spark also applies the limit before the
    shuffle, so a hot group shuffles at most ``n`` rows per task.
    """
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    )
    return df.withColumn("rank", rank).where(f"rank <= {n}")


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add ``index_col``, a contiguous 0-based row index ordered by ``order_by``.

    Rows are range-partitioned, numbered within each partition and materialized so that the sampled
    range boundaries cannot change. Only one count per partition is collected to the driver.
    """
    numbered, metrics = materialize_with_metrics(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", F.monotonically_increasing_id()),
        last_part=f"coalesce(shiftright(max(_place), {_ROW_BITS}), 0)",
    )
    partition_sql = f"int(shiftright(_place, {_ROW_BITS}))"
    partition_sizes = (
        dict(numbered.groupBy(F.expr(partition_sql)).count().collect())
        if metrics["last_part"]
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(metrics["last_part"])), initial=0
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_sql}]"
    )
    return numbered.withColumn(
        index_col, F.expr(f"{offset_sql} + _place % {1 << _ROW_BITS}")
    ).drop("_place")


def limit_ordered_rows(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """Return the first ``n`` rows by the ``order_by`` column."""
    if n <= _MAX_SORTED_LIMIT:
        return df.orderBy(order_by).limit(n)
    return (
        add_row_index(df, [order_by], "_position")
        .where(f"_position < {n}")
        .drop("_position")
    )


def add_cumulative_counts(
    histogram: DataFrame, group_col: str, value_col: str, bucket_bits: int = 16
) -> DataFrame:
    """Add each group's inclusive cumulative count ``up_to`` and its ``total`` to a histogram.

    The input has ``group_col``, an integer ``value_col`` and a count ``n``. Counts are summed across
    buckets of values and then within each bucket, so a high-cardinality group still spans many tasks.
    """
    bucketed = histogram.withColumn("bucket", F.expr(f"{value_col} >> {bucket_bits}"))
    bucket_offsets = (
        bucketed.groupBy(group_col, "bucket")
        .agg(F.expr("sum(n) AS n"))
        .selectExpr(
            group_col,
            "bucket",
            f"sum(n) OVER (PARTITION BY {group_col} ORDER BY bucket) - n AS below",
            f"sum(n) OVER (PARTITION BY {group_col}) AS total",
        )
    )
    bucket_cumsum = (
        f"sum(n) OVER (PARTITION BY {group_col}, bucket ORDER BY {value_col})"
    )
    joined = bucketed.join(bucket_offsets, [group_col, "bucket"])
    return joined.selectExpr(
        group_col, value_col, "n", f"below + {bucket_cumsum} AS up_to", "total"
    )
