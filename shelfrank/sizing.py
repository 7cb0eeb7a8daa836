"""Size estimates for choosing broadcast joins and partition counts."""

import math
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be tuned through the Spark configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Target number of rows per task. Larger groups and blocks of work are split across tasks.
ROWS_PER_TASK = Setting("spark.shelfrank.rowsPerTask", 2_000_000)

# Maximum size in bytes of a broadcast vector table, including its IDs.
BROADCAST_VECTOR_BYTES = Setting("spark.shelfrank.broadcastVectorBytes", 64 << 20)


def byte_setting(spark: SparkSession, key: str) -> int:
    """Read a Spark size setting, such as ``10m``, and convert it to bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def input_bytes(df: DataFrame) -> int:
    """Return the stored size of all inputs to ``df`` without running a job. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether everything ``rows`` reads is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return input_bytes(df) <= byte_setting(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def vectors_fit_broadcast(vectors: DataFrame, key_col: str, vector_col: str) -> bool:
    """Return whether the columns ``key_col`` and ``vector_col`` are small enough to broadcast."""
    if fits_broadcast(vectors):
        return True
    size_expr = f"coalesce(sum(8L + octet_length(string({key_col})) + 8 * size({vector_col})), 0)"
    return vectors.selectExpr(size_expr).first()[0] <= BROADCAST_VECTOR_BYTES.get(
        vectors.sparkSession
    )


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a single key starts to cause noticeable task skew."""
    return math.ceil(ROWS_PER_TASK.get(spark) / 10)


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's default parallelism and its shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def task_count(spark: SparkSession, total_units: int, least: int, most: int) -> int:
    """Return the number of tasks to use for ``total_units`` of work.

    Targets ``least`` units per task until all cores are in use, and never exceeds ``most`` units per task.
    """
    parallel_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_units / least)
    )
    return max(1, parallel_tasks, math.ceil(total_units / most))
