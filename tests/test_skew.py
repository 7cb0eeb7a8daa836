"""Tests for operators that avoid single-task bottlenecks from skewed keys and global ordering."""

import pytest
from pyspark.sql import functions as F

from shelfrank.operators.ordering import (
    limit_ordered_rows,
    add_cumulative_counts,
    top_per_group,
)
from shelfrank.operators.skew import TILE, join_lookup, tile_groups
from shelfrank.sizing import byte_setting, fits_broadcast, task_count
from shelfrank.workspace import session_settings
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def uneven(spark):
    """Return 3,000 skewed rows: a third share one hot key and another third have a null key."""
    return spark.range(3000, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 3000, 2).selectExpr("int(id) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(uneven, lookup, at_any_size, how):
    assert_same_rows(
        join_lookup(uneven, lookup, "key", how), uneven.join(lookup, "key", how)
    )


def test_hot_and_null_keys_are_distributed_across_partitions(
    spark, uneven, lookup, as_if_large
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(uneven, lookup, "key", "left")
        partition_sizes = dict(
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*") + 0 * F.count("value"))
            .collect()
        )
        assert "Broadcast" not in get_physical_plan(joined_df)
    assert max(partition_sizes.values()) < 1000


def test_only_tables_within_threshold_are_broadcast(spark, uneven, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(join_lookup(uneven, lookup, "key"))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(spark.createDataFrame([(1,)], "unknown_size int"))


def test_tiled_join_produces_each_pair_once_and_bounds_tile_size(spark, at_any_size):
    left = spark.range(120).selectExpr("if(id < 100, 0, id) AS key", "id AS a")
    right = spark.range(50, 130).selectExpr("if(id < 110, 0, id) AS key", "id AS b")
    tiled_left, tiled_right = tile_groups(left, right, "key", ("a", "b"), tile_rows=20)
    pairs_df = tiled_left.join(tiled_right, ["key", *TILE])
    assert_same_rows(pairs_df.drop(*TILE), left.join(right, "key"))
    assert (
        pairs_df.groupBy("key", *TILE).count().agg(F.max("count")).first()[0] < 35 * 35
    )


def test_top_per_group_applies_partial_limit_before_shuffle(uneven):
    assert ", Partial" in get_physical_plan(
        top_per_group(uneven.withColumn("n", F.rand(0)), "key", "n", 5)
    )


def test_large_limit_avoids_single_partition(spark):
    limited_df = limit_ordered_rows(
        spark.range(60_000).selectExpr("id * 7919 % 60000 AS n"), 50_000, "n"
    )
    assert "TakeOrdered" not in get_physical_plan(
        limited_df
    ) and "SinglePartition" not in get_physical_plan(limited_df)
    assert collect_sorted_rows(limited_df.selectExpr("count(*)", "max(n)")) == [
        (50_000, 49_999)
    ]


def test_cumulative_counts_match_window_sums(spark):
    histogram = spark.range(-40, 40).selectExpr(
        "id % 2 AS day", "id * 3 AS delay", "abs(id) + 1 AS n"
    )
    expected_df = histogram.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY day ORDER BY delay)",
        "sum(n) OVER (PARTITION BY day)",
    )
    assert_same_rows(
        add_cumulative_counts(histogram, "day", "delay", bucket_bits=4), expected_df
    )


def test_task_count_scales_with_workload(spark):
    cores = spark.sparkContext.defaultParallelism
    counts = [
        task_count(spark, workload, least=10, most=10**6)
        for workload in (0, 10, 10**5, 10**10)
    ]
    assert counts == [1, 1, cores, 10**4]


@pytest.mark.parametrize(
    "text, size",
    [("-1", -1), ("512", 512), ("2048b", 2048), ("10MB", 10 << 20), ("1g", 1 << 30)],
)
def test_byte_setting_parses_size_units(spark, text, size):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert byte_setting(spark, "spark.sql.autoBroadcastJoinThreshold") == size
