"""Skew-aware joins that keep tasks balanced when one key holds a large share of the rows."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.sizing import (
    ROWS_PER_TASK,
    fits_broadcast,
    hot_key_threshold,
    input_bytes,
    parallelism,
)

# Keys beyond this limit each hold under 1/10,000 of the rows and are joined without salting.
_MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_PER_HOT_KEY = 200

# Approximate minimum size in Parquet of a row of ids and numbers.
_STORED_ROW_BYTES = 8


class SkewedRows:
    """A DataFrame with skewed join keys, to be joined to one or more lookup tables with few rows per key.

    A lookup table is broadcast if it is small enough. Otherwise each hot key is salted across several
    tasks and its lookup rows are replicated for every salt value. Hot keys are detected once, from a
    sample. Sampling affects load balance, never the result.
    """

    def __init__(self, rows: DataFrame, on: str | Sequence[str]):
        self._rows = rows
        self._keys = [on] if isinstance(on, str) else list(on)
        self._key_hash = (
            f"xxhash64({', '.join(f'string({key})' for key in self._keys)})"
        )

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``lookup`` using an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join."""
        if fits_broadcast(lookup):
            return self._rows.join(F.broadcast(lookup), self._keys, how)
        if not self._hot_keys:
            return self._rows.join(lookup, self._keys, how)
        num_salts_sql = self._salts()
        # Salting by partition id spreads even identical rows and is stable across task retries.
        salted = self._rows.selectExpr(
            "*", f"spark_partition_id() % {num_salts_sql} AS _salt"
        )
        replicated = lookup.selectExpr(
            "*", f"explode(sequence(0, {num_salts_sql} - 1)) AS _salt"
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return (
            F.expr(self._key_hash).isin(list(self._hot_keys))
            if self._hot_keys
            else F.lit(False)
        )

    def _salts(self) -> str:
        """Return SQL for a row's salt count, rounded up to a power of four to limit CASE branches."""
        max_salts = 4 * parallelism(self._rows.sparkSession)
        tiers = defaultdict(list)
        for key_hash, num_splits in self._hot_keys.items():
            tiers[min(4 ** math.ceil(math.log(num_splits, 4)), max_salts)].append(
                f"{key_hash}L"
            )
        cases = (
            f"WHEN {self._key_hash} IN ({', '.join(keys)}) THEN {num_salts}"
            for num_salts, keys in tiers.items()
        )
        return f"CASE {' '.join(cases)} ELSE 1 END"

    @cached_property
    def _hot_keys(self) -> dict[int, float]:
        """Map each hot key's hash to the estimated number of splits needed to stay within the threshold."""
        spark = self._rows.sparkSession
        if input_bytes(self._rows) <= ROWS_PER_TASK.get(spark) * _STORED_ROW_BYTES:
            return {}
        fraction = min(1.0, _SAMPLED_PER_HOT_KEY / hot_key_threshold(spark))
        hot_keys = (
            self._rows.selectExpr(f"{self._key_hash} AS key_hash")
            .sample(fraction, seed=0)
            .groupBy("key_hash")
            .agg(F.expr(f"count(*) / {fraction * hot_key_threshold(spark)}D AS parts"))
            .where("parts > 1")
            .orderBy(F.desc("parts"))
            .limit(_MAX_HOT_KEYS)
        )
        return dict(hot_keys.collect())


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with skewed keys to a lookup table with few rows per key; see :class:`SkewedRows`."""
    return SkewedRows(rows, on).join(lookup, how)


def join_stream_lookup(
    messages: DataFrame, lookup: DataFrame, on: str, num_salts: int = 16
) -> DataFrame:
    """Inner-join a stream with a ``msg_offset`` column to a lookup table.

    A stream's hot keys are not known in advance, so if the table is too large to broadcast, all
    keys are salted.
    """
    if fits_broadcast(lookup):
        return messages.join(F.broadcast(lookup), on)
    salted = messages.selectExpr("*", f"pmod(hash(msg_offset), {num_salts}) AS _salt")
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS _salt"
    )
    return salted.join(replicated, [on, "_salt"]).drop("_salt")


TILE = ("left_tile", "right_tile")


def tile_groups(
    left: DataFrame, right: DataFrame, key: str, ids: tuple[str, str], tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split groups that are large on either side into tiles of about ``tile_rows`` by ``tile_rows``.

    Adds the ``TILE`` columns to both sides. Each pair of left and right rows with the same ``key`` appears
    in exactly one tile. ``ids`` names the left and right columns that identify rows within a group.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    oversized = (
        tagged_keys.groupBy(key)
        .agg(
            F.expr(f"ceil(count_if(is_left) / {tile_rows}) AS left_tiles"),
            F.expr(f"ceil(count_if(NOT is_left) / {tile_rows}) AS right_tiles"),
        )
        .where("left_tiles * right_tiles > 1")
    )

    def assign_tiles(
        rows: DataFrame, id_col: str, side: str, other_side: str
    ) -> DataFrame:
        return join_lookup(rows, oversized, key, "left").selectExpr(
            *rows.columns,
            f"pmod(xxhash64({id_col}), coalesce({side}_tiles, 1)) AS {side}_tile",
            f"explode(sequence(0, coalesce({other_side}_tiles, 1) - 1)) AS {other_side}_tile",
        )

    return assign_tiles(left, ids[0], "left", "right"), assign_tiles(
        right, ids[1], "right", "left"
    )
