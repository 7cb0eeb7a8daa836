"""Mix data sources according to target weights that change during training.

Training time runs from 0 to 1. A source's demand is the cumulative integral of its weight, scaled to
end at the source's target. Its documents are queued in a seeded random order, for multiple epochs if the
target exceeds the source size. Each document is scheduled when the demand reaches its midpoint.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.documents import DOCUMENT_KEY, document_key
from shelfrank.llm.expressions import let, word_count
from shelfrank.operators.ordering import top_per_group
from shelfrank.sizing import hot_key_threshold
from shelfrank.sources.tables import create_small_table
from shelfrank.workspace import materialize, materialize_with_metrics

MAX_EPOCHS = 3

# Each source's weights at evenly spaced times from start to end, linearly interpolated.
Schedule = Mapping[str | None, Sequence[float]]

# Sort key for the training stream; the last three columns are tie-breakers.
TRAINING_ORDER = ("position", "source", "epoch", "queue_offset")

_MIN_BUCKET_BITS = 10
_DEMAND_SCHEMA = "source string, source_size long, target double, rates array<double>, demand array<double>"
_CURVE_COLUMNS = ("rates", "demand")
_INVALID_WEIGHTS_MESSAGE = (
    "weights must not be negative, and each source needs one or as many as the others"
)


def allocate_budget(budget: float, weights: np.ndarray, caps: np.ndarray) -> np.ndarray:
    """Allocate ``budget`` by weight, redistributing any excess over a cap to the other entries by weight."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (budget - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = is_active & (targets > caps)
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def plan_mix(
    docs: DataFrame,
    schedule: Schedule | DataFrame,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Plan each document's positions in the training mix, returning one row per input row, without text.

    The columns are ``doc_id, source, size, source_size, target, queue_offset, positions`` and the
    document key. Sizes, positions and ``budget`` (the whole corpus by default) are measured in words. The
    budget is allocated by mean weight, capped at ``max_epochs`` times each source's size. A ``schedule``
    given as a DataFrame of ``source, weights``, one row per source, is never collected and can be any size.

    Documents are never split, so a source misses its target by at most half a document. Null is a valid
    source. Sources missing from ``schedule`` and texts with no words are never sampled. Duplicate rows
    are treated as separate documents. The result does not depend on partitioning.
    """
    spark = docs.sparkSession
    doc_sizes = docs.select(
        "doc_id", "source", word_count("text").alias("size"), *document_key()
    )
    doc_sizes, metrics = materialize_with_metrics(
        doc_sizes, rows="count(*)", words="coalesce(sum(size), 0)"
    )
    # Bucket each source's queue by hash range so that no single task sums an entire source.
    bits = max(
        _MIN_BUCKET_BITS,
        math.ceil(math.log2(1 + metrics["rows"] / hot_key_threshold(spark))),
    )
    hashed = doc_sizes.withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_order", "text_hash")
    )
    hashed = hashed.withColumn("bucket", F.shiftright("draw", 64 - bits))
    buckets = _bucket_offsets(
        materialize(
            hashed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
        ),
        bits,
    )

    compute_demands = (
        _compute_demands_from_table
        if isinstance(schedule, DataFrame)
        else _compute_demands_from_mapping
    )
    demands, curves = compute_demands(
        schedule, doc_sizes, metrics["words"] if budget is None else budget, max_epochs
    )
    total_curves = {curve: F.lit(values) for curve, values in curves.items()}

    bucket_window = Window.partitionBy("source", "bucket").orderBy(
        "draw", "doc_order", "text_hash"
    )
    offset_in_bucket = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    # Join demands to documents through their buckets to avoid skew on the source key.
    planned = _join_on_source(
        hashed.withColumn("ahead", offset_in_bucket),
        _join_on_source(buckets, demands, "left"),
        "inner",
        "bucket",
    )
    midpoints = F.expr(f"""filter(
            transform(sequence(0, {max_epochs - 1}), epoch -> epoch * source_size + before + ahead + size / 2D),
            middle -> size > 0 AND middle < target)""")
    positions = F.transform(
        midpoints,
        lambda midpoint: let(
            _time_at_demand(midpoint), lambda time: _demand_at(time, **total_curves)
        ),
    )
    return planned.select(
        *doc_sizes.columns,
        "source_size",
        F.coalesce("target", F.lit(0.0)).alias("target"),
        F.expr("before + ahead AS queue_offset"),
        positions.alias("positions"),
    )


def explode_plan(plan: DataFrame) -> DataFrame:
    """Return one row per scheduled occurrence of a document, with its zero-based ``epoch`` and ``position``."""
    return plan.select("*", F.posexplode("positions").alias("epoch", "position")).drop(
        "positions"
    )


def build_training_stream(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the documents scheduled by ``plan``, with ``epoch`` and ``position``, range-sorted for training.

    Rows with the same id, text and source keep their own positions but take other columns from the first.
    """
    join_keys = [*DOCUMENT_KEY, "source_hash"]
    source_hash = F.xxhash64("source").alias("source_hash")
    keyed = docs.select(*document_key(), source_hash, F.struct("*").alias("doc"))
    deduplicated = top_per_group(
        keyed.withColumn("rest", F.to_json(keyed.doc.dropFields("text"))),
        ", ".join(join_keys),
        "rest",
        1,
    )
    scheduled = deduplicated.join(
        explode_plan(plan).select("*", source_hash), join_keys
    )
    doc_columns = [
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("epoch", "position")
    ]
    return scheduled.orderBy(*TRAINING_ORDER).select(*doc_columns, "epoch", "position")


def _join_on_source(
    left: DataFrame, right: DataFrame, how: str, *keys: str
) -> DataFrame:
    """Join on ``source`` (null-safe) and ``keys``."""
    right = right.withColumnsRenamed({key: f"right_{key}" for key in ("source", *keys)})
    condition = " AND ".join(
        ["source <=> right_source", *(f"{key} = right_{key}" for key in keys)]
    )
    return left.join(right, F.expr(condition), how).drop(
        *(f"right_{key}" for key in ("source", *keys))
    )


def _bucket_offsets(buckets: DataFrame, bits: int) -> DataFrame:
    """Return ``source, bucket, before``, counting the source's words in earlier buckets by a two-level prefix sum."""
    buckets = buckets.withColumn("shelf", F.shiftright("bucket", bits // 2))
    bucket_groups = buckets.groupBy("source", "shelf").agg(
        F.sum("words").alias("words")
    )
    bucket_groups = bucket_groups.selectExpr(
        "source",
        "shelf",
        "sum(words) OVER (PARTITION BY source ORDER BY shelf) - words AS earlier",
    )
    offset_in_group = (
        "sum(words) OVER (PARTITION BY source, shelf ORDER BY bucket) - words"
    )
    return _join_on_source(buckets, bucket_groups, "inner", "shelf").selectExpr(
        "source", "bucket", f"earlier + {offset_in_group} AS before"
    )


def _compute_demands_from_table(
    schedule: DataFrame, doc_sizes: DataFrame, budget: float, max_epochs: int
) -> tuple[DataFrame, dict[str, list[float]]]:
    """Compute each source's target and curves, plus the curves summed over sources. Only totals are collected."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("words"))
    sources, metrics = materialize_with_metrics(
        _join_on_source(
            schedule.select("source", "weights"), source_sizes, "left"
        ).selectExpr(
            "source",
            "coalesce(words, 0) AS source_size",
            "CAST(weights AS array<double>) AS weights",
        ),
        knots="greatest(max(size(weights)), 2)",
        fewest="min(nullif(size(weights), 1))",
        unusable="count_if(weights IS NULL OR array_min(weights) < 0 OR array_contains(weights, -1D) IS NULL)",
    )
    knots = metrics["knots"]
    if metrics["unusable"] or metrics["fewest"] not in (None, knots):
        raise ValueError(_INVALID_WEIGHTS_MESSAGE)
    integrals = """transform(weights, (_, knot) -> aggregate(
        transform(slice(weights, 1, knot), (weight, i) -> (weight + weights[i + 1]) / 2), 0D, (sum, x) -> sum + x))"""
    sources = (
        sources.withColumn(
            "weights",
            F.expr(
                f"if(size(weights) = 1, array_repeat(weights[0], {knots}), weights)"
            ),
        )
        .withColumn("integrals", F.expr(integrals))
        .withColumns(
            {
                "weight": F.element_at("integrals", -1),
                "cap": max_epochs * F.col("source_size"),
            }
        )
    )
    scale = "target / if(target > 0, weight, 1)"
    demands, sums = materialize_with_metrics(
        sources.withColumn(
            "target", _allocate_budget_column(budget, sources)
        ).selectExpr(
            "source",
            "source_size",
            "target",
            f"transform(weights, x -> {scale} * x) AS rates",
            f"transform(integrals, x -> {scale} * x) AS demand",
        ),
        **{
            f"{curve}{knot}": _deterministic_sum_sql(f"{curve}[{knot}]")
            for curve in _CURVE_COLUMNS
            for knot in range(knots)
        },
    )
    return demands, {
        curve: [sums[f"{curve}{knot}"] for knot in range(knots)]
        for curve in _CURVE_COLUMNS
    }


def _allocate_budget_column(budget: float, sources: DataFrame) -> Column:
    """Express :func:`allocate_budget` as a column over ``weight, cap``. Runs one aggregation per redistribution."""
    weight, cap = F.col("weight"), F.col("cap")
    is_capped = F.lit(False)
    allocation = F.lit(0.0)
    num_capped = -1
    while True:
        totals = (
            sources.withColumn("is_full", is_capped)
            .selectExpr(
                "count_if(is_full) AS n_full",
                "coalesce(sum(if(is_full, cap, 0)), 0) AS spent",
                f"{_deterministic_sum_sql('if(is_full, 0, weight)')} AS open_weight",
            )
            .first()
        )
        if totals.n_full <= num_capped or not totals.open_weight:
            return F.when(is_capped, cap).otherwise(allocation)
        allocation = float(budget - totals.spent) * weight / totals.open_weight
        is_capped = is_capped | (allocation > cap)
        num_capped = totals.n_full


def _deterministic_sum_sql(value: str) -> str:
    """Build SQL for a sum to 18 decimal places, which, unlike a sum of doubles, is independent of row order."""
    return f"coalesce(double(sum(CAST({value} AS decimal(38, 18)))), 0D)"


def _compute_demands_from_mapping(
    schedule: Schedule, doc_sizes: DataFrame, budget: float, max_epochs: int
) -> tuple[DataFrame, dict[str, list[float]]]:
    """Compute the same result as :func:`_compute_demands_from_table` for an in-memory schedule."""
    spark = doc_sizes.sparkSession
    sources = F.broadcast(
        create_small_table(
            spark, [{"source": source} for source in schedule], "source string"
        )
    )
    source_sizes = dict(
        _join_on_source(doc_sizes, sources, "left_semi")
        .groupBy("source")
        .sum("size")
        .collect()
    )
    demands = _compute_demand_curves(schedule, source_sizes, budget, max_epochs)
    curves = {
        curve: np.sum([row[curve] for row in demands] or [[0.0, 0.0]], axis=0).tolist()
        for curve in _CURVE_COLUMNS
    }
    return F.broadcast(create_small_table(spark, demands, _DEMAND_SCHEMA)), curves


def _compute_demand_curves(
    schedule: Schedule,
    source_sizes: Mapping[str | None, int],
    budget: float,
    max_epochs: int,
) -> list[dict]:
    """Compute each source's rate (words per interval) and cumulative demand at every knot."""
    knots = max([2, *map(len, schedule.values())])
    if any(
        len(weights) not in (1, knots) or min(weights) < 0
        for weights in schedule.values()
    ):
        raise ValueError(_INVALID_WEIGHTS_MESSAGE)
    weights = np.array(
        [np.broadcast_to(values, knots) for values in schedule.values()], float
    ).reshape(-1, knots)
    integrals = np.insert(
        np.cumsum((weights[:, 1:] + weights[:, :-1]) / 2, axis=1), 0, 0, axis=1
    )
    available_words = np.array([source_sizes.get(source, 0) for source in schedule])
    targets = allocate_budget(budget, integrals[:, -1], max_epochs * available_words)
    scales = targets / np.where(targets > 0, integrals[:, -1], 1)
    return [
        {
            "source": source,
            "source_size": int(available_words[i]),
            "target": targets[i],
            "rates": (scales[i] * weights[i]).tolist(),
            "demand": (scales[i] * integrals[i]).tolist(),
        }
        for i, source in enumerate(schedule)
    ]


def _time_at_demand(words: Column) -> Column:
    """Solve a quadratic for the time, in intervals, at which the source's demand reaches ``words``."""
    rates, demand = F.col("rates"), F.col("demand")

    def solve_in_interval(knot: Column) -> Column:
        remaining = words - F.get(demand, knot)
        rate = F.get(rates, knot)
        final_rate = F.sqrt(
            F.greatest(
                rate * rate + 2 * (F.get(rates, knot + 1) - rate) * remaining,
                F.lit(0.0),
            )
        )
        return knot + F.coalesce(
            F.try_divide(2 * remaining, rate + final_rate), F.lit(0.0)
        )

    return let(
        F.least(F.size(F.filter(demand, lambda x: x < words)), F.size(demand) - 1) - 1,
        solve_in_interval,
    )


def _demand_at(time: Column, rates: Column, demand: Column) -> Column:
    """Return the cumulative demand of all sources at ``time``, in words."""
    knot = F.least(time.cast("int"), F.size(demand) - 2)
    rate, elapsed = F.get(rates, knot), time - knot
    return F.get(demand, knot) + elapsed * (
        rate + elapsed * (F.get(rates, knot + 1) - rate) / 2
    )
