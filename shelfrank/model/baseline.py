"""Global mean plus user and product biases: a benchmark for factor models and a fallback for sparse users."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.indexing import SIDES, union_sides
from shelfrank.operators.skew import SkewedRows, join_lookup
from shelfrank.sizing import ROWS_PER_TASK, hot_key_threshold, task_count
from shelfrank.workspace import cached, materialize, materialize_with_metrics

# Minimum number of user-product pairs that justifies the overhead of a task in every iteration.
_MIN_TASK_SIZE = 25_000


@dataclass(frozen=True)
class Baseline:
    """Baseline model with the global ``mean`` and a bias table of ``<side>_id, ratings, shift`` per side."""

    mean: float
    users: DataFrame
    products: DataFrame

    def by_id(self) -> DataFrame:
        """Return ``side, id, ratings, baseline``, where ``baseline`` is the mean plus the user or product bias."""
        return union_sides(
            self.users, self.products, "ratings", f"{self.mean!r}D + shift AS baseline"
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a ``baseline`` column to rows of ``user_id, product_id``. Unknown ids have zero bias."""
        scored = pairs.withColumn("baseline", F.lit(self.mean))
        for side, biases in zip(SIDES, (self.users, self.products)):
            with_bias = join_lookup(
                scored, biases.select(f"{side}_id", "shift"), f"{side}_id", "left"
            )
            scored = with_bias.withColumn(
                "baseline", F.expr("baseline + coalesce(shift, 0)")
            ).drop("shift")
        return scored


def fit_baseline(
    ratings: DataFrame, iterations: int = 10, damping: float = 10.0
) -> Baseline:
    """Alternately fit product and user biases to the residuals of the other side.

    Each bias is shrunk towards zero as if it had ``damping`` additional ratings equal to the mean.
    """
    if iterations < 1:
        raise ValueError("the baseline needs at least one iteration")
    spark = ratings.sparkSession
    pairs, metrics = materialize_with_metrics(
        ratings.groupBy("user_id", "product_id").agg(
            F.expr("count(*) AS n"), F.expr("sum(score) AS total")
        ),
        mean="coalesce(sum(total) / sum(n), 0)",
        pairs="count(*)",
    )
    pairs = pairs.selectExpr(
        "user_id", "product_id", "n", f"total - n * {metrics['mean']!r}D AS excess"
    )
    by_user = SkewedRows(pairs, "user_id")
    by_product = SkewedRows(pairs, "product_id")
    product_biases, product_metrics = materialize_with_metrics(
        _compute_biases(pairs.withColumn("shift", F.lit(0)), "product_id", damping),
        size="count(*)",
    )
    if product_metrics["size"] <= hot_key_threshold(spark):
        # No user has more pairs than there are products, so the pairs can stay partitioned by user without skew.
        n_partitions = task_count(
            spark, metrics["pairs"], _MIN_TASK_SIZE, ROWS_PER_TASK.get(spark)
        )
        user_bias = _damped_bias(damping, "OVER (PARTITION BY user_id)")
        with cached(
            pairs.repartition(n_partitions, "user_id").sortWithinPartitions("user_id")
        ) as partitioned:
            for _ in range(iterations - 1):
                with_bias = partitioned.join(
                    F.broadcast(product_biases), "product_id"
                ).withColumn("shift", user_bias)
                product_biases = materialize(
                    _compute_biases(with_bias, "product_id", damping)
                )
    else:
        for _ in range(iterations - 1):
            user_biases = _compute_biases(
                by_product.join(product_biases), "user_id", damping
            )
            product_biases = materialize(
                _compute_biases(by_user.join(user_biases), "product_id", damping)
            )
    return Baseline(
        metrics["mean"],
        _compute_biases(by_product.join(product_biases), "user_id", damping),
        product_biases,
    )


def _compute_biases(pairs: DataFrame, key: str, damping: float) -> DataFrame:
    return pairs.groupBy(key).agg(
        F.expr("sum(n) AS ratings"), _damped_bias(damping).alias("shift")
    )


def _damped_bias(damping: float, over_clause: str = "") -> Column:
    """Return an aggregate for the damped mean of ``excess`` after subtracting the other side's bias, ``shift``."""
    return F.expr(
        f"sum(excess - n * shift) {over_clause} / (sum(n) {over_clause} + {damping}D)"
    )
