"""Error metrics for scored ratings. Rows with a null ``prediction`` are counted but excluded from the errors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_PERCENTILES = (50, 90, 99)


def root_mean_squared_error(prediction_expr: str = "prediction") -> Column:
    """Build an RMSE aggregate of a SQL expression against ``score``; null if there are no predictions."""
    return F.expr(f"sqrt(avg(pow(double(score) - {prediction_expr}, 2)))")


def rmse(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``ratings, scored, rmse``, either overall or grouped by ``group_cols``."""
    return scored.groupBy(*group_cols).agg(
        F.expr("count(*) AS ratings"),
        F.expr("count(prediction) AS scored"),
        root_mean_squared_error().alias("rmse"),
    )


def error_by_activity(scored: DataFrame) -> DataFrame:
    """Compute coverage and error per user activity ``band``: 1 rating, 2 to 3, 4 to 7 and so on."""
    per_user = scored.groupBy("user_id").agg(
        F.expr("count(*) AS ratings"),
        F.expr("count(prediction) AS scored"),
        F.expr("sum(pow(score - prediction, 2)) AS squared"),
        F.expr("sum(abs(score - prediction)) AS absolute"),
    )
    return per_user.groupBy(
        F.expr("shiftleft(1L, length(bin(ratings)) - 1) AS band")
    ).agg(
        F.expr("count(*) AS users"),
        F.expr("sum(ratings) AS ratings"),
        F.expr("sum(scored) AS scored"),
        F.expr("sqrt(try_divide(sum(squared), sum(scored))) AS rmse"),
        F.expr("try_divide(sum(absolute), sum(scored)) AS mae"),
    )


def error_quantiles(
    scored: DataFrame,
    percentiles: Sequence[int] = ERROR_PERCENTILES,
    accuracy: int = 2_000,
) -> DataFrame:
    """Compute approximate percentiles of the absolute error per whole-star rating, using bounded-size sketches.

    Each value is an observed error whose rank is off by at most ``1 / accuracy`` of the row count.
    """
    fractions = ", ".join(f"{pct / 100}D" for pct in percentiles)
    stack_args = ", ".join(f"{pct}, errors[{i}]" for i, pct in enumerate(percentiles))
    return (
        scored.where("prediction IS NOT NULL")
        .groupBy(F.expr("int(score) AS stars"))
        .agg(
            F.expr("count(*) AS scored"),
            F.expr(
                f"percentile_approx(abs(score - prediction), array({fractions}), {accuracy}) AS errors"
            ),
        )
        .selectExpr(
            "stars",
            "scored",
            f"stack({len(percentiles)}, {stack_args}) AS (pct, abs_error)",
        )
        .select("stars", "pct", "scored", "abs_error")
    )
