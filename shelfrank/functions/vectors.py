"""Double-precision arithmetic on fixed-length array columns.

Sums are unrolled because ``aggregate`` and ``zip_with`` are interpreted, while
plain arithmetic stays inside whole-stage code generation.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a balanced SQL sum to keep the expression tree shallow for long vectors."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two vectors of length ``rank``."""
    return F.expr(
        _balanced_sum_sql([f"double({left}[{i}]) * {right}[{i}]" for i in range(rank)])
    )


def norm(vector: str, rank: int) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return F.sqrt(dot(vector, vector, rank))


def divide_by_scalar(vector: str, divisor: str, rank: int) -> Column:
    """Divide each element of a vector by a scalar."""
    return F.expr(
        f"array({', '.join(f'double({vector}[{i}]) / {divisor}' for i in range(rank))})"
    )


def mean_vector(vector: str, rank: int) -> Column:
    """Aggregate a group's vectors into their element-wise mean."""
    return F.expr(f"array({', '.join(f'avg({vector}[{i}])' for i in range(rank))})")


def squared_distances(
    vector: str, points: Sequence[Sequence[float]], rank: int
) -> Column:
    """Return the squared Euclidean distance from a vector to each point in a small set.

    The points are passed as data, so changing them does not recompile the generated code.
    """
    points_sql = ", ".join(
        f"array({', '.join(f'{float(x)!r}D' for x in point)})" for point in points
    )
    sum_of_squares_sql = _balanced_sum_sql(
        [f"pow({vector}[{i}] - point[{i}], 2)" for i in range(rank)]
    )
    return F.expr(f"transform(array({points_sql}), point -> {sum_of_squares_sql})")
