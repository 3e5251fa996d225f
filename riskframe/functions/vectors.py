"""Vector arithmetic on coordinates stored in separate columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_min, array_position, col, lit


def squared_distance(columns: Sequence[str], point: Sequence[Column | float]) -> Column:
    """Compute the squared Euclidean distance from each row to ``point``."""
    diffs = [col(name) - value for name, value in zip(columns, point, strict=True)]
    return sum(diff * diff for diff in diffs)


def weighted_sum(
    columns: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    """Compute the weighted sum of ``columns`` plus ``intercept``."""
    terms = (
        col(name) * float(weight) for name, weight in zip(columns, weights, strict=True)
    )
    return sum(terms, lit(float(intercept)))


def argmin(values: Sequence[Column]) -> Column:
    """Return the zero-based index of the smallest value, choosing the first on ties."""
    candidates = array(*values)
    return (array_position(candidates, array_min(candidates)) - 1).cast("int")
