"""Aggregate functions for pre-aggregated rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def sum_where(value_col: str, condition: Column) -> Column:
    """Sum ``value_col`` over rows matching ``condition``, returning 0 instead of null."""
    return coalesce(F.sum(when(condition, col(value_col))), lit(0))


def pooled_mean(sum_col: str, count_col: str = "row_count") -> Column:
    """Compute the mean from per-group sums and counts, weighting each source row equally."""
    return F.sum(sum_col) / F.sum(count_col)
