"""Top-k and latest-row selection. Both reduce rows map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, struct


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each ``by`` group, with their row number in ``position``.

    Spark plans this as ``WindowGroupLimit``, or as ``TakeOrderedAndProject`` without groups, so
    each task shuffles at most ``k`` rows per group, regardless of group size.
    """
    candidates = df if by else df.orderBy(*order_by).limit(k)
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn("position", position).where(col("position") <= k)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version`` values."""
    payload = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(payload, struct(*version)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)
