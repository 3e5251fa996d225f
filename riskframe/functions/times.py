"""Arithmetic on ``TIMESTAMP_NTZ`` values. Results must not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import to_date, trunc


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20, 6)")


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")
