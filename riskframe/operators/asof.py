"""As-of (point-in-time) join that matches each fact to the change in effect at its timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from riskframe.operators.lookup import fits_broadcast
from riskframe.operators.ordered import OrderedGroups
from riskframe.session import materialize

_MAX_PERIODS_PER_PROBE = 256


def asof_join(
    facts: DataFrame, changes: DataFrame, key: str, fact_time: str, change_time: str
) -> DataFrame:
    """Add to each fact the value columns of its key's latest change at or before ``fact_time``.

    Keys and timestamps must be non-null, and ``changes`` must be unique by key and timestamp.
    Unmatched facts get nulls. A small history is broadcast as validity intervals, while a large or
    skewed one is sort-merged with the facts, so no fact is compared with every change of a hot key.
    """
    changes = materialize(changes)
    value_cols = [name for name in changes.columns if name not in (key, change_time)]
    timeline = changes.select(
        key, col(change_time).alias("_time"), struct(*value_cols).alias("_change")
    )
    join = (
        _broadcast_range_join
        if _can_broadcast_changes(changes, key)
        else _sort_merge_asof_join
    )
    return join(facts, timeline, key, fact_time).select(*facts.columns, "_in_force.*")


def _can_broadcast_changes(changes: DataFrame, key: str) -> bool:
    hot_keys = changes.groupBy(key).count().where(col("count") > _MAX_PERIODS_PER_PROBE)
    return fits_broadcast(changes) and hot_keys.isEmpty()


def _broadcast_range_join(
    facts: DataFrame, timeline: DataFrame, key: str, fact_time: str
) -> DataFrame:
    periods = timeline.select(
        col(key).alias("_key"),
        "_time",
        lead("_time").over(Window.partitionBy(key).orderBy("_time")).alias("_until"),
        col("_change").alias("_in_force"),
    )
    event_time = col(fact_time)
    valid_to = col("_until")
    in_period = (col("_time") <= event_time) & (
        valid_to.isNull() | (event_time < valid_to)
    )
    return facts.join(broadcast(periods), (col(key) == col("_key")) & in_period, "left")


def _sort_merge_asof_join(
    facts: DataFrame, timeline: DataFrame, key: str, fact_time: str
) -> DataFrame:
    # Changes sort before facts with the same timestamp. Tied facts are salted with their input
    # partition id to avoid skew.
    events = facts.withColumns({"_time": col(fact_time), "_turn": spark_partition_id()})
    events = events.unionByName(
        timeline.withColumn("_turn", lit(-1)), allowMissingColumns=True
    )
    ordered = OrderedGroups.of(events, ["_time", "_turn"], by=key)
    return (
        ordered.with_previous("_in_force", col("_change"))
        .rows()
        .where(isnull("_change"))
    )
