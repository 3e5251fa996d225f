"""Running totals and lag/lead values over ordered groups of any size.

A window function processes an entire group in one task. To avoid that, rows are first
range-partitioned into evenly sized slices. Windows run within each slice, and results for groups
that span multiple slices are combined using one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from riskframe.session import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Range-partitioned rows. ``spanning`` matches groups that cross slice boundaries, if any."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    spanning: Column | None

    @classmethod
    def of(cls, df: DataFrame, order_by: Sequence[str], by: str | None = None) -> Self:
        """Order ``df`` within each group of the non-null column ``by``, or globally if omitted."""
        keys = (by,) if by else ()
        partitioned = df.repartitionByRange(*keys, *order_by)
        sliced = materialize(
            partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
        )
        group_key = col(by) if by else lit(0)
        bounds = sorted(
            sliced.groupBy(_SLICE_COLUMN)
            .agg(F.min(group_key), F.max(group_key))
            .collect()
        )
        spanning_keys = {
            last
            for (_, _, last), (_, first, _) in zip(bounds, bounds[1:])
            if last == first
        }
        return cls(
            sliced,
            keys,
            tuple(order_by),
            group_key.isin(*spanning_keys) if spanning_keys else None,
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> Self:
        """Filter the rows used by subsequent operations."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_running_total(self, name: str, value: Column) -> Self:
        """Add the per-group cumulative sum of the non-null ``value``, including the current row."""
        df, offset = self._carry(F.sum(value), F.sum, asc)
        local_sum = F.sum(value).over(self._rows_before(asc))
        total = coalesce(offset, lit(0)) + coalesce(local_sum, lit(0)) + value
        return self._with_column(df, name, total)

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the previous non-null ``value`` in the group (lag, ignoring nulls)."""
        return self._with_nearest(name, value, max_by, asc)

    def with_next(self, name: str, value: Column) -> Self:
        """Add the next non-null ``value`` in the group (lead, ignoring nulls)."""
        return self._with_nearest(name, value, min_by, desc)

    def _with_nearest(
        self, name: str, value: Column, agg_fn: Callable, direction: Callable
    ) -> Self:
        boundary_value = agg_fn(value, when(value.isNotNull(), struct(*self.order)))
        df, carried_value = self._carry(boundary_value, _last_non_null, direction)
        local_value = _last_non_null(value).over(self._rows_before(direction))
        return self._with_column(df, name, coalesce(local_value, carried_value))

    def _carry(
        self, summary: Column, combine_fn: Callable, direction: Callable
    ) -> tuple[DataFrame, Column]:
        """Join each row to the aggregate of its group's preceding slices.

        A slice contains at most two spanning groups, which bounds the broadcast size.
        """
        if self.spanning is None:
            return self.sliced, lit(None)
        slice_keys = [*self.keys, _SLICE_COLUMN]
        preceding_slices = _preceding_window(self.keys, [direction(_SLICE_COLUMN)])
        prefix_aggregates = (
            self.sliced.where(self.spanning)
            .groupBy(*slice_keys)
            .agg(summary.alias("_summary"))
            .select(
                *slice_keys,
                combine_fn(col("_summary")).over(preceding_slices).alias("_carried")
            )
        )
        return self.sliced.join(
            broadcast(materialize(prefix_aggregates)), slice_keys, "left"
        ), col("_carried")

    def _rows_before(self, direction: Callable) -> WindowSpec:
        return _preceding_window(
            [*self.keys, _SLICE_COLUMN], [direction(name) for name in self.order]
        )

    def _with_column(self, df: DataFrame, name: str, value: Column) -> Self:
        return replace(self, sliced=df.select(*self.sliced.columns, value.alias(name)))


def _preceding_window(keys: Sequence[str], order_by: Sequence[Column]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)
