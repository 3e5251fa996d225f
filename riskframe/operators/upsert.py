"""Merge-on-read tables with one row per key and a write cost proportional to the changed rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    row_number,
    when,
    zeroifnull,
)

from riskframe.operators.lookup import fits_broadcast
from riskframe.operators.ranking import get_latest_rows
from riskframe.operators.rows import union_all
from riskframe.session import materialize
from riskframe.sources.store import Commit, Tables

_DELETED = "_deleted"
_PART = "_part"
_SINCE = "_since"
_RANK = "_rank"


@dataclass(frozen=True)
class KeyedTable:
    """A named table in a store, with the non-null ``keys`` columns as its primary key.

    Each change is appended as a new part without reading the table. Reads return the row with the
    highest ``version`` per key, breaking ties by the latest write. Merges are therefore idempotent,
    and stale or duplicate rows have no effect. Keys are unique within a part, which prevents skew.
    """

    name: str
    keys: Sequence[str]
    version: Sequence[str] = ()

    def merge(self, commit: Commit, updates: DataFrame) -> DataFrame:
        """Upsert ``updates`` and return the latest incoming row for each key, as stored.

        Without version columns, ``updates`` must already be unique by key.
        """
        deduplicated = (
            get_latest_rows(updates, self.keys, self.version)
            if self.version
            else updates
        )
        return self._append(commit, deduplicated.withColumn(_DELETED, lit(False))).drop(
            _DELETED
        )

    def delete(self, commit: Commit, keys: DataFrame) -> None:
        """Write tombstones for ``keys``, resetting their history so older versions can be reinserted."""
        tombstones = keys.select(*self.keys).distinct().withColumn(_DELETED, lit(True))
        self._append(commit, union_all([commit.read(self.name).limit(0), tombstones]))

    def add(
        self,
        commit: Commit,
        deltas: DataFrame,
        finalize: Callable[[DataFrame], DataFrame] = lambda totals: totals,
    ) -> None:
        """Increment each key's stored totals by the non-key columns of ``deltas``.

        ``finalize`` can derive additional columns from the updated totals.
        """
        df = deltas
        if self.name in commit:
            df = materialize(deltas)
            df = df.union(self.rows_for(commit, df).select(*deltas.columns))
        sums = (
            F.sum(name).alias(name) for name in deltas.columns if name not in self.keys
        )
        self.merge(commit, finalize(df.groupBy(*self.keys).agg(*sums)))

    def read(self, tables: Tables, predicate: Column | None = None) -> DataFrame:
        """Return the current rows. ``predicate`` is pushed down and must use only immutable columns.

        If the keys changed since the base part fit in a broadcast, unchanged rows are not shuffled.
        """
        parts = tables.parts(self.name)
        base, *delta_parts = (
            parts if predicate is None else [part.where(predicate) for part in parts]
        )
        if not delta_parts:
            return _drop_tombstones(base)
        changed_keys = union_all(delta_parts).select(*self.keys)
        if not fits_broadcast(changed_keys):
            return _drop_tombstones(self._resolve([base, *delta_parts]))
        changed_rows = base.join(broadcast(changed_keys), list(self.keys), "left_semi")
        unchanged_rows = base.join(
            broadcast(changed_keys), list(self.keys), "left_anti"
        )
        return _drop_tombstones(
            union_all([unchanged_rows, self._resolve([changed_rows, *delta_parts])])
        )

    def rows_for(self, tables: Tables, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows for the keys in the materialized DataFrame ``lookup_keys``."""
        keys = lookup_keys.select(*self.keys)
        keys = broadcast(keys) if fits_broadcast(keys) else keys.distinct()
        parts = [
            part.join(keys, list(self.keys), "left_semi")
            for part in tables.parts(self.name)
        ]
        return _drop_tombstones(self._resolve(parts))

    def _append(self, commit: Commit, df: DataFrame) -> DataFrame:
        return commit.append(self.name, df, self._resolve)

    def _resolve(self, parts: Sequence[DataFrame]) -> DataFrame:
        """Merge consecutive parts, keeping each key's last tombstone and latest version after it."""
        if len(parts) == 1:
            return parts[0]
        df = union_all(
            [part.withColumn(_PART, lit(index)) for index, part in enumerate(parts)]
        )
        last_delete_part = F.max(when(col(_DELETED), col(_PART))).over(
            Window.partitionBy(*self.keys)
        )
        latest_first = map(desc, [*self.version, _PART])
        window = Window.partitionBy(*self.keys, _DELETED).orderBy(*latest_first)
        return (
            df.withColumn(_SINCE, last_delete_part)
            .where(col(_PART) >= zeroifnull(_SINCE))
            .withColumn(_RANK, row_number().over(window))
            .where(col(_RANK) == 1)
            .drop(_PART, _SINCE, _RANK)
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(~col(_DELETED)).drop(_DELETED)
