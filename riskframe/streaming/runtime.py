"""Shared streaming utilities: an exactly-once sink and deduplication without a watermark.

Each job is a function that returns a configured ``DataStreamWriter``. Jobs keep their state in
``TableStore`` tables rather than Spark's state store, so late rows are never dropped and each batch
reads only the rows it needs. The checkpoint is stored with the tables so they always move together.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, to_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskframe.operators.rows import union_all
from riskframe.session import materialize
from riskframe.sources.store import Commit, TableStore

DAY_COLUMN = "day"
_SEEN_IDS_TABLE = "seen"
_LAST_BATCH = "last_batch"


def run_available_now(writer: DataStreamWriter) -> StreamingQuery:
    """Process all data that has arrived since the last run and return the terminated query."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def build_store_writer(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[Commit, DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that runs ``process_batch`` on each micro-batch in a single commit.

    The commit records the batch id, so a batch that Spark replays after a restart is skipped.
    """

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        batch_store = TableStore(batch_df.sparkSession, store.path)
        if batch_store.tables().notes.get(_LAST_BATCH) == batch_id:
            # An upstream aggregation commits its state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with batch_store.commit() as commit:
            process_batch(commit, batch_df)
            commit.notes[_LAST_BATCH] = batch_id

    writer = stream_df.writeStream.foreachBatch(write_batch_idempotently)
    return writer.option("checkpointLocation", f"{store.path}/_checkpoint")


def deduplicate_across_batches(
    commit: Commit, batch_df: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Return one row per key not seen in an earlier batch, regardless of how late it arrives.

    Duplicates are assumed to be exact copies with the same ``time_column`` value. Seen keys are
    therefore stored by day, and each batch is checked only against the days it contains.
    """
    deduplicated_df = materialize(
        batch_df.dropDuplicates([key]).withColumn(DAY_COLUMN, to_date(time_column))
    )
    if _SEEN_IDS_TABLE in commit:
        seen_df = commit.read(_SEEN_IDS_TABLE).where(
            build_day_filter(deduplicated_df, col(DAY_COLUMN))
        )
        deduplicated_df = materialize(deduplicated_df.join(seen_df, key, "left_anti"))
    append_sorted_by_day(
        commit, _SEEN_IDS_TABLE, deduplicated_df.select(DAY_COLUMN, key)
    )
    return deduplicated_df


def append_sorted_by_day(commit: Commit, table_name: str, df: DataFrame) -> DataFrame:
    """Append to a table whose files are sorted by ``day``, so that scans can skip other days."""

    def cluster_by_day(dfs: Sequence[DataFrame]) -> DataFrame:
        return union_all(dfs).orderBy(DAY_COLUMN, *df.drop(DAY_COLUMN).columns[:1])

    return commit.append(
        table_name, df.sortWithinPartitions(DAY_COLUMN), cluster_by_day
    )


def build_day_filter(df: DataFrame, *time_columns: Column) -> Column:
    """Build a pushdown filter on ``day`` from the distinct dates of ``time_columns`` in ``df``.

    The list collected to the driver stays small, with at most one entry per calendar day.
    """
    days = df.select(explode(array(*map(to_date, time_columns)))).distinct().toArrow()
    return col(DAY_COLUMN).isin(days[0].to_pylist())
