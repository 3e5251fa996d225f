"""Storage for curated and quarantined records, with a log of loaded batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskframe.curation.records import (
    CURATED,
    DESTINATION,
    QUARANTINE,
    validate_records,
    route_records,
    select_destination,
)
from riskframe.curation.spec import DEFAULT_SPEC, CurationSpec
from riskframe.operators.lookup import lookup_join
from riskframe.operators.rows import union_all
from riskframe.session import materialize
from riskframe.sources.store import Commit, Tables, TableStore

_BATCHES_TABLE = "batches"


def read_stored_curated(tables: Tables) -> DataFrame:
    """Read all curated rows."""
    return select_destination(CURATED, tables.read(CURATED))


def read_stored_quarantine(tables: Tables) -> DataFrame:
    """Read the rows still quarantined after the last replay, plus any rejected since."""
    return select_destination(QUARANTINE, tables.read(QUARANTINE))


def read_stored_records(tables: Tables) -> DataFrame:
    """Union the curated and quarantine tables, with each row's table name in ``destination``."""
    table_names = (CURATED, QUARANTINE)
    return union_all(
        [tables.read(name).withColumn(DESTINATION, lit(name)) for name in table_names]
    )


def read_loaded_batch_ids(tables: Tables) -> DataFrame:
    """Read the ``batch_id`` of every batch ever loaded."""
    return tables.read(_BATCHES_TABLE).distinct()


def append_validated_records(
    commit: Commit, validated: DataFrame, spec: CurationSpec
) -> DataFrame:
    """Append validated records to their destination tables in one pass; return the written rows."""
    routed = route_records(validated, spec)
    return union_all(commit.append_split(routed, DESTINATION, (CURATED, QUARANTINE)))


def append_batches(
    commit: Commit, raw: DataFrame, spec: CurationSpec = DEFAULT_SPEC
) -> None:
    """Curate and append all rows of ``raw``, and mark its batches as loaded."""
    appended = append_validated_records(commit, validate_records(raw, spec), spec)
    commit.append(_BATCHES_TABLE, appended.select("batch_id").distinct())


def load_new_batches(
    store: TableStore, raw: DataFrame, spec: CurationSpec = DEFAULT_SPEC
) -> None:
    """Curate and append the batches not yet loaded. Each batch in ``raw`` must be complete.

    Only batch IDs are joined against the load log. Records are then filtered by the new IDs, which
    are usually few; a range predicate on them lets the scan skip the files of older batches.
    """
    if _BATCHES_TABLE in (tables := store.tables()):
        incoming_ids = raw.select("batch_id").distinct()
        new_ids = materialize(
            incoming_ids.join(read_loaded_batch_ids(tables), "batch_id", "left_anti")
        )
        min_id, max_id = new_ids.agg(F.min("batch_id"), F.max("batch_id")).first()
        if min_id is None:
            return
        in_range = raw.where(col("batch_id").between(min_id, max_id))
        raw = lookup_join(in_range, new_ids, ["batch_id"], "left_semi").select(
            *raw.columns
        )
    with store.commit() as commit:
        append_batches(commit, raw, spec)
