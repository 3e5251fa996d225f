"""Predefined incremental jobs over the tables in the data directory ``sf_dir``.

Jobs store their tables in ``output``, which defaults to a new directory. Reuse the path to resume.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, to_date

from riskframe.columns import RISK
from riskframe.curation.records import (
    CURATED,
    DESTINATION,
    QUARANTINE,
    load_curated_records,
)
from riskframe.history import store as records
from riskframe.history.assessments import (
    CURRENT_TABLE,
    merge_assessments,
    build_risk_level_history,
)
from riskframe.history.fixes import replay_quarantine
from riskframe.history.rollback import roll_back_batches
from riskframe.operators.lookup import lookup_join
from riskframe.quality.anomalies import find_faulty_batches
from riskframe.session import new_result_folder
from riskframe.sources.store import TableStore
from riskframe.sources.tables import read_table

# Records received before this date are loaded first, as the backfill.
BACKFILL_CUTOFF = date(2025, 7, 1)


def load_new_batches(
    spark: SparkSession,
    sf_dir: str,
    *,
    cutoff: date = BACKFILL_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Run a backfill, an incremental load and a retry, then count stored rows by day and domain."""
    raw = read_table(spark, sf_dir, "job_records")
    backfill_batch_ids = (
        raw.where(col("received_at") < cutoff).select("batch_id").distinct()
    )
    backfill = lookup_join(raw, backfill_batch_ids, ["batch_id"], "left_semi").select(
        *raw.columns
    )
    store = TableStore(spark, output or new_result_folder(spark, "records"))
    for incoming in (backfill, raw, raw):
        records.load_new_batches(store, incoming)
    is_curated = col(DESTINATION) == CURATED
    return (
        records.read_stored_records(store.tables())
        .groupBy(to_date("received_at").alias("received_day"), "domain")
        .agg(
            count_if(is_curated).alias("rows_curated"),
            count_if(~is_curated).alias("rows_quarantine"),
            avg(RISK).alias("mean_risk"),
        )
    )


def replay_fixed_quarantine(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load all records, apply the auditors' fixes, and report each quarantined record's outcome."""
    store = TableStore(spark, output or new_result_folder(spark, "records"))
    records.load_new_batches(store, read_table(spark, sf_dir, "job_records"))
    return replay_quarantine(store, read_table(spark, sf_dir, "record_fixes"))


def upsert_latest_assessments(
    spark: SparkSession,
    sf_dir: str,
    *,
    cutoff: date = BACKFILL_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Backfill the current assessments table, then upsert the records received since ``cutoff``."""
    curated = load_curated_records(spark, sf_dir)
    in_backfill = col("received_at") < cutoff
    store = TableStore(spark, output or new_result_folder(spark, "assessments"))
    for incoming in (curated.where(in_backfill), curated.where(~in_backfill)):
        with store.commit() as commit:
            merge_assessments(commit, incoming)
    return CURRENT_TABLE.read(store.tables())


def roll_back_bad_batches(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load all records, roll back critical and drifted batches, and return the affected jobs."""
    raw = read_table(spark, sf_dir, "job_records")
    store = TableStore(spark, output or new_result_folder(spark, "records"))
    if CURRENT_TABLE.name not in (initial_tables := store.tables()):
        records.load_new_batches(store, raw)
        with store.commit() as commit:
            merge_assessments(commit, records.read_stored_curated(commit))
    if CURATED in initial_tables:
        # Evaluate batches against the full input, since an existing store may differ from it.
        return roll_back_batches(store, find_faulty_batches(raw))
    loaded_tables = store.tables()
    return roll_back_batches(
        store,
        find_faulty_batches(
            loaded_tables.read(CURATED), loaded_tables.read(QUARANTINE)
        ),
    )


def job_risk_level_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each job's risk levels with validity periods, showing when its risk rose or fell."""
    return build_risk_level_history(load_curated_records(spark, sf_dir))
