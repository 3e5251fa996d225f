"""Rollback of faulty batches from the stored records and current assessments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnull, when

from riskframe.columns import RISK
from riskframe.curation.records import CURATED, QUARANTINE
from riskframe.history.assessments import CURRENT_TABLE, merge_assessments
from riskframe.history.store import read_stored_curated
from riskframe.operators.lookup import fits_broadcast, lookup_join
from riskframe.session import materialize
from riskframe.sources.store import Commit, TableStore

WITHDRAWN = "withdrawn"
_ROLLBACKS_TABLE = "rollbacks"


def roll_back_batches(store: TableStore, batches: DataFrame) -> DataFrame:
    """Delete the given batches' rows and report each job whose current assessment was deleted.

    Each such job reverts to its latest remaining assessment (``'restored'``) or has none left
    (``'removed'``). All tables, the withdrawn batch list and the report are updated in one commit,
    so rollback is idempotent, even after an interruption: a rerun gives the same tables and report.
    """
    requested_ids = pending_ids = materialize(batches.select("batch_id").distinct())
    if WITHDRAWN in (tables := store.tables()):
        pending_ids = requested_ids.join(
            tables.read(WITHDRAWN), "batch_id", "left_anti"
        )
    if WITHDRAWN not in tables or not pending_ids.isEmpty():
        with store.commit() as commit:
            _apply_rollback(commit, commit.append(WITHDRAWN, pending_ids))
    return (
        store.tables()
        .read(_ROLLBACKS_TABLE)
        .join(requested_ids, "batch_id", "left_semi")
        .drop("batch_id")
    )


def _apply_rollback(commit: Commit, batches: DataFrame) -> None:
    can_broadcast = fits_broadcast(batches)

    def exclude_batches(part: DataFrame) -> DataFrame | None:
        stored_ids = part.select("batch_id")
        # Broadcasting avoids a shuffle, so the scan can stop at the first matching row.
        stored_ids, rollback_ids = (
            (stored_ids, broadcast(batches))
            if can_broadcast
            else (stored_ids.distinct(), batches)
        )
        if stored_ids.join(rollback_ids, "batch_id").isEmpty():
            return None
        return lookup_join(part, batches, ["batch_id"], "left_anti")

    record_keys = (
        read_stored_curated(commit).select("batch_id", "job_id", "record_id").dropna()
    )
    keys_to_delete = materialize(
        lookup_join(record_keys, batches, ["batch_id"], "left_semi").distinct()
    )
    affected_jobs = CURRENT_TABLE.rows_for(commit, keys_to_delete).join(
        keys_to_delete, ["job_id", "record_id"]
    )
    affected_jobs = materialize(
        affected_jobs.select(
            "batch_id",
            "job_id",
            col("record_id").alias("withdrawn_record_id"),
            col(RISK).alias("withdrawn_risk"),
        )
    )
    for table in (CURATED, QUARANTINE):
        commit.rewrite(table, exclude_batches)
    CURRENT_TABLE.delete(commit, affected_jobs)
    remaining = lookup_join(
        read_stored_curated(commit),
        affected_jobs.select("job_id"),
        ["job_id"],
        "left_semi",
    )
    restored = merge_assessments(commit, remaining)

    outcome = (
        when(isnull("record_id"), "removed").otherwise("restored").alias("outcome")
    )
    withdrawn_columns = ("withdrawn_record_id", "withdrawn_risk")
    restored_columns = ("record_id", "effective_at", RISK, "risk_level")
    report = affected_jobs.join(restored, "job_id", "left")
    commit.append(
        _ROLLBACKS_TABLE,
        report.select(
            "batch_id", "job_id", outcome, *withdrawn_columns, *restored_columns
        ),
    )
