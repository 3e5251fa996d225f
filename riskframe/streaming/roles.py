"""Incremental risk metrics per role, based on the latest assessment of each job.

A state table holds every job's current assessment. When a newer one arrives, the job's previous
contribution is subtracted and the new one added, so only the affected roles are written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from riskframe.columns import RISK
from riskframe.curation.records import curate
from riskframe.curation.spec import DEFAULT_SPEC, CurationSpec
from riskframe.functions.numbers import to_hundredths
from riskframe.history.assessments import (
    CURRENT_TABLE,
    select_job_assessments,
    get_latest_assessments,
)
from riskframe.operators.upsert import KeyedTable
from riskframe.session import materialize
from riskframe.sources.store import Commit, Tables, TableStore
from riskframe.streaming.runtime import build_store_writer

_ROLES = KeyedTable("roles", ["job_role"])


def build_role_risk_writer(
    raw_df: DataFrame, store: TableStore, spec: CurationSpec = DEFAULT_SPEC
) -> DataStreamWriter:
    """Build a writer that maintains the totals read by ``get_current_role_risk``.

    The totals are integers, so they accumulate no floating-point error.
    """

    def update_role_totals(commit: Commit, batch_df: DataFrame) -> None:
        previous_tables = commit.before
        incoming_df = CURRENT_TABLE.merge(commit, batch_df)
        deltas_df = _aggregate_role_deltas(incoming_df, sign=1)
        if CURRENT_TABLE.name in previous_tables:
            previous_df = materialize(
                CURRENT_TABLE.rows_for(previous_tables, incoming_df)
            )
            latest_df = get_latest_assessments(previous_df.unionByName(incoming_df))
            deltas_df = _aggregate_role_deltas(latest_df, sign=1).union(
                _aggregate_role_deltas(previous_df, sign=-1)
            )
        _ROLES.add(commit, deltas_df)

    assessments_df = select_job_assessments(
        curate(raw_df, spec), ["job_role", "risk_level", RISK]
    )
    return build_store_writer(assessments_df, store, update_role_totals)


def get_current_role_risk(tables: Tables) -> DataFrame:
    """Return the job count, high-risk job count and mean risk for each role."""
    mean_risk = (col("risk_hundredths") / col("jobs") / 100).alias("mean_risk")
    return (
        _ROLES.read(tables)
        .where("jobs > 0")
        .select("job_role", "jobs", "high_jobs", mean_risk)
    )


def _aggregate_role_deltas(jobs_df: DataFrame, sign: int) -> DataFrame:
    return jobs_df.groupBy("job_role").agg(
        (sign * count("*")).alias("jobs"),
        (sign * count_if(col("risk_level") == "High")).alias("high_jobs"),
        (sign * F.sum(to_hundredths(col(RISK)))).alias("risk_hundredths"),
    )
