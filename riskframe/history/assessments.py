"""Current assessment and risk level history for each job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, max_by, when

from riskframe.columns import EXPOSURE, RISK, SALARY
from riskframe.operators.ordered import OrderedGroups
from riskframe.operators.ranking import get_latest_rows
from riskframe.operators.upsert import KeyedTable
from riskframe.sources.store import Commit

CURRENT_COLUMNS = ("job_role", "domain", RISK, "risk_level", EXPOSURE, SALARY)
CURRENT_TABLE = KeyedTable("current", ["job_id"], version=["effective_at", "record_id"])


def effective_time() -> Column:
    """Return the effective timestamp: ``assessed_at``, falling back to ``received_at``."""
    return coalesce("assessed_at", "received_at")


def select_job_assessments(curated: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``job_id``, ``record_id``, ``effective_at`` and ``columns``, dropping null job IDs."""
    return curated.where(isnotnull("job_id")).select(
        "job_id", "record_id", effective_time().alias("effective_at"), *columns
    )


def get_latest_assessments(assessments: DataFrame) -> DataFrame:
    """Return the latest assessment for each job, breaking ties by highest ``record_id``."""
    return get_latest_rows(assessments, CURRENT_TABLE.keys, CURRENT_TABLE.version)


def merge_assessments(commit: Commit, curated: DataFrame) -> DataFrame:
    """Upsert records into the current assessments. Older records never overwrite newer ones.

    Returns the latest incoming assessment for each job.
    """
    return CURRENT_TABLE.merge(commit, select_job_assessments(curated, CURRENT_COLUMNS))


def build_risk_level_history(curated: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each job's risk level, with a null ``valid_to`` if current."""
    deduplicated = get_latest_rows(
        select_job_assessments(curated, ["risk_level"]),
        ["job_id", "effective_at"],
        version=["record_id"],
    )
    level = col("risk_level")
    effective_at = col("effective_at")
    is_period_start = ~level.eqNullSafe(col("level_before"))
    timeline = (
        OrderedGroups.of(deduplicated.drop("record_id"), ["effective_at"], by="job_id")
        .with_next("time_after", effective_at)
        .with_previous("level_before", level)
        .with_running_total("version", is_period_start.cast("int"))
        .rows()
    )
    return timeline.groupBy("job_id", col("version").cast("int"), "risk_level").agg(
        F.max(when(is_period_start, col("level_before"))).alias("previous_level"),
        F.min(effective_at).alias("valid_from"),
        max_by("time_after", effective_at).alias("valid_to"),
        count("*").alias("assessments"),
    )
