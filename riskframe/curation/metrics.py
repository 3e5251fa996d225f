"""Run metrics and a data quality status based on the quarantine ratio."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, try_divide, when

from riskframe.columns import TOOL
from riskframe.curation.records import VALIDATION_RESULT_COLUMN
from riskframe.curation.spec import UNKNOWN_TOOL
from riskframe.operators.rows import create_local_df


def counter_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute run counters from validated records."""
    is_valid = col(VALIDATION_RESULT_COLUMN).eqNullSafe(True)
    return [
        count("*").alias("rows_input"),
        count_if(is_valid).alias("rows_curated"),
        count_if(~is_valid).alias("rows_quarantine"),
        count_if(isnull(VALIDATION_RESULT_COLUMN)).alias("rows_undecided"),
        count_if(is_valid & (col(TOOL) == UNKNOWN_TOOL)).alias("unknown_ai_tool"),
    ]


def add_quality_status(
    counts_df: DataFrame, warning: float = 0.1, critical: float = 0.2
) -> DataFrame:
    """Add ``quarantine_ratio`` and a threshold-based ``status``; both are null for an empty run."""
    ratio = try_divide("rows_quarantine", "rows_input")
    status = (
        when(ratio > critical, "critical")
        .when(ratio > warning, "warning")
        .when(ratio.isNotNull(), "ok")
    )
    return counts_df.withColumns({"quarantine_ratio": ratio, "status": status})


def compute_run_metrics(validated_df: DataFrame) -> DataFrame:
    """Return one row with all counters and the quality status, computed in a single pass."""
    return add_quality_status(validated_df.agg(*counter_aggregates()))


def build_observed_report(
    spark: SparkSession, counts: Mapping[str, int]
) -> dict[str, object]:
    """Build the run metrics from an observation of ``counter_aggregates``.

    The observation is empty if no task ran, so missing counters default to zero.
    """
    names = (
        "rows_input",
        "rows_curated",
        "rows_quarantine",
        "rows_undecided",
        "unknown_ai_tool",
    )
    schema = ", ".join(f"{name} bigint" for name in names)
    counts_df = create_local_df(
        spark, [[counts.get(name, 0) for name in names]], schema
    )
    return add_quality_status(counts_df).first().asDict()


def format_report(metrics: Mapping[str, object]) -> str:
    """Format metrics as ``name=value`` lines that log-based alerts can match."""
    return "\n".join(
        f"{name}={'' if value is None else value}" for name, value in metrics.items()
    )
