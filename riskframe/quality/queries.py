"""Predefined data quality queries over the tables in the data folder ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.curation.records import load_curated_records
from riskframe.curation.spec import CurationSpec
from riskframe.quality.anomalies import detect_batch_drift, find_risk_outliers
from riskframe.quality.profile import profile_columns
from riskframe.quality.rules import (
    compute_change_impact,
    summarize_delivery_quality,
    summarize_failures,
)
from riskframe.sources.tables import read_table

RELAXED_RULES = CurationSpec(cuts=(0.25, 0.75)).with_bounds(
    avg_salary_usd=(15_000, 250_000), experience_required_years=(0, 25)
)


def batch_quality_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quarantine alert status per batch, to identify batches that need attention."""
    return summarize_delivery_quality(
        read_table(spark, sf_dir, "job_records"), by="batch_id"
    )


def rule_failure_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each validation rule's failures by cause, and the rows that fail only that rule."""
    return summarize_failures(read_table(spark, sf_dir, "job_records"))


def raw_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the 18 raw columns for nulls, blanks, distinct values and ranges."""
    return profile_columns(read_table(spark, sf_dir, "job_records"))


def rule_change_impact(
    spark: SparkSession, sf_dir: str, *, proposed: CurationSpec = RELAXED_RULES
) -> DataFrame:
    """Report how many records would change validity or risk level under the ``proposed`` rules."""
    return compute_change_impact(read_table(spark, sf_dir, "job_records"), proposed)


def batch_risk_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each batch's mean risk has drifted from the baseline for its job roles."""
    return detect_batch_drift(load_curated_records(spark, sf_dir))


def role_risk_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid records whose risk is an outlier for their job role."""
    return find_risk_outliers(load_curated_records(spark, sf_dir))
