"""Predefined dashboard queries over the tables in the data directory ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import EXPOSURE, RISK
from riskframe.curation.records import load_curated_records
from riskframe.dashboard import views
from riskframe.dashboard.extract import STRATIFICATION_COLUMNS, draw_stratified_sample
from riskframe.dashboard.extremes import select_extremes_per_scope
from riskframe.dashboard.means import (
    MEASURE_MEANS,
    compute_group_means,
    compute_role_means,
)
from riskframe.session import materialize, new_result_folder
from riskframe.sources.csv_files import write_csv


def overall_mean_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the headline metric: mean automation risk over all curated records."""
    return views.headline(compute_group_means(load_curated_records(spark, sf_dir)))


def risk_by_domain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean risk per domain, in chart order."""
    return views.domain_chart(
        compute_group_means(load_curated_records(spark, sf_dir), "domain")
    )


def top_risk_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten roles with the highest mean risk, in chart order."""
    return views.riskiest_roles_chart(_load_role_means(spark, sf_dir))


def role_directory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sorted list of roles available for drill-down."""
    return views.role_list(_load_role_means(spark, sf_dir))


def selected_role_profile(
    spark: SparkSession, sf_dir: str, *, role: str = views.DEFAULT_ROLE
) -> DataFrame:
    """Return the five factor means for ``role``."""
    return views.factor_chart(_load_role_means(spark, sf_dir), role)


def role_factor_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five factor means for every role, so a drill-down only needs a lookup."""
    return views.factor_profiles(_load_role_means(spark, sf_dir))


def role_measure_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per role with the six means used in the rankings."""
    return _load_role_means(spark, sf_dir).select(
        "job_role", "row_count", *MEASURE_MEANS
    )


def strategic_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the twenty highest-risk roles with their salary and demand."""
    return views.strategic_chart(_load_role_means(spark, sf_dir))


def upskilling_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top twelve roles by training hours, with their future AI dependency."""
    return views.upskilling_chart(_load_role_means(spark, sf_dir))


def experience_vs_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten highest-risk roles with their required experience."""
    return views.experience_chart(_load_role_means(spark, sf_dir))


def salary_vs_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten highest-risk roles with their mean salary."""
    return views.salary_chart(_load_role_means(spark, sf_dir))


def extreme_risk_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the six highest-risk and six lowest-risk records, overall and per domain."""
    extremes = select_extremes_per_scope(load_curated_records(spark, sf_dir))
    return extremes.select(
        "scope", "side", "position", "record_id", "job_role", RISK, EXPOSURE
    )


def sample_dashboard_extract(
    spark: SparkSession, sf_dir: str, *, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Write a weighted sample, stratified by domain and risk level, to ``output`` as one CSV."""
    extract = materialize(
        draw_stratified_sample(load_curated_records(spark, sf_dir), seed=seed)
    )
    # The sample is capped at 30 strata of 100 records, so one file is enough at any scale.
    write_csv(extract, output or new_result_folder(spark, "extract"), single_file=True)
    return extract.select(
        *STRATIFICATION_COLUMNS, "draw_no", "record_id", "job_role", RISK, "weight"
    )


def _load_role_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    return compute_role_means(load_curated_records(spark, sf_dir))
