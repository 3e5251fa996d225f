"""Predefined analytics queries over the tables in the data directory ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.analytics import breakdowns, distributions, factors
from riskframe.curation.records import load_curated_records


def risk_level_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a risk cube over domain, industry, education and tool availability."""
    return breakdowns.build_risk_cube(load_curated_records(spark, sf_dir))


def top_roles_per_industry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten highest-risk roles per industry that meet the minimum record count."""
    return breakdowns.rank_roles_by_industry(load_curated_records(spark, sf_dir))


def monthly_domain_risk_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean risk and the share of high-risk records per domain and month."""
    return breakdowns.compute_monthly_trend(load_curated_records(spark, sf_dir))


def salary_at_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate salary exposed to automation and training hours needed for high-risk jobs."""
    return breakdowns.aggregate_salary_exposure(load_curated_records(spark, sf_dir))


def risk_percentile_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each record's risk percentile rank, overall and within its role."""
    return distributions.compute_percentile_ranks(load_curated_records(spark, sf_dir))


def approx_measure_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of risk, exposure, salary and training hours, overall and per domain."""
    return distributions.estimate_quantiles(load_curated_records(spark, sf_dir))


def approx_distinct_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct jobs and titles per industry."""
    return distributions.estimate_distinct_counts(load_curated_records(spark, sf_dir))


def factor_risk_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate each factor and market measure with risk, overall and per domain."""
    return factors.compute_risk_correlations(load_curated_records(spark, sf_dir))


def exposure_risk_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate computed exposure levels against supplied risk levels, per domain."""
    return factors.crosstab_risk_and_exposure(load_curated_records(spark, sf_dir))


def ai_dependency_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each role's current and projected AI dependency, along with its mean risk."""
    return factors.compute_ai_dependency_shift(load_curated_records(spark, sf_dir))
