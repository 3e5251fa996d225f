"""The shared aggregation behind all dashboard views.

All means are defined together; Catalyst prunes those that a view does not read.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, grouping_id

from riskframe.columns import (
    ENRICHED_COLUMNS,
    EXPERIENCE,
    FACTOR_PERCENTS,
    RISK,
    SALARY,
    TRAINING_HOURS,
)
from riskframe.functions.numbers import nan_to_null
from riskframe.session import materialize

# Maps each mean to its curated source column. Factor means keep their source column's name.
MEASURE_MEANS = {
    "mean_risk": RISK,
    "mean_salary": SALARY,
    "mean_demand": "job_demand_index",
    "mean_training_hours": TRAINING_HOURS,
    "mean_ai_future": "ai_dependency_future",
    "mean_experience": EXPERIENCE,
}


class DashboardMeans(NamedTuple):
    """Overall, per-domain and per-role means, and whether the input was enriched."""

    overall: DataFrame
    domains: DataFrame
    roles: DataFrame
    enriched: bool


def compute_group_means(curated: DataFrame, *keys: str) -> DataFrame:
    """Compute ``row_count`` and means per group, ignoring nulls and NaN in each column."""
    filtered = curated.dropna(subset=keys) if keys else curated
    return filtered.groupBy(*keys).agg(*_aggregates(curated))


def compute_role_means(curated: DataFrame) -> DataFrame:
    """Compute means per ``job_role``. Grouping is sensitive to case, tabs and accents."""
    return compute_group_means(curated, "job_role")


def compute_dashboard_means(curated: DataFrame) -> DashboardMeans:
    """Materialize all three grouping sets in one pass, so all views share the same snapshot."""
    means = materialize(
        curated.groupingSets([[], ["domain"], ["job_role"]], "domain", "job_role").agg(
            (grouping_id() == 0b11).alias("is_overall"), *_aggregates(curated)
        )
    )
    return DashboardMeans(
        overall=means.where("is_overall").drop("is_overall", "domain", "job_role"),
        domains=means.dropna(subset="domain").drop("is_overall", "job_role"),
        roles=means.dropna(subset="job_role").drop("is_overall", "domain"),
        enriched=set(ENRICHED_COLUMNS) <= set(curated.columns),
    )


def _aggregates(curated: DataFrame) -> list[Column]:
    source_cols = MEASURE_MEANS | {name: name for name in FACTOR_PERCENTS}
    means = [
        avg(nan_to_null(col(source_col))).alias(name)
        for name, source_col in source_cols.items()
        if source_col in curated.columns
    ]
    return [count("*").alias("row_count"), *means]
