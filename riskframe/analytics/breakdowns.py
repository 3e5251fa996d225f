"""Risk aggregations by industry, month and other dimensions.

Records are aggregated once at the finest grain. Totals, shares and window functions are computed
from those partial aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, month, year

from riskframe.columns import EXPOSURE, RISK, SALARY, TOOL, TRAINING_HOURS
from riskframe.curation.spec import RISK_LEVELS
from riskframe.functions.aggregates import pooled_mean, sum_where
from riskframe.functions.numbers import round_for_comparison
from riskframe.functions.times import month_start
from riskframe.history.assessments import (
    effective_time,
    select_job_assessments,
    get_latest_assessments,
)
from riskframe.operators.ranking import get_top_rows
from riskframe.session import materialize

CUBE_DIMENSIONS = ("domain", "industry", "education_level", TOOL)


def aggregate_risk_totals(curated_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``row_count`` and ``risk_total`` per group, so means can be rolled up later."""
    return curated_df.groupBy(*keys).agg(
        count("*").alias("row_count"), F.sum(RISK).alias("risk_total")
    )


def build_risk_cube(
    curated_df: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute counts and means for every subset of ``dimensions``; rolled-up ones are null."""
    level_conditions = {
        f"{level.lower()}_rows": col("risk_level") == level for level in RISK_LEVELS
    }
    totals_df = curated_df.groupBy(*dimensions).agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in level_conditions.items()
        ),
        F.sum(RISK).alias("risk_total"),
        F.sum(EXPOSURE).alias("exposure_total"),
    )
    return totals_df.cube(*dimensions).agg(
        *(F.sum(name).alias(name) for name in ("row_count", *level_conditions)),
        pooled_mean("risk_total").alias("mean_risk"),
        pooled_mean("exposure_total").alias("mean_exposure"),
    )


def rank_roles_by_industry(
    curated_df: DataFrame, k: int = 10, min_rows: int = 5
) -> DataFrame:
    """Return the top ``k`` roles by mean risk per industry, along with the industry mean.

    Roles with fewer than ``min_rows`` records are not ranked.
    """
    role_totals_df = materialize(
        aggregate_risk_totals(curated_df, "industry", "job_role")
    )
    industry_means_df = role_totals_df.groupBy("industry").agg(
        pooled_mean("risk_total").alias("industry_mean_risk")
    )
    eligible_df = role_totals_df.where(col("row_count") >= min_rows).withColumn(
        "mean_risk", col("risk_total") / col("row_count")
    )
    return (
        get_top_rows(
            eligible_df,
            [round_for_comparison("mean_risk").desc(), "job_role"],
            k,
            by=["industry"],
        )
        .join(industry_means_df, "industry")
        .select(
            "industry",
            "position",
            "job_role",
            "row_count",
            "mean_risk",
            "industry_mean_risk",
        )
    )


def compute_monthly_trend(curated_df: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Aggregate risk by domain and assessment month, with a rolling mean over calendar months."""
    monthly_df = curated_df.groupBy(
        "domain", month_start(effective_time()).alias("month_start")
    ).agg(
        count("*").alias("row_count"),
        F.sum(RISK).alias("risk_total"),
        count_if(col("risk_level") == "High").alias("high_rows"),
    )
    trailing_window = (
        Window.partitionBy("domain")
        .orderBy(year("month_start") * 12 + month("month_start"))
        .rangeBetween(1 - trailing_months, Window.currentRow)
    )
    trailing_mean = F.sum("risk_total").over(trailing_window) / F.sum("row_count").over(
        trailing_window
    )
    return monthly_df.select(
        "domain",
        "month_start",
        "row_count",
        (col("risk_total") / col("row_count")).alias("mean_risk"),
        (col("high_rows") / col("row_count")).alias("high_share"),
        trailing_mean.alias("trailing_mean_risk"),
    )


def aggregate_salary_exposure(curated_df: DataFrame) -> DataFrame:
    """Aggregate risk-weighted salary and high-risk training hours by domain and industry.

    Each job is counted once, using its latest assessment.
    """
    columns = ["domain", "industry", "risk_level", RISK, SALARY, TRAINING_HOURS]
    is_high_risk = col("risk_level") == "High"
    return (
        get_latest_assessments(select_job_assessments(curated_df, columns))
        .groupBy("domain", "industry")
        .agg(
            count("*").alias("jobs"),
            F.sum(SALARY).alias("salary_total"),
            F.sum(col(SALARY) * col(RISK) / 100).alias("exposed_salary"),
            count_if(is_high_risk).alias("high_jobs"),
            sum_where(TRAINING_HOURS, is_high_risk).alias("high_training_hours"),
        )
    )
