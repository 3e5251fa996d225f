"""Dashboard views. Each takes ``compute_group_means`` output and returns rows in chart order."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from riskframe.columns import FACTOR_PERCENTS, FACTORS
from riskframe.curation.cleaning import map_domain
from riskframe.dashboard.means import DashboardMeans
from riskframe.functions.numbers import round_for_comparison, format_measure_label
from riskframe.operators.ordered import OrderedGroups
from riskframe.operators.ranking import get_top_rows
from riskframe.operators.rows import OVERALL, union_all

DEFAULT_ROLE = "Customer Support"


def headline(overall_means: DataFrame) -> DataFrame:
    """Return the overall mean risk as exactly one row, even for empty input."""
    return overall_means.agg(
        coalesce(F.max("row_count"), lit(0)).alias("row_count"),
        F.max("mean_risk").alias("mean_risk"),
    ).withColumn("label", _percent_label("mean_risk"))


def domain_chart(domain_means: DataFrame) -> DataFrame:
    """Rank domains by ascending mean risk. There are few enough for an unpartitioned window."""
    window = Window.orderBy(round_for_comparison("mean_risk"), "domain")
    return domain_means.select(
        row_number().over(window).alias("position"),
        "domain",
        "row_count",
        "mean_risk",
        _percent_label("mean_risk").alias("label"),
    )


def rank_roles(role_means: DataFrame, mean_col: str, k: int) -> DataFrame:
    """Return the top ``k`` roles by ``mean_col``, with nulls last and ties broken by name."""
    return get_top_rows(
        role_means, [round_for_comparison(mean_col).desc_nulls_last(), "job_role"], k
    )


def riskiest_roles_chart(role_means: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` roles by mean risk, in ascending order for a bar chart."""
    return _reverse_positions(rank_roles(role_means, "mean_risk", k)).select(
        "position", "job_role", "mean_risk", _percent_label("mean_risk").alias("label")
    )


def strategic_chart(role_means: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` highest-risk roles with their salary and market demand."""
    return rank_roles(role_means, "mean_risk", k).select(
        "position", "job_role", "mean_risk", "mean_salary", "mean_demand"
    )


def upskilling_chart(role_means: DataFrame, k: int = 12) -> DataFrame:
    """Return the top ``k`` roles by mean training hours, in ascending order for a bar chart."""
    label = format_measure_label(col("mean_training_hours"), decimals=0, suffix=" h")
    return _reverse_positions(rank_roles(role_means, "mean_training_hours", k)).select(
        "position",
        "job_role",
        "mean_training_hours",
        "mean_ai_future",
        label.alias("label"),
    )


def experience_chart(role_means: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-risk roles with their required years of study or experience."""
    years = col("mean_experience")
    education_score = when(years < 0, 0.0).otherwise(years)
    return rank_roles(role_means, "mean_risk", k).select(
        "position", "job_role", "mean_risk", education_score.alias("education_score")
    )


def salary_chart(role_means: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-risk roles with their mean salary."""
    return rank_roles(role_means, "mean_risk", k).select(
        "position", "job_role", "mean_risk", "mean_salary"
    )


def factor_profiles(role_means: DataFrame) -> DataFrame:
    """Unpivot the five factor means into one row per role and factor."""
    return role_means.select("job_role", _explode_factors("factor_order"))


def filter_role(df: DataFrame, role: str) -> DataFrame:
    """Filter by exact ``job_role``. Catalyst pushes the predicate past aggregates to the scan."""
    return df.where(col("job_role") == role)


def factor_chart(role_means: DataFrame, role: str) -> DataFrame:
    """Return all five factor rows for ``role``, with null means if it has no records."""
    means = filter_role(role_means, role).agg(
        *(F.max(name).alias(name) for name in FACTOR_PERCENTS)
    )
    return means.select(_explode_factors("position")).withColumn(
        "label", _percent_label("mean_pct")
    )


def role_list(role_means: DataFrame) -> DataFrame:
    """Number all roles in code-point order without shuffling them to a single partition."""
    ordered = OrderedGroups.of(role_means.select("job_role", "row_count"), ["job_role"])
    numbered = ordered.with_running_total("position", lit(1)).rows()
    return map_domain(numbered).select("position", "job_role", "domain", "row_count")


def build_all_views(
    means: DashboardMeans, role: str = DEFAULT_ROLE
) -> dict[str, DataFrame]:
    """Build the views, keyed by name. The last four require all eight enriched input columns."""
    views = {
        "overall_mean_risk": headline(means.overall),
        "risk_by_domain": domain_chart(means.domains),
        "top_risk_roles": riskiest_roles_chart(means.roles),
        "selected_role_profile": factor_chart(means.roles, role),
    }
    if means.enriched:
        views |= {
            "strategic_roles": strategic_chart(means.roles),
            "upskilling_roles": upskilling_chart(means.roles),
            "experience_vs_risk": experience_chart(means.roles),
            "salary_vs_risk": salary_chart(means.roles),
        }
    return views


def union_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Union the views in long format: one row per view, item and measure, with any label."""
    return union_all(_unpivot_view(name, view) for name, view in views.items())


def _unpivot_view(name: str, view: DataFrame) -> DataFrame:
    item_cols = [
        col(column)
        for column in ("domain", "job_role", "factor")
        if column in view.columns
    ]
    id_cols = (
        {"item": item_cols[0]}
        if item_cols
        else {"item": lit(OVERALL), "position": lit(1)}
    )
    label_cols = [column for column in ("row_count", "label") if column in view.columns]
    value_cols = [column for column, dtype in view.dtypes if dtype == "double"]
    return view.withColumns({"view_name": lit(name), **id_cols}).unpivot(
        ["view_name", "position", "item", *label_cols], value_cols, "measure", "value"
    )


def _explode_factors(position_col: str) -> Column:
    structs = (
        struct(
            lit(position).alias(position_col),
            lit(factor.label).alias("factor"),
            col(factor.percent).alias("mean_pct"),
        )
        for position, factor in enumerate(FACTORS, start=1)
    )
    return inline(array(*structs))


def _reverse_positions(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn(
        "position", row_number().over(Window.orderBy(desc("position")))
    )


def _percent_label(mean_col: str) -> Column:
    return format_measure_label(col(mean_col), decimals=1, suffix="%")
