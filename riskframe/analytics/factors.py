"""Relationships between risk and work factors, market measures and AI dependency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    log2,
    rint,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from riskframe.columns import (
    ENRICHED_COLUMNS,
    EXPOSURE,
    FACTOR_SCORES,
    RISK,
    RISK_SCORE,
)
from riskframe.curation.scoring import classify_level
from riskframe.curation.spec import PERCENT_THRESHOLDS
from riskframe.functions.numbers import is_finite
from riskframe.operators.rows import (
    OVERALL,
    where_computed,
    add_group_placeholders,
    with_overall,
)

EXPLANATORY_MEASURES = (*FACTOR_SCORES, *ENRICHED_COLUMNS)
_SCALE_STEP_BITS = 200
_MIN_MAGNITUDE = -5


def compute_risk_correlations(
    curated_df: DataFrame, measures: Sequence[str] = EXPLANATORY_MEASURES
) -> DataFrame:
    """Compute each measure's Pearson correlation with the risk score, overall and per domain.

    Null and non-finite values are excluded per measure (pairwise deletion). Records are
    aggregated once per domain and order of magnitude, each with its own scale factor to avoid
    overflow when squaring. The partial aggregates are pooled using the law of total covariance.
    """
    x, y = col("x"), col("y")
    measures_df = curated_df.select(
        "domain",
        col(RISK_SCORE).alias("y"),
        *(col(name).cast("double") for name in measures),
    )
    pairs_df = measures_df.unpivot(["domain", "y"], list(measures), "measure", "x")
    pairs_df = pairs_df.withColumns(
        {"x": when(is_finite(x), x), "y": when(is_finite(x), y)}
    )
    magnitude = coalesce(rint(log2(F.abs(x)) / _SCALE_STEP_BITS), lit(_MIN_MAGNITUDE))
    pairs_df = pairs_df.withColumn("magnitude", magnitude.cast("int"))
    pairs_df = pairs_df.withColumn("x", x / _scale_factor(col("magnitude")))
    domain_stats_df = pairs_df.groupBy("domain", "measure", "magnitude").agg(
        count(x).alias("n"),
        covar_pop(x, y).alias("cov_xy"),
        *(var_pop(axis).alias(f"cov_{axis}{axis}") for axis in "xy"),
        *(avg(axis).alias(f"mean_{axis}") for axis in "xy"),
        *(F.min(axis).alias(f"min_{axis}") for axis in "xy"),
        *(F.max(axis).alias(f"max_{axis}") for axis in "xy"),
    )
    scope_stats_df = add_group_placeholders(
        with_overall(domain_stats_df, "domain"), "measure", measures
    )
    return _pooled_correlations(scope_stats_df.fillna({"scope": OVERALL, "n": 0}))


def crosstab_risk_and_exposure(curated_df: DataFrame) -> DataFrame:
    """Cross-tabulate the supplied risk level against the computed exposure level, per domain."""
    exposure_level = classify_level(col(EXPOSURE), PERCENT_THRESHOLDS).alias(
        "exposure_level"
    )
    crosstab_df = curated_df.groupBy("domain", "risk_level", exposure_level).agg(
        count("*").alias("row_count"),
        avg(F.abs(col(EXPOSURE) - col(RISK))).alias("mean_gap"),
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy("domain"))
    return crosstab_df.withColumn("domain_share", share).select(
        "domain",
        "risk_level",
        "exposure_level",
        "row_count",
        "domain_share",
        "mean_gap",
    )


def compute_ai_dependency_shift(curated_df: DataFrame) -> DataFrame:
    """Compare current and future AI dependency per role, using records where both are finite."""
    current = col("ai_dependency_current")
    future = col("ai_dependency_future")
    return (
        where_computed(curated_df, is_finite(current) & is_finite(future))
        .groupBy("job_role")
        .agg(
            count("*").alias("pairs"),
            avg(current).alias("mean_current"),
            avg(future).alias("mean_future"),
            avg(RISK).alias("mean_risk"),
            avg((future > current).cast("int")).alias("rising_share"),
        )
    )


def _scale_factor(magnitude: Column) -> Column:
    return F.pow(2.0, magnitude * _SCALE_STEP_BITS)


def _pooled_correlations(stats_df: DataFrame) -> DataFrame:
    n = col("n")
    window = Window.partitionBy("scope", "measure")
    rescale_factor = _scale_factor(col("magnitude") - F.max("magnitude").over(window))
    powers = {"mean_x": 1, "min_x": 1, "max_x": 1, "cov_xy": 1, "cov_xx": 2}
    stats_df = stats_df.withColumns(
        {c: col(c) * rescale_factor**power for c, power in powers.items()}
    )

    def compute_mean_offset(axis: str) -> Column:
        mean = col(f"mean_{axis}")
        return mean - try_divide(F.sum(n * mean).over(window), F.sum(n).over(window))

    def compute_comoment(first: str, second: str) -> Column:
        between_group_term = col(f"offset_{first}") * col(f"offset_{second}")
        return F.sum(n * (col(f"cov_{first}{second}") + between_group_term))

    has_variance = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    denominator = sqrt(compute_comoment("x", "x")) * sqrt(compute_comoment("y", "y"))
    return (
        stats_df.withColumns(
            {f"offset_{axis}": compute_mean_offset(axis) for axis in "xy"}
        )
        .groupBy("scope", "measure")
        .agg(
            F.sum(n).alias("pairs"),
            when(
                has_variance, try_divide(compute_comoment("x", "y"), denominator)
            ).alias("correlation"),
        )
    )
