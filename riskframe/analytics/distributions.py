"""Distribution statistics: percentile ranks, quantiles and distinct counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_format,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from riskframe.columns import EXPOSURE, RISK, SALARY, TRAINING_HOURS
from riskframe.functions.times import month_start
from riskframe.operators.lookup import lookup_join
from riskframe.operators.rows import OVERALL, add_group_placeholders, with_overall
from riskframe.session import materialize_table

DISTRIBUTION_MEASURES = (RISK, EXPOSURE, SALARY, TRAINING_HOURS)
PERCENTILES = (10, 25, 50, 75, 90, 99)

# A rank error of at most 0.1%.
_QUANTILE_ACCURACY = 1000
# 2**14 buckets give a standard error of 0.8%.
_HLL_LOG_BUCKETS = 14


def add_cumulative_counts(histogram_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a running total (``rows_up_to``) and group total (``all_rows``) to a risk histogram.

    The input has one ``count`` per group and risk value. Risk is a percentage with two decimals,
    so each window partition has at most 10,001 rows, regardless of the number of source records.
    """
    group_window = Window.partitionBy(*by)
    row_count = F.sum("count")
    return histogram_df.withColumns(
        {
            "rows_up_to": row_count.over(group_window.orderBy(RISK)),
            "all_rows": row_count.over(group_window),
        }
    )


def compute_percentile_ranks(curated_df: DataFrame) -> DataFrame:
    """Compute exact risk percentile ranks, overall and per role, without sorting the records."""
    records_df = materialize_table(
        curated_df.groupBy("record_id", "job_role", RISK).count()
    )
    row_count = F.sum("count").alias("count")
    cumulative_share = col("rows_up_to") / col("all_rows")
    role_ranks_df = add_cumulative_counts(
        records_df.groupBy("job_role", RISK).agg(row_count), by=["job_role"]
    )
    role_ranks_df = role_ranks_df.select(
        "job_role", RISK, cumulative_share.alias("role_share")
    )
    overall_ranks_df = add_cumulative_counts(
        records_df.groupBy(RISK).agg(row_count)
    ).select(
        RISK,
        (col("all_rows") - col("rows_up_to") + 1).alias("overall_rank"),
        cumulative_share.alias("overall_share"),
    )
    # The overall histogram is safe to broadcast (at most 10,001 rows); the per-role histogram
    # grows with the number of job titles.
    ranked_df = lookup_join(records_df, role_ranks_df, ["job_role", RISK]).join(
        broadcast(overall_ranks_df), RISK
    )
    return ranked_df.select(
        "record_id", "job_role", RISK, "overall_rank", "overall_share", "role_share"
    )


def estimate_quantiles(
    curated_df: DataFrame,
    measures: Sequence[str] = DISTRIBUTION_MEASURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of each measure, overall and per domain, using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarize_measure(measure: str) -> Column:
        values = col(measure).cast("double")
        return struct(
            lit(measure).alias("measure"),
            count(values).alias("value_count"),
            percentile_approx(values, probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )

    return (
        add_group_placeholders(with_overall(curated_df, "domain"), "scope", [OVERALL])
        .groupBy("scope")
        .agg(array(*map(summarize_measure, measures)).alias("summaries"))
        .select("scope", inline("summaries"))
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percentile"))
        .withColumn("estimate", get("estimates", "index"))
        .select("scope", "measure", "percentile", "value_count", "estimate")
    )


def estimate_distinct_counts(curated_df: DataFrame) -> DataFrame:
    """Estimate distinct jobs and titles per industry, by month and for ``period`` ``'all'``.

    HyperLogLog sketches are built per month and merged for the all-time estimate.
    """
    sketch_columns = {"distinct_jobs": "job_id", "distinct_roles": "job_role"}
    monthly_df = curated_df.groupBy(
        "industry", month_start(col("received_at")).alias("month")
    ).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(key, _HLL_LOG_BUCKETS).alias(name)
            for name, key in sketch_columns.items()
        ),
    )
    monthly_df = monthly_df.withColumn("month", date_format("month", "yyyy-MM"))
    return (
        with_overall(monthly_df, "month", "period")
        .groupBy("industry", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
    )
