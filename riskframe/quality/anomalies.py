"""Detect anomalous risk values in valid batches and records, relative to each job role."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from riskframe.analytics.breakdowns import aggregate_risk_totals
from riskframe.analytics.distributions import add_cumulative_counts
from riskframe.columns import RISK
from riskframe.curation.metrics import add_quality_status
from riskframe.curation.records import curate
from riskframe.functions.aggregates import pooled_mean
from riskframe.functions.numbers import round_for_comparison, to_hundredths
from riskframe.operators.lookup import lookup_join
from riskframe.operators.rows import union_all
from riskframe.quality.rules import summarize_delivery_quality
from riskframe.session import materialize, materialize_table


def detect_batch_drift(
    curated: DataFrame, min_rows: int = 30, tolerance: float = 5.0
) -> DataFrame:
    """Compare each batch's mean risk with the expected risk for its mix of job roles.

    A batch is flagged as ``drifted`` if it has at least ``min_rows`` rows and its mean deviates by
    more than ``tolerance`` points.
    """
    batch_role_totals = materialize_table(
        aggregate_risk_totals(curated, "batch_id", "job_role")
    )
    role_baselines = batch_role_totals.groupBy("job_role").agg(
        pooled_mean("risk_total").alias("role_risk")
    )
    batch_stats = (
        lookup_join(batch_role_totals, role_baselines, ["job_role"])
        .withColumn("expected_total", col("row_count") * col("role_risk"))
        .groupBy("batch_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            pooled_mean("risk_total").alias("mean_risk"),
            pooled_mean("expected_total").alias("expected_risk"),
        )
    )
    deviation = round_for_comparison(F.abs(col("mean_risk") - col("expected_risk")))
    return batch_stats.withColumn(
        "drifted", (col("row_count") >= min_rows) & (deviation > tolerance)
    )


def find_faulty_batches(
    records: DataFrame, quarantine: DataFrame | None = None
) -> DataFrame:
    """Return the ``batch_id`` of each batch with a critical quality status or risk drift.

    Pass either raw ``records``, or curated ones together with their ``quarantine``. The latter
    reads each row once and skips parsing.
    """
    quality = summarize_delivery_quality(
        records if quarantine is None else quarantine, by="batch_id"
    )
    quarantine_counts = quality.selectExpr(
        "batch_id", "rows_quarantine as row_count", "rows_quarantine"
    )
    batch_drift = detect_batch_drift(curate(records)).select(
        "batch_id", "row_count", "drifted"
    )
    # Materialize first so that no task holds three per-batch aggregations at once.
    combined = materialize(union_all([quarantine_counts, batch_drift]))
    batch_stats = combined.groupBy("batch_id").agg(
        F.sum("row_count").alias("rows_input"),
        F.sum("rows_quarantine").alias("rows_quarantine"),
        bool_or("drifted").alias("drifted"),
    )
    return (
        add_quality_status(batch_stats)
        .where("status = 'critical' or drifted")
        .select("batch_id")
    )


def find_risk_outliers(curated: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return records whose risk is more than ``iqr_multiplier`` IQRs outside their role's quartiles.

    Exact quartiles are computed from each role's risk histogram, which avoids sorting its rows.
    """
    records = materialize_table(curated.select("record_id", "job_role", RISK))
    histogram = add_cumulative_counts(
        records.groupBy("job_role", RISK).count(), by=["job_role"]
    )
    quartiles = histogram.groupBy("job_role").agg(
        _quartile(1).alias("q1"), _quartile(3).alias("q3")
    )
    risk, q1, q3 = (to_hundredths(col(name)) for name in (RISK, "q1", "q3"))
    margin = (q3 - q1) * iqr_multiplier
    outlier_side = when(risk < q1 - margin, "low").when(risk > q3 + margin, "high")
    return (
        lookup_join(records, quartiles, ["job_role"])
        .select("record_id", "job_role", RISK, "q1", "q3", outlier_side.alias("side"))
        .dropna(subset="side")
        .distinct()
    )


def _quartile(quartile: int) -> Column:
    at_or_above_quartile = col("rows_up_to") * 4 >= col("all_rows") * quartile
    return F.min(when(at_or_above_quartile, col(RISK)))
