"""Streaming jobs on raw job records."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    explode,
    lit,
    to_date,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from riskframe.columns import RISK
from riskframe.curation.metrics import counter_aggregates, add_quality_status
from riskframe.curation.records import validate_records, curate
from riskframe.curation.spec import DEFAULT_SPEC, CurationSpec
from riskframe.dashboard.extremes import select_extreme_rows, rank_sides
from riskframe.functions.numbers import to_hundredths
from riskframe.history.assessments import effective_time
from riskframe.history.store import append_batches
from riskframe.operators.upsert import KeyedTable
from riskframe.sources.store import Commit, TableStore
from riskframe.streaming.runtime import deduplicate_across_batches, build_store_writer

ALARMS, EXTREMES = "alarms", "extremes"
DAILY_RISK = KeyedTable("daily_risk", ["assessed_day", "domain"])


def build_curation_writer(
    raw_df: DataFrame, store: TableStore, spec: CurationSpec = DEFAULT_SPEC
) -> DataStreamWriter:
    """Build a writer that appends to the curated and quarantine tables in one commit per batch."""
    return build_store_writer(
        raw_df, store, lambda commit, batch_df: append_batches(commit, batch_df, spec)
    )


def build_alarm_writer(
    raw_df: DataFrame,
    store: TableStore,
    window_days: int = 7,
    spec: CurationSpec = DEFAULT_SPEC,
) -> DataStreamWriter:
    """Build a writer that maintains the quarantine alarm over sliding windows.

    A window of ``window_days`` days starts every midnight. The state holds one row of counters per
    day, and windows are summed from those rows. Each record is therefore counted once rather than
    once per window, and there is no need for a watermark that would drop late records.
    """
    count_columns = ["rows_input", "rows_quarantine"]
    daily_df = (
        validate_records(raw_df, spec)
        .groupBy(to_date("received_at").alias("day"))
        .agg(*counter_aggregates())
    )

    def update_alarms(commit: Commit, daily_counts_df: DataFrame) -> None:
        window_counts_df = (
            daily_counts_df.withColumn(
                "days_back", explode(lit(list(range(window_days))))
            )
            .groupBy(date_sub("day", "days_back").alias("window_start"))
            .agg(*(F.sum(name).alias(name) for name in count_columns))
        )
        commit.replace(ALARMS, add_quality_status(window_counts_df))

    return build_store_writer(
        daily_df.select("day", *count_columns), store, update_alarms
    ).outputMode("complete")


def build_daily_risk_writer(
    raw_df: DataFrame,
    store: TableStore,
    late_threshold: timedelta = timedelta(days=7),
    spec: CurationSpec = DEFAULT_SPEC,
) -> DataStreamWriter:
    """Build a writer that deduplicates records and aggregates risk by assessment day and domain.

    Records received more than ``late_threshold`` after their assessment are counted separately.
    Lateness depends only on the record's own timestamps, not on processing time.
    """
    records_df = curate(raw_df, spec).select(
        "record_id",
        "received_at",
        "domain",
        to_hundredths(col(RISK)).alias("risk"),
        to_date(effective_time()).alias("assessed_day"),
        (col("received_at") - effective_time() <= late_threshold).alias("on_time"),
        (col("risk_level") == "High").alias("high"),
    )

    def add_mean_risk(totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn(
            "mean_risk", try_divide("risk_hundredths", "on_time_rows") / 100
        )

    def update_daily_risk(commit: Commit, batch_df: DataFrame) -> None:
        is_on_time = col("on_time")
        deduplicated_df = deduplicate_across_batches(
            commit, batch_df, "record_id", "received_at"
        )
        deltas_df = deduplicated_df.groupBy(*DAILY_RISK.keys).agg(
            count_if(is_on_time).alias("on_time_rows"),
            count_if(~is_on_time).alias("late_rows"),
            F.sum(when(is_on_time, col("risk")).otherwise(0)).alias("risk_hundredths"),
            count_if(is_on_time & col("high")).alias("high_rows"),
        )
        DAILY_RISK.add(commit, deltas_df, add_mean_risk)

    return build_store_writer(records_df, store, update_daily_risk)


def build_extremes_writer(
    raw_df: DataFrame, store: TableStore, spec: CurationSpec = DEFAULT_SPEC
) -> DataStreamWriter:
    """Build a writer that maintains the highest- and lowest-risk records per industry.

    The stored rankings are the only state.
    """
    group_keys = ["industry"]

    def update_extremes(commit: Commit, batch_df: DataFrame) -> None:
        extremes_df = select_extreme_rows(batch_df, group_keys)
        if EXTREMES in commit:
            extremes_df = rank_sides(
                commit.read(EXTREMES).unionByName(extremes_df), group_keys
            )
        commit.replace(EXTREMES, extremes_df)

    return build_store_writer(
        curate(raw_df, spec).select(*group_keys, "record_id", "job_role", RISK),
        store,
        update_extremes,
    )
