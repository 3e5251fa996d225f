"""Run the streaming jobs on all available data in the input directory ``sf_dir``.

Each job writes its results and checkpoint to ``output``, which defaults to a new directory.
Rerunning with the same ``output`` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import EXPOSURE, RISK
from riskframe.history.store import read_stored_records
from riskframe.session import new_result_folder
from riskframe.sources.store import TableStore
from riskframe.sources.tables import stream_table
from riskframe.streaming import records, replies, roles, uploads
from riskframe.streaming.runtime import run_available_now


def stream_curate_records(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Curate incoming records and return both the curated and the quarantined rows."""
    store = TableStore(spark, output or new_result_folder(spark, "records"))
    run_available_now(
        records.build_curation_writer(stream_table(spark, sf_dir, "job_records"), store)
    )
    id_columns = ["record_id", "destination", "job_role", "domain"]
    stored_df = read_stored_records(store.tables())
    return stored_df.select(*id_columns, RISK, "risk_level", EXPOSURE, "failed_rules")


def land_uploaded_files(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Curate uploads, deduplicating by content and holding files with a critical quality status."""
    store = TableStore(spark, output or new_result_folder(spark, "landing"))
    run_available_now(
        uploads.build_landing_writer(stream_table(spark, sf_dir, "raw_uploads"), store)
    )
    return uploads.get_file_statuses(store.tables())


def stream_quality_alarms(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute the quarantine ratio and alarm status over a seven-day sliding window."""
    store = TableStore(spark, output or new_result_folder(spark, "alarms"))
    run_available_now(
        records.build_alarm_writer(stream_table(spark, sf_dir, "job_records"), store)
    )
    return store.tables().read(records.ALARMS)


def stream_daily_domain_risk(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate daily risk per domain, dropping loader retries and counting late rows separately."""
    store = TableStore(spark, output or new_result_folder(spark, "daily-risk"))
    run_available_now(
        records.build_daily_risk_writer(
            stream_table(spark, sf_dir, "job_records"), store
        )
    )
    metric_columns = ("on_time_rows", "late_rows", "mean_risk", "high_rows")
    return records.DAILY_RISK.read(store.tables()).select(
        "assessed_day", "domain", *metric_columns
    )


def stream_current_role_risk(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute current risk metrics per role from the latest assessment of each job."""
    store = TableStore(spark, output or new_result_folder(spark, "role-risk"))
    run_available_now(
        roles.build_role_risk_writer(stream_table(spark, sf_dir, "job_records"), store)
    )
    return roles.get_current_role_risk(store.tables())


def stream_extreme_records(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the six highest- and lowest-risk records per industry, for use in the next prompt."""
    store = TableStore(spark, output or new_result_folder(spark, "extremes"))
    run_available_now(
        records.build_extremes_writer(stream_table(spark, sf_dir, "job_records"), store)
    )
    extremes_df = store.tables().read(records.EXTREMES)
    return extremes_df.select(
        "industry", "side", "position", "record_id", "job_role", RISK
    )


def stream_match_replies(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Match requests to replies and flag requests with no usable reply within ten minutes."""
    store = TableStore(spark, output or new_result_folder(spark, "matches"))
    streams = (
        stream_table(spark, sf_dir, name)
        for name in ("model_requests", "model_replies")
    )
    run_available_now(replies.build_matching_writer(*streams, store))
    return replies.get_request_statuses(store.tables(), final=True)


def stream_reply_advice(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate incoming model replies and parse them into advice rows."""
    store = TableStore(spark, output or new_result_folder(spark, "reply-advice"))
    run_available_now(
        replies.build_advice_writer(stream_table(spark, sf_dir, "model_replies"), store)
    )
    return store.tables().read(replies.ADVICE_TABLE)
