"""Resumable end-to-end pipeline: curation, model call, dashboard views and advice parsing."""

import hashlib
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64, zeroifnull

from riskframe.curation.spec import DEFAULT_SPEC, CurationSpec
from riskframe.generation.service import ModelService
from riskframe.plans.curate import read_finished_run, read_typed_curated, run_curation
from riskframe.plans.dashboard import read_role_means, run_dashboard
from riskframe.plans.recommend import run_advice_table, run_recommendation
from riskframe.session import session_settings
from riskframe.sources import files
from riskframe.sources.record_files import FileFormat
from riskframe.sources.responses import read_answer

LATEST_MARKER = "_LATEST"


def run_refresh(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    service: ModelService,
    *,
    spec: CurationSpec = DEFAULT_SPEC,
    multiline: bool = False,
    input_format: FileFormat = "csv",
) -> DataFrame:
    """Run all incomplete stages and return the advice joined with per-role metrics.

    The run folder is named by a fingerprint of the input files, rules and model. A restart therefore
    reuses completed stages, including the billed model call, while changed input never reuses stale
    output. The ``_LATEST`` file holds the folder name of the last complete run.

    Curation also saves its records as Parquet in ``checked``, which the recommendation and dashboard
    stages read. If the curated rows are missing there, they fall back to the curated CSV.
    """
    read_options = {"multiline": multiline, "input_format": input_format}
    run_name = "run-" + compute_run_fingerprint(
        spark, raw_path, spec, read_options, service.model_id
    )
    run_path = f"{output_path}/{run_name}"
    curated_path = f"{run_path}/curated"
    quarantine_path = f"{run_path}/quarantine"
    checked_path = f"{run_path}/checked"
    response_path = f"{run_path}/recommendations.json"
    dashboard_path = f"{run_path}/dashboard"
    advice_path = f"{run_path}/advice"

    if read_finished_run(spark, curated_path, quarantine_path) is None:
        run_curation(
            spark,
            raw_path,
            curated_path,
            quarantine_path,
            spec=spec,
            checked_path=checked_path,
            **read_options,
        )
    get_typed_curated = cache(lambda: read_typed_curated(spark, checked_path, spec))
    if read_answer(spark, response_path) is None:
        # Read one file per task: ranking sorts, and each checked file is small but holds a whole input split.
        max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
        with session_settings(
            spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
        ):
            run_recommendation(
                spark, curated_path, response_path, service, curated=get_typed_curated()
            )
    run_stage_once(
        spark,
        f"{run_path}/_DASHBOARD_DONE",
        lambda: run_dashboard(
            spark, curated_path, dashboard_path, curated=get_typed_curated()
        ),
    )
    run_stage_once(
        spark,
        f"{run_path}/_ADVICE_DONE",
        lambda: run_advice_table(spark, response_path, advice_path),
    )
    files.write_text(spark, f"{output_path}/{LATEST_MARKER}", run_name)

    return (
        spark.read.parquet(advice_path)
        .join(read_role_means(spark, dashboard_path), "job_role", "left")
        .select(
            "section",
            "item_no",
            "job_role",
            "advice",
            zeroifnull("row_count").alias("role_rows"),
            col("mean_risk").alias("role_mean_risk"),
        )
    )


def run_stage_once(
    spark: SparkSession, marker_path: str, stage: Callable[[], object]
) -> None:
    """Run a stage and write its completion marker, unless the marker already exists."""
    if not files.is_file(spark, marker_path):
        stage()
        files.write_text(spark, marker_path)


def compute_run_fingerprint(
    spark: SparkSession, raw_path: str, *settings: object
) -> str:
    """Return a hash of the settings and the input files' paths, sizes and modification times."""
    files_df = spark.read.load(raw_path, format="binaryFile", recursiveFileLookup=True)
    metadata_hash = files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(repr((metadata_hash, *settings)).encode()).hexdigest()[:16]
