"""The main curation job: validate raw records and write the curated and quarantine folders."""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from riskframe.curation.metrics import (
    counter_aggregates,
    format_report,
    build_observed_report,
)
from riskframe.curation.records import (
    VALIDATION_RESULT_COLUMN,
    validate_records,
    select_quarantined_rows,
    select_valid_rows,
)
from riskframe.curation.spec import DEFAULT_SPEC, CurationSpec
from riskframe.session import ScratchTables
from riskframe.sources import files
from riskframe.sources.record_files import (
    FileFormat,
    read_curated,
    read_raw,
    write_files,
)

RUN_MARKER = "_RUN"
_VERDICT_COLUMN = "riskframe_valid"


class RunFolders(NamedTuple):
    """Paths and file format of a run's curated and quarantine outputs."""

    curated: str
    quarantine: str
    file_format: FileFormat = "csv"


def run_curation(
    spark: SparkSession,
    raw_path: str,
    curated_path: str,
    quarantine_path: str,
    *,
    spec: CurationSpec = DEFAULT_SPEC,
    keep_undecided: bool = True,
    multiline: bool = False,
    input_format: FileFormat = "csv",
    output_format: FileFormat = "csv",
    checked_path: str | None = None,
) -> dict[str, object]:
    """Overwrite the curated and quarantine folders, then print and return the run's counters.

    If ``checked_path`` is set, validated records are saved there as Parquet for ``read_typed_curated``.
    """
    extra_paths = [checked_path] if checked_path else []
    files.require_disjoint_paths(
        spark, raw_path, curated_path, quarantine_path, *extra_paths
    )
    raw_df = read_raw(spark, raw_path, input_format, multiline)
    folders = RunFolders(curated_path, quarantine_path, output_format)
    report = write_run(raw_df, [folders], spec, keep_undecided, checked_path)
    print(format_report(report))
    return report


def write_run(
    raw_df: DataFrame,
    outputs: Sequence[RunFolders],
    spec: CurationSpec = DEFAULT_SPEC,
    keep_undecided: bool = True,
    checked_path: str | None = None,
) -> dict[str, object]:
    """Curate ``raw_df`` into each pair of output folders and return the counters.

    The input is read, validated and counted once, then staged in a scratch table partitioned by
    validation result, so each output scans only its own rows. Once all folders are written, each
    gets the same ``_RUN`` marker, which ``read_finished_run`` uses to distinguish complete runs from
    interrupted ones. If ``checked_path`` is set, the staging table is written there and retained.
    """
    spark = raw_df.sparkSession
    observation = Observation()
    validated_df = validate_records(raw_df, spec).observe(
        observation, *counter_aggregates()
    )
    with ScratchTables(spark, "checked") as scratch:
        valid_flag = col(VALIDATION_RESULT_COLUMN).eqNullSafe(True).cast("int")
        staged_df = scratch.store(
            validated_df.withColumn(_VERDICT_COLUMN, valid_flag),
            [_VERDICT_COLUMN],
            keep_at=checked_path,
        )
        rejected_df, valid_df = (
            staged_df.where(col(_VERDICT_COLUMN) == flag).drop(_VERDICT_COLUMN)
            for flag in (0, 1)
        )
        for curated_path, quarantine_path, file_format in outputs:
            write_files(select_valid_rows(valid_df, spec), curated_path, file_format)
            write_files(
                select_quarantined_rows(rejected_df, spec, keep_undecided),
                quarantine_path,
                file_format,
            )
    report = build_observed_report(spark, observation.get)
    marker_json = json.dumps({"run_id": uuid.uuid4().hex, **report})
    for output in outputs:
        for folder in (output.quarantine, output.curated):
            files.write_text(spark, f"{folder}/{RUN_MARKER}", marker_json)
    return report


def read_typed_curated(
    spark: SparkSession, checked_path: str, spec: CurationSpec = DEFAULT_SPEC
) -> DataFrame | None:
    """Read a finished run's curated rows from ``checked_path``, or return None if none were saved.

    Unlike the run's CSV output, this supports column pruning and avoids reparsing numeric columns.
    """
    valid_path = f"{checked_path}/{_VERDICT_COLUMN}=1"
    if not files.exists(spark, valid_path):
        return None
    return read_curated(
        spark, valid_path, "parquet", score=lambda df: select_valid_rows(df, spec)
    )


def read_finished_run(
    spark: SparkSession, curated_path: str, quarantine_path: str
) -> dict | None:
    """Return the run id and counters, or None if either run marker is missing or they differ."""
    marker_paths = [
        f"{folder}/{RUN_MARKER}" for folder in (curated_path, quarantine_path)
    ]
    if not all(files.is_file(spark, path) for path in marker_paths):
        return None
    curated_marker, quarantine_marker = (
        files.read_text(spark, path) for path in marker_paths
    )
    return json.loads(curated_marker) if curated_marker == quarantine_marker else None
