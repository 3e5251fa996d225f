"""Entry points that run the batch jobs on the tables in the data folder ``sf_dir``.

The jobs read files, so the columns each job needs are staged unchanged as CSV while it runs.
Results are written to ``output``, which defaults to a new folder.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from riskframe.columns import ENRICHED_COLUMNS, PERCENT_COLUMNS, RISK
from riskframe.curation.records import (
    CURATED,
    DESTINATION,
    QUARANTINE,
    load_curated_records,
)
from riskframe.generation.service import ModelService
from riskframe.generation.stand_in import STUB_SERVICE
from riskframe.operators.rows import union_all
from riskframe.plans.curate import RunFolders, run_curation, write_run
from riskframe.plans.dashboard import run_dashboard
from riskframe.plans.recommend import run_advice_table, run_recommendation
from riskframe.plans.refresh import compute_run_fingerprint, run_stage_once, run_refresh
from riskframe.session import new_result_folder, scratch_folder
from riskframe.sources.csv_files import write_csv
from riskframe.sources.record_files import read_curated, read_files
from riskframe.sources.tables import read_table

# Maps each portable export subfolder to its file format.
_PORTABLE_FORMATS = {"csv": "standard-csv", "parquet": "parquet"}


def curate_job_records(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the curation job and read the valid, scored records back from its curated folder."""
    output = output or new_result_folder(spark, "curation")
    with _stage_as_csv(read_table(spark, sf_dir, "job_records")) as raw_path:
        run_curation(spark, raw_path, f"{output}/curated", f"{output}/quarantine")
    return read_curated(spark, f"{output}/curated")


def export_portable_run(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export a run as standard CSV and Parquet for other tools, and return the exported rows."""
    output = output or new_result_folder(spark, "export")
    exports = {
        name: RunFolders(
            f"{output}/{name}/{CURATED}", f"{output}/{name}/{QUARANTINE}", file_format
        )
        for name, file_format in _PORTABLE_FORMATS.items()
    }
    write_run(read_table(spark, sf_dir, "job_records"), list(exports.values()))
    common_ddl = (
        "record_id long, received_at timestamp_ntz, job_role string, industry string"
    )
    ddl_by_destination = {CURATED: f"{RISK} double", QUARANTINE: "failed_rules string"}

    def read_export(name: str, destination: str) -> DataFrame:
        schema = StructType.fromDDL(
            f"{common_ddl}, notes string, {ddl_by_destination[destination]}"
        )
        df = read_files(
            spark, f"{output}/{name}/{destination}", schema, _PORTABLE_FORMATS[name]
        )
        source_cols = lit(name).alias("file_format"), lit(destination).alias(
            DESTINATION
        )
        return df.replace("", None).select(*source_cols, "*")

    return union_all(
        read_export(name, destination)
        for name in exports
        for destination in ddl_by_destination
    )


def generate_recommendations(
    spark: SparkSession,
    sf_dir: str,
    *,
    service: ModelService = STUB_SERVICE,
    output: str | None = None,
) -> DataFrame:
    """Build one prompt from the twelve extreme records, call the model, and store its response."""
    output = output or new_result_folder(spark, "recommendation")
    with _stage_as_csv(
        load_curated_records(spark, sf_dir).select(
            "record_id", "job_role", *PERCENT_COLUMNS
        )
    ) as path:
        return run_recommendation(
            spark, path, f"{output}/recommendations.json", service
        )


def build_dashboard_views(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all eight dashboard views and return one row per plotted value."""
    input_df = load_curated_records(spark, sf_dir).select(
        "job_role", "domain", *PERCENT_COLUMNS, *ENRICHED_COLUMNS
    )
    with _stage_as_csv(input_df) as curated_path:
        views = run_dashboard(
            spark, curated_path, output or new_result_folder(spark, "dashboard")
        )
    return views.select("view_name", "position", "item", "measure", "value")


def parse_recommendation_docs(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse the stored model responses and write a table of section, role and advice."""
    output = output or new_result_folder(spark, "advice")
    return run_advice_table(
        spark, f"{sf_dir}/recommendation_docs.parquet", output, layout="table"
    )


def refresh_raw_to_advice(
    spark: SparkSession,
    sf_dir: str,
    *,
    service: ModelService = STUB_SERVICE,
    output: str | None = None,
) -> DataFrame:
    """Run the full pipeline and return each advice item with the measured risk of its role.

    The raw CSV is retained in ``output``, so a second call with the same folder resumes this run.
    """
    output = output or new_result_folder(spark, "refresh")
    raw_path = f"{output}/raw-{compute_run_fingerprint(spark, f'{sf_dir}/job_records.parquet')}"
    run_stage_once(
        spark,
        f"{raw_path}/_DONE",
        lambda: write_csv(read_table(spark, sf_dir, "job_records"), raw_path),
    )
    return run_refresh(spark, raw_path, output, service)


@contextmanager
def _stage_as_csv(records: DataFrame) -> Iterator[str]:
    with scratch_folder(records.sparkSession, "csv") as folder:
        write_csv(records, folder)
        yield folder
