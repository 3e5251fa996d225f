"""Predefined curation queries over the tables in the data directory ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import INPUT_COLUMNS
from riskframe.curation.cleaning import (
    map_domain,
    normalize_text,
    clean_and_cast_records,
)
from riskframe.curation.metrics import format_report, compute_run_metrics
from riskframe.curation.publishing import publish_table, summarize_table
from riskframe.curation.records import (
    validate_records,
    load_curated_records,
    select_quarantined_rows,
)
from riskframe.curation.resends import deduplicate_assessments
from riskframe.session import materialize, materialize_table, new_result_folder
from riskframe.sources.csv_files import write_csv
from riskframe.sources.tables import read_table


def type_job_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all records, including invalid ones, with cleaned text and numeric measures."""
    typed_df = clean_and_cast_records(read_table(spark, sf_dir, "job_records"))
    return typed_df.select("record_id", *INPUT_COLUMNS)


def map_role_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each record's role to a domain using the built-in taxonomy."""
    mapped_df = map_domain(normalize_text(read_table(spark, sf_dir, "job_records")))
    return mapped_df.select("record_id", "job_role", "industry", "domain")


def quarantine_job_records(
    spark: SparkSession,
    sf_dir: str,
    *,
    output: str | None = None,
    keep_undecided: bool = True
) -> DataFrame:
    """Write rejected records with their failed rules to ``output`` as CSV, and return them."""
    raw_df = read_table(spark, sf_dir, "job_records").select(
        "record_id", *INPUT_COLUMNS
    )
    rejected_df = materialize_table(
        select_quarantined_rows(validate_records(raw_df), keep_undecided=keep_undecided)
    )
    write_csv(rejected_df, output or new_result_folder(spark, "quarantine"))
    return rejected_df


def curation_run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print and return the run counters and quality status for all records."""
    report_df = materialize(
        compute_run_metrics(validate_records(read_table(spark, sf_dir, "job_records")))
    )
    print(format_report(report_df.first().asDict()))
    return report_df


def publish_curated_table(
    spark: SparkSession,
    sf_dir: str,
    *,
    name: str = "curated_jobs",
    output: str | None = None
) -> DataFrame:
    """Publish the curated records as the table ``name``, and return its summary statistics."""
    path = output or new_result_folder(spark, "published")
    return summarize_table(
        publish_table(load_curated_records(spark, sf_dir), name, path)
    )


def collapse_resent_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate assessments that were redelivered by senders or the loader."""
    return deduplicate_assessments(read_table(spark, sf_dir, "job_records"))
