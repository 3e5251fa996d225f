"""Predefined ingestion queries over the tables in the data directory ``sf_dir``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskframe.intake import exports, uploads
from riskframe.quality.rules import summarize_delivery_quality
from riskframe.session import new_result_folder
from riskframe.sources.tables import read_table, store_table

logger = logging.getLogger(__name__)


def read_raw_uploads(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Read all accepted uploads into one raw table and write a rejection report to ``output``."""
    files = read_table(spark, sf_dir, "raw_uploads")
    output = output or new_result_folder(spark, "uploads")
    _write_rejection_report(
        uploads.find_rejected_uploads(files), "uploads", f"{output}/refused"
    )
    return uploads.parse_upload_records(files)


def audit_upload_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each upload for missing, duplicate, unknown or reordered columns."""
    return uploads.audit_headers(read_table(spark, sf_dir, "raw_uploads"))


def upload_quality_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the data quality counts and alert status of each readable upload before loading."""
    records = uploads.parse_upload_records(read_table(spark, sf_dir, "raw_uploads"))
    return summarize_delivery_quality(records, by="object_key")


def check_export_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each export folder can be loaded and which views it supports."""
    return exports.validate_folders(read_table(spark, sf_dir, "export_files"))


def load_curated_exports(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load all valid folders into one typed table in ``output``, alongside a rejection report."""
    files = read_table(spark, sf_dir, "export_files")
    output = output or new_result_folder(spark, "exports")
    rejected = _write_rejection_report(
        exports.find_rejected_folders(files), "folders", f"{output}/refused"
    )
    return store_table(
        exports.parse_export_records(files, rejected), f"{output}/records"
    )


def check_export_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each loadable folder's values against the curation bounds and formulas."""
    return exports.count_score_violations(read_table(spark, sf_dir, "export_files"))


def export_domain_risk_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare mean risk per domain between each team's consecutive curated runs."""
    return exports.compute_domain_risk_changes(
        read_table(spark, sf_dir, "export_files")
    )


def _write_rejection_report(
    rejected: DataFrame, item_label: str, path: str
) -> DataFrame:
    report = store_table(rejected, path)
    if count := report.count():
        logger.warning("Refused %d %s; the reasons are in %s", count, item_label, path)
    return report
