"""Batch job that builds the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import ENRICHED_COLUMNS
from riskframe.dashboard.means import compute_dashboard_means
from riskframe.dashboard.views import DEFAULT_ROLE, build_all_views, union_views
from riskframe.sources.record_files import (
    FileFormat,
    get_common_columns,
    read_curated,
    read_files,
    write_files,
)


def run_dashboard(
    spark: SparkSession,
    curated_path: str,
    output_path: str,
    role: str = DEFAULT_ROLE,
    *,
    multiline: bool = False,
    input_format: FileFormat = "csv",
    output_format: FileFormat = "parquet",
    curated: DataFrame | None = None,
) -> DataFrame:
    """Read a curated folder once, write the dashboard tables, and return the stored views.

    ``views`` is a single table with a ``view_name`` column. It is fully overwritten, so no stale
    view remains when a new input file lacks the columns it needs. ``roles`` supports other
    drill-downs. Pass ``curated`` to reuse an existing DataFrame instead of reading the folder.
    """
    if curated is None:
        curated = read_curated(spark, curated_path, input_format, multiline)
    means = compute_dashboard_means(
        curated.drop(*set(ENRICHED_COLUMNS) - get_common_columns(curated))
    )
    views = union_views(build_all_views(means, role))
    write_files(views, f"{output_path}/views", output_format)
    write_files(means.roles, f"{output_path}/roles", output_format)
    return read_files(spark, f"{output_path}/views", views.schema, output_format)


def read_role_means(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the per-role counts and means that ``run_dashboard`` wrote as Parquet."""
    return spark.read.parquet(f"{output_path}/roles")
