"""Ingestion of other teams' curated exports, as rows of ``object_key``, ``written_at``, ``body``.

Files are parsed map-side and only their counts are aggregated, so folders can be any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    exists,
    lit,
    regexp_extract,
    size,
    split_part,
    transform,
    when,
)

from riskframe.columns import (
    ENRICHED_COLUMNS,
    EXPOSURE,
    PERCENT_COLUMNS,
    REQUIRED_TEXT,
    RISK,
)
from riskframe.curation.scoring import EXPOSURE_FACTORS
from riskframe.curation.spec import DEFAULT_SPEC, CurationSpec
from riskframe.curation.validation import check_ranges
from riskframe.functions.csv_text import csv_fields, parse_fields_at, header_positions
from riskframe.functions.numbers import round_for_comparison, parse_number
from riskframe.intake.headers import (
    find_missing_columns,
    parse_rows_by_header,
    split_files,
)
from riskframe.operators.lookup import lookup_join
from riskframe.operators.ordered import OrderedGroups
from riskframe.session import materialize

# The factors and the exposure each have a rounding error of up to 0.005.
_ROUNDING_TOLERANCE = 0.01


def validate_folders(exports: DataFrame) -> DataFrame:
    """Report whether each folder can be loaded and which dashboard views it supports.

    A single row with a missing, blank or malformed percentage makes the whole folder ``'invalid'``.
    """
    is_data = _is_data_file()
    bodies = exports.select(
        _folder(), is_data.alias("is_data"), when(is_data, col("body")).alias("body")
    )
    files = split_files(bodies).withColumn(
        "at", header_positions(col("header"), PERCENT_COLUMNS)
    )
    bad_rows = F.filter(transform("lines", csv_fields), _has_missing_percentage)
    folders = files.groupBy("folder").agg(
        count_if("is_data").alias("data_files"),
        F.sum(size("lines")).alias("data_rows"),
        F.sum(size(bad_rows)).alias("bad_rows"),
        _in_all_data_files(array_contains("header", "domain")).alias("has_domain"),
        _in_all_data_files(size(find_missing_columns(ENRICHED_COLUMNS)) == 0).alias(
            "enriched_views"
        ),
    )
    status = (
        when(col("data_files") == 0, "no_data")
        .when(col("bad_rows") > 0, "invalid")
        .otherwise("ok")
    )
    count_columns = ["data_files", "data_rows", "bad_rows"]
    return folders.select(
        "folder", *count_columns, status.alias("status"), "has_domain", "enriched_views"
    )


def find_rejected_folders(exports: DataFrame) -> DataFrame:
    """Return the folders that cannot be loaded, with the reason in ``status`` and ``bad_rows``."""
    rejected_folders = validate_folders(exports).where(col("status") != "ok")
    return rejected_folders.select("folder", "status", "bad_rows")


def parse_export_records(
    exports: DataFrame, rejected_folders: DataFrame | None = None
) -> DataFrame:
    """Parse all data files into typed rows, skipping any ``rejected_folders``.

    Files with the legacy schema have no ``domain`` column and fall back to ``industry``.
    """
    files = exports.where(_is_data_file()).select(_folder(), "body")
    if rejected_folders is not None:
        files = lookup_join(
            files, rejected_folders.select("folder"), ["folder"], "left_anti"
        )
    files = split_files(files).withColumn(
        "has_domain", array_contains("header", "domain")
    )
    rows = parse_rows_by_header(
        files,
        keep=["folder", "has_domain"],
        texts=(*REQUIRED_TEXT, "domain"),
        numbers=(*PERCENT_COLUMNS, *ENRICHED_COLUMNS),
    )
    domain = when(col("has_domain"), col("domain")).otherwise(col("industry"))
    return rows.withColumn("domain", domain).drop("has_domain")


def count_score_violations(
    exports: DataFrame, spec: CurationSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count the rows that violate this library's curation rules in each loadable folder.

    A violation is a percentage outside 0 to 100, an out-of-bounds salary or experience, or an
    exposure that differs from the formula by more than the rounding tolerance.
    """
    expected_exposure = sum(col(factor.percent) for factor in EXPOSURE_FACTORS) / len(
        EXPOSURE_FACTORS
    )
    measure_bounds = {
        name: limits for name, limits in spec.bounds.items() if name in ENRICHED_COLUMNS
    }
    violations = {
        "percent_faults": _is_out_of_bounds(dict.fromkeys(PERCENT_COLUMNS, (0, 100))),
        "bound_faults": _is_out_of_bounds(measure_bounds),
        "exposure_faults": round_for_comparison(
            F.abs(col(EXPOSURE) - expected_exposure)
        )
        > _ROUNDING_TOLERANCE,
    }
    counts = (count_if(condition).alias(name) for name, condition in violations.items())
    aggregations = (
        count("*").alias("row_count"),
        *counts,
        _all_have_percentages().alias("loadable"),
    )
    folders = (
        parse_export_records(exports)
        .groupBy("folder")
        .agg(*aggregations)
        .where("loadable")
    )
    return folders.drop("loadable").withColumn(
        "consistent", sum(map(col, violations)) == 0
    )


def compute_domain_risk_changes(exports: DataFrame) -> DataFrame:
    """Compare mean risk per folder and domain with the same team's previous run.

    Folders are named ``curated/TEAM/RUN/``. Runs are ordered by their latest file timestamp.
    """
    records = parse_export_records(exports)
    domain_stats = records.groupBy("folder", "domain").agg(
        count("*").alias("row_count"),
        avg(RISK).alias("mean_risk"),
        _all_have_percentages().alias("loadable"),
    )
    domain_stats = materialize(domain_stats)
    rejected_folders = domain_stats.where(~col("loadable")).select("folder").distinct()
    domain_stats = domain_stats.dropna(subset="domain").join(
        rejected_folders, "folder", "left_anti"
    )
    runs = (
        exports.groupBy(_folder())
        .agg(F.max("written_at").alias("run_at"))
        .join(domain_stats.select("folder").distinct(), "folder")
        .withColumn("team", split_part("folder", lit("/"), lit(2)))
    )
    ordered_runs = OrderedGroups.of(runs, ["run_at", "folder"], by="team")
    runs = ordered_runs.with_previous("previous_folder", col("folder")).rows()
    previous_stats = domain_stats.select(
        col("folder").alias("previous_folder"),
        "domain",
        col("mean_risk").alias("previous_mean_risk"),
    )
    comparison = domain_stats.join(runs, "folder").join(
        previous_stats, ["previous_folder", "domain"], "left"
    )
    current_columns = ["folder", "domain", "team", "row_count", "mean_risk"]
    return comparison.select(*current_columns, "previous_folder", "previous_mean_risk")


def _folder() -> Column:
    return regexp_extract("object_key", r"(?s)\A.*/", 0).alias("folder")


def _is_data_file() -> Column:
    key = col("object_key")
    return key.endswith(".csv") | key.contains("part-")


def _has_missing_percentage(fields: Column) -> Column:
    return exists(
        parse_fields_at(fields, col("at"), parse_number), lambda value: value.isNull()
    )


def _all_have_percentages() -> Column:
    return bool_and(sum(map(col, PERCENT_COLUMNS)).isNotNull())


def _is_out_of_bounds(bounds: dict[str, tuple[float, float]]) -> Column:
    return array_contains(array(lit(True), *check_ranges(bounds).values()), False)


def _in_all_data_files(condition: Column) -> Column:
    return coalesce(bool_and(when(col("is_data"), condition)), lit(False))
