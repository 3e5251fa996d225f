"""Read and write raw and curated job records in the file formats exchanged between jobs.

``csv`` is Spark's dialect, in which a backslash escapes a quote. ``standard-csv`` doubles quotes as
RFC 4180 and spreadsheets do. ``parquet`` preserves the column types.
"""

from collections.abc import Callable, Iterable
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, raise_error, when
from pyspark.sql.types import StructType

from riskframe.columns import (
    CURATED_COLUMNS,
    INPUT_COLUMNS,
    LANDING_TYPES,
    MEASURES,
    PERCENT_COLUMNS,
    INTEGER_COLUMNS,
)
from riskframe.functions.numbers import parsed_columns, truncate_to_int
from riskframe.functions.text import concat_matching_names
from riskframe.operators.rows import require_columns, union_all, where_computed
from riskframe.sources import files
from riskframe.sources.csv_files import (
    SPARK_DIALECT,
    STANDARD_DIALECT,
    read_layouts,
    write_csv,
)

FileFormat = Literal["csv", "standard-csv", "parquet"]
FILE_FORMATS = get_args(FileFormat)
DIALECTS = {"csv": SPARK_DIALECT, "standard-csv": STANDARD_DIALECT}

# Matches the data files in a curated CSV folder, as opposed to markers, notes and backups.
DATA_FILE_GLOB = "{*.csv,*part-*}"
_IN_SOME_FILES = "only_in_some_files"


def write_files(df: DataFrame, path: str, file_format: FileFormat = "csv") -> None:
    """Overwrite a folder with ``df`` in the given file format."""
    if file_format == "parquet":
        df.write.parquet(path, mode="overwrite")
    else:
        write_csv(df, path, DIALECTS[file_format])


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: FileFormat = "csv"
) -> DataFrame:
    """Read the columns of ``schema`` from a folder written by ``write_files``."""
    if file_format == "parquet":
        return spark.read.schema(schema).parquet(path)
    untyped = union_all(
        read_layouts(spark, path, DATA_FILE_GLOB, DIALECTS[file_format])
    )
    return untyped.select(*(col(field.name).cast(field.dataType) for field in schema))


def read_raw(
    spark: SparkSession,
    path: str,
    file_format: FileFormat = "csv",
    multiline: bool = False,
) -> DataFrame:
    """Read raw job records as strings. Every file must contain the 18 input columns, in any order.

    Set ``multiline`` if quoted CSV values may contain line breaks; otherwise they fail the read.
    """
    layouts = _read_by_header(spark, path, "*", file_format, multiline)
    raw = union_all(require_columns(layout, INPUT_COLUMNS, path) for layout in layouts)
    non_string_columns = (
        name
        for name, dtype in raw.dtypes
        if name in INPUT_COLUMNS and dtype != "string"
    )
    return raw.withColumns(
        {name: col(name).cast("string") for name in non_string_columns}
    )


def read_curated_parts(
    spark: SparkSession,
    path: str,
    file_format: FileFormat = "csv",
    multiline: bool = False,
) -> list[DataFrame]:
    """Read a curated file, or all data files in a folder, into one DataFrame per header."""
    name_pattern = "*" if files.is_file(spark, path) else DATA_FILE_GLOB
    return _read_by_header(spark, path, name_pattern, file_format, multiline)


def read_curated(
    spark: SparkSession,
    path: str,
    file_format: FileFormat = "csv",
    multiline: bool = False,
    score: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read curated records and restore their types. Columns missing from a file are read as null.

    A blank or malformed percentage fails any query that reads its row. For records that were
    stored before they were scored, ``score`` adds the derived columns.
    """
    parts = read_curated_parts(spark, path, file_format, multiline)
    layouts = [ensure_domain(score(part)) for part in parts]
    combined = union_all(
        require_columns(part, ("job_role", *PERCENT_COLUMNS), path) for part in layouts
    )
    string_columns = {name for name, dtype in combined.dtypes if dtype == "string"}
    percent_casts = {
        name: expr
        for name, expr in parsed_columns(PERCENT_COLUMNS).items()
        if name in string_columns
    }
    validated = where_computed(
        combined.withColumns(percent_casts), _assert_valid_percentages()
    )
    casts = {name: col(name).try_cast(dtype) for name, dtype in LANDING_TYPES.items()}
    casts |= parsed_columns(MEASURES)
    casts |= {name: truncate_to_int(casts[name]) for name in INTEGER_COLUMNS}
    curated = validated.withColumns(
        {name: expr for name, expr in casts.items() if name in string_columns}
    )
    for name in _filter_known_columns(combined.columns):
        if any(name not in layout.columns for layout in layouts):
            curated = curated.withMetadata(name, {_IN_SOME_FILES: True})
    return curated


def get_common_columns(curated: DataFrame) -> set[str]:
    """Return the curated columns that are present in every source file."""
    return set(
        _filter_known_columns(
            f.name for f in curated.schema if _IN_SOME_FILES not in f.metadata
        )
    )


def ensure_domain(df: DataFrame) -> DataFrame:
    """Fall back to ``industry`` for legacy schemas that have no ``domain`` column."""
    if "domain" in df.columns or "industry" not in df.columns:
        return df
    return df.withColumn("domain", col("industry"))


def _read_by_header(
    spark: SparkSession,
    path: str,
    name_pattern: str,
    file_format: FileFormat,
    multiline: bool,
) -> list[DataFrame]:
    """Read ``path`` into one DataFrame per header, lowercasing the names of known columns."""
    if file_format == "parquet":
        layouts = [spark.read.parquet(path, mergeSchema=True)]
    else:
        layouts = read_layouts(
            spark, path, name_pattern, DIALECTS[file_format], multiline
        )
    return [
        layout.withColumnsRenamed(
            {name: name.lower() for name in _filter_known_columns(layout.columns)}
        )
        for layout in layouts
    ]


def _filter_known_columns(names: Iterable[str]) -> list[str]:
    return [
        name for name in names if name.lower() in (*LANDING_TYPES, *CURATED_COLUMNS)
    ]


def _assert_valid_percentages() -> Column:
    """Return a predicate that raises an error if any percentage is null, and is true otherwise.

    Applying it as a row filter prevents column pruning from removing the check.
    """
    invalid_columns = concat_matching_names(
        {name: isnull(name) for name in PERCENT_COLUMNS}
    )
    error = raise_error(
        concat(lit("Blank or malformed percentage in "), invalid_columns)
    )
    return when(sum(map(col, PERCENT_COLUMNS)).isNotNull(), True).otherwise(error)
