"""Shuffle-free parsing of raw CSV uploads, given as rows of ``object_key`` and ``body``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, size, when

from riskframe.columns import INPUT_COLUMNS
from riskframe.intake.headers import (
    find_missing_columns,
    parse_rows_by_header,
    split_files,
)
from riskframe.operators.rows import where_computed


def audit_headers(uploads: DataFrame) -> DataFrame:
    """Report how each file's header differs from the 18-column input schema.

    ``status`` is ``'empty'``, ``'refused'`` (a missing or duplicate column), ``'standard'``, or
    ``'rearranged'`` (readable by name, but would corrupt a table that maps columns by position).
    """
    header = col("header")
    status = (
        when(size(header) == 0, "empty")
        .when(~_is_accepted(), "refused")
        .when(header == lit(list(INPUT_COLUMNS)), "standard")
        .otherwise("rearranged")
    )
    return split_files(uploads, fold_case=True).select(
        "object_key",
        status.alias("status"),
        array_join(find_missing_columns(INPUT_COLUMNS), ",").alias("missing_columns"),
        (size(header) - _count_known_columns()).alias("unknown_columns"),
        size("lines").cast("bigint").alias("data_lines"),
    )


def find_rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Return the header audit for the files that ``parse_upload_records`` skips."""
    return where_computed(
        audit_headers(uploads), col("status").isin("empty", "refused")
    )


def parse_upload_records(uploads: DataFrame, key: str = "object_key") -> DataFrame:
    """Parse untrimmed rows from files with each input column exactly once, in any order or case."""
    accepted = where_computed(split_files(uploads, fold_case=True), _is_accepted())
    return parse_rows_by_header(accepted, keep=[key], texts=INPUT_COLUMNS)


def _count_known_columns() -> Column:
    return size(F.filter("header", lambda name: name.isin(*INPUT_COLUMNS)))


def _is_accepted() -> Column:
    return (size(find_missing_columns(INPUT_COLUMNS)) == 0) & (
        _count_known_columns() == len(INPUT_COLUMNS)
    )
