"""Header and row parsing for a DataFrame of CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    explode_outer,
    get,
    lit,
    lower,
    size,
    when,
)

from riskframe.functions.csv_text import (
    csv_fields,
    csv_lines,
    parse_fields_at,
    header_positions,
)
from riskframe.functions.numbers import parse_number


def split_files(files: DataFrame, fold_case: bool = False) -> DataFrame:
    """Replace ``body`` with ``header`` and ``lines`` arrays, both empty for an empty file."""
    lines = col("lines")
    header_line = get(lines, 0)
    header = coalesce(
        csv_fields(lower(header_line) if fold_case else header_line), array()
    )
    return (
        files.withColumn("lines", csv_lines(col("body")))
        .withColumns({"header": header, "lines": F.slice(lines, 2, size(lines))})
        .drop("body")
    )


def parse_rows_by_header(
    files: DataFrame,
    keep: Sequence[str],
    texts: Sequence[str],
    numbers: Sequence[str] = (),
) -> DataFrame:
    """Parse each data line into a row: the file's ``keep`` columns, then ``texts`` and ``numbers``.

    Header positions are resolved once per file. Missing columns and empty or missing fields are null.
    """
    header, fields = col("header"), col("_fields")
    with_positions = files.withColumns(
        {
            "_texts": header_positions(header, texts),
            "_numbers": header_positions(header, numbers),
        }
    )
    parsed_values = {
        "_texts": parse_fields_at(
            fields, col("_texts"), lambda text: when(text != "", text)
        ),
        "_numbers": parse_fields_at(fields, col("_numbers"), parse_number),
    }
    return (
        # An inner explode would make Catalyst infer a filter that splits every file a second time.
        with_positions.withColumn("_line", explode_outer("lines"))
        .dropna(subset="_line")
        .withColumn("_fields", csv_fields(col("_line")))
        .withColumns(parsed_values)
        .select(
            *keep,
            *_array_to_columns("_texts", texts),
            *_array_to_columns("_numbers", numbers)
        )
    )


def find_missing_columns(names: Sequence[str]) -> Column:
    """Return the ``names`` missing from the header, sorted alphabetically."""
    return array_except(lit(sorted(names)), "header")


def _array_to_columns(array_column: str, names: Sequence[str]) -> list[Column]:
    return [col(array_column)[index].alias(name) for index, name in enumerate(names)]
