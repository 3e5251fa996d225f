"""Parse CSV files stored in a string column, where each file has its own header.

``from_csv`` binds fields by position to one schema, so these expressions work on arrays of
fields instead. Multiline records are not supported. In quoted fields, a backslash escapes a quote.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

_FIELD_AFTER_COMMA = r'(?s),(".*?(?<!\\)"(?=,|\z)|[^,]*)'


def csv_lines(body: Column) -> Column:
    """Split a file into non-blank lines, removing any BOM. A null body yields an empty array."""
    content = when(body.startswith("\ufeff"), substr(body, lit(2))).otherwise(body)
    unix_content = replace(coalesce(content, lit("")), lit("\r\n"), lit("\n"))
    return F.filter(split(unix_content, "\n"), lambda line: trim(line) != "")


def csv_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def header_positions(header: Column, names: Sequence[str]) -> Column:
    """Return an array of each name's first zero-based index in ``header``, or -1 if missing."""
    name_array = lit(list(names)).cast("array<string>")
    return transform(
        name_array, lambda name: (array_position(header, name) - 1).cast("int")
    )


def parse_fields_at(
    fields: Column, positions: Column, parser: Callable[[Column], Column]
) -> Column:
    """Apply ``parser`` to the field at each position. Missing fields are passed as null."""
    return transform(transform(positions, lambda index: get(fields, index)), parser)


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('\\"'), lit('"'))).otherwise(
        field
    )
