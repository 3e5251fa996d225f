"""Strict parsing of external JSON, without implicit type coercion.

With a string schema, Spark coerces numbers and objects to strings. It also ignores anything after
the first value. To detect both cases, every string in the body, including keys, gets a marker after
its opening quote. Only values that were strings then start with the marker. A sentinel object is
parsed after the body to verify there is no trailing content; the body cannot forge its unmarked key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_MARKER = "_"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def parse_json_object(body: Column, *fields: str) -> Column:
    """Parse ``fields`` for the accessors below. Return null unless ``body`` is one JSON object."""
    fields_ddl = "".join(f"{_STRING_MARKER}{field}: string, " for field in fields)
    marked = regexp_replace(body, _STRING_PATTERN, f'"{_STRING_MARKER}$1')
    envelope = concat(lit("["), marked, lit(',{"complete":true}]'))
    values = from_json(
        envelope, f"array<struct<{fields_ddl}complete: boolean>>", _STRICT_JSON_OPTIONS
    )
    validated = F.filter(array(values), lambda pair: get(pair, 1)["complete"])
    return get(get(validated, 0), 0)


def string_at(parsed: Column, field: str, *path: str | int) -> Column:
    """Extract the string at a path of keys and indexes, or null for any other type."""
    marked = F.filter(
        array(_value_at_path(parsed, field, path)),
        lambda value: value.startswith(_STRING_MARKER),
    )
    return substr(get(marked, 0), lit(2))


def integer_at(parsed: Column, field: str, *path: str | int) -> Column:
    """Extract the integer at a path of keys and indexes, or null for any other type."""
    return _value_at_path(parsed, field, path).try_cast("bigint")


def _value_at_path(parsed: Column, field: str, path: tuple[str | int, ...]) -> Column:
    value = parsed[_STRING_MARKER + field]
    for segment in path:
        if isinstance(segment, int):
            value = get(from_json(value, "array<string>"), segment)
        else:
            value = from_json(value, f"{_STRING_MARKER}{segment} string")[
                _STRING_MARKER + segment
            ]
    return value
