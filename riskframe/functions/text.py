"""Unicode-aware text functions. Spark's built-in ``trim`` only removes ASCII spaces."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat_ws,
    lit,
    split,
    transform,
    trim,
    when,
)

# All characters with Unicode's White_Space property, and a regex matching any one of them.
_WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"
_NON_SPACE_PATTERN = r"\P{IsWhite_Space}"


def strip(text: Column, also: str = "") -> Column:
    """Trim whitespace, including no-break spaces, and characters in ``also`` from both ends."""
    return btrim(text, lit(_WHITE_SPACE + also))


def blank_to_null(text: Column) -> Column:
    """Trim ASCII spaces and return null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def stripped_lines(text: Column) -> Column:
    """Split on Unicode line breaks into an array of stripped, non-empty lines."""
    lines = transform(split(text, r"\v"), lambda line: strip(line))
    return array_remove(lines, "")


def exceeds_word_count(text: Column, limit: int) -> Column:
    """Check whether ``text`` has more than ``limit`` whitespace-separated words."""
    return text.rlike(rf"\A(?:{SPACE_PATTERN}*+{_NON_SPACE_PATTERN}++){{{limit + 1}}}")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a sorted, comma-separated string."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )
