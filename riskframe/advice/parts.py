"""Split advice lines into lead text and a detail: a career move, human role or AI support."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
)

from riskframe.advice.rules import PART_MARKERS, Markers
from riskframe.functions.text import strip

_LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"


def split_parts(
    lines: DataFrame, markers: Mapping[str, Markers] = PART_MARKERS
) -> DataFrame:
    """Replace ``advice`` with the ``lead_text`` before its section's marker and ``detail`` after.

    Markers match whole words, case-insensitively, preferring the leftmost and then the longest.
    ``marker`` is the matched phrase as configured, and ``kind`` is its detail type. With no match,
    the whole advice becomes ``lead_text``. Both parts are stripped of surrounding whitespace and
    ``.,:``, and become null if empty.
    """
    parts = struct(
        *(lit(None).cast("string").alias(name) for name in ("kind", "marker")),
        array("advice").alias("texts"),
    )
    for section, section_markers in markers.items():
        if section_markers.phrases:
            parts = when(
                col("section") == section, _split_on_marker(section_markers)
            ).otherwise(parts)

    def get_part_text(index: int) -> Column:
        return nullif(strip(get("_parts.texts", index), also=".,:"), lit(""))

    columns = {
        "kind": when(isnotnull("_parts.marker"), col("_parts.kind")),
        "marker": col("_parts.marker"),
        "lead_text": get_part_text(0),
        "detail": get_part_text(1),
    }
    return (
        lines.withColumn("_parts", parts).withColumns(columns).drop("advice", "_parts")
    )


def _split_on_marker(markers: Markers) -> Column:
    alternation = "|".join(
        map(re.escape, sorted(markers.phrases, key=len, reverse=True))
    )
    pattern = f"(?iu)(?<!{_LETTER_OR_DIGIT})(?:{alternation})(?!{_LETTER_OR_DIGIT})"

    def canonicalize(matched: Column) -> Column:
        candidates = (
            when(matched.rlike(f"(?iu)^{re.escape(p)}$"), p) for p in markers.phrases
        )
        return coalesce(*candidates)

    marker = transform(array(regexp_extract("advice", pattern, 0)), canonicalize)[0]
    suffix_pattern = f"{pattern}(?s)(.*)"
    texts = array(
        regexp_replace("advice", suffix_pattern, ""),
        regexp_extract("advice", suffix_pattern, 1),
    )
    return struct(
        lit(markers.kind).alias("kind"), marker.alias("marker"), texts.alias("texts")
    )
