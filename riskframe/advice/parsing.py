"""Parse response text into sections and ``role : advice`` entries.

Each response is parsed within its row using linear-time array expressions. No shuffle or window is
needed, so the same code runs on streaming DataFrames. Computed arrays are exploded with the outer
variants, because for the inner ones Catalyst adds a filter that recomputes the array.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    inline_outer,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from riskframe.advice.rules import MARKUP, SECTIONS, Section
from riskframe.functions.json_fields import parse_json_object, string_at
from riskframe.functions.reuse import built_once
from riskframe.functions.text import SPACE_PATTERN, strip, stripped_lines
from riskframe.sources.responses import TEXT_FIELD

_LIST_MARKER_PATTERN = rf"\A(?:\p{{Nd}}+\.{SPACE_PATTERN}*)?-*"
_PREAMBLE = "0"


def decode_documents(documents: DataFrame) -> DataFrame:
    """Replace the JSON ``body`` with ``status`` and ``text`` (null unless status is ``'ok'``)."""
    document, text = col("_document"), col("text")
    status = (
        when(document.isNull(), "unreadable")
        .when(text.isNull(), "no_text")
        .otherwise("ok")
    )
    return (
        documents.withColumn("_document", parse_json_object(col("body"), TEXT_FIELD))
        .withColumn("text", string_at(document, TEXT_FIELD))
        .withColumn("status", status)
        .drop("body", "_document")
    )


def remove_markup(text: Column) -> Column:
    """Remove markup tokens sequentially, so that ``*#*`` is removed entirely."""
    return reduce(lambda acc, token: replace(acc, lit(token)), MARKUP, text)


def clean_display_text(text: Column) -> Column:
    """Remove markup, collapse blank lines and strip whitespace. Null becomes an empty string."""
    collapsed = regexp_replace(remove_markup(text), r"\n{3,}", "\n\n")
    return coalesce(strip(collapsed), lit(""))


def with_sections(
    responses: DataFrame, sections: Sequence[Section] = SECTIONS
) -> DataFrame:
    """Parse ``text`` into a ``sections`` array with each section's order, name and ``entries``."""
    with_blocks = responses.withColumn("_blocks", _blocks(sections))
    return with_blocks.withColumn("sections", _parse_section_entries(sections)).drop(
        "_blocks"
    )


def explode_sections(
    responses: DataFrame, keep: Sequence[str], sections: Sequence[Section] = SECTIONS
) -> DataFrame:
    """Return one row per response and non-empty section, passing through the ``keep`` columns."""
    exploded = with_sections(responses, sections).select(
        *keep, inline_outer("sections")
    )
    return exploded.where(size("entries") > 0)


def extract_advice(
    responses: DataFrame, keep: Sequence[str], sections: Sequence[Section] = SECTIONS
) -> DataFrame:
    """Return one row per entry, numbered by ``item_no`` within its response and section."""
    entries = explode_sections(responses, keep, sections).select(
        *keep, "section", posexplode("entries").alias("index", "entry")
    )
    return entries.select(
        *keep, "section", (col("index") + 1).alias("item_no"), "entry.*"
    )


def classify_lines(
    responses: DataFrame, keep: Sequence[str], sections: Sequence[Section] = SECTIONS
) -> DataFrame:
    """Return one row per non-empty line, with its section and line type.

    Header matching is permissive: advice that is numbered or names a section is parsed as that
    section's header instead of an entry. ``lost_advice`` flags those lines.
    """

    def annotate_block_lines(block: Column) -> Column:
        return transform(
            F.slice(block, 2, size(block)),
            lambda line, index: struct(
                line.alias("line"),
                block[0].alias("number"),
                (index == 0).alias("first"),
            ),
        )

    lines = responses.withColumn("_blocks", _blocks(sections)).select(
        *keep,
        posexplode(flatten(transform("_blocks", annotate_block_lines))).alias(
            "index", "at"
        ),
    )
    line = col("at.line")
    section_number = col("at.number")
    kind = (
        when(section_number == _PREAMBLE, "preamble")
        .when(col("at.first"), "header")
        .when(line.contains(":"), "advice")
        .otherwise("other")
    )
    section_names = lit([section.name for section in sections])
    return lines.select(
        *keep,
        (col("index") + 1).alias("line_no"),
        line.alias("line"),
        kind.alias("kind"),
        get(section_names, section_number.cast("int") - 1).alias("section"),
        ((kind == "header") & line.like("%:_%")).alias("lost_advice"),
    )


@built_once
def _blocks(sections: Sequence[Section]) -> Column:
    """Split the text before each header into arrays of ``[section number, header, lines...]``.

    The first block is the preamble and has no header. The split lines contain no line breaks, so
    CR is safe to use as the block delimiter and LF as the line delimiter.
    """

    def add_delimiters(line: Column) -> Column:
        block_prefixes = (
            when(_is_section_header(section, line["folded"]), f"\r{number}")
            for number, section in enumerate(sections, start=1)
        )
        return concat(coalesce(*block_prefixes, lit("")), lit("\n"), line["text"])

    lines = transform(
        stripped_lines(remove_markup(coalesce("text", lit("")))),
        lambda line: struct(line.alias("text"), lower(line).alias("folded")),
    )
    delimited = concat_ws("", lit(_PREAMBLE), transform(lines, add_delimiters))
    return transform(split(delimited, "\r"), lambda block: split(block, "\n"))


def _is_section_header(section: Section, lowercase_line: Column) -> Column:
    phrase_matches = (lowercase_line.contains(phrase) for phrase in section.phrases)
    return reduce(
        operator.or_, phrase_matches, lowercase_line.startswith(section.prefix)
    )


@built_once
def _parse_section_entries(sections: Sequence[Section]) -> Column:
    parsed = (
        struct(
            lit(number).alias("section_order"),
            lit(section.name).alias("section"),
            _entries(col("_blocks"), number).alias("entries"),
        )
        for number, section in enumerate(sections, start=1)
    )
    return array(*parsed)


def _entries(blocks: Column, section_number: int) -> Column:
    section_blocks = F.filter(blocks, lambda block: block[0] == str(section_number))
    lines = flatten(
        transform(section_blocks, lambda block: F.slice(block, 3, size(block)))
    )
    role_advice_pairs = transform(
        F.filter(lines, lambda line: line.contains(":")),
        lambda line: split(line, ":", 2),
    )
    return transform(
        role_advice_pairs,
        lambda pair: struct(
            strip(regexp_replace(pair[0], _LIST_MARKER_PATTERN, "")).alias("job_role"),
            strip(pair[1]).alias("advice"),
        ),
    )
