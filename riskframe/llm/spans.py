"""Built-in column expressions for spans of text, counted in code points with the end exclusive.

Spans are arrays of structs with ``start`` and ``end``. Every function takes about linear time in
the text and the spans, so a page with a hundred thousand matches is no harder than many pages.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_repeat,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    floor,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_FIXED_WIDTH_ENCODING = "UTF-32"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"

Slicer = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body mentions it."""
    return transform(array(value), body)[0]


def find_all(text: Column, pattern: str) -> Column:
    """The ``start``, ``end`` and ``value`` of each leftmost, non-overlapping match of a regex."""

    def locate(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = zip_with(
            _inclusive_scan(steps, lambda left, right: left + right),
            values,
            lambda end, value: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate)


def with_slicer(text: Column, body: Callable[[Slicer], Column]) -> Column:
    """Give ``body`` a function from a start and an end to that part of ``text``.

    ``substring`` walks a string from its beginning on every call. Fixed-width bytes do not need to.
    """

    def slicer(wide: Column) -> Slicer:
        def part(start: Column, end: Column) -> Column:
            data = substring(wide, 4 * start + 1, 4 * greatest(end - start, lit(0)))
            return decode(concat(lit(_BYTE_ORDER_MARK), data), _FIXED_WIDTH_ENCODING)

        return part

    return let(encode(text, _FIXED_WIDTH_ENCODING), lambda wide: body(slicer(wide)))


def rewrite(
    text: Column, spans: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    """Put ``replace(span, length)`` in the place of each span, which are sorted by ``start``.

    Spans may overlap; ``length`` is what a span covers beyond those before it.
    """

    def pieces(reached: Column, part: Slicer) -> Column:
        def piece(span: Column, at: Column) -> Column:
            length = reached[at + 1] - greatest(reached[at], span["start"])
            return concat(part(reached[at], span["start"]), replace(span, length))

        rest = part(element_at(reached, -1), F.length(text))
        return concat(array_join(transform(spans, piece), ""), rest)

    ends = _inclusive_scan(
        array_prepend(spans["end"], 0), lambda left, right: greatest(left, right)
    )
    rewritten = let(
        ends, lambda reached: with_slicer(text, lambda part: pieces(reached, part))
    )
    return when(size(spans) > 0, rewritten).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Spans that have a ``kind`` as ``kind:start:end``, joined by commas."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def _inclusive_scan(
    values: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """The inclusive scan of non-negative integers, by merging with ever longer shifts."""

    def widen(partial: Column, level: Column) -> Column:
        shifted = concat(array_repeat(lit(0), F.pow(2, level).cast("int")), partial)
        return zip_with(partial, F.slice(shifted, 1, size(partial)), merge)

    def scan(start: Column) -> Column:
        levels = sequence(lit(0), floor(log2(size(start) + 0.5)))
        return aggregate(levels, start, widen)

    return let(values.cast("array<int>"), scan)
