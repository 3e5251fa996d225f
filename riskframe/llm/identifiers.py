"""Direct identifiers of people in text, found with built-in expressions alone."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from riskframe.llm.spans import find_all, let

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"


class IdentifierKind(NamedTuple):
    """A kind of identifier. Texts without ``hint`` are not searched for it."""

    name: str
    pattern: str
    hint: str = ""
    is_valid: Callable[[Column], Column] = isnotnull
    normal_form: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add(total: Column, place: Column) -> Column:
            digit = substring(digits, -place, 1).cast("int") * (2 - place % 2)
            return total + when(digit > 9, digit - 9).otherwise(digit)

        total = aggregate(sequence(lit(1), length(digits)), lit(0), add)
        return when(length(digits).between(12, 19), total % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# Possessive repeats and look-behinds change no match. They keep Java's matcher linear, and off the
# stack, on long runs of letters or digits.
BASE_KINDS = (
    IdentifierKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    IdentifierKind(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_ipv4_address
    ),
    IdentifierKind(
        "card", r"[0-9](?:[ -]?[0-9])++", "", _is_card_number, _extract_digits
    ),
    IdentifierKind(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone_number, _extract_digits
    ),
)


def build_protected_kind(names: Sequence[str]) -> IdentifierKind:
    """The kind ``protected``: any of some words or phrases, as whole words in any case."""
    choices = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
    return IdentifierKind(
        "protected", rf"(?iu)(?<!{TERM_CHARACTER})(?:{choices})(?!{TERM_CHARACTER})"
    )


def find_identifier_spans(
    text: Column, kinds: Sequence[IdentifierKind] = BASE_KINDS
) -> Column:
    """The valid matches of each kind, sorted by start and then in the order of ``kinds``.

    A span has ``start``, ``rank`` (of its kind), ``end``, ``kind`` and the ``entity`` it names.
    A match that fails its check is dropped whole. Different kinds may overlap. Null text has none.
    """

    def of_kind(rank: int, kind: IdentifierKind) -> Column:
        def describe(match: Column) -> Column:
            return struct(
                match["start"].alias("start"),
                lit(rank).alias("rank"),
                match["end"].alias("end"),
                lit(kind.name).alias("kind"),
                concat(lit(f"{kind.name}:"), kind.normal_form(match["value"])).alias(
                    "entity"
                ),
            )

        valid = F.filter(
            find_all(text, kind.pattern), lambda match: kind.is_valid(match["value"])
        )
        return when(text.contains(kind.hint), transform(valid, describe)).otherwise(
            array()
        )

    return sort_array(concat(*(of_kind(rank, kind) for rank, kind in enumerate(kinds))))
