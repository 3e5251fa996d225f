"""Parse, round and format numbers, with the same results whether ANSI mode is on or off."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnan, lit, rint, when

from riskframe.functions.reuse import built_once

_NUMBER_PATTERN = (
    r"\s*+(?:[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|Infinity)|NaN)\s*+"
)
_TIE_DECIMALS = 6


def parse_number(text: Column) -> Column:
    """Parse a decimal number, ``NaN`` or ``Infinity``, returning null for any other text.

    A plain cast would also accept Java literals, parsing ``5d`` (e.g. five days) as 5, and would
    trim control characters. Strings of only digits and dots cast correctly and are matched first.
    """
    return when(
        text.rlike(rf"\A(?:[0-9.]++|{_NUMBER_PATTERN})\z"), text.try_cast("double")
    )


@built_once
def parsed_columns(names: Sequence[str]) -> dict[str, Column]:
    """Map each column name to its ``parse_number`` expression, for use with ``withColumns``."""
    return {name: parse_number(col(name)) for name in names}


def round_to_hundredths(value: Column) -> Column:
    """Round half up to two decimals, exactly as ``F.round(value, 2)`` does for a percentage.

    ``F.round`` converts each double to a ``BigDecimal`` via a string. Only values close to a
    tie need that; all others use plain floating-point arithmetic.
    """
    scaled = value * 100.0
    nearest = rint(scaled) + 0.0
    return when(F.abs(scaled - nearest) < 0.499, nearest / 100.0).otherwise(
        F.round(value, 2)
    )


def to_hundredths(percentage: Column) -> Column:
    """Convert a two-decimal percentage to integer hundredths for exact sums and differences."""
    return rint(percentage * 100.0).cast("bigint")


def truncate_to_int(value: Column) -> Column:
    """Truncate toward zero, returning null for NaN and on 32-bit overflow."""
    return value.try_cast("int")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value.cast("double")) <= sys.float_info.max


def round_for_comparison(value: Column | str) -> Column:
    """Round a mean or distance so that floating-point summation order does not affect ties."""
    return F.round(value, _TIE_DECIMALS)


def format_measure_label(value: Column, decimals: int, suffix: str) -> Column:
    """Format a chart label such as ``57.3%`` or ``120 h``, rounding half to even."""
    scale = 10**decimals
    rounded = (rint(value * scale) / scale).try_cast(f"decimal(38, {decimals})")
    return concat(rounded.cast("string"), lit(suffix))
