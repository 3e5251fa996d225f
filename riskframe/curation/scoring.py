"""Derive percentage and risk level columns for valid records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from riskframe.columns import (
    ANALYTICAL,
    EXPOSURE,
    FACTORS,
    PHYSICAL,
    REPETITION,
    RISK,
    RISK_SCORE,
    INTEGER_COLUMNS,
    Factor,
)
from riskframe.curation.spec import RISK_LEVELS, SCORE_THRESHOLDS
from riskframe.functions.numbers import round_to_hundredths, truncate_to_int
from riskframe.functions.reuse import built_once

EXPOSURE_FACTORS = (REPETITION, PHYSICAL, ANALYTICAL)


def classify_level(value: Column, cuts: tuple[float, float]) -> Column:
    """Classify ``value`` as ``'Low'``, ``'Medium'`` or ``'High'``.

    ``cuts`` holds the inclusive upper bounds for ``'Low'`` and ``'Medium'``.
    """
    low, medium, high = RISK_LEVELS
    return when(value <= cuts[0], low).when(value <= cuts[1], medium).otherwise(high)


def risk_percent(df: DataFrame) -> DataFrame:
    """Add the risk score as a percentage with two decimals."""
    return df.withColumn(RISK, _mean_percent(RISK_SCORE))


def risk_band(df: DataFrame, cuts: tuple[float, float] = SCORE_THRESHOLDS) -> DataFrame:
    """Add ``risk_level`` from the unrounded score: 0.30004 shows as 30.0 but is ``'Medium'``."""
    return df.withColumn("risk_level", classify_level(col(RISK_SCORE), cuts))


def factor_percents(df: DataFrame, factors: Sequence[Factor] = FACTORS) -> DataFrame:
    """Add each factor as a percentage with two decimals."""
    return df.withColumns(
        {factor.percent: _mean_percent(factor.score) for factor in factors}
    )


def exposure_score(
    df: DataFrame, factors: Sequence[Factor] = EXPOSURE_FACTORS
) -> DataFrame:
    """Add exposure as the mean of the unrounded factor percentages, rounded to two decimals."""
    return df.withColumn(EXPOSURE, _mean_percent(*(factor.score for factor in factors)))


def truncate_integers(
    df: DataFrame, columns: Sequence[str] = INTEGER_COLUMNS
) -> DataFrame:
    """Truncate measures to integers. Runs after validation, so 14.5 years is still out of range."""
    return df.withColumns({name: truncate_to_int(col(name)) for name in columns})


def derive_scores(
    typed_df: DataFrame, cuts: tuple[float, float] = SCORE_THRESHOLDS
) -> DataFrame:
    """Add the seven percentage columns and the risk level."""
    return (
        typed_df.transform(risk_percent)
        .transform(risk_band, cuts)
        .transform(factor_percents)
        .transform(exposure_score)
    )


def score_records(
    valid_df: DataFrame, cuts: tuple[float, float] = SCORE_THRESHOLDS
) -> DataFrame:
    """Add all derived columns to typed, valid records, and truncate the integer columns."""
    return truncate_integers(derive_scores(valid_df, cuts))


@built_once
def _mean_percent(*scores: str) -> Column:
    first, *rest = (col(score) * 100.0 for score in scores)
    return round_to_hundredths(sum(rest, first) / len(scores) if rest else first)
