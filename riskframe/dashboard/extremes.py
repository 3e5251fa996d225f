"""Select the highest-risk and lowest-risk records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, explode, lit, when

from riskframe.columns import FACTOR_PERCENTS, RISK
from riskframe.operators.ranking import get_top_rows
from riskframe.operators.rows import with_overall

EXTREMES_PER_SIDE = 6
_PRUNING_SAMPLE_SIZE = 1000


def explode_sides(records: DataFrame) -> DataFrame:
    """Explode each record into two rows, with ``side`` set to ``'high'`` and ``'low'``."""
    return records.withColumn("side", explode(lit(["high", "low"])))


def rank_sides(
    candidates: DataFrame, by: Sequence[str] = (), k: int = EXTREMES_PER_SIDE
) -> DataFrame:
    """Return the top ``k`` candidates per group and side, with their rank in ``position``.

    Ties are broken by lowest ``record_id``, then by role and factor values for rows without an ID.
    Results can be merged by unioning them with other candidates and ranking again.
    """
    risk_order = when(col("side") == "high", -col(RISK)).otherwise(col(RISK))
    id_order = (
        [asc_nulls_last("record_id")] if "record_id" in candidates.columns else []
    )
    tiebreakers = (
        name for name in ("job_role", *FACTOR_PERCENTS) if name in candidates.columns
    )
    return get_top_rows(
        candidates, [risk_order, *id_order, *tiebreakers], k, by=[*by, "side"]
    )


def select_extreme_rows(
    records: DataFrame, by: Sequence[str] = (), k: int = EXTREMES_PER_SIDE
) -> DataFrame:
    """Return the ``k`` highest-risk and ``k`` lowest-risk rows per group in a single scan.

    Without grouping keys, thresholds from a small sample prune most rows before the sort.
    """
    candidates = explode_sides(records)
    return rank_sides(
        candidates if by else candidates.where(~_is_outranked(records, k)), by, k
    )


def select_extremes_per_scope(
    curated: DataFrame, k: int = EXTREMES_PER_SIDE
) -> DataFrame:
    """Return the extreme rows per domain, plus an ``'all'`` scope derived from those rows."""
    per_domain = select_extreme_rows(curated, ["domain"], k)
    return rank_sides(with_overall(per_domain, "domain"), ["scope"], k)


def _is_outranked(records: DataFrame, k: int) -> Column:
    """Build a pruning predicate that is true if ``k`` sampled records outrank the candidate."""
    risks = sorted(
        risk for (risk,) in records.select(RISK).dropna().take(_PRUNING_SAMPLE_SIZE)
    )
    if len(risks) <= k:
        return lit(False)
    risk = col(RISK)
    is_high = col("side") == "high"
    return (
        when(is_high, risk < risks[-k]).otherwise(risk > risks[k - 1]).eqNullSafe(True)
    )
