"""Check global top-k and bottom-k selection against a full ranking of the table."""

import random

import pytest

from riskframe.columns import RISK
from riskframe.dashboard import extremes
from riskframe.dashboard.extremes import select_extreme_rows, explode_sides, rank_sides
from riskframe.operators.rows import create_local_df
from tests.support import collect_tuples

ASCENDING_RISKS = [n / 40 for n in range(4000)]
RISKS = {
    "none": [],
    "few": [10.0, 20.0, 20.0, 30.0, 40.0, 50.0, 60.0],
    "rising": ASCENDING_RISKS,
    "tied": [50.0] * 2000,
    "missing": [None, float("nan"), *ASCENDING_RISKS[:20]] * 2,
}


def records(spark, risks):
    """Create a DataFrame of the given risks with descending IDs that include duplicates and nulls."""
    rows = [(-(n // 2) if n % 7 else None, risk) for n, risk in enumerate(risks)]
    return create_local_df(spark, rows, f"record_id long, {RISK} double")


@pytest.mark.parametrize("case", RISKS)
def test_prefilter_keeps_all_extreme_rows(spark, case):
    df = records(spark, RISKS[case])
    columns = ("side", "position", "record_id", RISK)
    assert collect_tuples(select_extreme_rows(df), *columns) == collect_tuples(
        rank_sides(explode_sides(df)), *columns
    )


def test_prefilter_prunes_most_rows_before_ranking(spark, monkeypatch):
    monkeypatch.setattr(extremes, "rank_sides", lambda candidates, by, k: candidates)
    df = records(spark, random.Random(1).sample(ASCENDING_RISKS, len(ASCENDING_RISKS)))
    assert select_extreme_rows(df).count() < len(ASCENDING_RISKS) / 10
