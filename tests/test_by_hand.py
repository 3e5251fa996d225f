"""Check queries on small synthetic inputs against hand-computed results."""

import random
import time

import pytest

from riskframe.catalog import all_queries
from riskframe.columns import (
    ENRICHED_COLUMNS,
    EXPERIENCE,
    EXPOSURE,
    PERCENT_COLUMNS,
    RISK,
    SALARY,
)
from tests.support import (
    NOON,
    csv_text,
    collect_dicts,
    record,
    collect_tuples,
    write_tables,
)

QUERIES = all_queries()

RECORDS = [
    record(1, automation_risk_score="0.2", avg_salary_usd="40000"),
    record(2, automation_risk_score="0.4", avg_salary_usd="50000.9"),
    record(
        3, job_role="Lawyer", automation_risk_score="0.9", training_hours_needed="10"
    ),
    record(4, batch_id=2, automation_risk_score="1.5", industry=" "),
    record(5, batch_id=2, avg_salary_usd="58k"),
]


def run(spark, data_dir, query_name, **tables):
    return QUERIES[query_name](spark, write_tables(data_dir, **tables))


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("overall_mean_risk", ["mean_risk", "label"], [(50.0, "50.0%")]),
        ("risk_by_domain", ["position", "mean_risk"], [(1, 30.0), (2, 90.0)]),
        ("strategic_roles", ["position", "mean_salary"], [(1, 60000.0), (2, 45000.0)]),
        ("upskilling_roles", ["job_role", "position"], [("Lawyer", 1), ("Nurse", 2)]),
        ("curation_run_report", ["rows_undecided", "quarantine_ratio"], [(1, 0.4)]),
        ("batch_quality_status", ["batch_id", "status"], [(1, "ok"), (2, "critical")]),
        ("ai_dependency_shift", ["pairs", "rising_share"], [(1, 1.0), (2, 1.0)]),
        (
            "quarantine_job_records",
            ["record_id", "failed_rules"],
            [(4, "automation_risk_score,industry"), (5, "avg_salary_usd")],
        ),
        (
            "exposure_risk_agreement",
            ["risk_level", "exposure_level", "domain_share"],
            [
                ("High", "Medium", 1.0),
                ("Low", "Medium", 0.5),
                ("Medium", "Medium", 0.5),
            ],
        ),
    ],
)
def test_query_matches_hand_computed_result(spark, tmp_path, name, columns, expected):
    assert (
        collect_tuples(run(spark, tmp_path, name, job_records=RECORDS), *columns)
        == expected
    )


def test_validates_export_scores_against_bounds_and_exposure_formula(spark, tmp_path):
    # (60 + 30 + 40) / 3 = 43.33
    percents = dict(zip(PERCENT_COLUMNS, (50, 60, 20, 30, 40, 90, 43.33)))
    valid_row = {
        "job_role": "Nurse",
        **dict.fromkeys(ENRICHED_COLUMNS, 1),
        SALARY: 30_000,
        **percents,
    }
    overrides = [
        {},
        {EXPOSURE: 43.34},
        {EXPOSURE: 43.35},
        {RISK: 100.5},
        {SALARY: 1, EXPERIENCE: 15},
    ]
    rows_by_run = {
        "a": [valid_row],
        "b": [valid_row | o for o in overrides],
        "c": [valid_row, valid_row | {RISK: ""}],
    }
    exports = [
        {
            "object_key": f"curated/t/{run_id}/x.csv",
            "written_at": NOON,
            "body": csv_text(rows),
        }
        for run_id, rows in rows_by_run.items()
    ]
    assert collect_tuples(
        run(spark, tmp_path, "check_export_scores", export_files=exports)
    ) == [
        ("curated/t/a/", 1, 0, 0, 0, True),
        ("curated/t/b/", 5, 1, 1, 1, False),
    ]


def test_numbers_with_non_whitespace_control_characters_parse_as_null(spark, tmp_path):
    scores = ["\x010.5", "0.5\x00", "\t.5\r"]
    rows = [record(n, automation_risk_score=score) for n, score in enumerate(scores)]
    typed_df = run(spark, tmp_path, "type_job_records", job_records=rows)
    assert collect_tuples(typed_df, "record_id", "automation_risk_score") == [
        (0, None),
        (1, None),
        (2, 0.5),
    ]


def test_correlations_are_numerically_stable_at_extreme_magnitudes(spark, tmp_path):
    rows = [
        record(
            n,
            job_role=["Nurse", "Lawyer"][n % 2],
            automation_risk_score=f"0.{n}",
            job_demand_index=f"{n}e160",
            job_growth_rate=f"-{n}e307",
            skill_complexity_score=f"{n}e-300",
            ai_dependency_future=f"{n * 3}e29",
        )
        for n in range(8)
    ]
    expected = {
        "job_demand_index": 1,
        "job_growth_rate": -1,
        "skill_complexity_score": 1,
        "ai_dependency_future": 1,
    }
    for row in collect_dicts(
        run(spark, tmp_path, "factor_risk_correlations", job_records=rows)
    ):
        assert row["correlation"] == pytest.approx(expected.get(row["measure"])), row


def test_very_long_titles_one_edit_apart_cluster_quickly(spark, tmp_path):
    title = "".join(random.Random(4).choices("abcdefgh", k=100_000))
    titles = [title, title[:70_000] + title[70_001:], f"xx{title}"]
    rows = [record(n, job_role=role) for n, role in enumerate(titles)]
    start_time = time.monotonic()
    clusters_df = run(spark, tmp_path, "cluster_role_spellings", job_records=rows)
    assert collect_tuples(clusters_df, "cluster_rows") == [(1,), (2,), (2,)]
    assert time.monotonic() - start_time < 60
