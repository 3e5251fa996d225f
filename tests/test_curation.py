from types import SimpleNamespace

import pytest

from riskframe.columns import EXPOSURE, RISK
from riskframe.curation.metrics import compute_run_metrics
from riskframe.curation.publishing import publish_table
from riskframe.curation.queries import curation_run_report, quarantine_job_records
from riskframe.curation.records import validate_records, curate, select_quarantined_rows
from riskframe.curation.resends import deduplicate_assessments
from riskframe.curation.spec import CurationSpec
from riskframe.session import CHECKPOINT_SETTING, ensure_shared_folder
from tests.support import (
    assert_same_rows,
    collect_dicts,
    frame,
    record,
    collect_tuples,
    write_tables,
)

VALID_CASES = [
    ({}, {"domain": "Healthcare", RISK: 50.0, "risk_level": "Medium", EXPOSURE: 43.33}),
    ({"job_role": " NURSE "}, {"job_role": "NURSE", "domain": "Healthcare"}),
    ({"job_role": "\tNurse"}, {"job_role": "\tNurse", "domain": "Other"}),
    ({"job_role": "NA"}, {"job_role": "NA", "domain": "Other"}),
    ({"ai_tool_availability": None}, {"ai_tool_availability": "Unknown"}),
    ({"ai_tool_availability": "  "}, {"ai_tool_availability": "Unknown"}),
    ({"automation_risk_score": "0.3"}, {"risk_level": "Low"}),
    ({"automation_risk_score": "0.30004"}, {RISK: 30.0, "risk_level": "Medium"}),
    ({"automation_risk_score": "0.7"}, {"risk_level": "Medium"}),
    ({"automation_risk_score": "1"}, {RISK: 100.0, "risk_level": "High"}),
    ({"avg_salary_usd": "1.8e5"}, {"avg_salary_usd": 180_000}),
    ({"experience_required_years": "13.9"}, {"experience_required_years": 13}),
    ({"training_hours_needed": "-5.5"}, {"training_hours_needed": -5}),
    ({"training_hours_needed": "NaN"}, {"training_hours_needed": None}),
]
REJECTED_CASES = [
    ({"job_role": None}, "job_role", False),
    ({"industry": "  ", "education_level": ""}, "education_level,industry", False),
    ({"automation_risk_score": "1.01"}, "automation_risk_score", False),
    ({"automation_risk_score": "NaN"}, "automation_risk_score", False),
    ({"automation_risk_score": None}, "automation_risk_score", True),
    ({"automation_risk_score": "0,5"}, "automation_risk_score", True),
    ({"avg_salary_usd": "29999.99"}, "avg_salary_usd", False),
    ({"avg_salary_usd": None, "job_role": ""}, "avg_salary_usd,job_role", False),
    ({"experience_required_years": "14.5"}, "experience_required_years", False),
]


def raw(spark, row_overrides):
    return frame(
        spark,
        "job_records",
        [record(n, **overrides) for n, overrides in enumerate(row_overrides)],
    )


def test_valid_records_are_cleaned_and_scored(spark):
    rows = collect_dicts(
        curate(raw(spark, (overrides for overrides, _ in VALID_CASES))).orderBy(
            "record_id"
        )
    )
    for row, (_, expected) in zip(rows, VALID_CASES, strict=True):
        assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize("keep_undecided", [True, False])
def test_rejected_records_list_failed_rules(spark, keep_undecided):
    raw_df = raw(spark, (overrides for overrides, _, _ in REJECTED_CASES))
    quarantine_df = select_quarantined_rows(
        validate_records(raw_df), keep_undecided=keep_undecided
    )
    assert curate(raw_df).isEmpty()
    assert collect_tuples(quarantine_df, "record_id", "failed_rules", "undecided") == [
        (record_id, failed_rules, undecided)
        for record_id, (_, failed_rules, undecided) in enumerate(REJECTED_CASES)
        if keep_undecided or not undecided
    ]


def test_spec_overrides_bounds_risk_thresholds_and_taxonomy(spark):
    spec = CurationSpec(cuts=(0.1, 0.2), taxonomy={"Care": ["Nurse"]})
    raw_df = raw(spark, [{"avg_salary_usd": "10"}])
    curated_df = curate(raw_df, spec.with_bounds(avg_salary_usd=(0, 10)))
    assert collect_tuples(curated_df, "domain", "risk_level") == [("Care", "High")]
    with pytest.raises(ValueError, match="cuts"):
        CurationSpec(cuts=(0.7, 0.3))


@pytest.mark.parametrize(
    ("rejects", "status"),
    [(10, "ok"), (11, "warning"), (20, "warning"), (21, "critical")],
)
def test_alerts_only_when_quarantine_ratio_exceeds_threshold(spark, rejects, status):
    raw_df = raw(spark, [{"industry": None}] * rejects + [{}] * (100 - rejects))
    assert compute_run_metrics(validate_records(raw_df)).first().status == status


def test_prints_run_report_and_writes_quarantine(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path / "data", job_records=[record(1), record(2, avg_salary_usd="")]
    )
    curation_run_report(spark, input_dir)
    assert (
        "rows_input=2\nrows_curated=1\nrows_quarantine=1\n" in capsys.readouterr().out
    )
    quarantine_job_records(spark, input_dir, output=str(tmp_path / "out"))
    quarantine_df = spark.read.csv(str(tmp_path / "out"), header=True)
    assert collect_tuples(quarantine_df, "record_id", "failed_rules") == [
        ("2", "avg_salary_usd")
    ]


def test_deduplication_requires_exact_match(spark):
    rows = [
        *[record(5, job_id=1, batch_id=9), record(3, job_id=1), record(3, job_id=1)],
        *[record(6, job_id=1, notes=""), record(7, job_id=1, job_role="Nurse ")],
        *[record(8, job_id=None), record(8, job_id=None), record(9, job_id=None)],
    ]
    deduplicated_df = deduplicate_assessments(frame(spark, "job_records", rows))
    expected = [(3, 1, 2, 3), (6, 1, 1, 1), (7, 1, 1, 1), (8, 1, 1, 2), (9, 1, 1, 1)]
    assert (
        collect_tuples(deduplicated_df, "record_id", "batch_id", "deliveries", "copies")
        == expected
    )


def test_publish_overwrites_table_partitioned_by_domain(spark, tmp_path):
    path = str(tmp_path / "table")
    publish_table(curate(raw(spark, [{"job_role": "Teacher"}])), "jobs", path)
    curated_df = curate(
        raw(spark, [{}, {"job_role": "Lawyer", "notes": " two\nlines "}])
    )
    assert_same_rows(
        collect_dicts(publish_table(curated_df, "jobs", path)),
        collect_dicts(curated_df),
    )
    legal_df = spark.sql(
        "SELECT job_role FROM jobs WHERE domain = 'Legal & Compliance'"
    )
    assert collect_tuples(legal_df) == [("Lawyer",)]
    assert len(list((tmp_path / "table").glob("domain=*"))) == 2
    with pytest.raises(ValueError, match="risk_level"):
        publish_table(curated_df.drop("risk_level"), "jobs", path)


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    fake_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=fake_context, conf={CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert (
        [ensure_shared_folder(configured_spark)]
        == checkpoint_dirs
        == ["hdfs:///shared"]
    )
