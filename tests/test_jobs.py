"""End-to-end tests for the batch jobs and their CLI."""

import csv
import json
import shutil

import pytest

from riskframe.catalog import all_queries
from riskframe.cli import main
from riskframe.columns import ENRICHED_COLUMNS, PERCENT_COLUMNS
from riskframe.generation.service import ModelService
from riskframe.generation.stand_in import STUB_SERVICE, stand_in_model
from riskframe.plans.curate import read_finished_run, run_curation
from riskframe.plans.dashboard import run_dashboard
from riskframe.plans.recommend import run_advice_table, run_recommendation
from riskframe.plans.refresh import run_refresh
from riskframe.session import RESULTS_SETTING, session_settings, ensure_shared_folder
from riskframe.sources import files, record_files
from riskframe.sources.csv_files import write_csv
from riskframe.sources.record_files import read_curated
from tests.support import (
    VALID_CELLS,
    with_read_counter,
    csv_text,
    frame,
    record,
    stopping_before,
    collect_tuples,
)

UPLOAD = [
    VALID_CELLS | {"job_role": "Éducateur", "automation_risk_score": "0.1"},
    VALID_CELLS | {"job_role": "Lawyer", "ai_tool_availability": ""},
    VALID_CELLS | {"avg_salary_usd": "12"},
    VALID_CELLS | {"avg_salary_usd": "n/a"},
]


@pytest.fixture
def raw(tmp_path):
    """Write a raw CSV upload without the IDs and timestamps that a loader would add."""
    (tmp_path / "raw.csv").write_text(csv_text(UPLOAD))
    return str(tmp_path / "raw.csv")


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "curated"), str(tmp_path / "quarantine")


def test_cli_runs_pipeline_from_raw_csv_to_advice(
    spark, tmp_path, raw, folders, capsys
):
    curated_dir, quarantine_dir = folders
    response_path = tmp_path / "answer.json"
    model = "riskframe.generation.stand_in:stand_in_model"
    main(["curate", raw, curated_dir, quarantine_dir, "--drop-undecided"])
    main(["recommend", curated_dir, str(response_path), "--model", model])
    main(["advice", str(response_path), str(tmp_path / "advice")])
    main(["dashboard", curated_dir, str(tmp_path / "dashboard"), "--role", "Lawyer"])

    expected_counters = {
        "rows_input=4",
        "rows_curated=2",
        "rows_quarantine=2",
        "unknown_ai_tool=1",
    }
    assert expected_counters <= set(capsys.readouterr().out.splitlines())
    assert collect_tuples(
        spark.read.csv(quarantine_dir, header=True), "avg_salary_usd"
    ) == [("12.0",)]
    assert (
        json.loads(response_path.read_text())["recommendations"].splitlines()[1]
        == "Lawyer : à revoir"
    )
    assert spark.read.parquet(str(tmp_path / "advice")).count() == 4
    views_df = spark.read.parquet(str(tmp_path / "dashboard/views"))
    mean_risk_df = views_df.where("view_name = 'overall_mean_risk'")
    assert collect_tuples(mean_risk_df, "row_count", "label") == [(2, "30.0%")]


@pytest.mark.parametrize("file_format", ["standard-csv", "parquet"])
def test_cli_supports_alternative_file_formats(
    spark, tmp_path, raw, folders, file_format
):
    response_path = tmp_path / "answer.json"
    input_args = ["--input-format", file_format]
    main(["curate", raw, *folders, "--output-format", file_format])
    main(
        [
            "recommend",
            folders[0],
            str(response_path),
            "--model",
            "stand-in",
            *input_args,
        ]
    )
    main(
        [
            "dashboard",
            folders[0],
            str(tmp_path),
            *input_args,
            "--output-format",
            "standard-csv",
        ]
    )
    assert "Éducateur : à revoir" in response_path.read_text()
    lines_per_file = (
        path.read_text().splitlines() for path in tmp_path.glob("views/*.csv")
    )
    assert (
        len(
            {
                row["view_name"]
                for lines in lines_per_file
                for row in csv.DictReader(lines)
            }
        )
        == 8
    )


def test_curation_does_not_cache_or_leave_temp_tables(spark, raw, folders, monkeypatch):
    for method in ("persist", "cache"):
        monkeypatch.setattr(type(spark.range(1)), method, None)
    assert run_curation(spark, raw, *folders)["status"] == "critical"
    assert files.list_names(spark, f"{ensure_shared_folder(spark)}/checked-*") == []


def test_results_default_to_configured_results_dir(spark, sample_dir, tmp_path):
    with session_settings(spark, {RESULTS_SETTING: str(tmp_path)}):
        result_files = all_queries()["parse_recommendation_docs"](
            spark, sample_dir
        ).inputFiles()
    assert result_files and all(str(tmp_path) in path for path in result_files)


def test_role_containing_delimiter_retains_metrics(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        csv_text([VALID_CELLS | {"job_role": "Clerk ; Records"}])
    )
    advice_df = run_refresh(
        spark, str(tmp_path / "raw.csv"), str(tmp_path / "out"), STUB_SERVICE
    )
    expected = [("Clerk ; Records", 1, 50.0)] * 2
    assert (
        collect_tuples(advice_df, "job_role", "role_rows", "role_mean_risk") == expected
    )


def test_cli_lists_queries_and_writes_results(spark, sample_dir, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    main(["query", "risk_by_domain", sample_dir, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10


@pytest.mark.parametrize("count", [0, 2, 4])
def test_curate_command_requires_exactly_three_paths(count):
    with pytest.raises(SystemExit):
        main(["curate", *"abcd"[:count]])


def test_curation_rejects_overlapping_input_and_output_paths(spark, tmp_path, raw):
    with pytest.raises(ValueError, match="overlap"):
        run_curation(
            spark, raw, f"file://{tmp_path}/", str(tmp_path.with_name("elsewhere"))
        )


def test_rerun_after_interruption_produces_consistent_outputs(
    spark, raw, folders, monkeypatch
):
    run_curation(spark, raw, *folders)
    first_run = read_finished_run(spark, *folders)
    with stopping_before(monkeypatch, "curated/_RUN"):
        run_curation(spark, raw, *folders)
    assert read_finished_run(spark, *folders) is None
    run_curation(spark, raw, *folders)
    assert read_finished_run(spark, *folders)["run_id"] != first_run["run_id"]
    assert read_curated(spark, folders[0]).count() == first_run["rows_curated"] == 2


def test_legacy_schema_overwrites_dashboard_with_four_views(spark, tmp_path):
    def get_view_names(enriched_columns):
        numeric_fields = dict.fromkeys((*PERCENT_COLUMNS, *enriched_columns), "7")
        source_path = tmp_path / f"{len(enriched_columns)}.csv"
        source_path.write_text(
            csv_text([{"job_role": "Nurse", "industry": "Health", **numeric_fields}])
        )
        views_df = run_dashboard(spark, str(source_path), str(tmp_path / "dashboard"))
        assert ("risk_by_domain", "Health") in collect_tuples(
            views_df, "view_name", "item"
        )
        return set(collect_tuples(views_df, "view_name"))

    assert len(get_view_names(ENRICHED_COLUMNS)) == 8
    assert (
        len(
            get_view_names(
                [name for name in ENRICHED_COLUMNS if name != "job_growth_rate"]
            )
        )
        == 4
    )


def test_missing_recommendations_log_warning_and_return_empty_advice(
    spark, tmp_path, caplog
):
    assert run_advice_table(
        spark, str(tmp_path / "absent"), str(tmp_path / "advice")
    ).isEmpty()
    assert "No stored recommendations" in caplog.text


def test_refresh_resumes_after_interruptions_and_reuses_stored_response(
    spark, tmp_path, raw, monkeypatch
):
    requests = []
    service = ModelService(
        lambda request: requests.append(request) or stand_in_model(request), "m"
    )
    output_dir = tmp_path / "out"

    def list_curated_files():
        return set(output_dir.glob("*/curated/part-*"))

    def interrupt_before(*markers):
        for marker in markers:
            with stopping_before(monkeypatch, marker):
                run_refresh(spark, raw, str(output_dir), service)

    interrupt_before("_RUN", "recommendations.json")
    files_before = list_curated_files()
    # The run was interrupted before the response was persisted, so expect exactly one more call.
    requests.clear()
    interrupt_before("_DASHBOARD_DONE", "_ADVICE_DONE", "_LATEST")
    advice_df = run_refresh(spark, raw, str(output_dir), service)
    assert (len(requests), list_curated_files()) == (1, files_before)
    assert collect_tuples(advice_df, "item_no", "job_role", "role_mean_risk") == [
        (1, "Lawyer", 50.0),
        (2, "Éducateur", 10.0),
        (3, "Éducateur", 10.0),
        (4, "Lawyer", 50.0),
    ]

    (tmp_path / "raw.csv").write_text(csv_text(UPLOAD[:1]))
    assert (
        collect_tuples(run_refresh(spark, raw, str(output_dir), service), "job_role")
        == [("Éducateur",)] * 2
    )
    assert len(requests) == 2


def test_refresh_parses_each_csv_record_once(spark, tmp_path, raw, monkeypatch):
    rows_parsed = spark.sparkContext.accumulator(0)
    original_read = record_files.read_layouts
    monkeypatch.setattr(
        record_files,
        "read_layouts",
        lambda *args: [
            with_read_counter(df, rows_parsed) for df in original_read(*args)
        ],
    )
    assert run_refresh(spark, raw, str(tmp_path / "out"), STUB_SERVICE).count() == 4
    assert rows_parsed.value == len(UPLOAD)


def test_refresh_resumes_when_checked_records_are_missing(
    spark, tmp_path, raw, monkeypatch
):
    output_dir = tmp_path / "out"
    with stopping_before(monkeypatch, "recommendations.json"):
        run_refresh(spark, raw, str(output_dir), STUB_SERVICE)
    [checked_dir] = output_dir.glob("run-*/checked")
    shutil.rmtree(checked_dir)
    advice_df = run_refresh(spark, raw, str(output_dir), STUB_SERVICE)
    expected = [("Lawyer", 50.0)] * 2 + [("Éducateur", 10.0)] * 2
    assert collect_tuples(advice_df, "job_role", "role_mean_risk") == expected


@pytest.mark.parametrize("count", [0, 2, 8])
def test_refresh_matches_standalone_jobs_on_edge_cases(spark, tmp_path, count):
    # Synthetic records with deliberately missing, duplicate and malformed values.
    rows = [
        record(1, job_role=None),
        record(2, industry=""),
        record(3),
        record(3),
        record(None, job_role="Lawyer"),
        record(
            10, job_role="Doctor", job_demand_index="NaN", training_hours_needed="1e12"
        ),
        record(
            5, job_role='Clerk, "senior"', notes="two\nlines", avg_salary_usd="60000.9"
        ),
        record(6, automation_risk_score="1", ai_dependency_future="n/a"),
    ]
    write_csv(frame(spark, "job_records", rows[:count]), str(tmp_path / "raw"))
    run_refresh(spark, str(tmp_path / "raw"), str(tmp_path / "out"), STUB_SERVICE)
    [run_dir], standalone_dir = tmp_path.glob("out/run-*"), tmp_path / "alone"
    run_recommendation(
        spark,
        str(run_dir / "curated"),
        str(standalone_dir / "answer.json"),
        STUB_SERVICE,
    )
    run_dashboard(spark, str(run_dir / "curated"), str(standalone_dir / "dashboard"))

    assert (run_dir / "recommendations.json").read_bytes() == (
        standalone_dir / "answer.json"
    ).read_bytes()
    for table in ("dashboard/views", "dashboard/roles"):
        actual_df, expected_df = (
            spark.read.parquet(str(folder / table))
            for folder in (run_dir, standalone_dir)
        )
        assert (actual_df.dtypes, collect_tuples(actual_df)) == (
            expected_df.dtypes,
            collect_tuples(expected_df),
        )
