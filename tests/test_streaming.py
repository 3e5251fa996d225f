"""Test each streaming job with out-of-order files, restarts and a replayed batch."""

import re
from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import pytest

from riskframe.catalog import all_queries
from riskframe.sources.store import Commit, TableStore
from riskframe.streaming.queries import land_uploaded_files, stream_match_replies
from riskframe.streaming.replies import get_request_statuses
from riskframe.streaming.uploads import get_landed_records
from tests.awkward import make_edge_case_tables
from tests.support import (
    NOON,
    VALID_CELLS,
    add_file,
    assert_same_rows,
    run_reference_sql,
    csv_text,
    collect_dicts,
    record,
    reply,
    request,
    stopping_before,
    collect_tuples,
    write_tables,
)

STREAMS = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}
NUM_BATCHES = 3
DAY = timedelta(days=1)


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to a table store."""
    captured_plans, original_write = [], Commit._write

    def capture_plan_and_write(commit, df, *partition_by):
        captured_plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write(commit, df, *partition_by)

    monkeypatch.setattr(Commit, "_write", capture_plan_and_write)
    return captured_plans


def write_input_batch(landing_dir, batch_index):
    """Write a batch of edge-case rows, shuffled so duplicates, late rows and replies span files."""
    for table, rows in make_edge_case_tables().items():
        add_file(landing_dir, table, rows[batch_index::NUM_BATCHES])


def delete_checkpoint_commit(output_dir, batch):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    (commits_dir / str(batch)).unlink()
    (commits_dir / f".{batch}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_restarts_and_replays_are_idempotent(spark, awkward_dir, tmp_path, plans, name):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    for batch_index in range(NUM_BATCHES):
        write_input_batch(landing_dir, batch_index)
        result_df = STREAMS[name](spark, str(landing_dir), output=str(output_dir))
        if batch_index == 1:
            delete_checkpoint_commit(output_dir, batch=1)
    assert_same_rows(
        collect_dicts(result_df), run_reference_sql(awkward_dir, name).to_pylist()
    )
    assert plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize("name", ["stream_curate_records", "stream_current_role_risk"])
def test_interrupted_batch_is_recovered_on_restart(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    def run_stream():
        return STREAMS[name](
            spark, str(tmp_path / "landing"), output=str(tmp_path / "output")
        )

    write_input_batch(tmp_path / "landing", 0)
    run_stream()
    write_input_batch(tmp_path / "landing", 1)
    with stopping_before(monkeypatch, "_commits"):
        run_stream()
    write_input_batch(tmp_path / "landing", 2)
    assert_same_rows(
        collect_dicts(run_stream()), run_reference_sql(awkward_dir, name).to_pylist()
    )


def test_request_statuses_track_timeouts_and_accept_arbitrarily_late_replies(
    spark, tmp_path
):
    def ingest_and_get_statuses(**tables):
        landing_dir = write_tables(tmp_path / "landing", **tables)
        output_dir = str(tmp_path / "output")
        stream_match_replies(spark, landing_dir, output=output_dir)
        return collect_tuples(
            get_request_statuses(TableStore(spark, output_dir).tables()),
            "request_id",
            "status",
        )

    first_batch = {
        "model_requests": [request(1), request(2)],
        "model_replies": [reply(1, 2, body="")],
    }
    assert ingest_and_get_statuses(**first_batch) == [(1, "open"), (2, "open")]
    future_requests = [request(3, requested_at=NOON + 900 * DAY)]
    assert ingest_and_get_statuses(model_requests=future_requests) == [
        (1, "timed_out"),
        (2, "failed"),
        (3, "open"),
    ]
    late_replies = [reply(2, 1)]
    assert ingest_and_get_statuses(model_replies=late_replies) == [
        (1, "answered"),
        (2, "failed"),
        (3, "open"),
    ]


def test_uploads_are_deduplicated_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch
):
    def ingest_uploads(**bodies):
        rows = [
            {"object_key": key, "uploaded_at": NOON, "body": b}
            for key, b in bodies.items()
        ]
        landing_dir = write_tables(tmp_path / "landing", raw_uploads=rows)
        return land_uploaded_files(spark, landing_dir, output=str(tmp_path / "output"))

    invalid_row = VALID_CELLS | {"industry": ""}
    at_threshold_csv, over_threshold_csv = (
        csv_text([*[VALID_CELLS] * valid_count, invalid_row]) for valid_count in (4, 3)
    )
    ingest_uploads(
        b=at_threshold_csv, c=at_threshold_csv, held=over_threshold_csv, null=None
    )
    with stopping_before(monkeypatch, "_commits"):
        ingest_uploads(a=at_threshold_csv)
    assert collect_tuples(
        ingest_uploads(
            held2=over_threshold_csv, header=over_threshold_csv.split("\n")[0]
        )
    ) == [
        ("a", "landed", None, 5, 4, 1, 50.0),
        ("b", "duplicate", "a", 5, 0, 0, None),
        ("c", "duplicate", "a", 5, 0, 0, None),
        ("header", "refused", None, 0, 0, 0, None),
        ("held", "held", None, 4, 0, 0, None),
        ("held2", "duplicate", "held", 4, 0, 0, None),
        ("null", "refused", None, 0, 0, 0, None),
    ]
    stored_df = get_landed_records(TableStore(spark, str(tmp_path / "output")).tables())
    expected = [*[("a", "curated")] * 4, ("a", "quarantine")]
    assert collect_tuples(stored_df, "object_key", "destination") == expected


def test_upload_ingestion_matches_batch_curation_rules(spark, data_dir, tmp_path):
    raw_rows = run_reference_sql(data_dir, "read_raw_uploads").to_pylist()
    job_records = [
        record(notes=raw_row.pop("object_key"), **raw_row) for raw_row in raw_rows
    ]
    risks = defaultdict(list)
    row_counts = defaultdict(int)
    for row in job_records:
        row_counts[row["notes"]] += 1
    reference_dir = write_tables(tmp_path, job_records=job_records)
    for row in run_reference_sql(reference_dir, "curated_records").to_pylist():
        risks[row["notes"]].append(row["automation_risk_pct"])

    uploads_df = spark.read.parquet(f"{data_dir}/raw_uploads.parquet")
    first_key_by_body, expected = {}, []
    for _, key, body in collect_tuples(uploads_df, "uploaded_at", "object_key", "body"):
        first_key = first_key_by_body.setdefault(body, key)
        row_count = row_counts[key]
        valid_count = len(risks[key])
        if not row_count:
            expected.append((key, "refused", None, 0, 0, 0, None))
        elif first_key != key:
            expected.append((key, "duplicate", first_key, row_count, 0, 0, None))
        elif 5 * (row_count - valid_count) > row_count:
            expected.append((key, "held", None, row_count, 0, 0, None))
        else:
            mean_risk = pytest.approx(fmean(risks[key]))
            expected.append(
                (
                    key,
                    "landed",
                    None,
                    row_count,
                    valid_count,
                    row_count - valid_count,
                    mean_risk,
                )
            )
    assert collect_tuples(land_uploaded_files(spark, data_dir)) == sorted(expected)
