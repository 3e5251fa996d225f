"""Tests for stored tables: idempotency, out-of-order updates and crash recovery."""

from datetime import timedelta

import pytest

from riskframe.curation.cleaning import clean_and_cast_records
from riskframe.curation.records import curate
from riskframe.generation.replies import (
    LATEST_TEXTS_TABLE,
    merge_documents,
    merge_replies,
)
from riskframe.history import queries
from riskframe.history.assessments import (
    CURRENT_TABLE,
    merge_assessments,
    build_risk_level_history,
)
from riskframe.history.queries import replay_fixed_quarantine, roll_back_bad_batches
from riskframe.history.rollback import WITHDRAWN, roll_back_batches
from riskframe.history.store import (
    load_new_batches,
    read_loaded_batch_ids,
    read_stored_curated,
    read_stored_quarantine,
    read_stored_records,
)
from riskframe.quality.anomalies import find_faulty_batches
from riskframe.session import session_settings
from riskframe.sources.store import Commit, TableStore
from riskframe.sources.tables import read_table
from tests.support import (
    NOON,
    VALID_CELLS,
    assert_same_rows,
    run_reference_sql,
    with_read_counter,
    collect_dicts,
    document,
    frame,
    record,
    reply,
    stopping_before,
    collect_tuples,
    write_tables,
)

DAY = timedelta(days=1)


def test_interrupted_load_does_not_lose_or_duplicate_rows(spark, tmp_path, monkeypatch):
    rows = [
        record(1),
        record(1),
        record(2, batch_id=2),
        record(3, batch_id=2, industry=None),
    ]
    store = TableStore(spark, str(tmp_path))
    load_new_batches(store, frame(spark, "job_records", rows[:2]))
    with stopping_before(monkeypatch, "_commits"):
        load_new_batches(store, frame(spark, "job_records", rows))
    assert read_stored_records(store.tables()).count() == 2
    for _ in range(2):
        load_new_batches(store, frame(spark, "job_records", rows))
    expected = [(1, "curated"), (1, "curated"), (2, "curated"), (3, "quarantine")]
    assert (
        collect_tuples(read_stored_records(store.tables()), "record_id", "destination")
        == expected
    )
    assert collect_tuples(read_loaded_batch_ids(store.tables())) == [(1,), (2,)]


def test_quarantine_replay_matches_curating_corrected_records(
    spark, data_dir, tmp_path
):
    quarantined_ids = run_reference_sql(data_dir, "quarantine_job_records")[
        "record_id"
    ].to_pylist()
    fixes_by_id = {record_id: {} for record_id in quarantined_ids}
    fixes_df = read_table(spark, data_dir, "record_fixes")
    for fix in sorted(
        collect_dicts(fixes_df), key=lambda fix: (fix["fixed_at"], fix["fix_id"])
    ):
        if fix["record_id"] in fixes_by_id and fix["column_name"] in VALID_CELLS:
            fixes_by_id[fix["record_id"]][fix["column_name"]] = fix["new_value"]
    raw_rows = collect_dicts(read_table(spark, data_dir, "job_records"))
    fixed_rows = [row | fixes_by_id.get(row["record_id"], {}) for row in raw_rows]
    fixed_dir = write_tables(tmp_path / "fixed", job_records=fixed_rows)
    expected_curated = (
        run_reference_sql(fixed_dir, "curated_records")
        .drop_columns("notes")
        .to_pylist()
    )
    curated_by_id = {row["record_id"]: row for row in expected_curated}
    checked_by_id = {
        row["record_id"]: row
        for row in run_reference_sql(fixed_dir, "checked_records").to_pylist()
    }

    store = TableStore(spark, str(tmp_path / "store"))
    report = collect_tuples(replay_fixed_quarantine(spark, data_dir, output=store.path))
    assert report == [
        (
            record_id,
            len(fixes_by_id[record_id]),
            record_id in curated_by_id,
            checked_by_id[record_id]["job_role"],
            checked_by_id[record_id]["domain"],
            ",".join(checked_by_id[record_id]["unmet"]),
            curated_by_id.get(record_id, {}).get("automation_risk_pct"),
            curated_by_id.get(record_id, {}).get("risk_level"),
        )
        for record_id in sorted(fixes_by_id)
    ]
    assert (
        collect_tuples(replay_fixed_quarantine(spark, data_dir, output=store.path))
        == report
    )
    expected_quarantine = run_reference_sql(fixed_dir, "quarantine_job_records")
    assert_same_rows(
        collect_dicts(read_stored_curated(store.tables()).drop("notes")),
        expected_curated,
    )
    quarantine_df = read_stored_quarantine(store.tables())[
        expected_quarantine.column_names
    ]
    assert_same_rows(collect_dicts(quarantine_df), expected_quarantine.to_pylist())


def test_upsert_overwrites_only_with_newer_valid_assessments(
    spark, tmp_path, monkeypatch
):
    def build_curated_df(*rows):
        return curate(frame(spark, "job_records", rows))

    def upsert(df):
        with store.commit() as commit:
            merge_assessments(commit, df)

    store = TableStore(spark, str(tmp_path))
    upsert(build_curated_df(record(1), record(2), record(3)))
    updates_df = build_curated_df(
        record(4, job_id=1, assessed_at=NOON - DAY),
        record(5, job_id=2, assessed_at=None),
        record(6, job_id=3, assessed_at=NOON + DAY, industry=None),
        record(7),
    )
    with stopping_before(monkeypatch, "_commits"):
        upsert(updates_df)
    for _ in range(2):
        upsert(updates_df)
        current_df = CURRENT_TABLE.read(store.tables())
        assert collect_tuples(current_df, "job_id", "record_id") == [
            (1, 1),
            (2, 5),
            (3, 3),
            (7, 7),
        ]


def test_text_merges_are_order_independent(spark, tmp_path):
    documents_df = frame(
        spark, "recommendation_docs", [document(n, "ancien") for n in (1, 2, 3)]
    )
    replies = [
        reply(1, 1, "été"),
        reply(2, 2, replied_at=NOON - DAY),
        reply(3, 3, status_code=500),
    ]
    store = TableStore(spark, str(tmp_path))
    merge_replies(store, frame(spark, "model_replies", replies))
    merge_documents(store, documents_df)
    merge_replies(store, frame(spark, "model_replies", replies))
    expected = [(1, "été"), (2, "ancien"), (3, "ancien")]
    assert (
        collect_tuples(
            LATEST_TEXTS_TABLE.read(store.tables()), "request_id", "recommendations"
        )
        == expected
    )


def test_rollback_restores_or_removes_jobs_idempotently(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))

    def load(*rows):
        load_new_batches(store, frame(spark, "job_records", rows))
        with store.commit() as commit:
            merge_assessments(commit, read_stored_curated(commit))

    load(record(1, job_id=7, automation_risk_score="0.1"), record(9, job_id=9))
    unaffected_files = read_stored_curated(store.tables()).inputFiles()
    load(
        *(
            record(n, batch_id=2, job_id=job_id)
            for n, job_id in enumerate([7, 8, 9, None], start=2)
        )
    )
    faulty_batches_df = spark.range(2, 3).toDF("batch_id")
    with stopping_before(monkeypatch, "_commits"):
        roll_back_batches(store, faulty_batches_df)
    assert read_stored_curated(store.tables()).count() == 6
    for _ in range(2):
        assert collect_tuples(roll_back_batches(store, faulty_batches_df)) == [
            (7, "restored", 2, 50.0, 1, NOON, 10.0, "Low"),
            (8, "removed", 3, 50.0, None, None, None, None),
        ]
        tables = store.tables()
        assert collect_tuples(CURRENT_TABLE.read(tables), "job_id", "record_id") == [
            (7, 1),
            (9, 9),
        ]
        assert collect_tuples(read_stored_curated(tables), "record_id") == [(1,), (9,)]
        assert collect_tuples(tables.read(WITHDRAWN)) == [(2,)]
        assert set(unaffected_files) <= set(read_stored_curated(tables).inputFiles())


@pytest.fixture
def deliveries(tmp_path):
    """Write synthetic batches with quality issues: 2 and 3 are critical, and 4 has drifted."""
    rows = [record(n) for n in range(100, 400)]
    rows += [record(1, batch_id=2, job_id=100, assessed_at=NOON + DAY)] * 2
    rows += [
        record(2, batch_id=2, job_id=None),
        record(3, batch_id=2, avg_salary_usd="180000.5"),
    ]
    rows += [
        record(4, batch_id=3, job_role=None),
        record(5, batch_id=3, avg_salary_usd="n/a"),
    ]
    rows += [record(6, batch_id=4, automation_risk_score="0.9", assessed_at=None)] * 30
    # A 20% rejection rate only triggers a warning.
    rows += [record(7, batch_id=5, avg_salary_usd="30000.5")] * 4
    rows += [
        record(8, batch_id=5, industry=" "),
        record(9, batch_id=None, industry=None),
    ]
    return write_tables(tmp_path / "data", parts=3, job_records=rows)


def test_faulty_batch_detection_matches_for_loaded_and_raw_data(
    spark, either_size, deliveries, tmp_path
):
    store = TableStore(spark, str(tmp_path / "store"))
    report = collect_tuples(roll_back_bad_batches(spark, deliveries, output=store.path))
    assert report == [
        (6, "removed", 6, 90.0, None, None, None, None),
        (100, "restored", 1, 50.0, 100, NOON, 50.0, "Medium"),
    ]
    raw_faulty_batches = collect_tuples(
        find_faulty_batches(read_table(spark, deliveries, "job_records"))
    )
    assert (
        collect_tuples(store.tables().read(WITHDRAWN))
        == raw_faulty_batches
        == [(None,), (2,), (3,), (4,)]
    )
    assert (
        collect_tuples(roll_back_bad_batches(spark, deliveries, output=store.path))
        == report
    )


def test_initial_rollback_scans_input_once(spark, deliveries, monkeypatch):
    raw_df = read_table(spark, deliveries, "job_records")
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        queries, "read_table", lambda *_: with_read_counter(raw_df, rows_read)
    )
    assert roll_back_bad_batches(spark, deliveries).count() == 2
    assert rows_read.value == raw_df.count()


def test_typed_records_are_not_parsed_again(spark, deliveries, tmp_path):
    raw_df = read_table(spark, deliveries, "job_records")
    clean_and_cast_records(raw_df).write.parquet(str(tmp_path / "typed"))
    curated_df = curate(spark.read.parquet(str(tmp_path / "typed")))
    assert "RLIKE" not in curated_df._jdf.queryExecution().sparkPlan().toString()
    assert collect_tuples(curated_df) == collect_tuples(curate(raw_df))


def test_rollback_scan_short_circuits_on_first_match(spark, tmp_path, monkeypatch):
    rows = [record(n, batch_id=n % 3) for n in range(120)]
    store = TableStore(spark, str(tmp_path))
    load_new_batches(store, frame(spark, "job_records", rows).repartition(4))
    with store.commit() as commit:
        merge_assessments(commit, read_stored_curated(commit))
    rows_read = spark.sparkContext.accumulator(0)
    original_rewrite = Commit.rewrite

    def rewrite_with_counter(commit, name, change):
        original_rewrite(
            commit, name, lambda df: change(with_read_counter(df, rows_read))
        )

    monkeypatch.setattr(Commit, "rewrite", rewrite_with_counter)
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        assert roll_back_batches(store, spark.range(1).toDF("batch_id")).count() == 40
    assert len(rows) <= rows_read.value < 2 * len(rows)


def test_risk_level_history_handles_job_spanning_all_partitions(spark, as_if_huge):
    scores = ["0.1"] * 70 + ["0.9"] + ["0.1"] * 29
    rows = [
        record(n, job_id=1, assessed_at=NOON + n * DAY, automation_risk_score=score)
        for n, score in enumerate(scores)
    ]
    assert collect_tuples(
        build_risk_level_history(curate(frame(spark, "job_records", rows)))
    ) == [
        (1, 1, "Low", None, NOON, NOON + 70 * DAY, 70),
        (1, 2, "High", "Low", NOON + 70 * DAY, NOON + 71 * DAY, 1),
        (1, 3, "Low", "High", NOON + 71 * DAY, None, 29),
    ]
