from riskframe.columns import INPUT_COLUMNS
from riskframe.intake.queries import (
    load_curated_exports,
    read_raw_uploads,
    upload_quality_status,
)
from riskframe.intake.uploads import audit_headers, parse_upload_records
from tests.support import (
    NOON,
    VALID_CELLS,
    assert_same_rows,
    run_reference_sql,
    csv_text,
    collect_dicts,
    frame,
    record,
    collect_tuples,
    write_tables,
)


def test_upload_parsing_ignores_column_order(spark):
    bodies = {
        "doubled": csv_text([VALID_CELLS], [*INPUT_COLUMNS, "industry"]),
        "null": None,
        "reversed": csv_text([VALID_CELLS], INPUT_COLUMNS[::-1]).replace(
            "job_role", "Job_Role"
        ),
        "semicolons": csv_text([VALID_CELLS]).replace(",", ";"),
        "standard": csv_text([VALID_CELLS]),
    }
    rows = [
        {"object_key": key, "uploaded_at": NOON, "body": body}
        for key, body in bodies.items()
    ]
    uploads_df = frame(spark, "raw_uploads", rows)
    assert collect_tuples(
        audit_headers(uploads_df), "object_key", "status", "unknown_columns"
    ) == [
        ("doubled", "refused", 0),
        ("null", "empty", 0),
        ("reversed", "rearranged", 0),
        ("semicolons", "refused", 1),
        ("standard", "standard", 0),
    ]
    assert (
        collect_dicts(parse_upload_records(uploads_df).drop("object_key"))
        == [VALID_CELLS] * 2
    )


def test_upload_quality_status_matches_batch_quality_status(spark, data_dir, tmp_path):
    upload_rows = run_reference_sql(data_dir, "read_raw_uploads").to_pylist()
    object_keys = sorted({row["object_key"] for row in upload_rows})
    job_records = [
        record(batch_id=object_keys.index(row.pop("object_key")), **row)
        for row in upload_rows
    ]
    batch_statuses = run_reference_sql(
        write_tables(tmp_path, job_records=job_records), "batch_quality_status"
    )
    expected = [
        {"object_key": object_keys[row.pop("batch_id")], **row}
        for row in batch_statuses.to_pylist()
    ]
    assert_same_rows(collect_dicts(upload_quality_status(spark, data_dir)), expected)


def test_rejected_files_and_folders_are_reported(spark, awkward_dir, tmp_path, caplog):
    read_raw_uploads(spark, awkward_dir, output=str(tmp_path / "uploads"))
    load_curated_exports(spark, awkward_dir, output=str(tmp_path / "exports"))
    for output_name, query_name, key_column, rejected_statuses in [
        ("uploads", "audit_upload_headers", "object_key", {"empty", "refused"}),
        ("exports", "check_export_folders", "folder", {"no_data", "invalid"}),
    ]:
        audit_rows = run_reference_sql(awkward_dir, query_name).to_pylist()
        expected = [
            (row[key_column], row["status"])
            for row in audit_rows
            if row["status"] in rejected_statuses
        ]
        report_path = str(tmp_path / output_name / "refused")
        assert collect_tuples(
            spark.read.parquet(report_path), key_column, "status"
        ) == sorted(expected)
        assert report_path in caplog.text
