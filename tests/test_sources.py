import csv
import gzip
import json
import random
import uuid

import pytest
from pyspark.errors import SparkRuntimeException

from riskframe.advice.parsing import decode_documents
from riskframe.columns import INPUT_COLUMNS, PERCENT_COLUMNS, RISK
from riskframe.curation.records import curate
from riskframe.session import session_settings
from riskframe.sources.csv_files import write_csv
from riskframe.sources.record_files import (
    FILE_FORMATS,
    get_common_columns,
    read_curated,
    read_raw,
    write_files,
)
from riskframe.sources.responses import read_answer, read_responses, write_answer
from tests.support import (
    VALID_CELLS,
    assert_same_rows,
    csv_text,
    collect_dicts,
    frame,
    record,
    collect_tuples,
)

OLD_LAYOUT = {
    "job_role": "Nurse",
    "industry": "Health",
    **dict.fromkeys(PERCENT_COLUMNS, "50"),
}


def make_special_char_records(spark, line_breaks):
    """Build curated records with random job roles and notes made of CSV edge-case characters."""
    rng = random.Random(1)

    def make_random_text():
        return "".join(
            rng.choices("a \t\"\\,#é🦾\xa0'" + line_breaks, k=rng.randint(1, 6))
        )

    rows = [
        record(n, job_role=f"\t{make_random_text()}", notes=make_random_text())
        for n in range(2000)
    ]
    return curate(frame(spark, "job_records", rows)).repartition(3)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
@pytest.mark.parametrize("breaks", ["", "\n\r"])
def test_curated_files_round_trip(spark, tmp_path, breaks, file_format):
    curated_df = make_special_char_records(spark, breaks)
    write_files(curated_df, str(tmp_path), file_format)
    stored_df = read_curated(spark, str(tmp_path), file_format)
    assert stored_df.dtypes == curated_df.dtypes
    assert_same_rows(collect_dicts(stored_df), collect_dicts(curated_df))


def test_standard_csv_round_trips_through_python_csv_reader(spark, tmp_path):
    curated_df = make_special_char_records(spark, "\n\r")
    rows = []
    write_files(curated_df, str(tmp_path), "standard-csv")
    for part_path in tmp_path.glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += [
                (row["job_role"], row["notes"]) for row in csv.DictReader(csv_file)
            ]
    assert sorted(rows) == collect_tuples(curated_df, "job_role", "notes")


def test_multiline_value_keeps_files_splittable_and_independently_readable(
    spark, tmp_path
):
    rows = [record(n, notes="two\nlines" if n == 500 else "one") for n in range(1000)]
    write_csv(
        curate(frame(spark, "job_records", rows)).coalesce(1), str(tmp_path / "curated")
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert read_curated(spark, str(tmp_path / "curated")).rdd.getNumPartitions() > 8
    notes = []
    for part_path in (tmp_path / "curated").glob("*.csv"):
        (tmp_path / "copy.csv").write_bytes(part_path.read_bytes())
        notes += collect_tuples(
            read_curated(spark, str(tmp_path / "copy.csv")), "notes"
        )
    assert sorted(notes) == [("one",)] * 999 + [("two\nlines",)]


def test_multiline_record_raises_unless_multiline_is_enabled(spark, tmp_path):
    notes = ['5" nail', '"a, \\"b\\""', '"two\nlines"']
    (tmp_path / "a.csv").write_text(
        csv_text([{**VALID_CELLS, "notes": note} for note in notes])
    )
    (tmp_path / "b.csv").write_text(
        csv_text([{**VALID_CELLS, "notes": n} for n in notes[:2]])
    )
    with pytest.raises(SparkRuntimeException, match=r"a\.csv does not end on its line"):
        read_raw(spark, str(tmp_path)).count()
    assert read_raw(spark, str(tmp_path / "b.csv")).count() == 2
    expected = [('5" nail',)] * 2 + [('a, "b"',)] * 2 + [("two\nlines",)]
    assert (
        collect_tuples(read_raw(spark, str(tmp_path), multiline=True), "notes")
        == expected
    )


def test_headers_are_read_without_full_file_scan(spark, tmp_path):
    """Each file is deliberately truncated so that a full scan would fail."""
    text = csv_text([{**VALID_CELLS, "notes": uuid.uuid4()} for _ in range(20_000)])
    for file_index in range(6):
        (tmp_path / f"{file_index}.csv.gz").write_bytes(
            gzip.compress(text.encode(), 1)[:-1000]
        )
    assert read_raw(spark, str(tmp_path)).columns == [*VALID_CELLS, "notes"]


def test_raw_columns_are_resolved_from_each_file_header(spark, tmp_path):
    def make_csv(role, columns):
        return csv_text([{**VALID_CELLS, "job_role": role, "wave.no": "3"}], columns)

    (tmp_path / "a.csv").write_text("\ufeff" + make_csv("A", INPUT_COLUMNS))
    (tmp_path / "b [é] 50%.txt").write_text(
        make_csv("B", INPUT_COLUMNS[::-1]), newline="\r\n"
    )
    (tmp_path / "c.csv").write_text(
        make_csv("C", INPUT_COLUMNS).replace("job_role", "JOB_ROLE")
    )
    with gzip.open(tmp_path / "d.gz", "wt") as gzip_file:
        gzip_file.write(make_csv("D", ["wave.no", *INPUT_COLUMNS]))
    (tmp_path / "empty.csv").touch()
    curated_df = curate(read_raw(spark, str(tmp_path)))
    assert collect_tuples(curated_df, "job_role", RISK) == [
        (role, 50.0) for role in "ABCD"
    ]
    write_csv(curated_df, str(tmp_path / "_out"))
    assert collect_tuples(read_curated(spark, str(tmp_path / "_out")), "`wave.no`")[
        -1
    ] == ("3",)


def test_read_raw_raises_on_missing_required_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(csv_text([VALID_CELLS], INPUT_COLUMNS[1:]))
    with pytest.raises(ValueError, match="job_role"):
        read_raw(spark, str(tmp_path))


def test_read_curated_merges_schemas_and_ignores_non_data_files(spark, tmp_path):
    new_fields = {"domain": "Care", "extra": 1, "record_id": 7}
    (tmp_path / "part-0").write_text(csv_text([OLD_LAYOUT]))
    (tmp_path / "new.csv").write_text(csv_text([{**new_fields, **OLD_LAYOUT}]))
    (tmp_path / "old.csv.bak").write_text(
        csv_text([{**OLD_LAYOUT, "industry": "Backup"}])
    )
    curated_df = read_curated(spark, str(tmp_path))
    assert collect_tuples(curated_df, "extra", "record_id") == [(None, None), ("1", 7)]
    assert get_common_columns(curated_df) == {"domain", *OLD_LAYOUT}
    assert collect_tuples(curated_df, "domain", RISK) == [
        ("Care", 50.0),
        ("Health", 50.0),
    ]
    assert collect_tuples(
        read_curated(spark, str(tmp_path / "old.csv.bak")), "domain"
    ) == [("Backup",)]


def test_remaining_part_files_are_read_when_first_is_empty(spark, tmp_path):
    write_id = uuid.uuid4()
    (tmp_path / f"part-00000-{write_id}-c000.csv").touch()
    for filename in (f"part-00001-{write_id}-c000.csv", "other.csv"):
        (tmp_path / filename).write_text(csv_text([OLD_LAYOUT]))
    assert read_curated(spark, str(tmp_path)).count() == 2


@pytest.mark.parametrize("location", ["", "absent"])
def test_read_curated_raises_without_data_files(spark, tmp_path, location):
    (tmp_path / "readme.txt").write_text("nothing here")
    with pytest.raises(FileNotFoundError):
        read_curated(spark, str(tmp_path / location))


@pytest.mark.parametrize("value", ["", "12%"])
def test_invalid_percentage_raises_even_when_column_is_not_selected(
    spark, tmp_path, value
):
    (tmp_path / "a.csv").write_text(
        csv_text([{**OLD_LAYOUT, "physical_labor_pct": value}])
    )
    with pytest.raises(SparkRuntimeException, match="physical_labor_pct"):
        read_curated(spark, str(tmp_path)).select("job_role").collect()


def test_responses_are_read_from_multiline_json_and_json_lines(spark, tmp_path):
    write_answer(spark, str(tmp_path / "files/a.json"), "à\nrevoir")
    assert "à" in (tmp_path / "files/a.json").read_text()
    (tmp_path / "files/b.json").write_text('{"recommendations": "tor')
    (tmp_path / "lines.json").write_text(
        json.dumps({"recommendations": "x"}) + "\n{}\n"
    )
    multiline_df = decode_documents(read_responses(spark, str(tmp_path / "files")))
    jsonl_df = decode_documents(
        read_responses(spark, str(tmp_path / "lines.json"), "lines")
    )
    assert collect_tuples(multiline_df, "status", "text") == [
        ("ok", "à\nrevoir"),
        ("unreadable", None),
    ]
    assert collect_tuples(jsonl_df, "status", "text") == [
        ("no_text", None),
        ("ok", "x"),
    ]
    assert read_answer(spark, str(tmp_path / "files/b.json")) is None
