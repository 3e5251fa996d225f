"""Helpers for building test data and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.definitions import get_definition
from riskframe.operators.rows import create_local_df
from riskframe.sources import files
from riskframe.sources.tables import SCHEMAS

NOON = datetime(2025, 3, 3, 12)

VALID_CELLS = {
    "job_role": "Nurse",
    "industry": "Health",
    "education_level": "Bachelor",
    "ai_tool_availability": "High",
    "automation_risk_score": "0.5",
    "task_repetition_level": "0.6",
    "creativity_requirement": "0.2",
    "physical_labor_level": "0.3",
    "analytical_complexity": "0.4",
    "social_interaction_level": "0.9",
    "avg_salary_usd": "60000",
    "experience_required_years": "5",
    "job_demand_index": "0.8",
    "job_growth_rate": "0.02",
    "skill_complexity_score": "0.7",
    "training_hours_needed": "120",
    "ai_dependency_current": "0.1",
    "ai_dependency_future": "0.4",
}


def record(record_id=1, **overrides):
    """Build a valid ``job_records`` row, with optional column overrides."""
    metadata = {
        "batch_id": 1,
        "received_at": NOON,
        "job_id": record_id,
        "assessed_at": NOON,
    }
    return {
        "record_id": record_id,
        **metadata,
        **VALID_CELLS,
        "notes": None,
        **overrides,
    }


def request(request_id, **overrides):
    return {
        "request_id": request_id,
        "requested_at": NOON,
        "model_id": "small",
        **overrides,
    }


def reply(reply_id, request_id, text="fine", **overrides):
    body = json.dumps(
        {"content": [{"type": "text", "text": text}], "stop_reason": "end_turn"}
    )
    row = {"reply_id": reply_id, "request_id": request_id, "replied_at": NOON}
    return {**row, "status_code": 200, "body": body, **overrides}


def document(response_id, text, **overrides):
    row = {"response_id": response_id, "request_id": response_id, "stored_at": NOON}
    return {**row, "body": json.dumps({"recommendations": text}), **overrides}


def frame(spark, table_name, rows):
    """Create a DataFrame from dicts using an input table's schema. Missing columns are null."""
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    return create_local_df(
        spark,
        ([row.get(name) for name in columns] for row in rows),
        SCHEMAS[table_name],
    )


def add_file(data_dir, table_name, rows):
    """Append ``rows`` to an input table in ``data_dir`` as a new Parquet part file."""
    table_path = Path(data_dir) / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    file_name = f"part-{len(list(table_path.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), table_path / file_name)


def write_tables(data_dir, parts=1, **tables):
    """Write every input table to ``data_dir``. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        for part in range(parts):
            add_file(data_dir, table_name, tables.get(table_name, [])[part::parts])
    return str(data_dir)


def csv_text(rows, columns=None):
    """Format dicts as CSV with a header row. Values must not require quoting."""
    columns = columns or list(rows[0])
    lines = [columns, *([str(row[name]) for name in columns] for row in rows)]
    return "".join(",".join(line) + "\n" for line in lines)


def run_reference_sql(data_dir, query_name):
    """Run a query's reference SQL on ``data_dir`` with DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            table_path = Path(data_dir) / f"{table_name}.parquet"
            path_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{path_pattern}')"
            )
        return connection.sql(get_definition(query_name)).to_arrow_table()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = df.select(*columns or df.columns).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring row order and float rounding error."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        rows_match = left.keys() == right.keys() and all(
            _is_close(left[key], right[key]) for key in left
        )
        assert rows_match, f"{left} != {right}"


def with_read_counter(df, accumulator):
    """Return ``df`` instrumented to increment ``accumulator`` each time a row is read."""

    def increment_counter():
        accumulator.add(1)
        return True

    return df.where(udf(increment_counter, "boolean").asNondeterministic()())


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(monkeypatch, marker):
    """Inject and expect a crash before ``files.write_text`` writes a path containing ``marker``."""
    original_write_text = files.write_text

    def write_or_crash(spark, path, text=""):
        if marker in path:
            raise SimulatedCrash(path)
        original_write_text(spark, path, text)

    with monkeypatch.context() as patch:
        patch.setattr(files, "write_text", write_or_crash)
        with pytest.raises((SimulatedCrash, StreamingQueryException), match=marker):
            yield


def _row_sort_key(row):
    values = [row[key] for key in sorted(row)]
    non_float_keys = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6g}" for value in values if isinstance(value, float)
    ]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
