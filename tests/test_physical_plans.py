"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from riskframe.catalog import all_queries
from riskframe.curation.records import (
    validate_records,
    load_curated_records,
    route_records,
)
from riskframe.session import session_settings
from riskframe.sources.csv_files import write_csv
from riskframe.sources.record_files import read_curated
from riskframe.sources.tables import read_table

QUERIES = all_queries()

# The JVM does not JIT-compile methods above this size, so they run about ten times slower.
HUGE_METHOD_BYTES = 8000


@pytest.fixture
def explain(spark, capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    full_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.debug.maxToStringFields": "999",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with session_settings(spark, full_plan_conf):
        yield capture_plan


@pytest.fixture
def plan(spark, sample_dir, explain):
    return lambda name: explain(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "type_job_records",
        "read_raw_uploads",
        "audit_upload_headers",
        "clean_recommendation_text",
        "classify_recommendation_lines",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search("Exchange|Window|Python|Pandas|Arrow", plan(name))


def test_view_parses_only_validated_numeric_columns_once_each(plan):
    plan_text = plan("risk_by_domain")
    assert plan_text.count("RLIKE") == 8
    assert "notes" not in plan_text
    assert "job_demand_index" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "audit_advice_rules",
        "judge_advice_content",
        "advice_vs_measured_risk",
        "model_usage_report",
    ],
)
def test_optimizer_does_not_duplicate_json_parsing(plan, name):
    schemas = re.findall(r"from_json\((\w+\(\w+)", plan(name))
    assert len(schemas) == len(set(schemas)) > 0


def test_role_filter_is_pushed_below_numeric_parsing(plan):
    assert re.search(
        r"Filter .*Customer Support.*\n.*ColumnarToRow", plan("selected_role_profile")
    )


def test_rankings_apply_limit_before_shuffle(plan):
    assert "TakeOrderedAndProject(limit=20" in plan("strategic_roles")
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan("extreme_risk_records")
    )


def test_replies_are_decoded_before_shuffle(plan):
    assert not re.search(r"Exchange.*body", plan("extract_model_replies"))


def test_export_scores_use_single_file_scan(plan):
    assert plan("check_export_scores").count("FileScan") == 1


def test_widest_projections_stay_below_jit_method_size_limit(
    spark, sample_dir, explain, tmp_path
):
    curated_df = load_curated_records(spark, sample_dir)
    write_csv(curated_df, str(tmp_path))
    routed_df = route_records(
        validate_records(read_table(spark, sample_dir, "job_records"))
    )
    for df in (curated_df, routed_df, read_curated(spark, str(tmp_path))):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < HUGE_METHOD_BYTES
