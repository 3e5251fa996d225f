"""Check each query against its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskframe.catalog import all_queries
from riskframe.definitions import list_definitions
from tests.support import assert_same_rows, run_reference_sql

QUERIES = all_queries()
PROMPT_STATEMENTS = {
    "build_group_prompts": "group_prompt_blocks",
    "generate_recommendations": "stand_in_recommendation",
}


@pytest.fixture(scope="class")
def results(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since they are latency-bound on small tables."""
    selected_tests = (item for item in request.session.items if item.cls is request.cls)
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            n: pool.submit(lambda n=n: QUERIES[n](spark, data_dir).toArrow())
            for n in query_names
        }


class TestQueries:
    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if name in list_definitions()]
    )
    def test_result_matches_reference_sql(self, results, data_dir, name):
        actual = results[name].result()
        expected = run_reference_sql(data_dir, name)
        assert actual.column_names == expected.column_names
        assert_same_rows(actual.to_pylist(), expected.to_pylist())

    @pytest.mark.parametrize("name", PROMPT_STATEMENTS)
    def test_prompts_contain_reference_blocks(self, results, data_dir, name):
        rows = results[name].result().to_pylist()
        for row in rows:
            prompt = row.pop("prompt")
            assert prompt.endswith(row["low_block"])
            assert row["high_block"] in prompt.removesuffix(row["low_block"])
        assert_same_rows(
            rows, run_reference_sql(data_dir, PROMPT_STATEMENTS[name]).to_pylist()
        )
