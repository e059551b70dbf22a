"""Tests that each query with a reference SQL statement matches it on both typical and edge-case rows.

Query plans must not contain cross joins or row-at-a-time Python UDFs.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom.plans.catalog import named_queries
from riskloom.plans.sql import load_sql_definitions
from tests.support import assert_same_rows, get_physical_plan, run_duckdb_query


@pytest.fixture(scope="module")
def answers(request, spark, awkward_dir):
    """Map each selected query to a future of (columns, rows). These small jobs mostly wait, so run them concurrently."""

    def run_query(name):
        result_df = named_queries()[name](spark, awkward_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
        )
        return result_df.columns, result_df.collect()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", sorted(named_queries().keys() & load_sql_definitions().keys())
)
def test_query_matches_reference_sql(awkward_dir, answers, name):
    expected_columns, expected_rows = run_duckdb_query(
        awkward_dir, f"SELECT * FROM {name}"
    )
    columns, rows = answers[name].result()
    assert expected_rows
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
