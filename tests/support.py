"""Helpers for building small DataFrames and comparing results. All test companies and events are fictional."""

import math
from contextlib import contextmanager
from datetime import date, timedelta
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.plans.sql import build_standalone_query
from riskloom.schemas import RAW_RECORD_SCHEMA, SCORING_RECORD_SCHEMA, TABLE_SCHEMAS

AS_OF = date(2026, 7, 24)

GOOD_RECORD = {
    "event_id": "E-1",
    "company_name": "Orva Mills",
    "category": "financial",
    "severity": "4",
    "confidence": "0.5",
    "published_at": "2026-07-20T10:30:00Z",
    "country": "India",
    "source": "Daily Wire Service",
    "description": "A lender called in a loan.",
}


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def raw_events(spark, *overrides):
    """Create raw records, numbered from 1, by applying each dict of overrides to GOOD_RECORD."""
    rows = [
        {"arrival_no": arrival_no, **GOOD_RECORD, **override}
        for arrival_no, override in enumerate(overrides, start=1)
    ]
    return create_df(spark, rows, f"arrival_no bigint, {RAW_RECORD_SCHEMA}")


def aged(days):
    """Return a publication timestamp the given number of days before AS_OF."""
    return f"{AS_OF - timedelta(days)}T12:00:00Z"


def create_typed_events(spark, *overrides):
    """Create typed records, numbered from 1, by applying each dict of overrides to a record that scores 100."""
    defaults = {
        **GOOD_RECORD,
        "severity": 5,
        "confidence": 1.0,
        "published_at": aged(0),
    }
    rows = [
        {"record_no": record_no, **defaults, **override}
        for record_no, override in enumerate(overrides, start=1)
    ]
    return create_df(spark, rows, f"record_no bigint, {SCORING_RECORD_SCHEMA}")


def evaluate_expression(spark, expression, texts):
    """Evaluate an expression over a `text` column and return the results in input order."""
    return column(
        create_df(spark, [(text,) for text in texts], "text string").select(expression)
    )


def column(df, name=0):
    """Collect the values of one column into a list."""
    return [row[name] for row in df.collect()]


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _in_order((df.select(*columns) if columns else df).collect())


def run_duckdb_query(data_dir, query, **table_overrides):
    """Run a DuckDB query over a data directory and the library's SQL files, returning column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS.keys() - table_overrides.keys():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in table_overrides.items():
            connection.register(name, table)
        result = connection.execute(build_standalone_query(query))
        return [description[0] for description in result.description], result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or row list matches the expected rows in any order, with a tolerance for floats."""
    actual = _in_order(actual if isinstance(actual, list) else actual.collect())
    expected = _in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def failing(target, method, after_the_call=False):
    """Patch a method to raise and expect the block to fail. With `after_the_call`, run the original method first."""
    original = getattr(target, method)

    def inject_failure(*args):
        if after_the_call:
            original(*args)
        raise OSError("made-up failure")

    with patch.object(target, method, inject_failure), pytest.raises(
        Exception, match="made-up failure"
    ):
        yield


def count_started_tasks(spark):
    """Return the number of tasks the session has started, including the one this call launches."""
    return (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: TaskContext.get().taskAttemptId() + 1)
        .first()
    )


def get_physical_plan(df):
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def reference_connected_components(nodes, edges):
    """Compute connected components by merging node sets one edge at a time."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return set(components.values())


def _in_order(rows):
    return sorted(map(_to_nested_tuples, rows), key=_sort_key)


def _to_nested_tuples(value):
    if isinstance(value, dict):
        return tuple(map(_to_nested_tuples, value.values()))
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row):
    exact_first = sorted(
        row, key=lambda value: value is None or isinstance(value, float)
    )
    return [
        (type(value).__name__, 0 if value is None else value) for value in exact_first
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
