"""Tests for list queries, lookups and pagination."""

import pytest

from riskloom.operators.paging import paginate, get_page
from riskloom.operators.ranking import MAX_SINGLE_TASK_LIMIT
from riskloom.operators.search import company_detail, list_companies, list_events
from riskloom.plans import reads
from tests.support import (
    assert_same_rows,
    column,
    create_df,
    raw_events,
    run_duckdb_query,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def summaries(spark):
    rows = [
        ("beta", 80.0, "HIGH", "United States", 1, []),
        ("Beta", 80.0, "HIGH", "India", 2, []),
        ("alpha", 80.0, "HIGH", None, 3, []),
        ("Gamma", 90.0, "HIGH", "United States", 4, []),
        ("Delta", -1.0, "LOW", "United States", 5, []),
    ]
    base_schema = "company_name string, company_risk_score double, risk_level string, country string"
    return create_df(
        spark, rows, f"{base_schema}, event_count bigint, top_categories array<string>"
    )


@pytest.mark.parametrize(
    ("filters", "names"),
    [
        (
            {"risk_level": "", "country": ""},
            ["Gamma", "alpha", "Beta", "beta", "Delta"],
        ),
        (
            {"limit": MAX_SINGLE_TASK_LIMIT + 1},
            ["Gamma", "alpha", "Beta", "beta", "Delta"],
        ),
        ({"limit": 2}, ["Gamma", "alpha"]),
        ({"risk_level": "low"}, ["Delta"]),
        ({"country": "UNITED STATES", "minimum_score": 0}, ["Gamma", "beta"]),
        ({"country": "USA"}, []),
    ],
)
def test_list_companies_filters_and_ranks(summaries, filters, names):
    rows = list_companies(summaries, **filters).collect()
    assert [(row.place, row.company_name) for row in rows] == list(
        enumerate(names, start=1)
    )


def test_list_companies_rejects_limit_below_one(summaries):
    with pytest.raises(ValueError, match="at least 1"):
        list_companies(summaries, limit=0)


def test_company_lookup_ignores_case_but_not_whitespace(summaries):
    assert collect_sorted_tuples(company_detail(summaries, "BETA")) == [
        ("Beta", 80.0, "HIGH", 2, ())
    ]
    assert company_detail(summaries, " beta").isEmpty()


def test_list_events_orders_by_arrival(spark):
    events_df = raw_events(
        spark, {"country": None}, {"category": "leadership"}, {}, {}, {}
    ).repartition(3)
    assert column(
        list_events(events_df, "INDIA", "Financial", limit=2), "arrival_no"
    ) == [3, 4]
    assert list_events(events_df, country="none").isEmpty()


@pytest.mark.parametrize(
    ("page", "size", "envelope", "ids"),
    [
        (0, 0, (1, 1, 250, 250, True), range(0, 3, 3)),
        (3, 999, (3, 100, 250, 3, False), range(600, 750, 3)),
        (6, 50, (6, 50, 250, 5, False), []),
    ],
)
def test_get_page_clamps_arguments(spark, page, size, envelope, ids):
    page_df = get_page(spark.range(0, 750, 3), "id", page, size)
    assert collect_sorted_tuples(page_df) == [
        (*envelope, tuple((row_id,) for row_id in ids))
    ]


def test_paginate_returns_all_rows_in_order(spark, many_partitions):
    pages = (
        paginate(spark.range(0, 750, 3).repartition(5), "id", 40)
        .orderBy("page")
        .collect()
    )
    assert [record.id for page in pages for record in page.results] == list(
        range(0, 750, 3)
    )
    assert [page.has_more for page in pages] == [True] * 6 + [False]


def test_rejected_requests_are_reported(spark, awkward_dir, tmp_path):
    reads.company_list_requests(spark, awkward_dir, output=str(tmp_path))
    rejected_sql = "SELECT DISTINCT request_id, endpoint, row_limit FROM read_requests WHERE row_limit < 1"
    _, expected = run_duckdb_query(
        awkward_dir, f"{rejected_sql} AND endpoint = 'companies'"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/refused_requests"), expected)
