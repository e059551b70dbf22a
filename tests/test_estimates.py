"""Tests that sketches and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from riskloom.analytics.estimates import (
    estimate_distinct_companies,
    find_frequent_companies,
)
from riskloom.analytics.quality import stratified_sample
from riskloom.plans import audits, estimates
from tests.support import column, run_duckdb_query, collect_sorted_tuples


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_companies(spark, awkward_dir):
    query = """
        SELECT coalesce(trim(country, $space), ''), coalesce(kind, ''), count(*), count(DISTINCT company)
        FROM typed_records WHERE company IS NOT NULL GROUP BY ALL
    """
    expected = [
        (*group_key, approx_count(company_count))
        for *group_key, company_count in sorted(run_duckdb_query(awkward_dir, query)[1])
    ]
    assert (
        collect_sorted_tuples(estimates.approx_distinct_companies(spark, awkward_dir))
        == expected
    )


def test_distinct_companies_when_cardinality_exceeds_sketch_size(spark):
    records_df = spark.range(300_000).selectExpr(
        "string(id % 100000) AS company_name", "'' AS country", "'' AS category"
    )
    assert collect_sorted_tuples(estimate_distinct_companies(records_df)) == [
        ("", "", 300_000, approx_count(100_000))
    ]


def test_score_quantiles(spark, awkward_dir):
    query = "SELECT coalesce(kind, ''), list(cents / 100 ORDER BY cents) FROM scored_records GROUP BY ALL"
    scores = dict(run_duckdb_query(awkward_dir, query)[1])
    actual = collect_sorted_tuples(estimates.approx_score_quantiles(spark, awkward_dir))
    assert [row[:2] for row in actual] == sorted(
        (category, len(values)) for category, values in scores.items()
    )
    for category, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(scores[category], value) + 1,
                bisect_right(scores[category], value) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_most_reported_companies(spark, awkward_dir):
    _, names = run_duckdb_query(
        awkward_dir,
        "SELECT company_name FROM normalize_company_names WHERE company_name IS NOT NULL",
    )
    counts = Counter(name for (name,) in names)
    actual = collect_sorted_tuples(
        estimates.approx_most_reported_companies(spark, awkward_dir)
    )
    assert {name for name, count in counts.items() if count >= 0.005 * len(names)} <= {
        row[0] for row in actual
    }
    for name, estimate, total in actual:
        assert (
            total == len(names)
            and counts[name] >= 0.004 * total
            and abs(estimate - counts[name]) <= 0.001 * total
        )


def test_most_reported_companies_when_cardinality_exceeds_sketch_size(spark):
    name_expr = "CASE WHEN id % 1000 < 5 THEN 'Often' WHEN id % 1000 < 8 THEN 'Seldom' ELSE string(id) END"
    result_df = find_frequent_companies(
        spark.range(200_000).selectExpr(f"{name_expr} AS company_name")
    )
    assert collect_sorted_tuples(result_df) == [
        ("Often", pytest.approx(1000, abs=100), 200_000)
    ]


def test_running_unique_events(spark, awkward_dir):
    query = "SELECT received_at::DATE, list(kept_arrival_no) FROM keyed_records GROUP BY ALL"
    seen, expected = set(), []
    for day, events in sorted(run_duckdb_query(awkward_dir, query)[1]):
        seen.update(events)
        expected.append(
            (day, len(events), approx_count(len(set(events))), approx_count(len(seen)))
        )
    assert (
        collect_sorted_tuples(
            estimates.approx_running_unique_events(spark, awkward_dir)
        )
        == expected
    )


def test_reject_sample_takes_up_to_20_rows_per_stratum(spark, awkward_dir):
    query = "SELECT arrival_no, reason, channel FROM checked_records WHERE reason IS NOT NULL"
    _, rejects = run_duckdb_query(awkward_dir, query)
    stratum_sizes = Counter(row[1:] for row in rejects)
    sample = collect_sorted_tuples(audits.reject_review_sample(spark, awkward_dir))
    assert {row[:3] for row in sample} <= set(rejects) and len(set(sample)) == len(
        sample
    )
    assert Counter(row[1:4] for row in sample) == {
        (*stratum, size): min(size, 20) for stratum, size in stratum_sizes.items()
    }
    assert sum(row[-1] for row in sample) == pytest.approx(len(rejects))


def test_sample_depends_on_seed_and_not_on_partitioning(spark):
    def sample_arrival_numbers(df, seed):
        return set(column(stratified_sample(df, 200, seed), "arrival_no"))

    rejects_df = spark.range(1000).selectExpr(
        "id AS arrival_no", "'r' AS reason", "'c' AS channel"
    )
    baseline = sample_arrival_numbers(rejects_df, 1)
    assert baseline == sample_arrival_numbers(rejects_df.repartition(3), 1)
    assert 20 < len(baseline & sample_arrival_numbers(rejects_df, 2)) < 60
    assert 75 < len(baseline & set(range(500))) < 125
