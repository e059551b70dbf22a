"""Regression tests for the physical plan properties that let the core queries scale."""

import re

import pytest

from riskloom.plans import audits, cleaning, reads, scans, scores, trends
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "10000")
    configure("spark.sql.debug.maxToStringFields", "1000")


def split_plan_nodes(plan):
    return plan.split("+- ")


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (scores.event_risk_scores, 0),
        (scores.top_events_per_company, 1),
        (scores.company_summaries, 2),
        (scores.score_decay_outlook, 2),
        (trends.incident_episodes, 2),
        (audits.data_quality_counts, 2),
        (reads.search_events, 1),
        (reads.company_leaderboard, 3),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_joins_or_python_udfs(
    spark, small_dir, query, shuffles
):
    plan = get_physical_plan(query(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert not re.search("Join|Cartesian|Python|InArrow", plan)


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir):
    for query in (reads.company_leaderboard, scores.top_events_per_company):
        assert re.search(
            r"WindowGroupLimit .*Partial", get_physical_plan(query(spark, small_dir))
        )


def test_leaderboard_cleans_once_prunes_columns_and_avoids_global_sort(
    spark, small_dir
):
    plan = get_physical_plan(reads.company_leaderboard(spark, small_dir))
    assert not any(
        node.startswith("Filter") and "regexp" in node
        for node in split_plan_nodes(plan)
    )
    assert not re.search(r"ReadSchema: .*(event_id|source|received_at)", plan)
    assert "TakeOrderedAndProject" in plan and "SortAggregate" not in plan


def test_event_search_filters_by_category_before_cleaning(spark, small_dir):
    *_, filter_node, scan_node = split_plan_nodes(
        get_physical_plan(reads.search_events(spark, small_dir))
    )
    assert scan_node.startswith("FileScan")
    assert (
        filter_node.startswith("Filter")
        and "= financial" in filter_node
        and "regexp" not in filter_node
    )


def test_validation_output_is_read_with_partition_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(cleaning.validate_events(spark, small_dir))
    assert re.search(r"PartitionFilters: .*= valid", plan)
    assert not re.search(r"ExistingRDD|Exchange|ReadSchema: .*raw:", plan)


def test_feed_records_are_shuffled_at_most_once(spark, small_dir, many_partitions):
    plan = get_physical_plan(scans.scan_api_feeds(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        2,
        2,
        1,
    )
    assert not re.search("Aggregate|ExistingRDD|from_json", plan)
