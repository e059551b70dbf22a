"""Tests for graph algorithms and similarity joins against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.analytics import near_duplicates, what_if
from riskloom.analytics.near_duplicates import cluster_company_names, stories
from riskloom.analytics.what_if import score_top_report_per_story
from riskloom.operators import similarity, skew
from riskloom.operators.graph import connected_components, page_rank
from riskloom.operators.similarity import (
    SimilarityConfig,
    similar_pairs,
    similarity_groups,
)
from riskloom.plans import audits
from riskloom.session import temporary_defaults
from tests.support import (
    AS_OF,
    assert_same_rows,
    create_df,
    reference_connected_components,
    raw_events,
    run_duckdb_query,
    collect_sorted_tuples,
    create_typed_events,
)

ITEM_SCHEMA = "id bigint, block int, day int, words array<bigint>"


def members_by_label(labelled_df):
    members = defaultdict(set)
    for node, label in labelled_df.collect():
        members[label].add(node)
    return set(map(frozenset, members.values()))


def reference_page_rank(edges):
    nodes = sorted({node for origin, target, _ in edges for node in (origin, target)})
    transitions = np.zeros((len(nodes), len(nodes)))
    for origin, target, weight in edges:
        transitions[nodes.index(target), nodes.index(origin)] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    return dict(zip(nodes, ranks / len(nodes)))


@pytest.mark.parametrize(
    ("chain", "broadcast_rows"), [(400, skew.MAX_BROADCAST_ROWS), (9, 0)]
)
def test_connected_components_of_chain_star_and_isolated_pair(
    spark, monkeypatch, chain, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    edges = [
        *pairwise(range(chain)),
        *((-1, -leaf) for leaf in range(2, 200)),
        (1000, 1001),
        (1001, 1000),
    ]
    components_df = connected_components(
        create_df(spark, [*edges, (7, 7)], "a bigint, b bigint")
    )
    assert members_by_label(components_df) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_page_rank_handles_dangling_node(spark):
    edges = [("a", "b", 1), ("a", "c", 3), ("b", "c", 1), ("d", "a", 2)]
    ranks_df = page_rank(
        create_df(spark, edges, "origin string, target string, weight bigint")
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        reference_page_rank(edges), rel=5e-4
    )


def test_source_influence(spark, awkward_dir):
    _, edges = run_duckdb_query(
        awkward_dir, "SELECT follower, leader, shared_events FROM source_lead_times"
    )
    actual = audits.source_influence(spark, awkward_dir).collect()
    assert {row.source: row.influence for row in actual} == pytest.approx(
        reference_page_rank(edges), rel=5e-4
    )
    assert +Counter({row.source: row.followers for row in actual}) == Counter(
        leader for _, leader, _ in edges
    )


def test_source_reliability(spark, awkward_dir):
    query = "SELECT event, outlet, severity FROM first_reports QUALIFY count(*) OVER (PARTITION BY event) > 1"
    events, outlets, severities = map(
        np.array, zip(*run_duckdb_query(awkward_dir, query)[1])
    )
    event_idx = np.unique(events, return_inverse=True)[1]
    names, outlet_idx, counts = np.unique(
        outlets, return_inverse=True, return_counts=True
    )
    weights = np.ones(len(names))
    for _ in range(10):
        consensus = np.bincount(
            event_idx, weights[outlet_idx] * severities
        ) / np.bincount(event_idx, weights[outlet_idx])
        weights = 1 / (
            1
            + np.bincount(outlet_idx, (severities - consensus[event_idx]) ** 2) / counts
        )
    expected = zip(names.tolist(), counts.tolist(), weights.tolist())
    assert_same_rows(audits.source_reliability(spark, awkward_dir), expected)


def brute_force_name_clusters(names):
    def is_within_one_edit(left, right):
        if left[:1] == right[:1] != "":
            return is_within_one_edit(left[1:], right[1:])
        return left[1:] in (right, right[1:]) or left == right[1:]

    name_counts = Counter(names)
    long_names = [name for name in name_counts if len(name.lower()) >= 8]
    edges = [
        pair
        for pair in combinations(long_names, 2)
        if is_within_one_edit(*map(str.lower, pair))
    ]
    return [
        (
            name,
            name_counts[name],
            max(sorted(cluster), key=name_counts.get),
            len(cluster),
            sum(map(name_counts.get, cluster)),
        )
        for cluster in reference_connected_components(name_counts, edges)
        for name in cluster
    ]


def test_name_clusters_match_brute_force_on_synthetic_names(spark):
    rng = random.Random(4)
    names = [
        "Or" + "".join(rng.choices("abж", k=rng.randint(5, 8))) for _ in range(300)
    ]
    names += ["Orva🚨Mills", "Orva Mills", "Orva Mlils"]
    raw_df = raw_events(
        spark, *({"company_name": name} for name in [*names, None, " "])
    )
    assert_same_rows(cluster_company_names(raw_df), brute_force_name_clusters(names))


def test_name_clusters_match_brute_force_on_input_tables(spark, awkward_dir):
    _, names = run_duckdb_query(
        awkward_dir,
        "SELECT company_name FROM normalize_company_names WHERE company_name IS NOT NULL",
    )
    expected = brute_force_name_clusters(name for (name,) in names)
    assert_same_rows(audits.company_name_clusters(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "rule",
    [
        SimilarityConfig(Fraction(7, 10), 3, tile_size=6),
        SimilarityConfig(Fraction(1, 2), 0),
    ],
)
def test_similarity_join_matches_brute_force(spark, rule):
    rng = random.Random(5)
    items = [
        (
            item_id,
            item_id % 2,
            rng.randint(-8, 8),
            rng.sample(range(-6, 6), rng.randint(0, 11)),
        )
        for item_id in range(250)
    ]
    expected = [
        (a, b, block, float(jaccard))
        for (a, block, day, words), (
            b,
            other_block,
            other_day,
            other_words,
        ) in combinations(items, 2)
        if words and block == other_block and abs(day - other_day) <= rule.max_days
        if (
            jaccard := Fraction(
                len({*words} & {*other_words}), len({*words, *other_words})
            )
        )
        >= rule.threshold
    ]
    items_df = create_df(spark, items, ITEM_SCHEMA)
    edges = [pair[:2] for pair in expected]
    assert_same_rows(similar_pairs(items_df, rule), expected)
    matched_ids = {node for edge in edges for node in edge}
    assert members_by_label(
        similarity_groups(items_df, rule)
    ) == reference_connected_components(matched_ids, edges)


def test_hub_item_pairs_are_verified_across_partitions(spark, many_partitions):
    shared_words = [*range(7)]
    variants = [
        (i, 0, 0, [*shared_words, *range(100 + 3 * i, 103 + 3 * i)]) for i in range(20)
    ]
    pairs_df = similar_pairs(
        create_df(spark, [*variants, (99, 0, 0, shared_words)], ITEM_SCHEMA),
        SimilarityConfig(Fraction(7, 10), 0),
    )
    actual = pairs_df.select("a", "b", F.spark_partition_id().alias("task")).collect()
    assert sorted((pair.a, pair.b) for pair in actual) == [(i, 99) for i in range(20)]
    assert max(Counter(pair.task for pair in actual).values()) < 10


@pytest.fixture
def largest_tasks(configure, monkeypatch):
    """Record the maximum rows per partition at each similarity join checkpoint, targeting 400 entries per task."""
    configure("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(similarity, "WORDS_PER_TASK", 1000, raising=False)
    monkeypatch.setattr(similarity, "ENTRIES_PER_TASK", 400, raising=False)
    original_checkpoint = similarity.checkpointed
    max_partition_sizes = []

    def checkpoint_and_measure(rows):
        checkpointed_df = original_checkpoint(rows)
        max_partition_sizes.append(
            checkpointed_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return checkpointed_df

    monkeypatch.setattr(similarity, "checkpointed", checkpoint_and_measure)
    return max_partition_sizes


def test_partition_count_scales_with_input_without_changing_pairs(spark, largest_tasks):
    duplicate_items = [
        (i, 0, 0, [*range(i // 2 * 10, i // 2 * 10 + 10)]) for i in range(800)
    ]
    pairs_df = similar_pairs(
        create_df(spark, duplicate_items, ITEM_SCHEMA),
        SimilarityConfig(Fraction(7, 10), 0),
    )
    assert_same_rows(pairs_df, [(i, i + 1, 0, 1.0) for i in range(0, 800, 2)])
    assert max(largest_tasks) < 2 * 400
    assert pairs_df.rdd.getNumPartitions() == 800 * 10 // 1000


def create_near_duplicate_events(spark, incident_count):
    """Create synthetic events for one company, each followed by a near-duplicate with one extra word."""
    texts = (
        " ".join(f"word{incident}x{position}" for position in range(9))
        for incident in range(incident_count)
    )
    reports = (
        {"description": text + suffix} for text in texts for suffix in ("", " today")
    )
    return create_typed_events(spark, *reports).withColumnRenamed(
        "record_no", "arrival_no"
    )


def test_story_clustering_bounds_partition_size(spark, largest_tasks):
    actual = collect_sorted_tuples(
        stories(create_near_duplicate_events(spark, 400)),
        "arrival_no",
        "story_no",
        "story_size",
    )
    assert actual == [
        (story_no + offset, story_no, 2)
        for story_no in range(1, 800, 2)
        for offset in (0, 1)
    ]
    assert max(largest_tasks) < 2 * 400


def test_story_scoring_bounds_partition_size(spark, largest_tasks):
    assert collect_sorted_tuples(
        score_top_report_per_story(create_near_duplicate_events(spark, 400), AS_OF),
        "stories",
        "retellings",
    ) == [(400, 400)]
    assert max(largest_tasks) < 2 * 400


def most_rows_in_a_task(rows):
    return max(rows.rdd.glom().map(len).collect())


def test_partitions_are_not_coalesced_with_excess_shuffle_partitions(
    spark, configure, largest_tasks
):
    configure("spark.sql.shuffle.partitions", "24")
    actual = collect_sorted_tuples(
        stories(create_near_duplicate_events(spark, 400)),
        "arrival_no",
        "story_no",
        "story_size",
    )
    assert actual == [
        (story_no + offset, story_no, 2)
        for story_no in range(1, 800, 2)
        for offset in (0, 1)
    ]
    assert max(largest_tasks) < 2 * 400


def test_partitions_are_not_coalesced_when_few_items_are_singletons(
    spark, configure, largest_tasks
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    duplicate_items = [
        (i, 0, 0, [*range(i // 2 * 10, i // 2 * 10 + 10)]) for i in range(800)
    ]
    with temporary_defaults(
        spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "1m"}
    ):
        pairs_df = similar_pairs(
            create_df(spark, [*duplicate_items, (800, 1, 0, [1])], ITEM_SCHEMA),
            SimilarityConfig(Fraction(7, 10), 0),
        )
        assert_same_rows(pairs_df, [(i, i + 1, 0, 1.0) for i in range(0, 800, 2)])
    assert max(largest_tasks) < 2 * 400


def test_story_numbering_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "EVENTS_PER_TASK", 100, raising=False)
    stories_df = stories(create_near_duplicate_events(spark, 400))
    assert collect_sorted_tuples(stories_df, "story_no", "story_size") == [
        (story_no, 2) for story_no in range(1, 800, 2) for _ in range(2)
    ]
    assert most_rows_in_a_task(stories_df) < 2 * 100


def test_top_report_selection_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(what_if, "EVENTS_PER_TASK", 100, raising=False)
    max_partition_sizes = []

    def aggregate_and_measure(rows, *args, **kwargs):
        aggregated_df = skew.with_group_aggregates(rows, *args, **kwargs)
        max_partition_sizes.extend(map(most_rows_in_a_task, (rows, aggregated_df)))
        return aggregated_df

    monkeypatch.setattr(what_if, "with_group_aggregates", aggregate_and_measure)
    assert collect_sorted_tuples(
        score_top_report_per_story(create_near_duplicate_events(spark, 400), AS_OF),
        "stories",
        "retellings",
    ) == [(400, 400)]
    assert max(max_partition_sizes) < 2 * 100


def test_large_near_duplicate_cluster_is_grouped_without_enumerating_all_pairs(
    spark, monkeypatch
):
    edge_counts = []

    def connected_components_spy(edges_df):
        edge_counts.append(edges_df.count())
        return connected_components(edges_df)

    monkeypatch.setattr(similarity, "connected_components", connected_components_spy)
    near_duplicates_df = create_df(
        spark, [(i, 0, i % 10, [*range(12), 100 + i]) for i in range(3000)], ITEM_SCHEMA
    )
    groups_df = similarity_groups(
        near_duplicates_df, SimilarityConfig(Fraction(7, 10), 3, tile_size=100)
    )
    assert members_by_label(groups_df) == {frozenset(range(3000))}
    assert sum(edge_counts) < 10 * 3000
