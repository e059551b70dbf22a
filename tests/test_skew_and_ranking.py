"""Tests that skew-safe operators match their standard equivalents and spread hot keys across partitions."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.operators import skew
from riskloom.operators.ranking import (
    exact_medians,
    with_global_row_number,
    with_running_top_n,
    with_running_total,
    top_per_group,
)
from riskloom.operators.skew import (
    MAX_BROADCAST_ROWS,
    find_hot_keys,
    many_to_many_join,
    salted_join,
    broadcast_or_salted_join,
    with_group_aggregates,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame of 6,000 rows, half of which have key 0."""
    return spark.range(6000).withColumn("key", F.expr("IF(id % 2 = 0, 0, id % 1000)"))


def max_partition_row_count(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_find_hot_keys_returns_only_skewed_keys(rows):
    assert list(find_hot_keys(rows, ["key"]).values()) == [16]
    assert find_hot_keys(rows, ["id"]) == find_hot_keys(rows.limit(0), ["key"]) == {}


def test_find_hot_keys_requires_minimum_row_count(rows, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 3000)
    assert find_hot_keys(rows, ["key"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    rows = rows.withColumn("key", F.expr("IF(id % 3 = 0, NULL, key)"))
    lookup_df = create_df(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (2, "d"), (None, "e")],
        "key bigint, label string",
    )
    assert collect_sorted_tuples(
        salted_join(rows, lookup_df, ["key"], ["id"], how)
    ) == collect_sorted_tuples(rows.join(lookup_df, "key", how))


def test_hot_key_is_spread_across_partitions(spark, rows):
    lookup_df = spark.range(1000).toDF("key")
    assert max_partition_row_count(rows.join(lookup_df, "key")) > 3000
    assert max_partition_row_count(salted_join(rows, lookup_df, ["key"], ["id"])) < 1500
    group_sizes_df = with_group_aggregates(
        rows, ["key"], ["id"], {"size": F.count("*")}
    )
    assert max_partition_row_count(group_sizes_df) < 1500
    assert collect_sorted_tuples(group_sizes_df.select("size").distinct()) == [
        (6,),
        (3000,),
    ]


def test_many_to_many_join_handles_skew_on_either_side(spark, rows):
    labels = [(0, "a"), (0, "b"), (0, "b"), *((key, "c") for key in range(1, 40))]
    labels_df = create_df(spark, labels, "key bigint, label string")
    expected = collect_sorted_tuples(rows.join(labels_df, "key"), "id", "label")
    for joined_df in (
        many_to_many_join(rows, labels_df, ["key"]),
        many_to_many_join(labels_df, rows, ["key"]),
    ):
        assert collect_sorted_tuples(joined_df, "id", "label") == expected
        assert max_partition_row_count(joined_df) < len(expected) / 3


def test_salted_join_rejects_mismatched_key_types(spark, rows):
    with pytest.raises(TypeError):
        salted_join(rows, create_df(spark, [(0,)], "key int"), ["key"], ["id"])


def test_lookup_is_broadcast_only_up_to_threshold(spark, rows):
    lookup_df = spark.range(1000).toDF("key")
    assert "Broadcast" in get_physical_plan(
        broadcast_or_salted_join(rows, lookup_df, ["key"], ["id"], MAX_BROADCAST_ROWS)
    )
    assert "Broadcast" not in get_physical_plan(
        broadcast_or_salted_join(
            rows, lookup_df, ["key"], ["id"], MAX_BROADCAST_ROWS + 1
        )
    )


def test_rows_are_numbered_across_partitions(rows):
    numbered_df = with_global_row_number(rows.repartition(5), [F.desc("id")], "place")
    assert collect_sorted_tuples(numbered_df, "id", "place") == [
        (row_id, 6000 - row_id) for row_id in range(6000)
    ]
    assert max_partition_row_count(numbered_df) < 1500
    assert with_global_row_number(rows.limit(0), ["id"], "place").isEmpty()


def test_running_totals_accumulate_across_partitions(spark):
    groups = {"big": range(300), "small": range(3), None: range(100)}
    df = create_df(
        spark,
        [(group, n) for group, values in groups.items() for n in values],
        "name string, n bigint",
    )
    expected = [
        (group, *pair)
        for group, values in groups.items()
        for pair in zip(values[::-1], accumulate(values[::-1]))
    ]
    assert_same_rows(
        with_running_total(df, ["name"], [F.desc("n")], F.col("n"), "total"), expected
    )


def test_top_per_group_is_unchanged_above_window_group_limit_threshold(rows, configure):
    expected = collect_sorted_tuples(top_per_group(rows, ["key"], [F.desc("id")], 900))
    configure("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    assert (
        collect_sorted_tuples(top_per_group(rows, ["key"], [F.desc("id")], 900))
        == expected
    )


def test_medians_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randint(-9, size)) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 11, 600)
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    expected = [(group, statistics.median(values)) for group, values in groups.items()]
    assert_same_rows(
        exact_medians(create_df(spark, rows, "g int, v double"), "g", "v"), expected
    )


def test_running_top_n_returns_largest_non_null_values(spark):
    values = random.Random(3).choices([None, *range(-3, 9)], k=60)
    df = create_df(
        spark, [(0, *item) for item in enumerate(values)], "g int, n int, v int"
    )
    result_df = with_running_top_n(
        df, Window.partitionBy("g").orderBy("n"), F.col("v"), 5, "top"
    )
    expected = [
        sorted((value for value in values[: n + 1] if value is not None), reverse=True)[
            :5
        ]
        for n in range(60)
    ]
    assert_same_rows(result_df.select("n", "top"), enumerate(expected))
