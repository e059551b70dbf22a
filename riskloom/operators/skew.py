"""Skew handling for joins and aggregations in which a few keys account for most of the rows.

Adaptive query execution (AQE) splits a skewed join only when both inputs are plain shuffles. That excludes the common
case here, rows joined to an aggregate over the same key, so hot keys are detected and salted explicitly.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import get_shuffle_partitions

# Any key outside the top 1,000 accounts for less than 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1000
SKETCH_SIZE = 10 * MAX_HOT_KEYS
# Number of tasks that merge the per-partition sketches; a large table has too many sketches for a single task.
SKETCH_MERGE_TASKS = 64
SALT_BUCKETS_PER_PARTITION = 4
# Keys with fewer rows than this do not cause stragglers, regardless of their share of the data.
MIN_HOT_ROWS = 2000
MAX_BROADCAST_ROWS = 500_000

HotKeys = dict[int, int]
"""Maps the hash of each hot key to its number of salt buckets."""


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys that would cause oversized partitions, in one pass with a fixed-size sketch and no row shuffle."""
    top_keys = F.call_function(
        "approx_top_k", F.xxhash64(*keys), F.lit(MAX_HOT_KEYS), F.lit(SKETCH_SIZE)
    )
    grouped = df.withColumn(
        "_part", F.spark_partition_id() % SKETCH_MERGE_TASKS
    ).groupBy("_part")
    total_rows, key_counts = 0, Counter()
    for _, row_count, candidates in grouped.agg(F.count("*"), top_keys).collect():
        total_rows += row_count
        key_counts.update(dict(candidates))
    rows_per_bucket = max(
        total_rows
        / (get_shuffle_partitions(df.sparkSession) * SALT_BUCKETS_PER_PARTITION),
        1,
    )
    top_counts = key_counts.most_common(MAX_HOT_KEYS)
    hot_threshold = max(rows_per_bucket, MIN_HOT_ROWS)
    return {
        key_hash: math.ceil(count / rows_per_bucket)
        for key_hash, count in top_counts
        if count > hot_threshold
    }


def partitions_for(spark: SparkSession, amount: int, per_task: int) -> int | None:
    """Return a partition count that limits each task's share of `amount` to `per_task`, or None if one task suffices.

    A count is returned even when the session default is high enough. Without an explicit count, AQE coalesces
    partitions based on their compressed size, ignoring how much the data expands within a task.
    """
    min_partitions = math.ceil(amount / per_task)
    return (
        max(min_partitions, get_shuffle_partitions(spark))
        if min_partitions > 1
        else None
    )


def repartition_by_key(
    df: DataFrame, keys: Sequence[str], partitions: int | None
) -> DataFrame:
    """Repartition by `keys`, replacing the next step's shuffle on those keys. No-op if `partitions` is None."""
    return df.repartition(partitions, *keys) if partitions else df


def _salt_bucket_count(keys: Sequence[str], hot: HotKeys) -> Column:
    """Return the number of salt buckets for a row's key, which is 1 unless the key is hot."""
    key_hash = f"xxhash64({', '.join(keys)})"
    hashes = ", ".join(f"{hot_hash}L" for hot_hash in hot)
    entries = ", ".join(
        f"{hot_hash}L, {num_buckets}" for hot_hash, num_buckets in hot.items()
    )
    return F.expr(f"IF({key_hash} IN ({hashes}), map({entries})[{key_hash}], 1)")


def _add_salt(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    hot: HotKeys,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add `salt_col` to both sides, assigning each `df` row to one salt bucket and replicating `lookup` rows to all.

    The salt is a deterministic hash of `salt_by`, never random, so a retried task sends each row to the same partition.
    """
    if any(df.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(f"the types of {list(keys)} differ between the two sides")
    if not hot:
        return df.withColumn(salt_col, F.lit(0)), lookup.withColumn(salt_col, F.lit(0))
    num_buckets = _salt_bucket_count(keys, hot)
    salted = df.withColumn(
        salt_col, F.pmod(F.xxhash64(*salt_by), num_buckets).cast("int")
    )
    return salted, lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys by `salt_by` to spread their rows across tasks.

    Only lookup rows with hot keys are replicated. The result matches a plain join regardless of which keys are hot.
    Pass `hot` to skip the scan of `df` that detects them. Join key types must match on both sides.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    # Spark drops a constant salt from the join keys, so partitioning by it would cause a second shuffle.
    partition_keys = [*keys, "_salt"] if hot else keys
    df, lookup = (
        repartition_by_key(side, partition_keys, partitions)
        for side in _add_salt(df, lookup, keys, salt_by, hot, "_salt")
    )
    return df.join(lookup, [*keys, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner join, salting hot keys on either side. Keys hot on both are split across a grid of tasks."""
    hot_left = find_hot_keys(left, keys)
    hot_right = find_hot_keys(right, keys)
    left, right = _add_salt(left, right, keys, left.columns, hot_left, "_left_salt")
    right, left = _add_salt(right, left, keys, right.columns, hot_right, "_right_salt")
    return left.join(right, [*keys, "_left_salt", "_right_salt"]).drop(
        "_left_salt", "_right_salt"
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    max_lookup_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if `lookup` is small, otherwise a salted join.

    `max_lookup_rows` is an upper bound on its row count. The lookup is assumed to have only a few numeric columns.
    """
    if max_lookup_rows <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_by, how)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    aggregates: Mapping[str, Column],
    hot: HotKeys | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add group-level aggregates to every row. Keys must not be null.

    Without hot keys, a window does this in one shuffle. Otherwise groups are pre-aggregated and joined back with a
    salted join, so that no single task receives an entire hot group.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        window_exprs = {
            name: expr.over(Window.partitionBy(*keys))
            for name, expr in aggregates.items()
        }
        return repartition_by_key(df, keys, partitions).withColumns(window_exprs)
    aggregated = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted_join(df, aggregated, keys, salt_by, hot=hot, partitions=partitions)


def rebalance_partitions(df: DataFrame) -> DataFrame:
    """Rebalance rows into evenly sized partitions.

    This is needed after a time range filter, as the matching rows are concentrated in a few of the table's files.
    """
    return df.hint("rebalance")
