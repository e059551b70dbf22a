"""Ranks, running totals and medians that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.session import get_shuffle_partitions
from riskloom.storage.workspace import checkpointed

MAX_SINGLE_TASK_LIMIT = 100_000

SortOrder = Sequence[Column | str]


def top_n_rows(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top `limit` rows, with their rank in `place`.

    Small limits merge the top rows of each partition. Large limits use range-partitioned ranking.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")
    if limit <= MAX_SINGLE_TASK_LIMIT:
        ranked = (
            df.orderBy(*order_by)
            .limit(limit)
            .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
        )
    else:
        ranked = (
            with_global_row_number(df, order_by, "place")
            .filter(F.col("place") <= limit)
            .orderBy("place")
        )
    return ranked.select(F.col("place").cast("int"), *df.columns)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their 1-based rank in `place`.

    Up to the window group limit threshold, Spark applies the limit to each input partition before the shuffle,
    which mitigates skew. Larger limits use range-partitioned ranking instead.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        ranked = df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
        return ranked.filter(F.col("place") <= limit)
    ranked = with_running_total(df, group_cols, order_by, F.lit(1), "place").filter(
        F.col("place") <= limit
    )
    return ranked.withColumn("place", F.col("place").cast("int"))


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number across the whole DataFrame. `order_by` must not produce ties.

    Rows are sorted into balanced range partitions, within which their ids are consecutive. One offset per
    partition is broadcast to convert those ids to global row numbers.
    """
    id_cols = {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    partitioned = checkpointed(df.orderBy(*order_by).withColumns(id_cols))
    stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_id").alias("last_id")
    )
    offsets = stats.select(
        "_range",
        (F.sum("size").over(Window.orderBy("_range")) - F.col("last_id")).alias(
            "_shift"
        ),
    )
    numbered = partitioned.join(F.broadcast(offsets), "_range").withColumn(
        output_col, F.col("_id") + F.col("_shift")
    )
    return numbered.drop("_range", "_id", "_shift")


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of `amount` per group, including the current row. `order_by` must not produce ties.

    Rows are range-partitioned, one partition per task, and each local sum is offset by the group's total from
    preceding partitions. Only the first group in a partition can have an offset, so the broadcast holds at most
    one row per partition.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = checkpointed(partitioned).withColumn(
        "_group", F.struct(F.lit(0), *group_cols)
    )
    preceding_partitions = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum(amount).alias("_amount"))
        .select(
            "_group",
            "_range",
            F.sum("_amount").over(preceding_partitions).alias("_carry"),
        )
        .filter(F.col("_carry").isNotNull())
    )
    local_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(F.broadcast(offsets), ["_group", "_range"], "left")
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_range")
        .withColumn(
            output_col, F.zeroifnull("_carry") + F.sum(amount).over(local_window)
        )
        .drop("_group", "_range", "_carry")
    )


def median_candidate(
    value: Column, count: Column, running_count: Column, total_count: Column
) -> Column:
    """Return a histogram value if it covers either middle rank, else null. These values average to the median."""
    return F.when(
        (running_count * 2 >= total_count)
        & ((running_count - count) * 2 <= total_count),
        value,
    )


def exact_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact `median` of each group's non-null values.

    Unlike `F.median`, this never buffers an entire group in memory.
    """
    histogram = checkpointed(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .agg(F.count("*").alias("rows"))
    )
    totals = histogram.groupBy(group_col).agg(F.sum("rows").alias("total"))
    cumulative = with_running_total(
        histogram, [group_col], [value_col], F.col("rows"), "running"
    )
    joined = salted_join(
        cumulative,
        totals,
        [group_col],
        [value_col],
        hot=find_hot_keys(histogram, [group_col]),
    )
    candidate = median_candidate(
        F.col(value_col), F.col("rows"), F.col("running"), F.col("total")
    )
    return joined.groupBy(group_col).agg(F.avg(candidate).alias("median"))


def with_running_top_n(
    df: DataFrame, window: WindowSpec, value: Column, n: int, output_col: str
) -> DataFrame:
    """Add a descending array of the `n` largest non-null values up to and including each row.

    The first element is a running maximum. The smaller of the current value and the previous maximum feeds the
    running maximum for the next rank, and so on. This takes a single sort and avoids collecting an unbounded list.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    rank_cols = [f"_place_{rank}" for rank in range(n)]
    df = df.withColumn("_rival", value)
    for rank_col in rank_cols:
        df = df.withColumn("_holder", F.max("_rival").over(preceding_rows))
        next_candidate = F.when(
            F.col("_holder").isNotNull() & F.col("_rival").isNotNull(),
            F.least("_holder", "_rival"),
        )
        df = df.withColumns(
            {rank_col: F.greatest("_holder", "_rival"), "_rival": next_candidate}
        )
    return df.withColumn(output_col, F.array_compact(F.array(*rank_cols))).drop(
        "_rival", "_holder", *rank_cols
    )
