"""Time-series analytics on company events: bursts, sessions and follow-on rates.

Records are pre-aggregated by day or timestamp before any window function runs, so the size of a company's window
partition is bounded by the time range rather than by its event volume.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, epoch_seconds
from riskloom.functions.text import trim_to_null
from riskloom.operators.scoring import filter_dated_records, filter_named_records
from riskloom.storage.workspace import checkpointed

_CELLS_PER_HORIZON = 2


def _prepare_timestamped_records(records: DataFrame) -> DataFrame:
    second = epoch_seconds(F.col("published")).cast("bigint")
    return filter_dated_records(filter_named_records(records)).withColumns(
        {"second": second, "category": trim_to_null("category")}
    )


def detect_bursts(
    records: DataFrame, baseline_days: int = 28, factor: int = 3, min_events: int = 3
) -> DataFrame:
    """Return the days on which a company has at least `min_events` and over `factor` times its trailing daily mean."""
    daily_counts = (
        filter_dated_records(filter_named_records(records))
        .groupBy("company_name", F.col("published_on").alias("burst_date"))
        .agg(F.count("*").alias("event_count"))
    )
    baseline_window = (
        Window.partitionBy("company_name")
        .orderBy(F.unix_date("burst_date"))
        .rangeBetween(-baseline_days, -1)
    )
    scaled_count = F.col("event_count") * baseline_days
    return (
        daily_counts.withColumn(
            "prior_count",
            F.coalesce(F.sum("event_count").over(baseline_window), F.lit(0)),
        )
        .filter(
            (F.col("event_count") >= min_events)
            & (scaled_count > F.col("prior_count") * factor)
        )
        .withColumn("ratio", F.try_divide(scaled_count, "prior_count"))
    )


def sessionize_events(records: DataFrame, gap_hours: int = 72) -> DataFrame:
    """Group each company's events into sessions, starting a new one after a gap of more than `gap_hours`.

    A time bucket of that length cannot contain such a gap, so events are pre-aggregated by bucket and the buckets
    are then merged into sessions.
    """
    gap_seconds = gap_hours * SECONDS_PER_HOUR
    buckets = (
        _prepare_timestamped_records(records)
        .groupBy("company_name", F.floor(F.col("second") / gap_seconds), "category")
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.count("*").alias("events"),
            F.max("severity").alias("severity"),
        )
    )
    company_window = Window.partitionBy("company_name").orderBy("first", "category")
    previous_end = F.max("last").over(
        company_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "starts",
            F.coalesce(F.col("first") - previous_end > gap_seconds, F.lit(True)),
        )
        .withColumn("episode_no", F.count_if("starts").over(company_window).cast("int"))
        .groupBy("company_name", "episode_no")
        .agg(
            F.timestamp_seconds(F.min("first")).alias("started_at"),
            F.timestamp_seconds(F.max("last")).alias("ended_at"),
            F.sum("events").alias("event_count"),
            F.count_distinct("category").alias("categories"),
            F.max("severity").alias("max_severity"),
        )
    )


def _with_next_occurrence(
    buckets: DataFrame, next_by_parent: DataFrame, parent_col: str, bucket_col: str
) -> DataFrame:
    """For each time bucket and `next_category`, set `after` to that category's first occurrence after the bucket.

    `buckets` holds each category's `first` epoch second per bucket. `next_by_parent` holds `after` for the enclosing
    parent buckets, which is the fallback when there is no later occurrence within the same parent.
    """
    descending_window = Window.partitionBy(
        "company_name", parent_col, "next_category"
    ).orderBy(F.desc(bucket_col))
    occurrence = F.when(F.col("category") == F.col("next_category"), F.col("first"))
    next_within_parent = F.min(occurrence).over(
        descending_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return buckets.join(next_by_parent, ["company_name", parent_col]).withColumn(
        "after", F.coalesce(next_within_parent, "after")
    )


def compute_follow_on_stats(records: DataFrame, horizon_hours: int = 720) -> DataFrame:
    """For each ordered category pair, compute how often and how soon the second follows the first at the same company.

    To avoid an event-level self-join, the next occurrence is looked up hierarchically: within the event's hour, then
    within its cell (a multi-hour bucket), then among the first occurrences in the next few cells, which are propagated
    backward. A window partition therefore holds only one company's seconds within an hour or hours within a cell.
    """
    horizon_seconds = horizon_hours * SECONDS_PER_HOUR
    hour = F.floor(F.col("second") / SECONDS_PER_HOUR).alias("hour")
    cell = F.floor(F.col("hour") / math.ceil(horizon_hours / _CELLS_PER_HORIZON)).alias(
        "cell"
    )
    categorized = (
        _prepare_timestamped_records(records)
        .filter(F.isnotnull("category"))
        .withColumn("first", F.col("second"))
    )
    counts_by_second = checkpointed(
        categorized.groupBy("company_name", hour, "category", "first").count()
    )
    first_by_hour = counts_by_second.groupBy(
        "company_name", cell, "hour", "category"
    ).agg(F.min("first").alias("first"))
    next_by_cell = (
        first_by_hour.groupBy(
            "company_name",
            F.col("cell").alias("own_cell"),
            F.col("category").alias("next_category"),
        )
        .agg(F.min("first").alias("first"))
        .withColumn(
            "cell",
            F.explode(F.sequence(F.col("own_cell") - _CELLS_PER_HORIZON, "own_cell")),
        )
        .groupBy("company_name", "cell", "next_category")
        .agg(
            F.min(F.when(F.col("cell") < F.col("own_cell"), F.col("first"))).alias(
                "after"
            )
        )
    )
    next_by_hour = _with_next_occurrence(first_by_hour, next_by_cell, "cell", "hour")
    next_by_hour = next_by_hour.select(
        "company_name", "hour", "next_category", "after"
    ).distinct()
    follow_on_counts = (
        _with_next_occurrence(counts_by_second, next_by_hour, "hour", "first")
        .withColumn("lag", F.col("after") - F.col("first"))
        .filter(
            (F.col("category") != F.col("next_category"))
            & (F.col("lag") <= horizon_seconds)
        )
        .groupBy("category", "next_category")
        .agg(
            F.sum("count").alias("followed_events"),
            F.sum(F.col("lag") / SECONDS_PER_DAY * F.col("count")).alias("lag_days"),
        )
    )
    category_totals = counts_by_second.groupBy("category").agg(
        F.sum("count").alias("first_events")
    )
    return follow_on_counts.join(category_totals, "category").select(
        F.col("category").alias("first_category"),
        "next_category",
        "first_events",
        "followed_events",
        (F.col("followed_events") / F.col("first_events")).alias("follow_rate"),
        (F.col("lag_days") / F.col("followed_events")).alias("mean_lag_days"),
    )
