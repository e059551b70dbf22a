"""The long-term event archive, partitioned by month and category to enable partition pruning."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import month_of
from riskloom.storage.partitions import PartitionedTable

PARTITION_COLUMNS = ("published_month", "category")


def open_event_archive(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Open the archive table at `<output_dir>/event_archive`."""
    return PartitionedTable(spark, f"{output_dir}/event_archive", PARTITION_COLUMNS)


def _with_month(events: DataFrame) -> DataFrame:
    return events.withColumn("published_month", month_of("published_at"))


def write_archive(events: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the entire archive with the given cleaned events, and return it."""
    return open_event_archive(events.sparkSession, output_dir).replace(
        _with_month(events)
    )


def overwrite_month(events: DataFrame, output_dir: str, month: str) -> DataFrame:
    """Overwrite one month, e.g. `2026-07`, with that month's `events`, and return the archive.

    All of the month's partitions are replaced, so no stale category partitions remain. If the overwrite fails, the
    month is left unchanged.
    """
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}", month):
        raise ValueError(f"month must be written like 2026-07, not {month!r}")
    month_events = _with_month(events).filter(F.col("published_month") == month)
    return open_event_archive(events.sparkSession, output_dir).replace(
        month_events, [month]
    )


def partition_counts(archive: DataFrame) -> DataFrame:
    """Return event, company and country counts and the `arrival_no` range for each archive partition."""
    return archive.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("company_name").alias("companies"),
        F.count_distinct("country").alias("countries"),
        F.min("arrival_no").alias("first_arrival_no"),
        F.max("arrival_no").alias("last_arrival_no"),
    )
