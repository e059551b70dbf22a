"""Streaming aggregations over typed records. Results are independent of arrival order and batch boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.dates import SECONDS_PER_HOUR, seconds_between
from riskloom.functions.text import null_to_empty, trim_whitespace
from riskloom.operators.requests import (
    event_filters,
    get_endpoint_requests,
    with_request_filters,
    explode_filter_combinations,
)
from riskloom.operators.scoring import with_publication_time
from riskloom.operators.skew import salted_join
from riskloom.storage.batches import AppendTable, UpsertTable
from riskloom.streaming.job import StreamingJob

WINDOW_LENGTH, WINDOW_STEP = "7 days", "1 day"
LATE_AFTER_HOURS = 168


class WeeklyWindowsJob(StreamingJob):
    """Counts events per category in 7-day sliding windows of publication time.

    Late and undated records are written to a separate table. Lateness is based on each record's `received_at`
    rather than a watermark, which a single far-future date would advance past all valid records. State needs no
    eviction, since it holds one row per category and calendar day.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, base_dir, interval)
        self.counts = UpsertTable(
            spark, f"{base_dir}/windows", ["window_start", "category"]
        )
        self.exceptions = AppendTable(spark, f"{base_dir}/set_aside")

    def start(self, records: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of typed records."""
        is_late = (
            seconds_between(F.col("published"), F.col("received_at"))
            > LATE_AFTER_HOURS * SECONDS_PER_HOUR
        )
        problem = F.when(F.isnull("published"), "undated").when(is_late, "late")
        classified = with_publication_time(records).withColumn("problem", problem)
        is_on_time = F.isnull("problem")
        windows = (
            classified.filter(F.isnotnull("published"))
            .withColumn("category", null_to_empty(trim_whitespace("category")))
            .groupBy(F.window("published", WINDOW_LENGTH, WINDOW_STEP), "category")
            .agg(
                F.count_if(is_on_time).alias("event_count"),
                F.count_if(~is_on_time).alias("late_count"),
                F.avg(F.when(is_on_time, F.col("severity"))).alias("mean_severity"),
            )
        )
        counts = windows.select(
            F.col("window.start").cast("date").alias("window_start"),
            *windows.columns[1:],
        )
        excluded = classified.filter(~is_on_time).select(*records.columns, "problem")
        return [
            self._upsert("windows", counts, self.counts),
            self._append("set_aside", excluded, self.exceptions),
        ]

    def windows(self) -> DataFrame:
        """Return the current counts per window and category."""
        return self.counts.read()

    def set_aside(self) -> DataFrame:
        """Return the records whose `problem` is `late` or `undated`."""
        return self.exceptions.read()


class SavedSearchesJob(StreamingJob):
    """Maintains pre-aggregated results for every combination of country and category filters.

    A record matches at most four combinations, so the cost per record is independent of the number of saved
    searches, and searches saved later still cover the full history.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, base_dir, interval)
        self.table = UpsertTable(
            spark, f"{base_dir}/search_results", list(event_filters())
        )

    def start(self, records: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of typed records."""
        match_stats = (
            explode_filter_combinations(records, event_filters())
            .groupBy(*self.table.keys)
            .agg(
                F.count("*").alias("matches"),
                F.max("record_no").alias("last_record_no"),
                F.max("severity").alias("max_severity"),
            )
        )
        return [self._upsert("search_results", match_stats, self.table)]

    def results(self, requests: DataFrame) -> DataFrame:
        """Return the current result for each `events` request, including requests with no matches."""
        searches = with_request_filters(
            get_endpoint_requests(requests, "events", "country", "category"),
            event_filters(),
        )
        joined = salted_join(
            searches, self.table.read(), self.table.keys, ["request_id"], "left"
        )
        return joined.select(
            "request_id",
            F.zeroifnull("matches").alias("matches"),
            "last_record_no",
            "max_severity",
        )
