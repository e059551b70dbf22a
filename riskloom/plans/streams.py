"""Queries that replay stored tables through the streaming jobs.

Each table is replayed in several batches. The job stops after each batch and resumes from its checkpoint for the
next. `output` must be empty, or the same history would be counted twice.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import epoch_seconds
from riskloom.operators.validation import CLEANED_FIELDS
from riskloom.plans import REPORT_DATE
from riskloom.sources.folders import restore_files
from riskloom.sources.tables import DataFolder
from riskloom.storage.workspace import empty_folder
from riskloom.streaming.corroboration import CorroborationJob
from riskloom.streaming.feed_pages import FeedPagesJob
from riskloom.streaming.intake import CsvFolderJob, DeduplicationJob, ValidationJob
from riskloom.streaming.monitors import SavedSearchesJob, WeeklyWindowsJob
from riskloom.streaming.replay import split_into_deliveries, replay
from riskloom.streaming.scores import LevelAlertsJob, LiveScoresJob


def _raw_deliveries(data: DataFolder) -> list[DataFrame]:
    return split_into_deliveries(data.table("raw_events"), "arrival_no")


def _typed_deliveries(data: DataFolder, unused: Sequence[str] = ()) -> list[DataFrame]:
    return split_into_deliveries(
        data.table("scoring_records").drop(*unused), "record_no"
    )


def stream_csv_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream CSV files from a landing directory and return received, valid and rejected record counts per file."""
    data = DataFolder(spark, data_dir)
    job = CsvFolderJob(spark, empty_folder(spark, output, "stream"), data.rules)
    for batch_df in split_into_deliveries(data.table("csv_files"), "file_id"):
        job.run(restore_files(batch_df, f"{job.folder}/inbox", "csv"))
    return job.load_report().drop("folder", "file_name")


def stream_api_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream API responses out of order and return each feed's final pagination position."""
    responses_df = DataFolder(spark, data_dir).table("api_responses")
    job = FeedPagesJob(spark, empty_folder(spark, output, "stream"))
    replay(
        split_into_deliveries(responses_df, F.hash("feed_id", "page", "attempt")), job
    )
    job.settle()
    return job.positions()


def stream_validate_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate streamed raw records and return each one's route, with its cleaned values or rejection reason."""
    data = DataFolder(spark, data_dir)
    job = ValidationJob(spark, empty_folder(spark, output, "stream"), data.rules)
    replay(_raw_deliveries(data), job)
    rejected_df = job.quarantine().select(
        "arrival_no", F.lit("rejected").alias("route"), "reason"
    )
    valid_df = job.events().select(
        "arrival_no", F.lit("valid").alias("route"), *CLEANED_FIELDS
    )
    return rejected_df.unionByName(valid_df, allowMissingColumns=True)


def stream_deduplicate_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate streamed raw records, keeping the first occurrence of each event."""
    data = DataFolder(spark, data_dir)
    job = DeduplicationJob(spark, empty_folder(spark, output, "stream"), data.rules)
    replay(_raw_deliveries(data), job)
    event_cols = (
        "company_name",
        "category",
        "severity",
        "confidence",
        "published_at",
        "description",
    )
    return job.events().select("arrival_no", *event_cols)


def stream_company_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Stream raw records and return the final state of the live company scores table."""
    data = DataFolder(spark, data_dir)
    job = LiveScoresJob(spark, empty_folder(spark, output, "stream"), as_of, data.rules)
    replay(_raw_deliveries(data), job)
    return job.scores()


def stream_risk_level_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Stream `scoring_records` and return an alert for each record that changes its company's risk level."""
    job = LevelAlertsJob(spark, empty_folder(spark, output, "stream"), as_of)
    replay(_typed_deliveries(DataFolder(spark, data_dir), unused=["description"]), job)
    return job.alerts()


def stream_weekly_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream `scoring_records` and count on-time and late events per category in sliding one-week windows."""
    job = WeeklyWindowsJob(spark, empty_folder(spark, output, "stream"))
    replay(_typed_deliveries(DataFolder(spark, data_dir)), job)
    return job.windows()


def stream_saved_searches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream `scoring_records` and return the matches for each saved event search."""
    data = DataFolder(spark, data_dir)
    job = SavedSearchesJob(spark, empty_folder(spark, output, "stream"))
    replay(_typed_deliveries(data, unused=["description"]), job)
    return job.results(data.table("read_requests"))


def stream_corroborations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match streamed CSV and API records that report the same event within two days of each other."""
    data = DataFolder(spark, data_dir)
    job = CorroborationJob(spark, empty_folder(spark, output, "stream"), data.rules)
    received_epoch_seconds = epoch_seconds(F.col("received_at")).cast("bigint")
    replay(split_into_deliveries(data.table("raw_events"), received_epoch_seconds), job)
    return job.matches()
