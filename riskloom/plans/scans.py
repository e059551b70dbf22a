"""Queries that read archived CSV files, JSON files and API responses into raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.analytics.field_types import count_field_types
from riskloom.functions.documents import AS_FIELD_TYPES
from riskloom.schemas import RAW_FIELDS
from riskloom.sources import api_log
from riskloom.sources.arrivals import (
    channel_counts,
    combine_channels,
    with_arrival_rank,
)
from riskloom.sources.csv_files import CsvFiles
from riskloom.sources.json_files import read_json_files
from riskloom.sources.tables import DataFolder
from riskloom.storage.exports import export_report
from riskloom.storage.workspace import new_folder, materialize_as_parquet


def _combine_csv_and_api(data: DataFolder) -> DataFrame:
    csv_df = CsvFiles.in_archive(data.table("csv_files")).records()
    api_df = api_log.read_feeds(data.table("api_responses")).records
    return combine_channels({"csv": csv_df, "api": api_df})


def scan_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV records as strings, mapping columns by header and numbering records within each file."""
    return (
        CsvFiles.at(spark, DataFolder(spark, data_dir).restored_files("csv"))
        .records()
        .drop("folder", "file_name")
    )


def csv_header_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report internal and partner CSV files with header drift or malformed quoting in `<output>/csv_header_drift`."""
    data = DataFolder(spark, data_dir)
    internal_df, partner_df = (
        CsvFiles.in_archive(data.table(origin))
        .drift()
        .select(F.lit(origin).alias("origin"), "*")
        for origin in ("csv_files", "partner_csv_files")
    )
    report_df = internal_df.union(partner_df).drop("folder", "file_name")
    return export_report(
        report_df, output or new_folder(spark, "scan"), "csv_header_drift"
    )


def scan_json_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the objects in all JSON array files as string fields. List other files in `<output>/unreadable_files`."""
    scan = read_json_files(spark, DataFolder(spark, data_dir).restored_files("json"))
    export_report(
        scan.unreadable, output or new_folder(spark, "scan"), "unreadable_files"
    )
    return scan.records.drop("folder", "file_name")


def json_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON value types of records in the JSON files and API feeds."""
    data = DataFolder(spark, data_dir)
    files_df = read_json_files(
        spark, data.restored_files("json"), reading=AS_FIELD_TYPES
    ).records
    feeds_df = api_log.read_feeds(
        data.table("api_responses"), reading=AS_FIELD_TYPES
    ).records
    files_df = files_df.select(F.lit("json_files"), "file_id", "types")
    feeds_df = feeds_df.select(F.lit("api_responses"), "feed_id", "types")
    return count_field_types(
        files_df.union(feeds_df).toDF("origin", "delivery", "types")
    )


def scan_api_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read each feed up to its end or first failed page and write page statuses to `<output>/pages_tried`."""
    scan = api_log.read_feeds(DataFolder(spark, data_dir).table("api_responses"))
    export_report(scan.pages, output or new_folder(spark, "scan"), "pages_tried")
    return scan.records


def scan_api_skipping_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read each feed, skipping failed pages and listing them in `<output>/skipped_pages`."""
    scan = api_log.read_feeds_past_failures(
        DataFolder(spark, data_dir).table("api_responses")
    )
    export_report(scan.pages, output or new_folder(spark, "scan"), "skipped_pages")
    return scan.records


def api_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged page's outcome under the retry policy, including pages that pagination never reaches."""
    outcomes_df = api_log.page_outcomes(
        api_log.parse_responses(DataFolder(spark, data_dir).table("api_responses"))
    )
    return outcomes_df.select(
        "feed_id", "page", "outcome", "attempts_used", "record_count"
    )


def api_feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each feed stopped, and how many records are missing from its declared total."""
    return api_log.feed_completeness(DataFolder(spark, data_dir).table("api_responses"))


def source_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records received from the CSV files and API feeds."""
    return channel_counts(
        _combine_csv_and_api(DataFolder(spark, data_dir)), "csv", "api"
    )


def union_raw_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union CSV and API records, ranked by arrival with CSV first, and write totals to `<output>/record_counts`."""
    records_df = materialize_as_parquet(
        _combine_csv_and_api(DataFolder(spark, data_dir)), "raw-records"
    )
    export_report(
        channel_counts(records_df, "csv", "api"),
        output or new_folder(spark, "scan"),
        "record_counts",
    )
    lineage_cols = (
        "channel",
        "arrival.origin_id",
        "arrival.page",
        "arrival.record_pos",
    )
    return with_arrival_rank(records_df).select(
        "arrival_rank", *lineage_cols, *RAW_FIELDS
    )
