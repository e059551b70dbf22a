"""Queries that clean, validate and deduplicate `raw_events`."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.dates import normalize_timestamp
from riskloom.functions.numbers import clean_confidence, clean_severity
from riskloom.functions.text import clean_company_name
from riskloom.operators import validation
from riskloom.operators.deduplication import (
    KEY_FIELDS,
    event_key_columns,
    find_duplicate_records,
)
from riskloom.rules import DATE_FORMATS
from riskloom.schemas import RAW_FIELDS
from riskloom.sources.tables import DataFolder
from riskloom.storage.exports import export_report
from riskloom.storage.workspace import new_folder, materialize_as_parquet


def normalize_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's company name."""
    raw_df = DataFolder(spark, data_dir).table("raw_events")
    return raw_df.select(
        "arrival_no", clean_company_name("company_name").alias("company_name")
    )


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's category to its canonical name, or null if it is unmapped."""
    data = DataFolder(spark, data_dir)
    cleaned_df = validation.clean_categories(
        data.table("raw_events"), data.aliases("category")
    )
    return cleaned_df.select("arrival_no", "category")


def normalize_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's country to its canonical name, falling back to the title-cased input if it is unmapped."""
    data = DataFolder(spark, data_dir)
    cleaned_df = validation.clean_countries(
        data.table("raw_events"), data.aliases("country")
    )
    return cleaned_df.select("arrival_no", "country")


def normalize_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's severity to an integer from 1 to 5, or null if it is invalid."""
    raw_df = DataFolder(spark, data_dir).table("raw_events")
    return raw_df.select("arrival_no", clean_severity("severity").alias("severity"))


def normalize_confidences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's confidence to a number from 0 to 1, or null if it is invalid."""
    raw_df = DataFolder(spark, data_dir).table("raw_events")
    return raw_df.select(
        "arrival_no", clean_confidence("confidence").alias("confidence")
    )


def normalize_published_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's publication timestamp to a standard UTC format, or null if it cannot be parsed."""
    raw_df = DataFolder(spark, data_dir).table("raw_events")
    return raw_df.select(
        "arrival_no",
        normalize_timestamp(raw_df["published_at"], DATE_FORMATS).alias("published_at"),
    )


def validate_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return cleaned, typed valid records and write invalid ones to `<output>/rejected` with a rejection reason."""
    routed_df = materialize_as_parquet(
        validation.with_route(DataFolder(spark, data_dir).checked_events()),
        "checked",
        ["route"],
    )
    export_report(
        validation.select_rejected_route(routed_df),
        output or new_folder(spark, "validation"),
        "rejected",
    )
    return validation.select_valid_route(routed_df).select(
        "arrival_no", "channel", *RAW_FIELDS
    )


def rejected_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid records to `<output>/rejected` with their raw values and first failed rule, and return them."""
    rejected_df = validation.rejected_records(
        DataFolder(spark, data_dir).checked_events()
    )
    rejected_df = rejected_df.select("arrival_no", *RAW_FIELDS, "reason")
    return export_report(
        rejected_df, output or new_folder(spark, "validation"), "rejected"
    )


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid records by company, category and description, keeping the first to arrive."""
    return (
        DataFolder(spark, data_dir)
        .unique_events()
        .select("arrival_no", "channel", *RAW_FIELDS)
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dropped duplicate with its deduplication key and the arrival number of the retained record."""
    detail_cols = ("event_id", "severity", "confidence", "published_at")
    valid_df = (
        DataFolder(spark, data_dir)
        .valid_events()
        .select("arrival_no", *detail_cols, *KEY_FIELDS)
    )
    return find_duplicate_records(valid_df).select(
        "arrival_no", "kept_arrival_no", *detail_cols, *event_key_columns()
    )
