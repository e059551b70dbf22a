"""Audit queries on `raw_events`: data quality, reporting sources and near-duplicates."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.analytics import near_duplicates, outlets, quality, rule_gaps
from riskloom.operators.validation import rejected_records
from riskloom.sources.tables import DataFolder
from riskloom.storage.exports import export_report
from riskloom.storage.workspace import new_folder


def data_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records affected by each known data quality issue."""
    return quality.count_issues(DataFolder(spark, data_dir).checked_events())


def daily_intake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, invalid, duplicate and new records per channel and day."""
    return quality.summarize_daily_intake(DataFolder(spark, data_dir).checked_events())


def unlisted_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category and country spellings that are missing from the alias tables."""
    data = DataFolder(spark, data_dir)
    alias_tables = {
        "category": data.table("category_aliases"),
        "country": data.table("country_aliases"),
    }
    return rule_gaps.find_unmapped_spellings(data.table("raw_events"), alias_tables)


def unparsed_date_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamp patterns that no supported format parses, with the number of records affected by each."""
    return rule_gaps.find_unparsed_date_patterns(
        DataFolder(spark, data_dir).checked_events()
    )


def event_id_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source event IDs shared by multiple valid records and report whether they refer to the same event."""
    return quality.find_reused_event_ids(DataFolder(spark, data_dir).valid_events())


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source count for each duplicated event and how much its duplicates differ."""
    return quality.find_duplicate_conflicts(DataFolder(spark, data_dir).valid_events())


def reconcile_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each company's events by ingestion channel: CSV only, API only or both."""
    return quality.compute_channel_overlap(DataFolder(spark, data_dir).valid_events())


def reject_review_sample(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    per_stratum: int = 20,
    output: str | None = None,
) -> DataFrame:
    """Return a reproducible sample of rejected records, stratified by reason and channel.

    The sampled records are written with their raw values to `<output>/reject_sample`.
    """
    rejected_df = rejected_records(DataFolder(spark, data_dir).checked_events())
    sample_df = quality.stratified_sample(rejected_df, per_stratum, seed)
    exported_df = export_report(
        sample_df, output or new_folder(spark, "sample"), "reject_sample"
    )
    return exported_df.select(
        "arrival_no", "reason", "channel", "stratum_size", "weight"
    )


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source's volume, rejects, duplicates, mean confidence and median delivery latency."""
    return outlets.build_source_scorecard(DataFolder(spark, data_dir).checked_events())


def source_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead times between pairs of sources that report the same events."""
    return outlets.compute_lead_times(DataFolder(spark, data_dir).valid_events())


def source_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by how often others repeat their events, giving more weight to influential sources."""
    return outlets.influence(DataFolder(spark, data_dir).valid_events())


def source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each source's severities agree with those of other sources."""
    return outlets.compute_source_reliability(
        DataFolder(spark, data_dir).valid_events()
    )


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster company names with their misspellings, using the most frequent spelling as the canonical name."""
    return near_duplicates.cluster_company_names(
        DataFolder(spark, data_dir).table("raw_events")
    )


def reworded_event_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate event pairs that deduplication missed because of small wording differences."""
    return near_duplicates.find_near_duplicate_pairs(
        DataFolder(spark, data_dir).unique_events()
    )


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster deduplicated events into stories (connected components of near-duplicate pairs)."""
    return near_duplicates.stories(DataFolder(spark, data_dir).unique_events())
