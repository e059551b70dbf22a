"""Fast approximate aggregation queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.analytics import estimates
from riskloom.plans import REPORT_DATE
from riskloom.sources.tables import DataFolder
from riskloom.storage.exports import export_report
from riskloom.storage.workspace import new_folder


def approx_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct companies affected per country and category."""
    return estimates.estimate_distinct_companies(
        DataFolder(spark, data_dir).table("scoring_records")
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the median and upper percentiles of event scores per category."""
    return estimates.estimate_score_quantiles(
        DataFolder(spark, data_dir).table("scoring_records"), as_of
    )


def approx_most_reported_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that account for at least 0.5% of raw records, with estimated counts."""
    return estimates.find_frequent_companies(
        DataFolder(spark, data_dir).table("raw_events")
    )


def approx_running_unique_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct event counts from sketches written to `<output>/daily_sketches`."""
    sketches_df = estimates.build_daily_event_sketches(
        DataFolder(spark, data_dir).valid_events()
    )
    exported_df = export_report(
        sketches_df, output or new_folder(spark, "sketches"), "daily_sketches"
    )
    return estimates.estimate_cumulative_distinct_events(exported_df)
