"""Time series queries on events and ratings."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.analytics import ratings, timelines
from riskloom.sources.tables import DataFolder


def risk_level_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score per risk level for each stored rating run."""
    return ratings.compute_mean_scores_by_level(
        DataFolder(spark, data_dir).table("past_ratings").distinct(),
        "rating",
        "rated_on",
    )


def risk_level_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize company risk level transitions between consecutive rating runs."""
    return ratings.compute_rating_migration(
        DataFolder(spark, data_dir).table("past_ratings")
    )


def events_with_prior_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each row in `scoring_records` to its company's prior rating, to assess whether ratings were predictive."""
    data = DataFolder(spark, data_dir)
    records_df = data.table("scoring_records").select(
        "record_no", "severity", "company_name", "published_at"
    )
    rated_df = ratings.with_prior_rating(
        records_df, data.table("past_ratings"), "record_no"
    )
    return rated_df.drop("company_name", "published_at")


def rating_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of companies with a severe event within 30 days, per rating run and risk level."""
    data = DataFolder(spark, data_dir)
    return ratings.compute_hit_rates(
        data.table("past_ratings"), data.table("scoring_records")
    )


def event_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a company's event count spikes relative to the previous four weeks."""
    return timelines.detect_bursts(DataFolder(spark, data_dir).table("scoring_records"))


def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each company's events into episodes separated by more than three days of inactivity."""
    return timelines.sessionize_events(
        DataFolder(spark, data_dir).table("scoring_records")
    )


def category_follow_ons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how soon one event category follows another at the same company."""
    return timelines.compute_follow_on_stats(
        DataFolder(spark, data_dir).table("scoring_records")
    )
