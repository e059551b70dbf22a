"""Queries for event scores, company scores and profiles under the standard rules and what-if scenarios."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.analytics import (
    geography,
    near_duplicates,
    ratings,
    score_history,
    what_if,
)
from riskloom.jobs.score_export import score_and_export
from riskloom.operators import profiles, scoring
from riskloom.plans import REPORT_DATE
from riskloom.sources.tables import DataFolder
from riskloom.storage.partitions import PartitionedTable
from riskloom.storage.workspace import new_folder


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).table("scoring_records")


def event_risk_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the age, recency weight and risk score of each row in `scoring_records`."""
    scored_df = scoring.score_events(
        DataFolder(spark, data_dir).table("scoring_records"), as_of
    )
    return scored_df.select(
        "record_no", "company_name", "days_old", "recency_weight", "event_risk_score"
    )


def score_companies(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Compute the risk score and level for each company name and export them to `<output>/company_scores`."""
    return score_and_export(
        _records(spark, data_dir), output or new_folder(spark, "scores"), as_of
    )


def top_events_per_company(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the top five records that determine each company's score."""
    top_events_df = scoring.top_events(
        scoring.filter_named_records(_records(spark, data_dir)), as_of, "record_no"
    )
    return top_events_df.select(
        "company_name", "place", "record_no", "category", "days_old", "event_risk_score"
    )


def company_summaries(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each company's score, risk level, country, event count and three most frequent categories."""
    return profiles.company_summaries(_records(spark, data_dir), as_of, "record_no")


def company_category_profile(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Summarize events and scores per company and category."""
    return profiles.category_profiles(_records(spark, data_dir), as_of, "record_no")


def risk_distribution(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the company count and mean score per risk level directly from raw events."""
    scores_df = scoring.company_scores(
        DataFolder(spark, data_dir).unique_events(), as_of
    )
    return ratings.compute_mean_scores_by_level(scores_df, "company_risk_score")


def suffix_folded_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score companies from raw events, merging names that differ only by a legal suffix."""
    return what_if.score_with_suffixes_stripped(
        DataFolder(spark, data_dir).valid_events(), as_of
    )


def typo_merged_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score companies, replacing each misspelled name with its cluster's canonical name before deduplication."""
    data = DataFolder(spark, data_dir)
    clusters_df = near_duplicates.cluster_company_names(data.table("raw_events"))
    return what_if.score_with_typos_merged(data.valid_events(), clusters_df, as_of)


def confident_company_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare company scores from raw events with and without low-confidence events."""
    return what_if.score_high_confidence_events(
        DataFolder(spark, data_dir).unique_events(), as_of
    )


def story_company_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score companies from raw events, counting each story (cluster of near-duplicate reports) once."""
    return what_if.score_top_report_per_story(
        DataFolder(spark, data_dir).unique_events(), as_of
    )


def scoring_sensitivity(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count companies whose risk level changes with a different number of top events or with no recency decay."""
    return what_if.analyze_sensitivity(_records(spark, data_dir), as_of)


def daily_score_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    days: int = 30,
    output: str | None = None,
) -> DataFrame:
    """Each company's score on each of the last `days` dates, as written to those of `<output>/daily_scores`."""
    start_date = as_of - timedelta(days=days - 1)
    history_df = score_history.compute_daily_scores(
        _records(spark, data_dir), start_date, as_of
    )
    table = PartitionedTable(
        spark, f"{output or new_folder(spark, 'backfill')}/daily_scores", ["as_of_date"]
    )
    stored_df = table.replace(
        history_df,
        covered=(start_date + timedelta(days=offset) for offset in range(days)),
    )
    return stored_df.filter(F.col("as_of_date").between(start_date, as_of))


def score_decay_outlook(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Project each company's next drop in risk level and its minimum score, assuming no new events."""
    return score_history.project_score_decay(_records(spark, data_dir), as_of)


def late_event_restatement(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 6, 30)
) -> DataFrame:
    """Compare each company's point-in-time score for a past date with the score restated for late-arriving events."""
    return score_history.compute_restated_scores(_records(spark, data_dir), as_of)


def country_peer_ranks(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rank each company within its country and overall, and include the country's median score."""
    return geography.compute_peer_ranks(company_summaries(spark, data_dir, as_of))


def country_category_rollup(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate deduplicated events, companies and scores by country, category and month, with all subtotals."""
    return geography.build_event_cube(
        DataFolder(spark, data_dir).unique_events(), as_of
    )
