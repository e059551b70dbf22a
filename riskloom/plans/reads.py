"""Serving queries: lists, lookups, searches and pagination, for a single request or a table of requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import paging, profiles, requests, search
from riskloom.operators.deduplication import keep_first_arrivals
from riskloom.operators.validation import (
    validate_records,
    filter_by_category,
    valid_events,
)
from riskloom.plans import REPORT_DATE, scores
from riskloom.rules import DEFAULT_LIMIT
from riskloom.schemas import RAW_FIELDS, SCORING_FIELDS
from riskloom.sources.tables import DataFolder
from riskloom.storage.exports import export_pages, export_report
from riskloom.storage.workspace import new_folder


def _load_requests_and_export_refusals(
    data: DataFolder, endpoint: str, output: str | None
) -> DataFrame:
    requests_df = data.table("read_requests").filter(F.col("endpoint") == endpoint)
    export_report(
        requests.refused_requests(requests_df),
        output or new_folder(data.spark, "requests"),
        "refused_requests",
    )
    return requests_df


def company_leaderboard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the highest-risk companies by validating, deduplicating and scoring raw events in a single plan."""
    summaries_df = profiles.company_summaries(
        DataFolder(spark, data_dir).unique_events(), as_of
    )
    return search.list_companies(summaries_df, limit=limit)


def filter_companies(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    risk_level: str | None = "HIGH",
    country: str | None = "United States",
    minimum_score: float | None = 80.0,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the highest-risk companies filtered by level, country and minimum score. None disables a filter."""
    summaries_df = scores.company_summaries(spark, data_dir, as_of)
    return search.list_companies(
        summaries_df, risk_level, country, minimum_score, limit
    )


def search_events(
    spark: SparkSession,
    data_dir: str,
    country: str | None = "United States",
    category: str | None = "financial",
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the first `limit` deduplicated events matching the country and category. None disables a filter."""
    data = DataFolder(spark, data_dir)
    raw_df = data.table("raw_events")
    if category:
        # Duplicates share a category, so filter early to skip cleaning other categories.
        # They may differ in country, so that filter must run after deduplication.
        raw_df = filter_by_category(raw_df, category, data.rules.category_aliases)
    events_df = keep_first_arrivals(
        valid_events(validate_records(raw_df, data.rules))
    ).select("arrival_no", "channel", *RAW_FIELDS)
    return search.list_events(events_df, country, category, limit)


def company_detail_requests(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return a response for each company name lookup, including lookups with no match."""
    requests_df = DataFolder(spark, data_dir).table("read_requests")
    return requests.answer_company_lookups(
        requests_df, scores.company_summaries(spark, data_dir, as_of)
    )


def company_list_requests(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """The answer to every request for a company list. Those with a bad limit go to `<output>/refused_requests`."""
    requests_df = _load_requests_and_export_refusals(
        DataFolder(spark, data_dir), "companies", output
    )
    return requests.answer_company_lists(
        requests_df, scores.company_summaries(spark, data_dir, as_of)
    )


def event_search_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The answer to every event search. Those with a bad limit go to `<output>/refused_requests`."""
    data = DataFolder(spark, data_dir)
    response_cols = (
        "arrival_no",
        "company_name",
        "category",
        "severity",
        "published_at",
        "country",
    )
    requests_df = _load_requests_and_export_refusals(data, "events", output)
    return requests.answer_event_searches(
        requests_df, data.unique_events().select(*response_cols)
    )


def event_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination envelope and record numbers for each request for a page of `scoring_records`."""
    data = DataFolder(spark, data_dir)
    responses_df = paging.answer_page_requests(
        data.table("read_requests"), data.table("scoring_records"), "record_no"
    )
    return responses_df.withColumnRenamed("results", "record_nos")


def export_event_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export `scoring_records` as JSON pages to `<output>/event_pages` and return a summary of each page."""
    records_df = (
        DataFolder(spark, data_dir)
        .table("scoring_records")
        .select("record_no", *SCORING_FIELDS)
    )
    pages_df = export_pages(
        paging.paginate(records_df, "record_no"), output or new_folder(spark, "pages")
    )
    return pages_df.select(
        *paging.ENVELOPE_COLUMNS,
        F.size("results").alias("record_count"),
        F.array_min("results.record_no").alias("first_record_no"),
        F.array_max("results.record_no").alias("last_record_no"),
    )
