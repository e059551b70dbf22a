"""Single-request queries over companies and events.

Filters are case-insensitive but are neither trimmed nor alias-mapped, so `USA` does not match `United States`.
Filters that are None or empty are ignored, and null values never match an active filter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranking import SortOrder, top_n_rows, with_global_row_number
from riskloom.rules import DEFAULT_LIMIT


def risk_score_order() -> SortOrder:
    """Return the sort order for company lists: by score descending, then by name."""
    return [F.desc("company_risk_score"), *company_name_order()]


def company_name_order() -> SortOrder:
    """Return the case-insensitive sort order for company names, with ties broken by code point."""
    return [F.lower("company_name"), "company_name"]


def detail_columns() -> list[Column | str]:
    """Return the summary columns included in a company lookup."""
    score = F.col("company_risk_score").alias("risk_score")
    return ["company_name", score, "risk_level", "event_count", "top_categories"]


def _apply_filters(df: DataFrame, **filters: str | None) -> DataFrame:
    for name, value in filters.items():
        if value:
            df = df.filter(F.lower(name) == F.lower(F.lit(value)))
    return df


def list_companies(
    summaries: DataFrame,
    risk_level: str | None = None,
    country: str | None = None,
    minimum_score: float | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the highest-risk companies that match all given filters.

    `country` is compared with the single country in the company's summary.
    """
    matches = _apply_filters(summaries, country=country)
    if risk_level:
        matches = matches.filter(F.col("risk_level") == risk_level.upper())
    if minimum_score is not None:
        matches = matches.filter(F.col("company_risk_score") >= minimum_score)
    return top_n_rows(matches, risk_score_order(), limit)


def company_detail(summaries: DataFrame, company_name: str) -> DataFrame:
    """Look up a company by case-insensitive name, returning at most one row: the first match by code point."""
    matches = summaries.filter(F.lower("company_name") == F.lower(F.lit(company_name)))
    return matches.orderBy("company_name").limit(1).select(*detail_columns())


def company_directory(summaries: DataFrame) -> DataFrame:
    """Return all companies, with their alphabetical rank in `place`."""
    return with_global_row_number(summaries, company_name_order(), "place").select(
        "place", *summaries.columns
    )


def list_events(
    events: DataFrame,
    country: str | None = None,
    category: str | None = None,
    limit: int = DEFAULT_LIMIT,
    order_col: str = "arrival_no",
) -> DataFrame:
    """Return the first `limit` events that match all given filters, in arrival order by default."""
    return top_n_rows(
        _apply_filters(events, country=country, category=category), [order_col], limit
    )
