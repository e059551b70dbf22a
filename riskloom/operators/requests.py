"""Batch processing of read requests, with the same semantics as `riskloom.operators.search`.

Optional filters would force a nested loop join between requests and rows. Instead, an omitted filter is encoded as
an empty string and each row is exploded into every filter combination it satisfies, which allows an equi-join.
Requests with identical filters share one ranked list.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import null_to_empty
from riskloom.operators.ranking import SortOrder, top_per_group
from riskloom.operators.search import detail_columns, risk_score_order
from riskloom.operators.skew import salted_join
from riskloom.rules import DEFAULT_LIMIT
from riskloom.storage.workspace import checkpointed

Filters = Mapping[str, Column]
"""Maps an endpoint's filter names to the join key expressions evaluated on both requests and rows."""


def company_filters() -> Filters:
    """Return the equality filters for a company list."""
    return {"level_filter": F.upper("risk_level"), "country_filter": F.lower("country")}


def event_filters() -> Filters:
    """Return the equality filters for an event search."""
    return {
        "country_filter": F.lower("country"),
        "category_filter": F.lower("category"),
    }


def get_endpoint_requests(
    requests: DataFrame, endpoint: str, *param_cols: str
) -> DataFrame:
    """Select the id and given parameters of each request to `endpoint`, deduplicating retries."""
    return (
        requests.filter(F.col("endpoint") == endpoint)
        .select("request_id", *param_cols)
        .distinct()
    )


def with_request_filters(requests: DataFrame, filters: Filters) -> DataFrame:
    """Add a column for each filter, using an empty string where the request omits it."""
    return requests.withColumns(
        {name: null_to_empty(expr) for name, expr in filters.items()}
    )


def explode_filter_combinations(df: DataFrame, filters: Filters) -> DataFrame:
    """Explode each row into every filter combination it matches, with at most two values per filter."""
    for name, expr in filters.items():
        df = df.withColumn(
            name, F.explode(F.array_distinct(F.array(F.lit(""), null_to_empty(expr))))
        )
    return df


def refused_requests(requests: DataFrame) -> DataFrame:
    """Return the list and search requests that are refused because their limit is below 1."""
    refused = requests.filter(
        F.col("endpoint").isin("companies", "events") & (F.col("row_limit") < 1)
    )
    return refused.select("request_id", "endpoint", "row_limit").distinct()


def _rank_per_filter_combination(
    df: DataFrame, filters: Filters, order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top `limit` rows for each filter combination, with their rank in `place`.

    A row outside the limit for its most specific combination is also outside it for broader ones, so it is pruned
    before the explode.
    """
    candidates = top_per_group(
        with_request_filters(df, filters), list(filters), order_by, limit
    ).select(*df.columns)
    return top_per_group(
        explode_filter_combinations(candidates, filters), list(filters), order_by, limit
    )


def _join_top_matches(
    requests: DataFrame, df: DataFrame, filters: Filters, order_by: SortOrder
) -> DataFrame:
    """Join each request to its top `row_limit` matching rows, with their rank in `place`.

    Ranked lists are joined in blocks of ranks, so a request joins few rows beyond its own limit even when another
    request has a much larger one. Block n starts at rank n squared, which keeps both block size and count small.
    """
    limit = F.coalesce("row_limit", F.lit(DEFAULT_LIMIT))
    keyed_requests = (
        with_request_filters(requests, filters)
        .drop(*df.columns)
        .withColumn("row_limit", limit)
    )
    keyed_requests = checkpointed(keyed_requests.filter(F.col("row_limit") >= 1))
    max_limit = keyed_requests.agg(F.max("row_limit")).first()[0] or 1
    ranked = checkpointed(
        _rank_per_filter_combination(df, filters, order_by, max_limit)
    )
    max_rank = ranked.agg(F.max("place")).first()[0] or 1

    last_block = F.floor(F.sqrt(F.least("row_limit", F.lit(max_rank))))
    request_blocks = keyed_requests.withColumn(
        "block", F.explode(F.sequence(F.lit(1).cast("bigint"), last_block))
    )
    ranked_blocks = ranked.withColumn("block", F.floor(F.sqrt("place")))
    matches = salted_join(
        request_blocks, ranked_blocks, [*filters, "block"], ["request_id"]
    )
    return matches.filter(F.col("place") <= F.col("row_limit"))


def answer_company_lists(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the highest-risk matching companies for each `companies` request."""
    list_requests = get_endpoint_requests(
        requests, "companies", "risk_level", "country", "minimum_score", "row_limit"
    )
    companies = summaries.drop("top_categories")
    matches = _join_top_matches(
        list_requests, companies, company_filters(), risk_score_order()
    )
    # Results are sorted by score descending, so applying the minimum after ranking leaves the ranks unchanged.
    meets_minimum_score = F.isnull("minimum_score") | (
        F.col("company_risk_score") >= F.col("minimum_score")
    )
    return matches.filter(meets_minimum_score).select(
        "request_id", "place", *companies.columns
    )


def answer_event_searches(
    requests: DataFrame, events: DataFrame, order_col: str = "arrival_no"
) -> DataFrame:
    """Return the first matching events by `order_col` for each `events` request."""
    searches = get_endpoint_requests(
        requests, "events", "country", "category", "row_limit"
    )
    return _join_top_matches(searches, events, event_filters(), [order_col]).select(
        "request_id", "place", *events.columns
    )


def answer_company_lookups(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Look up the company for each `company` request. Unmatched requests get `found` false and null details."""
    name_key = F.lower("company_name").alias("name_key")
    lookup_requests = get_endpoint_requests(requests, "company", "company_name").select(
        "request_id", name_key
    )
    details = summaries.select(name_key, *detail_columns())
    deduplicated = top_per_group(details, ["name_key"], ["company_name"], 1)
    joined = salted_join(
        lookup_requests, deduplicated, ["name_key"], ["request_id"], "left"
    )
    return joined.select(
        "request_id", F.isnotnull("company_name").alias("found"), *details.columns[1:]
    )
