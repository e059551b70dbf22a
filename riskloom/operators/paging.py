"""DataFrame pagination, with each page wrapped in the response envelope used by paginated feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import ceil_div
from riskloom.operators.ranking import MAX_SINGLE_TASK_LIMIT, with_global_row_number
from riskloom.operators.requests import get_endpoint_requests
from riskloom.operators.skew import salted_join
from riskloom.rules import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE

ENVELOPE_COLUMNS = ("page", "page_size", "total", "total_pages", "has_more")


def _with_envelope(pages: DataFrame, total_rows: int) -> DataFrame:
    return (
        pages.withColumn("total", F.lit(total_rows).cast("bigint"))
        .withColumn("total_pages", ceil_div(F.col("total"), F.col("page_size")))
        .withColumn("has_more", F.col("page") < F.col("total_pages"))
    )


def _group_into_pages(df: DataFrame, order_col: str, page_size: int) -> DataFrame:
    record = F.struct(order_col, *(name for name in df.columns if name != order_col))
    return (
        with_global_row_number(df, [order_col], "_place")
        .groupBy(ceil_div(F.col("_place"), F.lit(page_size)).alias("page"))
        .agg(F.sort_array(F.collect_list(record)).alias("results"))
    )


def _clamp_page_size(page_size: int) -> int:
    return min(max(page_size, 1), MAX_PAGE_SIZE)


def paginate(
    df: DataFrame, order_col: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one envelope per page, with its rows in `results` sorted by the unique column `order_col`."""
    page_size = _clamp_page_size(page_size)
    pages = _group_into_pages(df, order_col, page_size).withColumn(
        "page_size", F.lit(page_size)
    )
    return _with_envelope(pages, df.count()).select(*ENVELOPE_COLUMNS, "results")


def get_page(
    df: DataFrame, order_col: str, page: int = 1, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return a single page of `paginate`. Page numbers below 1 are clamped to 1, and pages past the end are empty."""
    page = max(page, 1)
    page_size = _clamp_page_size(page_size)
    row_limit = page * page_size
    candidates = (
        df.orderBy(order_col).limit(row_limit)
        if row_limit <= MAX_SINGLE_TASK_LIMIT
        else df
    )
    requested_page = _group_into_pages(candidates, order_col, page_size).filter(
        F.col("page") == page
    )
    results = requested_page.agg(F.flatten(F.collect_list("results")).alias("results"))
    response = results.withColumns({"page": F.lit(page), "page_size": F.lit(page_size)})
    return _with_envelope(response, df.count()).select(*ENVELOPE_COLUMNS, "results")


def answer_page_requests(
    requests: DataFrame, df: DataFrame, order_col: str
) -> DataFrame:
    """Return an envelope for each `page` request, with the `order_col` values of its rows as `results`.

    Out-of-range page numbers and sizes are clamped, and pages past the end are empty. The table is split once into
    blocks of the maximum page size, so any requested page is a slice of two adjacent blocks.
    """
    requested_size = F.coalesce("page_size", F.lit(DEFAULT_PAGE_SIZE))
    page_requests = (
        get_endpoint_requests(requests, "page", "page", "page_size")
        .withColumn("page", F.greatest("page", F.lit(1)))
        .withColumn(
            "page_size",
            F.least(F.greatest(requested_size, F.lit(1)), F.lit(MAX_PAGE_SIZE)),
        )
        .withColumn("skipped", (F.col("page").cast("bigint") - 1) * F.col("page_size"))
        .withColumn("block", ceil_div(F.col("skipped") + 1, F.lit(MAX_PAGE_SIZE)))
    )
    block_pairs = (
        _group_into_pages(df.select(order_col), order_col, MAX_PAGE_SIZE)
        .select(
            F.explode(F.array(F.col("page") - 1, "page")).alias("block"),
            F.col("results")[order_col].alias("ids"),
        )
        .groupBy("block")
        .agg(F.sort_array(F.flatten(F.collect_list("ids"))).alias("ids"))
    )
    responses = salted_join(
        page_requests, block_pairs, ["block"], ["request_id"], "left"
    )
    start = (F.col("skipped") % MAX_PAGE_SIZE + 1).cast("int")
    results = F.slice(F.coalesce("ids", F.array()), start, F.col("page_size"))
    return _with_envelope(responses, df.count()).select(
        "request_id", *ENVELOPE_COLUMNS, results.alias("results")
    )
