"""Read paginated feeds from a log of API responses, one per page and attempt (`schemas.API_RESPONSE_SCHEMA`).

Instead of paginating sequentially, all pages of all feeds are parsed in parallel and each feed's stop page is found
by aggregation, so even a skewed feed with a third of all pages is never handled by one task. Responses are parsed and
materialized once. Pagination logic reads only their `verdict`, and one join then fetches the selected pages' records.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import documents
from riskloom.functions.documents import AS_RAW_RECORD, ItemReader
from riskloom.operators.columns import evaluate_once
from riskloom.operators.skew import HotKeys, with_group_aggregates
from riskloom.rules import MAX_PAGE_ATTEMPTS
from riskloom.storage.workspace import checkpointed, materialize_as_parquet

PAGE_KEY = ["feed_id", "page"]

# One field per result is enough to count the objects, for queries that don't need the records themselves.
_ENVELOPE_SCHEMA = "struct<has_more variant, total variant, total_pages variant, results array<struct<event_id string>>>"
_PAGE_BLOCK_BITS = 9


class FeedScan(NamedTuple):
    """Raw records read from feeds, with a page-level status report."""

    records: DataFrame
    pages: DataFrame


def classify_responses(
    log: DataFrame, attempts: int, reading: ItemReader | None
) -> DataFrame:
    """Return each log row with an `answer_no`, a `verdict` if the request succeeded, and `results` if `reading` is set.

    The IDs are stable only once the rows are materialized, which must happen inside `documents.allow_duplicate_keys`.
    """
    succeeded = F.col("attempt").between(1, attempts) & F.col("http_status").between(
        200, 299
    )
    document = F.col("document")
    envelope = F.col("envelope")
    payload = documents.get_document_value(document)
    body = reading.prepare_text(F.col("body")) if reading else F.col("body")
    parsed = evaluate_once(
        log, document=documents.parse_document(F.when(succeeded, body), "variant")
    )
    parsed = evaluate_once(
        parsed, envelope=F.try_variant_get(payload, "$", _ENVELOPE_SCHEMA)
    )
    outcome = (
        F.when(envelope.isNotNull(), "ok")
        .when(documents.is_valid_document(document), "not_object")
        .otherwise("malformed")
    )
    classification = F.struct(
        F.col("attempt").alias("attempts_used"),
        outcome.alias("outcome"),
        F.array_size(F.array_compact(envelope["results"]))
        .cast("bigint")
        .alias("record_count"),
        documents.is_truthy(envelope["has_more"]).alias("has_more"),
        documents.variant_to_long(envelope["total"]).alias("declared_total"),
        documents.variant_to_long(envelope["total_pages"]).alias("declared_pages"),
    )
    columns = [*PAGE_KEY, "attempt", F.when(succeeded, classification).alias("verdict")]
    if reading:
        items = F.try_variant_get(payload, "$.results", "array<variant>")
        columns.append(F.transform(items, reading.read).alias("results"))
    return parsed.select(*columns, F.monotonically_increasing_id().alias("answer_no"))


def parse_responses(
    log: DataFrame, attempts: int = MAX_PAGE_ATTEMPTS, reading: ItemReader | None = None
) -> DataFrame:
    """Run `classify_responses` on a log and materialize the result in the shared folder."""
    with documents.allow_duplicate_keys(log.sparkSession):
        return materialize_as_parquet(
            classify_responses(log, attempts, reading), "answers"
        )


def page_outcomes(responses: DataFrame, attempts: int = MAX_PAGE_ATTEMPTS) -> DataFrame:
    """Return one row per page, based on its first 2xx response. Timeouts and HTTP errors are retried.

    * `outcome`: `ok` for a JSON object, `not_object` for other JSON, `malformed` for any other body, which is not
      retried, and `unreachable` if no attempt succeeded. An unlogged attempt counts as failed.
    * `logged`, `fully_logged`: whether any attempt is logged, and whether all of the `attempts_used` are.
    * `record_count`, `has_more`, `declared_total`, `declared_pages`: an `ok` page's metadata, from response `answer_no`.
    """
    logged_flags = [
        F.bool_or(F.col("attempt").eqNullSafe(attempt))
        for attempt in range(1, attempts + 1)
    ]
    pages = responses.groupBy(*PAGE_KEY).agg(
        F.min(F.col("verdict").withField("answer_no", F.col("answer_no"))).alias(
            "verdict"
        ),
        F.bool_or(F.isnotnull("attempt")).alias("logged"),
        F.array(*logged_flags).alias("seen"),
    )
    unreachable_defaults = {
        "attempts_used": attempts,
        "outcome": "unreachable",
        "record_count": 0,
        "has_more": False,
    }
    outcomes = pages.select(*PAGE_KEY, "verdict.*", "logged", "seen").fillna(
        unreachable_defaults
    )
    return outcomes.withColumn(
        "fully_logged", F.array_min(F.slice("seen", 1, F.col("attempts_used")))
    ).drop("seen")


def with_expected_pages(
    responses: DataFrame, first_page: Column | int = 1
) -> DataFrame:
    """Return responses from `first_page` onward, with placeholder rows so missing pages count as unreachable.

    A missing page can stop pagination only at the start or right after a logged page, so only those get a placeholder.
    """
    start = F.lit(first_page)
    next_page = F.greatest(start, F.try_add("page", F.lit(1)))
    expected = responses.select(
        "feed_id", F.explode(F.array(start, next_page)).alias("page")
    )
    return responses.filter(F.col("page") >= start).unionByName(
        expected, allowMissingColumns=True
    )


def _first_page_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("page")))


def pages_until_stop(
    outcomes: DataFrame, hot_feeds: HotKeys | None = None
) -> DataFrame:
    """Return each feed's pages up to and including the first that fails or reports no more pages."""
    aggregates = {"stop_page": _first_page_where(~F.col("has_more"))}
    with_stop_page = with_group_aggregates(
        checkpointed(outcomes), ["feed_id"], ["page"], aggregates, hot_feeds
    )
    return with_stop_page.filter(F.col("page") <= F.col("stop_page")).drop("stop_page")


def page_records(
    responses: DataFrame, pages: DataFrame, *page_columns: str
) -> DataFrame:
    """Explode each page's selected response into records, passing through `page_columns` from `pages`.

    Items that are not JSON objects are skipped but still count toward `record_pos`.
    """
    selected = responses.join(
        pages.filter(F.col("record_count") > 0).select("answer_no", *page_columns),
        "answer_no",
    )
    items = selected.select(
        *PAGE_KEY, *page_columns, F.posexplode("results").alias("index", "record")
    )
    record_pos = (F.col("index").cast("bigint") + 1).alias("record_pos")
    return items.filter(F.isnotnull("record")).select(
        *PAGE_KEY, record_pos, *page_columns, "record.*"
    )


def read_feeds(
    log: DataFrame,
    attempts: int = MAX_PAGE_ATTEMPTS,
    reading: ItemReader = AS_RAW_RECORD,
) -> FeedScan:
    """Read each feed until it ends or a page fails, keeping the records read so far. Report every attempted page."""
    responses = parse_responses(log, attempts, reading)
    pages = materialize_as_parquet(
        pages_until_stop(page_outcomes(with_expected_pages(responses), attempts)),
        "pages",
    )
    return FeedScan(page_records(responses, pages), pages.drop("answer_no"))


def with_stop_reason(outcomes: DataFrame, max_consecutive_failures: int) -> DataFrame:
    """Add `stop_reason`: `end` if a page reports no more pages, or `gave_up` on reaching `max_consecutive_failures`."""
    is_ok = F.col("outcome") == "ok"
    page = F.col("page").cast("bigint")
    window_end = F.explode(
        F.sequence(page, page + (max_consecutive_failures - 1))
    ).alias("page")
    failure_counts = (
        outcomes.filter(~is_ok)
        .select("feed_id", window_end)
        .groupBy(*PAGE_KEY)
        .agg(F.count("*").alias("failures"))
    )
    reason = F.when(is_ok & ~F.col("has_more"), "end").when(
        F.col("failures") == max_consecutive_failures, "gave_up"
    )
    return (
        outcomes.join(failure_counts, PAGE_KEY, "left")
        .withColumn("stop_reason", reason)
        .drop("failures")
    )


def read_feeds_until_outage(
    log: DataFrame, max_consecutive_failures: int, attempts: int = MAX_PAGE_ATTEMPTS
) -> FeedScan:
    """Read the gapless log of a live fetch, skipping failed pages, up to each feed's first page with a `stop_reason`."""
    responses = parse_responses(log, attempts, AS_RAW_RECORD)
    outcomes = with_stop_reason(
        page_outcomes(responses, attempts), max_consecutive_failures
    )
    pages = materialize_as_parquet(
        pages_until_stop(outcomes.withColumn("has_more", F.isnull("stop_reason"))),
        "pages",
    )
    return FeedScan(page_records(responses, pages), pages.drop("answer_no", "has_more"))


def outage_summary(pages: DataFrame) -> DataFrame:
    """Summarize `read_feeds_until_outage` per feed: pages read and skipped, records stored, and the stop reason."""
    is_ok = F.col("outcome") == "ok"
    return pages.groupBy("feed_id").agg(
        F.count_if(is_ok).cast("int").alias("pages_read"),
        F.sort_array(F.collect_list(F.when(~is_ok, F.col("page")))).alias(
            "skipped_pages"
        ),
        F.sum("record_count").alias("records_stored"),
        F.max("stop_reason").alias("stop_reason"),
    )


def _find_page_gaps(pages: DataFrame) -> DataFrame:
    """Find missing ranges (`page` to `last_page`) before and between the given pages, within blocks and then across."""
    with_block = pages.select(
        *PAGE_KEY, F.shiftright("page", _PAGE_BLOCK_BITS).alias("block")
    )
    block_window = Window.partitionBy("feed_id", "block").orderBy("page")
    within_blocks = with_block.select(
        *PAGE_KEY, F.lag("page").over(block_window).alias("previous")
    )
    blocks = with_block.groupBy("feed_id", "block").agg(
        F.min("page").alias("page"), F.max("page").alias("highest")
    )
    feed_window = Window.partitionBy("feed_id").orderBy("block")
    across_blocks = blocks.select(
        *PAGE_KEY, F.lag("highest", default=0).over(feed_window).alias("previous")
    )
    gaps = within_blocks.unionByName(across_blocks).filter(
        F.col("page") - 1 > F.col("previous")
    )
    return gaps.select(
        "feed_id",
        (F.col("previous") + 1).alias("page"),
        (F.col("page") - 1).alias("last_page"),
        F.lit("unreachable").alias("outcome"),
    )


def read_feeds_past_failures(
    log: DataFrame, attempts: int = MAX_PAGE_ATTEMPTS
) -> FeedScan:
    """Read each feed until a page reports no more pages, skipping pages that fail.

    Records that follow a failed page are flagged with `after_failure`. The report lists the skipped pages as ranges.
    """
    responses = parse_responses(log, attempts, AS_RAW_RECORD)
    outcomes = checkpointed(page_outcomes(with_expected_pages(responses), attempts))
    is_ok = F.col("outcome") == "ok"
    is_stop_page = ~F.col("has_more")
    bounds = {
        "stop_page": _first_page_where(is_stop_page),
        "end_page": _first_page_where(is_ok & is_stop_page),
    }
    attempted = (
        with_group_aggregates(outcomes, ["feed_id"], ["page"], bounds)
        .filter(
            F.col("logged")
            & (F.isnull("end_page") | (F.col("page") <= F.col("end_page")))
        )
        .withColumn("after_failure", F.col("page") > F.col("stop_page"))
    )
    attempted = materialize_as_parquet(attempted, "pages")
    failed = attempted.filter(~is_ok).select(
        *PAGE_KEY, F.col("page").alias("last_page"), "outcome"
    )
    return FeedScan(
        page_records(responses, attempted, "after_failure"),
        failed.unionByName(_find_page_gaps(attempted)),
    )


def feed_completeness(log: DataFrame, attempts: int = MAX_PAGE_ATTEMPTS) -> DataFrame:
    """Report per feed how much `read_feeds` reads, why it stops, and how many declared records are missing."""
    attempted = pages_until_stop(
        page_outcomes(with_expected_pages(parse_responses(log, attempts)), attempts)
    )
    is_ok = F.col("outcome") == "ok"
    feeds = attempted.groupBy("feed_id").agg(
        F.count_if(is_ok).cast("int").alias("pages_read"),
        F.sum("record_count").alias("records_read"),
        F.coalesce(F.max(F.when(~is_ok, F.col("outcome"))), F.lit("end")).alias(
            "stop_reason"
        ),
        F.max(F.when(F.col("page") == 1, F.col("declared_total"))).alias(
            "declared_total"
        ),
    )
    return feeds.withColumn(
        "missing_records", F.try_subtract("declared_total", "records_read")
    )
