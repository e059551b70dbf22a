"""Fetch live paginated API feeds on the executors.

Fetching only logs the response to each attempt, in the format read by `riskloom.sources.api_log`. Each batch of
responses is persisted before use, so executor loss or a second consumer never triggers a refetch that could return
different data.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from itertools import count
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.rules import DEFAULT_PAGE_SIZE, MAX_PAGE_ATTEMPTS, PAGE_TIMEOUT_SECONDS
from riskloom.schemas import API_RESPONSE_SCHEMA
from riskloom.session import get_shuffle_partitions
from riskloom.sources import api_log
from riskloom.storage.batches import AppendTable
from riskloom.storage.exports import export_report
from riskloom.storage.workspace import checkpointed, new_folder

PAGE_PATH = "/api/v1/events?page={page}&page_size={page_size}"

# Limit how much the last requested page number can grow per batch, in case a feed overstates its page count.
MAX_GROWTH_FACTOR = 16

Transport = Callable[[str, float], tuple[int | None, str | None]]
"""Requests a URL with a timeout in seconds and returns the HTTP status (None if there was no response) and body."""


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Send a GET request, returning failures instead of raising them. This is the default `Transport`."""
    try:
        with urlopen(
            Request(url, headers={"Accept": "application/json"}), timeout=timeout
        ) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class FeedClient:
    """HTTP client and retry settings for paginated feeds.

    `connections` limits concurrent requests and defaults to one per shuffle partition. With `skip_failures`, failed
    pages are skipped and a feed is aborted only after `failures_in_a_row` consecutive pages fail.
    """

    page_size: int = DEFAULT_PAGE_SIZE
    timeout: float = PAGE_TIMEOUT_SECONDS
    attempts: int = MAX_PAGE_ATTEMPTS
    connections: int | None = None
    skip_failures: bool = False
    failures_in_a_row: int = 3
    transport: Transport = http_get

    def __post_init__(self) -> None:
        if self.failures_in_a_row < 1:
            raise ValueError(
                f"failures_in_a_row must be at least 1, not {self.failures_in_a_row}"
            )

    @property
    def patience(self) -> int:
        """The number of consecutive failed pages after which a feed is aborted."""
        return self.failures_in_a_row if self.skip_failures else 1

    def request_pages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Request each `page` of a `base_url` with retries, yielding one log row per attempt. Runs in a Spark task."""
        schema = pa.schema(
            {
                "feed_id": "int64",
                "page": "int32",
                "attempt": "int32",
                "http_status": "int32",
                "body": "string",
            }
        )
        for request in (row for batch in batches for row in batch.to_pylist()):
            url = request["base_url"].rstrip("/") + PAGE_PATH.format(
                page=request["page"], page_size=self.page_size
            )
            for attempt in range(1, self.attempts + 1):
                status, body = self.transport(url, self.timeout)
                log_row = {
                    **request,
                    "attempt": attempt,
                    "http_status": status,
                    "body": body,
                }
                yield pa.RecordBatch.from_pylist([log_row], schema)
                if status in range(200, 300):
                    break


def feeds_from_urls(spark: SparkSession, base_urls: list[str]) -> DataFrame:
    """Create the input DataFrame for `fetch_feeds`, assigning feed IDs from 1 in list order."""
    return spark.createDataFrame(
        list(enumerate(base_urls, start=1)), "feed_id bigint, base_url string"
    )


def _next_page_ranges(outcomes: DataFrame, max_consecutive_failures: int) -> DataFrame:
    """Return the next page range for each active feed, with its count of trailing failed pages as `open_failures`.

    `total_pages` is only a batch size hint. If it is missing or already reached, the total pages requested are doubled.
    """
    page = F.col("page")
    is_ok = F.col("outcome") == "ok"
    progress = (
        api_log.with_stop_reason(outcomes, max_consecutive_failures)
        .groupBy("feed_id")
        .agg(
            F.count("stop_reason").alias("stops"),
            F.max(page).cast("bigint").alias("reached"),
            F.max("declared_pages").alias("declared"),
            F.coalesce(F.max(page) - F.max(F.when(is_ok, page)), F.count("*")).alias(
                "open_failures"
            ),
        )
    )
    max_page = F.col("reached")
    total_pages = F.col("declared")
    last_page = F.when(
        total_pages > max_page, F.least(total_pages, max_page * MAX_GROWTH_FACTOR)
    ).otherwise(max_page * 2)
    bounds = ((max_page + 1).alias("first_page"), last_page.alias("last_page"))
    return progress.filter(F.col("stops") == 0).select(
        "feed_id", *bounds, "open_failures"
    )


def _earlier_failures(ranges: DataFrame) -> DataFrame:
    """Return the failed pages immediately before each range, so consecutive failures are counted across batches."""
    first_page = F.col("first_page")
    pages = F.explode(
        F.sequence(first_page - F.col("open_failures"), first_page - 1).cast(
            "array<int>"
        )
    ).alias("page")
    return ranges.filter(F.col("open_failures") > 0).select(
        "feed_id", pages, F.lit("unreachable").alias("outcome")
    )


def _expand_page_ranges(ranges: DataFrame, connections: int) -> DataFrame:
    """Explode ranges into one row per page, repartitioning first so a long feed is spread across connections."""
    first_page = F.col("first_page")
    last_page = F.col("last_page")
    strided_ranges = ranges.withColumn(
        "first_page",
        F.explode(
            F.sequence(first_page, F.least(last_page, first_page + connections - 1))
        ),
    )
    pages = strided_ranges.repartition(connections, "feed_id", "first_page").withColumn(
        "page", F.explode(F.sequence(first_page, last_page, F.lit(connections)))
    )
    return pages.select("feed_id", "base_url", F.col("page").cast("int"))


def fetch_feeds(
    feeds: DataFrame, log_folder: str, client: FeedClient = FeedClient()
) -> DataFrame:
    """Fetch the given feeds (`feed_id`, `base_url`) and return the log of all request attempts.

    Page 1 of every feed is fetched first. Later pages are fetched in parallel, in batches of increasing size, until
    every feed is exhausted or aborted. Rerunning with the same `log_folder` resumes after the last committed batch.
    """
    spark = feeds.sparkSession
    response_log = AppendTable(spark, log_folder)
    connections = client.connections or get_shuffle_partitions(spark)
    ranges = feeds.withColumns(
        {"first_page": F.lit(1), "last_page": F.lit(1), "open_failures": F.lit(0)}
    )
    for batch_no in count():
        responses = response_log.append(
            batch_no,
            _expand_page_ranges(ranges, connections).mapInArrow(
                client.request_pages, API_RESPONSE_SCHEMA
            ),
        )
        outcomes = api_log.page_outcomes(
            api_log.parse_responses(responses, client.attempts), client.attempts
        )
        outcomes = outcomes.unionByName(
            _earlier_failures(ranges), allowMissingColumns=True
        )
        ranges = checkpointed(
            _next_page_ranges(outcomes, client.patience).join(feeds, "feed_id")
        )
        if ranges.isEmpty():
            break
    return response_log.read()


def pull_feeds(
    feeds: DataFrame, output: str, client: FeedClient = FeedClient(skip_failures=True)
) -> DataFrame:
    """Fetch feeds, export `records`, `skipped_pages` and `feeds` under `output`, and return the per-feed summary."""
    response_log = fetch_feeds(
        feeds, new_folder(feeds.sparkSession, "feed-log"), client
    )
    scan = api_log.read_feeds_until_outage(
        response_log, client.patience, client.attempts
    )
    export_report(scan.records, output, "records")
    skipped = scan.pages.filter(F.col("outcome") != "ok")
    export_report(skipped.select(*api_log.PAGE_KEY, "outcome"), output, "skipped_pages")
    return export_report(api_log.outage_summary(scan.pages), output, "feeds")
