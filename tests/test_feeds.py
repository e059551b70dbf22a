"""Tests for reading paginated feeds from a response log and the live client. No test opens a network connection."""

import io
import json
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit

import pytest

from riskloom.schemas import API_RESPONSE_SCHEMA
from riskloom.sources import live_api
from riskloom.sources.api_log import read_feeds, read_feeds_past_failures
from riskloom.sources.live_api import (
    FeedClient,
    feeds_from_urls,
    fetch_feeds,
    pull_feeds,
)
from tests.support import column, create_df, collect_sorted_tuples


def page(page_no, has_more=True):
    return json.dumps({"has_more": has_more, "results": [{"event_id": str(page_no)}]})


def test_failed_page_stops_pagination_and_is_reported(spark):
    rows = [
        (1, 1, 1, 503, None),
        (1, 1, 2, 200, page(1)),
        (1, 2, 1, 200, "{"),
        (1, 2, 2, 200, page(2)),
    ]
    rows += [(1, 3, 1, 200, page(3)), (2, 2, 1, 200, page(2))]
    scan = read_feeds(create_df(spark, rows * 2, API_RESPONSE_SCHEMA))
    assert collect_sorted_tuples(scan.records, "feed_id", "event_id") == [(1, "1")]
    page_outcomes = collect_sorted_tuples(
        scan.pages, "feed_id", "page", "outcome", "attempts_used"
    )
    assert page_outcomes == [
        (1, 1, "ok", 2),
        (1, 2, "malformed", 1),
        (2, 1, "unreachable", 3),
    ]


def test_body_with_unmatched_closing_bracket_is_malformed(spark):
    scan = read_feeds(
        create_df(
            spark, [(1, 1, 1, 200, '{"results":[{}]}], "x": [1')], API_RESPONSE_SCHEMA
        )
    )
    assert (column(scan.pages, "outcome"), scan.records.count()) == (["malformed"], 0)


def test_skipped_pages_are_reported_as_ranges(spark):
    last_page = 2**31 - 1
    rows = [
        (1, page_no, 1, 200, body)
        for page_no, body in {
            2: page(2),
            3: "[]",
            5: page(5),
            last_page: page(last_page),
        }.items()
    ]
    scan = read_feeds_past_failures(create_df(spark, rows, API_RESPONSE_SCHEMA))
    assert collect_sorted_tuples(scan.records, "page", "after_failure") == [
        (2, True),
        (5, True),
        (last_page, True),
    ]
    skipped_ranges = collect_sorted_tuples(scan.pages, "page", "last_page", "outcome")
    assert skipped_ranges == [
        (1, 1, "unreachable"),
        (3, 3, "not_object"),
        (4, 4, "unreachable"),
        (6, last_page - 1, "unreachable"),
    ]


def mock_feed_transport():
    """Return a mock transport that serves 20-page feeds, with the failure mode selected by hostname."""
    requested_urls = []

    def handle_request(url, timeout):
        requested_urls.append(url)
        parts = urlsplit(url)
        page_no = int(parse_qs(parts.query)["page"][0])
        assert (parts.path, parse_qs(parts.query)["page_size"], timeout) == (
            "/api/v1/events",
            ["50"],
            5.0,
        )
        if parts.netloc == "down" or (
            parts.netloc == "flaky" and requested_urls.count(url) < 3
        ):
            return None, None
        if parts.netloc == "garbled" and page_no == 3:
            return 200, '{"results": ['
        mode, *failing_pages = parts.netloc.split("-")
        if str(page_no) in failing_pages:
            return 503, None
        reported_total_pages = {"boastful": 10**15, "modest": 2, "silent": None}.get(
            mode, 20
        )
        return 200, json.dumps(
            {
                "total_pages": reported_total_pages,
                "has_more": page_no < 20,
                "results": [{"event_id": page_no}],
            }
        )

    return handle_request


def test_live_client_retries_and_tolerates_incorrect_total_pages(spark, tmp_path):
    hosts = ["sound/", "flaky", "boastful", "modest", "silent", "garbled", "down"]
    feeds_df = feeds_from_urls(spark, [f"test://{host}" for host in hosts])
    log_df = fetch_feeds(
        feeds_df,
        str(tmp_path),
        FeedClient(connections=3, transport=mock_feed_transport()),
    )
    record_counts_df = read_feeds(log_df).records.groupBy("feed_id").count()
    assert collect_sorted_tuples(record_counts_df) == [
        (1, 20),
        (2, 20),
        (3, 20),
        (4, 20),
        (5, 20),
        (6, 2),
    ]
    request_counts = dict(log_df.groupBy("feed_id").count().collect())
    assert (request_counts[1], request_counts[2], request_counts[7]) == (20, 60, 3)
    assert column(log_df.filter("feed_id = 6 AND page = 3"), "attempt") == [1]

    resumed_df = fetch_feeds(
        feeds_df, str(tmp_path), FeedClient(transport=lambda url, timeout: 1 / 0)
    )
    assert resumed_df.count() == log_df.count()


def test_live_client_can_skip_failed_pages(spark, tmp_path):
    client = FeedClient(
        connections=2, skip_failures=True, transport=mock_feed_transport()
    )
    log_df = fetch_feeds(
        feeds_from_urls(spark, ["test://garbled", "test://down"]), str(tmp_path), client
    )
    assert sorted(column(read_feeds_past_failures(log_df).records, "page")) == [
        1,
        2,
        *range(4, 21),
    ]


def test_feed_is_aborted_only_after_consecutive_failures(spark, tmp_path):
    expected_counts = {
        (1,): 19,
        (2,): 19,
        (3,): 19,
        (1, 2, 4, 5): 16,
        (2, 3, 4): 1,
        (10, 11, 12): 9,
    }
    cases = [
        (mode, failing_pages)
        for mode in ("sound", "silent")
        for failing_pages in expected_counts
    ]
    feeds_df = feeds_from_urls(
        spark,
        [
            f"test://{mode}-{'-'.join(map(str, failing_pages))}"
            for mode, failing_pages in cases
        ],
    )
    report_df = pull_feeds(
        feeds_df,
        str(tmp_path),
        FeedClient(connections=2, skip_failures=True, transport=mock_feed_transport()),
    )
    assert collect_sorted_tuples(report_df) == [
        (
            feed_id,
            expected_counts[failing_pages],
            failing_pages,
            expected_counts[failing_pages],
            "gave_up" if len(failing_pages) == 3 else "end",
        )
        for feed_id, (_, failing_pages) in enumerate(cases, start=1)
    ]
    assert spark.read.parquet(f"{tmp_path}/records").count() == 2 * sum(
        expected_counts.values()
    )


@pytest.mark.parametrize(
    ("failure", "status"),
    [
        (HTTPError("url", 503, "busy", {}, io.BytesIO()), 503),
        (URLError("refused"), None),
        (TimeoutError(), None),
    ],
)
def test_http_get_returns_failures_instead_of_raising(monkeypatch, failure, status):
    def raise_failure(request, timeout):
        raise failure

    monkeypatch.setattr(live_api, "urlopen", raise_failure)
    assert live_api.http_get("http://feed.invalid", 1.0) == (status, None)


def test_http_response_is_decoded_as_utf_8(monkeypatch):
    class MockResponse(io.BytesIO):
        status = 200

    monkeypatch.setattr(
        live_api, "urlopen", lambda request, timeout: MockResponse("é".encode())
    )
    assert live_api.http_get("http://feed.invalid", 1.0) == (200, "é")
