"""Tests for interrupted, failed and repeated ingest runs."""

import json
import re
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom.jobs import deliveries
from riskloom.jobs.deliveries import audit_and_publish
from riskloom.jobs.ingest import (
    IngestResult,
    Sources,
    find_duplicate_arrivals,
    get_latest_or_ingest,
    run_ingest,
)
from riskloom.jobs.withdrawal import withdraw_source
from riskloom.rules import today_utc
from riskloom.schemas import API_RESPONSE_SCHEMA
from riskloom.sources.live_api import FeedClient
from riskloom.storage.runs import RunConflict, RunStore
from tests.support import (
    AS_OF,
    GOOD_RECORD,
    column,
    create_df,
    get_physical_plan,
    raw_events,
    count_started_tasks,
    collect_sorted_tuples,
)


@pytest.fixture
def store(spark, tmp_path):
    return RunStore(spark, str(tmp_path))


@pytest.fixture
def raw(spark):
    return raw_events(
        spark, {}, {"severity": "5"}, {"severity": "0"}
    ).withColumnRenamed("arrival_no", "arrival")


def unreadable(raw_df):
    """Return a DataFrame that raises an error when a task evaluates its rows."""
    return raw_df.repartition(1).withColumn(
        "source", F.raise_error("the source is gone").cast("string")
    )


def test_interrupted_run_is_unpublished_and_resumes_without_rereading_sources(
    store, raw
):
    run_ingest(store, raw, AS_OF, run_id="nightly", stop_after="deduplicated")
    assert store.latest() is None
    with pytest.raises(ValueError, match="was started as of"):
        run_ingest(store, raw, AS_OF + timedelta(1), run_id="nightly")

    result = run_ingest(store, unreadable(raw), run_id="nightly")
    assert store.latest() == result.run
    assert collect_sorted_tuples(result.summary) == [("completed", 3, 2, 1, 1, 1)]
    assert collect_sorted_tuples(result.events, "arrival") == [(1,)]
    assert collect_sorted_tuples(result.duplicates, "arrival", "kept_arrival") == [
        (2, 1)
    ]
    assert collect_sorted_tuples(result.rejected, "severity", "reason") == [
        ("0", "invalid severity")
    ]
    assert collect_sorted_tuples(result.companies, "company_risk_score") == [(40.0,)]


def test_readers_get_latest_successful_run_until_reset(store, raw):
    empty_result = get_latest_or_ingest(store, lambda: raw.limit(0))
    assert collect_sorted_tuples(empty_result.summary) == [("completed", 0, 0, 0, 0, 0)]
    assert empty_result.run.settle_as_of(None) >= today_utc() - timedelta(1)
    with pytest.raises(PySparkException, match="the source is gone"):
        run_ingest(store, unreadable(raw))
    assert (
        get_latest_or_ingest(store, lambda: pytest.fail("the sources were opened"))
        == empty_result
    )

    store.reset()
    assert store.latest() is None
    assert get_latest_or_ingest(store, lambda: raw).events.count() == 1


def test_reused_run_id_conflicts_when_sources_differ_or_run_is_superseded(store, raw):
    run_ingest(store, raw, AS_OF, run_id="stopped", stop_after="checked")
    first_result = run_ingest(store, raw, AS_OF, run_id="first")
    assert run_ingest(store, raw, run_id="first") == first_result
    with pytest.raises(RunConflict, match="was started on"):
        run_ingest(store, Sources(csv_path="elsewhere"), run_id="first")
    store.publish(store.start("second"))
    for run_id in ("first", "stopped"):
        with pytest.raises(RunConflict, match="superseded"):
            run_ingest(store, raw, run_id=run_id)
    assert store.latest().run_id == "second"


def write_deliveries(landing_dir, *contents):
    """Write each string to `events.csv` in its own directory and return a glob matching the directories."""
    for day, content in enumerate(contents, start=1):
        (landing_dir / f"day {day}").mkdir(parents=True)
        (landing_dir / f"day {day}" / "events.csv").write_text(content)
    return f"{landing_dir}/*"


def csv_text(*overrides):
    records = ((GOOD_RECORD | override).values() for override in overrides)
    return "\n".join(map(",".join, [GOOD_RECORD, *records]))


def test_distinguishes_same_named_files_and_finds_duplicates_without_reading_descriptions(
    store, tmp_path
):
    input_glob = write_deliveries(
        tmp_path / "inbox", csv_text({}), csv_text({"severity": "1"}), ""
    )
    result = run_ingest(store, Sources(csv_path=input_glob), AS_OF)
    assert collect_sorted_tuples(
        result.summary, "valid_records", "duplicate_records"
    ) == [(2, 1)]
    assert column(result.events, "severity") == [4]
    assert [
        folder[-5:] for folder in column(result.run.table("csv_header_drift"), "folder")
    ] == ["day 3"]
    assert not re.search(
        "description|sha2", get_physical_plan(find_duplicate_arrivals(result))
    )


def test_bad_deliveries_are_quarantined_unchanged_and_do_not_affect_published_events(
    store, tmp_path
):
    invalid = {"severity": "0"}
    low_severity = {"severity": "1"}
    quarantined = [
        csv_text(low_severity) + '"',
        csv_text(low_severity, invalid, invalid),
        "",
    ]
    input_glob = write_deliveries(
        tmp_path / "inbox",
        *quarantined,
        csv_text({}, invalid),
        csv_text(low_severity),
        csv_text(),
    )
    assert [
        tuple(row[1:]) for row in sorted(audit_and_publish(store, input_glob).collect())
    ] == [
        ("damaged", None, None, None, None),
        ("mostly_invalid", 3, 2, 0, 0),
        ("damaged", None, None, None, None),
        ("loaded", 2, 1, 0, 1),
        ("loaded", 1, 0, 1, 0),
        ("loaded", 0, 0, 0, 0),
    ]
    published = IngestResult(store.latest())
    assert (
        column(published.events, "severity"),
        column(published.rejected, "reason"),
    ) == ([4], ["invalid severity"])
    assert sorted(
        file.read_text() for file in tmp_path.glob("runs/*/held_back/*/*/events.csv")
    ) == sorted(quarantined)


def test_deliveries_use_fewer_tasks_than_files_and_publish_audited_snapshot(
    spark, store, tmp_path, monkeypatch
):
    input_glob = write_deliveries(
        tmp_path / "inbox", *(csv_text({"description": f"{i}"}) for i in range(300))
    )

    def modify_files_after_audit(_):
        for file in (tmp_path / "inbox").glob("*/*.csv"):
            file.write_text(file.read_text().replace(",4,", ",0,"))

    monkeypatch.setattr(deliveries, "copy_files", modify_files_after_audit)
    initial_task_count = count_started_tasks(spark)
    audit_df = audit_and_publish(store, input_glob)
    assert count_started_tasks(spark) - initial_task_count < 300
    assert (
        collect_sorted_tuples(audit_df, "verdict", "stored_events")
        == [("loaded", 1)] * 300
    )
    assert column(IngestResult(store.latest()).events, "severity") == [4] * 300


def test_source_withdrawal_matches_fresh_run_without_that_source(
    spark, store, tmp_path
):
    withdrawn = {"source": " Gossip ", "severity": "5"}
    overrides = [
        withdrawn,
        withdrawn,
        {"severity": "1"},
        {},
        withdrawn | {"company_name": "Gone"},
        {"company_name": "Calm"},
    ]
    raw_df = raw_events(spark, *overrides).withColumnRenamed("arrival_no", "arrival")
    run_ingest(store, raw_df, AS_OF)
    report = collect_sorted_tuples(withdraw_source(store, "Gossip"))
    assert report == [
        ("Gone", 0, 1, 50.0, "MEDIUM", None, None),
        ("Orva Mills", 1, 0, 50.0, "MEDIUM", 10.0, "LOW"),
    ]

    actual = IngestResult(store.latest())
    expected = run_ingest(
        RunStore(spark, f"{tmp_path}/fresh"),
        raw_df.filter("source != ' Gossip '"),
        AS_OF,
    )
    for table in ("events", "duplicates", "companies", "summary"):
        assert collect_sorted_tuples(getattr(actual, table)) == collect_sorted_tuples(
            getattr(expected, table)
        )
    assert withdraw_source(store, "Gossip").isEmpty() and store.latest() == actual.run


def test_rejects_path_traversal_in_run_id(store):
    with pytest.raises(ValueError, match="plain folder name"):
        store.run("../elsewhere")


@pytest.mark.parametrize(
    ("skip_failures", "received", "reported_pages"),
    [(False, 1, [1, 2]), (True, 2, [2])],
)
def test_pagination_stops_at_failed_page_unless_skip_failures_is_set(
    spark, store, skip_failures, received, reported_pages
):
    body = json.dumps({"has_more": True, "results": [GOOD_RECORD]})
    api_log_df = create_df(
        spark, [(1, page, 1, 200, body) for page in (1, 3)], API_RESPONSE_SCHEMA
    )
    run = store.run("feeds")
    assert (
        Sources(api_log=api_log_df, client=FeedClient(skip_failures=skip_failures))
        .read(run)
        .count()
        == received
    )
    assert sorted(column(run.table("api_pages"), "page")) == reported_pages
