"""Tests that streaming jobs neither lose nor duplicate records when a partially failed batch is retried."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskloom.schemas import API_RESPONSE_SCHEMA, TABLE_SCHEMAS
from riskloom.streaming.corroboration import CorroborationJob
from riskloom.streaming.feed_pages import FeedPagesJob
from riskloom.streaming.intake import CsvFolderJob
from riskloom.streaming.monitors import WeeklyWindowsJob
from riskloom.streaming.replay import split_into_deliveries, replay, await_queries
from riskloom.streaming.scores import LevelAlertsJob, LiveScoresJob
from tests.support import (
    AS_OF,
    GOOD_RECORD,
    aged,
    failing,
    create_df,
    raw_events,
    count_started_tasks,
    collect_sorted_tuples,
    create_typed_events,
)


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", "2")


def deliver(job, *deliveries):
    replay(deliveries, job)


def test_split_into_deliveries_preserves_all_rows_in_order(spark):
    deliveries = [
        collect_sorted_tuples(df)
        for df in split_into_deliveries(spark.range(10), "id", 3)
    ]
    assert (
        len(deliveries) == 3
        and all(deliveries)
        and sum(deliveries, []) == collect_sorted_tuples(spark.range(10))
    )


def test_live_scores_recover_from_failure_between_table_writes(spark, tmp_path):
    overrides = [
        {"country": None},
        {"severity": "5"},
        {"description": "b", "severity": "2"},
        {"severity": ""},
        {},
    ]
    raw_df = raw_events(spark, *overrides)
    job = LiveScoresJob(spark, str(tmp_path), AS_OF)
    deliver(job, raw_df.filter("arrival_no <= 2").orderBy(F.desc("arrival_no")))
    with failing(job.table, "upsert"):
        deliver(job, raw_df.filter("arrival_no IN (3, 4)"))
    deliver(job, raw_df.filter("arrival_no = 5"))
    assert collect_sorted_tuples(job.scores()) == [
        ("Orva Mills", 30.0, "LOW", "India", 2)
    ]
    assert [
        collect_sorted_tuples(df, "arrival_no")
        for df in (job.events(), job.copies(), job.quarantine())
    ] == [
        [(1,), (3,)],
        [(2,), (5,)],
        [(4,)],
    ]


def test_alerts_are_not_duplicated_when_written_batch_is_retried(spark, tmp_path):
    records_df = create_typed_events(
        spark, *({"confidence": confidence} for confidence in (1.0, 0.0, 0.0, 1.0))
    )
    job = LevelAlertsJob(spark, str(tmp_path), AS_OF)
    with failing(job.best, "upsert", after_the_call=True):
        deliver(job, records_df.filter("record_no <= 2"))
    deliver(job, records_df.filter("record_no > 2"))
    assert collect_sorted_tuples(job.alerts(), "record_no", "new_level") == [
        (1, "HIGH"),
        (2, "MEDIUM"),
        (3, "LOW"),
        (4, "MEDIUM"),
    ]


def test_windows_count_exactly_once_and_quarantine_late_and_undated_records(
    spark, tmp_path
):
    records_df = create_typed_events(
        spark,
        *(
            {"published_at": timestamp}
            for timestamp in (aged(-900), aged(7), aged(8), None, aged(7))
        ),
    )
    records_df = records_df.withColumn(
        "received_at", F.expr(f"timestamp_ntz '{AS_OF} 12:00:00'")
    )
    job = WeeklyWindowsJob(spark, str(tmp_path))
    with failing(job.counts, "upsert", after_the_call=True):
        deliver(job, records_df.filter("record_no <= 2"))
    deliver(job, records_df.filter("record_no > 2"))
    assert (date(2026, 7, 16), "financial", 2, 1, 5.0) in collect_sorted_tuples(
        job.windows()
    )
    assert collect_sorted_tuples(job.set_aside(), "record_no", "problem") == [
        (3, "late"),
        (4, "undated"),
    ]


def test_reports_exactly_two_days_apart_match_despite_late_arrival_and_failures(
    spark, tmp_path
):
    def append_and_read_stream(channel, *hours):
        timestamps = {
            hour: datetime(2026, 7, 1) + timedelta(hours=hour) for hour in hours
        }
        rows = [
            {**GOOD_RECORD, "arrival_no": hour, "received_at": timestamp}
            for hour, timestamp in timestamps.items()
        ]
        create_df(spark, rows, TABLE_SCHEMAS["raw_events"]).write.mode(
            "append"
        ).parquet(f"{tmp_path}/{channel}")
        return spark.readStream.schema(TABLE_SCHEMAS["raw_events"]).parquet(
            f"{tmp_path}/{channel}"
        )

    job = CorroborationJob(spark, f"{tmp_path}/job")
    await_queries(
        job.start_on_channels(
            append_and_read_stream("csv", 100, 900),
            append_and_read_stream("api", 51, 52),
        )
    )
    with failing(job.table, "append"):
        await_queries(
            job.start_on_channels(
                append_and_read_stream("csv"), append_and_read_stream("api", 148, 149)
            )
        )
    restarted_job = CorroborationJob(spark, job.folder)
    await_queries(
        restarted_job.start_on_channels(
            append_and_read_stream("csv", 3), append_and_read_stream("api")
        )
    )
    assert collect_sorted_tuples(
        restarted_job.matches(), "csv_arrival_no", "api_arrival_no"
    ) == [(3, 51), (100, 52), (100, 148)]


def test_page_is_buffered_until_earlier_attempts_and_pages_arrive(spark, tmp_path):
    def create_responses(*rows):
        return create_df(spark, rows, API_RESPONSE_SCHEMA)

    has_more_body, last_page_body = (
        json.dumps({"has_more": has_more, "results": [{}]})
        for has_more in (True, False)
    )
    job = FeedPagesJob(spark, str(tmp_path))
    deliver(
        job,
        create_responses(
            (1, 2, 1, 200, last_page_body),
            (2, 1, 2, 200, last_page_body),
            (3, 1, 2, 200, has_more_body),
        ),
    )
    assert job.records().isEmpty()
    with failing(job.feeds, "upsert"):
        deliver(
            job,
            create_responses((1, 1, 1, 200, has_more_body), (2, 1, 1, 200, "cut off")),
        )
    deliver(
        job,
        create_responses((1, 1, 1, 200, has_more_body), (2, 1, 2, 200, last_page_body)),
    )
    job.settle()
    assert collect_sorted_tuples(job.positions()) == [
        (1, 3, True, 2),
        (2, 1, False, 0),
        (3, 2, False, 1),
    ]
    assert collect_sorted_tuples(job.records(), "feed_id", "page") == [
        (1, 1),
        (1, 2),
        (3, 1),
    ]
    # Each of the seven responses was parsed once, regardless of how long it was pending.
    assert job.parsed.read().count() == 7 and not {"body", "results"} & set(
        job.pending.read().columns
    )


def test_folder_watcher_ingests_small_and_large_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    header = ",".join(GOOD_RECORD)
    record = ",".join(GOOD_RECORD.values())
    input_dir.mkdir()
    (input_dir / "small.csv").write_text(f"{header}\n{record}\n")
    (input_dir / "large.csv").write_text(
        "\n".join([header, *[record] * 20, '"two\nlines"'])
    )
    job = CsvFolderJob(spark, f"{tmp_path}/job", interval="1 second")
    [query] = job.watch(str(input_dir), large_bytes=1000)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    report = collect_sorted_tuples(job.load_report().drop("folder", "file_id"))
    assert report == [("large.csv", 21, 20, 1, 1), ("small.csv", 1, 1, 0, 1)]
    assert collect_sorted_tuples(job.quarantine(), "record_pos", "event_id") == [
        (21, "two\nlines")
    ]


def test_ingesting_many_files_does_not_launch_one_task_per_file(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file_no in range(200):
        (input_dir / f"{file_no}.csv").write_text(
            f"{','.join(GOOD_RECORD)}\n{','.join(GOOD_RECORD.values())}\n"
        )
    job = CsvFolderJob(spark, f"{tmp_path}/job")
    conf_before = spark.conf.getAll
    tasks_before = count_started_tasks(spark)
    job.run(str(input_dir))
    assert count_started_tasks(spark) - tasks_before < 200
    assert collect_sorted_tuples(job.load_report(), "file_id", "valid_records") == [
        (file_id, 1) for file_id in range(200)
    ]
    assert spark.conf.getAll == conf_before
