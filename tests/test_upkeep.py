"""Tests that table maintenance jobs are idempotent and can be restarted after a failure."""

from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom.jobs import archive, event_merge, rating_tables
from riskloom.jobs.event_merge import MergedEvents
from riskloom.jobs.quarantine import QuarantinedEvents
from riskloom.jobs.retirement import WorkingRecords
from riskloom.operators.scoring import company_scores
from riskloom.operators.validation import validate_records, valid_events
from riskloom.plans.scores import daily_score_backfill
from riskloom.rules import DEFAULT_RULES, ISO_DATE_FORMAT
from riskloom.schemas import TABLE_SCHEMAS
from riskloom.storage import files
from riskloom.storage.partitions import PartitionedTable
from tests.support import (
    AS_OF,
    GOOD_RECORD,
    aged,
    failing,
    create_df,
    get_physical_plan,
    raw_events,
    collect_sorted_tuples,
    create_typed_events,
)


def test_merge_handles_out_of_order_overlapping_and_failed_deliveries(spark, tmp_path):
    raw_df = raw_events(
        spark,
        {"severity": "1"},
        {"severity": "2"},
        {"description": "other"},
        {"category": "?"},
        {},
    )
    store = MergedEvents(spark, str(tmp_path))
    store.merge(raw_df.filter("arrival_no >= 4"))
    with failing(store.table, "upsert"):
        store.merge(raw_df.filter("arrival_no IN (2, 3, 4)"))
    assert collect_sorted_tuples(store.events(), "arrival_no", "times_seen") == [(5, 1)]
    for delivery_df in (raw_df, raw_df, raw_df.limit(0)):
        store.merge(delivery_df)
    merged_rows = collect_sorted_tuples(
        store.events(), "arrival_no", "severity", "times_seen", "last_arrival_no"
    )
    assert merged_rows == [(1, 1, 3, 5), (3, 4, 1, 3)]
    assert collect_sorted_tuples(
        store.quarantine(), "arrival_no", "category", "reason"
    ) == [(4, "?", "invalid category")]


def test_large_delivery_is_shuffled_at_most_once(
    spark, tmp_path, many_partitions, monkeypatch
):
    monkeypatch.setattr(event_merge, "MAX_BROADCAST_ROWS", 0, raising=False)
    store = MergedEvents(spark, str(tmp_path))
    shuffle_counts = []
    original_append = store.ledger.append

    def count_shuffles_and_append(batch_no, df):
        shuffle_counts.append(get_physical_plan(df).count("Exchange"))
        return original_append(batch_no, df)

    def create_delivery(start, end):
        fields = {name: F.lit(value) for name, value in GOOD_RECORD.items()}
        return (
            spark.range(start, end)
            .toDF("arrival_no")
            .withColumns(fields | {"description": F.col("arrival_no") % 2})
        )

    monkeypatch.setattr(store.ledger, "append", count_shuffles_and_append)
    for start, end in [(0, 500), (500, 1000), (500, 1000), (900, 1400)]:
        store.merge(create_delivery(start, end))
    # Only the overlapping delivery needs a join, which shuffles each side once.
    assert shuffle_counts == [0, 0, 0, 2]
    assert collect_sorted_tuples(
        store.events(), "arrival_no", "times_seen", "last_arrival_no"
    ) == [(0, 700, 1398), (1, 700, 1399)]


def test_quarantine_replay_recovers_each_event_once(spark, tmp_path):
    date_only_event = {"published_at": "2026-07-03"}
    new_event = {"published_at": "2026-07-03", "description": "new"}
    store = QuarantinedEvents(spark, str(tmp_path))
    relaxed_rules = DEFAULT_RULES.also_accepting(ISO_DATE_FORMAT)
    store.create(
        validate_records(
            raw_events(
                spark,
                date_only_event,
                {},
                new_event,
                new_event,
                {"published_at": "soon"},
            )
        )
    )
    with failing(store.quarantine_versions, "append"):
        store.replay(relaxed_rules)

    outcomes = collect_sorted_tuples(
        store.replay(relaxed_rules), "arrival_no", "outcome"
    )
    assert outcomes == [
        (1, "duplicate"),
        (3, "recovered"),
        (4, "duplicate"),
        (5, "rejected"),
    ]
    assert collect_sorted_tuples(
        store.replay(relaxed_rules), "arrival_no", "outcome"
    ) == [(5, "rejected")]
    assert collect_sorted_tuples(store.events(), "arrival_no") == [(2,), (3,)]
    assert collect_sorted_tuples(store.quarantine(), "published_at", "reason") == [
        ("soon", "invalid published date")
    ]


def test_overwrite_month_fully_replaces_only_target_partition(spark, tmp_path):
    events_df = valid_events(
        validate_records(
            raw_events(spark, {"published_at": "1-6-2026"}, {}, {"category": "legal"})
        )
    )
    archive.write_archive(events_df, str(tmp_path))
    june_files = set(tmp_path.glob("**/published_month=2026-06/*/*"))
    refreshed_df = archive.overwrite_month(
        events_df.filter("arrival_no = 2"), str(tmp_path), "2026-07"
    )
    assert collect_sorted_tuples(refreshed_df, "arrival_no", "published_month") == [
        (1, "2026-06"),
        (2, "2026-07"),
    ]
    assert june_files and june_files == set(
        tmp_path.glob("**/published_month=2026-06/*/*")
    )
    failing_df = events_df.repartition(1).withColumn(
        "source", F.raise_error("made-up failure").cast("string")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        archive.overwrite_month(failing_df, str(tmp_path), "2026-07")
    assert collect_sorted_tuples(
        archive.open_event_archive(spark, str(tmp_path)).read()
    ) == collect_sorted_tuples(refreshed_df)
    with pytest.raises(ValueError, match="written like"):
        archive.overwrite_month(events_df, str(tmp_path), "2026-07/../..")


def test_backfill_overwrites_only_requested_date_partitions(spark, small_dir, tmp_path):
    expected = collect_sorted_tuples(
        daily_score_backfill(spark, small_dir, days=3, output=str(tmp_path))
    )
    rerun_df = daily_score_backfill(spark, small_dir, days=1, output=str(tmp_path))
    assert (
        collect_sorted_tuples(
            PartitionedTable(spark, f"{tmp_path}/daily_scores", ["as_of_date"]).read(),
            *rerun_df.columns,
        )
        == expected
    )


def test_backfill_with_corrected_records_clears_stale_partitions(spark, tmp_path):
    for age_days, expected_count in ((3, 4), (1, 2), (-1, 0)):
        create_typed_events(spark, {"published_at": aged(age_days)}).write.parquet(
            f"{tmp_path}/{age_days}/scoring_records.parquet"
        )
        assert (
            daily_score_backfill(
                spark, f"{tmp_path}/{age_days}", output=str(tmp_path)
            ).count()
            == expected_count
        )


def test_retire_archives_obsolete_records_once_and_keeps_top_scoring_old_records(
    spark, tmp_path
):
    old_records = [
        {"published_at": aged(31), "severity": severity}
        for severity in (2, 5, 5, 2, 5, 5, 1)
    ]
    other_records = [
        {"published_at": aged(30), "severity": 1},
        {"published_at": None, "severity": 1},
        {"company_name": " "},
    ]
    store = WorkingRecords(spark, str(tmp_path))
    store.add(create_typed_events(spark, *old_records, *other_records))
    with failing(files, "write_marker"):
        store.retire(AS_OF)
    assert (store.working().count(), store.archive().count()) == (10, 0)
    for _ in range(2):
        store.retire(AS_OF)
    assert collect_sorted_tuples(store.holdings(AS_OF)) == [
        ("Orva Mills", 6, 3, (1, 2, 3, 5, 6))
    ]
    assert collect_sorted_tuples(store.archive(), "record_no") == [
        (4,),
        (7,),
        (9,),
        (10,),
    ]


def test_merge_scores_is_idempotent(spark, tmp_path):
    table = rating_tables.open_company_table(spark, str(tmp_path))
    past_ratings_df = create_df(
        spark,
        [("Orva Mills", date(2026, 7, 1), 5.0, "LOW")],
        TABLE_SCHEMAS["past_ratings"],
    )
    rating_tables.seed_ratings(table, past_ratings_df)
    for _ in range(2):
        rating_tables.merge_scores(
            table, company_scores(create_typed_events(spark, {}), AS_OF), AS_OF
        )
        assert collect_sorted_tuples(table.read()) == [
            ("Orva Mills", AS_OF, 100.0, "HIGH", 5.0, "updated")
        ]


def test_incremental_score_update_is_idempotent(spark, tmp_path):
    records_df = create_typed_events(
        spark,
        {"published_at": aged(8)},
        {"company_name": "Calm"},
        {"company_name": "New"},
    )
    table = rating_tables.open_company_table(spark, str(tmp_path))
    is_processed = F.col("record_no") < 3
    table.upsert(company_scores(records_df.filter(is_processed), AS_OF - timedelta(1)))
    to_rescore_df = rating_tables.find_companies_to_rescore(
        records_df, is_processed, AS_OF - timedelta(1), AS_OF
    )
    assert collect_sorted_tuples(to_rescore_df) == [("New",), ("Orva Mills",)]
    changes_df = rating_tables.update_scores_incrementally(
        table, records_df, is_processed, AS_OF - timedelta(1), AS_OF
    )
    assert collect_sorted_tuples(changes_df, "company_name", "cause") == [
        ("New", "new_company"),
        ("Orva Mills", "ageing"),
    ]
    assert rating_tables.update_scores_incrementally(
        table, records_df, is_processed, AS_OF - timedelta(1), AS_OF
    ).isEmpty()
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        company_scores(records_df, AS_OF)
    )


def test_level_history_can_be_built_incrementally(spark, tmp_path):
    run_dates = [date(2026, 7, day) for day in (1, 8, 15)]
    ratings_df = create_df(
        spark,
        zip("AAA", run_dates, [10.0, 20.0, 80.0], ["LOW", "low", "HIGH"]),
        TABLE_SCHEMAS["past_ratings"],
    )
    table = rating_tables.open_history_table(spark, str(tmp_path))
    for run_date in [*run_dates, run_dates[-1]]:
        rating_tables.merge_level_history(
            table, ratings_df.filter(F.col("rated_on") == run_date)
        )
    periods = collect_sorted_tuples(
        table.read(), "valid_from", "valid_to", "runs", "peak_rating"
    )
    assert periods == [
        (run_dates[0], run_dates[2], 2, 20.0),
        (run_dates[2], None, 1, 80.0),
    ]
