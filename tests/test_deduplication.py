"""Tests for the deduplication key and for which record is retained among duplicates."""

import pytest

from riskloom.operators.deduplication import keep_first_arrivals, find_duplicate_records
from riskloom.operators.validation import validate_records, valid_events
from tests.support import column, raw_events, collect_sorted_tuples


def deduplicated_arrival_numbers(events_df):
    return sorted(column(keep_first_arrivals(events_df), "arrival_no"))


def test_dedup_ignores_case_and_surrounding_whitespace(spark):
    variant_fields = {
        "company_name": "ORVA MILLS ",
        "description": "\ta LENDER called in a loan.",
    }
    duplicate = {**variant_fields, "severity": "5", "event_id": "X"}
    assert collect_sorted_tuples(
        keep_first_arrivals(raw_events(spark, {}, duplicate)), "arrival_no", "severity"
    ) == [(1, "4")]


def test_records_differing_in_any_key_column_are_distinct(spark):
    overrides = [
        {"company_name": "Orva Mills Ltd."},
        {"category": "leadership"},
        {"description": "A  lender called in a loan."},
    ]
    assert deduplicated_arrival_numbers(raw_events(spark, {}, *overrides)) == [
        1,
        2,
        3,
        4,
    ]


def test_delimiter_in_key_columns_does_not_cause_collision(spark):
    events_df = raw_events(
        spark,
        {"category": "a:b", "description": "c"},
        {"category": "a", "description": "b:c"},
    )
    assert deduplicated_arrival_numbers(events_df) == [1, 2]


def test_long_descriptions_are_compared_without_truncation(spark):
    assert deduplicated_arrival_numbers(
        raw_events(
            spark, *({"description": "x" * 100_000 + suffix} for suffix in "aba")
        )
    ) == [1, 2]


def test_null_description_is_treated_as_empty(spark):
    assert deduplicated_arrival_numbers(
        raw_events(spark, *({"description": text} for text in (None, "", " ", "None")))
    ) == [1, 4]


def test_valid_record_is_kept_when_earlier_duplicate_is_rejected(spark):
    assert deduplicated_arrival_numbers(
        valid_events(validate_records(raw_events(spark, {"severity": "9"}, {})))
    ) == [2]


@pytest.mark.parametrize("distinct_events", [2, 150], ids=["hot event", "no hot event"])
def test_every_record_is_either_first_arrival_or_duplicate(
    spark, many_partitions, distinct_events
):
    events_df = raw_events(
        spark, *({"description": str(n % distinct_events)} for n in range(300))
    ).repartition(7)
    assert (
        deduplicated_arrival_numbers(events_df)
        == deduplicated_arrival_numbers(keep_first_arrivals(events_df))
        == list(range(1, distinct_events + 1))
    )
    expected = [(n + 1, n % distinct_events + 1) for n in range(distinct_events, 300)]
    assert (
        collect_sorted_tuples(
            find_duplicate_records(events_df), "arrival_no", "kept_arrival_no"
        )
        == expected
    )
