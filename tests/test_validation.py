"""Tests for field-level cleaning and for splitting records into valid and rejected sets."""

import calendar
from itertools import product

import pytest
from pyspark.sql import functions as F

from riskloom.functions.dates import normalize_timestamp
from riskloom.functions.numbers import clean_confidence, clean_severity
from riskloom.operators.validation import (
    validate_records,
    rejected_records,
    valid_events,
)
from riskloom.rules import (
    DATE_FORMATS,
    DEFAULT_RULES,
    ISO_DATE_FORMAT,
    MAX_INLINE_ALIASES,
    CleaningRules,
)
from riskloom.sources.tables import DataFolder
from tests.support import (
    GOOD_RECORD,
    evaluate_expression,
    column,
    create_df,
    raw_events,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_fields_require_valid_format_and_range(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    severities = {
        "4": 4,
        "4.0": 4,
        "+4": 4,
        "04": 4,
        "4.": 4,
        "4e0": 4,
        " 4\t": 4,
        "5.9": 5,
        ".1e1": 1,
    }
    severities |= dict.fromkeys(["0.9", "6", "5.99999999999999999", "1e999"])
    severities |= dict.fromkeys(["true", "NaN", "inf", "4d", "0_4", "٤", ""])
    confidences = {"0": 0.0, "1": 1.0, ".5": 0.5, "8.5e-01": 0.85, "0.05": 0.05}
    confidences |= dict.fromkeys(
        ["1.001", "-0.35", "85%", "0,7", "0.5f", "nan", "false", ".", "0x1p-1", None]
    )
    assert evaluate_expression(spark, clean_severity("text"), severities) == list(
        severities.values()
    )
    assert evaluate_expression(spark, clean_confidence("text"), confidences) == list(
        confidences.values()
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_are_parsed_as_utc_in_any_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    expected = {
        "2026-07-03T10:30:00Z": "2026-07-03T10:30:00Z",
        "2026-7-3t1:2:3z": "2026-07-03T01:02:03Z",
        " 2026-03-08  02:30:00\n": "2026-03-08T02:30:00Z",
        "2026/07/03 10:30": "2026-07-03T10:30:00Z",
        "04-03-2025": "2025-03-04T00:00:00Z",
        "MARCH\N{NO-BREAK SPACE}4, 2025": "2025-03-04T00:00:00Z",
        "3 dec 0001": "0001-12-03T00:00:00Z",
        "10-10-1582": "1582-10-10T00:00:00Z",
        "2024-02-29T00:00:00Z": "2024-02-29T00:00:00Z",
    }
    assert evaluate_expression(
        spark, normalize_timestamp(F.col("text"), DATE_FORMATS), expected
    ) == list(expected.values())


def test_unsupported_formats_and_invalid_timestamps_return_null(spark):
    inputs = [
        *(
            "2026-07-03",
            "2026-07-03T10:30:00+00:00",
            "2026-07-03T10:30:00.5Z",
            "03-07-26",
            "Jul 3, 2026",
        ),
        *(
            "3 July 2026",
            "31-04-2026",
            "2026-02-29T00:00:00Z",
            "2026-07-03 24:00:00",
            "2026-07-03T23:59:60Z",
        ),
        *("01-01-0000", "003-07-2026", "", None),
    ]
    assert set(
        evaluate_expression(
            spark, normalize_timestamp(F.col("text"), DATE_FORMATS), inputs
        )
    ) == {None}


def test_only_valid_calendar_dates_are_accepted(spark):
    date_parts = list(product((1900, 2024, 2026), range(1, 13), range(33)))
    inputs = [
        f"{year}-{month:02}-{day:02}T23:59:59Z" for year, month, day in date_parts
    ]
    valid_flags = [
        1 <= day <= calendar.monthrange(year, month)[1]
        for year, month, day in date_parts
    ]
    expected = [
        text if is_valid else None for text, is_valid in zip(inputs, valid_flags)
    ]
    assert (
        evaluate_expression(
            spark, normalize_timestamp(F.col("text"), DATE_FORMATS), inputs
        )
        == expected
    )


def test_rules_accept_additional_date_format(spark):
    raw_df = raw_events(
        spark, {"published_at": "2026-07-03"}, {"published_at": "2026-7-3"}
    )
    validated_df = validate_records(
        raw_df, DEFAULT_RULES.also_accepting(ISO_DATE_FORMAT)
    )
    assert column(validated_df, "published_at") == ["2026-07-03T00:00:00Z", None]


def test_valid_record_is_normalized_and_cast(spark):
    raw_values = {
        "company_name": " orva  MILLS,",
        "category": "Finance ",
        "confidence": "0.05",
        "country": "u.s.a.",
    }
    event = (
        valid_events(validate_records(raw_events(spark, raw_values))).first().asDict()
    )
    assert event == {
        **GOOD_RECORD,
        "arrival_no": 1,
        "severity": 4,
        "confidence": 0.05,
        "country": "United States",
    }


def test_rejected_records_report_first_failed_rule_and_keep_raw_values(spark):
    invalid_values = {
        "company_name": " ",
        "category": "weather",
        "severity": "7",
        "confidence": "",
        "published_at": None,
    }
    invalid_items = list(invalid_values.items())
    raw_df = raw_events(spark, *(dict(invalid_items[start:]) for start in range(5)))
    rejected_df = rejected_records(validate_records(raw_df))
    assert column(rejected_df, "reason") == [
        "missing company name",
        "invalid category",
        "invalid severity",
        "invalid confidence",
        "invalid published date",
    ]
    assert rejected_df.drop("reason").collect() == raw_df.collect()


def test_country_never_causes_rejection(spark):
    raw_df = raw_events(
        spark,
        *(
            {"country": country}
            for country in ("GUINEA-BISSAU", "united  kingdom", " ", None)
        ),
    )
    assert column(valid_events(validate_records(raw_df)), "country") == [
        "Guinea-Bissau",
        "United  Kingdom",
        None,
        None,
    ]


def test_missing_columns_are_null_and_extra_columns_pass_through(spark):
    raw_df = (
        raw_events(spark, {})
        .drop("country", "description")
        .withColumns({"desk.no": F.lit(7), "severity": F.lit(3)})
    )
    event = valid_events(validate_records(raw_df)).first()
    assert (event["desk.no"], event.severity, event.country, event.description) == (
        7,
        3,
        None,
        None,
    )
    assert column(validate_records(raw_df.drop("category")), "reason") == [
        "invalid category"
    ]


def test_default_aliases_match_alias_tables(spark, small_dir):
    assert DataFolder(spark, small_dir).rules == DEFAULT_RULES


def test_large_alias_table_is_joined(spark):
    aliases_df = create_df(
        spark,
        [(f"a{n}", f"B{n}") for n in range(MAX_INLINE_ALIASES + 1)],
        "spelling string, name string",
    )
    rules = CleaningRules.from_tables(aliases_df, aliases_df)
    validated_df = validate_records(
        raw_events(spark, {"category": " A7", "country": "A8"}, {"country": "peru"}),
        rules,
    )
    assert rules.category_aliases is aliases_df
    assert collect_sorted_tuples(validated_df, "arrival_no", "category", "country") == [
        (1, "B7", "B8"),
        (2, None, "Peru"),
    ]
