"""Boundary tests for the analytics reports, using small inputs and hand-computed results."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from riskloom.analytics import (
    quality,
    ratings,
    rule_gaps,
    score_history,
    timelines,
    what_if,
)
from riskloom.operators.validation import validate_records, valid_events
from riskloom.schemas import TABLE_SCHEMAS
from tests.support import (
    AS_OF,
    aged,
    assert_same_rows,
    create_df,
    get_physical_plan,
    raw_events,
    collect_sorted_tuples,
    create_typed_events,
)


def at(hours, seconds=0, **fields):
    """Return the fields of an event published at the given offset from 2026-03-01 00:00 UTC."""
    return {
        "published_at": f"{datetime(2026, 3, 1) + timedelta(hours=hours, seconds=seconds):%FT%TZ}",
        **fields,
    }


def test_burst_must_exceed_three_times_trailing_28_day_mean(spark):
    def build_company_events(name, *ages):
        return [
            {"company_name": name, "published_at": aged(age)}
            for age in (0, 0, 0, *ages)
        ]

    events = [
        *build_company_events("Edge", 28, 29),
        *build_company_events("Busy", *range(1, 29)),
        *build_company_events("Nearly", *range(1, 28)),
    ]
    bursts_df = timelines.detect_bursts(
        create_typed_events(
            spark,
            *events,
            *build_company_events("New"),
            *build_company_events("Two")[1:],
        )
    )
    expected = [
        ("Edge", AS_OF, 3, 1, 84.0),
        ("Nearly", AS_OF, 3, 27, 84 / 27),
        ("New", AS_OF, 3, 0, None),
    ]
    assert_same_rows(bursts_df, expected)


def test_gap_of_exactly_72_hours_continues_session(spark):
    events = [
        at(0, severity=2),
        at(0, severity=3),
        at(72, severity=1, category="leadership"),
    ]
    sessions_df = timelines.sessionize_events(
        create_typed_events(spark, *events, at(144, seconds=1, severity=None))
    )
    assert collect_sorted_tuples(
        sessions_df, "episode_no", "event_count", "categories", "max_severity"
    ) == [(1, 3, 2, 3), (2, 1, 1, None)]


def test_follow_on_event_is_strictly_later_and_within_720_hours(spark):
    lag_by_company = {
        "Same Time": (0, 0),
        "Next Second": (0, 1),
        "Next Hours": (6, 0),
        "Last": (720, 0),
        "Late": (720, 1),
    }
    events = [at(0, company_name=name) for name in lag_by_company]
    events += [
        at(*lag, company_name=name, category="leadership")
        for name, lag in lag_by_company.items()
    ]
    events.append(at(7, company_name="Next Hours", category="leadership"))
    stats_df = timelines.compute_follow_on_stats(create_typed_events(spark, *events))
    assert_same_rows(
        stats_df, [("financial", "leadership", 5, 3, 0.6, (1 / 86_400 + 0.25 + 30) / 3)]
    )


def test_follow_on_event_window_is_partitioned_by_hour(spark, many_partitions):
    plan = get_physical_plan(
        timelines.compute_follow_on_stats(create_typed_events(spark, at(0)))
    )
    assert "hour" in next(
        node for node in plan.split("+- ") if node.startswith("Window")
    )


def test_risk_level_drops_once_event_age_exceeds_7_or_30_days(spark):
    events = [
        {"company_name": "Fresh", "severity": 4, "published_at": aged(7)},
        {"company_name": "Recent", "published_at": aged(30)},
        {"company_name": "Ahead", "published_at": aged(-10)},
        {"company_name": "Low", "severity": 1},
    ]
    assert collect_sorted_tuples(
        score_history.project_score_decay(create_typed_events(spark, *events), AS_OF)
    ) == [
        ("Ahead", 100.0, "HIGH", AS_OF + timedelta(41), "MEDIUM", 60.0),
        ("Fresh", 80.0, "HIGH", AS_OF + timedelta(1), "MEDIUM", 48.0),
        ("Low", 20.0, "LOW", None, None, 12.0),
        ("Recent", 80.0, "HIGH", AS_OF + timedelta(1), "MEDIUM", 60.0),
    ]


def test_rating_migration_distinguishes_absent_from_unrated_companies(spark):
    first_date = date(2026, 7, 1)
    second_date = date(2026, 7, 8)
    rows = [
        ("A", first_date, 10.0, "low"),
        ("A", second_date, 80.0, "HIGH"),
        ("A", second_date, 80.0, "HIGH"),
    ]
    rows += [("B", first_date, None, "LOW"), ("B", second_date, 90.0, "HIGH")]
    rows += [("C", first_date, 50.0, " MEDIUM"), ("D", second_date, 5.0, "LOW")]
    expected = [
        ("LOW", "HIGH", 2, 70.0),
        ("UNRATED", "ABSENT", 1, None),
        ("ABSENT", "LOW", 1, None),
    ]
    migration_df = ratings.compute_rating_migration(
        create_df(spark, rows, TABLE_SCHEMAS["past_ratings"])
    )
    assert_same_rows(migration_df, [(second_date, *row) for row in expected])


def test_hit_rate_counts_severe_events_1_to_30_days_after_rating(spark):
    events = [
        {"company_name": f"Day {day}", "published_at": aged(-day)}
        for day in (0, 1, 30, 31)
    ]
    events.append({"company_name": "Mild", "published_at": aged(-5), "severity": 3})
    ratings_df = create_df(
        spark,
        [(event["company_name"], AS_OF, 80.0, "HIGH") for event in events],
        TABLE_SCHEMAS["past_ratings"],
    )
    assert collect_sorted_tuples(
        ratings.compute_hit_rates(ratings_df, create_typed_events(spark, *events))
    ) == [(AS_OF, "HIGH", 5, 2, 0.4)]


def test_duplicates_are_counted_on_their_received_date(spark):
    raw_df = raw_events(spark, {}, {"severity": "0"}, {}, {"description": "other"})
    around_midnight = F.expr(
        "timestamp_ntz '2026-07-01 23:59:57' + make_dt_interval(0, 0, 0, arrival_no)"
    )
    received_df = raw_df.withColumns(
        {"received_at": around_midnight, "channel": F.lit("csv")}
    )
    intake_df = quality.summarize_daily_intake(validate_records(received_df))
    assert collect_sorted_tuples(intake_df) == [
        (date(2026, 7, 1), "csv", 2, 1, 0, 1),
        (date(2026, 7, 2), "csv", 2, 0, 1, 1),
    ]


def test_unmapped_spellings_are_counted_in_normalized_form(spark):
    raw_df = raw_events(
        spark,
        {},
        {"country": " Perú "},
        {"country": "PERÚ", "source": " "},
        {"country": "\t"},
    )
    aliases = {
        "country": create_df(
            spark, [("india", "India")], TABLE_SCHEMAS["country_aliases"]
        )
    }
    assert collect_sorted_tuples(
        rule_gaps.find_unmapped_spellings(raw_df, aliases)
    ) == [("country", "perú", 2, 1, 2)]


def test_unparsed_dates_are_recoverable_only_without_other_validation_errors(spark):
    date_overrides = [
        {"published_at": text} for text in ("2026-07-03", "3rd of July", " ")
    ]
    validated_df = validate_records(
        raw_events(
            spark, {}, *date_overrides, {"published_at": "2026-07-04", "severity": "0"}
        )
    )
    patterns_df = rule_gaps.find_unparsed_date_patterns(validated_df)
    assert collect_sorted_tuples(patterns_df) == [
        ("9999-99-99", 2, 1, "2026-07-03"),
        ("9a a a", 1, 1, "3rd of July"),
    ]


def test_only_highest_scoring_report_per_story_counts(spark):
    story = "a lender called in the large loan after the mill missed two payments"
    reports = [
        {"description": story},
        {"description": f"{story} again", "severity": "5"},
        {"severity": "1"},
    ]
    events_df = valid_events(validate_records(raw_events(spark, *reports)))
    assert collect_sorted_tuples(
        what_if.score_top_report_per_story(events_df, AS_OF)
    ) == [("Orva Mills", 30.0, "LOW", 33.33, 2, 1)]
