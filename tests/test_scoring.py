"""Tests for the scoring formula and company profiles against hand-calculated examples."""

import math

import pytest

from riskloom.analytics.ratings import compute_mean_scores_by_level
from riskloom.operators.profiles import company_summaries
from riskloom.operators.scoring import (
    company_scores,
    score_events,
    cast_to_scoring_schema,
)
from tests.support import (
    AS_OF,
    aged,
    assert_same_rows,
    column,
    create_df,
    collect_sorted_tuples,
    create_typed_events,
)


def test_recency_weight_drops_after_seven_and_thirty_days(spark):
    timestamps = [*map(aged, (-1, 7, 8, 30, 31)), "2026-07-24", None]
    scored_df = score_events(
        create_typed_events(
            spark, *({"published_at": timestamp} for timestamp in timestamps)
        ),
        AS_OF,
    )
    assert column(scored_df, "days_old") == [-1, 7, 8, 30, 31, 999, 999]
    assert column(scored_df, "recency_weight") == [1.0, 1.0, 0.8, 0.8, 0.6, 0.6, 0.6]


def test_event_scores_are_exact_capped_and_handle_invalid_inputs(spark):
    expected = {
        (4, 0.85): 68.0,
        (1, 0.05025): 1.01,
        (-1, 0.05025): -1.01,
        (1, 0.0002499999996): 0.01,
        (7, 1.0): 100.0,
        (2**31 - 1, 1e308): 100.0,
        (-(2**31), 1e30): pytest.approx(-(2**31) * 2e31),
        (None, 1.0): 0.0,
        (5, None): 0.0,
        (5, math.nan): 0.0,
        (5, -math.inf): 0.0,
    }
    events_df = create_typed_events(
        spark,
        *(
            {"severity": severity, "confidence": confidence}
            for severity, confidence in expected
        )
    )
    assert column(score_events(events_df, AS_OF), "event_risk_score") == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("events", "score", "level"),
    [
        (
            [(5, 0.9, 5), (3, 0.8, 15), (2, 0.7, 45), (1, 0.5, 76), (4, 0.6, 106)],
            36.0,
            "LOW",
        ),
        (
            [
                (4, 0.85, 4),
                (5, 0.92, 1),
                (5, 0.85, 1),
                (5, 0.97, 25),
                (5, 0.89, 85),
                (4, 0.9, 4),
            ],
            78.92,
            "HIGH",
        ),
        ([(5, 1.0, 0), *[(5, 0.5, 0)] * 5], 60.0, "MEDIUM"),
        ([(5, 0.3999, 0)], 39.99, "LOW"),
        ([(5, 0.3999, 0), (5, 0.4, 0)], 40.0, "MEDIUM"),
        ([(5, 0.6999, 0)], 69.99, "MEDIUM"),
        ([(5, 0.7, 0)], 70.0, "HIGH"),
    ],
)
def test_company_score_is_mean_of_top_five_event_scores(spark, events, score, level):
    overrides = [
        {"severity": severity, "confidence": confidence, "published_at": aged(age)}
        for severity, confidence, age in events
    ]
    assert collect_sorted_tuples(
        company_scores(create_typed_events(spark, *overrides), AS_OF)
    ) == [("Orva Mills", score, level)]


def test_scoring_handles_missing_columns(spark):
    df = create_df(
        spark, [("5", "0.5"), ("grave", "1")], "severity string, confidence string"
    )
    assert collect_sorted_tuples(company_scores(cast_to_scoring_schema(df), AS_OF)) == [
        ("", 15.0, "LOW")
    ]


def test_profiles_respect_arrival_order(spark, many_partitions):
    country_category_pairs = zip(
        [None, "Japan", "India", "India", "India"], ["d", "c", "b", "a", "a"]
    )
    events_df = create_typed_events(
        spark,
        *(
            {"country": country, "category": category}
            for country, category in country_category_pairs
        )
    )
    summary_df = company_summaries(events_df.repartition(4), AS_OF, "record_no")
    assert collect_sorted_tuples(summary_df) == [
        ("Orva Mills", 100.0, "HIGH", "Japan", 5, (("a", 2), ("d", 1), ("c", 1)))
    ]


def test_profile_requires_company_name_but_not_country_or_category(spark):
    events_df = create_typed_events(
        spark,
        {"country": " ", "category": None},
        {"company_name": " "},
        {"company_name": None},
    )
    assert collect_sorted_tuples(company_summaries(events_df, AS_OF, "record_no")) == [
        ("Orva Mills", 100.0, "HIGH", None, 1, ())
    ]


def test_mean_scores_include_every_risk_level(spark):
    scores = [
        (82.3, "HIGH"),
        (75.8, "high"),
        (None, "HIGH"),
        (35.2, "LOW"),
        (1.0, "other"),
    ]
    companies_df = create_df(spark, scores, "score double, risk_level string")
    expected = [("LOW", 1, 1, 35.2), ("MEDIUM", 2, 0, 0.0), ("HIGH", 3, 2, 79.05)]
    assert_same_rows(compute_mean_scores_by_level(companies_df, "score"), expected)
    assert column(
        compute_mean_scores_by_level(companies_df.limit(0), "score"), "avg_score"
    ) == [0.0, 0.0, 0.0]
