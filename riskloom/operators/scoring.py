"""Event and company risk scoring for typed records, whether or not they have been validated."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import parse_iso_time
from riskloom.functions.risk import (
    CENTS,
    days_old,
    event_cents,
    mean_score,
    recency_weight,
    risk_level,
)
from riskloom.functions.text import null_to_empty, trim_whitespace
from riskloom.operators.columns import evaluate_once
from riskloom.operators.ranking import top_per_group
from riskloom.rules import TOP_EVENTS
from riskloom.schemas import SCORING_FIELDS


def cast_to_scoring_schema(df: DataFrame) -> DataFrame:
    """Select and cast the eight scoring fields. Missing columns and failed casts become null."""
    input_cols = df.columns
    fields = {
        name: F.col(name) if name in input_cols else F.lit(None)
        for name in SCORING_FIELDS
    }
    return df.select(
        *(
            field.try_cast(SCORING_FIELDS[name]).alias(name)
            for name, field in fields.items()
        )
    )


def filter_named_records(records: DataFrame) -> DataFrame:
    """Trim `company_name` and drop records where it is null or empty."""
    return records.withColumn("company_name", trim_whitespace("company_name")).filter(
        F.col("company_name") != ""
    )


def with_publication_time(records: DataFrame) -> DataFrame:
    """Add the `published` timestamp and `published_on` date. Both are null for undated records."""
    parsed = evaluate_once(records, published=parse_iso_time("published_at"))
    return parsed.withColumn("published_on", F.col("published").cast("date"))


def filter_dated_records(records: DataFrame) -> DataFrame:
    """Return the records that have a publication time, with the columns added by `with_publication_time`."""
    return with_publication_time(records).filter(F.isnotnull("published"))


def score_events(records: DataFrame, as_of: date) -> DataFrame:
    """Add `days_old`, `recency_weight` and the score, both in points (`event_risk_score`) and as integer `cents`."""
    return (
        records.withColumn(
            "days_old", days_old(parse_iso_time("published_at").cast("date"), as_of)
        )
        .withColumn("recency_weight", recency_weight(F.col("days_old")))
        .withColumn("cents", event_cents(F.col("recency_weight")))
        .withColumn("event_risk_score", F.col("cents") / CENTS)
    )


def top_events(records: DataFrame, as_of: date, order_col: str) -> DataFrame:
    """Return the scored events that contribute to each company's score, with their rank in `place`.

    Ties are broken by `order_col`, earliest arrival first.
    """
    return top_per_group(
        score_events(records, as_of),
        ["company_name"],
        [F.desc("cents"), order_col],
        TOP_EVENTS,
    )


def with_risk_level(companies: DataFrame) -> DataFrame:
    """Add `risk_level`, derived from `company_risk_score`."""
    return companies.withColumn("risk_level", risk_level(F.col("company_risk_score")))


def company_scores(records: DataFrame, as_of: date) -> DataFrame:
    """Compute the risk score and level per exact company name, treating null names as empty strings.

    This takes one shuffle, to which each input partition writes at most five rows per company.
    """
    scored = score_events(records, as_of).select(
        null_to_empty("company_name").alias("company_name"), "cents"
    )
    top_scores = top_per_group(scored, ["company_name"], [F.desc("cents")], TOP_EVENTS)
    score = mean_score(F.sum("cents"), F.count("*"))
    return with_risk_level(
        top_scores.groupBy("company_name").agg(score.alias("company_risk_score"))
    )


def top_event_count(
    count_col: str, group_cols: Sequence[str] = ("company_name",)
) -> Column:
    """Count how many of a score histogram row's events are among the top events of its group.

    The histogram counts events per group and `cents`. It is partially aggregated before the shuffle and has at most
    10,001 valid scores per group, so it yields both a group's score and its totals regardless of group size.
    """
    higher_scores = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc("cents"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_slots = TOP_EVENTS - F.coalesce(
        F.sum(count_col).over(higher_scores), F.lit(0)
    )
    return F.greatest(F.least(F.col(count_col), remaining_slots), F.lit(0))


def score_from_histogram(weight_col: str) -> Column:
    """Aggregate histogram rows into a score, weighted by their `top_event_count`. Null if there are no events."""
    return mean_score(
        F.sum(F.when(F.col(weight_col) > 0, F.col("cents") * F.col(weight_col))),
        F.sum(weight_col),
    )


def full_and_filtered_scores(
    records: DataFrame, as_of: date, predicate: Column
) -> DataFrame:
    """Score each company twice in one pass: over all its records, and over those matching `predicate`.

    Returns `full_score`, `kept_score` (null if no records match), `kept_events` and `dropped_events`.
    """
    histogram = (
        score_events(records, as_of)
        .groupBy("company_name", "cents")
        .agg(F.count("*").alias("events"), F.count_if(predicate).alias("kept"))
    )
    return (
        histogram.withColumns(
            {
                "places": top_event_count("events"),
                "kept_places": top_event_count("kept"),
            }
        )
        .groupBy("company_name")
        .agg(
            score_from_histogram("places").alias("full_score"),
            score_from_histogram("kept_places").alias("kept_score"),
            F.sum("kept").alias("kept_events"),
            F.sum(F.col("events") - F.col("kept")).alias("dropped_events"),
        )
    )
