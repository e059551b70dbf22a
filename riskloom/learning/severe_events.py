"""Predict from a company's event history whether it will have a severe event within the forecast horizon."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.learning.common import (
    feature_vector,
    train_binary_classifier,
    with_probability,
)
from riskloom.operators.scoring import filter_dated_records, filter_named_records
from riskloom.rules import MAX_SEVERITY, MIN_SEVERITY, SEVERE_THRESHOLD
from riskloom.storage.workspace import checkpointed

HORIZON_DAYS = 30
# Training cut-offs are this many days before the prediction cut-off, so every label is known at prediction time.
TRAINING_OFFSETS = (30, 45, 60)


def _aggregate_company_days(records: DataFrame) -> DataFrame:
    severity = F.least(F.greatest("severity", F.lit(MIN_SEVERITY)), F.lit(MAX_SEVERITY))
    return (
        filter_dated_records(filter_named_records(records))
        .groupBy("company_name", "published_on")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("severity") >= SEVERE_THRESHOLD).alias("severe"),
            F.sum(severity).alias("severity"),
        )
    )


def _build_examples(daily_stats: DataFrame, cut_offs: Sequence[date]) -> DataFrame:
    """Build historical `features` and the `had_severe_event` label for each `cut_off` and company seen by then."""
    age = F.datediff("cut_off", "published_on")

    def sum_history(column: str, lookback_days: int | None = None) -> Column:
        in_window = (
            age >= 0 if lookback_days is None else age.between(0, lookback_days - 1)
        )
        return F.sum(F.when(in_window, F.col(column)).otherwise(0))

    histories = (
        daily_stats.withColumn("cut_off", F.explode(F.lit(list(cut_offs))))
        .groupBy("company_name", "cut_off")
        .agg(
            sum_history("events").alias("past_events"),
            sum_history("severe").alias("past_severe"),
            sum_history("severity").alias("past_severity"),
            sum_history("events", HORIZON_DAYS).alias("recent_events"),
            F.count_if(age >= 0).alias("active_days"),
            F.min(F.when(age >= 0, age)).alias("quiet_days"),
            F.bool_or(age.between(-HORIZON_DAYS, -1) & (F.col("severe") > 0)).alias(
                "had_severe_event"
            ),
        )
        .filter(F.col("past_events") > 0)
    )
    counts = (
        F.log1p(name)
        for name in (
            "past_events",
            "past_severe",
            "recent_events",
            "active_days",
            "quiet_days",
        )
    )
    features = feature_vector(
        *counts, F.col("past_severity") / F.col("past_events")
    ).alias("features")
    return histories.select(
        "company_name", "cut_off", "past_events", "had_severe_event", features
    )


def predict_severe_events(records: DataFrame, cut_off: date, output: str) -> DataFrame:
    """Return the `probability` of a severe event and the actual outcome for each company seen by the cut-off.

    Records published after the cut-off never leak into the model. If the history is too short to train on, the
    probability defaults to 0.5.
    """
    training_cut_offs = [cut_off - timedelta(days) for days in TRAINING_OFFSETS]
    examples = checkpointed(
        _build_examples(_aggregate_company_days(records), [cut_off, *training_cut_offs])
    )
    model = train_binary_classifier(
        examples.filter(F.col("cut_off") < cut_off), "had_severe_event", output
    )
    scoring_examples = examples.filter(F.col("cut_off") == cut_off).drop("cut_off")
    return with_probability(scoring_examples, model, "probability").fillna(
        {"probability": 0.5}
    )
