"""Forecast daily event counts per category."""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.text import trim_whitespace
from riskloom.operators.scoring import filter_dated_records
from riskloom.storage.workspace import checkpointed

BASELINE_DAYS = 28
# Trend grid search: the number of grid points, and the range on each side of zero in prior standard deviations.
_TREND_POINTS, _TREND_REACH = 161, 8


def _fill_missing_days(
    counts_df: DataFrame, categories: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Return `actual_events` for every category and date in the range, filling missing days with zero."""
    calendar_df = (
        counts_df.sparkSession.range(1, numPartitions=1)
        .select(
            F.explode(F.lit(list(categories)).cast("array<string>")).alias("category")
        )
        .withColumn(
            "forecast_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
    )
    return calendar_df.join(counts_df, calendar_df.columns, "left").fillna(
        {"actual_events": 0}
    )


def _predict_daily_totals(
    ages: np.ndarray,
    counts: np.ndarray,
    horizon_days: int,
    half_life: float,
    trend_scale: float,
) -> list[float]:
    """Predict daily event totals across all categories from the recency-weighted counts at each age in days.

    For a fixed trend, each weekday's optimal rate has a closed form, so only the trend needs a grid search.
    """
    observed_ages = np.arange(ages.max(initial=0) + 1)
    days_ahead = np.arange(1, horizon_days + 1)
    weekday_counts = np.bincount(-ages % 7, counts, 7)

    def exposure(trend: float) -> np.ndarray:
        return np.bincount(
            -observed_ages % 7,
            np.exp(np.minimum(-observed_ages * (trend + np.log(2) / half_life), 300)),
            7,
        )

    def log_posterior(trend: float) -> float:
        log_likelihood = -trend * (ages @ counts) - weekday_counts @ np.log(
            np.maximum(exposure(trend), 1e-300)
        )
        return log_likelihood - (trend / trend_scale) ** 2 / 2

    trend = max(
        np.linspace(-_TREND_REACH, _TREND_REACH, _TREND_POINTS) * trend_scale,
        key=log_posterior,
    )
    # Smooth each weekday toward the overall rate with a pseudocount of one, in case it has few observations.
    overall_rate = counts.sum() / exposure(trend).sum()
    weekday_rates = (
        overall_rate * (weekday_counts + 1) / (overall_rate * exposure(trend) + 1)
    )
    return (weekday_rates[days_ahead % 7] * np.exp(trend * days_ahead)).tolist()


def forecast_volume(
    records_df: DataFrame,
    categories: Sequence[str],
    cutoff: date,
    horizon_days: int = 14,
    half_life_days: float = 28,
    trend_scale: float = 0.01,
) -> DataFrame:
    """Return `predicted_events`, `actual_events` and a `baseline` (the recent mean) for the days after `cutoff`.

    Fits a Poisson model with a level per category, weekday seasonality and a trend on all days up to the cutoff, with
    weights that halve every `half_life_days`. The daily trend has a prior standard deviation of `trend_scale`, so a
    few events cannot make it steep. Only one count per day and one per category are collected to the driver.
    """
    dated_df = (
        filter_dated_records(records_df)
        .select(trim_whitespace("category"), "published_on")
        .toDF("category", "forecast_date")
    )
    filtered_df = dated_df.filter(F.col("category").isin(list(categories)))
    counts_df = checkpointed(
        filtered_df.groupBy("category", "forecast_date").agg(
            F.count("*").alias("actual_events")
        )
    )
    days_ahead = F.datediff("forecast_date", F.lit(cutoff))
    history_df = counts_df.filter(days_ahead <= 0)
    weighted_count = F.sum(
        F.col("actual_events") * F.pow(F.lit(2.0), days_ahead / half_life_days)
    )
    ages, counts = (
        column.to_numpy()
        for column in history_df.groupBy(-days_ahead)
        .agg(weighted_count)
        .toArrow()
        .columns
    )
    category_levels = dict(history_df.groupBy("category").agg(weighted_count).collect())

    shares = (
        F.when(F.col("category") == name, level / float(counts.sum()))
        for name, level in category_levels.items()
        if level
    )
    daily_total = F.get(
        F.lit(
            _predict_daily_totals(
                ages, counts, horizon_days, half_life_days, trend_scale
            )
        ),
        days_ahead - 1,
    )
    baseline = F.avg(F.when(days_ahead <= 0, F.col("actual_events"))).over(
        Window.partitionBy("category")
    )
    calendar_df = _fill_missing_days(
        counts_df,
        categories,
        cutoff - timedelta(BASELINE_DAYS - 1),
        cutoff + timedelta(horizon_days),
    )
    forecast_df = calendar_df.withColumns(
        {
            "predicted_events": daily_total * F.coalesce(*shares, F.lit(0.0)),
            "baseline": baseline,
        }
    )
    return forecast_df.filter(days_ahead > 0)


def compute_forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and the baseline."""
    return forecast_df.agg(
        F.sum(F.abs(F.col("actual_events") - F.col("predicted_events"))).alias(
            "forecast_error"
        ),
        F.sum(F.abs(F.col("actual_events") - F.col("baseline"))).alias(
            "baseline_error"
        ),
    )
