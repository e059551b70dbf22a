"""Approximate aggregations using fixed-size sketches, which merge across partitions without shuffling records."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.text import clean_company_name, null_to_empty, trim_whitespace
from riskloom.operators.columns import evaluate_once
from riskloom.operators.deduplication import with_event_key
from riskloom.operators.scoring import filter_named_records, score_events

# 2^14 HyperLogLog registers give a standard error of 0.8%; quantiles have a relative rank error of at most 1/10,000.
HLL_BITS = 14
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_companies(records: DataFrame) -> DataFrame:
    """Return the exact record count and approximate distinct company count per country and category."""
    group_cols = [
        null_to_empty(trim_whitespace(name)).alias(name)
        for name in ("country", "category")
    ]
    company_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("company_name", HLL_BITS)
    ).alias("companies_estimate")
    return (
        filter_named_records(records)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("event_count"), company_count)
    )


def estimate_score_quantiles(records: DataFrame, as_of: date) -> DataFrame:
    """Return the exact record count and approximate score `QUANTILES` per category."""
    quantiles = F.percentile_approx(
        "event_risk_score", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        score_events(records, as_of)
        .groupBy(null_to_empty(trim_whitespace("category")).alias("category"))
        .agg(F.count("*").alias("event_count"), quantiles.alias("scores"))
        .select(
            "category",
            "event_count",
            *(F.get("scores", i).alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_companies(
    raw: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Return all companies with at least `share` of the named records, and none below `share - 2 * error`.

    Each estimate is accurate to `error` times the total count. A frequent-items sketch's error bound is 3.5 / size.
    """
    names = evaluate_once(raw, company_name=clean_company_name("company_name")).filter(
        F.isnotnull("company_name")
    )
    max_companies = math.ceil(1 / (share - 2 * error))
    sketch_size = math.ceil(3.5 / error)
    top_k = F.call_function(
        "approx_top_k", F.col("company_name"), F.lit(max_companies), F.lit(sketch_size)
    )
    return (
        names.agg(top_k.alias("frequent"), F.count("*").alias("total_records"))
        .select(
            F.inline("frequent").alias("company_name", "records_estimate"),
            "total_records",
        )
        .filter(F.col("records_estimate") >= F.col("total_records") * (share - error))
    )


def build_daily_event_sketches(valid_records: DataFrame) -> DataFrame:
    """Return the record count and a mergeable HyperLogLog `sketch` of distinct events per received date."""
    return (
        with_event_key(valid_records)
        .groupBy(F.col("received_at").cast("date").alias("received_date"))
        .agg(
            F.count("*").alias("valid_records"),
            F.hll_sketch_agg("event_key", HLL_BITS).alias("sketch"),
        )
    )


def estimate_cumulative_distinct_events(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct event counts using only the output of `build_daily_event_sketches`."""
    # The unpartitioned window holds only one sketch of a few kilobytes per calendar day.
    cumulative_window = Window.orderBy("received_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches.select(
        "received_date",
        "valid_records",
        F.hll_sketch_estimate("sketch").alias("day_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "running_estimate"
        ),
    )
