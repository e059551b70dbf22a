"""Company profiles, each built from a score histogram with a single scan of the events and no joins."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.risk import mean_score
from riskloom.functions.text import trim_to_null
from riskloom.operators.scoring import (
    filter_named_records,
    score_events,
    score_from_histogram,
    top_event_count,
    with_risk_level,
)
from riskloom.rules import TOP_CATEGORIES

SUMMARY_COLUMNS = (
    "company_name",
    "company_risk_score",
    "risk_level",
    "country",
    "event_count",
    "top_categories",
)


def first_country(order_col: str) -> Column:
    """Aggregate to the earliest non-null `country` and its arrival order. Merge partial aggregates with `F.min`."""
    return F.min(
        F.when(
            F.isnotnull("country"),
            F.struct(F.col(order_col).alias("arrival"), "country"),
        )
    )


def company_summaries(
    records: DataFrame, as_of: date, order_col: str = "arrival_no"
) -> DataFrame:
    """Return one row per named company with the `SUMMARY_COLUMNS`.

    The country is the first to arrive, not the most common. Top categories are ranked by frequency, with
    ties broken by earliest arrival.

    Countries use a separate grouping set rather than an aggregate, because string aggregates make Spark sort all rows.
    """
    by_score = ["company_name", "category", "cents"]
    by_country = ["company_name", "country"]
    event_counts = (
        score_events(filter_named_records(records), as_of)
        .withColumns(
            {"category": trim_to_null("category"), "country": trim_to_null("country")}
        )
        .groupingSets([by_score, by_country], *by_score, "country")
        .agg(F.count("*").alias("events"), F.min(order_col).alias("first_seen"))
    )
    # Match the ordering in `top_event_count` so that both windows share one sort.
    company_window = Window.partitionBy("company_name").orderBy(F.desc("cents"))
    unbounded_window = company_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    country = first_country("first_seen").over(unbounded_window)["country"]
    category_stats = (
        event_counts.withColumns(
            {"origin": country, "places": top_event_count("events")}
        )
        .filter(F.isnotnull("cents"))
        .groupBy("company_name", F.col("origin").alias("country"), "category")
        .agg(
            F.sum("events").alias("count"),
            F.min("first_seen").alias("first_seen"),
            F.sum("places").alias("places"),
            F.sum(F.when(F.col("places") > 0, F.col("cents") * F.col("places"))).alias(
                "top_cents"
            ),
        )
    )
    frequency_window = Window.partitionBy("company_name").orderBy(
        F.isnull("category"), F.desc("count"), "first_seen"
    )
    is_top_category = F.isnotnull("category") & (F.col("place") <= TOP_CATEGORIES)
    top_category_entry = F.when(
        is_top_category, F.struct("place", F.struct("category", "count").alias("entry"))
    )
    company_stats = (
        category_stats.withColumn("place", F.row_number().over(frequency_window))
        .groupBy("company_name", "country")
        .agg(
            mean_score(F.sum("top_cents"), F.sum("places")).alias("company_risk_score"),
            F.sum("count").alias("event_count"),
            F.sort_array(F.collect_list(top_category_entry))["entry"].alias(
                "top_categories"
            ),
        )
    )
    return with_risk_level(company_stats).select(*SUMMARY_COLUMNS)


def category_profiles(
    records: DataFrame, as_of: date, order_col: str = "arrival_no"
) -> DataFrame:
    """Return one row per company and category with its event count, score, and share and rank within the company."""
    group_cols = ["company_name", "category"]
    categorized = (
        filter_named_records(records)
        .withColumn("category", trim_to_null("category"))
        .filter(F.isnotnull("category"))
    )
    category_stats = (
        score_events(categorized, as_of)
        .groupBy(*group_cols, "cents")
        .agg(F.count("*").alias("events"), F.min(order_col).alias("first_seen"))
        .repartition("company_name")
        .withColumn("places", top_event_count("events", group_cols))
        .groupBy(*group_cols)
        .agg(
            F.sum("events").alias("event_count"),
            F.min("first_seen").alias("first_seen"),
            score_from_histogram("places").alias("category_score"),
        )
    )
    company_window = Window.partitionBy("company_name")
    return category_stats.select(
        *group_cols,
        "event_count",
        (F.col("event_count") / F.sum("event_count").over(company_window)).alias(
            "share"
        ),
        F.row_number()
        .over(company_window.orderBy(F.desc("event_count"), "first_seen"))
        .alias("place"),
        "category_score",
    )
