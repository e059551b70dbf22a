"""Maintain the company rating, daily score and risk level history tables.

Each job is idempotent and writes only the changed rows, as a single batch.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import finite_or_null
from riskloom.functions.risk import (
    days_old,
    recency_weight,
    risk_level,
    normalize_level,
)
from riskloom.operators.ranking import top_per_group
from riskloom.operators.scoring import (
    filter_named_records,
    full_and_filtered_scores,
    with_publication_time,
)
from riskloom.storage import workspace
from riskloom.storage.batches import UpsertTable
from riskloom.storage.workspace import checkpointed


def open_company_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open a table with one row per company."""
    return UpsertTable(spark, path, ["company_name"])


def open_history_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open an SCD Type 2 table with one row per period that a company spent at a risk level."""
    return UpsertTable(spark, path, ["company_name", "valid_from"])


def seed_ratings(table: UpsertTable, past_ratings_df: DataFrame) -> None:
    """Initialize a rating table with each company's latest historical rating."""
    latest_df = top_per_group(
        past_ratings_df, ["company_name"], [F.desc("rated_on")], 1
    ).drop("place")
    table.upsert(
        latest_df.withColumns(
            {
                "previous_rating": F.lit(None).cast("double"),
                "change_type": F.lit("retained"),
            }
        )
    )


def merge_scores(table: UpsertTable, scores_df: DataFrame, as_of: date) -> None:
    """Upsert scores, inserting new companies and updating ratings older than `as_of`. No company is deleted."""
    existing_df = table.read().select(
        "company_name",
        F.col("rated_on").alias("stored_on"),
        F.col("rating").alias("previous_rating"),
    )
    is_new = F.isnull("stored_on")
    updates_df = scores_df.join(existing_df, "company_name", "left").filter(
        is_new | (F.col("stored_on") < as_of)
    )
    table.upsert(
        updates_df.select(
            "company_name",
            F.lit(as_of).alias("rated_on"),
            F.col("company_risk_score").alias("rating"),
            "risk_level",
            "previous_rating",
            F.when(is_new, "inserted").otherwise("updated").alias("change_type"),
        )
    )


def find_companies_to_rescore(
    records_df: DataFrame, already_scored: Column, scored_on: date, as_of: date
) -> DataFrame:
    """Return the companies whose score may have changed: those with a new record or a decayed recency weight."""
    old_weight, new_weight = (
        recency_weight(days_old(F.col("published_on"), day))
        for day in (scored_on, as_of)
    )
    changed_df = with_publication_time(filter_named_records(records_df)).filter(
        ~already_scored | (old_weight != new_weight)
    )
    return changed_df.select("company_name").distinct()


def update_scores_incrementally(
    table: UpsertTable,
    records_df: DataFrame,
    already_scored: Column,
    scored_on: date,
    as_of: date,
) -> DataFrame:
    """Update the stored scores from `scored_on` to the later date `as_of`, and return the changes with their `cause`.

    `already_scored` is true for records already reflected in the stored scores. The cause is `ageing` if those
    records alone explain the change, otherwise `new_events` or `new_company`. Only the companies returned by
    `find_companies_to_rescore` are scored and looked up. `records_df` may be just the `jobs.retirement` working table.
    """
    to_rescore_df = workspace.materialize_as_parquet(
        find_companies_to_rescore(records_df, already_scored, scored_on, as_of),
        "companies-due",
    )
    existing_df = table.read(matching=to_rescore_df).select(
        "company_name",
        F.col("company_risk_score").alias("old_score"),
        F.col("risk_level").alias("old_level"),
    )
    new_score = F.col("full_score")
    cause = (
        F.when(F.isnull("old_score"), "new_company")
        .when(F.col("kept_score") == new_score, "ageing")
        .otherwise("new_events")
    )
    changes_df = checkpointed(
        full_and_filtered_scores(
            filter_named_records(records_df).join(
                to_rescore_df, "company_name", "left_semi"
            ),
            as_of,
            already_scored,
        )
        .join(existing_df, "company_name", "left")
        .filter(~new_score.eqNullSafe(F.col("old_score")))
        .select(
            "company_name",
            "old_score",
            "old_level",
            new_score.alias("new_score"),
            risk_level(new_score).alias("new_level"),
            cause.alias("cause"),
        )
    )
    updates_df = changes_df.withColumnsRenamed(
        {"new_score": "company_risk_score", "new_level": "risk_level"}
    )
    table.upsert(updates_df.select("company_name", "company_risk_score", "risk_level"))
    return changes_df


def _build_single_run_periods(ratings_df: DataFrame) -> DataFrame:
    periods_df = ratings_df.select(
        "company_name",
        F.col("rated_on").alias("valid_from"),
        F.col("rated_on").alias("last_rated_on"),
        normalize_level("risk_level").alias("risk_level"),
        F.lit(1).cast("bigint").alias("runs"),
        finite_or_null(F.col("rating")).alias("peak_rating"),
    )
    return periods_df.filter(F.isnotnull("risk_level")).distinct()


def _merge_adjacent_periods(periods_df: DataFrame) -> DataFrame:
    """Merge consecutive periods with the same risk level. Assumes at most one period per company and run date."""
    company_window = Window.partitionBy("company_name").orderBy("valid_from")
    level_changed = ~F.col("risk_level").eqNullSafe(
        F.lag("risk_level").over(company_window)
    )
    return (
        periods_df.withColumn(
            "period_no", F.count_if(level_changed).over(company_window)
        )
        .groupBy("company_name", "period_no", "risk_level")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_rated_on").alias("last_rated_on"),
            F.sum("runs").alias("runs"),
            F.max("peak_rating").alias("peak_rating"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(company_window))
        .withColumn("is_current", F.isnull("valid_to"))
        .drop("period_no")
    )


def merge_level_history(table: UpsertTable, ratings_df: DataFrame) -> None:
    """Merge rating runs into the SCD Type 2 history, extending current periods or closing them and opening new ones.

    Ratings without a valid risk level are skipped, as are those dated on or before the company's last merged run.
    """
    periods_df = _build_single_run_periods(ratings_df)
    if table.exists():
        current_df = checkpointed(
            table.read().filter("is_current").select(*periods_df.columns)
        )
        watermarks_df = current_df.select(
            "company_name", F.col("last_rated_on").alias("merged_until")
        )
        is_new = F.isnull("merged_until") | (
            F.col("valid_from") > F.col("merged_until")
        )
        new_periods_df = (
            periods_df.join(watermarks_df, "company_name", "left")
            .filter(is_new)
            .drop("merged_until")
        )
        periods_df = new_periods_df.unionByName(
            current_df.join(new_periods_df, "company_name", "left_semi")
        )
    table.upsert(_merge_adjacent_periods(periods_df))
