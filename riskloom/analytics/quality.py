"""Data quality reports on incoming records and on conflicts hidden by deduplication."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.text import trim_to_null
from riskloom.operators.deduplication import with_event_key
from riskloom.operators.ranking import top_per_group
from riskloom.rules import LOW_CONFIDENCE_THRESHOLD
from riskloom.storage.workspace import checkpointed


def _was_changed(field: str) -> Column:
    return F.col(field) != F.col(f"raw.{field}")


def count_issues(validation_results: DataFrame) -> DataFrame:
    """Count affected `records` and their `share` of the total per `issue`. A valid record may have several issues."""
    is_valid = F.isnull("reason")
    issue_conditions = {
        "name_changed": _was_changed("company_name"),
        "category_changed": _was_changed("category"),
        "date_changed": _was_changed("published_at"),
        "country_changed": _was_changed("country"),
        "missing_optional": trim_to_null("event_id").isNull()
        | F.isnull("country")
        | trim_to_null("source").isNull(),
        "low_confidence": F.col("confidence") < LOW_CONFIDENCE_THRESHOLD,
    }
    counts = with_event_key(validation_results).agg(
        F.count("*").alias("total"),
        F.count("reason").alias("rejected"),
        (
            F.count_if(is_valid)
            - F.count_distinct(F.when(is_valid, F.col("event_key")))
        ).alias("duplicate"),
        *(
            F.count_if(is_valid & condition).alias(issue)
            for issue, condition in issue_conditions.items()
        ),
    )
    share = F.coalesce(F.try_divide("records", "total"), F.lit(0.0))
    return counts.unpivot("total", None, "issue", "records").select(
        "issue", "records", share.alias("share")
    )


def summarize_daily_intake(validation_results: DataFrame) -> DataFrame:
    """Count received, rejected and duplicate records and new events per received date and channel."""
    event_key = F.when(F.isnull("reason"), F.col("event_key")).alias("event_key")
    # Pre-aggregate so the window sees one row per event, day and channel, regardless of the number of duplicates.
    daily_counts = (
        with_event_key(validation_results)
        .groupBy(
            event_key,
            F.col("received_at").cast("date").alias("received_date"),
            "channel",
        )
        .agg(F.count("*").alias("records"), F.min("arrival_no").alias("arrival_no"))
    )
    is_valid = F.isnotnull("event_key")
    is_first = is_valid & (
        F.col("arrival_no") == F.min("arrival_no").over(Window.partitionBy("event_key"))
    )
    return (
        daily_counts.withColumn("new", is_first.cast("int"))
        .groupBy("received_date", "channel")
        .agg(
            F.sum("records").alias("received_records"),
            F.sum(F.when(is_valid, 0).otherwise(F.col("records"))).alias(
                "rejected_records"
            ),
            F.sum(F.when(is_valid, F.col("records") - F.col("new")).otherwise(0)).alias(
                "duplicate_records"
            ),
            F.sum("new").alias("new_events"),
        )
    )


def find_reused_event_ids(valid_records: DataFrame) -> DataFrame:
    """Find source event ids used by multiple records. `collision` means deduplicating by id would lose an event."""
    return (
        with_event_key(valid_records.filter(trim_to_null("event_id").isNotNull()))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("event_key").alias("distinct_events"),
            F.count_distinct("company_name").alias("companies"),
            F.min("arrival_no").alias("first_arrival_no"),
        )
        .filter(F.col("records") > 1)
        .withColumn("collision", F.col("distinct_events") > 1)
    )


def find_duplicate_conflicts(valid_records: DataFrame) -> DataFrame:
    """Summarize conflicts among each event's duplicates. `understated` means a higher-severity record was dropped."""
    events = (
        with_event_key(valid_records)
        .groupBy("event_key")
        .agg(
            F.min("arrival_no").alias("kept_arrival_no"),
            F.min_by("company_name", "arrival_no").alias("company_name"),
            F.min_by("severity", "arrival_no").alias("kept_severity"),
            F.count("*").alias("records"),
            F.count_distinct(trim_to_null("source")).alias("sources"),
            F.min("severity").alias("min_severity"),
            F.max("severity").alias("max_severity"),
            F.min("confidence").alias("min_confidence"),
            F.max("confidence").alias("max_confidence"),
        )
    )
    duplicates = events.filter(F.col("records") > 1).drop("event_key")
    return duplicates.withColumn(
        "understated", F.col("max_severity") > F.col("kept_severity")
    )


def compute_channel_overlap(valid_records: DataFrame) -> DataFrame:
    """Count each company's events received only via CSV, only via other channels, or via both."""
    is_csv = F.col("channel") == "csv"
    events = (
        with_event_key(valid_records)
        .groupBy("event_key")
        .agg(
            F.min_by("company_name", "arrival_no").alias("company_name"),
            F.bool_or(is_csv).alias("by_csv"),
            F.bool_or(~is_csv).alias("by_api"),
        )
    )
    return events.groupBy("company_name").agg(
        F.count_if(~F.col("by_api")).alias("csv_only"),
        F.count_if(~F.col("by_csv")).alias("api_only"),
        F.count_if(F.col("by_csv") & F.col("by_api")).alias("in_both"),
    )


def stratified_sample(
    rejects: DataFrame, rows_per_stratum: int, seed: int
) -> DataFrame:
    """Sample rejected records per reason and channel, adding `stratum_size` and each record's sampling `weight`.

    Records are selected by a seeded hash of `arrival_no`, so the sample is independent of row order and retries.
    """
    strata = ["reason", "channel"]
    rejects = checkpointed(rejects)
    sizes = rejects.groupBy(*strata).agg(F.count("*").alias("stratum_size"))
    sampled = top_per_group(
        rejects, strata, [F.xxhash64(F.lit(seed), "arrival_no")], rows_per_stratum
    ).drop("place")
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(rows_per_stratum))
    return sampled.join(sizes, strata).withColumn("weight", weight)
