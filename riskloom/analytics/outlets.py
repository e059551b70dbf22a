"""Metrics for comparing reporting sources: data quality, latency, influence and reliability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import SECONDS_PER_HOUR, parse_iso_time, seconds_between
from riskloom.functions.text import trim_to_null, null_to_empty, trim_whitespace
from riskloom.operators.deduplication import with_event_key
from riskloom.operators.graph import page_rank
from riskloom.operators.ranking import exact_medians
from riskloom.operators.skew import (
    find_hot_keys,
    salted_join,
    broadcast_or_salted_join,
    with_group_aggregates,
)
from riskloom.storage.workspace import checkpointed

RELIABILITY_ITERATIONS = 10


def build_source_scorecard(validation_results: DataFrame) -> DataFrame:
    """Return record counts by outcome, mean confidence and exact median delivery delay for each source."""
    is_valid = F.isnull("reason")
    delay = seconds_between(parse_iso_time("published_at"), F.col("received_at"))
    records = checkpointed(
        with_event_key(validation_results).select(
            null_to_empty(trim_whitespace("source")).alias("source"),
            "arrival_no",
            F.when(is_valid, F.col("event_key")).alias("event_key"),
            F.when(is_valid, F.col("confidence")).alias("confidence"),
            F.when(is_valid, delay).alias("delay"),
        )
    )
    totals = records.groupBy("source").agg(
        F.count("*").alias("received"),
        F.count("event_key").alias("valid"),
        F.avg("confidence").alias("mean_confidence"),
    )
    events = records.filter(F.isnotnull("event_key")).groupBy("event_key")
    first_report_counts = (
        events.agg(F.min_by("source", "arrival_no").alias("source"))
        .groupBy("source")
        .count()
    )
    rejected_count = F.col("received") - F.col("valid")
    retained_count = F.zeroifnull("count")
    return (
        totals.join(first_report_counts, "source", "left")
        .join(exact_medians(records, "source", "delay"), "source", "left")
        .select(
            "source",
            "received",
            rejected_count.alias("rejected"),
            (F.col("valid") - retained_count).alias("duplicates"),
            retained_count.alias("kept"),
            (rejected_count / F.col("received")).alias("reject_rate"),
            "mean_confidence",
            (F.col("median").cast("double") / SECONDS_PER_HOUR).alias(
                "median_delay_hours"
            ),
        )
    )


def _get_first_reports(valid_records: DataFrame) -> DataFrame:
    """Return the earliest record per event and source, ignoring records with a blank source or description."""
    trimmed = valid_records.withColumn("source", trim_to_null("source"))
    eligible = trimmed.filter(
        F.isnotnull("source") & trim_to_null("description").isNotNull()
    )
    return checkpointed(
        with_event_key(eligible)
        .groupBy("event_key", "source")
        .agg(
            F.min("arrival_no").alias("arrival_no"),
            F.min_by("received_at", "arrival_no").alias("received_at"),
            F.min_by("severity", "arrival_no").alias("severity"),
        )
    )


def compute_lead_times(valid_records: DataFrame) -> DataFrame:
    """Return the shared event count and mean lag per `leader` (the first source to report an event) and `follower`."""
    event_aggs = {"lead": F.min(F.struct("arrival_no", "source", "received_at"))}
    reports = with_group_aggregates(
        _get_first_reports(valid_records), ["event_key"], ["arrival_no"], event_aggs
    )
    lag = (
        seconds_between(F.col("lead.received_at"), F.col("received_at")).cast("double")
        / SECONDS_PER_HOUR
    )
    return (
        reports.filter(F.col("source") != F.col("lead.source"))
        .groupBy(
            F.col("lead.source").alias("leader"), F.col("source").alias("follower")
        )
        .agg(F.count("*").alias("shared_events"), F.avg(lag).alias("mean_lag_hours"))
    )


def influence(valid_records: DataFrame) -> DataFrame:
    """Return each source's distinct follower count and its PageRank in the weighted follower-to-leader graph."""
    edges = checkpointed(
        compute_lead_times(valid_records).select("follower", "leader", "shared_events")
    )
    ranks = page_rank(edges.toDF("origin", "target", "weight")).toDF(
        "source", "influence"
    )
    follower_counts = edges.groupBy(F.col("leader").alias("source")).count()
    joined = ranks.join(follower_counts, "source", "left")
    return joined.select(
        "source", F.zeroifnull("count").alias("followers"), "influence"
    )


def compute_source_reliability(
    valid_records: DataFrame, iterations: int = RELIABILITY_ITERATIONS
) -> DataFrame:
    """Score each source by its agreement with the consensus severity of events reported by multiple sources.

    The consensus is the reliability-weighted mean of an event's votes, and reliability is 1 / (1 + the mean
    squared error from the consensus). The two are updated alternately, starting from equal weights.
    """
    event_aggs = {"voters": F.count("*"), "event": F.min("arrival_no")}
    reports = with_group_aggregates(
        _get_first_reports(valid_records), ["event_key"], ["arrival_no"], event_aggs
    )
    multi_source = checkpointed(
        reports.filter(F.col("voters") > 1).select(
            "event", "source", "severity", "arrival_no"
        )
    )
    # Use each source's first `arrival_no` as a surrogate key, so votes in the loop have only three numeric columns.
    source_aggs = (F.min("arrival_no").alias("voter"), F.count("*").alias("votes"))
    sources = checkpointed(multi_source.groupBy("source").agg(*source_aggs))
    votes = checkpointed(
        salted_join(multi_source, sources, ["source"], ["event"]).select(
            "event", "voter", "severity"
        )
    )
    source_count = sources.count()
    hot_events = find_hot_keys(votes, ["event"])

    consensus_aggs = {
        "weighted": F.sum(F.col("reliability") * F.col("severity")),
        "weight": F.sum("reliability"),
    }
    residual = F.col("severity") - F.col("weighted") / F.col("weight")
    reliability = (1 / (1 + F.avg(residual * residual))).alias("reliability")
    weights = sources.select("voter", F.lit(1.0).alias("reliability"))
    for _ in range(iterations):
        weighted_votes = broadcast_or_salted_join(
            votes, weights, ["voter"], ["event"], source_count
        )
        votes_with_consensus = with_group_aggregates(
            weighted_votes, ["event"], ["voter"], consensus_aggs, hot_events
        )
        weights = checkpointed(votes_with_consensus.groupBy("voter").agg(reliability))
    return sources.join(weights, "voter").select("source", "votes", "reliability")
