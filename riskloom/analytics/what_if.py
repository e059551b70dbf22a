"""What-if analysis: company scores under alternative scoring rules."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.analytics.near_duplicates import EVENTS_PER_TASK, stories
from riskloom.functions.risk import event_cents, level_order, mean_score
from riskloom.functions.text import strip_legal_suffix
from riskloom.operators.deduplication import deduplicate_by_event_key, with_event_key
from riskloom.operators.profiles import company_summaries
from riskloom.operators.ranking import top_per_group
from riskloom.operators.scoring import (
    filter_named_records,
    score_events,
    full_and_filtered_scores,
    with_risk_level,
)
from riskloom.operators.skew import (
    repartition_by_key,
    partitions_for,
    salted_join,
    with_group_aggregates,
)
from riskloom.rules import (
    FRESH_WEIGHT,
    LOW_CONFIDENCE_THRESHOLD,
    RISK_LEVELS,
    TOP_EVENTS,
)
from riskloom.storage.workspace import checkpointed, materialize_as_parquet


def score_with_suffixes_stripped(valid_records: DataFrame, as_of: date) -> DataFrame:
    """Score companies treating `X`, `X Ltd.` and `X Pvt Ltd` as one, and count the merged `name_variants`."""
    return _score_with_name_mapping(
        valid_records, strip_legal_suffix(F.col("company_name")), as_of
    )


def score_with_typos_merged(
    valid_records: DataFrame, clusters: DataFrame, as_of: date
) -> DataFrame:
    """Score companies with each name mapped to its cluster's `leading_name`, and count the merged `name_variants`."""
    canonical_names = clusters.select("company_name", "leading_name")
    joined = salted_join(
        materialize_as_parquet(valid_records.drop("event_id", "source"), "valid"),
        canonical_names,
        ["company_name"],
        ["arrival_no"],
    )
    return _score_with_name_mapping(joined, F.col("leading_name"), as_of)


def _score_with_name_mapping(
    valid_records: DataFrame, name: Column, as_of: date
) -> DataFrame:
    """Score companies with names mapped before deduplication, so records differing only by variant are duplicates."""
    renamed = valid_records.withColumns(
        {"variant": F.col("company_name"), "company_name": name}
    )
    required_columns = (
        "arrival_no",
        "company_name",
        "variant",
        "category",
        "severity",
        "confidence",
        "published_at",
        "country",
    )
    records = checkpointed(
        with_event_key(renamed).select("event_key", *required_columns)
    )
    variant_counts = records.groupBy("company_name").agg(
        F.count_distinct("variant").alias("name_variants")
    )
    summaries = company_summaries(deduplicate_by_event_key(records), as_of).drop(
        "country", "top_categories"
    )
    return summaries.join(variant_counts, "company_name")


def _score_filtered_events(
    events: DataFrame, as_of: date, condition: Column
) -> DataFrame:
    scores = full_and_filtered_scores(events, as_of, condition)
    renamed = scores.withColumnsRenamed(
        {"kept_score": "company_risk_score", "full_score": "all_events_score"}
    )
    return with_risk_level(renamed).select(
        "company_name",
        "company_risk_score",
        "risk_level",
        "all_events_score",
        "kept_events",
        "dropped_events",
    )


def score_high_confidence_events(
    events: DataFrame, as_of: date, threshold: float = LOW_CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Score companies on deduplicated events with confidence >= `threshold`, alongside their unfiltered scores."""
    return _score_filtered_events(events, as_of, F.col("confidence") >= threshold)


def score_top_report_per_story(events: DataFrame, as_of: date) -> DataFrame:
    """Score companies on each story's highest-scoring report, alongside their scores on all deduplicated events."""
    events = materialize_as_parquet(events, "events")
    scored = score_events(
        events.select("arrival_no", "severity", "confidence", "published_at"), as_of
    )
    num_partitions = partitions_for(
        events.sparkSession, events.count(), EVENTS_PER_TASK
    )
    story_members, scored = (
        repartition_by_key(df, ["arrival_no"], num_partitions)
        for df in (stories(events), scored)
    )
    scored_reports = checkpointed(story_members.join(scored, "arrival_no"))
    aggregates = {
        "best_report": F.max_by("arrival_no", F.struct("cents", "arrival_no"))
    }
    with_best_report = with_group_aggregates(
        scored_reports,
        ["story_no"],
        ["arrival_no"],
        aggregates,
        partitions=num_partitions,
    )
    scores = _score_filtered_events(
        with_best_report, as_of, F.col("arrival_no") == F.col("best_report")
    )
    return scores.withColumnsRenamed(
        {"kept_events": "stories", "dropped_events": "retellings"}
    )


def _scenario_level(top_k: int, recency: bool) -> Column:
    top_cents = F.when(
        (F.col("recency") == recency) & (F.col("place") <= top_k), F.col("cents")
    )
    return level_order(mean_score(F.sum(top_cents), F.count(top_cents)))


def analyze_sensitivity(
    records: DataFrame, as_of: date, top_ks: Sequence[int] = (1, 3, 5, 10)
) -> DataFrame:
    """Count companies per risk level, and level changes, for each top-k value with and without recency weighting."""
    scenarios = [(top_k, recency) for top_k in top_ks for recency in (True, False)]
    cents_by_recency = F.create_map(
        F.lit(True), "cents", F.lit(False), event_cents(FRESH_WEIGHT)
    )
    scored = score_events(filter_named_records(records), as_of).select(
        "company_name", F.explode(cents_by_recency).alias("recency", "cents")
    )
    levels = (
        top_per_group(
            scored,
            ["company_name", "recency"],
            [F.desc("cents")],
            max(*top_ks, TOP_EVENTS),
        )
        .groupBy("company_name")
        .agg(
            _scenario_level(TOP_EVENTS, True).alias("usual"),
            F.array(*(_scenario_level(*scenario) for scenario in scenarios)).alias(
                "levels"
            ),
        )
        .select("usual", F.posexplode("levels").alias("scenario", "level"))
    )
    labels = F.array(
        *(
            F.struct(F.lit(k).alias("top_k"), F.lit(recency).alias("recency"))
            for k, recency in scenarios
        )
    )
    # Add a placeholder row per scenario so that it appears in the output even when there are no companies.
    placeholders = records.sparkSession.range(len(scenarios), numPartitions=1).toDF(
        "scenario"
    )
    level = F.col("level")
    counts = (
        levels.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("scenario")
        .agg(
            *(
                F.count_if(level == order).alias(f"{name.lower()}_companies")
                for order, name in enumerate(RISK_LEVELS, 1)
            ),
            F.count_if(level > F.col("usual")).alias("moved_up"),
            F.count_if(level < F.col("usual")).alias("moved_down"),
        )
    )
    labelled = counts.withColumn(
        "scenario", F.get(labels, F.col("scenario").cast("int"))
    )
    return labelled.select("scenario.*", *counts.columns[1:])
