"""Fuzzy matching of misspelled company names and near-duplicate reports."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.text import clean_company_name, words
from riskloom.operators.columns import evaluate_once
from riskloom.operators.graph import connected_components
from riskloom.operators.similarity import (
    SimilarityConfig,
    similar_pairs,
    similarity_groups,
)
from riskloom.operators.skew import (
    repartition_by_key,
    partitions_for,
    with_group_aggregates,
)
from riskloom.storage.workspace import checkpointed

# Shorter names that differ by one character too often belong to different companies.
MIN_LINKED_NAME_LENGTH = 8
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(threshold=Fraction(7, 10), max_days=3)
# Approximate number of events sorted per task. The sorted rows do not include event text.
EVENTS_PER_TASK = 500_000


def _build_typo_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect all names within edit distance 1, without pairwise comparison.

    Each name gets a blocking key for every prefix/suffix split that skips zero or one character. Names sharing a key
    are all within one edit, so an edge to the block's lowest node is enough, and block size is bounded by the
    alphabet size. The prefix and suffix are shuffled as a 128-bit hash.
    """
    spelling = F.col("spelling")
    split_pos = F.col("cut")
    suffix_start = split_pos + F.col("gap") + 1
    prefix = F.left(spelling, split_pos)
    suffix = F.substr(spelling, suffix_start)
    return (
        names.select("node", F.lower("company_name").alias("spelling"))
        .filter(F.length(spelling) >= MIN_LINKED_NAME_LENGTH)
        .withColumn("gap", F.explode(F.lit([0, 1])))
        .withColumn(
            "cut", F.explode(F.sequence(F.lit(0), F.length(spelling) - F.col("gap")))
        )
        .select(
            "node",
            F.xxhash64(prefix, suffix).alias("key"),
            F.xxhash64(split_pos, suffix, prefix).alias("check"),
        )
        .select(
            F.col("node").alias("a"),
            F.min("node").over(Window.partitionBy("key", "check")).alias("b"),
        )
    )


def _with_component(
    df: DataFrame, components: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Add each row's connected `component`. An isolated `node` is its own component."""
    df, components = (
        repartition_by_key(side, ["node"], partitions) for side in (df, components)
    )
    return checkpointed(
        df.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )


def cluster_company_names(raw: DataFrame) -> DataFrame:
    """Cluster cleaned names transitively by edit distance 1, labeling each cluster with its most frequent spelling."""
    names = checkpointed(
        evaluate_once(raw, company_name=clean_company_name("company_name"))
        .filter(F.isnotnull("company_name"))
        .groupBy("company_name")
        .agg(F.count("*").alias("records"), F.min("arrival_no").alias("node"))
    )
    cluster_aggs = {
        "leading_name": F.min_by(
            "company_name", F.struct(-F.col("records"), "company_name")
        ),
        "cluster_size": F.count("*"),
        "cluster_records": F.sum("records"),
    }
    members = _with_component(names, connected_components(_build_typo_edges(names)))
    clusters = with_group_aggregates(members, ["component"], ["node"], cluster_aggs)
    return clusters.select("company_name", "records", *cluster_aggs)


def _build_word_sets(events: DataFrame) -> DataFrame:
    return checkpointed(
        events.select(
            F.col("arrival_no").alias("id"),
            F.struct("company_name", "category").alias("block"),
            F.unix_date(F.substring_index("published_at", "T", 1).cast("date")).alias(
                "day"
            ),
            F.array_distinct(
                F.transform(words("description"), lambda word: F.xxhash64(word))
            ).alias("words"),
        )
    )


def find_near_duplicate_pairs(
    events: DataFrame, config: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Return all pairs of deduplicated events with the same company and category, nearby dates and similar text."""
    return similar_pairs(_build_word_sets(events), config).select(
        F.col("a").alias("first_arrival_no"),
        F.col("b").alias("second_arrival_no"),
        "block.company_name",
        "similarity",
    )


def stories(
    events: DataFrame, config: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Assign each deduplicated event to a story: a transitive near-duplicate cluster keyed by lowest `arrival_no`."""
    word_sets = _build_word_sets(events)
    nodes = word_sets.select(F.col("id").alias("node"), "block.company_name")
    partitions = partitions_for(events.sparkSession, nodes.count(), EVENTS_PER_TASK)
    members = _with_component(nodes, similarity_groups(word_sets, config), partitions)
    story_aggs = {"story_no": F.min("node"), "story_size": F.count("*")}
    clusters = with_group_aggregates(
        members, ["component"], ["node"], story_aggs, partitions=partitions
    )
    return clusters.select(
        F.col("node").alias("arrival_no"), "company_name", *story_aggs
    )
