"""An exact similarity join on word sets that avoids an all-pairs comparison.

Items have a bigint `id`, a blocking key `block`, a `day` number and distinct `words`, an array of 64-bit hashes. Two
items are similar when they share a block, are at most `max_days` apart, and the Jaccard similarity of their words
meets a threshold.

Candidates come from prefix filtering: similar items must share one of their rarest words (Xiao, Wang, Lin and Yu,
"Efficient Similarity Joins for Near Duplicate Detection", 2008), so items are bucketed by block, period and word.
A 128-bit signature then prunes nearly all false positives (Sandes, Teodoro and Melo, "Bitmap Filter", 2017).
Neither filter produces false negatives.

Each item explodes into many words and bucket entries, so partition counts scale to keep the sort size per task fixed.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import ceil_div
from riskloom.operators.columns import evaluate_once
from riskloom.operators.graph import connected_components
from riskloom.operators.skew import (
    repartition_by_key,
    find_hot_keys,
    partitions_for,
    salted_join,
    with_group_aggregates,
)
from riskloom.session import get_shuffle_partitions
from riskloom.storage.workspace import checkpointed

# Maximum number of word frequencies to broadcast. Other words are treated as equally rare; results remain exact.
MAX_RANKED_WORDS = 200_000
# Target number of words, and of bucket entries or pairs, sorted by one task.
WORDS_PER_TASK = 1_500_000
ENTRIES_PER_TASK = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity thresholds and tile size: the number of bucket items per side that one task compares."""

    threshold: Fraction
    max_days: int
    tile_size: int = 1000


def _word_partitions(items: DataFrame) -> int | None:
    (word_count,) = items.agg(F.zeroifnull(F.sum(F.array_size("words")))).first()
    return partitions_for(items.sparkSession, word_count, WORDS_PER_TASK)


def _entry_partitions(entries: DataFrame, copies: Column | int = 1) -> int | None:
    (row_count,) = entries.agg(F.zeroifnull(F.sum(F.lit(copies)))).first()
    return partitions_for(entries.sparkSession, row_count, ENTRIES_PER_TASK)


def _with_aggregates(
    entries: DataFrame, group_cols: list[str], aggregates: dict[str, Column]
) -> DataFrame:
    return with_group_aggregates(
        entries, group_cols, ["id"], aggregates, partitions=_entry_partitions(entries)
    )


def _find_isolated_ids(
    items: DataFrame, max_days: int, partitions: int | None
) -> DataFrame:
    """Return the ids of items with no other item in their block within `max_days`. These need no word comparison."""
    block = F.xxhash64("block").alias("block")
    daily_counts = items.groupBy(block, "day").agg(
        F.count("*").alias("items"), F.min("id").alias("id")
    )
    window = (
        Window.partitionBy("block").orderBy("day").rangeBetween(-max_days, max_days)
    )
    counted = repartition_by_key(daily_counts, ["block"], partitions).withColumn(
        "nearby", F.sum("items").over(window)
    )
    return repartition_by_key(
        counted.filter(F.col("nearby") == 1).select("id"), ["id"], partitions
    )


def _within_prefix(overlap_ratio: Fraction) -> Column:
    """Check whether a word is in its item's prefix, with words ordered rarest first.

    Any item that shares at least `overlap_ratio` of the words must contain one from this prefix.
    """
    min_overlap = ceil_div(
        F.col("size") * overlap_ratio.numerator, F.lit(overlap_ratio.denominator)
    )
    return F.col("position") <= F.col("size") - min_overlap + 1


def _build_postings(items: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build one posting per item and prefix word, holding the item's summary.

    `indexed` marks the shorter indexing prefix, which is sufficient for the smaller item of a pair.
    """
    word = F.explode("words").alias("word")
    partitions = _word_partitions(items)
    frequencies = (
        items.select(word)
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(MAX_RANKED_WORDS)
    )
    isolated_ids = _find_isolated_ids(items, config.max_days, partitions).withColumn(
        "solitary", F.lit(True)
    )
    # Repartition before exploding so that the window below does not shuffle individual words.
    # An anti join would be pushed below that shuffle and replace it with its own, whose partitions may be coalesced.
    tokens = (
        items.repartition(
            partitions or get_shuffle_partitions(items.sparkSession), "id"
        )
        .join(isolated_ids, "id", "left")
        .filter(F.isnull("solitary"))
        .select("id", F.xxhash64("block").alias("block"), "day", word)
    )
    rarest_first = Window.partitionBy("id").orderBy("count", "word")
    item_window = rarest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bit = F.expr("shiftleft(1L, int(word & 63))")
    ranked = tokens.join(F.broadcast(frequencies), "word", "left").withColumns(
        {
            "position": F.row_number().over(rarest_first),
            "size": F.count("*").over(item_window),
            "low": F.bit_xor(F.when(F.col("word") < 0, bit).otherwise(0)).over(
                item_window
            ),
            "high": F.bit_xor(F.when(F.col("word") >= 0, bit).otherwise(0)).over(
                item_window
            ),
        }
    )
    threshold = config.threshold
    return ranked.filter(_within_prefix(threshold)).select(
        F.xxhash64("block", "word").alias("topic"),
        "id",
        F.struct("size", "id", "day", "low", "high").alias("item"),
        _within_prefix(2 * threshold / (1 + threshold)).alias("indexed"),
    )


def _passes_signature_filter(
    item: Column, other: Column, config: SimilarityConfig
) -> Column:
    """Check whether two items pass the bitmap filter and are at most `max_days` apart.

    Each word flips one signature bit, so the Hamming distance is a lower bound on the number of differing words.
    """
    distance = F.bit_count(item["low"].bitwiseXOR(other["low"])) + F.bit_count(
        item["high"].bitwiseXOR(other["high"])
    )
    max_diff_ratio = (1 - config.threshold) / (1 + config.threshold)
    within_bound = (
        distance * max_diff_ratio.denominator
        <= (item["size"] + other["size"]) * max_diff_ratio.numerator
    )
    return within_bound & (F.abs(item["day"] - other["day"]) <= config.max_days)


def _join_pair_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Add each side's block and words as the structs `of_a` and `of_b`.

    The joins are salted because a single item, especially an anchor, may appear in most of the pairs.
    """
    joined = pairs = checkpointed(pairs)
    partitions = max(
        filter(None, [_word_partitions(items), _entry_partitions(pairs)]), default=None
    )
    for key, salt_col in (("a", "b"), ("b", "a")):
        lookup = items.select(
            F.col("id").alias(key), F.struct("block", "words").alias(f"of_{key}")
        )
        joined = salted_join(
            joined,
            lookup,
            [key],
            [salt_col],
            hot=find_hot_keys(pairs, [key]),
            partitions=partitions,
        )
    return joined


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs (`item`, `other`) that pass the exact similarity check, as ids `a` < `b`."""
    item, other = F.col("item"), F.col("other")
    pairs = (
        candidates.filter(
            _passes_signature_filter(item, other, config) & (item["id"] != other["id"])
        )
        .select(
            F.least(item["id"], other["id"]).alias("a"),
            F.greatest(item["id"], other["id"]).alias("b"),
        )
        .distinct()
    )
    pairs = _join_pair_items(pairs, items)
    # As a plain filter, block equality would become a key of the last join, which would lose its partition count.
    same_block = F.col("of_a.block") == F.col("of_b.block")
    overlaps = evaluate_once(
        pairs,
        shared=F.size(F.array_intersect("of_a.words", "of_b.words")),
        same_block=same_block,
    )
    overlaps = overlaps.withColumn(
        "joint", F.size("of_a.words") + F.size("of_b.words") - F.col("shared")
    )
    threshold = config.threshold
    is_similar = (
        F.col("shared") * threshold.denominator >= F.col("joint") * threshold.numerator
    )
    return overlaps.filter(is_similar & F.col("same_block")).select(
        "a", "b", "of_a.block", (F.col("shared") / F.col("joint")).alias("similarity")
    )


def _bucket_entries(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign postings to a `bucket` by block, word and period.

    Each posting `probes` its own period. Indexed postings are also replicated to an adjacent period within `max_days`.
    """
    max_days, day = config.max_days, F.col("item.day")
    own_period, first, last = (
        F.floor((day + offset) / (2 * max_days + 1))
        for offset in (0, -max_days, max_days)
    )
    periods = F.when(F.col("indexed"), F.sequence(first, last)).otherwise(
        F.array(own_period)
    )
    entries = postings.withColumn("period", F.explode(periods))
    bucketed = entries.withColumns(
        {
            "bucket": F.xxhash64("topic", "period"),
            "probes": F.col("period") == own_period,
        }
    )
    return bucketed.drop("topic", "period")


def _with_bucket_sizes(entries: DataFrame) -> DataFrame:
    """Add each bucket's probe, index and total entry counts, and drop buckets that cannot produce a pair."""
    counts = {
        "probing": F.count_if("probes"),
        "filed": F.count_if("indexed"),
        "members": F.count("*"),
    }
    counted = _with_aggregates(entries, ["bucket"], counts)
    return checkpointed(
        counted.filter(
            (F.col("probing") > 0) & (F.col("filed") > 0) & (F.col("members") > 1)
        )
    )


def _build_buckets(items: DataFrame, config: SimilarityConfig) -> DataFrame:
    return _with_bucket_sizes(
        _bucket_entries(checkpointed(_build_postings(items, config)), config)
    )


def _generate_candidate_pairs(entries: DataFrame, tile_size: int) -> DataFrame:
    """Pair each probing `item` with each smaller indexed `other` in its bucket. Large buckets are split into tiles."""
    num_rows, num_cols = (
        ceil_div(F.col(side), F.lit(tile_size)) for side in ("probing", "filed")
    )
    tile_row, tile_col = (
        F.pmod(F.xxhash64("id"), num_tiles) + 1 for num_tiles in (num_rows, num_cols)
    )
    all_rows, all_cols = (
        F.explode(F.sequence(F.lit(1), num_tiles)) for num_tiles in (num_rows, num_cols)
    )
    probes = entries.filter("probes").select(
        "bucket", "item", tile_row.alias("row"), all_cols.alias("column")
    )
    indexed = entries.filter("indexed").select(
        "bucket",
        F.col("item").alias("other"),
        all_rows.alias("row"),
        tile_col.alias("column"),
    )
    copies = (
        F.col("probes").cast("int") * num_cols + F.col("indexed").cast("int") * num_rows
    )
    keys = ["bucket", "row", "column"]
    partitions = _entry_partitions(entries, copies)
    joined = repartition_by_key(probes, keys, partitions).join(
        repartition_by_key(indexed, keys, partitions), keys
    )
    return joined.filter(F.col("other") < F.col("item"))


def similar_pairs(items: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return all similar pairs (`a` < `b`) with their `block` and exact `similarity`. Scans `items` several times."""
    return _verify_candidates(
        _generate_candidate_pairs(_build_buckets(items, config), config.tile_size),
        items,
        config,
    )


def _find_anchor_edges(
    hot_entries: DataFrame, items: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges in linear time by comparing entries with one anchor per bucket and sliding window of days."""
    day = F.col("item.day")
    spans = hot_entries.withColumn(
        "span", F.explode(F.sequence(day - config.max_days, day))
    )
    anchor = {"other": F.min_by("item", F.xxhash64("id"))}
    return _verify_candidates(
        _with_aggregates(spans, ["bucket", "span"], anchor), items, config
    )


def _split_by_dominant_group(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Split each bucket in two, skipping comparisons within its dominant group while preserving all others."""
    grouped = entries.join(groups.toDF("id", "group"), "id", "left").withColumn(
        "group", F.coalesce("group", "id")
    )
    dominant_group = {"prevailing": F.min_by("group", F.xxhash64("id"))}
    labeled = _with_aggregates(checkpointed(grouped), ["bucket"], dominant_group)
    is_member = F.col("group") == F.col("prevailing")
    is_member_bucket = F.col("holds_members")
    split_entries = labeled.withColumn(
        "holds_members", F.explode(F.lit([True, False]))
    ).select(
        F.xxhash64("bucket", is_member_bucket).alias("bucket"),
        "id",
        "item",
        (F.col("indexed") & (is_member == is_member_bucket)).alias("indexed"),
        (F.col("probes") & ~(is_member & is_member_bucket)).alias("probes"),
    )
    return _with_bucket_sizes(
        checkpointed(split_entries.filter(F.col("indexed") | F.col("probes")))
    )


def similarity_groups(items: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the `connected_components` of all similar pairs. Scans `items` several times.

    A large cluster of near-duplicates would produce a quadratic number of pairs. Entries in hot buckets are therefore
    linked to anchors first, and pairs within the resulting groups are skipped because they are already connected.
    """
    entries = _build_buckets(items, config)
    is_hot_bucket = F.col("members") > config.tile_size
    hot_entries = entries.filter(is_hot_bucket)
    known_edges = None
    if not hot_entries.isEmpty():
        known_edges = connected_components(
            _find_anchor_edges(hot_entries, items, config)
        )
        entries = entries.filter(~is_hot_bucket).unionByName(
            _split_by_dominant_group(hot_entries, known_edges)
        )
    edges = _verify_candidates(
        _generate_candidate_pairs(entries, config.tile_size), items, config
    ).select("a", "b")
    return connected_components(
        edges if known_edges is None else edges.union(known_edges)
    )
