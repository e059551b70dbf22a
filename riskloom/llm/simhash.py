"""Near-duplicate document detection using SimHash fingerprints and a pigeonring filter.

The 64 bits are split into a ring of segments. If two fingerprints differ in at most `d` bits, there is a start segment
from which every chain of `l` consecutive segments differs in at most `l * d / segments` bits (Qin and Xiao,
"Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018). The chain's prefix provides the shuffle keys,
the rest prunes candidate pairs within each bucket, and only the remaining pairs get the full Hamming distance check.
The filter has no false negatives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_findings,
    select_keyed_rows,
    select_keyed_texts,
    without,
)
from riskloom.operators.graph import connected_components
from riskloom.operators.skew import salted_join, broadcast_or_salted_join
from riskloom.storage.workspace import materialize_as_parquet

BITS = 64
SEED = 42
# Bound task memory: the number of hashes unpacked at once, and of edges buffered before merging.
_VOTES_AT_ONCE, _PENDING_LINKS = 1 << 14, 1 << 20


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a text. A bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int32)
    for start in range(0, len(hashes), _VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _VOTES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the key, `doc_id` and SimHash `fingerprint` of each document."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                [
                    compute_simhash(text.as_py(), shingle_words)
                    for text in batch["text"]
                ],
                pa.int64(),
            )
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    return texts.mapInArrow(
        fingerprint_batches, f"{DOC_KEY_SCHEMA}, doc_id bigint, fingerprint bigint"
    )


@dataclass(frozen=True)
class Ring:
    """A ring of `max_distance + 1` segments, so that a valid chain always starts with an exactly matching segment."""

    max_distance: int

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed in a chain of `length` segments."""
        return length * self.max_distance // self.segments

    def halves(self, start: int, length: int) -> list[int]:
        """Return the bit mask of each half-segment in a chain."""
        num_halves = 2 * self.segments
        bounds = [1 << BITS * i // num_halves for i in range(num_halves + 1)]
        return [
            bounds[i % num_halves + 1] - bounds[i % num_halves]
            for i in range(2 * start, 2 * (start + length))
        ]

    def key_masks(self, start: int, length: int) -> list[int]:
        """Return bucket key masks. Two fingerprints match under at least one if every chain prefix is within budget.

        Each mask excludes one combination of half-segments that the budgets allow to differ.
        """
        half_masks = self.halves(start, length)
        return [
            sum(half_masks) - sum(half_masks[i] for i in excluded)
            for excluded in combinations(range(len(half_masks)), self.budget(length))
            if all(
                mismatches <= self.budget(i // 2 + 1)
                for mismatches, i in enumerate(excluded, start=1)
            )
        ]

    def chains(self, longer_than: int) -> list[tuple[np.ndarray, int]]:
        """Return the masks (indexed by start segment) and budget for each chain length above `longer_than`.

        The last entry always covers the whole ring, which is the full Hamming distance check.
        """
        starts = range(self.segments)
        return [
            (
                np.array(
                    [sum(self.halves(start, length)) for start in starts], np.uint64
                ),
                self.budget(length),
            )
            for length in range(min(longer_than + 1, self.segments), self.segments + 1)
        ]


def _assign_tiles(
    distinct_fingerprints: DataFrame, ring: Ring, key_segments: int, slice_rows: int
) -> DataFrame:
    """Return one row per `fingerprint` and comparison `tile`, with the `start` segment of that tile's chain.

    A bucket normally maps to one tile. Skewed buckets are split into slices, with one tile per pair of slices.
    """
    masks_sql = ", ".join(
        f"named_struct('start', {start}, 'mask', {np.uint64(mask).view(np.int64)}L)"
        for start in range(ring.segments)
        for mask in ring.key_masks(start, key_segments)
    )
    bucketed = distinct_fingerprints.select(
        "fingerprint", F.expr(f"inline(array({masks_sql}))")
    ).select(
        "fingerprint",
        "start",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
    )
    slice_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / slice_rows).alias("slices")
    )
    skewed_buckets = materialize_as_parquet(
        slice_counts.filter("slices > 2"), "crowded-buckets"
    )
    bucketed = broadcast_or_salted_join(
        bucketed,
        skewed_buckets,
        ["bucket"],
        ["fingerprint"],
        skewed_buckets.count(),
        "left",
    )
    slice_id = F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
    other_slice_ids = F.array_remove(
        F.sequence(F.lit(0), F.col("slices") - 1), slice_id
    )
    bucketed = bucketed.withColumn("other", F.explode_outer(other_slice_ids))
    tile = F.xxhash64(
        "bucket", F.least(slice_id, "other"), F.greatest(slice_id, "other")
    )
    return bucketed.select(tile.alias("tile"), "start", "fingerprint")


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by tile so that no tile is split across batches."""
    remainder = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                remainder,
                np.array([column.to_numpy() for column in batch.columns], np.int64),
            ]
        )
        complete_tiles, remainder = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        yield complete_tiles
    yield remainder


def _union_components(roots: np.ndarray, edges: np.ndarray) -> None:
    """Union the two nodes in each column of `edges`, updating `roots` in place to each component's smallest node."""
    while edges.size:
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed


def _build_spanning_edges(
    rows: np.ndarray, chains: list[tuple[np.ndarray, int]]
) -> pa.RecordBatch:
    """Return a forest (fewer edges than rows) with the same connectivity as all near-duplicate pairs within the tiles."""
    tiles, starts, fingerprints = rows
    values, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(values))
    pending_edges = []
    num_pending = 0
    remaining_in_tile = (
        np.searchsorted(tiles, tiles, side="right") - np.arange(len(tiles)) - 1
    )
    active = np.flatnonzero(remaining_in_tile)
    offset = 1
    while active.size:
        candidates = active
        diff_bits = (fingerprints[active] ^ fingerprints[active + offset]).view(
            np.uint64
        )
        for masks, budget in chains:
            within_budget = (
                np.bitwise_count(diff_bits & masks[starts[candidates]]) <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        pending_edges.append(nodes[np.array([candidates, candidates + offset])])
        active = active[remaining_in_tile[active] > offset]
        offset = offset + 1
        num_pending = num_pending + len(candidates)
        if num_pending > _PENDING_LINKS or not active.size:
            _union_components(roots, np.hstack(pending_edges))
            pending_edges, num_pending = [], 0
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return pa.record_batch({"a": values[roots[non_roots]], "b": values[non_roots]})


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    key_segments: int = 3,
    slice_rows: int = 512,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all fingerprint pairs within `max_distance` bits.

    At distance 4, `key_segments=3` gives each fingerprint 25 keys of about 26 bits. Beyond a few billion documents,
    `key_segments=4` is faster (70 keys of 32 bits). A task compares about `2 * slice_rows` fingerprints at a time.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(
            f"max_distance must lie between 0 and {BITS // 2 - 1}, not {max_distance}"
        )
    ring = Ring(max_distance)
    key_segments = min(key_segments, ring.segments)
    chains = ring.chains(longer_than=1)

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_edges(rows, chains) for rows in _rebatch_by_tile(batches)
        )

    tiles = _assign_tiles(distinct_fingerprints, ring, key_segments, slice_rows)
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(build_edges, "a bigint, b bigint")
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, **tuning: int
) -> DataFrame:
    """Add each row's cluster representative as `leader` (null for singletons). Expects materialized `fingerprints`."""
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", *DOC_KEY)
    )
    distinct_fingerprints = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(
            first_doc.alias("first"), F.count("*").alias("rows")
        ),
        "distinct",
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance, **tuning)
    ).toDF("fingerprint", "component")
    duplicates = distinct_fingerprints.join(components, "fingerprint", "left").filter(
        "rows > 1 OR component IS NOT NULL"
    )
    duplicates = materialize_as_parquet(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint")),
        "shared-fingerprints",
    )
    leaders = duplicates.groupBy("component").agg(F.min("first").alias("leader"))
    leader_by_fingerprint = salted_join(
        duplicates, leaders, ["component"], ["fingerprint"]
    ).select("fingerprint", "leader")
    return salted_join(
        fingerprints, leader_by_fingerprint, ["fingerprint"], DOC_KEY, "left"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, **tuning: int
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the smallest ID in the near-duplicate connected component.

    Words are split on ASCII whitespace, and A-Z is case-insensitive. A text with fewer than `shingle_words` words forms
    a single shingle. A text without words has fingerprint 0, which is matched like any other. `component_id` is null
    if every ID in the group is null. `tuning` is passed to `find_near_duplicate_edges` and does not affect the result.
    """
    clustered = cluster_fingerprints(
        materialize_as_parquet(
            fingerprint_documents(docs, shingle_words), "fingerprints"
        ),
        max_distance,
        **tuning,
    )
    return clustered.select(
        "doc_id",
        "fingerprint",
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, **tuning: int
) -> DataFrame:
    """Keep exactly one row with the smallest ID per group from `find_near_duplicate_groups`, preserving all columns."""
    clustered = cluster_fingerprints(
        materialize_as_parquet(
            fingerprint_documents(docs, shingle_words), "fingerprints"
        ),
        max_distance,
        **tuning,
    )
    is_leader = F.struct(*DOC_KEY) == F.struct(*(f"leader.{name}" for name in DOC_KEY))
    members = materialize_as_parquet(
        clustered.filter("leader IS NOT NULL").select(
            *DOC_KEY, is_leader.alias("leads")
        ),
        "group-members",
    )
    leaders = join_findings(
        select_keyed_rows(docs), members.filter("leads"), "semi"
    ).dropDuplicates(DOC_KEY)
    return without(docs, members).union(leaders.select("row.*"))
