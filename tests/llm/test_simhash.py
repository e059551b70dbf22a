import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from riskloom.llm.queries import simhash_components
from riskloom.llm.simhash import (
    Ring,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    random_text,
    read_table_rows,
)
from tests.support import (
    assert_same_rows,
    create_df,
    reference_connected_components,
    collect_sorted_tuples,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_by_hamming_distance(fingerprints, max_distance):
    return reference_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if (pair[0] ^ pair[1]).bit_count() <= max_distance
        ),
    )


def brute_force_simhash_clusters(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    min_id_by_fingerprint = {}
    for group in group_by_hamming_distance(
        {fingerprint for _, fingerprint in fingerprints}, 4
    ):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in fingerprints
            if fingerprint in group and doc_id is not None
        ]
        min_id_by_fingerprint |= dict.fromkeys(group, min(doc_ids, default=None))
    return [
        (doc_id, fingerprint, min_id_by_fingerprint[fingerprint])
        for doc_id, fingerprint in fingerprints
    ]


def flip_random_bits(rng, value, count):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), count))


@pytest.fixture(scope="module")
def rows():
    original = random_text("original", 600)
    near_duplicates = [
        (doc_id, f"{original} {random_text(doc_id, doc_id % 9)}")
        for doc_id in range(10, 50)
    ]
    return [
        *near_duplicates,
        (5, original.replace("ka", "KA")),
        (60, "two words"),
        (61, "Two\twords"),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_close_fingerprints_share_a_key_and_satisfy_chain_bounds_from_its_segment(
    distance,
):
    ring = Ring(distance)
    rng = random.Random(distance)
    key_masks = [
        ring.key_masks(start, min(3, ring.segments)) for start in range(ring.segments)
    ]
    chains = ring.chains(longer_than=1)
    for _ in range(3000):
        diff_bits = flip_random_bits(rng, 0, rng.randint(0, distance))
        assert any(
            any(not diff_bits & mask for mask in key_masks[start])
            and all(
                (diff_bits & int(masks[start])).bit_count() <= max_bits
                for masks, max_bits in chains
            )
            for start in range(ring.segments)
        )


def test_tiling_skewed_buckets_preserves_connected_components(spark, many_partitions):
    rng = random.Random(3)
    centers = [rng.getrandbits(64) for _ in range(30)]
    fingerprints = {
        flip_random_bits(rng, center, rng.randint(2, 5))
        for center in [*centers * 4, *[centers[0]] * 400]
    }
    fingerprints_df = create_df(
        spark,
        [(to_signed_int64(fingerprint),) for fingerprint in fingerprints],
        "fingerprint bigint",
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in find_near_duplicate_edges(
            fingerprints_df, 4, slice_rows=8
        ).collect()
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == group_by_hamming_distance(fingerprints, 4)


def test_near_duplicate_groups_match_brute_force(spark, rows):
    expected = [
        (doc_id, to_signed_int64(fingerprint), min_id)
        for doc_id, fingerprint, min_id in brute_force_simhash_clusters(rows)
    ]
    assert len({fingerprint for _, fingerprint, min_id in expected if min_id == 5}) > 3
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows)), expected
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {
        row
        for row, (doc_id, _, min_id) in zip(rows, brute_force_simhash_clusters(rows))
        if doc_id == min_id
    }
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(collect_sorted_tuples(deduplicated_df, "doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_simhash_clusters(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in expected
    ]
    assert_same_rows(simhash_components(spark, small_dir), expected_hex)
