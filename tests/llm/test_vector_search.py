import math
import random

import numpy as np
import pytest

from riskloom.llm.queries import top_inner_products
from riskloom.llm.statements import TOP_INNER_PRODUCTS_SQL
from riskloom.llm.vector_search import Matches, build_index, refine_top_k, search
from tests.llm.corpora import (
    run_corpus_query,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_tuples


def brute_force_knn(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = [
            (sum(a * b for a, b in zip(vectors[query_id], other)), vec_id)
            for vec_id, other in vectors.items()
        ]
        top_k = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return results


@pytest.mark.parametrize("bits, k", [(1, 5), (5, 400)])
def test_results_are_exact_across_blocks_and_ties(spark, many_partitions, bits, k):
    rng = random.Random(bits)
    vectors = {vec_id: [rng.randint(-9, 9) for _ in range(6)] for vec_id in range(200)}
    vectors |= {vec_id: vectors[10] for vec_id in range(200, 300)} | {
        0: [0] * 6,
        20: [],
        30: [4, -2],
        31: [1] * 9,
    }
    invalid_rows = [
        (None, [9] * 6),
        (400, None),
        (410, [9, None]),
        (10, vectors[10]),
        (40, [99] * 6),
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark, [*vectors.items(), *invalid_rows], "vec_id bigint, vector array<int>"
        )
    )
    result_df = search(
        build_index(vectors_df, bits, block_rows=64),
        vectors_df.filter("vec_id % 10 = 0"),
        k,
        block_rows=12,
    )
    assert_same_rows(result_df, brute_force_knn(vectors, range(0, 300, 10), k))


def test_search_supports_floats_and_skips_non_finite_vectors(spark):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(80, 5)).tolist()))
    invalid_rows = [(100, [math.nan] * 5), (101, [math.inf] * 5)]
    vectors_df = create_df(
        spark, [*vectors.items(), *invalid_rows], "vec_id bigint, vector array<double>"
    )
    assert_same_rows(
        search(build_index(vectors_df), vectors_df, 3),
        brute_force_knn(vectors, vectors, 3),
    )


def test_scores_saturate_on_int64_overflow_and_empty_inputs_return_no_rows(spark):
    vectors_df = create_df(
        spark,
        [(1, [2**62, 1]), (2, [4, 0]), (3, [1, 1])],
        "vec_id bigint, vector array<bigint>",
    )
    index = build_index(vectors_df)
    assert collect_sorted_tuples(search(index, vectors_df.filter("vec_id = 1"), 2)) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, 2**62 + 1),
    ]
    assert (
        search(index, vectors_df.limit(0), 2).collect()
        == search(build_index(vectors_df.limit(0)), vectors_df, 2).collect()
        == []
    )


def test_refine_top_k_skips_vectors_pruned_by_bounds():
    # The last vector has the highest score, but its upper bound prunes it before it is read.
    vectors = np.array([[5], [7], [100]])
    lower = np.array([0.0, 0.0, 0.0])
    upper = np.array([9.0, 8.0, 4.0])
    empty_matches = Matches(np.empty(0, int), np.empty(0, int))
    block = {"ids": np.arange(3), "vectors": vectors}
    ids, scores = refine_top_k(empty_matches, block, np.array([1]), lower, upper, k=2)
    assert (ids.tolist(), scores.tolist()) == ([1, 0], [7, 5])


def test_top_inner_products_matches_brute_force_and_sql(spark, small_dir):
    embeddings = read_table_rows(small_dir, "embeddings", "vec_id", "embedding")
    vectors = {
        vec_id: [math.floor(64 * x) for x in embedding]
        for vec_id, embedding in embeddings
    }
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = top_inner_products(spark, small_dir).collect()
    assert_same_rows(actual, expected)
    assert_same_rows(actual, run_corpus_query(small_dir, TOP_INNER_PRODUCTS_SQL))


def test_top_inner_products_rounds_down_and_handles_extreme_components(spark, tmp_path):
    rows = [
        (0, [-0.01, 0.0]),
        (1, [0.99, 3e38]),
        (20, [math.nan, 1.0]),
        (2, [-math.inf, 1.0]),
        (3, [None, 1.0]),
    ]
    create_df(spark, rows, "vec_id bigint, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert collect_sorted_tuples(top_inner_products(spark, str(tmp_path))) == [
        (0, 1, 1, -63)
    ]
