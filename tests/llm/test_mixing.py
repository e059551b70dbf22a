from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm.mixing import (
    OTHER,
    Recipe,
    allocate_quotas,
    sample_mixture,
    join_sampled_documents,
    compute_uniform_weights,
    build_token_inventory,
)
from riskloom.llm.queries import source_mixture
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    random_text,
    read_table_rows,
)
from tests.support import column, collect_sorted_tuples

LEVELS = {"lang": {"en": 3, "de": 1, OTHER: 0.5}, "source": {"a": 1, "b": 1, OTHER: 1}}
LEAVES = [("en", "a"), ("en", "b"), ("de", "a"), ("de", "b")]


def allocate_leaf_quotas(*capacities, budget=400, **recipe_kwargs):
    quotas = allocate_quotas(
        dict(zip(LEAVES, capacities)), Recipe(LEVELS, **recipe_kwargs), budget
    )
    return [quotas.get(leaf, 0) for leaf in LEAVES]


def test_shortfall_is_redistributed_to_siblings_before_ancestors():
    assert allocate_leaf_quotas(999, 999, 999, 999) == [150, 150, 50, 50]
    assert allocate_leaf_quotas(20, 999, 999, 999) == [20, 280, 50, 50]
    assert allocate_leaf_quotas(20, 180, 999, 30) == [20, 180, 170, 30]
    assert allocate_leaf_quotas(1, 2, 0, 4) == [1, 2, 0, 4]
    assert allocate_leaf_quotas(999, 999, 999, 999, overrides={("de", "a"): 4}) == [
        150,
        150,
        80,
        20,
    ]


def test_branch_without_weight_has_zero_capacity():
    recipe = Recipe({"lang": {"en": 1}, "source": {"a": 1}}, max_epochs=2.5)
    assert [
        recipe.capacity(leaf, 11) for leaf in [("en", "a"), ("en", OTHER), (OTHER, "a")]
    ] == [27, 0, 0]


@settings(max_examples=200)
@given(st.lists(st.integers(0, 300), min_size=4, max_size=4), st.integers(0, 1000))
def test_quotas_fill_budget_without_exceeding_capacity(capacities, budget):
    quotas = allocate_leaf_quotas(*capacities, budget=budget)
    assert sum(quotas) == min(budget, sum(capacities))
    assert all(0 <= quota <= capacity for quota, capacity in zip(quotas, capacities))


def test_leaf_samples_are_a_contiguous_prefix_of_seeded_epochs(spark, many_partitions):
    rows = [
        (doc_id, random_text(doc_id, 5 + doc_id % 20), *LEAVES[min(doc_id % 9, 3)])
        for doc_id in range(300)
    ]
    docs_df = create_documents_df(spark, [*rows, *edge_case_rows()])
    inventory_df = build_token_inventory(docs_df, "lang", "source")
    recipe = Recipe(LEVELS, max_epochs=2.5)
    samples_df = sample_mixture(inventory_df, recipe, 4500)
    samples_by_leaf = defaultdict(list)
    for sample in sorted(samples_df.collect(), key=lambda sample: sample.token_offset):
        assert sample.token_offset == sum(
            previous.n_tokens for previous in samples_by_leaf[tuple(sample.leaf)]
        )
        samples_by_leaf[tuple(sample.leaf)].append(sample)
    assert sum(samples[0].quota for samples in samples_by_leaf.values()) == 4500
    assert all(
        sum(sample.tokens_taken for sample in samples) == samples[0].quota
        for samples in samples_by_leaf.values()
    )
    assert samples_by_leaf.keys() == {*LEAVES, (OTHER, OTHER)}

    first_epoch, second_epoch, third_epoch = (
        [
            sample.doc_id
            for sample in samples_by_leaf["en", "a"]
            if sample.epoch == epoch
        ]
        for epoch in range(3)
    )
    assert (
        sorted(first_epoch) == sorted(second_epoch) == list(range(0, 300, 9))
        and first_epoch != second_epoch
    )
    assert 0 < len(third_epoch) < len(first_epoch)

    sampled_keys = collect_sorted_tuples(samples_df, "doc_id", "epoch")
    assert set(
        collect_sorted_tuples(
            sample_mixture(inventory_df.repartition(1), recipe, 2000), "doc_id", "epoch"
        )
    ) < set(sampled_keys)
    assert (
        collect_sorted_tuples(
            sample_mixture(inventory_df, Recipe(LEVELS, max_epochs=2.5, seed=1), 4500),
            "doc_id",
            "epoch",
        )
        != sampled_keys
    )
    assert (
        collect_sorted_tuples(
            join_sampled_documents(docs_df, samples_df), "doc_id", "draw.epoch"
        )
        == sampled_keys
    )


def test_sampling_keeps_duplicate_rows_and_skips_blank_texts(spark):
    docs_df = create_documents_df(spark, edge_case_rows())
    inventory_df = build_token_inventory(docs_df, "source")
    samples_df = sample_mixture(
        inventory_df,
        Recipe({"source": compute_uniform_weights(inventory_df, "source")}),
    )
    expected = Counter(row for row in edge_case_rows() if (row[1] or "").strip())
    assert (
        Counter(
            collect_sorted_tuples(
                join_sampled_documents(docs_df, samples_df), "doc_id", "text"
            )
        )
        == expected
    )
    assert (
        sample_mixture(inventory_df.limit(0), Recipe({"source": {OTHER: 1}})).collect()
        == []
    )


def test_heavily_duplicated_row_does_not_skew_join_partitions(spark, many_partitions):
    docs_df = create_documents_df(
        spark,
        [(doc_id, random_text(doc_id, 5)) for doc_id in [*range(300), *[0] * 600]],
    )
    samples_df = sample_mixture(
        build_token_inventory(docs_df, "source"), Recipe({"source": {OTHER: 1}})
    )
    partition_sizes = Counter(
        column(
            join_sampled_documents(docs_df, samples_df).select(
                F.spark_partition_id(), "text"
            )
        )
    )
    assert partition_sizes.total() == 900 and max(partition_sizes.values()) < 300


def test_query_preserves_total_token_count(spark, medium_dir):
    samples = source_mixture(spark, medium_dir).collect()
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    token_counts = {doc_id: len(text.encode().split()) for doc_id, text in rows}
    assert all(
        sample.n_tokens == token_counts[sample.doc_id] and sample.epoch < 2
        for sample in samples
    )
    assert sum(sample.tokens_taken for sample in samples) == sum(token_counts.values())
    article_tokens_by_lang = Counter()
    for sample in (sample for sample in samples if sample.domain == "article"):
        article_tokens_by_lang[sample.lang] += sample.tokens_taken
    assert (
        abs(article_tokens_by_lang["de"] / article_tokens_by_lang["en"] - 0.18 / 0.45)
        < 0.001
    )
