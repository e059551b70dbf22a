import re
from collections import defaultdict
from hashlib import sha256

import pytest

from riskloom.llm.decontamination import drop_contaminated, find_contamination
from riskloom.llm.queries import benchmark_overlap
from riskloom.llm.statements import BENCHMARK_OVERLAP_SQL
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    random_text,
    positions_to_spans,
    run_corpus_query,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_tuples

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(rows, items, window=10):
    """Return each row's ID, word count, contaminated spans and matched item IDs by checking every n-gram."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in (
        (item_id, tokenize_words(text))
        for item_id, text in items
        if tokenize_words(text)
    ):
        for start in range(max(len(words) - window + 1, 1)):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    results = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        ngrams = (
            (start, words[start : start + size])
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        )
        matches = [
            (start, ngram) for start, ngram in ngrams if ngram in item_ids_by_ngram
        ]
        matched_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        matched_ids = {
            str(item_id)
            for _, ngram in matches
            for item_id in item_ids_by_ngram[ngram]
            if item_id is not None
        }
        results.append(
            (
                doc_id,
                len(words),
                positions_to_spans(matched_positions),
                sorted(matched_ids),
            )
        )
    return results


def test_finds_excerpts_and_short_items_at_any_offset(spark, many_partitions):
    long_item_words = random_text("item", 40).split()
    items = [(size, random_text(f"short {size}", size)) for size in range(12)]
    items += [
        (20, " ".join(long_item_words)),
        (20, " ".join(long_item_words)),
        (100, ", ".join(long_item_words[5:25])),
        (21, None),
    ]
    items += [
        (None, random_text("no id", 30)),
        (22, "École K"),
        (23, "école"),
        (24, "la " * 30),
    ]
    excerpts = [" ".join(long_item_words[size : 2 * size]) for size in range(21)]
    rows = [
        (size, f"{random_text(size, size % 7)} {text} {random_text('end', size % 3)}")
        for size, text in enumerate(excerpts)
    ]
    rows += [
        (100 + size, f"{random_text(size, size % 4)}! {text.replace('ka', 'KA')}")
        for size, text in items[:12]
    ]
    rows += [(200 + size, text.rpartition(" ")[0]) for size, text in items[:12]]
    rows += [(300, "LA-" * 9), (301, "la " * 5000), (302, "ÉCOLE k"), *edge_case_rows()]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        with_conflicting_columns(create_df(spark, items, ITEM_SCHEMA)),
    )
    assert_same_rows(result_df, brute_force_contamination(rows, items))


@pytest.mark.parametrize("window, gram", [(6, 1), (8, 3), (7, 7)])
def test_finds_all_spans_with_frequent_hash_ties(spark, window, gram):
    items = [
        (item_id, random_text(f"item {item_id}", 14, "ab")) for item_id in range(3)
    ]
    rows = [(i, random_text(i, i, "ab")) for i in range(80)]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_df(spark, items, ITEM_SCHEMA),
        window,
        gram,
    )
    assert_same_rows(result_df, brute_force_contamination(rows, items, window))


def test_drops_only_contaminated_documents_when_items_share_a_passage(spark):
    preamble = random_text("preamble", 25)
    items = [
        (item_id, f"{preamble} {random_text(f'question {item_id}', 12)}")
        for item_id in range(200)
    ]
    rows = [
        (1, f"{random_text(1, 8)} {preamble}"),
        (2, random_text("question 7", 12)),
        (3, random_text(3, 40)),
        (4, None),
    ]
    clean_df = drop_contaminated(
        create_documents_df(spark, rows),
        create_df(spark, items, ITEM_SCHEMA).select("text"),
    )
    assert collect_sorted_tuples(clean_df, "doc_id") == [(3,), (4,)]


def test_empty_inputs_produce_no_matches(spark):
    assert collect_sorted_tuples(
        find_contamination(
            create_documents_df(spark, [(1, "a b")]), create_df(spark, [], ITEM_SCHEMA)
        )
    ) == [(1, 2, (), ())]
    assert (
        find_contamination(
            create_documents_df(spark, []),
            create_df(spark, [(1, random_text(1, 20))], ITEM_SCHEMA),
        ).collect()
        == []
    )


def test_query_matches_brute_force_and_sql(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    items = read_table_rows(medium_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            word_count,
            sum(end - start for start, end in spans),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            bool(spans),
        )
        for doc_id, word_count, spans, item_ids in brute_force_contamination(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    actual = benchmark_overlap(spark, medium_dir).collect()
    assert_same_rows(actual, expected)
    assert_same_rows(actual, run_corpus_query(medium_dir, BENCHMARK_OVERLAP_SQL))
