import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.induced_sorting import sort_suffixes
from riskloom.llm.queries import repeated_string_removal
from riskloom.llm.repeated_strings import (
    SPILL_DIR_CONFIG_KEY,
    remove_repeated_strings,
    get_spill_dir,
)
from riskloom.llm.spilling import ScratchSpace, SpillingQueue
from riskloom.session import temporary_defaults
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    random_text,
    positions_to_spans,
    read_table_rows,
)
from tests.support import assert_same_rows


def brute_force_deduplicate_substrings(rows, length):
    """Return each row's ID, byte length, removed spans and remaining bytes by counting every byte window."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        start_ranges = positions_to_spans(
            {
                start
                for start in range(len(text) - length + 1)
                if counts[text[start : start + length]] > 1
            }
        )
        removed_positions = {
            position
            for start, end in start_ranges
            for position in range(start, end + length - 1)
        }
        remaining_bytes = bytes(
            byte for offset, byte in enumerate(text) if offset not in removed_positions
        )
        results.append(
            (doc_id, len(text), positions_to_spans(removed_positions), remaining_bytes)
        )
    return results


def brute_force_repeated_passages(rows, length):
    """Return the byte spans of repeated passages in each row by counting every word n-gram."""

    def extract_ngrams(text):
        matches = list(re.finditer(rb"\S+", (text or "").encode().lower()))
        windows = (
            matches[start : start + length]
            for start in range(len(matches) - length + 1)
        )
        return [
            (
                tuple(word[0] for word in window),
                range(window[0].start(), window[-1].end()),
            )
            for window in windows
        ]

    ngrams_by_row = [extract_ngrams(text) for _, text in rows]
    counts = Counter(words for ngrams in ngrams_by_row for words, _ in ngrams)
    return [
        positions_to_spans(
            {
                offset
                for words, offsets in ngrams
                if counts[words] > 1
                for offset in offsets
            }
        )
        for ngrams in ngrams_by_row
    ]


@settings(max_examples=40)
@given(
    symbols=st.lists(st.integers(0, 2), max_size=60)
    | st.lists(st.integers(0, 255), max_size=120),
    copies=st.integers(1, 5),
    limit=st.sampled_from([1, 6, 400]),
    batch=st.sampled_from([8, 64, 4096]),
)
def test_suffix_array_and_lcp_match_naive_sort(tmp_path, symbols, copies, limit, batch):
    text = bytes(symbols) * copies
    batches = sort_suffixes(
        np.frombuffer(text, np.uint8),
        limit,
        ScratchSpace(str(tmp_path), batch, held=2 * batch),
    )
    suffix_array = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    lcp_lengths = [
        min(len(commonprefix([text[left:], text[right:]])), limit)
        for left, right in pairwise(suffix_array)
    ]
    assert [pair for sorted_batch in batches for pair in zip(*sorted_batch)] == list(
        zip(suffix_array, [0, *lcp_lengths])
    )


def test_shard_sort_peak_memory_is_below_suffix_array_size(tmp_path):
    text = np.frombuffer(random_text("large", 150_000).encode(), np.uint8)
    tracemalloc.start()
    suffix_count = sum(
        len(positions)
        for positions, _ in sort_suffixes(
            text, 50, ScratchSpace(str(tmp_path), 4096, 8192)
        )
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert suffix_count == len(text)
    assert peak_bytes < 4 * len(text)
    assert not list(tmp_path.iterdir())


def test_queue_preserves_fifo_order_across_spills(tmp_path):
    with SpillingQueue(ScratchSpace(str(tmp_path), batch=3, held=4)) as queue:
        for value in range(21):
            queue.push(value % 2, np.array([[value]]))
        assert [
            np.hstack(list(queue.drain(priority)))[0].tolist() for priority in (0, 1)
        ] == [
            list(range(0, 21, 2)),
            list(range(1, 21, 2)),
        ]


def test_removes_all_repeats_with_skewed_anchors_and_queue_spills(spark, tmp_path):
    passage = random_text("passage", 25)
    min_length_text = "".join(map(chr, range(65, 65 + 50)))
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 9)} {passage} {random_text(f'end {doc_id}', 9)}",
        )
        for doc_id in range(60)
    ]
    rows += [
        (100, f"1{min_length_text}2"),
        (101, f"3{min_length_text}4"),
        (102, min_length_text[:-1]),
        (103, min_length_text[:25]),
        (104, min_length_text[25:]),
    ]
    rows += [
        (105, "z" * 50),
        (106, "y" * 51),
        (107, "ab" * 40_000),
        (108, f"é{min_length_text.lower()}ä|è{min_length_text.lower()}ö"),
    ]
    rows += edge_case_rows()
    scratch = ScratchSpace(str(tmp_path), batch=2048, held=4096)
    deduplicated_df = remove_repeated_strings(
        create_documents_df(spark, rows), 50, shard_bytes=8000, scratch=scratch
    )
    assert_same_rows(deduplicated_df, brute_force_deduplicate_substrings(rows, 50))


def test_spill_dir_defaults_to_checkpoint_dir_and_override_must_be_mounted(spark):
    assert get_spill_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    with temporary_defaults(spark, {SPILL_DIR_CONFIG_KEY: "/mnt/spill"}):
        assert get_spill_dir(spark) == "/mnt/spill"
    with temporary_defaults(
        spark, {SPILL_DIR_CONFIG_KEY: "hdfs:///spill"}
    ), pytest.raises(ValueError, match="mounted"):
        get_spill_dir(spark)


def test_empty_input_returns_no_rows_and_zero_length_raises(spark):
    assert remove_repeated_strings(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="length"):
        remove_repeated_strings(create_documents_df(spark, []), 0)


def test_query_matches_brute_force(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            byte_count,
            byte_count - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
            ",".join(f"{start}:{end}" for start, end in spans),
            remaining_bytes.decode(errors="replace"),
            sum(end - start for start, end in passages),
            ",".join(f"{start}:{end}" for start, end in passages),
        )
        for (doc_id, byte_count, spans, remaining_bytes), passages in zip(
            brute_force_deduplicate_substrings(rows, 400),
            brute_force_repeated_passages(rows, 51),
        )
    ]
    assert_same_rows(repeated_string_removal(spark, small_dir), expected)


def test_query_returns_remaining_text_and_removed_spans(spark, tmp_path):
    passage, short_passage = (
        random_text(size, 200, ["oak", "elm", "fir", "ash"])[:size]
        for size in (400, 399)
    )
    # "ä" and "ö" share their first UTF-8 byte, so the repeated span ends mid-character.
    texts = [
        f"1{passage}2",
        f"é{passage}ä",
        f"3{passage}ö",
        passage,
        f"4{short_passage}5",
        f"6{short_passage}7",
        "Straße",
        None,
    ]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        repeated_string_removal(spark, str(tmp_path)).select(
            "doc_id", "n_removed", "removed_spans", "text"
        ),
        [
            (0, 400, "1:401", "12"),
            (1, 401, "2:403", "é\N{REPLACEMENT CHARACTER}"),
            (2, 401, "1:402", "3\N{REPLACEMENT CHARACTER}"),
            (3, 400, "0:400", ""),
            (4, 0, "", texts[4]),
            (5, 0, "", texts[5]),
            (6, 0, "", "Straße"),
            (7, 0, "", ""),
        ],
    )


def test_query_reports_passages_over_fifty_words_even_below_removal_threshold(
    spark, tmp_path
):
    short_passage, fifty_word_passage, long_passage = (
        random_text(count, count, ["oak", "elm", "fir", "ash"])
        for count in (51, 50, 120)
    )
    texts = [
        f"a {short_passage} b",
        f"é {short_passage}",
        f"c {fifty_word_passage} d",
        f"e {fifty_word_passage} f",
        f"g {long_passage}",
        f"{long_passage} h",
        None,
    ]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        repeated_string_removal(spark, str(tmp_path)).select(
            "doc_id", "n_removed", "n_passage_bytes", "passage_spans"
        ),
        [
            (0, 0, 203, "2:205"),
            (1, 0, 203, "3:206"),
            (2, 0, 0, ""),
            (3, 0, 0, ""),
            (4, 479, 479, "2:481"),
            (5, 479, 479, "0:479"),
            (6, 0, 0, ""),
        ],
    )


def test_finds_all_passages_with_varying_whitespace_and_skewed_anchors(spark, tmp_path):
    common_passage = random_text("common", 40)
    min_length_passage = random_text("exact", 12)
    words = min_length_passage.split()
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 9)} {common_passage} {random_text(f'end {doc_id}', 9)}",
        )
        for doc_id in range(120)
    ]
    rows += [
        (200, f"  {min_length_passage}\n"),
        (201, "é " + " \t\n".join(words).replace("a", "A")),
        (202, f"x{min_length_passage}"),
    ]
    rows += [
        (203, " ".join(words[:6])),
        (204, " ".join(words[6:])),
        (205, "z " * 12),
        (206, "y " * 13),
    ]
    rows += [
        (207, "a b " * 20_000),
        (208, "w" * 500),
        (209, f"{random_text('own', 12)} | {random_text('own', 12)}"),
    ]
    rows += edge_case_rows()
    scratch = ScratchSpace(str(tmp_path), batch=2048, held=4096)
    result_df = remove_repeated_strings(
        create_documents_df(spark, rows),
        shard_bytes=8000,
        scratch=scratch,
        passage_words=12,
    )
    expected = zip(
        brute_force_deduplicate_substrings(rows, 400),
        brute_force_repeated_passages(rows, 12),
    )
    assert_same_rows(result_df, [(*row, passages) for row, passages in expected])


def test_texts_with_too_few_words_have_no_passages_and_zero_passage_words_raises(spark):
    docs_df = create_documents_df(spark, [(1, " " * 60), (2, "w" * 60), (3, "w" * 60)])
    result_df = remove_repeated_strings(docs_df, passage_words=51).select(
        "doc_id", "passages"
    )
    assert_same_rows(result_df, [(1, []), (2, []), (3, [])])
    with pytest.raises(ValueError, match="length"):
        remove_repeated_strings(docs_df, passage_words=0)
