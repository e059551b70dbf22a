import random
from itertools import accumulate
from unittest.mock import patch

from pyspark.sql import functions as F

from riskloom.llm import corpus
from riskloom.llm.expressions import (
    ascii_lower,
    merge_spans,
    replace_spans,
    prefix_scan,
)
from riskloom.storage.workspace import materialize_as_parquet
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    random_text,
    positions_to_spans,
)
from tests.support import evaluate_expression, assert_same_rows, column, create_df


def test_ascii_lower_only_changes_ascii_letters(spark):
    assert evaluate_expression(
        spark, ascii_lower(F.col("text")), ["ABC", "ÉCOLE İ", "", None]
    ) == ["abc", "École İ", "", None]


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    arrays = [list(range(1, size + 1)) for size in range(20)]
    df = create_df(spark, [(array,) for array in arrays], "numbers array<int>")
    sums = column(df.select(prefix_scan(F.col("numbers"), lambda acc, x: acc + x)))
    assert sums == [list(accumulate(array)) for array in arrays]


def test_spans_are_merged_and_replaced_across_blocks(spark):
    rng, cases, expected = random.Random(1), [], []
    for length in (0, 1, 255, 256, 257, 512, 2000):
        text = ("\N{GRINNING FACE}\n" + random_text(length, 400))[:length]
        starts = rng.sample(range(length), min(length, 12))
        spans = [(start, min(start + rng.randint(1, 60), length)) for start in starts]
        cases.append((text, spans))
        merged_spans = positions_to_spans(
            {position for start, end in spans for position in range(start, end)}
        )
        for start, end in reversed(merged_spans):
            text = f"{text[:start]}#{text[end:]}"
        expected.append((merged_spans, text))
    df = create_df(spark, cases, "text string, spans array<struct<start int, end int>>")
    df = df.withColumn("runs", merge_spans(F.col("spans")))
    assert_same_rows(
        df.select("runs", replace_spans(F.col("text"), F.col("runs"), "#")), expected
    )


def test_saturated_prefilter_drops_only_excluded_documents(spark):
    rows = [
        *((doc_id, random_text(doc_id, 3)) for doc_id in range(300)),
        *edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, rows)
    excluded_df = materialize_as_parquet(
        corpus.select_keyed_texts(docs_df).filter("doc_id % 2 = 0"), "unwanted"
    )
    with patch.object(corpus, "SCREEN_WORDS", 2):
        filtered_df = corpus.without(docs_df, excluded_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if row[0] is None or row[0] % 2],
    )
