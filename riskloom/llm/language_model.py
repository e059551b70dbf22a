"""Score texts with a class-based bigram language model.

A token's probability is P(class | previous class) * P(token | class) (Brown et al., "Class-Based n-gram Models of
Natural Language", 1992). Texts are split on ASCII whitespace, ASCII letters are lowercased, and an end-of-text token
is appended to each text.

Frequent words are clustered individually. Rare words have too little context for that, so they are bucketed by suffix
and each bucket is clustered as a single unit. Word counts stay exact regardless of vocabulary size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import doc_id, text_or_empty
from riskloom.llm.tokens import (
    limit_arrow_batch_size,
    chunk_batches,
    lookup_word_indices,
    tokenize,
)
from riskloom.llm.word_classes import BOUNDARY, cluster_words
from riskloom.storage.workspace import materialize_as_parquet

# Additive smoothing applied to every word count, including unseen words.
SMOOTHING = 0.1
ENDING_BYTES, ENDINGS = 3, 2039
# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""
# Bigrams a task buffers before emitting partial counts, and the maximum rows per output batch.
_BIGRAMS_AT_ONCE, _BATCH_ROWS = 1 << 21, 1 << 16


@dataclass(frozen=True)
class FrequentWords:
    """Task-local word lookup table, most frequent first. The first `clustered` words each get their own unit."""

    words: pa.BinaryArray
    counts: np.ndarray
    clustered: int

    @property
    def unit_count(self) -> int:
        """Number of clustering units. IDs cover the boundary, then the clustered words, then the suffix buckets."""
        return 1 + self.clustered + ENDINGS

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit ID and count. The count is 0 for words missing from this table."""
        indices = lookup_word_indices(words, self.words)
        suffixes = pc.binary_slice(
            pc.binary_join_element_wise(b"", words, b" " * ENDING_BYTES), -ENDING_BYTES
        )
        suffixes = np.frombuffer(
            suffixes.buffers()[2], np.uint8, len(words) * ENDING_BYTES
        ).reshape(-1, ENDING_BYTES)
        suffix_buckets = (
            self.clustered + suffixes @ 256 ** np.arange(ENDING_BYTES) % ENDINGS
        )
        units = 1 + np.where(
            (indices >= 0) & (indices < self.clustered), indices, suffix_buckets
        )
        return units, np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class ClassModel:
    """A trained model. `vocabulary` is a materialized (`word`, `count`) table, and `classes` maps units to classes.

    `steps[a, b]` is log10(P(class b | class a) / total smoothed count of the words in b).
    """

    vocabulary: DataFrame
    frequent: FrequentWords
    classes: np.ndarray
    steps: np.ndarray
    text_count: int
    token_count: int
    distinct_count: int


def _select_binary_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        doc_id().alias("doc_id"), text_or_empty().cast("binary").alias("text")
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            tokens = tokenize(chunk["text"])
            words = pa.concat_arrays([tokens.words, pa.array([_END_TOKEN])])
            yield pa.record_batch(
                {"word": words, "count": np.append(np.bincount(tokens.ids), len(chunk))}
            )

    return (
        texts.mapInArrow(count_partition, "word binary, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _select_frequent_words(
    vocabulary: DataFrame, max_words: int, clustered_words: int, min_count: int
) -> FrequentWords:
    """Select words above the lowest count cutoff that leaves at most `max_words`.

    Finding the cutoff only sorts a histogram of the counts, not the full vocabulary.
    """
    histogram = (
        vocabulary.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .head(max_words + 1)
    )
    totals = np.cumsum([n_words for _, n_words in histogram])
    cutoff = next(
        (count for (count, _), total in zip(histogram, totals) if total > max_words), 0
    )
    table = vocabulary.filter(F.col("count") > cutoff).toArrow()
    table = table.sort_by([("count", "descending"), ("word", "ascending")])
    counts = table["count"].to_numpy()
    return FrequentWords(
        table["word"].combine_chunks(),
        counts,
        min(int((counts >= min_count).sum()), clustered_words),
    )


def _build_bigrams(
    values: np.ndarray, tokens_per_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (previous, current) values of each bigram, with a boundary after each text and before the first."""
    current = np.insert(values, np.cumsum(tokens_per_text), BOUNDARY)
    return np.roll(current, 1), current


def _count_bigrams(texts: DataFrame, frequent: FrequentWords) -> DataFrame:
    def aggregate_counts(cell_ids: list[np.ndarray]) -> list[pa.RecordBatch]:
        unique_ids, counts = np.unique(np.concatenate(cell_ids), return_counts=True)
        return pa.table(
            {"cell": unique_ids.astype(np.int64), "count": counts}
        ).to_batches(_BATCH_ROWS)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_ids = []
        for chunk in chunk_batches(batches):
            if sum(map(len, cell_ids)) >= _BIGRAMS_AT_ONCE:
                yield from aggregate_counts(cell_ids)
                cell_ids = []
            tokens = tokenize(chunk["text"])
            first, second = _build_bigrams(
                frequent.look_up(tokens.words)[0][tokens.ids], tokens.per_text
            )
            cell_ids.append(
                (first * n_units + second).astype(np.min_scalar_type(n_units**2))
            )
        if cell_ids:
            yield from aggregate_counts(cell_ids)

    n_units = frequent.unit_count
    counts = (
        texts.mapInArrow(count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    return counts.selectExpr(
        f"int(cell DIV {n_units}) AS first", f"int(cell % {n_units}) AS second", "count"
    )


def _compute_smoothed_unit_counts(
    vocabulary: DataFrame, frequent: FrequentWords, text_count: int
) -> np.ndarray:
    """Sum the smoothed word counts per unit. Each suffix bucket also reserves mass for one unseen word."""

    def assign_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"unit": clustered.look_up(batch["word"])[0], "count": batch["count"]}
            )

    top_indices = np.arange(frequent.clustered)
    clustered = FrequentWords(
        frequent.words.take(top_indices),
        frequent.counts[top_indices],
        frequent.clustered,
    )
    smoothed_counts = np.zeros(frequent.unit_count)
    smoothed_counts[BOUNDARY], smoothed_counts[-ENDINGS:] = (
        text_count + SMOOTHING,
        SMOOTHING,
    )
    by_unit = vocabulary.mapInArrow(assign_units, "unit bigint, count bigint").groupBy(
        "unit"
    )
    for unit, n_tokens, n_words in by_unit.agg(F.sum("count"), F.count("*")).collect():
        smoothed_counts[unit] += n_tokens + SMOOTHING * n_words
    return smoothed_counts


def train_class_model(
    docs: DataFrame,
    class_count: int = 32,
    sweeps: int = 4,
    clustered_words: int = 6000,
    min_count: int = 10,
    max_frequent_words: int = 250_000,
) -> ClassModel:
    """Train a model by counting the documents' words and bigrams and clustering the words into classes.

    The top `clustered_words` words are clustered individually if they occur at least `min_count` times. At most
    `max_frequent_words` word counts are shipped to tasks; the rest are joined, so this limit does not affect any count.
    Class transitions are smoothed towards the class frequencies. With empty input, every word is treated as unseen.
    """
    texts = _select_binary_texts(docs).select("text")
    with limit_arrow_batch_size(docs.sparkSession):
        counts = materialize_as_parquet(_count_words(texts), "vocabulary")
    is_end_token = F.col("word") == F.lit(_END_TOKEN)
    totals = counts.agg(
        F.sum(F.when(is_end_token, F.col("count"))), F.sum("count"), F.count("*")
    ).first()
    text_count, token_count, distinct_count = (total or 0 for total in totals)
    vocabulary = counts.filter(~is_end_token)

    frequent = _select_frequent_words(
        vocabulary, max_frequent_words, clustered_words, min_count
    )
    with limit_arrow_batch_size(docs.sparkSession):
        classes, transitions = cluster_words(
            _count_bigrams(texts, frequent), frequent.unit_count, class_count, sweeps
        )
    class_totals = np.maximum(
        np.bincount(
            classes,
            _compute_smoothed_unit_counts(vocabulary, frequent, text_count),
            class_count,
        ),
        1e-12,
    )
    smoothed = transitions + class_count * class_totals / class_totals.sum()
    log_transitions = np.log10(
        smoothed / smoothed.sum(axis=1, keepdims=True) / class_totals
    )
    return ClassModel(
        vocabulary,
        frequent,
        classes,
        log_transitions,
        text_count,
        token_count,
        distinct_count,
    )


def _compute_partial_scores(texts: DataFrame, model: ClassModel) -> DataFrame:
    """Compute the score terms that only need frequent words, and list each text's remaining tokens in `rare`."""
    frequent = model.frequent
    classes = model.classes
    log_transitions = model.steps
    end_count = model.text_count

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            tokens = tokenize(chunk["text"])
            (units, counts), text_ids, n_texts = (
                frequent.look_up(tokens.words),
                tokens.texts,
                len(chunk),
            )
            bigram_scores = log_transitions[
                _build_bigrams(classes[units][tokens.ids], tokens.per_text)
            ]
            log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING), 0)[
                tokens.ids
            ]
            rare_positions = np.flatnonzero(counts[tokens.ids] == 0)
            rare_offsets = np.searchsorted(
                text_ids[rare_positions], np.arange(n_texts + 1)
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": tokens.per_text + 1,
                    "known": tokens.per_text - np.diff(rare_offsets) + (end_count > 0),
                    "log_counts": np.bincount(text_ids, log_counts, n_texts)
                    + math.log10(end_count + SMOOTHING),
                    "log_steps": np.bincount(
                        np.repeat(np.arange(n_texts), tokens.per_text + 1),
                        bigram_scores,
                    ),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, tokens.words.take(tokens.ids[rare_positions])
                    ),
                }
            )

    schema = "doc_id bigint, n_tokens bigint, known bigint, log_counts double, log_steps double, rare array<binary>"
    return texts.mapInArrow(score_partition, schema)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (seen in training), `unigram_score`, `score` and `perplexity`.

    `score` is the text's log10 probability under the model; `unigram_score` uses only the smoothed word counts.
    An empty text consists of just the end-of-text token. Only rare tokens are shuffled, which avoids hot keys.
    """
    partial_scores = _compute_partial_scores(_select_binary_texts(docs), model)
    with limit_arrow_batch_size(docs.sparkSession):
        partial_scores = materialize_as_parquet(
            partial_scores.withColumn("row", F.monotonically_increasing_id()),
            "partial-scores",
        )
    rare_tokens = partial_scores.select("row", F.explode("rare").alias("word")).join(
        model.vocabulary, "word", "left"
    )
    rare_scores = rare_tokens.groupBy("row").agg(
        F.count("count").alias("rare_known"),
        F.sum(F.log10(F.zeroifnull("count") + SMOOTHING)).alias("rare_logs"),
    )
    log_counts = F.col("log_counts") + F.zeroifnull("rare_logs")
    log_total = math.log10(model.token_count + SMOOTHING * (model.distinct_count + 1))
    score = log_counts + F.col("log_steps")
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("unigram_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
    )
