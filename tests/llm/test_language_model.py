import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.language_model import (
    ENDINGS,
    SMOOTHING,
    score_texts,
    train_class_model,
)
from riskloom.llm.queries import language_model_scores
from riskloom.llm.tokens import tokenize
from riskloom.llm.word_classes import compute_insertion_gains
from tests.llm.corpora import (
    WORDS,
    create_documents_df,
    edge_case_rows,
    read_table_rows,
)
from tests.support import assert_same_rows

PARTS_OF_SPEECH = [WORDS[:12], WORDS[12:24], WORDS[24:36]]


def random_sentences(seed, count=20):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * count)


def tokenize_with_eos(text):
    return [*(text or "").encode().lower().split(), None]


def unigram_scores(training, rows):
    """Return each row's ID, token count, in-vocabulary count and log10 probability under a smoothed unigram model."""
    counts = Counter(token for _, text in training for token in tokenize_with_eos(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    token_freqs = [
        (doc_id, [counts[token] for token in tokenize_with_eos(text)])
        for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((freq + 0.1) / total) for freq in freqs),
        )
        for doc_id, freqs in token_freqs
    ]


@pytest.fixture(scope="module")
def training():
    long_token_row = (500, f"{'x' * 100} {'x' * 100} {'x' * 101}")
    return [
        *((doc_id, random_sentences(doc_id)) for doc_id in range(150)),
        long_token_row,
        *edge_case_rows()[:-1],
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_class_model(
        create_documents_df(spark, training),
        class_count=6,
        sweeps=3,
        max_frequent_words=40,
    )


@settings(max_examples=100)
@given(st.lists(st.text("aZÉ \t\n\x1c\xa0", max_size=12), min_size=1, max_size=6))
def test_batch_tokenization_matches_per_text_tokenization(texts):
    tokens = tokenize(pa.array(texts))
    assert list(zip(tokens.texts, tokens.words.take(tokens.ids).to_pylist())) == [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in tokenize_with_eos(text)[:-1]
    ]


def test_insertion_gains_match_log_likelihood_differences():
    token_ids = np.random.default_rng(0).integers(7, size=300)
    classes = np.array([0, 1, 2, 0, 1, 2, 3])

    def count_class_bigrams():
        return np.bincount(
            classes[token_ids] * 4 + classes[np.roll(token_ids, -1)], minlength=16
        ).reshape(4, 4)

    initial_counts = count_class_bigrams().astype(float)
    log_likelihoods = []
    for target_class in range(3):
        classes[6] = target_class
        counts = count_class_bigrams()[:3, :3]
        log_likelihoods.append(
            (
                counts
                * np.log(counts / np.outer(counts.sum(axis=1), counts.sum(axis=0)))
            ).sum()
        )
    gains = compute_insertion_gains(
        initial_counts[:3, :3],
        initial_counts[3, :3],
        initial_counts[:3, 3],
        initial_counts[3, 3],
    )
    assert np.diff(gains) == pytest.approx(np.diff(log_likelihoods))


def test_exchange_clustering_separates_parts_of_speech(model):
    classes = [
        set(model.classes[model.frequent.look_up(pa.array(words, pa.binary()))[0]])
        for words in PARTS_OF_SPEECH
    ]
    assert sum(map(len, classes)) == len(set.union(*classes))


def test_next_token_probabilities_sum_to_one_for_each_class(model):
    vocabulary = model.vocabulary.toArrow()
    vocabulary_classes = model.classes[
        model.frequent.look_up(vocabulary["word"].combine_chunks())[0]
    ]
    classes = np.concatenate([vocabulary_classes, model.classes[-ENDINGS:], [0]])
    counts = np.concatenate(
        [vocabulary["count"].to_numpy(), np.zeros(ENDINGS), [model.text_count]]
    )
    assert 10 ** model.steps[:, classes] @ (counts + SMOOTHING) == pytest.approx(
        np.ones(6)
    )


def test_scores_use_exact_rare_word_counts_and_depend_on_word_order(
    spark, model, training
):
    fluent_text = random_sentences("unseen")
    rows = [
        (1000, fluent_text),
        (1001, " ".join(reversed(fluent_text.split()))),
        (1002, "never seen"),
        *training,
        edge_case_rows()[-1],
    ]
    scored_rows = score_texts(create_documents_df(spark, rows), model).collect()
    assert_same_rows([row[:4] for row in scored_rows], unigram_scores(training, rows))
    perplexity = {row.doc_id: row.perplexity for row in scored_rows}
    assert perplexity[1000] < 16 and perplexity[1001] > 100
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_empty_training_set_makes_all_words_out_of_vocabulary(spark):
    model = train_class_model(create_documents_df(spark, []), sweeps=1)
    rows = [(1, "a b"), (2, None)]
    scored_rows = score_texts(create_documents_df(spark, rows), model).collect()
    assert_same_rows([row[:4] for row in scored_rows], unigram_scores([], rows))
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    assert score_texts(create_documents_df(spark, []), model).collect() == []


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_dir
):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    training = [row for row in rows if crc32(str(row[0]).encode()) % 10]
    scored_rows = language_model_scores(spark, medium_dir).collect()
    unigram_stats = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ]
    assert_same_rows(unigram_stats, unigram_scores(training, rows))
    assert {row.train_tokens for row in scored_rows} == {
        sum(row.n_tokens for row in scored_rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
