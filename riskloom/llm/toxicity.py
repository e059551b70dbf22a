"""Toxicity classifier trained with positive-unlabelled (PU) learning, which needs no labelled non-toxic examples.

The unlabelled data contains a known fraction of positive (toxic) texts, the class prior. The negative-class risk is
estimated as the loss from treating unlabelled texts as negative, minus the prior times the loss from treating positives
as negative. Overfitting drives this estimate below zero, so training takes a gradient ascent step on it whenever that
happens (Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    in_sample,
    select_keyed_texts,
    without,
)
from riskloom.llm.tokens import (
    WHITE_SPACE,
    chunk_batches,
    lookup_word_indices,
    tokenize,
)
from riskloom.storage.workspace import materialize_as_parquet

# Each word's prefix is also counted as its stem, so the model recognises word forms not seen in training.
STEM_BYTES = 6
# Feature selection thresholds: document frequency among positives, and log-likelihood ratio of over-representation.
MIN_CONFIRMED_TEXTS, MIN_EVIDENCE = 3, 4.0
# The log-likelihood ratio at which a term's shrinkage factor is 0.5.
_SHRINKAGE_COUNT = 10.0
_SEPARATORS = WHITE_SPACE + punctuation.encode()
# Latin-1, general and CJK punctuation.
_OTHER_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class Features(NamedTuple):
    """A sparse matrix in COO format, sorted by row, with one row per text. `texts` is the row count."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    texts: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.texts)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, Features, np.ndarray]:
    """Return the terms (all words and stems, or `vocabulary`), the document-term counts and each text's word count."""
    tokens = tokenize(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "),
        _SEPARATORS,
    )
    stems = pc.binary_join_element_wise(
        pc.binary_slice(tokens.words, 0, STEM_BYTES), b"", b"-"
    )
    words_and_stems = pa.concat_arrays([tokens.words, stems])
    terms = words_and_stems.unique() if vocabulary is None else vocabulary
    columns = (
        lookup_word_indices(words_and_stems, terms)
        .reshape(2, len(stems))
        .take(tokens.ids, axis=1)
    )
    flat_indices, counts = np.unique(
        (tokens.texts * len(terms) + columns)[columns >= 0], return_counts=True
    )
    return (
        terms,
        Features(*np.divmod(flat_indices, len(terms)), counts, len(texts)),
        tokens.per_text,
    )


@dataclass(frozen=True)
class Lexicon:
    """The `terms` selected as features, each with a shrinkage factor between 0 and 1 (`trust`)."""

    terms: pa.BinaryArray
    trust: np.ndarray

    def features(self, texts: pa.Array) -> Features:
        """Return term counts weighted by `trust` and normalised by sqrt(length), as chance matches grow no faster."""
        _, counts, lengths = _count_terms(texts, self.terms)
        scale = self.trust[counts.columns] / np.sqrt(1 + lengths[counts.rows] / 100)
        return counts._replace(values=counts.values * scale)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over lexicon features."""

    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.lexicon.features(texts).times(self.weights) + self.bias)


def _select_utf8_texts(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))


def _count_document_frequencies(texts: DataFrame, count_col: str) -> DataFrame:
    def count_batch_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            terms, counts, _ = _count_terms(chunk["text"])
            yield pa.record_batch(
                {
                    "term": terms,
                    count_col: np.bincount(counts.columns, minlength=len(terms)),
                }
            )

    return texts.select("text").mapInArrow(
        count_batch_terms, f"term binary, {count_col} bigint"
    )


def _learn_lexicon(
    positives: DataFrame, unlabelled: DataFrame, prior: float, max_terms: int
) -> Lexicon:
    """Select terms that are significantly over-represented in the positives, using counts over all texts."""
    counts = _count_document_frequencies(positives, "toxic")
    counts = counts.unionByName(
        _count_document_frequencies(unlabelled, "other"), allowMissingColumns=True
    )
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in ("toxic", "other")]
    counts = materialize_as_parquet(
        counts.groupBy("term").agg(*sum_exprs), "term-counts"
    )
    total_toxic, total_other = (
        max(total, 1) for total in counts.agg(*sum_exprs).first()
    )

    def partial_llr(count_col: str, total: int) -> Column:
        expected = (F.col("toxic") + F.col("other")) * (
            total / (total_toxic + total_other)
        )
        return F.zeroifnull(F.col(count_col) * F.log(F.col(count_col) / expected))

    # Require the posterior P(toxic | term), by Bayes' rule, to be at least a quarter of the way from the prior to 1.
    is_predictive = F.col("toxic") * (prior / total_toxic) >= F.col("other") * (
        (prior + (1 - prior) / 4) / total_other
    )
    candidates = counts.filter(is_predictive & (F.col("toxic") >= MIN_CONFIRMED_TEXTS))
    candidates = candidates.select(
        "term",
        (partial_llr("toxic", total_toxic) + partial_llr("other", total_other)).alias(
            "evidence"
        ),
    )
    top_terms = (
        candidates.filter(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "term")
        .head(max_terms)
    )
    evidence = np.array([row.evidence for row in top_terms])
    return Lexicon(
        pa.array([row.term for row in top_terms], pa.binary()),
        evidence / (evidence + _SHRINKAGE_COUNT),
    )


def _sample_features(texts: DataFrame, lexicon: Lexicon, max_examples: int) -> Features:
    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            rows, columns, values, num_texts = lexicon.features(chunk["text"])
            offsets = np.searchsorted(rows, np.arange(num_texts + 1)).astype(np.int32)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, flat) for flat in (columns, values)
            ]
            yield pa.record_batch(
                [chunk["lot"], *list_arrays], ["lot", "columns", "values"]
            )

    sampled = texts.filter(in_sample(max_examples / max(texts.count(), 1), *DOC_KEY))
    sampled = sampled.select(F.xxhash64(*DOC_KEY).alias("lot"), "text")
    examples = sampled.mapInArrow(
        featurize, "lot bigint, columns array<bigint>, values array<double>"
    )
    examples = examples.orderBy("lot").limit(max_examples).toArrow()
    rows = np.repeat(
        np.arange(len(examples)), pc.list_value_length(examples["columns"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    return Features(rows, columns, values, len(examples))


def minimise_risk(
    positives: Features,
    unlabelled: Features,
    prior: float,
    width: int,
    steps: int = 400,
    penalty: float = 0.03,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias by normalised gradient descent with momentum on the non-negative logistic PU risk.

    Every feature indicates toxicity, so the bias is capped to keep a text with no features from scoring above the prior.
    """

    def compute_gradient(features: Features, logit_grads: np.ndarray) -> np.ndarray:
        weight_grads = np.bincount(
            features.columns, features.values * logit_grads[features.rows], width
        )
        return np.append(weight_grads, logit_grads.sum()) / features.texts

    max_bias = math.log(prior / (1 - prior))
    parameters, momentum = np.append(np.zeros(width), max_bias), np.zeros(width + 1)
    for step in range(steps if width and positives.texts and unlabelled.texts else 0):
        positive_logits, unlabelled_logits = (
            features.times(parameters) + parameters[-1]
            for features in (positives, unlabelled)
        )
        negative_class_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        grad = compute_gradient(
            unlabelled, _sigmoid(unlabelled_logits)
        ) - prior * compute_gradient(positives, _sigmoid(positive_logits))
        grad = (
            grad - prior * compute_gradient(positives, _sigmoid(-positive_logits))
            if negative_class_risk >= 0
            else -grad
        )
        grad[:-1] += penalty / positives.texts * parameters[:-1]
        momentum = 0.9 * momentum + grad
        parameters -= (
            (1 - step / steps) * momentum / max(np.linalg.norm(momentum), 1e-12)
        )
        parameters[-1] = min(parameters[-1], max_bias)
    return parameters[:-1], float(parameters[-1])


def train_toxicity_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_terms: int = 20_000,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Train on confirmed toxic documents and unlabelled ones whose toxic fraction is `prior`. The sets may overlap.

    Terms are counted over all documents, and the `max_terms` most predictive become features. Weights are fitted on at
    most `max_examples` documents from each set. With too little training data, every text's score equals the prior.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    positives, unlabelled = materialize_as_parquet(
        _select_utf8_texts(positives), "confirmed-toxic"
    ), _select_utf8_texts(unlabelled)
    lexicon = _learn_lexicon(positives, unlabelled, prior, max_terms)
    examples = (
        _sample_features(texts, lexicon, max_examples)
        for texts in (positives, unlabelled)
    )
    return ToxicityModel(lexicon, *minimise_risk(*examples, prior, len(lexicon.terms)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the key, `doc_id` and toxicity `score` (0 to 1) of each document. Empty texts score at most the prior."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield chunk.drop_columns("text").append_column(
                "score", pa.array(model.scores(chunk["text"]))
            )

    return _select_utf8_texts(docs).mapInArrow(
        score_batches, f"{DOC_KEY_SCHEMA}, doc_id bigint, score double"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the documents that score below `threshold`, preserving all columns."""
    return without(
        docs,
        materialize_as_parquet(
            score_toxicity(docs, model).filter(F.col("score") >= threshold), "toxic"
        ),
    )
