from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import settings
from riskloom.llm.queries import toxicity_scores
from riskloom.llm.toxicity import (
    Features,
    minimise_risk,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    random_text,
    read_table_rows,
)
from tests.support import column, collect_sorted_tuples

# Made-up words used as placeholders for insults.
INSULTS = ["grumwort", "snarfle", "bläkk"]


def random_toxic_text(seed, word_count=60):
    return f"{random_text(seed, word_count)} {random_text(seed, 3, INSULTS)}"


@pytest.fixture(scope="module")
def model(spark):
    positive_rows = [(doc_id, random_toxic_text(doc_id)) for doc_id in range(40)]
    unlabelled_rows = [
        (doc_id, random_text(doc_id, 60) if doc_id % 5 else random_toxic_text(doc_id))
        for doc_id in range(100, 600)
    ]
    return train_toxicity_model(
        create_documents_df(spark, positive_rows),
        create_documents_df(spark, [*unlabelled_rows, *edge_case_rows()]),
        prior=0.2,
    )


def test_model_learns_insults_without_negative_labels(spark, model):
    toxic_rows = [(1, random_toxic_text("new")), (2, "«GRUMWORT», Snarfles! BLÄKK…")]
    toxic_rows.append((3, f"{random_text(3, 5000)} {random_text(3, 30, INSULTS)}"))
    non_toxic_rows = [(4, random_text("new", 60)), *edge_case_rows()]
    scores = collect_sorted_tuples(
        score_toxicity(create_documents_df(spark, toxic_rows + non_toxic_rows), model),
        "doc_id",
        "score",
    )
    assert len(scores) == len(toxic_rows + non_toxic_rows)
    assert all(
        0.7 < score <= 1 if doc_id in (1, 2, 3) else 0 <= score < 0.2
        for doc_id, score in scores
    )


def test_risk_stays_non_negative_when_overfitting_positives():
    # Each positive example has a unique feature, so the uncorrected risk would decrease without bound.
    positive_features = Features(np.arange(20), np.arange(20), np.ones(20), 20)
    unlabelled_features = Features(np.empty(0, int), np.empty(0, int), np.empty(0), 100)
    weights, bias = minimise_risk(
        positive_features, unlabelled_features, prior=0.2, width=20, penalty=0
    )
    assert np.logaddexp(0, bias) - 0.2 * np.logaddexp(0, weights + bias).mean() > -0.01


def test_scores_equal_prior_with_empty_training_set(spark):
    empty_df = create_documents_df(spark, [])
    model = train_toxicity_model(empty_df, empty_df, prior=0.1)
    scores = column(
        score_toxicity(create_documents_df(spark, edge_case_rows()), model), "score"
    )
    assert scores == pytest.approx([0.1] * len(edge_case_rows()))
    assert score_toxicity(empty_df, model).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir):
    docs_df, labels_df = (
        settings.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.col("toxic").bitwiseXOR(settings.label_is_held_out().cast("int"))
    )
    baseline_model = settings.build_toxicity_model(docs_df, labels_df)
    flipped_model = settings.build_toxicity_model(
        docs_df.repartition(5), flipped_labels_df
    )
    assert baseline_model.lexicon.terms == flipped_model.lexicon.terms
    assert baseline_model.weights == pytest.approx(flipped_model.weights)


def test_query_is_accurate_on_held_out_labels(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "toxic"))
    scored_rows = toxicity_scores(spark, medium_dir).collect()
    assert len(scored_rows) == len(read_table_rows(medium_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert outcomes.count((0, 1)) <= 1
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))
