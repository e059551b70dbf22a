"""Tests that models beat simple baselines on held-out data, avoid data leakage, and handle insufficient training data."""

import statistics
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.learning import descriptions, name_matching
from riskloom.learning.forecast import forecast_volume
from riskloom.learning.segments import segment_companies
from riskloom.learning.severe_events import predict_severe_events
from riskloom.learning.themes import discover_themes
from riskloom.operators.validation import clean_categories
from riskloom.plans import models
from riskloom.rules import CATEGORY_SPELLINGS
from riskloom.sources.tables import DataFolder
from tests.support import (
    AS_OF,
    aged,
    assert_same_rows,
    column,
    create_df,
    run_duckdb_query,
    collect_sorted_tuples,
    create_typed_events,
)


def area_under_roc(labels_and_scores):
    positives, negatives = (
        [score for label, score in labels_and_scores if label is target]
        for target in (True, False)
    )
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def training_labels(data_dir, label_col):
    query = f"""
        SELECT {label_col} FROM checked_records
        WHERE {label_col} IS NOT NULL AND received_at < '2026-07-01' AND trim(description, $space) <> ''
    """
    return [label for (label,) in run_duckdb_query(data_dir, query)[1]]


def read_quality_report(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/quality").first()


def test_category_classifier_beats_majority_class_baseline(spark, medium_dir, tmp_path):
    predictions = models.predict_category(
        spark, medium_dir, output=str(tmp_path)
    ).collect()
    train_labels = training_labels(medium_dir, "category")
    [(description_count,)] = run_duckdb_query(
        medium_dir,
        "SELECT count(*) FROM raw_events WHERE trim(description, $space) <> ''",
    )[1]
    assert len(predictions) == description_count - len(train_labels)
    labelled_rows = [row for row in predictions if row.known_category]
    majority_class = statistics.mode(train_labels)
    accuracy = np.mean(
        [row.predicted_category == row.known_category for row in labelled_rows]
    )
    assert (
        accuracy
        >= np.mean([row.known_category == majority_class for row in labelled_rows])
        + 0.3
    )
    assert read_quality_report(spark, tmp_path).accuracy == pytest.approx(accuracy)


def test_severity_model_beats_median_baseline(spark, medium_dir, tmp_path):
    predictions = models.predict_severity(
        spark, medium_dir, output=str(tmp_path)
    ).collect()
    assert all(1 <= row.predicted_severity <= 5 for row in predictions)
    actual, predicted = np.array(
        [row[1:] for row in predictions if row.known_severity]
    ).T
    mae = np.abs(actual - predicted).mean()
    assert (
        mae
        <= 0.8
        * np.abs(
            actual - statistics.median(training_labels(medium_dir, "severity"))
        ).mean()
    )
    assert read_quality_report(spark, tmp_path).mean_absolute_error == pytest.approx(
        mae
    )


def test_classifier_handles_single_class_and_empty_training_sets(spark, tmp_path):
    events_df = create_typed_events(spark, {}, {"description": "?!"})
    for train_df, expected in ((events_df, 5.0), (events_df.limit(0), None)):
        model = descriptions.train_classifier(train_df, "severity", str(tmp_path))
        assert (
            column(
                descriptions.with_predicted_severity(events_df, model),
                "predicted_severity",
            )
            == [expected] * 2
        )


def test_predicts_severe_events_without_leakage_past_cutoff(
    spark, medium_dir, tmp_path
):
    predictions_df = models.predict_severe_event(
        spark, medium_dir, output=str(tmp_path)
    )
    query = """
        SELECT company, count(*) FILTER (published_on <= '2026-06-24') AS past_events,
               count(*) FILTER (severity >= 4 AND published_on BETWEEN '2026-06-25' AND '2026-07-24') > 0
        FROM typed_records WHERE company IS NOT NULL GROUP BY company HAVING past_events > 0
    """
    assert_same_rows(
        predictions_df.drop("probability"), run_duckdb_query(medium_dir, query)[1]
    )
    auc = area_under_roc(
        collect_sorted_tuples(predictions_df, "had_severe_event", "probability")
    )
    assert auc >= 0.62
    assert read_quality_report(spark, tmp_path).area_under_roc == pytest.approx(
        auc, abs=0.005
    )

    history_df = (
        DataFolder(spark, medium_dir)
        .table("scoring_records")
        .filter("published_at < '2026-06-25'")
    )
    history_only_predictions_df = predict_severe_events(
        history_df, date(2026, 6, 24), f"{tmp_path}/blind"
    )
    probabilities = (
        dict(collect_sorted_tuples(df, "company_name", "probability"))
        for df in (predictions_df, history_only_predictions_df)
    )
    assert next(probabilities) == pytest.approx(next(probabilities), abs=1e-6)


def test_probability_defaults_to_half_with_insufficient_history(spark, tmp_path):
    assert column(
        predict_severe_events(create_typed_events(spark, {}), AS_OF, str(tmp_path)),
        "probability",
    ) == [0.5]


def test_name_matching_has_high_auc_and_ignores_case_and_padding(
    spark, medium_dir, tmp_path
):
    matches_df = models.match_company_names(spark, medium_dir, output=str(tmp_path))
    assert (
        area_under_roc(
            collect_sorted_tuples(matches_df, "same_company", "match_probability")
        )
        >= 0.9
    )

    model = name_matching.LogisticRegressionModel.load(f"{tmp_path}/model")
    name_pairs = [
        ("Orva Mills", "Orva Mils"),
        (" ORVA MILS\t", "orva mills"),
        ("", "?"),
    ]
    pairs_df = create_df(spark, name_pairs, "name_a string, name_b string")
    clean_prob, variant_prob, no_tokens_prob = column(
        name_matching.with_match_probability(pairs_df, model), "match_probability"
    )
    assert clean_prob == variant_prob > 0.5 and 0 <= no_tokens_prob <= 1


def test_segments_explain_most_variance_in_category_shares(
    spark, awkward_dir, tmp_path
):
    share_exprs = ", ".join(
        f"count(*) FILTER (kind = '{name}') / count(*)" for name in CATEGORY_SPELLINGS
    )
    query = f"""
        SELECT company, [{share_exprs}] FROM typed_records
        WHERE company IS NOT NULL AND kind IN (SELECT category FROM category_aliases) GROUP BY company
    """
    expected_names, shares = zip(*sorted(run_duckdb_query(awkward_dir, query)[1]))
    segments_df = models.company_segments(spark, awkward_dir, output=str(tmp_path))
    actual_names, _, segments, distances = zip(*collect_sorted_tuples(segments_df))
    shares, labels = np.array(shares), np.array(segments)
    centroids = np.array([shares[labels == label].mean(axis=0) for label in labels])
    assert actual_names == expected_names and set(segments) <= set(range(6))
    assert distances == pytest.approx(
        np.linalg.norm(shares - centroids, axis=1), abs=1e-9
    )
    assert (
        np.square(distances).sum() <= np.square(shares - shares.mean(axis=0)).sum() / 2
    )
    assert dict(
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/segments"), "segment", "companies"
        )
    ) == Counter(segments)


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    result = segment_companies(
        create_typed_events(spark, {}, {"company_name": "B"}),
        ["financial", "leadership"],
    )
    assert collect_sorted_tuples(result.companies, "segment", "distance") == [
        (0, 0.0),
        (0, 0.0),
    ]


def test_forecast_beats_recent_mean_baseline_without_leakage(
    spark, medium_dir, tmp_path
):
    forecast = models.forecast_event_volume(
        spark, medium_dir, output=str(tmp_path)
    ).collect()
    _, dated_events = run_duckdb_query(
        medium_dir,
        "SELECT kind, published_on FROM typed_records WHERE published IS NOT NULL",
    )
    daily_counts = Counter(dated_events)
    recent_counts = Counter(
        category
        for category, day in daily_counts.elements()
        if date(2026, 6, 13) <= day <= date(2026, 7, 10)
    )
    assert len(forecast) == 6 * 14 and all(
        row.actual_events == daily_counts[row[:2]] for row in forecast
    )
    error = sum(abs(row.actual_events - row.predicted_events) for row in forecast)
    baseline_error = sum(
        abs(row.actual_events - recent_counts[row.category] / 28) for row in forecast
    )
    assert error < baseline_error
    assert tuple(read_quality_report(spark, tmp_path)) == pytest.approx(
        (error, baseline_error)
    )

    history_df = (
        DataFolder(spark, medium_dir)
        .table("scoring_records")
        .filter("published_at < '2026-07-11'")
    )
    history_only_forecast = forecast_volume(
        history_df, sorted(CATEGORY_SPELLINGS), date(2026, 7, 10)
    ).collect()
    assert {row[:2]: row[3] for row in history_only_forecast} == pytest.approx(
        {row[:2]: row[3] for row in forecast}
    )


@pytest.mark.parametrize("age", [0, 55, 400])
def test_forecast_from_single_event_is_bounded(spark, age):
    forecast_df = forecast_volume(
        create_typed_events(spark, {"published_at": aged(age)}),
        ["financial", "leadership"],
        AS_OF,
    )
    predictions = column(forecast_df, "predicted_events")
    assert len(predictions) == 28 and all(0 <= value <= 3 for value in predictions)


def test_forecast_uses_older_history_and_follows_steady_trend(spark):
    old_events_df = create_typed_events(
        spark, *({"published_at": aged(age)} for age in range(60, 200))
    )
    assert (
        min(
            column(
                forecast_volume(old_events_df, ["financial"], AS_OF), "predicted_events"
            )
        )
        > 0
    )
    uptrend_events = [
        {"published_at": aged(age)}
        for age in range(-14, 100)
        for _ in range(round(40 * 0.98**age))
    ]
    forecast = forecast_volume(
        create_typed_events(spark, *uptrend_events), ["financial"], AS_OF
    ).collect()
    assert all(
        row.predicted_events == pytest.approx(row.actual_events, rel=0.05)
        for row in forecast
    )


def test_themes_cover_all_records_match_held_out_labels_and_ignore_partitioning(
    spark, configure, medium_dir, tmp_path
):
    data = DataFolder(spark, medium_dir)
    records_df = clean_categories(
        data.table("raw_events"), data.aliases("category")
    ).filter("description RLIKE '[a-z]'")
    masked_category = F.when(F.col("arrival_no") % 4 > 0, F.col("category")).alias(
        "category"
    )
    records_df = records_df.select(
        "arrival_no", "description", F.col("category").alias("truth"), masked_category
    )
    assignments = sorted(discover_themes(records_df, str(tmp_path)).records.collect())
    configure("spark.sql.shuffle.partitions", "4")
    assert (
        sorted(
            discover_themes(records_df.repartition(3), str(tmp_path)).records.collect()
        )
        == assignments
    )

    theme_sizes = Counter(row.theme for row in assignments)
    held_out_labels = defaultdict(list)
    assert None not in theme_sizes and len(theme_sizes) > 3 * len(CATEGORY_SPELLINGS)
    assert max(theme_sizes.values()) < 0.06 * len(assignments)
    for row in (row for row in assignments if row.truth and not row.category):
        held_out_labels[row.theme].append(row.truth)
    majority_count = sum(
        Counter(labels).most_common(1)[0][1] for labels in held_out_labels.values()
    )
    assert majority_count > 0.7 * sum(map(len, held_out_labels.values()))


def test_empty_vocabulary_yields_no_themes(spark, tmp_path):
    result = discover_themes(
        create_df(spark, [(None, "12")], "category string, description string"),
        str(tmp_path),
    )
    assert (
        collect_sorted_tuples(result.records),
        collect_sorted_tuples(result.themes),
    ) == ([(None, None, None)], [])


def test_themes_use_incident_terms_and_ignore_boilerplate(spark, tmp_path):
    incidents = {
        "loan default": "financial",
        "currency loss": "financial",
        "chief resigns": "leadership",
    }
    rows = [
        (topic, category, f"{prefix} {topic}")
        for topic, category in incidents.items()
        for prefix in ("staff say", "we hear")
    ]
    records_df = create_df(
        spark,
        [*rows * 10, ("none", None, "?")],
        "topic string, category string, description string",
    )
    assignments_df = discover_themes(records_df, str(tmp_path), theme_count=3).records
    labels = {
        topic: words and set(words.split())
        for topic, words in assignments_df.select("topic", "theme_words").collect()
    }
    assert labels == {
        **{topic: set(topic.split()) for topic in incidents},
        "none": None,
    }
