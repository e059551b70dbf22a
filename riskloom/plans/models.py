"""Machine learning queries. Models are trained on earlier rows and evaluated on later ones.

Queries save their model to `<output>/model` and their evaluation metrics to `<output>/quality`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import clean_severity
from riskloom.functions.text import trim_to_null
from riskloom.learning import descriptions, forecast, name_matching
from riskloom.learning.common import evaluate_roc_auc
from riskloom.learning.segments import segment_companies
from riskloom.learning.severe_events import predict_severe_events
from riskloom.learning.themes import discover_themes
from riskloom.operators.skew import rebalance_partitions
from riskloom.operators.validation import clean_categories
from riskloom.sources.tables import DataFolder
from riskloom.storage.exports import export_report
from riskloom.storage.workspace import checkpointed, new_folder


def _filter_with_description(raw: DataFrame) -> DataFrame:
    return raw.filter(trim_to_null("description").isNotNull())


def _split_training_data(
    df: DataFrame, label_col: str, ts_col: str, train_before: date
) -> tuple[DataFrame, DataFrame]:
    is_training = F.isnotnull(label_col) & (F.col(ts_col).cast("date") < train_before)
    return rebalance_partitions(df.filter(is_training)), rebalance_partitions(
        df.filter(~is_training)
    )


def predict_category(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2026, 7, 1),
    output: str | None = None,
) -> DataFrame:
    """Predict the category from the description for records after the training period or with no known category."""
    data = DataFolder(spark, data_dir)
    output = output or new_folder(spark, "model")
    records_df = clean_categories(
        _filter_with_description(data.table("raw_events")), data.aliases("category")
    )
    records_df = records_df.withColumnRenamed("category", "known_category")
    train_df, inference_df = _split_training_data(
        records_df, "known_category", "received_at", train_before
    )
    model = descriptions.train_classifier(train_df, "known_category", output)
    predictions_df = descriptions.with_predicted_category(inference_df, model)
    predictions_df = checkpointed(
        predictions_df.select("arrival_no", "known_category", "predicted_category")
    )
    is_correct = (F.col("predicted_category") == F.col("known_category")).cast("double")
    metrics_df = predictions_df.agg(
        F.count(is_correct).alias("examples"), F.avg(is_correct).alias("accuracy")
    )
    export_report(metrics_df, output, "quality")
    return predictions_df


def predict_severity(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2026, 7, 1),
    output: str | None = None,
) -> DataFrame:
    """Predict the severity from the description for records after the training period or with no valid severity."""
    data = DataFolder(spark, data_dir)
    output = output or new_folder(spark, "model")
    records_df = _filter_with_description(data.table("raw_events")).withColumn(
        "known_severity", clean_severity("severity")
    )
    train_df, inference_df = _split_training_data(
        records_df, "known_severity", "received_at", train_before
    )
    model = descriptions.train_classifier(train_df, "known_severity", output)
    predictions_df = descriptions.with_predicted_severity(inference_df, model)
    predictions_df = checkpointed(
        predictions_df.select("arrival_no", "known_severity", "predicted_severity")
    )
    abs_error = F.abs(F.col("predicted_severity") - F.col("known_severity"))
    metrics_df = predictions_df.agg(
        F.count(abs_error).alias("examples"),
        F.avg(abs_error).alias("mean_absolute_error"),
    )
    export_report(metrics_df, output, "quality")
    return predictions_df


def predict_severe_event(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(2026, 6, 24),
    output: str | None = None,
) -> DataFrame:
    """Return each company's probability of a severe event in the 30 days after the cutoff, and the actual outcome."""
    output = output or new_folder(spark, "model")
    predictions_df = predict_severe_events(
        DataFolder(spark, data_dir).table("scoring_records"), cut_off, output
    )
    export_report(
        evaluate_roc_auc(predictions_df, "had_severe_event", "probability"),
        output,
        "quality",
    )
    return predictions_df


def match_company_names(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2026, 6, 1),
    output: str | None = None,
) -> DataFrame:
    """Predict the match probability for company name pairs that are unlabeled or queued after the training period."""
    pairs_df = DataFolder(spark, data_dir).table("name_reviews")
    output = output or new_folder(spark, "model")
    train_df, inference_df = _split_training_data(
        pairs_df, "same_company", "queued_at", train_before
    )
    predictions_df = name_matching.with_match_probability(
        inference_df, name_matching.train_matcher(train_df, output)
    )
    predictions_df = checkpointed(
        predictions_df.select("review_id", "same_company", "match_probability")
    )
    export_report(
        evaluate_roc_auc(predictions_df, "same_company", "match_probability"),
        output,
        "quality",
    )
    return predictions_df


def company_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster companies into six segments by category mix and write segment profiles to `<output>/segments`."""
    data = DataFolder(spark, data_dir)
    result = segment_companies(data.table("scoring_records"), data.categories())
    export_report(result.segments, output or new_folder(spark, "model"), "segments")
    return result.companies


def forecast_event_volume(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(2026, 7, 10),
    output: str | None = None,
) -> DataFrame:
    """Return forecast and actual daily event counts per category for the 14 days after the cutoff."""
    data = DataFolder(spark, data_dir)
    forecast_df = forecast.forecast_volume(
        data.table("scoring_records"), data.categories(), cut_off
    )
    export_report(
        forecast.compute_forecast_errors(forecast_df),
        output or new_folder(spark, "model"),
        "quality",
    )
    return forecast_df.drop("baseline")


def description_themes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign a theme and its keywords to each raw record with a description. Write the themes to `<output>/themes`."""
    data = DataFolder(spark, data_dir)
    output = output or new_folder(spark, "model")
    records_df = clean_categories(
        _filter_with_description(data.table("raw_events")), data.aliases("category")
    )
    result = discover_themes(
        records_df.select("arrival_no", "category", "description"), output
    )
    export_report(result.themes, output, "themes")
    return result.records
