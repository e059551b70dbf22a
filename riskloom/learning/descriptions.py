"""Predict an event's category or severity from its description.

Both models use naive Bayes on hashed word features, which trains in one aggregation and keeps the model size
independent of the data volume.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.text import extract_alpha_words
from riskloom.operators.columns import collect_distinct_values
from riskloom.storage import files

NUM_HASH_FEATURES = 1 << 16


def _with_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(
        df.withColumn("words", extract_alpha_words("description"))
    )


@dataclass(frozen=True)
class DescriptionClassifier:
    """A trained model and the sorted `classes` that its label indices map to."""

    classes: list[str] | list[int]
    model: NaiveBayesModel

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> DescriptionClassifier:
        """Load the classifier from `<output_dir>/model`."""
        classes = json.loads(
            files.read_marker(spark, f"{output_dir}/model/classes.json")
        )
        return cls(classes, NaiveBayesModel.load(f"{output_dir}/model"))

    def save(self, spark: SparkSession, output_dir: str) -> None:
        """Save the classifier to `<output_dir>/model`, overwriting any existing model."""
        self.model.write().overwrite().save(f"{output_dir}/model")
        files.write_marker(
            spark, f"{output_dir}/model/classes.json", json.dumps(self.classes)
        )

    def with_chances(self, df: DataFrame) -> DataFrame:
        """Add `chances`, the array of class probabilities predicted from each record's description."""
        predictions_df = self.model.transform(_with_features(df))
        return predictions_df.select(
            *df.columns, vector_to_array(F.col("probability")).alias("chances")
        )


def train_classifier(
    train_df: DataFrame, label_col: str, output_dir: str
) -> DescriptionClassifier | None:
    """Train a classifier to predict `label_col` from `description`, and save it to `<output_dir>/model`.

    Labels must be non-null. Returns the saved classifier, or None if there is no training data.
    """
    classes = collect_distinct_values(train_df, label_col)
    if not classes:
        return None
    indexed_df = train_df.select(
        "description",
        (F.array_position(F.lit(classes), F.col(label_col)) - 1.0).alias("label"),
    )
    classifier = DescriptionClassifier(
        classes, NaiveBayes(smoothing=0.1).fit(_with_features(indexed_df))
    )
    classifier.save(train_df.sparkSession, output_dir)
    return DescriptionClassifier.load(train_df.sparkSession, output_dir)


def with_predicted_category(
    df: DataFrame, classifier: DescriptionClassifier | None
) -> DataFrame:
    """Add the most probable category as `predicted_category`, which is null if `classifier` is None."""
    if classifier is None:
        return df.withColumn("predicted_category", F.lit(None).cast("string"))
    argmax_position = F.array_position("chances", F.array_max("chances")).cast("int")
    prediction = F.element_at(F.lit(classifier.classes), argmax_position)
    return (
        classifier.with_chances(df)
        .withColumn("predicted_category", prediction)
        .drop("chances")
    )


def with_predicted_severity(
    df: DataFrame, classifier: DescriptionClassifier | None
) -> DataFrame:
    """Add `predicted_severity`, the posterior median, which minimizes absolute error. Null if `classifier` is None."""
    if classifier is None:
        return df.withColumn("predicted_severity", F.lit(None).cast("double"))
    cumulative_prob, candidates = F.lit(0.0), []
    for index, severity in enumerate(classifier.classes):
        cumulative_prob = cumulative_prob + F.get("chances", index)
        candidates.append(F.when(cumulative_prob >= 0.5, float(severity)))
    return (
        classifier.with_chances(df)
        .withColumn("predicted_severity", F.coalesce(*candidates))
        .drop("chances")
    )
