"""Helpers for training, applying and evaluating binary classifiers."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.storage.workspace import checkpointed


def feature_vector(*features: Column) -> Column:
    """Assemble numeric expressions into a Spark ML vector column."""
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def train_binary_classifier(
    train_df: DataFrame, label_col: str, output_dir: str
) -> LogisticRegressionModel | None:
    """Fit a logistic regression on `features` and a boolean label, and save it to `<output_dir>/model`.

    Returns the saved model, or None if there is no training data.
    """
    train_df = checkpointed(
        train_df.select("features", F.col(label_col).cast("double").alias("label"))
    )
    if train_df.isEmpty():
        return None
    LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(
        train_df
    ).write().overwrite().save(f"{output_dir}/model")
    return LogisticRegressionModel.load(f"{output_dir}/model")


def with_probability(
    df: DataFrame, model: LogisticRegressionModel | None, output_col: str
) -> DataFrame:
    """Replace `features` with the positive-class probability, which is null if `model` is None."""
    passthrough_cols = df.drop("features").columns
    if model is None:
        return df.select(
            *passthrough_cols, F.lit(None).cast("double").alias(output_col)
        )
    return model.transform(df).select(
        *passthrough_cols, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def evaluate_roc_auc(
    predictions_df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the number of `examples` that have a label and a probability, and their `area_under_roc`."""
    eval_df = predictions_df.select(
        F.col(label_col).cast("double"), probability_col
    ).dropna()
    num_examples, num_classes = eval_df.agg(
        F.count("*"), F.count_distinct(label_col)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        labelCol=label_col, rawPredictionCol=probability_col
    )
    auc = evaluator.evaluate(eval_df) if num_classes == 2 else None
    return predictions_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(num_examples).cast("bigint").alias("examples"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
