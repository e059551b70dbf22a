"""Five-stage pipeline that builds a training mixture from raw documents. Each stage reads the previous stage's output.

A stage takes a Spark session, the documents and the data directory containing the `labels` and `benchmark` tables.
All input columns are passed through, regardless of name. Null text is treated as empty but remains null, nulls in
other columns are treated as ordinary values, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import settings
from riskloom.llm.corpus import text_or_empty
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.mixing import join_sampled_documents
from riskloom.llm.secrets import corpus_samples, redact_secrets, train_randomness_model
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.toxicity import drop_toxic
from riskloom.storage.workspace import materialize_as_parquet


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on confirmed toxic examples. Keep all if none are labeled toxic."""
    model = settings.build_toxicity_model(
        docs, settings.read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, settings.TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id from each group of near-duplicates, exact duplicates or empty texts."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, settings.read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and adjust `n_chars` by the change in text length. No rows are dropped."""
    length = F.length(text_or_empty())
    model = train_randomness_model(corpus_samples(docs))
    redacted = redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - length), model
    )
    return redacted.withColumn("n_chars", F.col("n_chars") + length)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document with its `draw`, once per epoch that samples it. Documents with no words are excluded."""
    return join_sampled_documents(docs, settings.sample_balanced_mixture(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mixture from the `documents` table, materializing each stage's output as Parquet."""
    docs = settings.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
