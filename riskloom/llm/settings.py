"""Production settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.corpus import doc_id, join_findings, select_keyed_texts
from riskloom.llm.mixing import (
    OTHER,
    Recipe,
    sample_mixture,
    compute_uniform_weights,
    build_token_inventory,
)
from riskloom.llm.toxicity import ToxicityModel, train_toxicity_model
from riskloom.llm.url_filter import ALLOW, BLOCK, ListRule

URL_LIST = (
    ListRule(ALLOW, "com", "/"),
    ListRule(BLOCK, "example.com", "/en/"),
    ListRule(ALLOW, "www.example.com", "/en/"),
    ListRule(BLOCK, "net", "/es/"),
    ListRule(BLOCK, "net", "/fr/"),
)

TOXICITY_THRESHOLD = 0.3

# Documents have no domain label, so token count is used as a proxy.
ARTICLE_TOKENS, LONG_FORM_TOKENS = 100, 2000
DOMAIN_WEIGHTS = {"post": 0.1, "article": 0.7, "long_form": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.18, "fr": 0.18, "es": 0.18, OTHER: 0.01}
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`, based on the CRC-32 of its ID as a string. Null IDs match no fold."""
    return (F.crc32(doc_id().cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def label_is_held_out() -> Column:
    """Return whether a document's label is held out for evaluating the toxicity model."""
    return in_fold(4, 2)


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding held-out documents. Non-toxic labels are used only to estimate the prior."""
    labels = labels.select(doc_id().alias("doc_id"), F.col("toxic").cast("int")).filter(
        ~label_is_held_out()
    )
    train_docs = select_keyed_texts(docs).filter(~label_is_held_out())
    positives = join_findings(
        train_docs, labels.filter("toxic = 1"), "semi", ["doc_id"]
    )
    (prior,) = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()
    return train_toxicity_model(positives, train_docs, prior or 0.0)


def sample_balanced_mixture(docs: DataFrame) -> DataFrame:
    """Resample to the same token count using the domain and language weights, with equal source weights per language."""
    inventory = build_token_inventory(docs, "lang", "source")
    n_tokens = F.col("n_tokens")
    domain = (
        F.when(n_tokens < ARTICLE_TOKENS, "post")
        .when(n_tokens < LONG_FORM_TOKENS, "article")
        .otherwise("long_form")
    )
    levels = {
        "domain": DOMAIN_WEIGHTS,
        "lang": LANGUAGE_WEIGHTS,
        "source": compute_uniform_weights(inventory, "source"),
    }
    return sample_mixture(
        inventory.withColumn("domain", domain), Recipe(levels, max_epochs=MAX_EPOCHS)
    )
