"""Discover recurring themes in event descriptions using spherical k-means on weighted word vectors.

Most words in a report are attribution, places and figures, and clustering on them would group reports by style.
Words are therefore weighted by how informative they are about the category. None is dropped, so every text gets a theme.

Spark ML's k-means samples its initial centroids per partition. This implementation picks the best of several
initializations on a hash-based sample and sums centroids in fixed point, so the themes are independent of partitioning.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import extract_alpha_words
from riskloom.storage.exports import export_report
from riskloom.storage.workspace import materialize_as_parquet

WORD_BUCKETS = 1 << 17
WORDS_PER_LABEL = 5
# Smoothing pseudo-count: a word that occurs in this many records has a shrinkage factor of 0.5.
_SHRINKAGE_COUNT = 20
# Weight of a word's IDF relative to its KL divergence from the overall category distribution.
_RARITY_WEIGHT = 0.02
_INIT_ITERATIONS = 6
_FIXED_POINT_SCALE = 1 << 20


class Themes(NamedTuple):
    """Records with their `theme` and `theme_words`, and themes with their size and most frequent category."""

    records: DataFrame
    themes: DataFrame


class _Vocabulary(NamedTuple):
    """The word hash `buckets` in use, in ascending order, and their weights."""

    buckets: np.ndarray
    weights: np.ndarray


class _SparseUnitVectors:
    """Lists of word hash buckets, represented as L2-normalized sparse vectors."""

    def __init__(self, bucket_lists: pa.Array, vocabulary: _Vocabulary) -> None:
        self.count = len(bucket_lists)
        self.width = len(vocabulary.buckets)
        self.rows = np.repeat(
            np.arange(self.count), pc.list_value_length(bucket_lists).to_numpy()
        )
        self.columns = np.searchsorted(
            vocabulary.buckets, pc.list_flatten(bucket_lists).to_numpy()
        )
        weights = vocabulary.weights[self.columns]
        self.values = weights / np.sqrt(np.bincount(self.rows, weights**2))[self.rows]

    def closeness(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity between each centroid and each vector."""
        return np.array(
            [
                np.bincount(self.rows, self.values * centroid[self.columns], self.count)
                for centroid in centroids
            ]
        )

    def point(self, row: int) -> np.ndarray:
        row_slice = slice(*np.searchsorted(self.rows, [row, row + 1]))
        return np.bincount(self.columns[row_slice], self.values[row_slice], self.width)

    def sums(self, centroids: np.ndarray) -> np.ndarray:
        """Assign each vector to its nearest centroid and return the fixed-point sum of each cluster."""
        cells = (
            self.closeness(centroids).argmax(axis=0)[self.rows] * self.width
            + self.columns
        )
        return np.bincount(
            cells, np.rint(self.values * _FIXED_POINT_SCALE), centroids.size
        ).reshape(centroids.shape)


def _update_centroids(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.where(norms > 0, sums / np.maximum(norms, 1), centroids)


def _bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(WORD_BUCKETS))


def _build_weighted_vocabulary(tokenized: DataFrame) -> _Vocabulary:
    """Weight each bucket. Categories are canonical, so the collected counts are bounded by buckets x alias table size."""
    counts = (
        tokenized.select("category", F.explode("wording").alias("bucket"))
        .groupBy("bucket", "category")
        .count()
    )
    table = (
        counts.fillna("")
        .toArrow()
        .to_pandas()
        .pivot(index="bucket", columns="category", values="count")
        .fillna(0)
    )
    doc_freq = table.to_numpy().sum(axis=1)
    labelled = table.drop(columns="", errors="ignore").to_numpy()
    prior = labelled.sum(axis=0) / max(labelled.sum(), 1)
    posterior = (labelled + _SHRINKAGE_COUNT * prior) / (
        labelled.sum(axis=1, keepdims=True) + _SHRINKAGE_COUNT
    )
    idf = (
        np.log1p(doc_freq.max(initial=0) / doc_freq)
        * doc_freq
        / (doc_freq + _SHRINKAGE_COUNT)
    )
    kl_divergence = (posterior * np.log(posterior / prior)).sum(axis=1)
    return _Vocabulary(table.index.to_numpy(), kl_divergence + _RARITY_WEIGHT * idf)


def _init_centroids(
    sample: _SparseUnitVectors, theme_count: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize centroids with k-means++ and refine them on the sample."""
    seeds, distances = [], np.ones(sample.count)
    while len(seeds) < theme_count and distances.max() > 1e-9:
        seeds.append(
            sample.point(rng.choice(sample.count, p=distances / distances.sum()))
        )
        distances = np.clip(1 - sample.closeness(seeds[-1:])[0], 0, distances)
    centroids = np.array(seeds)
    for _ in range(_INIT_ITERATIONS):
        centroids = _update_centroids(centroids, sample.sums(centroids))
    return centroids


def _run_kmeans_step(
    bucket_lists: DataFrame, vocabulary: _Vocabulary, centroids: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration over all bucket lists and return the updated centroids."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (
                _SparseUnitVectors(batch["wording"], vocabulary).sums(centroids)
                for batch in batches
            ),
            0 * centroids,
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(sums), "total": sums[sums != 0].astype(np.int64)}
        )

    sums = (
        bucket_lists.mapInArrow(compute_partial_sums, "cell bigint, total bigint")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    cells, totals = (column.to_numpy() for column in sums.columns)
    return _update_centroids(
        centroids, np.bincount(cells, totals, centroids.size).reshape(centroids.shape)
    )


def _build_theme_labels(
    tokenized: DataFrame, vocabulary: _Vocabulary, centroids: np.ndarray
) -> list[str]:
    """Label each theme with the most frequent word in each of its centroid's top buckets, excluding stop words."""
    word_counts = (
        tokenized.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    most_frequent_word = F.min_by("word", F.struct(-F.col("count"), "word"))
    bucket_words = dict(
        word_counts.groupBy(_bucket(F.col("word"))).agg(most_frequent_word).collect()
    )
    bucket_words = [bucket_words[bucket] for bucket in vocabulary.buckets]
    stop_words = set(StopWordsRemover.loadDefaultStopWords("english"))

    def build_label(weights: np.ndarray) -> str:
        top_indices = np.argsort(-weights, kind="stable")[:WORDS_PER_LABEL]
        return " ".join(
            bucket_words[i] for i in top_indices if weights[i] > weights.max() / 4
        )

    return [
        build_label(weights)
        for weights in centroids * [word not in stop_words for word in bucket_words]
    ]


def _with_theme(
    tokenized: DataFrame, vocabulary: _Vocabulary, centroids: np.ndarray
) -> DataFrame:
    def assign_themes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = (
                _SparseUnitVectors(batch["wording"], vocabulary)
                .closeness(centroids)
                .argmax(axis=0)
            )
            yield batch.append_column("theme", pa.array(nearest, pa.int32()))

    records = tokenized.drop("words")
    clustered = records.mapInArrow(
        assign_themes, records.withColumn("theme", F.lit(None).cast("int")).schema
    )
    clustered = clustered.withColumn(
        "theme", F.when(F.size("wording") > 0, F.col("theme"))
    )
    return clustered.withColumn(
        "theme_words",
        F.get(F.lit(_build_theme_labels(tokenized, vocabulary, centroids)), "theme"),
    )


def discover_themes(
    records: DataFrame,
    output: str,
    theme_count: int = 60,
    init_count: int = 4,
    init_sample_size: int = 3000,
    iterations: int = 3,
    seed: int = 1,
) -> Themes:
    """Cluster records with a `description` and a canonical or null `category`. Only those without words get no theme.

    Bucket lists are deduplicated, so duplicates neither add work nor bias a centroid. The best of `init_count`
    initializations on `init_sample_size` lists is refined in `iterations` passes over all of them. Each bucket's weight
    and centroid coordinates are written to `<output>/model`.
    """
    tokenized = records.withColumn(
        "words", F.array_distinct(extract_alpha_words("description"))
    ).drop("description")
    word_buckets = F.sort_array(F.array_distinct(F.transform("words", _bucket)))
    tokenized = materialize_as_parquet(
        tokenized.withColumn("wording", word_buckets), "words"
    )
    vocabulary = _build_weighted_vocabulary(tokenized)
    if len(vocabulary.buckets):
        bucket_lists = materialize_as_parquet(
            tokenized.select("wording").where(F.size("wording") > 0).distinct(),
            "wordings",
        )
        sample = (
            bucket_lists.orderBy(F.xxhash64("wording"), "wording")
            .limit(init_sample_size)
            .toArrow()["wording"]
        )
        sample, rng = _SparseUnitVectors(sample, vocabulary), np.random.default_rng(
            seed
        )
        candidates = (
            _init_centroids(sample, theme_count, rng) for _ in range(init_count)
        )
        centroids = max(
            candidates,
            key=lambda candidate: sample.closeness(candidate).max(axis=0).sum(),
        )
        for _ in range(iterations):
            centroids = _run_kmeans_step(bucket_lists, vocabulary, centroids)
        model = pa.table(
            {
                "bucket": vocabulary.buckets,
                "weight": vocabulary.weights,
                "centres": list(centroids.T),
            }
        )
        export_report(records.sparkSession.createDataFrame(model), output, "model")
        clustered = _with_theme(tokenized, vocabulary, centroids)
    else:
        clustered = tokenized.withColumns(
            {
                "theme": F.lit(None).cast("int"),
                "theme_words": F.lit(None).cast("string"),
            }
        )
    clustered = materialize_as_parquet(clustered.drop("words", "wording"), "themed")
    themes = (
        clustered.where(F.isnotnull("theme"))
        .groupBy("theme", "theme_words")
        .agg(
            F.count("*").alias("records"),
            F.mode("category", deterministic=True).alias("main_category"),
        )
    )
    return Themes(clustered, themes)
