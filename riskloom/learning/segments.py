"""Cluster companies by the category distribution of their events."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import trim_whitespace
from riskloom.operators.scoring import filter_named_records
from riskloom.storage.workspace import checkpointed

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


class Segmentation(NamedTuple):
    """Each company's `segment` and `distance` to its centroid, and each segment's size and centroid (`mean_mix`)."""

    companies: DataFrame
    segments: DataFrame


def _with_segment(distributions_df: DataFrame, segment_count: int) -> DataFrame:
    if distributions_df.isEmpty():
        return distributions_df.withColumn("segment", F.lit(0))
    features_df = distributions_df.withColumn("features", array_to_vector(F.col("mix")))
    models = [
        KMeans(k=segment_count, seed=seed, tol=0.01, predictionCol="segment").fit(
            features_df
        )
        for seed in SEEDS
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def segment_companies(
    records_df: DataFrame, categories: Sequence[str], segment_count: int = 6
) -> Segmentation:
    """Cluster companies by their share of records in each of `categories`. Records in other categories are ignored."""
    category = F.col("category")
    category_indices = range(len(categories))
    shares = F.array(
        *(F.count_if(category == name) / F.count("*") for name in categories)
    ).cast("array<double>")
    distributions_df = checkpointed(
        filter_named_records(records_df)
        .withColumn("category", trim_whitespace("category"))
        .filter(category.isin(list(categories)))
        .groupBy("company_name")
        .agg(F.count("*").alias("event_count"), shares.alias("mix"))
    )
    clustered_df = _with_segment(distributions_df, segment_count)
    centroid = F.map_from_arrays(
        F.lit(list(categories)),
        F.array(*(F.avg(F.get("mix", i)) for i in category_indices)),
    )
    segment_aggs = (F.count("*").alias("companies"), centroid.alias("mean_mix"))
    segments_df = checkpointed(clustered_df.groupBy("segment").agg(*segment_aggs))
    squared_diffs = (
        (F.get("mix", i) - F.col("mean_mix")[categories[i]]) ** 2
        for i in category_indices
    )
    companies_df = clustered_df.join(F.broadcast(segments_df), "segment").select(
        "company_name",
        "event_count",
        "segment",
        F.sqrt(sum(squared_diffs, F.lit(0.0))).alias("distance"),
    )
    return Segmentation(companies_df, segments_df)
