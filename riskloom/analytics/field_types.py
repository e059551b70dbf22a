"""JSON type profiling to detect schema drift, such as numbers sent as strings and missing or new fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.schemas import RAW_FIELDS


def count_field_types(records: DataFrame) -> DataFrame:
    """Count `records` and `deliveries` per `origin`, `field` and `json_type`, from rows with a `delivery` and `types`.

    `types` is the map parsed with `functions.documents.AS_FIELD_TYPES`. A missing `known` field counts as `absent`.
    """
    missing = F.array_except(F.lit(list(RAW_FIELDS)), F.map_keys("types"))
    absent = F.map_from_arrays(
        missing, F.array_repeat(F.lit("absent"), F.size(missing))
    )
    fields = records.select(
        "origin",
        "delivery",
        F.explode(F.map_concat("types", absent)).alias("field", "json_type"),
    )
    return fields.groupBy(
        "origin", "field", "json_type", F.col("field").isin(*RAW_FIELDS).alias("known")
    ).agg(
        F.count("*").alias("records"), F.count_distinct("delivery").alias("deliveries")
    )
