"""Parquet tables that use a schema file as a commit marker.

A table is committed once its schema file exists. The file is written last, so readers never see partial output
from an interrupted job. It also allows an empty table to be read with the correct schema.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.storage import files

_SCHEMA_FILE = "_schema.json"


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the table's commit marker exists."""
    return files.exists(spark, f"{path}/{_SCHEMA_FILE}")


def read_table_schema(spark: SparkSession, path: str) -> StructType:
    """Read the schema that a committed table was written with."""
    return StructType.fromJson(
        json.loads(files.read_marker(spark, f"{path}/{_SCHEMA_FILE}"))
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed table, preserving its original column order and types."""
    schema = read_table_schema(spark, path)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*(f"`{name.replace('`', '``')}`" for name in schema.names))
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    page_rows: int | None = None,
) -> DataFrame:
    """Write and commit a new table, overwriting any uncommitted output, and read it back.

    Readers can skip entire Parquet pages, so a small `page_rows` makes lookups in a sorted table cheap.
    """
    spark = df.sparkSession
    if is_committed(spark, path):
        raise FileExistsError(f"{path} already holds a finished table")
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if page_rows:
        writer = writer.option("parquet.page.row.count.limit", page_rows)
    writer.partitionBy(*partition_by).parquet(path)
    files.write_marker(spark, f"{path}/{_SCHEMA_FILE}", df.schema.json())
    return read_table(spark, path)
