"""Store intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import re
import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from riskloom.storage import files, parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave that setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_path = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_path and not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_path or tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/{label}-{uuid4().hex}"


def empty_folder(spark: SparkSession, path: str | None, label: str) -> str:
    """Return a folder for tables that must start empty: `path`, which must contain no data, or a new path by default."""
    if path and files.exists(spark, path) and files.size_in_bytes(spark, path):
        raise FileExistsError(f"{path} is not empty")
    return path or new_folder(spark, label)


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(
    frame: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a DataFrame like `checkpointed`, but as Parquet for smaller files, size statistics and column pruning."""
    return parquet.write_table(
        frame, new_folder(frame.sparkSession, label), partition_by
    )
