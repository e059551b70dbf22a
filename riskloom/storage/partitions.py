"""A partitioned table with atomic partition overwrites."""

import json
from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from riskloom.storage import files, parquet


class PartitionedTable:
    """A table where each write creates a version folder, then commits a manifest mapping partitions to versions.

    Overwrites are keyed on the first partition column, whose values must need no escaping in folder names (e.g. dates).
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str]
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._manifests = f"{path}/_manifests"

    def replace(
        self, df: DataFrame, covered: Iterable[object] | None = None
    ) -> DataFrame:
        """Overwrite the `covered` partitions (default: all), clearing any absent from `df`, and return the table.

        Rows are rebalanced first, so a small partition produces one file and a very large one is split across tasks.
        """
        version = f"_version={uuid4().hex}"
        prefix = f"{self.partition_by[0]}="
        parquet.write_table(
            df.hint("rebalance", *self.partition_by),
            f"{self.path}/{version}",
            self.partition_by,
        )
        written = [
            name
            for name in files.entries(self.spark, f"{self.path}/{version}")
            if name.startswith(prefix)
        ]
        manifest_no, manifest = self._latest()
        replaced = (
            manifest["partitions"].keys()
            if covered is None
            else {f"{prefix}{value}" for value in covered}
        )
        retained = {
            name: stored_version
            for name, stored_version in manifest["partitions"].items()
            if name not in replaced
        }
        manifest = {
            "latest": version,
            "partitions": retained | dict.fromkeys(written, version),
        }
        files.write_marker(
            self.spark, f"{self._manifests}/{manifest_no + 1}", json.dumps(manifest)
        )
        return self.read()

    def read(self) -> DataFrame:
        """Read the partitions listed in the latest manifest."""
        manifest_no, manifest = self._latest()
        if not manifest_no:
            raise FileNotFoundError(f"{self.path} holds no finished version")
        schema = parquet.read_table_schema(
            self.spark, f"{self.path}/{manifest['latest']}"
        )
        partition_paths = [
            f"{self.path}/{version}/{name}"
            for name, version in manifest["partitions"].items()
        ]
        if not partition_paths:
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
            .select(*schema.names)
        )

    def _latest(self) -> tuple[int, dict]:
        manifest_no = max(
            files.list_entry_numbers(self.spark, self._manifests), default=0
        )
        if not manifest_no:
            return 0, {"partitions": {}}
        return manifest_no, json.loads(
            files.read_marker(self.spark, f"{self._manifests}/{manifest_no}")
        )
