"""Landing folder utilities for identifying files and restoring archived files.

A file is identified by its full path. Arrival order is by folder, then by the file name's numeric prefix,
if any, and then by file name.
"""

import re
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import get_shuffle_partitions
from riskloom.storage import files

FILE_COLUMNS = ("folder", "file_id", "file_name")
_TASKS_PER_PARTITION = 4


def parse_file_path(path: Column) -> Column:
    """Parse a path into a sortable struct of `folder`, `file_id` (the file name's numeric prefix) and `file_name`."""
    decoded = F.url_decode(
        F.replace(F.regexp_replace(path, ":///", ":/"), F.lit("+"), F.lit("%2B"))
    )
    name = F.substring_index(decoded, "/", -1)
    return F.struct(
        F.left(decoded, F.length(decoded) - F.length(name) - 1).alias("folder"),
        F.regexp_substr(name, F.lit("^-?[0-9]+")).try_cast("bigint").alias("file_id"),
        name.alias("file_name"),
    )


def listed_files(scan: DataFrame) -> DataFrame:
    """Return every input `file` of a scan, including empty files, which Spark lists but never opens."""
    paths = scan.sparkSession.createDataFrame(
        pa.table({"path": pa.array(files.get_input_files(scan), pa.string())})
    )
    return paths.select(parse_file_path(F.col("path")).alias("file"))


def coalesce_small_files(whole_files: DataFrame) -> DataFrame:
    """Coalesce a scan of small files to a few tasks per shuffle partition, just enough to balance the load.

    Spark assigns only about 30 files to a task however small they are, and each task writes its own output files.
    """
    return whole_files.coalesce(
        _TASKS_PER_PARTITION * get_shuffle_partitions(whole_files.sparkSession)
    )


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style folder URI to an Arrow file system and path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", folder)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def restore_files(archive: DataFrame, folder: str, extension: str) -> str:
    """Write each `content` value of an archive table, byte for byte, to `<folder>/<file_id>.<extension>`.

    Executors write each file to a temporary path and rename it once complete, so task retries are idempotent
    and a stream watching the folder never sees a partial file. Returns the folder.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(folder)
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                temp_path = f"{root}/_draft-{uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                if "/" in file_id.as_py():
                    file_system.create_dir(f"{root}/{file_id}".rpartition("/")[0])
                file_system.move(temp_path, f"{root}/{file_id}.{extension}")
            yield batch.select(["file_id"])

    files.make_folder(archive.sparkSession, folder)
    contents = archive.select(F.col("file_id").cast("string"), "content")
    contents.mapInArrow(write_files, "file_id string").write.format("noop").mode(
        "append"
    ).save()
    return folder


def copy_files(manifest: DataFrame) -> None:
    """Copy each file from `origin` to `target` on the executors, streaming its bytes unchanged."""

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (source_fs, source), (target_fs, target) = resolve_filesystem(
                    row["origin"]
                ), resolve_filesystem(row["target"])
                target_fs.create_dir(target.rpartition("/")[0])
                fs.copy_files(source, target, source_fs, target_fs)
            yield batch

    paths = manifest.select("origin", "target").repartition(
        get_shuffle_partitions(manifest.sparkSession)
    )
    paths.mapInArrow(copy_partition, paths.schema).write.format("noop").mode(
        "append"
    ).save()
