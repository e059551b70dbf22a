"""File listing and marker file helpers, built on the same Hadoop FileSystem API that Spark uses."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def entries(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder, or return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_input_files(df: DataFrame) -> list[str]:
    """Fetch `inputFiles` in one JVM call instead of one per file. Joining on spaces is safe because URIs have none."""
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    return string_utils.join(" ", df._jdf.inputFiles()).split()


def list_entry_numbers(spark: SparkSession, folder: str, prefix: str = "") -> list[int]:
    """Return the number `n` of each folder entry named `<prefix><n>`, in ascending order."""
    suffixes = (
        name.removeprefix(prefix)
        for name in entries(spark, folder)
        if name.startswith(prefix)
    )
    return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a marker file as text."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a marker file atomically. An existing marker is never overwritten."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"another writer has already created {path}")
