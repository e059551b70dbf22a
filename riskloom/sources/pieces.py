"""Split large files into record-aligned chunks so the same parser can handle files of any size.

Each chunk has a `file`, a zero-based `number`, an `is_last` flag and its `text`. A small file is a single chunk and is
parsed without a shuffle. A large file is read in parallel as fragments, which are assembled into chunks in the only
shuffle of its text. The format-specific reader then determines how much of each chunk continues an earlier record.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from riskloom.sources.folders import parse_file_path
from riskloom.storage.workspace import materialize_as_parquet

LARGE_FILE_BYTES = 32 << 20
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
CHUNK_KEY = ["file", "number"]
_FRAGMENT_BITS = 12


class FileTexts(NamedTuple):
    """File contents: one row per small file (`ordinary`) and per delimited fragment of a large file (`fragments`)."""

    ordinary: DataFrame
    fragments: DataFrame


def file_window() -> WindowSpec:
    """Return a window over each file's chunks in order. Drop the chunk text before use to avoid shuffling it."""
    return Window.partitionBy("file").orderBy("number")


def sum_over_previous_chunks(value: Column) -> Column:
    """Sum `value` over the preceding chunks of the same file."""
    return F.sum(value).over(file_window()) - value


def read_texts(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    separator: str,
    large_file_bytes: int,
) -> FileTexts:
    """Read small files under `path` whole and large files as fragments. Only one of the two scans opens each file."""

    def scan_files(whole_text: bool) -> DataFrame:
        size = F.col("_metadata.file_size")
        texts = reader.schema("value string").text(
            path, wholetext=whole_text, lineSep=separator
        )
        return texts.filter(
            size <= large_file_bytes if whole_text else size > large_file_bytes
        ).select(
            parse_file_path(F.col("_metadata.file_path")).alias("file"),
            size.alias("file_size"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("text"),
        )

    return FileTexts(scan_files(whole_text=True), scan_files(whole_text=False))


def archived_texts(
    archive: DataFrame, separator: str, large_file_bytes: int
) -> FileTexts:
    """Read files archived as table rows (`schemas.ARCHIVED_FILE_SCHEMA`) into the same format as `read_texts`."""
    texts = archive.select(
        F.struct(F.lit("").alias("folder"), "file_id", "file_name").alias("file"),
        F.octet_length("content").alias("file_size"),
        F.lit(0).alias("split_start"),
        F.col("content").alias("text"),
    )
    is_large = F.col("file_size") > large_file_bytes
    fragment = F.explode(F.split("text", rf"\Q{separator}\E"))
    return FileTexts(
        texts.filter(~is_large), texts.filter(is_large).withColumn("text", fragment)
    )


def assemble_chunks(fragments: DataFrame, separator: str) -> DataFrame:
    """Assemble chunks that concatenate to the exact file contents. `fragments` must still be in read order."""
    numbered = fragments.withColumn("place", F.monotonically_increasing_id())
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "text")))["text"], separator
    ).alias("text")
    start = F.struct(
        "split_start", F.shiftright("place", _FRAGMENT_BITS).alias("block")
    ).alias("start")
    chunks = materialize_as_parquet(
        numbered.groupBy("file", "file_size", start).agg(text), "pieces"
    )

    # Spark's reader strips the BOM (3 bytes) and a trailing separator (1 byte). Infer from the file size which to restore.
    by_file = Window.partitionBy("file")
    positions = chunks.select(
        "file", "file_size", "start", F.octet_length("text").alias("size")
    ).select(
        "file",
        "start",
        (F.row_number().over(by_file.orderBy("start")) - 1).alias("number"),
        (F.col("start") == F.max("start").over(by_file)).alias("is_last"),
        (F.col("file_size") + 1 - F.sum(F.col("size") + 1).over(by_file)).alias(
            "dropped"
        ),
    )
    prefix = F.when(
        (F.col("number") == 0) & F.col("dropped").isin(3, 4), BYTE_ORDER_MARK
    )
    suffix = F.when(~F.col("is_last") | F.col("dropped").isin(1, 4), separator)
    indexed_chunks = chunks.join(
        materialize_as_parquet(positions, "piece-places"), ["file", "start"]
    )
    return indexed_chunks.select(
        *CHUNK_KEY, "is_last", F.concat_ws("", prefix, "text", suffix).alias("text")
    )


def realign_chunks(chunks: DataFrame, head_length: Column) -> DataFrame:
    """Move each chunk's first `head_length` characters to the end of the nearest earlier chunk that retains text."""
    chunks = chunks.withColumn("cut", head_length)
    is_retained = (F.col("cut") == 0) | (F.col("cut") < F.length("text"))
    heads = chunks.select(
        *CHUNK_KEY,
        "is_last",
        is_retained.alias("remains"),
        F.left("text", "cut").alias("head"),
    )
    target_chunk_no = F.max(F.when(F.col("remains"), F.col("number"))).over(
        file_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    tail = F.array_join(
        F.sort_array(F.collect_list(F.struct("origin", "head")))["head"], ""
    )
    tails = (
        heads.withColumns({"origin": F.col("number"), "number": target_chunk_no})
        .filter(F.col("head") != "")
        .groupBy(CHUNK_KEY)
        .agg(
            tail.alias("tail"),
            F.bool_or(F.col("is_last") & ~F.col("remains")).alias("reaches_end"),
        )
    )
    return (
        chunks.filter(is_retained)
        .join(materialize_as_parquet(tails, "piece-tails"), CHUNK_KEY, "left")
        .select(
            *CHUNK_KEY,
            F.coalesce("reaches_end", "is_last").alias("is_last"),
            F.concat_ws("", F.substr("text", F.col("cut") + 1), "tail").alias("text"),
        )
    )
