"""Read event JSON files as raw string records.

A file contains either a single JSON array or one item per line. Large files of either format are split across tasks.
Items are parsed as variants because Spark's JSON reader rejects the entire array if any item is not an object.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.documents import (
    AS_RAW_RECORD,
    ItemReader,
    get_document_value,
    parse_document,
    allow_duplicate_keys,
)
from riskloom.functions.text import trim_to_null
from riskloom.operators.columns import evaluate_once
from riskloom.operators.ranking import with_running_total
from riskloom.session import limit_listing_parallelism
from riskloom.sources import pieces
from riskloom.sources.folders import parse_file_path, listed_files, coalesce_small_files
from riskloom.sources.pieces import LARGE_FILE_BYTES, CHUNK_KEY
from riskloom.storage.workspace import materialize_as_parquet

_OBJECT_END = "}"


class JsonScan(NamedTuple):
    """Records parsed from JSON array files, plus the unreadable files with the reason in `problem`."""

    records: DataFrame
    unreadable: DataFrame


def _is_not_array(text: Column) -> Column:
    return text.rlike(r"\A\s*+[^\[]")


def _with_array_items(df: DataFrame, text: Column, reading: ItemReader) -> DataFrame:
    """Parse `text` into an `items` column, which is null if the text is not a valid JSON array."""
    parsed = evaluate_once(
        df, document=parse_document(reading.prepare_text(text), "array<variant>")
    )
    return parsed.withColumn(
        "items", F.transform(get_document_value(F.col("document")), reading.read)
    )


def _extract_structural_chars(text: Column) -> Column:
    """Strip everything except brackets, braces and unescaped quotes."""
    return F.regexp_replace(text, r'(?s)\\.|[^\\"\[\]{}]++', "")


def _count_quotes(structural_chars: Column) -> Column:
    return F.regexp_count(structural_chars, F.lit('"'))


def _depth_change(structural_chars: Column, in_string: Column) -> Column:
    """Return the net nesting depth change outside strings. `in_string` is 1 if the input starts in a string, else 0."""
    brackets = F.regexp_replace(
        F.concat(F.repeat(F.lit('"'), in_string), structural_chars), '"[^"]*+"?', ""
    )
    return 2 * F.length(F.translate(brackets, "]}", "")) - F.length(brackets)


def _chunk_start_states(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's initial parser state (`depth`, `in_string`) and whether its file could be a JSON array."""
    structural_chars = F.col("marks")
    file_window = Window.partitionBy("file")
    chunk_stats = evaluate_once(
        chunks, marks=_extract_structural_chars(F.col("text"))
    ).select(
        *CHUNK_KEY,
        ((F.col("number") == 0) & _is_not_array(F.col("text"))).alias("no_array"),
        _count_quotes(structural_chars).alias("quotes"),
        F.array(
            *(_depth_change(structural_chars, F.lit(state)) for state in (0, 1))
        ).alias("descents"),
    )
    depth_delta = F.get("descents", "in_string")
    is_balanced = (F.sum("quotes").over(file_window) % 2 == 0) & (
        F.sum(depth_delta).over(file_window) == 0
    )
    return chunk_stats.withColumn(
        "in_string", (pieces.sum_over_previous_chunks(F.col("quotes")) % 2).cast("int")
    ).withColumns(
        {
            "depth": pieces.sum_over_previous_chunks(depth_delta),
            "may_be_array": is_balanced & ~F.bool_or("no_array").over(file_window),
        }
    )


def _remaining_item_length() -> Column:
    """Return the number of leading characters in a chunk before the parser is back at the array's top level."""

    def advance_state(state: Column, fragment: Column) -> Column:
        structural_chars = _extract_structural_chars(fragment)
        in_string = state["in_string"]
        next_state = F.struct(
            (state["length"] + F.length(fragment)).alias("length"),
            ((in_string + _count_quotes(structural_chars)) % 2).alias("in_string"),
            (state["depth"] + _depth_change(structural_chars, in_string)).alias(
                "depth"
            ),
        )
        return F.when((in_string == 0) & (state["depth"] == 1), state).otherwise(
            next_state
        )

    initial_state = F.struct(F.lit(0).alias("length"), "in_string", "depth")
    return F.when(
        F.col("number") > 0,
        F.aggregate(F.split("text", r"(?<=\})"), initial_state, advance_state)[
            "length"
        ],
    ).otherwise(0)


def _parse_large_files(fragments: DataFrame, reading: ItemReader) -> DataFrame:
    """Parse each chunk as a standalone JSON array. A file is valid if and only if all of its chunks are."""
    chunks = pieces.assemble_chunks(fragments, _OBJECT_END)
    states = materialize_as_parquet(_chunk_start_states(chunks), "json-states")
    chunks = pieces.realign_chunks(
        chunks.join(states.filter("may_be_array"), CHUNK_KEY), _remaining_item_length()
    )
    is_continuation = F.col("number") > 0
    array_text = F.concat_ws(
        "", F.when(is_continuation, "[0"), "text", F.when(~F.col("is_last"), "]")
    )
    chunk_items = F.filter(
        "items", lambda _, index: (index > 0) | ~is_continuation
    ).alias("items")
    parsed = materialize_as_parquet(
        _with_array_items(chunks, array_text, reading).select(*CHUNK_KEY, chunk_items),
        "json-pieces",
    )
    item_offsets = parsed.select(
        *CHUNK_KEY, F.array_size("items").alias("count")
    ).select(
        *CHUNK_KEY,
        pieces.sum_over_previous_chunks(F.col("count")).alias("earlier_items"),
        F.bool_and(F.isnotnull("count"))
        .over(Window.partitionBy("file"))
        .alias("is_sound"),
    )
    item_offsets = materialize_as_parquet(
        item_offsets.filter("is_sound"), "item-counts"
    )
    valid_chunks = parsed.join(item_offsets, CHUNK_KEY).select(
        "file", "items", "earlier_items"
    )
    return valid_chunks.unionByName(
        states.filter("no_array").select("file", "no_array"), allowMissingColumns=True
    )


def read_json_files(
    spark: SparkSession,
    path: str,
    large_file_bytes: int = LARGE_FILE_BYTES,
    reading: ItemReader = AS_RAW_RECORD,
) -> JsonScan:
    """Read the objects in JSON array files, adding `folder`, `file_id`, `file_name` and `record_pos`.

    Non-object items are skipped but still count toward `record_pos`. An unreadable file produces no records and is
    reported as `not_array` if it starts with anything other than `[`, or otherwise as `malformed` (including empty files).
    `large_file_bytes` only affects how the work is distributed, not the result.
    """
    with limit_listing_parallelism(spark):
        texts = pieces.read_texts(spark.read, path, _OBJECT_END, large_file_bytes)
        text = F.col("text")
    with allow_duplicate_keys(spark):
        parsed = _with_array_items(
            coalesce_small_files(texts.ordinary), text, reading
        ).withColumn("no_array", _is_not_array(text))
        parsed = materialize_as_parquet(
            parsed.select("file", "items", "no_array"), "json-files"
        )
        parsed = parsed.withColumn("earlier_items", F.lit(0).cast("bigint"))
        if not texts.fragments.isEmpty():
            parsed = parsed.unionByName(_parse_large_files(texts.fragments, reading))

    items = parsed.select(
        "file", "earlier_items", F.posexplode("items").alias("index", "record")
    )
    record_pos = (F.col("earlier_items") + F.col("index") + 1).alias("record_pos")
    file_status = (
        parsed.unionByName(listed_files(texts.ordinary), allowMissingColumns=True)
        .groupBy("file")
        .agg(
            F.count("items").alias("sound_pieces"),
            F.when(F.bool_or("no_array"), "not_array")
            .otherwise("malformed")
            .alias("problem"),
        )
    )
    return JsonScan(
        items.filter(F.isnotnull("record")).select("file.*", record_pos, "record.*"),
        file_status.filter(F.col("sound_pieces") == 0).select("file.*", "problem"),
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files of any size into records like `read_json_files`, using the line number as `record_pos`.

    Blank lines are skipped. Any other line that is not a JSON object produces an all-null record that fails validation.
    """
    lines = (
        spark.read.schema("value string")
        .text(path, lineSep="\n")
        .select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("line_id"),
            "value",
        )
    )
    parsed = evaluate_once(
        lines,
        line=parse_document(AS_RAW_RECORD.prepare_text(F.col("value")), "variant"),
    )
    record = AS_RAW_RECORD.read(get_document_value(F.col("line")))
    is_blank = trim_to_null("value").isNull()
    parsed = parsed.withColumns({"record": record, "is_blank": is_blank}).drop(
        "value", "line"
    )
    with allow_duplicate_keys(spark):
        numbered = with_running_total(
            parsed,
            ["file_path"],
            ["file_block_start", "line_id"],
            F.lit(1),
            "record_pos",
        )
    records = numbered.filter("NOT is_blank").withColumn(
        "file", parse_file_path(F.col("file_path"))
    )
    return records.select("file.*", "record_pos", "record.*")
