"""Read event CSV files as raw string records, and report schema drift and malformed quoting.

Spark's CSV reader maps all files by the column positions of one header, keeps no record number, and reads each file
in a single task when multiline fields are enabled. Headers vary between files, record order determines which duplicate
is kept, and some files are huge, so files are read as text chunks (see `pieces`) and split with a single regex.

A quote opens a quoted field only if the next unescaped (not doubled) quote also ends a field. Any other quote is a
literal character, so an unterminated quote never causes records to be lost.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.columns import evaluate_once
from riskloom.operators.validation import REJECTION_REASONS
from riskloom.schemas import RAW_FIELDS
from riskloom.session import limit_listing_parallelism
from riskloom.sources import pieces
from riskloom.sources.folders import listed_files, coalesce_small_files
from riskloom.sources.pieces import (
    BYTE_ORDER_MARK,
    LARGE_FILE_BYTES,
    CHUNK_KEY,
    FileTexts,
)
from riskloom.storage.workspace import materialize_as_parquet

LINE_END = "\n"

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CLOSING_QUOTE_PATTERN = r'"(?=,|\r?\n|\z)'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}{_CLOSING_QUOTE_PATTERN})?+[^,\n]*+'
_RECORD_PATTERN = rf"(?!\r?(?:\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_VALID_QUOTING_PATTERN = (
    rf'\A(?:[^"]++|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}{_CLOSING_QUOTE_PATTERN})*+\z'
)


def _extract_records(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def _extract_fields(record: Column) -> Column:
    """Split a record into fields, keeping their quotes and stripping the carriage return of a CRLF line ending."""
    line = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def _unquote_field(cell: Column) -> Column:
    """Unquote and unescape a field. Return null if it is empty, whether quoted or not."""
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.like('"%"'), unquoted)
        .otherwise(cell)
    )


def _quote_states(chunks: DataFrame) -> DataFrame:
    """Determine whether each chunk starts (`begins_inside`) and ends (`ends_inside`) within a quoted field.

    Each chunk is parsed from both initial states, unquoted and quoted, with a closing quote appended. A chunk either
    preserves, toggles or resets the state, so one row per chunk is enough to propagate it through the file.
    """
    text, quote = F.col("text"), F.lit('"')
    stays_open = [
        F.element_at(_extract_records(F.concat(F.lit(prefix), text, quote)), -1)
        != quote
        for prefix in ("", '"')
    ]
    closes_field = F.when(
        text.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"'),
        text.rlike(rf"\A{_QUOTED_CONTENT_PATTERN}{_CLOSING_QUOTE_PATTERN}"),
    )
    following_window = (
        Window.partitionBy("file")
        .orderBy(F.desc("number"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_window = pieces.file_window().rowsBetween(Window.unboundedPreceding, -1)
    from_unquoted, from_quoted = (
        (F.col("stays_open")[state] & F.col("is_closed")).cast("int")
        for state in (0, 1)
    )
    last_reset = F.last(
        F.when(from_unquoted == from_quoted, from_unquoted + F.col("flips")),
        ignorenulls=True,
    )
    return (
        chunks.select(
            *CHUNK_KEY,
            F.array(*stays_open).alias("stays_open"),
            closes_field.alias("closes"),
        )
        .withColumn(
            "is_closed",
            F.last("closes", ignorenulls=True).over(following_window).eqNullSafe(True),
        )
        .withColumn(
            "flips", F.count_if(from_unquoted > from_quoted).over(preceding_window)
        )
        .withColumn(
            "begins_inside",
            (F.zeroifnull(last_reset.over(preceding_window)) + F.col("flips")) % 2 == 1,
        )
        .withColumn(
            "ends_inside",
            F.lead("begins_inside", default=False).over(pieces.file_window()),
        )
        .select(*CHUNK_KEY, "begins_inside", "ends_inside")
    )


def _split_into_records(chunks: DataFrame) -> DataFrame:
    """Add each chunk's `records`, with the first as `header`. An empty line is kept only if it is a file's first line."""
    records = _extract_records(F.col("text"))
    has_empty_header = (F.col("number") == 0) & F.left("text", F.lit(2)).rlike(
        r"\A\r?\n"
    )
    parsed = evaluate_once(
        chunks,
        records=F.when(has_empty_header, F.array_prepend(records, "")).otherwise(
            records
        ),
    )
    return parsed.withColumn("header", F.get("records", 0))


def _split_large_files(fragments: DataFrame) -> DataFrame:
    chunks = pieces.assemble_chunks(fragments, LINE_END)
    quoted_text = F.concat_ws("", F.lit('"'), "text", F.when(F.col("ends_inside"), '"'))
    # The prepended quote is counted in place of the line feed, which must stay in the same chunk as its carriage return.
    split_offset = F.when(
        F.col("begins_inside"),
        F.length(F.regexp_extract(quoted_text, _RECORD_PATTERN, 0)),
    ).otherwise(0)
    parsed = _split_into_records(
        pieces.realign_chunks(
            chunks.join(
                materialize_as_parquet(_quote_states(chunks), "quote-states"), CHUNK_KEY
            ),
            split_offset,
        )
    )
    chunk_metadata = parsed.select(
        *CHUNK_KEY, "header", F.size("records").alias("count")
    ).select(
        *CHUNK_KEY,
        F.first("header").over(pieces.file_window()).alias("header"),
        pieces.sum_over_previous_chunks(F.col("count")).alias("earlier_records"),
    )
    return parsed.drop("header").join(
        materialize_as_parquet(chunk_metadata, "record-counts"), CHUNK_KEY
    )


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files. `listing` lists the files, and `split` holds their chunks split into records."""

    listing: DataFrame
    split: DataFrame

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        large_file_bytes: int = LARGE_FILE_BYTES,
        read_once: bool = False,
    ) -> "CsvFiles":
        """Read UTF-8 files from a file path, folder or glob. `large_file_bytes` affects parallelism, never results.

        Opening a small file costs more than parsing it, so set `read_once` to materialize the text for multiple passes.
        """
        with limit_listing_parallelism(spark):
            texts = pieces.read_texts(spark.read, path, LINE_END, large_file_bytes)
        listing = listed_files(texts.ordinary)
        if read_once:
            texts = FileTexts(
                materialize_as_parquet(
                    coalesce_small_files(texts.ordinary), "file-texts"
                ),
                texts.fragments,
            )
        return cls.of_texts(texts, listing)

    @classmethod
    def in_archive(
        cls, archive: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
    ) -> "CsvFiles":
        """Read files stored as rows of an archive table (`schemas.ARCHIVED_FILE_SCHEMA`)."""
        return cls.of_texts(pieces.archived_texts(archive, LINE_END, large_file_bytes))

    @classmethod
    def of_texts(cls, texts: FileTexts, listing: DataFrame | None = None) -> "CsvFiles":
        """Parse already loaded file contents. Scans skip zero-byte files, so those appear only if in `listing`."""
        columns = ("file", "text", "records", "header", "earlier_records")
        whole_files = coalesce_small_files(texts.ordinary).withColumns(
            {"number": F.lit(0), "earlier_records": F.lit(0).cast("bigint")}
        )
        parsed = _split_into_records(whole_files).select(*columns)
        if not texts.fragments.isEmpty():
            parsed = parsed.union(_split_large_files(texts.fragments).select(*columns))
        return cls(
            parsed.select("file").limit(0) if listing is None else listing, parsed
        )

    def records(self, skip_byte_order_mark: bool = True) -> DataFrame:
        """Return every record after the header, with `folder`, `file_id`, `file_name`, `record_pos` and the raw fields.

        Fields are matched by exact header name and remain strings. A field is null if it is empty, or missing from
        the header or a short record. Unknown columns, extra fields and empty lines are dropped.
        """
        header = (
            F.ltrim("header", F.lit(BYTE_ORDER_MARK))
            if skip_byte_order_mark
            else F.col("header")
        )
        names = F.transform(_extract_fields(header), _unquote_field)
        positions = F.transform(
            F.lit(list(RAW_FIELDS)),
            lambda field: (F.array_position(names, field) - 1).cast("int"),
        )
        records = (
            evaluate_once(self.split.drop("text"), positions=positions)
            .select(
                "file",
                "positions",
                "earlier_records",
                F.posexplode("records").alias("index", "record"),
            )
            .withColumns(
                {
                    "record_pos": F.col("earlier_records") + F.col("index"),
                    "cells": _extract_fields(F.col("record")),
                }
            )
            .filter(F.col("record_pos") > 0)
        )
        raw_values = {
            name: F.get("cells", F.get("positions", index))
            for index, name in enumerate(RAW_FIELDS)
        }
        fields = [_unquote_field(F.col(name)).alias(name) for name in RAW_FIELDS]
        return evaluate_once(records, **raw_values).select(
            "file.*", "record_pos", *fields
        )

    def drift(self) -> DataFrame:
        """Report files with schema drift (missing, unknown, duplicate or reordered columns) or malformed quoting.

        Names are compared exactly, including any byte order mark. An empty file, an empty first line or a misquoted
        header yields no column names. `records` is null when malformed quoting makes the count unreliable.
        """
        has_valid_header = (F.col("header") != "") & F.concat(
            "header", F.lit(LINE_END)
        ).rlike(_VALID_QUOTING_PATTERN)
        chunk_stats = self.split.select(
            "file",
            F.when(has_valid_header, F.col("header")).alias("header"),
            F.col("text").rlike(_VALID_QUOTING_PATTERN).alias("is_sound"),
            F.size("records").alias("lines"),
        )
        header_names = F.transform(
            _extract_fields(F.max("header")),
            lambda cell: F.coalesce(_unquote_field(cell), F.lit("")),
        )
        file_stats = (
            chunk_stats.unionByName(self.listing, allowMissingColumns=True)
            .groupBy("file")
            .agg(
                F.coalesce(header_names, F.array()).alias("names"),
                F.bool_and("is_sound").eqNullSafe(False).alias("broken_quoting"),
                F.greatest(F.sum("lines") - 1, F.lit(0)).alias("records"),
            )
        )
        expected = F.lit(list(RAW_FIELDS))
        actual = F.col("names")
        sorted_names = F.sort_array(actual)
        duplicates = F.zip_with(
            sorted_names,
            F.slice(sorted_names, 2, F.size(actual)),
            lambda x, y: F.when(x == y, x),
        )
        report = file_stats.select(
            "file.*",
            F.array_except(expected, actual).alias("missing_fields"),
            F.array_except(actual, expected).alias("unknown_names"),
            F.array_intersect(actual, duplicates).alias("repeated_names"),
            (
                F.array_intersect(actual, expected)
                != F.array_intersect(expected, actual)
            ).alias("reordered"),
            (F.size(F.array_except(F.lit(list(REJECTION_REASONS)), actual)) > 0).alias(
                "lacks_required"
            ),
            "broken_quoting",
            F.when(~F.col("broken_quoting"), F.col("records")).alias("records"),
        )
        mismatched_names = F.concat("missing_fields", "unknown_names", "repeated_names")
        return report.filter(
            (F.size(mismatched_names) > 0)
            | F.col("reordered")
            | F.col("broken_quoting")
        )
