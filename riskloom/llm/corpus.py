"""Document keys and helpers for joining results back to documents while shuffling as little text as possible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["doc_number", "doc_check"]
"""Composite key of two non-null columns, equal for rows with the same id and text.

The second is a 64-bit hash of the text, which distinguishes rows with duplicate or null ids.
"""

DOC_KEY_SCHEMA = "doc_number bigint, doc_check bigint"

# Maximum size of the prefilter bitmap in 64-bit words, regardless of the number of keys.
SCREEN_WORDS = 1 << 20


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long")


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def doc_key(number: Column | None = None, text: Column | None = None) -> list[Column]:
    """Build the `DOC_KEY` columns, by default from `doc_id` and `text`."""
    number = doc_id() if number is None else number
    text = text_or_empty() if text is None else text
    return [
        F.zeroifnull(number).alias("doc_number"),
        F.xxhash64(number.isNull(), text).alias("doc_check"),
    ]


def select_keyed_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select the key, `doc_id` and `text` of each document, plus any `extra_columns`."""
    aliased = (column.alias(name) for name, column in extra_columns.items())
    return docs.select(
        *doc_key(), doc_id().alias("doc_id"), text_or_empty().alias("text"), *aliased
    )


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(*doc_key(), F.struct("*").alias("row"))


def with_bitmap_prefilter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add `may_match`, which is false only if a row's key is definitely not in `keys`. Does not shuffle `df`.

    Keys are hashed into a fixed-size bitmap to bound the broadcast size. False positives increase as the bitmap fills.
    """
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(SCREEN_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    return probed.withColumn(
        "may_match", F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    ).drop("_word", "_bits")


def join_findings(
    keyed_docs: DataFrame,
    findings: DataFrame,
    how: str = "left",
    on: list[str] = DOC_KEY,
) -> DataFrame:
    """Run an inner, semi, left or anti join, shuffling only the documents that may match a finding."""
    probed = with_bitmap_prefilter(keyed_docs, findings, on)
    joined = probed.filter("may_match").drop("may_match").join(findings, on, how)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(
        probed.filter("NOT may_match").drop("may_match"), allowMissingColumns=True
    )


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join documents against a materialized table of keys, preserving all document columns."""
    return join_findings(
        select_keyed_rows(docs), excluded_keys.select(DOC_KEY), "anti"
    ).select("row.*")


def in_sample(fraction: float, *columns: Column | str) -> Column:
    """Return a deterministic, hash-based predicate that samples about `fraction` of the values of `columns`."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) < fraction * (1 << 52)
