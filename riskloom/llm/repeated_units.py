"""Corpus-wide deduplication of text units (lines, paragraphs or sentences), keeping the best-ranked occurrence."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain
from types import MappingProxyType
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from riskloom.llm.corpus import (
    DOC_KEY,
    doc_id,
    join_findings,
    select_keyed_texts,
    with_bitmap_prefilter,
)
from riskloom.llm.expressions import merge_spans, replace_spans, span
from riskloom.llm.tokens import chunk_batches
from riskloom.operators.skew import salted_join
from riskloom.storage.workspace import materialize_as_parquet

# Each unit includes its trailing whitespace, so concatenating the units reproduces the original text.
UNIT_PATTERNS = {
    "paragraph": r"(?s).+?(?:\n\s*\n|\Z)",
    "line": r"[^\n]+\n?|\n",
    "sentence": r"\n|(?:[^.!?。！？\n]++|[.!?](?!\s))*+[.!?。！？]?[^\S\n]*+",
}
# Hash sentences as well as lines: line hashes miss a duplicate passage embedded in an otherwise unique line.
LINES_AND_SENTENCES = MappingProxyType({"line": 16, "sentence": 60})


def _normalise_text(text: str) -> tuple[memoryview, np.ndarray]:
    """Return the lowercased letters, marks and digits, with word starts flagged, and their original offsets."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup = np.bincount(code_points, minlength=1).astype(np.uint32)
    for code_point in np.flatnonzero(lookup):
        lookup[code_point] = (
            ord(chr(code_point).lower()[0])
            if category(chr(code_point))[0] in "LMN"
            else 0
        )
    lowercased = lookup.take(code_points)
    offsets = np.flatnonzero(lowercased != 0)
    normalised = lowercased.take(offsets) * 2 + (np.diff(offsets, prepend=-2) > 1)
    return memoryview(normalised), offsets


def _hash_units(
    batch: pa.RecordBatch, kinds: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per unit containing a word, replacing `text` with `start`, `end`, `kind` and a 128-bit `digest`."""
    texts = batch["text"].to_pylist()
    normalised, offsets = _normalise_text("\n".join(texts))
    text_starts = np.cumsum([0, *map(len, texts)])
    for kind_id, kind in enumerate(kinds):
        units = [re.findall(UNIT_PATTERNS[kind], text, re.ASCII) for text in texts]
        rows = np.repeat(np.arange(len(texts)), list(map(len, units)))
        bounds = np.cumsum([0, *map(len, chain.from_iterable(units))])
        spans = np.array([bounds[:-1], bounds[1:]])
        norm_spans = np.searchsorted(offsets, spans + rows)
        has_word = norm_spans[0] < norm_spans[1]
        rows, spans, norm_spans = (
            rows[has_word],
            spans[:, has_word],
            norm_spans[:, has_word],
        )
        digests = [
            xxh3_128_digest(normalised[start:end], kind_id)
            for start, end in norm_spans.T.tolist()
        ]
        starts, ends = (spans - text_starts[rows]).astype(np.int32)
        metadata = batch.drop_columns("text").take(rows)
        columns = [
            *metadata.columns,
            starts,
            ends,
            np.full(len(rows), kind_id, np.int32),
            pa.array(digests, pa.binary()),
        ]
        yield pa.record_batch(
            columns, [*metadata.schema.names, "start", "end", "kind", "digest"]
        )


def _find_duplicate_units(texts: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return all but the first occurrence of each digest, with the location of that first occurrence in `kept`."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            unit_batch
            for chunk in chunk_batches(batches)
            for unit_batch in _hash_units(chunk, kinds)
        )

    unit_fields = StructType.fromDDL("start int, end int, kind int, digest binary")
    schema = StructType([*texts.drop("text").schema, *unit_fields])
    units = materialize_as_parquet(
        texts.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
            hash_batches, schema
        ),
        "units",
    )
    # Most units are unique. Prefilter on counts of a shorter hash to avoid shuffling their locations twice.
    units = units.withColumn("code", F.xxhash64("digest"))
    candidates = with_bitmap_prefilter(
        units, units.groupBy("code").count().filter("count > 1"), ["code"]
    ).filter("may_match")
    candidates = materialize_as_parquet(
        candidates.drop("code", "may_match"), "shared-units"
    )

    unit_key = [*DOC_KEY, "start"]
    sort_key = F.struct(F.isnull("rank").alias("unranked"), "rank", *unit_key, "doc_id")
    occurrences = salted_join(
        candidates,
        candidates.groupBy("digest").agg(F.min(sort_key).alias("kept")),
        ["digest"],
        unit_key,
    )
    return occurrences.filter(
        F.struct(*unit_key) != F.struct(*(f"kept.{name}" for name in unit_key))
    )


def _aggregate_duplicate_runs(kind_id: int, min_chars: int) -> Column:
    """Aggregate a document's duplicate units of one kind into contiguous runs of at least `min_chars` characters."""
    duplicate_span = span(
        F.col("start"),
        F.col("end"),
        kept_doc_id=F.col("kept.doc_id"),
        kept_start=F.col("kept.start"),
    )
    runs = merge_spans(F.collect_set(F.when(F.col("kind") == kind_id, duplicate_span)))
    return F.filter(runs, lambda run: run["end"] - run["start"] >= min_chars)


def remove_repeated_units(
    docs: DataFrame,
    units: Mapping[str, int] = LINES_AND_SENTENCES,
    rank: Column | None = None,
) -> DataFrame:
    """Deduplicate lines, paragraphs or sentences across the corpus, keeping the first occurrence of each.

    Units of the same kind match when their words match case-insensitively; units without words are always kept.
    Occurrences are ordered by `rank` (default: the document ID; nulls last), then by ID, then by offset. `units` maps
    each kind to hash to the minimum length in characters of a duplicate run to remove, as short units repeat by chance.

    Returns `doc_id`, the remaining `text` (empty for null input), and `removed`: the maximal code point spans removed
    from the original text, each with the `kept_doc_id` and `kept_start` of its first unit's first occurrence. Rows with
    the same ID and text count as one document, and each receives that document's result.

    Groups by digest rather than text. Hot digests are pre-aggregated per partition and salted when joined back.
    """
    if not units or units.keys() - UNIT_PATTERNS.keys():
        raise ValueError(
            f"units must name some of {list(UNIT_PATTERNS)}, not {list(units)}"
        )
    texts = select_keyed_texts(docs, rank=doc_id() if rank is None else rank)
    removed_spans = merge_spans(
        F.concat(
            *(
                _aggregate_duplicate_runs(kind_id, min_chars)
                for kind_id, min_chars in enumerate(units.values())
            )
        )
    )
    removals = materialize_as_parquet(
        _find_duplicate_units(texts, list(units))
        .groupBy(DOC_KEY)
        .agg(removed_spans.alias("removed")),
        "removals",
    )
    return join_findings(
        texts.drop("rank"), removals.filter(F.size("removed") > 0)
    ).select(
        "doc_id",
        replace_spans(F.col("text"), F.col("removed"), "").alias("text"),
        F.coalesce("removed", F.array()).alias("removed"),
    )
