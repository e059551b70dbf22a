"""Remove long repeated substrings from a corpus, using suffix arrays sharded so that no match is missed.

A window is a substring of the minimum repeat length, and its anchor (minimizer) is the smallest hash among its shorter
n-grams. Equal windows have equal anchors, so texts are split into segments (runs of windows that share an anchor) and
the segments are partitioned into shards by anchor. Each shard's suffixes are sorted by external induced sorting, and
adjacent suffixes whose common prefix spans a full window mark a repeat.

Segments are pruned before the shuffle: a segment whose anchor occurs nowhere else cannot contain a repeat, and
identical segments are deduplicated. The segments of a hot anchor, such as one at the edge of a common passage, are
split again using longer n-grams, which spreads them across all shards.

Repeated passages are found the same way, with words instead of bytes as the symbols. Spans are always in bytes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from riskloom.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_findings,
    select_keyed_texts,
)
from riskloom.llm.expressions import span_gaps, merge_spans, span
from riskloom.llm.induced_sorting import sort_suffixes
from riskloom.llm.spilling import ScratchSpace, SpillingQueue
from riskloom.llm.tokens import to_byte_spans, chunk_batches, tokenize
from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.storage.workspace import shared_folder, materialize_as_parquet

SPILL_DIR_CONFIG_KEY = "spark.riskloom.spill.dir"
MAX_LENGTH = 30_000

_SPAN_COLUMNS = [*DOC_KEY, "start", "end"]
_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int"
# Texts are hashed in parts: the number of windows per part, and the number of parts per batch.
_PART_WINDOWS, _PARTS_AT_ONCE = 1 << 15, 32
_POSITION_MASK = np.uint64((1 << 22) - 1)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Initial n-grams per window, as a fraction of its length. Higher values give fewer segments but more shared anchors.
_INITIAL_SPREAD = 0.64
# Fraction of a shard above which an anchor is hot, and the factor by which its segments shrink when split again.
_CROWDED_SHARE, _REFINEMENT = 1 / 8, 16


@dataclass(frozen=True)
class _Window:
    """The minimum match that counts as a repeat: `length` symbols, either bytes or words."""

    length: int
    in_words: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.length <= MAX_LENGTH:
            raise ValueError(
                f"length must lie between 1 and {MAX_LENGTH}, not {self.length}"
            )

    def symbols(self, texts: pa.Array) -> Iterable[np.ndarray]:
        """Return each text as an array of bytes, or of word hashes if `in_words` is set."""
        if not self.in_words:
            return (np.frombuffer(text.as_py(), np.uint8) for text in texts)
        tokens = tokenize(texts)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, tokens.words.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        return np.split(hashes[tokens.ids], np.cumsum(tokens.per_text)[:-1])


class _Segmenter:
    """Splits texts into segments. Each window's anchor is the minimum hash over `spread` n-grams."""

    def __init__(self, window: _Window, spread: int) -> None:
        self.window = window
        self.length = window.length
        self.spread = spread
        max_symbols = _PARTS_AT_ONCE * (_PART_WINDOWS + self.length)
        self.powers, self.inverses = (
            np.full(
                max_symbols, pow(_HASH_MULTIPLIER, exponent, 1 << 64), np.uint64
            ).cumprod()
            for exponent in (1, -1)
        )

    def segments(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield batches with each segment's span, `origin`, `uses`, `anchor` and `digest`.

        `origin` is the input text's offset in its document, and `uses` counts the anchor's occurrences in the segment.
        """
        if segment_batches := list(
            self._in_symbols(self.window.symbols(batch["text"]))
        ):
            *fields, digests = zip(*segment_batches)
            rows, spans, anchor_counts, anchors = map(np.hstack, fields)
            if self.window.in_words:
                spans = to_byte_spans(batch["text"], rows, *spans)
            doc_numbers, checksums, origins = (
                batch[name].to_numpy()[rows] for name in (*DOC_KEY, "origin")
            )
            int32_columns = np.array(
                [*(spans + origins), origins, anchor_counts], np.int32
            )
            columns = [
                doc_numbers,
                checksums,
                *int32_columns,
                anchors.view(np.int64),
                pa.concat_arrays(digests),
            ]
            yield pa.record_batch(
                columns, [*_SPAN_COLUMNS, "origin", "uses", "anchor", "digest"]
            )

    def _in_symbols(self, symbols: Iterable[np.ndarray]) -> Iterator[tuple]:
        """Yield segment batches as (row indices, spans in symbol offsets, anchor counts, anchors, digests)."""
        parts = (
            (row, offset, text[offset : offset + _PART_WINDOWS + self.length - 1])
            for row, text in enumerate(symbols)
            for offset in range(0, len(text) - self.length + 1, _PART_WINDOWS)
        )
        while part_batch := list(islice(parts, _PARTS_AT_ONCE)):
            rows, offsets, texts = zip(*part_batch)
            data = np.concatenate(texts)
            bounds = np.cumsum([0, *map(len, texts)])
            part_ids, starts, ends, anchors, anchor_counts = self._runs(data, bounds)
            view = memoryview(data)
            digests = [
                xxh3_128_digest(view[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            spans = np.array([starts, ends]) + (offsets - bounds[:-1])[part_ids]
            yield np.array(rows)[part_ids], spans, anchor_counts, anchors, pa.array(
                digests, pa.binary()
            )

    def _runs(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        ngram_len = self.length - self.spread + 1
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=prefix_sums[1:])
        hashes = (
            (prefix_sums[ngram_len:] - prefix_sums[:-ngram_len])
            * self.inverses[: len(data) - ngram_len + 1]
            * np.uint64(_HASH_MULTIPLIER)
        )
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, self.spread - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step

        start_limits = bounds[1:] - self.length + 1
        splits = np.unique(
            np.concatenate(
                [
                    np.flatnonzero(minima[1:] != minima[:-1]) + 1,
                    bounds[:-1],
                    start_limits,
                ]
            )
        )
        part_ids = np.searchsorted(bounds, splits[:-1], side="right") - 1
        in_bounds = splits[:-1] < start_limits[part_ids]
        part_ids = part_ids[in_bounds]
        starts = splits[:-1][in_bounds]
        stops = splits[1:][in_bounds]
        anchors = hashes[minima[starts] & _POSITION_MASK]
        # In periodic text an anchor recurs every few bytes. Merge those runs, up to twice the usual size.
        run_keys = np.array(
            [
                part_ids,
                anchors.view(np.int64),
                (starts - bounds[part_ids]) // self.spread,
            ]
        )
        first_runs = np.flatnonzero(
            np.append(True, (run_keys[:, 1:] != run_keys[:, :-1]).any(axis=0))
        )
        n_runs = np.diff(first_runs, append=len(starts))
        return (
            part_ids[first_runs],
            starts[first_runs],
            stops[first_runs + n_runs - 1] + self.length - 1,
            anchors[first_runs],
            n_runs,
        )


def _mark_repeated_windows(
    text: np.ndarray, is_window_start: np.ndarray, length: int, scratch: ScratchSpace
) -> np.ndarray:
    """Return a boolean mask of the shard positions where a repeated window starts."""
    is_repeat = scratch.zeros(len(text), bool)
    # Suffixes that cross a segment boundary can sort between equal windows, so compare run IDs instead of neighbours.
    last_window = np.array([[0], [-1]])
    last_run_id = 0
    for positions, lcp in sort_suffixes(text, length, scratch):
        run_ids = last_run_id + np.cumsum(lcp < length)
        windows = np.hstack(
            [
                last_window,
                np.compress(is_window_start[positions], [positions, run_ids], axis=1),
            ]
        )
        matches = np.flatnonzero(np.diff(windows[1]) == 0)
        is_repeat[windows[0, matches]] = is_repeat[windows[0, matches + 1]] = True
        last_window = windows[:, -1:]
        last_run_id = run_ids[-1]
    return is_repeat


def _find_repeats_in_shard(
    batches: Iterable[pa.RecordBatch], length: int, scratch: ScratchSpace
) -> Iterator[pa.RecordBatch]:
    """Yield the document spans covered by windows that occur more than once in a shard's segments."""
    with SpillingQueue(scratch) as span_queue:

        def read_texts_and_queue_spans() -> Iterator[np.ndarray]:
            for batch in batches:
                for phase in ("mark", "report"):
                    span_queue.push(
                        phase,
                        np.array(
                            [batch[name].to_numpy() for name in _SPAN_COLUMNS], np.int64
                        ),
                    )
                yield np.frombuffer(b"".join(batch["text"].to_pylist()), np.uint8)

        def drain_spans_with_bounds(
            phase: str,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            bounds = [0]
            for spans in span_queue.drain(phase):
                bounds = np.cumsum([bounds[-1], *(spans[3] - spans[2])])
                yield spans, bounds

        text = scratch.concatenated(read_texts_and_queue_spans(), np.uint8)
        is_window_start = scratch.zeros(len(text), bool)
        for _, bounds in drain_spans_with_bounds("mark"):
            for start, end in zip(bounds[:-1], bounds[1:] - length + 1):
                is_window_start[start:end] = True
        is_repeat = _mark_repeated_windows(text, is_window_start, length, scratch)

        for (doc_numbers, checksums, origins, _), bounds in drain_spans_with_bounds(
            "report"
        ):
            for offset in range(bounds[0], bounds[-1], scratch.batch):
                positions = offset + np.flatnonzero(
                    is_repeat[offset : min(offset + scratch.batch, bounds[-1])]
                )
                segment_ids = np.searchsorted(bounds, positions, side="right") - 1
                run_starts = np.flatnonzero(
                    np.diff(positions + segment_ids, prepend=-2) > 1
                )
                run_segments, run_lengths = segment_ids[run_starts], np.diff(
                    run_starts, append=len(positions)
                )
                starts = (
                    origins[run_segments] + positions[run_starts] - bounds[run_segments]
                )
                byte_spans = np.array(
                    [starts, starts + run_lengths + length - 1], np.int32
                )
                yield pa.record_batch(
                    [doc_numbers[run_segments], checksums[run_segments], *byte_spans],
                    _SPAN_COLUMNS,
                )


def _find_repeated_passages_in_shard(
    batches: Iterable[pa.RecordBatch], length: int, scratch: ScratchSpace
) -> Iterator[pa.RecordBatch]:
    """Like `_find_repeats_in_shard`, but for word windows. Loads the shard into memory to assign word IDs."""
    if not (batches := list(batches)):
        return
    shard = pa.concat_batches(batches)
    tokens = tokenize(shard["text"])
    segment_ids = tokens.texts
    bounds = np.append(0, np.cumsum(tokens.per_text))
    is_window_start = np.arange(len(segment_ids)) + length <= bounds[segment_ids + 1]
    positions = np.flatnonzero(
        _mark_repeated_windows(tokens.ids, is_window_start, length, scratch)
    )

    run_starts = np.flatnonzero(
        np.diff(positions + segment_ids[positions], prepend=-2) > 1
    )
    run_segments = segment_ids[positions[run_starts]]
    run_lengths = np.diff(run_starts, append=len(positions))
    starts = positions[run_starts] - bounds[run_segments]
    doc_numbers, checksums, origins = (
        shard[name].to_numpy()[run_segments] for name in (*DOC_KEY, "start")
    )
    byte_spans = origins + to_byte_spans(
        shard["text"], run_segments, starts, starts + run_lengths + length - 1
    )
    yield pa.record_batch(
        [doc_numbers, checksums, *byte_spans.astype(np.int32)], _SPAN_COLUMNS
    )


def _segment_texts(texts: DataFrame, window: _Window, spread: int) -> DataFrame:
    def segment_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segmenter = _Segmenter(window, spread)
        return (
            segments
            for chunk in chunk_batches(batches)
            for segments in segmenter.segments(chunk)
        )

    eligible = texts.filter(F.length("text") >= window.length)
    return eligible.mapInArrow(
        segment_partition,
        f"{_SPAN_SCHEMA}, origin int, uses int, anchor bigint, digest binary",
    )


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate segments, and the distinct segments left to sort with their `anchor_bytes`."""
    hot_keys = find_hot_keys(segments, ["anchor"])
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
        .select("anchor")
    )
    candidates = materialize_as_parquet(
        salted_join(
            segments.drop("uses"),
            shared_anchors,
            ["anchor"],
            _SPAN_COLUMNS,
            "semi",
            hot_keys,
        ),
        "candidates",
    )

    first_occurrence = F.min(F.struct(*_SPAN_COLUMNS, "origin", "anchor")).alias(
        "first"
    )
    distinct = candidates.groupBy("digest").agg(
        first_occurrence, F.count("*").alias("copies")
    )
    digest_if_duplicate = F.when(F.col("copies") > 1, F.col("digest")).alias("digest")
    distinct = materialize_as_parquet(
        distinct.select("first.*", digest_if_duplicate), "distinct-segments"
    )
    duplicates = salted_join(
        candidates,
        distinct.select("digest").dropna(),
        ["digest"],
        _SPAN_COLUMNS,
        "semi",
    ).select(_SPAN_COLUMNS)

    # Skip anchors whose segments are all duplicates, since all their windows are already known to repeat.
    anchor_bytes = F.sum(F.col("end") - F.col("start")).alias("anchor_bytes")
    unresolved = (
        distinct.groupBy("anchor")
        .agg(anchor_bytes, F.bool_or(F.isnull("digest")).alias("open"))
        .filter("open")
    )
    return duplicates, salted_join(
        distinct.drop("digest"), unresolved, ["anchor"], _SPAN_COLUMNS, hot=hot_keys
    )


def _with_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    join_keys = [*DOC_KEY, "origin"]
    segment_list = F.collect_list(
        F.struct("start", "end", "anchor", "anchor_bytes")
    ).alias("wanted")
    joined = join_findings(
        texts,
        materialize_as_parquet(segments.groupBy(join_keys).agg(segment_list), "wanted"),
        "inner",
        join_keys,
    )

    def with_text(segment: Column) -> Column:
        start = segment["start"] - F.col("origin")
        size = segment["end"] - segment["start"]
        return segment.withField("text", F.substring("text", start + 1, size))

    return joined.select(
        *DOC_KEY, F.inline(F.transform(F.sort_array("wanted"), with_text))
    )


def _iter_segmentation_rounds(
    texts: DataFrame, window: _Window, max_anchor_bytes: float
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield (duplicate spans, segments to sort) for each round, splitting more finely until no hot anchors remain.

    With a spread of 1 an anchor covers a whole window, so all its segments are duplicates and it cannot be hot.
    """
    texts = texts.select(*DOC_KEY, F.lit(0).alias("origin"), "text")
    spread = math.ceil(window.length * _INITIAL_SPREAD)
    while True:
        duplicates, unresolved = _deduplicate_segments(
            materialize_as_parquet(_segment_texts(texts, window, spread), "segments")
        )
        segment_texts = materialize_as_parquet(
            _with_text(unresolved, texts), "segment-texts"
        )
        is_hot = (F.col("anchor_bytes") > max_anchor_bytes) & F.lit(spread > 1)
        yield duplicates, segment_texts.filter(~is_hot)
        texts = segment_texts.filter(is_hot).select(
            *DOC_KEY, F.col("start").alias("origin"), "text"
        )
        if texts.isEmpty():
            return
        spread = math.ceil(spread / _REFINEMENT)


def _find_repeats_by_suffix_sort(
    segments: DataFrame, window: _Window, shard_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    def search_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = (
            _find_repeated_passages_in_shard
            if window.in_words
            else _find_repeats_in_shard
        )
        return search(batches, window.length, scratch)

    (total_bytes,) = segments.agg(
        F.zeroifnull(F.sum(F.col("end") - F.col("start")))
    ).first()
    n_shards = max(
        math.ceil(total_bytes / shard_bytes),
        segments.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        segments.repartition(n_shards, "anchor")
        .select(*_SPAN_COLUMNS, "text")
        .mapInArrow(search_shard, _SPAN_SCHEMA)
    )


def _find_repeated_spans(
    texts: DataFrame, window: _Window, shard_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return possibly overlapping spans that together cover every repeated window."""
    rounds = _iter_segmentation_rounds(texts, window, shard_bytes * _CROWDED_SHARE)
    duplicates, unresolved = (reduce(DataFrame.union, dfs) for dfs in zip(*rounds))
    return duplicates.union(
        materialize_as_parquet(
            _find_repeats_by_suffix_sort(unresolved, window, shard_bytes, scratch),
            "sorted-repeats",
        )
    )


def get_spill_dir(spark: SparkSession) -> str:
    """Return the directory for memory-mapped spill files, which must be a mounted path.

    Uses `SPILL_DIR_CONFIG_KEY` if set, and falls back to the shared folder.
    """
    location = urlparse(
        spark.conf.get(SPILL_DIR_CONFIG_KEY, None) or shared_folder(spark)
    )
    if location.scheme not in ("", "file"):
        raise ValueError(
            f"tasks cannot map files in {location.geturl()}; set {SPILL_DIR_CONFIG_KEY} to a mounted folder"
        )
    return location.path


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = 3 << 20,
    scratch: ScratchSpace | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `length` bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross document
    boundaries. Returns `doc_id`, `n_bytes`, `removed` (maximal byte spans) and the `kept` bytes, which may contain
    partial characters. Duplicate rows match each other, so their text is fully removed unless shorter than `length`.

    `shard_bytes` is the target shard size; it may exceed a task's memory and never affects the result. Tasks spill to
    `scratch`, which defaults to the directory from `get_spill_dir`.

    A passage of many short words may be too few bytes to remove. If `passage_words` is set, a second search adds
    `passages`: the maximal byte spans of the input covered by repeated sequences of that many words, removed or not.
    Words are split on ASCII whitespace, and matching ignores that whitespace and ASCII case. The shards of this second
    search must fit in memory.
    """
    windows = {"removed": _Window(length)}
    if passage_words is not None:
        windows["passages"] = _Window(passage_words, in_words=True)
    scratch = scratch or ScratchSpace(get_spill_dir(docs.sparkSession))
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))

    def find_spans(name: str) -> DataFrame:
        spans = _find_repeated_spans(texts, windows[name], shard_bytes, scratch)
        return spans.select(*DOC_KEY, span(F.col("start"), F.col("end")).alias(name))

    repeats = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(find_spans, windows),
    )
    merged_spans = (merge_spans(F.collect_set(name)).alias(name) for name in windows)
    spans_by_doc = materialize_as_parquet(
        repeats.groupBy(DOC_KEY).agg(*merged_spans), "repeats"
    )

    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    def extract_substring(gap: Column) -> Column:
        return F.substring("text", gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        )

    removed = F.coalesce("removed", F.array())
    remaining = F.array_join(
        F.transform(span_gaps(removed, F.length("text")), extract_substring), ""
    ).cast("binary")
    extra_columns = (
        F.coalesce(name, F.array()).alias(name) for name in windows if name != "removed"
    )
    return join_findings(texts, spans_by_doc).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        remaining.alias("kept"),
        *extra_columns,
    )
