"""Column expressions for text, arrays and spans. All are subquadratic in the text length.

A span is a struct of zero-based `start` (inclusive) and `end` (exclusive) offsets. Inside a lambda, Spark copies the
whole array for every `slice`, so elements are accessed by index instead.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_CHARS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def index_range(count: Column) -> Column:
    """Return the integers from 0 to `count - 1`, or an empty array if `count` is less than 1."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes. `combine` must be associative."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        passes = index_range(F.ceil(F.log2(F.size(array) + 1)))
        return F.aggregate(
            F.transform(passes, lambda power: F.pow(F.lit(2), power).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def span(start: Column, end: Column, **fields: Column) -> Column:
    """Build a span struct with optional extra `fields`."""
    return F.struct(
        start.alias("start"),
        end.alias("end"),
        *(value.alias(name) for name, value in fields.items()),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of non-overlapping spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping or adjacent ones, keeping the extra fields of the first span in each group."""

    def merge_groups(sorted_spans: Column, max_ends: Column) -> Column:
        indices = index_range(F.size(sorted_spans))
        last_index = F.size(sorted_spans) - 1
        group_starts = F.filter(
            indices,
            lambda i: (i == 0) | (sorted_spans[i]["start"] > F.get(max_ends, i - 1)),
        )
        group_ends = F.filter(
            indices,
            lambda i: (i == last_index)
            | (F.get(sorted_spans, i + 1)["start"] > max_ends[i]),
        )
        return F.zip_with(
            group_starts,
            group_ends,
            lambda i, j: sorted_spans[i].withField("end", max_ends[j]),
        )

    def merge_sorted(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: merge_groups(sorted_spans, max_ends),
        )

    return let(F.sort_array(spans), merge_sorted)


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, non-overlapping spans. Gaps may be empty."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length)
    return F.zip_with(starts, ends, lambda start, end: span(start, end))


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in `text`. Spans must be sorted, disjoint and measured in code points.

    Seeking to a code point requires a linear scan, so the text is split into blocks and each scan starts in its block.
    """

    def extract_gap(blocks: Column, gap: Column) -> Column:
        first_block, last_block = (
            (gap[field] / _BLOCK_CHARS).cast("int") for field in ("start", "end")
        )
        block_text = F.array_join(
            F.transform(
                F.sequence(first_block, last_block), lambda i: F.get(blocks, i)
            ),
            "",
        )
        return F.substring(
            block_text, gap["start"] % _BLOCK_CHARS + 1, gap["end"] - gap["start"]
        )

    def rebuild_text(blocks: Column) -> Column:
        return F.array_join(
            F.transform(
                span_gaps(spans, F.length(text)), lambda gap: extract_gap(blocks, gap)
            ),
            replacement,
        )

    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    return F.when(F.size(spans) > 0, let(text_blocks, rebuild_text)).otherwise(text)
