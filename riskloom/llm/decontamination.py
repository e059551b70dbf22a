"""Detect benchmark passages in training text by winnowing, using only built-in Spark expressions.

In each sliding window of `guarantee` words, the k-gram with the minimum hash is selected as a fingerprint. Two texts
that share that many consecutive words therefore share a fingerprint at the same offset in the match (Schleimer, Wilkerson
and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003). Fingerprint matches are then verified and
extended word by word, so hash collisions cannot cause false positives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import (
    DOC_KEY,
    select_keyed_texts,
    with_bitmap_prefilter,
    text_or_empty,
    without,
)
from riskloom.llm.expressions import ascii_lower, index_range, merge_spans, span
from riskloom.operators.columns import evaluate_once
from riskloom.operators.skew import salted_join
from riskloom.storage.workspace import materialize_as_parquet

# Matches runs of lowercase ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The low bits of a k-gram hash encode its offset within the window.
_STEP_BITS = 8


def _tokenize_and_hash(texts: DataFrame) -> DataFrame:
    """Replace `text` with its tokens (`words`) and their hashes (`codes`)."""
    tokenized = texts.withColumn(
        "words",
        F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0),
    ).drop("text")
    return tokenized.withColumn(
        "codes", F.transform("words", lambda word: F.xxhash64(word))
    )


def _winnow(tokenized: DataFrame, guarantee: int, gram: int) -> DataFrame:
    """Return the `fingerprint` and `position` of the leftmost minimum-hash k-gram in each window of `guarantee` words.

    `opens` marks a text's first row, whose fingerprint is null if the text is too short. Windows are exploded into
    rows because Spark generates code for row expressions but interprets those in array lambdas.
    """
    gram, start = min(gram, guarantee), F.col("stretch")
    windows = tokenized.withColumn(
        "stretch", F.explode_outer(index_range(F.size("codes") - guarantee + 1))
    )
    # Word and k-gram offsets are relative to the previous window, which starts one word earlier.
    word_hashes = {
        f"code_{offset}": F.get("codes", start + (offset - 1))
        for offset in range(guarantee + 1)
    }
    gram_hashes = {
        f"gram_{offset}": F.shiftleft(
            F.xxhash64(*list(word_hashes)[offset : offset + gram]), _STEP_BITS
        ).bitwiseOR(offset)
        for offset in range(guarantee - gram + 2)
    }
    min_hash, prev_min_hash = (
        F.least(*names, names[0])
        for names in (list(gram_hashes)[1:], list(gram_hashes)[:-1])
    )
    windows = (
        windows.withColumns(word_hashes)
        .withColumns(gram_hashes)
        .withColumn("opens", F.zeroifnull(start) == 0)
    )
    selected = evaluate_once(windows, least=min_hash, previous=prev_min_hash).filter(
        "opens OR least != previous"
    )
    position = start - 1 + F.col("least").bitwiseAND((1 << _STEP_BITS) - 1).cast("int")
    fingerprint = F.when(start.isNotNull(), F.shiftright("least", _STEP_BITS))
    return selected.select(
        *tokenized.columns,
        "opens",
        position.alias("position"),
        fingerprint.alias("fingerprint"),
    )


def _context_columns(window: int, prefix: str) -> list[Column]:
    """Return up to `window - 1` words before `position`, nearest first, and up to `window` words starting at it."""
    position = F.col("position")
    lookback = F.least(position, F.lit(window - 1))
    before = F.reverse(F.slice("words", position - lookback + 1, lookback))
    after = F.slice("words", position + 1, window)
    return [before.alias(f"{prefix}before"), after.alias(f"{prefix}after")]


def _match_length(side: str) -> Column:
    """Count the consecutive words that match between a document and an item on one side of a fingerprint."""
    matches = F.zip_with(
        side,
        f"item_{side}",
        lambda word, item_word: F.coalesce(word == item_word, F.lit(False)),
    )
    return F.array_position(F.array_append(matches, False), False).cast("int") - 1


def _fingerprint_benchmark_items(
    benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, list[int]]:
    """Return the benchmark fingerprints and the guarantee thresholds used to compute them.

    Short items need a lower threshold. It is rounded down to a power of two to limit the passes over the documents.
    """
    min_match_length = F.least(F.size("words"), F.lit(window))
    item_guarantee = F.when(min_match_length == window, window)
    for power in reversed(range((window - 1).bit_length())):
        item_guarantee = item_guarantee.when(min_match_length >= 1 << power, 1 << power)
    items = _tokenize_and_hash(
        benchmark.select(F.col("item_id").cast("string"), text_or_empty().alias("text"))
    )
    guarantees = sorted(
        {
            window,
            *(
                size
                for (size,) in items.select(item_guarantee).distinct().collect()
                if size
            ),
        }
    )
    fingerprints = reduce(
        DataFrame.union,
        (
            _winnow(items.filter(item_guarantee == size), size, gram)
            for size in guarantees
        ),
    )
    fingerprints = fingerprints.select(
        "item_id",
        "fingerprint",
        min_match_length.alias("needed"),
        *_context_columns(window, "item_"),
    )
    return (
        materialize_as_parquet(fingerprints.distinct(), "item-fingerprints"),
        guarantees,
    )


def _compute_word_counts_and_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `n_words` and every verified `hit`. Fingerprints are prefiltered before materializing."""
    if not 1 <= gram <= window < 1 << _STEP_BITS:
        raise ValueError(
            f"need 1 <= gram <= window < {1 << _STEP_BITS}, not {gram} and {window}"
        )
    item_fingerprints, guarantees = _fingerprint_benchmark_items(
        benchmark, window, gram
    )

    def find_candidates(guarantee: int) -> DataFrame:
        probed = with_bitmap_prefilter(
            _winnow(_tokenize_and_hash(select_keyed_texts(docs)), guarantee, gram),
            item_fingerprints,
            ["fingerprint"],
        )
        has_word_count = F.col("opens") & F.lit(guarantee == window)
        word_count = F.when(has_word_count, F.size("words").cast("long")).alias(
            "n_words"
        )
        columns = [
            "doc_id",
            word_count,
            "may_match",
            "position",
            "fingerprint",
            *_context_columns(window, ""),
        ]
        return probed.filter(has_word_count | F.col("may_match")).select(
            *DOC_KEY, *columns
        )

    candidates = materialize_as_parquet(
        reduce(DataFrame.union, map(find_candidates, guarantees)), "fingerprints"
    )
    joined = salted_join(
        candidates.filter("may_match"),
        item_fingerprints,
        ["fingerprint"],
        [*DOC_KEY, "position"],
    )
    hit = span(
        F.col("position") - _match_length("before"),
        F.col("position") + _match_length("after"),
    )
    hits = joined.withColumn("hit", hit).filter(
        F.col("hit.end") - F.col("hit.start") >= F.col("needed")
    )
    word_counts = candidates.select(*DOC_KEY, "doc_id", "n_words").filter(
        F.col("n_words").isNotNull()
    )
    return word_counts, hits.select(*DOC_KEY, "item_id", "hit")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find every span where a document shares `window` consecutive words with a benchmark item (`item_id`, `text`).

    Shorter items must match in full, and items without words never match. Text is tokenized with `WORD_PATTERN`,
    ignoring ASCII case. The k-gram size `gram` affects performance only.

    Returns `doc_id`, `n_words`, `hits` (merged spans, in word offsets) and `item_ids` (distinct, sorted as
    strings). Items with a null id produce hits but are not listed. An empty benchmark produces no hits.
    """
    word_counts, hits = _compute_word_counts_and_hits(docs, benchmark, window, gram)
    doc_hits = hits.groupBy(DOC_KEY).agg(
        F.collect_set("hit").alias("hits"), F.collect_set("item_id").alias("item_ids")
    )
    return word_counts.join(doc_hits, DOC_KEY, "left").select(
        "doc_id",
        "n_words",
        merge_spans(F.coalesce("hits", F.array())).alias("hits"),
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop documents that `find_contamination` would flag, preserving all columns. Items only need a `text` column."""
    # Null out item ids so that a passage shared by several items joins to a document once, not once per item.
    passages = benchmark.select(F.lit(None).alias("item_id"), "text")
    _, hits = _compute_word_counts_and_hits(docs, passages, window, gram)
    return without(
        docs, materialize_as_parquet(hits.select(DOC_KEY).distinct(), "contaminated")
    )
