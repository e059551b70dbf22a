"""Exchange clustering: move each word in turn to the class that maximizes the likelihood of a class bigram model.

Words are partitioned into blocks. Tasks run the exchange on half of the blocks at a time, holding the classes of
words in other blocks fixed, and then the class counts are recomputed (Uszkoreit and Brants, "Distributed Word
Clustering for Large Scale Class-Based Language Modeling in Machine Translation", 2008).
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.packing import pack, unpack
from riskloom.storage.workspace import materialize_as_parquet

BOUNDARY = 0
"""The id of the token that starts and ends every text, and of the class reserved for it."""

_BLOCKS, _TURNS = 64, 2


def _build_adjacency_blocks(bigrams: DataFrame) -> DataFrame:
    """Materialize one row per block of neighbours and counts, sorted by slot (2 * word id, plus 1 for left context)."""

    def pack_block(rows: pa.Table) -> pa.Table:
        sort_indices = np.argsort(rows["slot"].to_numpy())
        arrays = {
            f"{name}s": rows[name].to_numpy()[sort_indices]
            for name in ("slot", "neighbour", "count")
        }
        downcast = {
            name: values.astype(np.min_scalar_type(values.max()))
            for name, values in arrays.items()
        }
        return pa.table({"block": rows["block"][:1], "arrays": [pack(**downcast)]})

    directions = [
        (F.col("first") * 2, F.col("second")),
        (F.col("second") * 2 + 1, F.col("first")),
    ]
    entries = F.inline(
        F.array(
            *(
                F.struct(slot.alias("slot"), neighbour.alias("neighbour"))
                for slot, neighbour in directions
            )
        )
    )
    rows = bigrams.select(entries, "count").withColumn(
        "block", F.shiftright("slot", 1) % _BLOCKS
    )
    return materialize_as_parquet(
        rows.groupBy("block").applyInArrow(pack_block, "block int, arrays binary"),
        "bigram-blocks",
    )


def _sum_block_vectors(
    blocks: DataFrame, size: int, vector_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Apply `vector_fn` to each block and sum the resulting integer vectors."""

    def to_sparse_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values in (
            vector_fn(**unpack(arrays))
            for batch in batches
            for arrays in batch["arrays"]
        ):
            yield pa.record_batch(
                {
                    "place": np.flatnonzero(values),
                    "value": values[values != 0].astype(np.int64),
                }
            )

    sums = (
        blocks.mapInArrow(to_sparse_entries, "place bigint, value bigint")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    return np.bincount(*(column.to_numpy() for column in sums.columns), size).astype(
        np.int64
    )


def _count_class_bigrams(
    blocks: DataFrame, classes: np.ndarray, class_count: int
) -> np.ndarray:
    def count_block(
        slots: np.ndarray, neighbours: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        return np.bincount(
            classes[slots // 2] * class_count + classes[neighbours],
            counts * (slots % 2 == 0),
        )

    return _sum_block_vectors(blocks, class_count**2, count_block).reshape(
        class_count, class_count
    )


def _xlogx_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    """Return the change in `n * log(n)` when `counts` increases by `increment`."""
    return (counts + increment) * np.log(
        np.maximum(counts + increment, 1)
    ) - counts * np.log(np.maximum(counts, 1))


def compute_insertion_gains(
    class_bigrams: np.ndarray, right: np.ndarray, left: np.ndarray, self_count: float
) -> np.ndarray:
    """Return the log-likelihood gain of inserting a word into each class. `class_bigrams` must exclude the word.

    The word precedes each class `right` times, follows it `left` times, and follows itself `self_count` times.
    """
    diagonal = class_bigrams.diagonal()
    gains = _xlogx_delta(class_bigrams[:, right > 0], right[right > 0]).sum(axis=1)
    gains += _xlogx_delta(class_bigrams[left > 0].T, left[left > 0]).sum(axis=1)
    gains += (
        _xlogx_delta(diagonal, right + left + self_count)
        - _xlogx_delta(diagonal, right)
        - _xlogx_delta(diagonal, left)
    )
    return gains - 2 * _xlogx_delta(
        class_bigrams.sum(axis=1) + left, right.sum() + self_count
    )


def _compute_class_deltas(
    blocks: DataFrame, prev_classes: np.ndarray, class_bigrams: np.ndarray
) -> np.ndarray:
    """Run the exchange step within each block and return the change in each word's class id."""

    def run_exchange(
        slots: np.ndarray, neighbours: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        classes = prev_classes.copy()
        bigram_counts = class_bigrams.astype(float)
        unassigned = len(class_bigrams)
        words = np.setdiff1d(slots // 2, [BOUNDARY]).astype(np.int64)

        def update_counts(class_id: int, sign: int) -> None:
            bigram_counts[class_id] += sign * right[:unassigned]
            bigram_counts[:, class_id] += sign * left[:unassigned]
            bigram_counts[class_id, class_id] += sign * right[unassigned]

        for word, (start, middle, end) in zip(
            words, np.searchsorted(slots, 2 * words[:, None] + np.arange(3))
        ):
            classes[word] = unassigned
            sides = (slice(start, middle), slice(middle, end))
            right, left = (
                np.bincount(classes[neighbours[side]], counts[side], unassigned + 1)
                for side in sides
            )
            update_counts(prev_classes[word], -1)
            classes[word] = 1 + np.argmax(
                compute_insertion_gains(
                    bigram_counts,
                    right[:unassigned],
                    left[:unassigned],
                    right[unassigned],
                )[1:]
            )
            update_counts(classes[word], 1)
        return classes - prev_classes

    return _sum_block_vectors(blocks, len(prev_classes), run_exchange)


def cluster_words(
    bigrams: DataFrame, word_count: int, class_count: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's class and the class bigram counts, given a `count` per pair of `first` and `second` word ids.

    Classes are initialized round-robin, and each word is visited `sweeps` times. A block holds at most two entries for
    each pair of one of its words and a neighbour, regardless of corpus size. The result is independent of partitioning.
    """
    if class_count < 2:
        raise ValueError(f"class_count must be at least 2, not {class_count}")
    blocks = _build_adjacency_blocks(bigrams)
    classes = np.append(BOUNDARY, 1 + np.arange(word_count - 1) % (class_count - 1))
    for step in range(sweeps * _TURNS):
        active_blocks = blocks.filter(F.col("block") % _TURNS == step % _TURNS)
        classes = classes + _compute_class_deltas(
            active_blocks, classes, _count_class_bigrams(blocks, classes, class_count)
        )
    return classes, _count_class_bigrams(blocks, classes, class_count)
