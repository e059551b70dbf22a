"""Vectorized word tokenization of text batches within a task, without allocating a Python object per word."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from riskloom.session import temporary_defaults

WHITE_SPACE = b" \t\n\v\f\r"
# Longer words are replaced by their digest, which bounds the byte size of any fixed-length word list.
MAX_WORD_BYTES = 64
# Approximate amount of text a task processes at a time.
CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens: the distinct `words`, each token's word index (`ids`) and token counts (`per_text`)."""

    words: pa.BinaryArray
    ids: np.ndarray
    per_text: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """The index of each token's source text."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the Arrow batch size so Spark sends chunk-sized batches and does not buffer larger copies."""
    return temporary_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES * 7 // 8)}
    )


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `CHUNK_BYTES` of `text` each."""
    for batch in batches:
        chunk_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // CHUNK_BYTES
        for start, end in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
        ):
            yield batch.slice(start, end - start)


def _concat_with_word_offsets(
    texts: pa.Array, separators: bytes
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the texts joined and padded with single spaces, and word start and end offsets excluding the leading space."""
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    joined = b" ".join([b"", *texts.cast(pa.binary()).to_pylist(), b""]).translate(
        translation_table
    )
    starts, ends = (
        np.flatnonzero(np.diff(np.frombuffer(joined, np.uint8) != ord(" ")))
        .reshape(-1, 2)
        .T
    )
    return joined, starts, ends


def tokenize(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Tokens:
    """Split texts into words on ASCII `separators`, lowercasing A-Z. Texts must not be null."""
    joined, starts, ends = _concat_with_word_offsets(texts, separators)
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined.translate(None, b" "))]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(starts), buffers
    ).dictionary_encode()

    is_too_long = pc.greater(pc.binary_length(encoded.dictionary), MAX_WORD_BYTES)
    digests = [
        b" " + sha256(word).digest()
        for word in encoded.dictionary.filter(is_too_long).to_pylist()
    ]
    words = pc.replace_with_mask(
        encoded.dictionary, is_too_long, pa.array(digests, pa.binary())
    )
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    return Tokens(
        words,
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(starts, text_ends), prepend=0),
    )


def to_byte_spans(
    texts: pa.Array, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Convert spans from word offsets to byte offsets. `text_indices` identifies the text containing each span."""
    _, word_starts, word_ends = _concat_with_word_offsets(texts, WHITE_SPACE)
    text_starts = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy() + 1))
    first_word_indices = np.searchsorted(word_starts, text_starts)[text_indices]
    return (
        np.array(
            [
                word_starts[first_word_indices + starts],
                word_ends[first_word_indices + ends - 1],
            ]
        )
        - text_starts[text_indices]
    )


def lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each word in `vocabulary`, or -1 for out-of-vocabulary words."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
