"""Disk-backed arrays and a spillable priority queue for tasks whose shard does not fit in memory."""

from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass
from io import SEEK_END
from tempfile import TemporaryFile
from typing import Self

import numpy as np
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class ScratchSpace:
    """A task's spill directory (`folder`), tuples per batch (`batch`) and in-memory tuple limit per queue (`held`).

    Spill files are anonymous temporary files that are deleted when the task ends. Task retries do not depend on them.
    """

    folder: str
    batch: int = 1 << 16
    held: int = 1 << 22

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled, memory-mapped array."""
        with TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length + 1))[:length]

    def concatenated(
        self, chunks: Iterable[np.ndarray], dtype: DTypeLike
    ) -> np.ndarray:
        """Concatenate the chunks into a single memory-mapped array."""
        with TemporaryFile(dir=self.folder) as file:
            file.writelines(np.ascontiguousarray(chunk, dtype) for chunk in chunks)
            file.flush()
            return (
                np.asarray(np.memmap(file, dtype, "r"))
                if file.tell()
                else np.empty(0, dtype)
            )


class SpillingQueue:
    """A bucketed priority queue of tuples stored as array columns, with FIFO order within each priority."""

    def __init__(self, scratch: ScratchSpace) -> None:
        self._scratch = scratch
        self._file = TemporaryFile(dir=scratch.folder)
        self._spilled: dict[Hashable, deque[int]] = defaultdict(deque)
        self._fresh: dict[Hashable, deque[np.ndarray]] = defaultdict(deque)
        self._held = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def push(self, priority: Hashable, tuples: np.ndarray) -> None:
        """Enqueue tuples, spilling all buffers to disk if the in-memory limit is exceeded."""
        self._fresh[priority].append(tuples.copy())
        self._held += tuples.shape[1]
        if self._held > self._scratch.held:
            for buffer_priority, buffer in self._fresh.items():
                while buffer:
                    self._spilled[buffer_priority].append(self._file.seek(0, SEEK_END))
                    np.save(self._file, self._take(buffer))

    def drain(self, priority: Hashable) -> Iterator[np.ndarray]:
        """Dequeue all tuples with the given priority in batches, including any pushed during iteration."""
        spill_offsets = self._spilled[priority]
        buffer = self._fresh[priority]
        while spill_offsets or buffer:
            if spill_offsets:
                self._file.seek(spill_offsets.popleft())
                yield np.load(self._file)
            else:
                yield self._take(buffer)

    def _take(self, buffer: deque[np.ndarray]) -> np.ndarray:
        chunks = []
        target_remaining = self._held - self._scratch.batch
        while buffer and self._held > target_remaining:
            chunks.append(buffer.popleft())
            self._held -= chunks[-1].shape[1]
        return np.concatenate(chunks, axis=1)
