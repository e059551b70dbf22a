"""Build a shard's suffix array and longest common prefix (LCP) array by induced sorting, in bounded memory.

A suffix is L-type if it is greater than the next suffix in the text, and S-type otherwise. A leftmost S-type (LMS)
suffix directly follows an L-type one. Once the LMS suffixes are sorted, an ascending and a descending pass induce the
order of the rest: each suffix popped from a priority queue pushes the suffix starting one symbol earlier. The LMS
suffixes are sorted by ranking the LMS substrings between them and recursing on the reduced text (Bingmann, Fischer and
Osipov, "Inducing Suffix and LCP Arrays in External Memory", 2013).

Each queued tuple holds a suffix's position, its first symbol as the sort key, and its LCP with the previous suffix.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from riskloom.llm.spilling import ScratchSpace, SpillingQueue

Suffixes = tuple[np.ndarray, np.ndarray]
"""A batch of suffix positions and the LCP length of each suffix with the previous one."""

_INDUCED, _SEED = False, True
_UNKNOWN = -1
_SAMPLES_PER_RANGE = 16


def sort_suffixes(
    text: np.ndarray, limit: int, scratch: ScratchSpace
) -> Iterator[Suffixes]:
    """Yield all suffixes of an array of non-negative symbols in descending order, with LCPs capped at `limit`."""
    if len(text):
        level = _RecursionLevel(text, scratch)
        for positions, lcp, _ in level.induce(level.sorted_valleys(limit), limit):
            yield positions, lcp


def _shift_right(values: np.ndarray, first: int) -> np.ndarray:
    return np.concatenate([np.array([first], values.dtype), values[:-1]])


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable `argsort` by packing each key with its index and using the much faster `np.sort`."""
    return np.sort((keys.astype(np.int64) << 28) + np.arange(len(keys))) & (
        (1 << 28) - 1
    )


class _LcpTracker:
    """Compute the LCP of two suffixes as a range minimum over the LCPs dequeued between them."""

    def __init__(self, last_inducers: np.ndarray) -> None:
        self._last_inducers = last_inducers
        self._clock = 1
        # Monotonic stack: a value from an earlier batch can only be a minimum if it is below all later values.
        self._times = np.empty(0, np.int64)
        self._values = np.empty(0, np.int16)

    def carried(
        self, lcp: np.ndarray, inducers: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Record a batch and return each inducer's LCP with the previous inducer that has the same preceding symbol.

        `inducers` must be grouped by preceding symbol.
        """
        values = np.concatenate([self._values, lcp.astype(np.int16)])
        stack_size = len(self._values)
        group_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        group_ends = np.roll(group_starts - 1, -1)
        high = inducers + stack_size
        low = np.roll(high, 1) + 1
        low[group_starts] = np.searchsorted(
            self._times, self._last_inducers[symbols[group_starts]], side="right"
        )
        self._last_inducers[symbols[group_ends]] = self._clock + inducers[group_ends]

        levels = np.frexp(high - low + 1)[1] - 1
        sparse_table = np.empty((levels.max(initial=0) + 1, len(values)), np.int16)
        sparse_table[0] = values
        for level in range(1, len(sparse_table)):
            half = 1 << (level - 1)
            np.minimum(
                sparse_table[level - 1, :-half],
                sparse_table[level - 1, half:],
                out=sparse_table[level, :-half],
            )
        row_offsets = levels * np.int64(len(values))

        start = len(values) - 1 - np.argmin(values[::-1])
        suffix_minima = np.minimum.accumulate(values[start:][::-1])[::-1]
        retained = start + np.flatnonzero(
            np.append(suffix_minima[:-1] < suffix_minima[1:], True)
        )
        older, newer = np.split(retained, [np.searchsorted(retained, stack_size)])
        self._times, self._values = (
            np.append(self._times[older], self._clock + newer - stack_size),
            values[retained],
        )
        self._clock += len(lcp)
        return np.minimum(
            sparse_table.take(row_offsets + low),
            sparse_table.take(row_offsets + high + 1 - (1 << levels)),
        )


class _RecursionLevel:
    """The text at one recursion level. Its alphabet is split into buckets of one symbol or about a batch of suffixes."""

    def __init__(self, text: np.ndarray, scratch: ScratchSpace) -> None:
        self.text, self.scratch = text, scratch
        self.index = np.int32 if len(text) < 1 << 30 else np.int64
        sample = np.random.default_rng(0).integers(
            len(text), size=(len(text) // scratch.batch + 4, _SAMPLES_PER_RANGE)
        )
        splitters = np.sort(text[sample], axis=None)[::_SAMPLES_PER_RANGE].astype(
            np.int64
        )
        self.edges = np.unique(
            [0, *splitters, *(splitters + 1), int(text.max()) + 1]
        ).astype(self.index)

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each pair of suffixes by direct symbol comparison, capped at `limit`."""
        max_lcp = np.minimum(limit, len(self.text) - np.maximum(left, right))
        lcp, active, stride = (
            np.zeros(len(left), np.int64),
            np.flatnonzero(max_lcp > 0),
            4,
        )
        while active.size:
            offsets = np.arange(stride)[:, None] + lcp[active]
            matches = np.equal(
                *(
                    self.text.take(side[active] + offsets, mode="clip")
                    for side in (left, right)
                )
            )
            for step in range(1, stride):
                matches[step] &= matches[step - 1]
            lcp[active] += matches.sum(axis=0, dtype=np.int8)
            active, stride = active[matches[-1] & (lcp[active] < max_lcp[active])], min(
                2 * stride, 32
            )
        return np.minimum(lcp, np.maximum(max_lcp, 0))

    def induce(
        self, lms_suffixes: Iterable[Suffixes], limit: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Induce all suffixes in descending order from ascending LMS suffixes, flagging those that are L-type."""
        l_suffixes = (
            (pos[~is_seed], lcp[~is_seed])
            for pos, lcp, is_seed in self._pass(lms_suffixes, 1, limit)
        )
        return self._pass(self._reversed(l_suffixes), -1, limit)

    def sorted_valleys(self, limit: int) -> Iterator[Suffixes]:
        """Yield the LMS suffixes in ascending order.

        LCPs in the reduced text are converted to symbol counts, then extended by comparing the next LMS substring.
        """
        lms_positions = self.scratch.concatenated(self._valleys_and_end(), self.index)
        reduced_text = self._names(lms_positions)
        last_position = len(self.text)
        for indices, reduced_lcp in self._reversed(
            sort_suffixes(reduced_text, limit // 2 + 1, self.scratch)
        ):
            positions = lms_positions[indices]
            base_lcp = lms_positions[indices + reduced_lcp] - positions
            extra_lcp = self.common_prefix(
                positions + base_lcp,
                _shift_right(positions, last_position) + base_lcp,
                limit - base_lcp,
            )
            last_position = positions[-1]
            yield positions, np.minimum(base_lcp + extra_lcp, limit)

    def _valleys_and_end(self) -> Iterator[np.ndarray]:
        pending_descent = np.empty(0, np.int64)
        for start in range(1, len(self.text), self.scratch.batch):
            diffs = np.diff(
                self.text[start - 1 : start + self.scratch.batch].astype(self.index)
            )
            positions = np.append(pending_descent, start + np.flatnonzero(diffs))
            is_descent = np.append(
                np.ones(len(pending_descent), bool), diffs[diffs != 0] < 0
            )
            yield positions[:-1][is_descent[:-1] & ~is_descent[1:]]
            pending_descent = positions[-1:][is_descent[-1:]]
        yield np.array([len(self.text)])

    def _names(self, lms_positions: np.ndarray) -> np.ndarray:
        """Return the dense rank (lexicographic name) of each LMS substring."""
        count = len(lms_positions) - 1
        # LMS positions are never adjacent, so `position // 2` is a unique index.
        ranks = self.scratch.zeros(count, self.index)
        lms_index = self.scratch.zeros(len(self.text) // 2, self.index)

        def generate_seeds() -> Iterator[Suffixes]:
            for start in range(0, count, self.scratch.batch):
                indices = np.arange(start, min(start + self.scratch.batch, count))
                lms_index[lms_positions[indices] // 2] = indices
                yield lms_positions[indices][
                    _stable_argsort(self.text[lms_positions[indices]])
                ], np.zeros_like(indices)

        def sort_lms_substrings() -> Iterator[Suffixes]:
            for positions, _, is_l_type in self.induce(generate_seeds(), limit=0):
                s_positions = positions[~is_l_type & (positions > 0)]
                lms_batch = s_positions[
                    self.text[s_positions - 1] > self.text[s_positions]
                ]
                yield lms_batch, np.zeros_like(lms_batch)

        last_position = len(self.text)
        last_length = 0
        last_rank = -1
        for positions, _ in self._reversed(sort_lms_substrings()):
            indices = lms_index[positions // 2]
            lengths = lms_positions[indices + 1] - positions + 1
            lcp_limits = lengths * (lengths == _shift_right(lengths, last_length))
            is_distinct = (
                self.common_prefix(
                    positions, _shift_right(positions, last_position), lcp_limits
                )
                < lengths
            )
            ranks[indices] = last_rank + np.cumsum(is_distinct)
            last_position = positions[-1]
            last_length = lengths[-1]
            last_rank = ranks[indices[-1]]
        return ranks

    def _reversed(self, batches: Iterable[Suffixes]) -> Iterator[Suffixes]:
        with SpillingQueue(self.scratch) as stack:
            depth, carry = 0, 0
            for depth, batch in enumerate(
                (batch for batch in batches if len(batch[0])), start=1
            ):
                stack.push(depth, np.array(batch, self.index)[:, ::-1])
            for positions, lcp in (
                batch for level in range(depth, 0, -1) for batch in stack.drain(level)
            ):
                yield positions, _shift_right(lcp, carry)
                carry = lcp[-1]

    def _keys(self, positions: np.ndarray, direction: int) -> np.ndarray:
        return np.multiply(self.text.take(positions), direction, dtype=self.index)

    def _pass(
        self, seeds: Iterable[Suffixes], direction: int, limit: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Merge sorted seeds with the suffixes they induce, flagging the seeds. Seeds sort last within each key."""
        edges = self.edges if direction > 0 else 1 - self.edges[::-1]
        lcp_tracker = _LcpTracker(self.scratch.zeros(self.edges[-1], self.index))
        last = (0, edges[0] - 1, _SEED)
        with SpillingQueue(self.scratch) as queue:

            def push(kind: bool, *fields: np.ndarray) -> None:
                tuples = np.array(fields, self.index)
                offsets = np.searchsorted(fields[1], edges).tolist()
                for bucket in np.flatnonzero(np.diff(offsets)).tolist():
                    queue.push(
                        (bucket, kind), tuples[:, offsets[bucket] : offsets[bucket + 1]]
                    )

            for positions, lcp in seeds:
                push(_SEED, positions, self._keys(positions, direction), lcp)
            if direction > 0:
                push(
                    _INDUCED,
                    np.array([len(self.text) - 1]),
                    self.text[-1:],
                    np.array([0]),
                )

            for (positions, keys, lcp), is_seed, min_push_key in self._in_order(
                queue, edges, direction
            ):
                induced_keys = self._keys(positions - 1, direction)
                inducers = np.flatnonzero(
                    (induced_keys >= np.maximum(keys + is_seed, min_push_key))
                    & (positions > 0)
                )
                inducers = inducers[_stable_argsort(induced_keys[inducers])]
                induced_keys, induced_lcp = induced_keys[inducers], np.zeros(
                    len(inducers), self.index
                )
                if limit:
                    prev_positions, prev_keys, prev_is_seed = map(
                        _shift_right, (positions, keys, is_seed), last
                    )
                    unresolved = np.flatnonzero(
                        (keys == prev_keys)
                        & ((lcp == _UNKNOWN) | (is_seed & ~prev_is_seed))
                    )
                    lcp[unresolved] = self.common_prefix(
                        positions[unresolved], prev_positions[unresolved], limit
                    )
                    lcp *= keys == prev_keys
                    induced_lcp = np.minimum(
                        lcp_tracker.carried(lcp, inducers, induced_keys * direction)
                        + 1,
                        limit,
                    )
                    last = positions[-1], keys[-1], is_seed[-1]
                push(_INDUCED, positions[inducers] - 1, induced_keys, induced_lcp)
                yield positions, lcp, is_seed

    def _in_order(
        self, queue: SpillingQueue, edges: np.ndarray, direction: int
    ) -> Iterator[tuple]:
        """Drain the queue in key order, yielding each batch with its seed mask and the minimum key it may push to."""
        for bucket, (low, high) in enumerate(pairwise(edges)):
            batches = (
                (tuples, kind)
                for kind in (_INDUCED, _SEED)
                for tuples in queue.drain((bucket, kind))
            )
            batches = (
                (tuples, np.full(tuples.shape[1], kind)) for tuples, kind in batches
            )
            if high - low == 1:
                yield from ((tuples, is_seed, low) for tuples, is_seed in batches)
            elif pending := list(batches):
                yield *self._completed(
                    *map(np.hstack, zip(*pending)), high, direction
                ), high

    def _completed(
        self, tuples: np.ndarray, is_seed: np.ndarray, high: int, direction: int
    ) -> Suffixes:
        """Sort a bucket's tuples together with all tuples they induce within it, and return them with a seed mask."""
        queued_count = len(is_seed)
        generations = [tuples]
        parents = []
        offset, min_key_step = 0, is_seed
        while generations[-1].size:
            positions, keys, _ = generations[-1]
            induced_keys = self._keys(positions - 1, direction)
            inducers = np.flatnonzero(
                (induced_keys >= keys + min_key_step)
                & (induced_keys < high)
                & (positions > 0)
            )
            unknown_lcp = np.full(len(inducers), _UNKNOWN)
            generations.append(
                np.array(
                    [positions[inducers] - 1, induced_keys[inducers], unknown_lcp],
                    self.index,
                )
            )
            parents.append(offset + inducers)
            offset, min_key_step = offset + len(positions), 0
        tuples = np.hstack(generations)
        parents = np.concatenate(parents)

        # Within a key, newly induced tuples sort after queued ones and before seeds, in the order of their parents.
        priorities = np.append(2 * is_seed, np.ones(len(parents), np.int64))
        order = _stable_argsort(3 * tuples[1].astype(np.int64) + priorities)
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        slots = np.sort(ranks[queued_count:])
        while not np.array_equal(
            order[slots],
            new_order := queued_count
            + np.lexsort((ranks[parents], tuples[1, queued_count:])),
        ):
            order[slots], ranks[new_order] = new_order, slots
        return tuples.take(order, axis=1), priorities[order] == 2
