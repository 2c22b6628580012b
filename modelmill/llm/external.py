"""Arrays and a priority queue that spill to disk when a task's memory budget is exhausted."""

from __future__ import annotations

import os
import tempfile
import weakref
from collections.abc import Iterable, Iterator

import numpy as np

from modelmill.llm import arrays

MAX_RUNS = 32


class ScratchAllocator:
    """Allocates arrays in memory up to a total of `memory_bytes`, then as memory-mapped files.

    The files are anonymous and stored in Spark's spill directory for Python workers, so they are
    deleted with the task and retries do not depend on them. `block` is the number of elements to
    process at a time.
    """

    def __init__(self, memory_bytes: int) -> None:
        self.block = min(max(memory_bytes // 512, 16), 1 << 16)
        self.spilled_bytes = 0
        self._free = memory_bytes
        self._folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None

    def zeros(self, size: int, dtype: type | np.dtype) -> np.ndarray:
        """Allocate a zero-filled array."""
        num_bytes = size * np.dtype(dtype).itemsize
        if num_bytes <= self._free:
            values = np.zeros(size, dtype)
            self._free -= num_bytes
            weakref.finalize(values, self._release, num_bytes)
            return values
        self.spilled_bytes += num_bytes
        with tempfile.TemporaryFile(dir=self._folder) as file:
            return np.memmap(file, dtype, "w+", shape=size).view(np.ndarray)

    def keep(self, values: np.ndarray) -> np.ndarray:
        """Return a copy of `values` that counts against the memory budget."""
        copy = self.zeros(len(values), values.dtype)
        copy[:] = values
        return copy

    def join(self, chunks: Iterable[arrays.Fields]) -> arrays.Fields:
        """Concatenate a stream of array tuples field by field, spilling to disk if needed."""
        buffers: dict[int, tuple[np.ndarray, int]] = {}
        for chunk in chunks:
            for field_idx, field in enumerate(chunk):
                buffer, size = buffers.get(field_idx, (np.zeros(0, field.dtype), 0))
                if size + len(field) > len(buffer):
                    old_buffer, buffer = buffer, self.zeros(
                        2 * size + len(field), field.dtype
                    )
                    buffer[:size] = old_buffer[:size]
                buffer[size : size + len(field)] = field
                buffers[field_idx] = buffer, size + len(field)
        return tuple(buffer[:size] for buffer, size in buffers.values())

    def blocks(self, size: int) -> Iterable[slice]:
        """Split `size` positions into slices of at most `block` elements."""
        return (
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        )

    def _release(self, num_bytes: int) -> None:
        self._free += num_bytes


class ExternalPriorityQueue:
    """A priority queue of (key, value) pairs of 64-bit integers that are pushed and popped in bulk.

    Pairs up to a key limit form a sorted in-memory head of about `head_size`. Larger keys are buffered
    and flushed as sorted runs to scratch space, and the head is refilled from all runs when it is
    empty. The shortest runs are merged when there are too many. Keys must be distinct and non-negative.
    """

    def __init__(self, scratch: ScratchAllocator, head_size: int) -> None:
        self._scratch = scratch
        self._head_size = head_size
        self._keys = self._values = np.zeros(0, np.int64)
        self._limit = -1
        self._buffer: list[arrays.Fields] = []
        self._buffered = 0
        self._runs: list[arrays.Fields] = []

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add pairs, which must be sorted by key."""
        split = keys.searchsorted(self._limit, "right")
        if split:
            self._keys, self._values = _merge_sorted_runs(
                [(self._keys, self._values), (keys[:split], values[:split])]
            )
        if split < len(keys):
            self._buffer.append((keys[split:], values[split:]))
            self._buffered += len(keys) - split
            if self._buffered >= 4 * self._scratch.block:
                self._flush()

    def peek(self, count: int) -> arrays.Fields:
        """Return up to `count` of the smallest pairs in order; the result is empty only if the queue is."""
        if not len(self._keys):
            self._refill()
        return self._keys[:count], self._values[:count]

    def pop(self, count: int) -> None:
        """Remove the first `count` pairs returned by `peek`."""
        self._keys, self._values = self._keys[count:], self._values[count:]

    def _flush(self) -> None:
        if self._buffer:
            self._runs.append(
                tuple(map(self._scratch.keep, _merge_sorted_runs(self._buffer)))
            )
            self._buffer, self._buffered = [], 0
        if len(self._runs) > MAX_RUNS:
            self._runs.sort(key=lambda run: len(run[0]))
            shortest = self._runs[: MAX_RUNS // 2]
            self._runs[: MAX_RUNS // 2] = [
                self._scratch.join(
                    _drain_sorted_runs(shortest, 4 * self._scratch.block)
                )
            ]

    def _refill(self) -> None:
        self._flush()
        if self._runs:
            self._keys, self._values = next(
                _drain_sorted_runs(self._runs, self._head_size)
            )
            self._limit = self._keys[-1]


def _drain_sorted_runs(
    runs: list[arrays.Fields], batch_size: int
) -> Iterator[arrays.Fields]:
    """Consume sorted runs in place, yielding their pairs in key order in batches of about `batch_size`."""
    while runs:
        # Sample evenly spaced keys from the front of each run to choose the limit without a full scan.
        stride = max(1, batch_size // len(runs) // 2)
        limit = np.sort(
            np.concatenate([keys[:batch_size][::-stride] for keys, _ in runs])
        )[: batch_size // stride][-1]
        splits = [
            (keys, values, keys.searchsorted(limit, "right")) for keys, values in runs
        ]
        runs[:] = [
            (keys[end:], values[end:])
            for keys, values, end in splits
            if end < len(keys)
        ]
        yield _merge_sorted_runs(
            [(keys[:end], values[:end]) for keys, values, end in splits if end]
        )


def _merge_sorted_runs(runs: list[arrays.Fields]) -> arrays.Fields:
    keys, values = arrays.concatenate(runs)
    order = keys.argsort(kind="stable")
    return keys[order], values[order]
