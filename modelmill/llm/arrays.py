"""NumPy helpers for ragged arrays, stored as flat values and row `offsets` like an Arrow list array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

Fields = tuple[np.ndarray, ...]
Index = np.ndarray | slice

HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(HASH_BASE, -1, 2**64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def range_hashes(values: np.ndarray, starts: Index, ends: Index) -> np.ndarray:
    """Compute the Rabin-Karp hash of each `values[start:end]`, in constant time per range.

    The polynomial hash modulo 2^64 is the difference of two prefix sums, shifted back to power zero
    so that equal ranges have the same hash regardless of position.
    """
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(len(prefix_sums), _INVERSE_HASH_BASE, np.uint64)
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets: the start of each row, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each row independently of the others. Empty rows sum to zero."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    sums[non_empty_rows] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty_rows], dtype=dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of all occurrences of duplicated values, and one representative index per such value."""
    order = np.argsort(values)
    is_first = run_start_mask(values[order])
    is_last = np.roll(is_first, -1)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[~(is_first & is_last)]] = True
    return is_duplicate, order[is_first & ~is_last]


def find_duplicates_by_row(
    row_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply `find_duplicates` to the hashes within each row."""
    return find_duplicates(hashes + row_ids.view(np.uint64) * HASH_BASE)


def merge_intervals(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Fields:
    """Merge adjacent or overlapping intervals per row. Each row's starts and ends must be sorted ascending."""
    is_group_start = run_start_mask(row_ids)
    is_group_start[1:] |= starts[1:] > ends[:-1]
    return (
        row_ids[is_group_start],
        starts[is_group_start],
        ends[np.roll(is_group_start, -1)],
    )


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is true inside the given sorted, non-overlapping intervals."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def concatenate(chunks: Iterable[Fields]) -> Fields:
    """Concatenate columnar chunks, each holding one array per field."""
    return tuple(map(np.concatenate, zip(*chunks)))


def coalesce_chunks(chunks: Iterable[Fields], min_records: int) -> Iterator[Fields]:
    """Coalesce a stream of chunks so that each has at least `min_records` records; the last may have fewer."""
    buffer, num_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += len(chunk[0])
        if num_buffered >= min_records:
            coalesced = concatenate(buffer)
            buffer = []
            num_buffered = 0
            yield coalesced
    if num_buffered:
        yield concatenate(buffer)


def to_span_lists(
    num_rows: int, row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build one Arrow list of `struct<start: long, end: long>` per row. `row_ids` must be sorted ascending."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(num_rows + 1)), spans
    )


def flatten(list_array: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten an Arrow list array into (row indices, elements). Null lists are treated as empty."""
    return (
        offsets_to_row_ids(
            counts_to_offsets(list_array.value_lengths().fill_null(0).to_numpy())
        ),
        list_array.flatten(),
    )
