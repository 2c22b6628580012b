"""Text batches packed into a single buffer for vectorized tokenization and hashing."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelmill.llm import arrays

# Small enough that a slice's intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def byte_class(members: Iterable[int]) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    member_set = set(members)
    return bytes(byte in member_set for byte in range(256))


NOT_SPACE = byte_class(set(range(256)) - set(string.whitespace.encode()))
NOT_LINE_FEED = byte_class(set(range(256)) - set(b"\n"))
ALPHANUMERIC = byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)
UTF8_CONTINUATION = byte_class(range(0x80, 0xC0))


def iter_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column at text boundaries into slices of about `limit` bytes; a longer text ends its slice."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy() + 1
    slice_starts = np.flatnonzero(
        arrays.run_start_mask(arrays.counts_to_offsets(lengths)[:-1] // limit)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(column)])
    )


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges in a `Texts` buffer; `bounds` delimits the spans of each text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first span index of each sliding window of `size` spans within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), arrays.expand_ranges(
            self.bounds[:-1], counts
        )


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts, each followed by a line feed; `bounds` holds their start offsets in `data`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        # Pad the buffer so that an 8-byte read from any position in a text stays in bounds.
        return cls(
            b"\n".join([*texts, b"\n" * 8]), arrays.counts_to_offsets(lengths + 1)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.bounds) - 1

    def lower(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.bounds)

    def loads(self, width: int = 1) -> np.ndarray:
        """Return a zero-copy view of the `width`-byte unsigned integer starting at each byte offset."""
        return np.ndarray(self.bounds[-1] + 1, f"<u{width}", self.data, strides=1)

    def flags(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count each text's bytes in a `byte_class`, which must exclude the line feed."""
        return np.diff(np.flatnonzero(self.flags(byte_table)).searchsorted(self.bounds))

    def runs(self, byte_table: bytes = NOT_SPACE) -> Spans:
        """Find the maximal runs (words, by default) of a `byte_class`, which must exclude the line feed."""
        starts, ends = map(
            np.ascontiguousarray, arrays.find_true_runs(self.flags(byte_table))
        )
        return Spans(starts, ends, starts.searchsorted(self.bounds))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents, read in 8-byte blocks."""
        blocks = self.loads(8)
        lengths = spans.ends - spans.starts
        heads = blocks[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = arrays.mix64(heads + lengths.view(np.uint64) * arrays.HASH_BASE)

        long_spans = np.flatnonzero(lengths > 8)
        counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, counts)
        offsets = 8 * arrays.expand_ranges(1, counts)
        tails = (
            blocks[spans.starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        tails = arrays.mix64(tails - offsets.view(np.uint64) * arrays.HASH_BASE)
        hashes[long_spans] += arrays.row_sums(tails, arrays.counts_to_offsets(counts))
        return hashes

    def without(
        self, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Remove sorted, non-overlapping byte ranges and return the texts as a binary column."""
        drop_mask = arrays.interval_mask(self.bounds[-1], starts, ends)
        drop_mask[self.bounds[1:] - 1] = True
        removed_counts = np.bincount(text_ids, ends - starts, len(self)).astype(
            np.int64
        )
        offsets = arrays.counts_to_offsets(self.lengths - removed_counts).astype(
            np.int32
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.loads()[:-1][~drop_mask]),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)
