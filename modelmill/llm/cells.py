"""Integer arrays packed into compressed binary column values (cells).

Shuffling one row per word moves several times the size of the corpus. Operators therefore shuffle
one row per text block and hash bucket, with that bucket's values packed into a few cells. A block
is split into at most about `FAN_OUT` rows to avoid tiny cells; with more buckets than that, values
are routed to their target bucket over several shuffle stages.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import zstandard

from modelmill.llm.arrays import run_start_mask

FAN_OUT = 1 << 10


class CellCodec:
    """Packs and unpacks cells. Holds compression state, so create one instance per task."""

    def __init__(self) -> None:
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, values: np.ndarray) -> bytes:
        """Byte-shuffle 64-bit integers (group their bytes by significance) and compress them."""
        byte_planes = (
            np.ascontiguousarray(values).view(np.uint8).reshape(len(values), 8).T
        )
        return self._compressor.compress(byte_planes.tobytes())

    def unpack(self, cell: bytes) -> np.ndarray:
        """Decode the output of `pack` into signed 64-bit integers."""
        byte_planes = np.frombuffer(
            self._decompressor.decompress(cell), np.uint8
        ).reshape(8, -1)
        return np.stack(byte_planes, axis=1).view(np.int64).ravel()

    def pack_ascending(self, values: np.ndarray) -> bytes:
        """Delta-encode and compress mostly ascending integers."""
        return self.pack(np.diff(values.view(np.int64), prepend=0))

    def unpack_ascending(self, cell: bytes) -> np.ndarray:
        """Decode the output of `pack_ascending` into signed 64-bit integers."""
        return np.cumsum(self.unpack(cell))


def bucket_slices(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Return a (bucket id, slice) pair for each distinct bucket in a sorted array of bucket ids."""
    starts = np.flatnonzero(run_start_mask(buckets))
    slices = (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(buckets)])
    )
    return zip(buckets[starts].tolist(), slices)


def next_span(span: int, fan_out: int) -> int:
    """Return the bucket range width after one shuffle stage splits `span` buckets `fan_out` ways."""
    if fan_out < 2:
        raise ValueError(f"the fan-out must be at least 2, not {fan_out}")
    return math.ceil(span / fan_out)


def address(range_index: int, span: int, sender_id: int) -> int:
    """Hash a sender to one of the `span` buckets in range `range_index`. Deterministic across retries."""
    return range_index * span + zlib.crc32(str(sender_id).encode()) % span
