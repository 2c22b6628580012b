"""Find the positions of duplicate fingerprints in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from modelmill.llm import arrays
from modelmill.llm.cells import FAN_OUT, CellCodec, address, bucket_slices, next_span
from modelmill.llm.corpus import choose_group_count, save_step

MAX_RECORDS_IN_MEMORY = 1 << 19

_CELL_SCHEMA = "bucket long, hashes binary, keys binary, places binary, targets binary"
# Sentinels: a hash of _KNOWN flags a known duplicate position; a position of _NOWHERE, a known duplicate hash.
_KNOWN, _NOWHERE = 0, -1


class Fingerprints(NamedTuple):
    """Content hashes with their document keys and positions.

    `routes` is a second hash that selects the bucket. Two fingerprints match only if both hash and
    bucket are equal. The bucket count grows with the corpus, so the false positive probability per
    position stays near 1e-13 at any scale.
    """

    hashes: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    routes: np.ndarray


def find_duplicate_positions(
    df: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], Iterator[Fingerprints]],
    expected: float,
    in_memory: int = MAX_RECORDS_IN_MEMORY,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return the `key` and sorted duplicate positions (`places`) of each document with duplicate fingerprints.

    `expected` is the estimated number of fingerprints. Duplicates within a block of `in_memory` records
    are resolved before the shuffle: one marker goes to the hash's bucket and the positions are partitioned
    by document. Each bucket is aggregated block by block, so a fingerprint may be arbitrarily frequent.
    """
    buckets = choose_group_count(df, expected, 2 * in_memory)
    span = next_span(buckets, fan_out)

    def partition_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fingerprints = (chunk for batch in batches for chunk in fingerprint_fn(batch))
        for block in arrays.coalesce_chunks(fingerprints, in_memory):
            yield _pack_cells(
                _resolve_local_duplicates(Fingerprints(*block)),
                buckets,
                span,
                TaskContext.get().partitionId(),
            )

    def find_bucket_duplicates(
        bucket: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for block in arrays.coalesce_chunks(_unpack_cells(batches), 2 * in_memory):
            hashes, keys, positions = arrays.concatenate([*pending, block])
            is_duplicate, marker_indices = arrays.find_duplicates(hashes)
            is_duplicate |= hashes == _KNOWN
            if (should_emit := is_duplicate & (positions != _NOWHERE)).any():
                yield _pack_cells(
                    _mark_as_duplicates(keys[should_emit], positions[should_emit]),
                    buckets,
                    span,
                    bucket[0].as_py(),
                )
            is_duplicate[marker_indices], positions[marker_indices] = False, _NOWHERE
            pending = [
                (hashes[~is_duplicate], keys[~is_duplicate], positions[~is_duplicate])
            ]

    shuffle = partial(
        _shuffle_to_buckets,
        buckets=buckets,
        span=span,
        fan_out=fan_out,
        in_memory=in_memory,
    )
    cells_by_hash = df.mapInArrow(partition_fingerprints, _CELL_SCHEMA)
    cells_by_document = shuffle(cells_by_hash).applyInArrow(
        find_bucket_duplicates, _CELL_SCHEMA
    )
    positions_df = shuffle(cells_by_document).applyInArrow(
        _collect_positions, "key long, places array<long>"
    )
    return save_step(positions_df, "recurring")


def _shuffle_to_buckets(
    cells: DataFrame, buckets: int, span: int, fan_out: int, in_memory: int
) -> GroupedData:
    """Group cells by target bucket in a multi-stage shuffle. Each input cell covers a range of `span` buckets."""
    if span == 1:
        return cells.groupBy("bucket")
    next_stage_span = next_span(span, fan_out)

    def repartition_cells(
        bucket: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in arrays.coalesce_chunks(
            _unpack_cells(batches, "targets"), in_memory
        ):
            yield _pack_cells(
                Fingerprints(*block), buckets, next_stage_span, bucket[0].as_py()
            )

    return _shuffle_to_buckets(
        cells.groupBy("bucket").applyInArrow(repartition_cells, _CELL_SCHEMA),
        buckets,
        next_stage_span,
        fan_out,
        in_memory,
    )


def _mark_as_duplicates(keys: np.ndarray, positions: np.ndarray) -> Fingerprints:
    """Build records for known duplicate positions, routed by document key."""
    return Fingerprints(
        np.full(len(keys), _KNOWN, np.uint64),
        keys,
        positions,
        arrays.mix64(keys.view(np.uint64)),
    )


def _resolve_local_duplicates(block: Fingerprints) -> Fingerprints:
    is_duplicate, marker_indices = arrays.find_duplicates(block.hashes)
    unique_records, markers = (
        Fingerprints(*(field[selector] for field in block))
        for selector in (~is_duplicate, marker_indices)
    )
    markers.places[:] = _NOWHERE
    return Fingerprints(
        *arrays.concatenate(
            [
                unique_records,
                _mark_as_duplicates(
                    block.keys[is_duplicate], block.places[is_duplicate]
                ),
                markers,
            ]
        )
    )


def _pack_cells(
    records: Fingerprints, buckets: int, span: int, source_id: int
) -> pa.RecordBatch:
    """Serialize records into one cell per range of `span` buckets."""
    target_buckets = records.routes % buckets
    range_ids = (target_buckets // span).astype(np.min_scalar_type(buckets // span))
    order = np.argsort(range_ids, kind="stable")
    codec = CellCodec()
    hashes = records.hashes[order]
    keys = records.keys[order]
    positions = records.places[order]
    return pa.RecordBatch.from_pylist(
        [
            {
                "bucket": address(range_id, span, source_id),
                "hashes": hashes[run].tobytes(),
                "keys": codec.pack_ascending(keys[run]),
                "places": codec.pack(positions[run]),
                "targets": codec.pack(target_buckets[order[run]]) if span > 1 else b"",
            }
            for range_id, run in bucket_slices(range_ids[order])
        ]
    )


def _unpack_cells(
    batches: Iterator[pa.RecordBatch], *extra_cols: str
) -> Iterator[arrays.Fields]:
    codec = CellCodec()
    for batch in batches:
        for row in batch.to_pylist():
            hashes = np.frombuffer(row["hashes"], np.uint64)
            yield hashes, codec.unpack_ascending(row["keys"]), *(
                codec.unpack(row[name]) for name in ("places", *extra_cols)
            )


def _collect_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _, keys, positions = arrays.concatenate(_unpack_cells(batches))
    order = np.lexsort((positions, keys))
    group_starts = np.flatnonzero(arrays.run_start_mask(keys[order]))
    position_lists = pa.ListArray.from_arrays(
        np.append(group_starts, len(keys)), positions[order]
    )
    yield pa.record_batch({"key": keys[order[group_starts]], "places": position_lists})
