"""Deduplicate byte substrings across the corpus with one suffix array per shard, keeping first occurrences.

The corpus is sharded by content, so all occurrences of a substring are co-located. A substring's *anchor*
is its minimizer (the k-gram with the smallest hash), and a *piece* is a span of text whose substrings all
share one anchor position. Pieces are partitioned by anchor. A piece with a unique anchor cannot match
anything and is filtered out before sharding, and identical pieces are deduplicated to the earliest one.
Where distinct pieces share an anchor, the suffix arrays identify the first occurrence of each of their
substrings, and all other occurrences are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from modelmill.llm import arrays
from modelmill.llm.corpus import (
    Corpus,
    Results,
    annotate,
    save_step,
    unique_column_name,
)
from modelmill.llm.external import ScratchAllocator
from modelmill.llm.induced_sorting import MAX_PREFIX, sorted_suffixes
from modelmill.llm.recurrence import Fingerprints, find_duplicate_positions
from modelmill.llm.texts import Texts, iter_slices
from modelmill.operators.joins import lookup_join

MATCH_BYTES = 100
SHARD_BYTES = 4 << 20
SORT_MEMORY_BYTES = 96 << 20

_PIECE_SCHEMA = "piece binary, anchor_at int, key long, start long"
_PIECES_PER_BATCH = 1 << 15
# Fraction of a piece's bytes that counts toward shard size when the piece skips the suffix sort.
_UNSORTED_WEIGHT = 1 / 16
# Limit each anchor to a small fraction of a shard to avoid partition skew.
_MAX_ANCHOR_SHARE = 1 / 16
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"


def remove_earlier_strings(
    docs: DataFrame,
    length: int = MATCH_BYTES,
    shard_bytes: int = SHARD_BYTES,
    memory_bytes: int = SORT_MEMORY_BYTES,
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by offset, and may overlap. Substrings never cross document
    boundaries, and duplicates are detected on the original input. Each shard holds about `shard_bytes`,
    and its sort spills to disk above `memory_bytes`; neither setting affects the result.

    Adds `n_bytes`, `n_removed`, `removed_spans` (maximal byte ranges, end exclusive) and
    `kept_bytes`, which is binary because a removal may split a multi-byte character.

    Null texts are treated as empty, and texts shorter than `length` are unchanged. Among duplicate rows, one
    counts as the earliest. Null ids sort last, and conflicting columns are overwritten.
    """
    if not 0 < length <= MAX_PREFIX:
        raise ValueError(f"the length must be from 1 to {MAX_PREFIX}, not {length}")
    corpus = Corpus.of(docs)
    anchor_length = (length + 2) // 3
    expected_pieces = 2 * corpus.text_bytes / (length - anchor_length + 2)
    candidates_df = find_duplicate_positions(
        corpus.texts(),
        partial(_fingerprint_anchors, length, anchor_length),
        expected_pieces,
    )
    pieces_df = (
        corpus.select("text")
        .join(candidates_df, "key")
        .mapInArrow(partial(_extract_pieces, length), _PIECE_SCHEMA)
    )
    sharded_df = _shard_pieces(pieces_df, length, anchor_length, shard_bytes)
    runs_df = sharded_df.mapInArrow(
        partial(_deduplicate_shard, length, memory_bytes),
        "key long, start long, end long",
    )
    first_occurrences_df = runs_df.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("firsts")
    )
    matches_col = unique_column_name(docs, "found")
    matches_df = candidates_df.join(
        save_step(first_occurrences_df, "first-occurrences"), "key", "left"
    )
    joined_df = corpus.attach(
        matches_df.select("key", struct("places", "firsts").alias(matches_col))
    )
    remove_spans = partial(_remove_duplicate_spans, length)
    return annotate(
        joined_df,
        remove_spans,
        _RESULT_SCHEMA,
        "text",
        f"{matches_col}.places",
        f"{matches_col}.firsts",
    ).drop(matches_col)


def _fingerprint_anchors(
    length: int, anchor: int, batch: pa.RecordBatch
) -> Iterator[Fingerprints]:
    """Yield one fingerprint per piece: its anchor hash and a packed position (see `_decode_piece_layout`)."""
    window_size = length - anchor + 1
    for row_slice in iter_slices(batch["text"]):
        texts = Texts.of(batch["text"][row_slice])
        substring_counts = np.maximum(texts.lengths - length + 1, 0)
        if not substring_counts.any():
            continue
        hashes = arrays.range_hashes(
            texts.loads(), slice(None, -anchor), slice(anchor, None)
        )
        # Pack the position into the low bits so the minimum hash also gives its offset, leftmost on ties.
        minimizers = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < window_size:
            step = min(width, window_size - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step

        is_piece_start = arrays.run_start_mask(minimizers)
        is_piece_start[texts.bounds[:-1][substring_counts > 0]] = True
        starts = np.flatnonzero(is_piece_start)
        row_ids = texts.bounds.searchsorted(starts, "right").clip(max=len(texts)) - 1
        ends = np.minimum(
            np.append(starts[1:], len(minimizers)),
            (texts.bounds[:-1] + substring_counts)[row_ids],
        )
        row_ids, starts, ends = (
            field[starts < ends] for field in (row_ids, starts, ends)
        )
        anchor_positions = (minimizers[starts] & 0xFFFFFFFF).astype(np.int64)
        packed_positions = (
            ((starts - texts.bounds[row_ids]) * length + ends - starts - 1) * length
            + anchor_positions
            - starts
        )
        keys = batch["key"][row_slice].to_numpy()[row_ids]
        yield Fingerprints(
            hashes[anchor_positions],
            keys,
            packed_positions,
            arrays.mix64(hashes[anchor_positions]),
        )


def _decode_piece_layout(places: pa.Array, length: int) -> arrays.Fields:
    """Return each piece's row index, start offset in that row, substring count and anchor offset."""
    row_ids, packed_positions = arrays.flatten(places)
    packed_ranges, anchor_offsets = np.divmod(packed_positions.to_numpy(), length)
    starts, extra_substrings = np.divmod(packed_ranges, length)
    return row_ids, starts, extra_substrings + 1, anchor_offsets


def _extract_pieces(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        texts = Texts.of(chunk["text"])
        layout = _decode_piece_layout(chunk["places"], length)
        for offset in range(0, len(layout[0]), _PIECES_PER_BATCH):
            row_ids, starts, substring_counts, anchor_offsets = (
                field[offset : offset + _PIECES_PER_BATCH] for field in layout
            )
            buffer_starts = texts.bounds[row_ids] + starts
            buffer_ends = buffer_starts + substring_counts + length - 1
            yield pa.record_batch(
                {
                    "piece": [
                        texts.data[start:end]
                        for start, end in zip(
                            buffer_starts.tolist(), buffer_ends.tolist()
                        )
                    ],
                    "anchor_at": anchor_offsets.astype(np.int32),
                    "key": chunk["key"].to_numpy()[row_ids],
                    "start": starts,
                }
            )


def _shard_pieces(
    pieces_df: DataFrame, length: int, anchor: int, shard_bytes: int
) -> DataFrame:
    """Deduplicate pieces and partition them so that equal substrings are co-located.

    Pieces that share an anchor are flagged as `contested` and sorted last in each partition, in corpus order.
    Hot anchors, such as those in boilerplate lines, are extended until the skew is resolved.
    At full length, an anchor has a single distinct piece.
    """
    balanced_dfs, total_weighted_bytes = [], 0
    while True:
        earliest_df = pieces_df.groupBy("piece", "anchor_at").agg(
            F.min(struct("key", "start")).alias("first")
        )
        anchor_hash = xxhash64(substring("piece", col("anchor_at") + 1, anchor)).alias(
            "anchor"
        )
        distinct_df = save_step(
            earliest_df.select("piece", "anchor_at", "first.*", anchor_hash), "pieces"
        )
        anchor_stats_df = distinct_df.groupBy("anchor").agg(
            F.sum(octet_length("piece")).alias("load"), count("*").alias("pieces")
        )
        is_hot = col("load") > max(shard_bytes * _MAX_ANCHOR_SHARE, 2 * length)
        weighted_bytes = ceil(
            col("load") * when(col("pieces") > 1, 1).otherwise(_UNSORTED_WEIGHT)
        )
        n_hot_anchors, balanced_bytes = anchor_stats_df.agg(
            count_if(is_hot), F.sum(when(~is_hot, weighted_bytes))
        ).first()
        total_weighted_bytes += balanced_bytes or 0
        if not n_hot_anchors:
            break
        flagged_df = lookup_join(
            distinct_df,
            save_step(anchor_stats_df.filter(is_hot).drop("pieces"), "hot-anchors"),
            ["anchor"],
            "left",
        )
        balanced_dfs.append(flagged_df.filter(col("load").isNull()).drop("load"))
        step = (length - anchor + 1) // 2
        pieces_df = _extend_anchors(
            flagged_df.filter(col("load").isNotNull()), length, step
        )
        anchor = anchor + step

    parallelism = pieces_df.sparkSession.sparkContext.defaultParallelism
    n_shards = parallelism * (1 + total_weighted_bytes // (parallelism * shard_bytes))
    partitioned_df = reduce(
        DataFrame.unionByName, balanced_dfs, distinct_df
    ).repartition(n_shards, "anchor")
    flagged_df = partitioned_df.withColumn(
        "contested", count("*").over(Window.partitionBy("anchor")) > 1
    )
    return flagged_df.sortWithinPartitions("contested", "key", "start").select(
        "piece", "key", "start", "contested"
    )


def _extend_anchors(pieces_df: DataFrame, length: int, step: int) -> DataFrame:
    """Split each piece into substrings whose anchor extends `step` bytes left and those where it extends right."""
    anchor_offset = col("anchor_at")
    start = col("start")
    split_offset = greatest(anchor_offset - step + 1, lit(0))
    splits = [
        (substring("piece", 1, split_offset + length - 1), anchor_offset - step, start),
        (
            substring("piece", split_offset + 1, 2 * length),
            anchor_offset - split_offset,
            start + split_offset,
        ),
    ]
    structs = [
        struct(
            piece.alias("piece"), offset.alias("anchor_at"), piece_start.alias("start")
        )
        for piece, offset, piece_start in splits
    ]
    return pieces_df.select("key", inline(array(*structs))).filter(
        octet_length("piece") >= length
    )


def _deduplicate_shard(
    length: int, memory_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the position ranges of first occurrences in a shard.

    Equal substrings have the same anchor offset, so a piece that is not `contested` has only first occurrences.
    """
    for batch in batches:
        uncontested = batch[: batch["contested"].false_count]
        ends = (
            uncontested["start"].to_numpy()
            + pc.binary_length(uncontested["piece"]).to_numpy()
            - length
            + 1
        )
        yield pa.record_batch(
            {"key": uncontested["key"], "start": uncontested["start"], "end": ends}
        )
        if len(uncontested) < len(batch):
            yield from _find_first_occurrences(
                chain([batch[len(uncontested) :]], batches),
                length,
                ScratchAllocator(memory_bytes),
            )


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], length: int, allocator: ScratchAllocator
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of positions in a shard's pieces where a substring's first occurrence starts."""

    def unpack_batch(batch: pa.RecordBatch) -> arrays.Fields:
        pieces = Texts.of(batch["piece"])
        is_valid_start = arrays.interval_mask(
            pieces.bounds[-1], pieces.bounds[:-1], pieces.bounds[1:] - length
        )
        return (
            pieces.loads()[:-1],
            is_valid_start,
            np.diff(pieces.bounds),
            batch["key"].to_numpy(),
            batch["start"].to_numpy(),
        )

    text, is_first, piece_sizes, keys, piece_starts = allocator.join(
        map(unpack_batch, batches)
    )
    # Suffixes with a common `length`-byte prefix are adjacent; their minimum position is the first occurrence.
    sentinel = carried_min = len(text) - 1
    for positions, lcp_lengths in sorted_suffixes(text, length, allocator):
        positions = np.append(
            carried_min, np.where(is_first[positions], positions, sentinel)
        )
        is_group_start = np.append(True, lcp_lengths < length)
        min_positions = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
        is_first[
            positions[positions != min_positions[np.cumsum(is_group_start) - 1]]
        ] = False
        carried_min = min_positions[-1]

    buffer_ends = np.cumsum(
        piece_sizes, out=allocator.zeros(len(piece_sizes), np.int64)
    )
    for block in allocator.blocks(len(text)):
        run_starts, run_ends = (
            offsets + block.start for offsets in arrays.find_true_runs(is_first[block])
        )
        piece_ids = buffer_ends.searchsorted(run_starts, "right")
        shifts = piece_starts[piece_ids] - (
            buffer_ends[piece_ids] - piece_sizes[piece_ids]
        )
        yield pa.record_batch(
            {
                "key": keys[piece_ids],
                "start": run_starts + shifts,
                "end": run_ends + shifts,
            }
        )


def _remove_duplicate_spans(
    length: int, column: pa.Array, places: pa.Array, firsts: pa.Array
) -> Results:
    texts = Texts.of(column)

    def build_mask(
        row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return arrays.interval_mask(
            texts.bounds[-1],
            texts.bounds[row_ids] + starts,
            texts.bounds[row_ids] + ends,
        )

    row_ids, starts, substring_counts, _ = _decode_piece_layout(places, length)
    is_candidate = build_mask(row_ids, starts, starts + substring_counts)
    row_ids, runs = arrays.flatten(firsts)
    is_first = build_mask(
        row_ids, runs.field("start").to_numpy(), runs.field("end").to_numpy()
    )
    starts, ends = arrays.find_true_runs(is_candidate & ~is_first)
    row_ids = texts.bounds.searchsorted(starts, "right") - 1
    row_ids, starts, ends = arrays.merge_intervals(row_ids, starts, ends + length - 1)
    offsets = texts.bounds[row_ids]
    return {
        "n_bytes": texts.lengths,
        "n_removed": np.bincount(row_ids, ends - starts, len(texts)).astype(np.int64),
        "removed_spans": arrays.to_span_lists(
            len(texts), row_ids, starts - offsets, ends - offsets
        ),
        "kept_bytes": texts.without(row_ids, starts, ends),
    }
