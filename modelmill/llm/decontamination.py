"""Find benchmark items in documents, allowing for word substitutions, insertions and deletions.

A passage within k word edits of an item contains one of the item's k + 1 segments unchanged. Segments
are looked up by hash in every document, and the words around each hit are verified with the bit-parallel
edit distance of Myers (1999). Any split finds all matches within the edit budget, so split points are
chosen to avoid segments that many items share, such as the instruction before each question.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    flatten,
    make_valid_utf8,
    octet_length,
    sha2,
    size,
    sort_array,
)

from modelmill.functions.hashing import hash_bucket
from modelmill.llm import arrays
from modelmill.llm.corpus import (
    Results,
    annotate,
    save_step,
    unique_column_name,
    text_or_empty,
)
from modelmill.llm.texts import ALPHANUMERIC, Spans, Texts
from modelmill.operators.joins import lookup_join
from modelmill.sources.tables import spread

BLOCK_BYTES = 16 << 20
# Cap each item's edit budget so that edits never leave fewer unchanged words than this.
MIN_UNCHANGED_WORDS = 8

_MATCHES_COLUMN = "benchmark_matches"
# Each segment is looked up by one of its word n-grams (its probe), with no loss of recall.
_MAX_PROBE_WORDS = 8
# Probes exceeding this count in a block are replaced by ones of at least _MIN_PROBE_WORDS words.
_COMMON_PROBE_THRESHOLD = 16
_MIN_PROBE_WORDS = 3
_HITS_AT_ONCE = 1 << 17
# Scripts without spaces get one word per character; other non-ASCII punctuation separates words.
_WORD_SEGMENTATION_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\p{L}\p{M}\p{N}\x00-\x7f]"
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the `benchmark` items (`item_id`, `text`) that approximately match a passage in each document.

    Words are runs of letters and digits, compared after Unicode normalisation and case folding. An item
    of n words allows `floor(error_rate * n)` edits, capped to leave at least eight words unchanged. Items
    under `min_words` are too short to indicate contamination and are skipped. The benchmark is broadcast in
    blocks of about `block_bytes`, with one scan of the texts per block. One block needs no shuffle; with
    several, only the matches are written and joined back. All hits are verified, in bounded batches.

    Adds `benchmark_matches`, a list of (`item_id`, minimum edit `distance`) sorted by id, and `contaminated`.

    Null and empty texts and items match nothing, and items are deduplicated. Document ids are not
    read, duplicate rows get the same matches, and existing output columns are overwritten.
    """
    if not 0 <= error_rate < 1:
        raise ValueError(
            f"the error rate must be at least 0 and below 1, not {error_rate}"
        )
    text = make_valid_utf8(text_or_empty())
    items = benchmark.select("item_id", text.alias("text"))
    num_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0) / block_bytes
        ),
    )
    matches_type = f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, distance: int>>"

    def search_block(df: DataFrame, block: int) -> DataFrame:
        block_items = (
            items.where(hash_bucket("item_id", "text", buckets=num_blocks) == block)
            .distinct()
            .toArrow()
        )
        index = docs.sparkSession.sparkContext.broadcast(
            _index_items(block_items, error_rate, min_words)
        )
        matched = annotate(
            spread(df),
            partial(_match_benchmark_items, index),
            f"{_MATCHES_COLUMN} {matches_type}",
            text,
        )
        return matched.withColumn(_MATCHES_COLUMN, sort_array(_MATCHES_COLUMN))

    if num_blocks == 1:
        result = search_block(docs, 0)
    else:
        result = _join_benchmark_matches(
            docs,
            (search_block(docs.select("text"), block) for block in range(num_blocks)),
        )
    return result.withColumn("contaminated", size(_MATCHES_COLUMN) > 0)


def _join_benchmark_matches(
    docs: DataFrame, block_results: Iterator[DataFrame]
) -> DataFrame:
    """Join the matches from all blocks to the documents. Duplicate texts share one materialized row."""
    key = unique_column_name(docs, "digest")
    digest = sha2(text_or_empty(), 256)
    hits = (
        df.where(size(_MATCHES_COLUMN) > 0).select(digest.alias(key), _MATCHES_COLUMN)
        for df in block_results
    )
    matches = reduce(
        DataFrame.union, (save_step(df.distinct(), "block-matches") for df in hits)
    )
    by_text = matches.groupBy(key).agg(
        sort_array(flatten(collect_list(_MATCHES_COLUMN))).alias(_MATCHES_COLUMN)
    )
    keyed = docs.drop(_MATCHES_COLUMN).withColumn(key, digest)
    joined = lookup_join(keyed, save_step(by_text, "text-matches"), [key], "left")
    return joined.withColumn(_MATCHES_COLUMN, coalesce(_MATCHES_COLUMN, array())).drop(
        key
    )


def min_substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    One column of the distance matrix is encoded as two bit vectors marking the vertical deltas of
    +1 and -1. Python's arbitrary-precision integers let them be as wide as the pattern.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    v_plus, v_minus = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_plus) + v_plus) ^ v_plus) | match_mask | v_minus
        h_plus = v_minus | ~(diag_zero | v_plus)
        h_minus = v_plus & diag_zero
        distance += bool(h_plus & last_bit) - bool(h_minus & last_bit)
        min_distance = min(min_distance, distance)
        v_plus = (h_minus << 1 | ~(diag_zero | h_plus << 1)) & full_mask
        v_minus = h_plus << 1 & diag_zero & full_mask
    return min_distance


def _normalised_words(column: pa.Array) -> tuple[Spans, np.ndarray]:
    normalised = [
        unicodedata.normalize("NFKC", text).casefold() for text in column.to_pylist()
    ]
    texts = Texts.of(
        pc.replace_substring_regex(
            pa.array(normalised, pa.string()), _WORD_SEGMENTATION_PATTERN, r" \1 "
        )
    )
    words = texts.runs(ALPHANUMERIC)
    return words, texts.hashes(words)


def _index_items(items: pa.Table, error_rate: float, min_words: int) -> dict:
    """Build an index of the items' words, edit budgets and segments, with segments sorted by probe hash."""
    words, hashes = _normalised_words(items["text"])
    sizes = words.counts
    budgets = (
        np.minimum(np.floor(sizes * error_rate + 1e-9), sizes - MIN_UNCHANGED_WORDS)
        .clip(0)
        .astype(np.int64)
    )
    segment_counts = (budgets + 1) * (sizes >= max(min_words, 1))
    item_idx, probe_starts, lengths = _choose_probes(words, hashes, segment_counts)

    probes = arrays.range_hashes(hashes, probe_starts, probe_starts + lengths)
    order = np.argsort(probes)
    unique_probes, counts = np.unique(probes, return_counts=True)
    return {
        "ids": items["item_id"].to_pylist(),
        "words": hashes,
        "word_bounds": words.bounds,
        "budgets": budgets,
        "probe_lengths": np.unique(lengths).tolist(),
        "probes": pd.Index(unique_probes),
        "probe_bounds": arrays.counts_to_offsets(counts),
        "piece_items": item_idx[order],
        "piece_starts": (probe_starts - words.bounds[item_idx])[order],
    }


def _choose_probes(
    words: Spans, hashes: np.ndarray, segment_counts: np.ndarray
) -> arrays.Fields:
    """Return the item index, start and length of each segment's probe. An item's probes never overlap.

    Items are split evenly. If that yields a common probe, the item uses the longest probe length with
    enough uncommon probes, falling back to the even split if there is none.
    """
    item_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
    segment_idx = arrays.expand_ranges(0, segment_counts)
    starts, ends = (
        words.counts[item_idx] * i // segment_counts[item_idx]
        for i in (segment_idx, segment_idx + 1)
    )
    probe_starts = words.bounds[item_idx] + starts
    lengths = np.minimum(ends - starts, _MAX_PROBE_WORDS)
    pending = np.unique(item_idx[_common_probe_mask(hashes, probe_starts, lengths)])
    for length in range(_MAX_PROBE_WORDS, _MIN_PROBE_WORDS - 1, -1):
        if not len(pending):
            break
        _, windows = words.windows(length)
        uncommon = np.append(
            windows[~_common_probe_mask(hashes, windows, length)], len(hashes)
        )
        selected = _select_spaced_positions(
            uncommon, words.bounds[pending], segment_counts[pending], length
        )
        in_bounds = (
            selected[np.cumsum(segment_counts[pending]) - 1] + length
            <= words.bounds[pending + 1]
        )
        to_update = np.isin(item_idx, pending[in_bounds])
        probe_starts[to_update], lengths[to_update] = (
            selected[np.repeat(in_bounds, segment_counts[pending])],
            length,
        )
        pending = pending[~in_bounds]
    return item_idx, probe_starts, lengths


def _common_probe_mask(
    hashes: np.ndarray, probe_starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    probe_ids, _ = pd.factorize(
        arrays.range_hashes(hashes, probe_starts, probe_starts + lengths)
    )
    return np.bincount(probe_ids)[probe_ids] > _COMMON_PROBE_THRESHOLD


def _select_spaced_positions(
    places: np.ndarray, starts: np.ndarray, counts: np.ndarray, gap: int
) -> np.ndarray:
    """Greedily select `counts` positions at least `gap` apart from each start, padding with `places[-1]`."""
    selected = np.empty(counts.sum(), np.int64)
    slots = arrays.counts_to_offsets(counts)[:-1]
    while len(slots):
        selected[slots] = places.take(places.searchsorted(starts), mode="clip")
        has_more = counts > 1
        starts = selected[slots[has_more]] + gap
        slots = slots[has_more] + 1
        counts = counts[has_more] - 1
    return selected


def _iter_probe_hits(
    index: dict, words: Spans, hashes: np.ndarray
) -> Iterator[arrays.Fields]:
    """Yield the document index, item index and implied item start position for each exact probe hit.

    One position in a text may match many segments, so hits are yielded in batches of bounded size.
    """
    for length in index["probe_lengths"]:
        doc_indices, starts = words.windows(length)
        probes = index["probes"].get_indexer(
            arrays.range_hashes(hashes, starts, starts + length)
        )
        hits = np.flatnonzero(probes >= 0)
        offsets = index["probe_bounds"][probes[hits]]
        counts = index["probe_bounds"][probes[hits] + 1] - offsets
        batch_starts = np.flatnonzero(
            arrays.run_start_mask(
                arrays.counts_to_offsets(counts)[:-1] // _HITS_AT_ONCE
            )
        )
        for batch in starmap(slice, pairwise([*batch_starts.tolist(), len(hits)])):
            hit_idx = np.repeat(hits[batch], counts[batch])
            segments = arrays.expand_ranges(offsets[batch], counts[batch])
            yield doc_indices[hit_idx], index["piece_items"][segments], starts[
                hit_idx
            ] - index["piece_starts"][segments]


def _match_benchmark_items(broadcast: Broadcast, column: pa.Array) -> Results:
    index, (words, hashes) = broadcast.value, _normalised_words(column)
    ids = index["ids"]
    item_bounds = index["word_bounds"]
    budgets = index["budgets"]
    min_distances: list[dict[int, int]] = [{} for _ in range(len(column))]
    for doc_indices, items, alignments in arrays.coalesce_chunks(
        _iter_probe_hits(index, words, hashes), _HITS_AT_ONCE
    ):
        starts = np.maximum(alignments - budgets[items], words.bounds[doc_indices])
        max_lengths = item_bounds[items + 1] - item_bounds[items] + budgets[items]
        ends = np.minimum(alignments + max_lengths, words.bounds[doc_indices + 1])
        pairs = doc_indices * len(ids) + items
        order = np.lexsort((alignments, pairs))
        for pair, start, end in zip(
            *arrays.merge_intervals(pairs[order], starts[order], ends[order])
        ):
            doc_idx, item = divmod(pair, len(ids))
            pattern = index["words"][item_bounds[item] : item_bounds[item + 1]]
            distance = min_substring_edit_distance(
                pattern.tolist(), hashes[start:end].tolist()
            )
            if distance <= min_distances[doc_idx].get(item, budgets[item]):
                min_distances[doc_idx][item] = distance
    return {
        _MATCHES_COLUMN: [
            [(ids[item], distance) for item, distance in matches.items()]
            for matches in min_distances
        ]
    }
