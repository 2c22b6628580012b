"""Build the suffix and longest common prefix (LCP) arrays of one shard by external induced sorting.

The method follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory"
(2013). A suffix is S-type if it is smaller than the next one and L-type if larger; a leftmost S-type
(LMS) suffix is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending
sweep of a priority queue induces the order of all L-type suffixes, and a descending sweep that of all
S-type suffixes. LMS suffixes are sorted by ranking the LMS substrings and recursing on those ranks.

At every recursion level, each queue entry carries the LCP of its suffix and the adjacent one. Queues
spill to disk as sorted runs. The text and the ranks are also memory-mapped, but unlike in the paper
they are read by random access instead of being copied into the entries.

Queues are popped in blocks. The few induced suffixes that sort inside the block that induces them
(in-block suffixes) are merged into it directly, bypassing the queue.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from modelmill.llm import arrays
from modelmill.llm.external import ExternalPriorityQueue, ScratchAllocator

# Blocks of suffix positions, with the LCP of each suffix and its predecessor.
Suffixes = Iterator[tuple[np.ndarray, np.ndarray]]

MAX_LENGTH = 2**31 - 3
MAX_PREFIX = 2**15 - 2

# Keys pack (first symbol, seed flag, sequence number); values pack (position, LCP).
_TURN_BITS, _PREFIX_BITS = 31, 16
_END_TURN = 1
_OVERTAKER_TURN = (1 << _TURN_BITS) - 1
# Fewer blocks per sweep mean fewer iterations, but more in-block suffixes to merge in each.
_BLOCKS_PER_SWEEP = 16


def sorted_suffixes(text: np.ndarray, cap: int, scratch: ScratchAllocator) -> Suffixes:
    """Return all suffixes of a byte array in descending order, with LCPs capped at `cap`."""
    if len(text) > MAX_LENGTH or not 0 < cap <= MAX_PREFIX:
        raise ValueError(f"cannot sort {len(text)} bytes with prefixes of up to {cap}")
    return _RecursionLevel(text, 256, scratch).sort(cap) if len(text) else iter(())


@dataclass(frozen=True)
class _RecursionLevel:
    """One recursion level, over a text whose symbols are all less than `alphabet`."""

    text: np.ndarray
    alphabet: int
    scratch: ScratchAllocator

    def sort(self, cap: int) -> Suffixes:
        for positions, lcps, _ in self._induce(self._sorted_valleys(cap), cap):
            yield positions, lcps

    def _induce(self, lms_suffixes: Suffixes, cap: int) -> Iterator[arrays.Fields]:
        """Return all suffixes in descending order, with their LCPs and an S-type mask."""
        ascending = arrays.coalesce_chunks(
            self._sweep(lms_suffixes, cap, descending=False), self.scratch.block
        )
        l_suffixes = (
            (positions[is_induced], lcps[is_induced])
            for positions, lcps, is_induced in ascending
        )
        return arrays.coalesce_chunks(
            self._sweep(l_suffixes, cap, descending=True), self.scratch.block
        )

    def _sorted_valleys(self, cap: int) -> Suffixes:
        (lms_starts,) = self.scratch.join(self._find_valleys())
        if len(lms_starts) == 1:
            return
        reduced = self._name_substrings(lms_starts)
        # Each symbol of the reduced text covers at least two original symbols.
        order = (
            reduced.sort((cap + 1) // 2)
            if reduced.alphabet < len(reduced.text)
            else reduced._sort_distinct()
        )
        for indices, prev_indices, reduced_lcps in _with_lagged_values(order):
            skipped = np.minimum(
                lms_starts[indices + reduced_lcps] - lms_starts[indices], cap
            )
            tail_lcps = self._compare(
                lms_starts[indices] + skipped,
                lms_starts[prev_indices] + skipped,
                cap - skipped,
            )
            yield lms_starts[indices], skipped + tail_lcps

    def _find_valleys(self) -> Iterator[arrays.Fields]:
        """Yield the LMS positions (starts of runs that are local minima), then the text length as a sentinel."""
        run_starts = np.zeros(0, np.int64)
        for block in self.scratch.blocks(len(self.text) - 1):
            differs = self.text[block] != self.text[1:][block]
            run_starts = np.concatenate(
                [run_starts[-1:], np.flatnonzero(differs) + block.start + 1]
            )
            increases = self.text[run_starts] > self.text[run_starts - 1]
            yield (run_starts[:-1][~increases[:-1] & increases[1:]].astype(np.int32),)
        yield (np.array([len(self.text)], np.int32),)

    def _name_substrings(self, lms_starts: np.ndarray) -> _RecursionLevel:
        """Build the next recursion level by replacing each LMS substring with its rank."""
        scratch, count = self.scratch, len(lms_starts) - 1
        index_lookup = scratch.zeros(len(self.text) // 2 + 1, np.int32)
        for block in scratch.blocks(count):
            index_lookup[lms_starts[block] // 2] = np.arange(block.start, block.stop)

        def sort_lms_substrings() -> Iterator[arrays.Fields]:
            unsorted = (
                (lms_starts[block], np.zeros_like(lms_starts[block]))
                for block in scratch.blocks(count)
            )
            for positions, _, is_s_type in self._induce(unsorted, cap=0):
                s_positions = positions[is_s_type & (positions > 0)]
                yield (
                    index_lookup[
                        s_positions[self.text[s_positions - 1] > self.text[s_positions]]
                        // 2
                    ],
                )

        ranks = scratch.zeros(count, np.int32)
        n_distinct = 0
        for indices, prev_indices in _with_lagged_values(
            arrays.coalesce_chunks(sort_lms_substrings(), scratch.block)
        ):
            lengths = lms_starts[indices + 1] - lms_starts[indices] + 1
            comparable = (
                lengths == lms_starts[prev_indices + 1] - lms_starts[prev_indices] + 1
            ) & (indices != prev_indices)
            is_new = (
                self._compare(
                    lms_starts[indices], lms_starts[prev_indices], lengths * comparable
                )
                < lengths
            )
            ranks[indices] = n_distinct + np.cumsum(is_new)
            n_distinct += np.count_nonzero(is_new)
        return _RecursionLevel(
            np.subtract(n_distinct, ranks, out=ranks), n_distinct, scratch
        )

    def _sort_distinct(self) -> Suffixes:
        """Sort the suffixes of a text in which every symbol occurs exactly once."""
        order = self.scratch.zeros(len(self.text), np.int32)
        for block in self.scratch.blocks(len(order)):
            order[self.text[block]] = np.arange(block.start, block.stop)
        for block in self.scratch.blocks(len(order)):
            yield order[::-1][block], np.zeros_like(order[block])

    def _sweep(
        self, seeds: Suffixes, cap: int, descending: bool
    ) -> Iterator[arrays.Fields]:
        """Run one induction pass: popping suffix `i` pushes suffix `i - 1` if it sorts later in the pass.

        `seeds` must be in reverse sweep order. Yields positions, LCPs (zero if `cap` is zero) and a
        mask of induced suffixes. For the same first symbol, induced suffixes come before seeds.
        """

        def get_buckets(positions: np.ndarray) -> np.ndarray:
            symbols = self.text[positions].astype(np.int64)
            return 2 * (self.alphabet - 1 - symbols if descending else symbols)

        def get_target_buckets(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
            positions = values >> _PREFIX_BITS
            targets = get_buckets(positions - 1)
            return np.where(
                (targets >= keys >> _TURN_BITS) & (positions > 0), targets, no_target
            )

        queue = ExternalPriorityQueue(
            self.scratch,
            min(self.scratch.block, 1024 + len(self.text) // _BLOCKS_PER_SWEEP),
        )
        seq_num = _OVERTAKER_TURN
        no_target = 2 * self.alphabet
        for positions, lcps in _shift_lcp_to_next(seeds):
            keys = (get_buckets(positions) + 1) << _TURN_BITS | seq_num - 1 - np.arange(
                len(positions)
            )
            order = keys.argsort()
            queue.push(
                keys[order], (positions.astype(np.int64) << _PREFIX_BITS | lcps)[order]
            )
            seq_num -= len(positions)
        lcp_inducer = _LcpInducer(self.alphabet if cap else 0, cap, self.scratch)
        if not descending:
            # The empty suffix sorts first and induces the suffix starting at the last symbol.
            last = np.array([len(self.text) - 1])
            queue.push(
                get_buckets(last) << _TURN_BITS | _END_TURN, last << _PREFIX_BITS
            )
            if cap:
                lcp_inducer.last_source[self.text[-1]] = _END_TURN

        seq_num = _END_TURN + 1
        count = 0
        last_bucket = -1
        last_position = 0
        while len((head := queue.peek(2 * count + 64))[0]):
            keys, values, targets, already_induced = _merge_induced_suffixes(
                *head, get_target_buckets
            )
            buckets, positions, lcps = (
                keys >> _TURN_BITS,
                values >> _PREFIX_BITS,
                values.astype(np.int16),
            )
            count = len(keys)
            is_in_block = keys & _OVERTAKER_TURN == _OVERTAKER_TURN
            queue.pop(count - np.count_nonzero(is_in_block))

            sources = (targets < no_target).nonzero()[0]
            keys = targets[sources] << _TURN_BITS | sources
            keys.sort()
            sources = keys & ((1 << _TURN_BITS) - 1)
            values = (positions[sources] - 1) << _PREFIX_BITS
            if cap:
                # In-block suffixes and each symbol's first seed have no LCP with their new predecessor yet.
                stale = (
                    is_in_block | (buckets ^ _shift_right(buckets, last_bucket) == 1)
                ).nonzero()[0]
                lcps[stale] = self._compare(
                    positions[stale], _shift_right(positions, last_position)[stale], cap
                )
                values |= lcp_inducer.induce(
                    lcps, seq_num, sources, keys >> (_TURN_BITS + 1)
                )
            is_pending = ~already_induced[sources]
            queue.push(keys[is_pending] + seq_num, values[is_pending])
            yield positions, lcps, buckets & 1 == 0
            seq_num = seq_num + count
            last_bucket = buckets[-1]
            last_position = positions[-1]

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray | int
    ) -> np.ndarray:
        """Return the LCP of each pair of suffixes, capped at `limits`."""
        limits = np.minimum(limits, len(self.text) - np.maximum(left, right))
        lcps = np.zeros(len(left), np.int32)
        active = (limits > 0).nonzero()[0]
        offset = 0
        while len(active):
            shifted_text = self.text[offset:]
            active = active[shifted_text[left[active]] == shifted_text[right[active]]]
            offset += 1
            lcps[active] = offset
            active = active[limits[active] > offset]
        return lcps


class _LcpInducer:
    """Induces LCP values during a sweep.

    The LCP of two suffixes pushed consecutively into a symbol's bucket is one plus the LCP of their
    sources, which is the minimum LCP popped between those sources. LCPs are capped, so this range
    minimum only requires tracking when each value, or a smaller one, was last popped.
    """

    def __init__(self, alphabet_size: int, cap: int, scratch: ScratchAllocator) -> None:
        self.last_source = scratch.zeros(alphabet_size, np.int32)
        self._lengths = np.arange(cap + 1, dtype=np.int16)
        self._last_at_most = np.zeros(cap + 1, np.int64)

    def induce(
        self, lcps: np.ndarray, seq_num: int, sources: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the LCPs of the suffixes that `sources`, sorted by symbol, push into the buckets of `symbols`.

        `lcps` belongs to the popped block starting at `seq_num`, and `sources` indexes into that block.
        """
        min_lcps = np.zeros(len(sources), np.int16)
        min_lcps[1:] = np.minimum.reduceat(
            np.concatenate([lcps[1:], lcps[:1]]), sources
        )[:-1]
        run_starts = arrays.run_start_mask(symbols).nonzero()[0]
        prev_sources = self.last_source[symbols[run_starts]]
        min_in_block = np.minimum.accumulate(lcps)[sources[run_starts]]
        min_before_block = self._last_at_most.searchsorted(prev_sources, "right")
        min_lcps[run_starts] = np.where(
            prev_sources > 0, np.minimum(min_in_block, min_before_block), -1
        )

        self.last_source[symbols[run_starts - 1]] = seq_num + sources[run_starts - 1]
        end_offsets = np.minimum.accumulate(lcps[::-1])[::-1].searchsorted(
            self._lengths, "right"
        )
        np.copyto(
            self._last_at_most, end_offsets + (seq_num - 1), where=end_offsets > 0
        )
        return np.minimum(min_lcps + 1, self._lengths[-1])


def _merge_induced_suffixes(
    keys: np.ndarray, values: np.ndarray, get_target_buckets: Callable[..., np.ndarray]
) -> arrays.Fields:
    """Merge the head of a queue with the suffixes it induces that sort before its last entry.

    `get_target_buckets` gives the bucket each suffix induces into. Returns keys, values, target buckets
    and a mask of entries whose induced suffix is already in the block. Merged suffixes can induce more;
    once they outnumber the head, the block is truncated after the first unexpanded suffix.
    """
    targets = get_target_buckets(keys, values)
    last_bucket = keys[-1] >> _TURN_BITS
    roots = (targets < last_bucket).nonzero()[0]
    if not len(roots):
        return keys, values, targets, np.zeros(len(keys), bool)

    size, frontier = len(roots), np.arange(len(roots))
    layers = [(keys[roots], values[roots], targets[roots], frontier)]
    frontier_values = values[roots]
    frontier_targets = targets[roots]
    while len(frontier) and size - len(roots) < len(keys):
        induced = (
            frontier_targets << _TURN_BITS | _OVERTAKER_TURN,
            ((frontier_values >> _PREFIX_BITS) - 1) << _PREFIX_BITS,
        )
        next_targets = get_target_buckets(*induced)
        layers.append((*induced, next_targets, frontier))
        active = (next_targets < last_bucket).nonzero()[0]
        frontier_values = induced[1][active]
        frontier_targets = next_targets[active]
        frontier = size + active
        size = size + len(next_targets)
    *chained, sources = arrays.concatenate(layers)

    order = _argsort_by_prefix_doubling(chained[0], sources)
    is_new = order >= len(roots)
    insert_at = keys.searchsorted(chained[0][order])
    new_indices = order[is_new]
    output_indices = np.empty(size, np.int64)
    output_indices[order] = insert_at + np.cumsum(is_new) - is_new
    count = output_indices[frontier].min(initial=len(keys) + len(new_indices) - 1) + 1
    already_induced = np.zeros(count, bool)
    already_induced[
        output_indices[sources[new_indices[output_indices[new_indices] < count]]]
    ] = True
    fields = zip((keys, values, targets), chained)
    return (
        *(
            np.insert(queued, insert_at[is_new], extra[new_indices])[:count]
            for queued, extra in fields
        ),
        already_induced,
    )


def _argsort_by_prefix_doubling(keys: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Argsort by key, breaking ties along `sources` by prefix doubling. Each chain must end in a unique key."""
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        if len(unique_keys) == len(keys):
            return ranks.argsort()
        keys = ranks * len(keys) + ranks[sources]
        sources = sources[sources]


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    shifted = np.empty_like(values)
    shifted[0], shifted[1:] = fill_value, values[:-1]
    return shifted


def _with_lagged_values(blocks: Iterable[arrays.Fields]) -> Iterator[arrays.Fields]:
    """Insert the first field, lagged by one across blocks, as the second field. The first value's lag is itself."""
    last = None
    for values, *other_fields in blocks:
        yield values, _shift_right(
            values, values[0] if last is None else last
        ), *other_fields
        last = values[-1]


def _shift_lcp_to_next(suffixes: Suffixes) -> Suffixes:
    """Realign LCPs so that each refers to the next suffix instead of the previous one."""
    carry = np.zeros(0, np.int64)
    for positions, lcps in suffixes:
        combined = np.concatenate([carry, positions])
        yield combined[:-1], lcps[1 - len(carry) :]
        carry = combined[-1:]
    yield carry, np.zeros_like(carry)
