import heapq
import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelmill.llm import arrays
from modelmill.llm.external import ExternalPriorityQueue, ScratchAllocator
from modelmill.llm.induced_sorting import sorted_suffixes
from tests.llm.support import generate_text


def assert_matches_naive_sort(text, max_lcp, memory):
    positions, lcp_lengths = arrays.concatenate(
        sorted_suffixes(
            np.frombuffer(text, np.uint8), max_lcp, ScratchAllocator(memory)
        )
    )
    expected_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    assert positions.tolist() == expected_order
    expected_lcps = [
        len(os.path.commonprefix([text[i:], text[j:]]))
        for i, j in zip(expected_order, expected_order[1:])
    ]
    assert lcp_lengths.tolist() == [
        0,
        *(min(length, max_lcp) for length in expected_lcps),
    ]


@settings(deadline=None)
@given(
    st.binary(min_size=1, max_size=60)
    | st.text("ab", min_size=1, max_size=150).map(str.encode),
    st.integers(1, 4),
    st.sampled_from([1, 2, 7, 1000]),
    st.sampled_from([0, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(unit, repeats, max_lcp, memory):
    assert_matches_naive_sort(unit * repeats, max_lcp, memory)


@pytest.mark.parametrize("memory", [64 << 10, 64 << 20])
@pytest.mark.parametrize("period", [1, 2, 7])
def test_sorts_periodic_runs_with_long_induction_chains_in_one_block(period, memory):
    rng = random.Random(period)
    units = [bytes(rng.choices(range(40), k=period)) for _ in range(30)]
    runs = [
        rng.choice(units) * rng.choice([1, 1, 2, 5, 200 // period]) for _ in range(200)
    ]
    assert_matches_naive_sort(b"".join(runs), 100, memory)


def test_spills_to_disk_when_suffix_array_exceeds_memory():
    text = (generate_text(1, 40_000) + generate_text(1, 30_000) + "a" * 300).encode()
    allocator = ScratchAllocator(512 << 10)
    position_sum = 0
    prev_prefix = b"\xff"
    tracemalloc.start()
    for positions, _ in sorted_suffixes(np.frombuffer(text, np.uint8), 100, allocator):
        position_sum += int(positions.sum())
        for start in positions[::7].tolist():
            assert text[start : start + 50] <= prev_prefix
            prev_prefix = text[start : start + 50]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert position_sum == len(text) * (len(text) - 1) // 2
    assert peak_bytes < 16 * len(text) / 5
    assert allocator.spilled_bytes > 20 * peak_bytes


def test_external_priority_queue_matches_heapq():
    rng = random.Random(0)
    queue = ExternalPriorityQueue(ScratchAllocator(0), head_size=10)
    heap = []
    keys = rng.sample(range(10_000), 3000)
    while keys or heap:
        batch = sorted(keys.pop() for _ in range(min(len(keys), rng.randrange(40))))
        queue.push(np.array(batch, np.int64), -np.array(batch, np.int64))
        for key in batch:
            heapq.heappush(heap, key)
        head_keys, values = queue.peek(rng.randint(1, 30))
        assert len(head_keys) or not heap
        assert (
            head_keys.tolist()
            == (-values).tolist()
            == [heapq.heappop(heap) for _ in head_keys]
        )
        queue.pop(len(head_keys))
