import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from modelmill.llm import arrays
from modelmill.llm.cells import CellCodec
from modelmill.llm.texts import Texts, iter_slices
from tests.llm.support import split_words

TEXTS = st.lists(st.none() | st.text("ab \n\t\x0b\x00é 😀", max_size=40), max_size=8)


@given(TEXTS)
def test_tokenization_matches_reference_and_hashes_do_not_collide(column):
    texts = Texts.of(pa.array(column, pa.string()))
    spans = texts.runs()
    words = [
        texts.data[start:end].decode() for start, end in zip(spans.starts, spans.ends)
    ]
    assert words == [word for text in column for word in split_words(text)]
    assert spans.counts.tolist() == [len(split_words(text)) for text in column]
    hashes = texts.hashes(spans).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(TEXTS, st.integers(1, 50))
def test_slices_cover_each_text_exactly_once(column, limit):
    assert [
        text
        for row_slice in iter_slices(pa.array(column, pa.string()), limit)
        for text in column[row_slice]
    ] == column


@given(st.lists(st.integers(1, 3), min_size=4, max_size=40))
def test_range_hashes_match_only_for_equal_ranges(values):
    starts = np.arange(len(values) - 3)
    hashes = arrays.range_hashes(
        arrays.mix64(np.array(values, np.uint64)), starts, starts + 4
    ).tolist()
    windows = [tuple(values[start : start + 4]) for start in starts]
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_cell_codec_round_trip(values):
    codec = CellCodec()
    array = np.array(values, np.int64)
    assert codec.unpack(codec.pack(array)).tolist() == values
    assert codec.unpack_ascending(codec.pack_ascending(array)).tolist() == values
