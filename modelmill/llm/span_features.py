"""Generate candidate entity segments and extract their segment-level features."""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa

from modelmill.llm import arrays
from modelmill.llm.texts import ALPHANUMERIC, Spans, Texts

MAX_SEGMENT_TOKENS = 8

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_BEYOND_HEX = 8
_CAPITALISED = 16
_BYTE_KINDS = bytes(
    _LOWER * (char in string.ascii_lowercase or not char.isascii())
    | _UPPER * (char in string.ascii_uppercase)
    | _DIGIT * (char in string.digits)
    | _BEYOND_HEX * (char.isalpha() and char not in string.hexdigits)
    for char in map(chr, range(256))
)
# Inclusive lower bin edges for token length and for segment digit count.
_LENGTH_BOUNDARIES = np.array([2, 3, 4, 5, 6, 8, 10, 13, 15, 17, 20, 21, 32, 48])
_DIGIT_COUNT_BOUNDARIES = np.array([1, 3, 5, 7, 9, 10, 13, 15, 17, 20])
_WIDE_GAP, _LINE_END = 0, ord("\n")


def hash_words(words: Collection[str]) -> np.ndarray:
    """Hash words using the same tokenization and lowercasing as `Tokens`."""
    texts = Texts.of(pa.array(list(words), pa.string())).lower()
    return texts.hashes(texts.runs(ALPHANUMERIC))


class Tokens:
    """The alphanumeric tokens in a batch of texts, with their word shapes and separators.

    `cues` holds the hashes of cue words that precede an entity, and `names` the hashes of given names.
    """

    def __init__(self, texts: Texts, cues: np.ndarray, names: np.ndarray) -> None:
        self.texts = texts
        self.spans = texts.runs(ALPHANUMERIC)
        self._cues = cues
        self._names = names
        self.owners = arrays.offsets_to_row_ids(self.spans.bounds)
        self._words = texts.lower().hashes(self.spans)
        byte_flags = np.frombuffer(texts.data.translate(_BYTE_KINDS), np.uint8)
        capitalization_flags = (byte_flags[self.spans.starts] & _UPPER > 0) * np.uint8(
            _CAPITALISED
        )
        self._kinds = (
            np.bitwise_or.reduceat(byte_flags, self.spans.starts) | capitalization_flags
        )
        self._digits = np.flatnonzero(byte_flags == _DIGIT)

    def __len__(self) -> int:
        return len(self.owners)

    def openers(self) -> np.ndarray:
        """Return the indices of tokens that may start an entity.

        A token qualifies if it contains a digit, closely precedes a token with a digit or an at sign, closely
        follows a cue word, or is the first of two space-separated capitalized tokens. These are rare in plain prose.
        """
        spans, data = self.spans, self.texts.loads()
        is_capitalized = self._kinds & _CAPITALISED > 0
        is_space_separated = (data[spans.ends] == ord(" ")) & (
            np.roll(spans.starts, -1) == spans.ends + 1
        )
        is_start = (
            is_capitalized
            & np.roll(is_capitalized, -1)
            & is_space_separated
            & (self._kinds & _LOWER > 0)
        )
        prev_bytes = data[spans.starts - 1]
        is_bracketed_at = (self._words == hash_words(["at"])) & (
            (prev_bytes == ord("[")) | (prev_bytes == ord("("))
        )
        triggers = (
            (self._kinds & _DIGIT > 0, range(-2, 1)),
            (is_bracketed_at | (prev_bytes == ord("@")), range(-3, 0)),
            (np.isin(self._words, self._cues), range(1, 3)),
        )
        for mask, offsets in triggers:
            neighbors = np.add.outer(np.flatnonzero(mask), offsets).clip(
                0, len(self) - 1
            )
            is_start[neighbors[self.owners[neighbors] == self.owners[mask, None]]] = (
                True
            )
        return np.flatnonzero(is_start)

    def segments(self, start_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last token indices of all segments from `start_tokens`, within text boundaries."""
        counts = np.minimum(
            self.spans.bounds[self.owners[start_tokens] + 1] - start_tokens,
            MAX_SEGMENT_TOKENS,
        )
        return np.repeat(start_tokens, counts), arrays.expand_ranges(
            start_tokens, counts
        )

    def features(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield one array per feature template, holding the hashed feature value of each segment."""
        # Compute features only for the tokens in and around the segments.
        context = np.unique(
            np.concatenate(
                [first_tokens - 2, first_tokens - 1, last_tokens, last_tokens + 1]
            )
        )
        first = context.searchsorted(first_tokens)
        last = context.searchsorted(last_tokens)
        tokens = context.clip(0, len(self) - 1)
        row_ids = np.where(context == tokens, self.owners[tokens], -1)
        starts = self.spans.starts[tokens]
        ends = self.spans.ends[tokens]
        word_hashes = self._words[tokens]
        coarse_shapes = (self._kinds[tokens] & ~np.uint8(_BEYOND_HEX)).astype(np.uint64)
        fine_shapes = (
            _LENGTH_BOUNDARIES.searchsorted(ends - starts, "right") << 8
            | self._kinds[tokens]
        ).astype(np.uint64)

        has_next = (
            (np.diff(context, append=0) == 1)
            & (row_ids == np.roll(row_ids, -1))
            & (row_ids >= 0)
        )
        gap_ends = np.where(has_next, np.roll(starts, -1), ends + 1)
        gap_hashes = self.texts.hashes(Spans(ends, gap_ends, self.spans.bounds))
        gap_codes = np.where(
            has_next,
            np.where(gap_ends - ends == 1, self.texts.loads()[ends], _WIDE_GAP),
            _LINE_END,
        )

        def get_neighbor_values(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
            return values[indices] * (row_ids[indices] == row_ids[first])

        def hash_segments(values: np.ndarray) -> np.ndarray:
            return arrays.range_hashes(arrays.mix64(values), first, last + 1)

        gap_count = last - first
        separators = arrays.range_hashes(gap_hashes, first, last)
        digit_count = self._digits.searchsorted(ends[last]) - self._digits.searchsorted(
            starts[first]
        )
        digit_bins = _DIGIT_COUNT_BOUNDARIES.searchsorted(digit_count, "right")
        prev_words = get_neighbor_values(word_hashes, first - 1)
        second_prev_words = get_neighbor_values(word_hashes, first - 2)
        templates = (
            (gap_count,),
            (separators,),
            (separators, digit_bins),
            (separators, hash_segments(coarse_shapes)),
            (separators, hash_segments(fine_shapes)),
            (
                hash_segments(coarse_shapes),
                separators,
                np.isin(word_hashes[first], self._names),
            ),
            (hash_segments(coarse_shapes), separators, prev_words),
            (fine_shapes[first], gap_count > 0),
            (fine_shapes[last], gap_count > 0),
            (self.texts.loads(4)[starts[first]], gap_count > 0),
            (word_hashes[last], gap_count > 0),
            (word_hashes[last], separators, coarse_shapes[first]),
            (prev_words, get_neighbor_values(gap_hashes, first - 1)),
            (prev_words, second_prev_words),
            (
                get_neighbor_values(coarse_shapes, first - 1),
                gap_codes[first - 1],
                coarse_shapes[first],
            ),
            (
                coarse_shapes[last],
                gap_codes[last],
                get_neighbor_values(coarse_shapes, last + 1),
            ),
        )
        for template_id, components in enumerate(templates):
            hashes = np.full(len(first), template_id, np.uint64)
            for component in components:
                hashes = arrays.mix64(hashes + 1) + component.astype(np.uint64)
            yield hashes
