"""Extract hashed word and character n-gram features as sparse rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from modelmill.llm import arrays
from modelmill.llm.texts import Texts

FEATURE_BITS = 18

_ODD_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class SparseRows:
    """A CSR-like sparse matrix: (index, value) entries in row-major order, with an entry count per row."""

    indices: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return arrays.row_sums(
            weights.take(self.indices) * self.values,
            arrays.counts_to_offsets(self.counts),
        )

    def add_to(self, out: np.ndarray, row_weights: np.ndarray) -> None:
        """Add the weighted sum of the rows to `out` in place."""
        np.add.at(
            out,
            self.indices,
            np.repeat(row_weights.astype(out.dtype), self.counts) * self.values,
        )


@dataclass(frozen=True)
class HashedNgrams:
    """A hashing vectorizer for lowercased word n-grams and raw UTF-8 n-grams of up to four bytes.

    Each feature value is the square root of its relative frequency in the full text, so any text with
    at least one n-gram has unit L2 norm regardless of length. All repeats of multi-word n-grams within
    a text map to one shared feature, which lets a linear model detect repetition of unseen words.
    """

    word_sizes: Sequence[int] = (1, 2)
    character_sizes: Sequence[int] = (2, 4)

    def __call__(self, column: pa.Array) -> SparseRows:
        texts = Texts.of(column)
        dtype = np.min_scalar_type(len(texts) << FEATURE_BITS)
        row_prefixes = np.arange(len(texts) + 1, dtype=dtype) << FEATURE_BITS
        keys = [
            np.repeat(row_prefixes[:-1], counts) | indices.astype(dtype)
            for indices, counts in self._ngrams(texts)
        ]
        keys = np.sort(np.concatenate(keys))

        run_starts = np.flatnonzero(arrays.run_start_mask(keys))
        unique_keys = keys[run_starts]
        term_counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
        counts = np.diff(unique_keys.searchsorted(row_prefixes))
        totals = np.diff(keys.searchsorted(row_prefixes))
        frequencies = term_counts / np.repeat(totals.astype(np.float32), counts)
        return SparseRows(
            (unique_keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32),
            np.sqrt(frequencies),
            counts,
        )

    def _ngrams(self, texts: Texts) -> Iterator[arrays.Fields]:
        """For each n-gram type and size, yield the feature index of every occurrence and the count per text."""
        words = texts.runs()
        word_hashes = texts.lower().hashes(words)
        for size in self.word_sizes:
            row_ids, starts = words.windows(size)
            ngrams = arrays.range_hashes(word_hashes, starts, starts + size)
            if size > 1:
                is_duplicate, representatives = arrays.find_duplicates_by_row(
                    row_ids, ngrams
                )
                is_duplicate[representatives] = False
                ngrams[is_duplicate] = 0
            yield ngrams >> (64 - FEATURE_BITS), np.maximum(words.counts - size + 1, 0)
        for size in self.character_sizes:
            counts = np.maximum(texts.lengths - size + 1, 0)
            is_valid_start = arrays.interval_mask(
                texts.bounds[-1] + 1, texts.bounds[:-1], texts.bounds[:-1] + counts
            )
            ngrams = texts.loads(4)[is_valid_start] & (256**size - 1)
            yield (ngrams + size) * _ODD_MULTIPLIER >> (32 - FEATURE_BITS), counts
