"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch hashes each MinHash sample to a bit and flips it. Samples shared by two sets cancel in
the XOR of their sketches, so its population count depends only on the samples that differ. The
similarity estimate becomes more precise as the sets become more similar.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from modelmill.llm import arrays
from modelmill.llm.texts import Texts

SKETCH_BITS = 512

_MARGIN_STDDEVS = 6


def shingle_sets(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text.

    A text with fewer than `shingle_words` words is a single shingle. A text with no words has none.
    """
    texts = texts.lower()
    words = texts.runs()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingle_starts = arrays.expand_ranges(words.bounds[:-1], counts)
    lengths = np.repeat(np.minimum(words.counts, shingle_words), counts)
    shingles = arrays.range_hashes(
        texts.hashes(words), shingle_starts, shingle_starts + lengths
    )
    offsets = arrays.counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = arrays.run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], arrays.row_sums(distinct_mask, offsets, np.int64)


@dataclass(frozen=True)
class SketchScheme:
    """LSH band and sketch parameters that give a false negative rate of `miss_rate` at `threshold`."""

    threshold: float
    band_rows: int
    bands: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> SketchScheme:
        """Size bands for a collision probability of about 25% at `threshold`, using enough to meet `miss_rate`."""
        if not (0 < threshold <= 1 and 0 < miss_rate < 1):
            raise ValueError(
                f"threshold {threshold} and miss rate {miss_rate} must lie between 0 and 1"
            )
        similarity = min(threshold, 0.9)
        band_rows = max(1, round(math.log(0.25, similarity)))
        return cls(
            threshold,
            band_rows,
            math.ceil(math.log(miss_rate, 1 - similarity**band_rows)),
        )

    @property
    def samples(self) -> int:
        """The number of MinHash samples per set."""
        return self.bands * self.band_rows

    def summarize(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's band hashes and odd sketch as rows of 64-bit words. Sets must be non-empty."""
        sample_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        odd_hashes = shingles.astype(np.uint32) | 1
        starts = arrays.counts_to_offsets(counts)[:-1]
        multipliers = arrays.mix64(sample_ids).astype(np.uint32) | 1
        minhashes = np.stack(
            [
                np.minimum.reduceat(odd_hashes * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        samples = arrays.mix64(sample_ids << 32 | minhashes)

        bands = samples.reshape(-1, self.bands, self.band_rows).sum(axis=2)
        bit_indices = (samples % SKETCH_BITS).astype(
            np.int64
        ) + SKETCH_BITS * np.arange(len(counts))[:, None]
        parities = (
            np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(counts)) % 2
        )
        return bands, np.packbits(parities).view(np.uint64).reshape(
            -1, SKETCH_BITS // 64
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each pair of sets from their sketches."""
        hamming_distance = (
            np.bitwise_count(left ^ right).sum(axis=1).clip(max=SKETCH_BITS // 2 - 1)
        )
        return 1 + SKETCH_BITS / (4 * self.samples) * np.log1p(
            -2.0 * hamming_distance / SKETCH_BITS
        )

    def may_reach_threshold(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's estimate is at most six standard deviations below the threshold."""
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        load = 8 * self.samples * (1 - self.threshold) / SKETCH_BITS
        collision_variance = (
            SKETCH_BITS * (math.expm1(load) - load) / (4 * self.samples) ** 2
        )
        # The estimate is logarithmic in a bit count. Apply the margin to the count, which is normally distributed.
        slope = 4 * self.samples / SKETCH_BITS
        margin_factor = 1 - _MARGIN_STDDEVS * slope * math.sqrt(
            sampling_variance + collision_variance
        )
        lower_bound = (
            self.threshold + math.log(margin_factor) / slope
            if margin_factor > 0
            else -math.inf
        )
        return self.estimate(left, right) >= lower_bound
