"""Shingle sets, MinHash LSH banding and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

Each MinHash sample flips one bit of a bitmap. Matching samples cancel in the XOR of two bitmaps, so
its population count reflects only the samples that differ. At higher similarity fewer samples
differ, and the 128-byte sketch approaches the accuracy of comparing the full signatures.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cepmill.llm import arrays
from cepmill.llm.words import TokenizedTexts

SKETCH_BITS = 1024
_MAX_SAMPLES = 256
_MAX_ROWS_PER_BAND = 32
# Probability that a pair exactly at the threshold shares no band. Far lower for more similar pairs.
_MISS_RATE = 3e-6
# Margin, in standard deviations, allowed on the sketch distance before a pair is rejected.
_TOLERANCE = 5.5


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets in CSR layout: set i is `members[bounds[i] : bounds[i + 1]]`.

    Members are collision-free shingle ids that index into `hashes`.
    """

    members: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, size: int) -> ShingleSets:
        """Build each text's set of `size`-word shingles. A shorter, non-empty text is one shingle."""
        counts = np.maximum(words.counts() - size + 1, words.counts() > 0)
        starts = arrays.expand_ranges(
            words.bounds[:-1] + size * np.arange(len(counts)), counts
        )
        padding = np.repeat(words.bounds[1:], size)
        word_ids = np.insert(words.ids(), padding, -1)
        word_hashes = np.insert(words.hashes(), padding, 0)
        shingle_ids = arrays.factorize(
            arrays.rows_to_binary(sliding_window_view(word_ids, size)[starts])
        )
        shingle_hashes = np.zeros(len(shingle_ids), np.uint64)
        shingle_hashes[shingle_ids] = reduce(
            arrays.combine, (word_hashes[starts + n] for n in range(size))
        )

        row_prefixes = np.arange(len(counts) + 1) << 32
        packed_keys = np.sort(np.repeat(row_prefixes[:-1], counts) | shingle_ids)
        distinct = packed_keys[arrays.run_starts(packed_keys)]
        return cls(
            distinct.astype(np.int32),
            np.searchsorted(distinct, row_prefixes),
            shingle_hashes,
        )

    def sizes(self) -> np.ndarray:
        """Return the cardinality of each set."""
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        return arrays.range_sums(self.hashes[self.members], self.bounds, np.uint64)

    def shared(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at `row` with each set in `other_rows`."""
        is_member = np.zeros(len(self.hashes), bool)
        is_member[self.members[self.bounds[row] : self.bounds[row + 1]]] = True
        sizes = self.bounds[other_rows + 1] - self.bounds[other_rows]
        other_members = self.members[
            arrays.expand_ranges(self.bounds[other_rows], sizes)
        ]
        return arrays.range_sums(
            is_member[other_members], arrays.counts_to_offsets(sizes)
        )


@dataclass(frozen=True)
class Banding:
    """MinHash LSH with `bands` bands of `rows` samples, for similarities of at least `threshold`."""

    threshold: float
    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float) -> Banding:
        """Choose the most rows per band that meet the target miss rate within the sample limit."""
        if not 0.5 <= threshold <= 1:
            raise ValueError("odd sketches are for similarities from 0.5 to 1")

        def required_bands(rows: int) -> int:
            return math.ceil(math.log(_MISS_RATE, max(1 - threshold**rows, _MISS_RATE)))

        rows = max(
            n
            for n in range(1, _MAX_ROWS_PER_BAND + 1)
            if n * required_bands(n) <= _MAX_SAMPLES
        )
        return cls(threshold, required_bands(rows), rows)

    @property
    def samples(self) -> int:
        """The number of MinHash samples."""
        return self.bands * self.rows

    def summarize(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the band keys and odd sketches (as 64-bit words), with one row per set."""
        signatures = self._min_hashes(sets)
        band_keys = signatures.reshape(-1, self.bands, self.rows).sum(axis=2)
        sketches = np.zeros((len(signatures), SKETCH_BITS // 64), np.uint64)
        row_starts = np.arange(len(signatures), dtype=np.uint64) * SKETCH_BITS
        bits = (signatures % SKETCH_BITS + row_starts[:, None]).ravel()
        np.bitwise_xor.at(
            sketches.reshape(-1), (bits // 64).view(np.int64), 1 << bits % 64
        )
        return band_keys.view(np.int64), sketches

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity for each pair of sketch rows."""
        return self._estimate(np.bitwise_count(left ^ right).sum(axis=1))

    def least_estimate(self) -> float:
        """Return the lowest plausible estimate at the threshold, given sampling and parity noise."""
        expected_flips = 2 * self.samples * (1 - self.threshold)
        parity_bias = math.exp(-2 * expected_flips / SKETCH_BITS)
        parity_variance = (
            SKETCH_BITS / 4 * (1 - parity_bias**2) - expected_flips * parity_bias**2
        )
        sampling_variance = 2 * expected_flips * self.threshold * parity_bias**2
        margin = _TOLERANCE * math.sqrt(parity_variance + sampling_variance)
        return float(self._estimate(SKETCH_BITS / 2 * (1 - parity_bias) + margin))

    def _estimate(self, hamming_distance: np.ndarray | float) -> np.ndarray:
        parity_bias = np.maximum(
            1 - 2 * hamming_distance / SKETCH_BITS, 1 / SKETCH_BITS
        )
        return 1 + SKETCH_BITS / (4 * self.samples) * np.log(parity_bias)

    def _min_hashes(self, sets: ShingleSets) -> np.ndarray:
        """Compute each set's MinHash signature, hashing each permutation's index with its minimum."""
        permutation_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        values = sets.hashes[sets.members].astype(np.uint32) | 1
        nonempty = np.flatnonzero(sets.sizes())
        minima = np.zeros((self.samples, len(sets.bounds) - 1), np.uint32)
        starts = sets.bounds[nonempty]
        permuted = np.empty_like(values)
        for sample, multiplier in zip(
            minima, arrays.mix64(permutation_ids).astype(np.uint32) | 1
        ):
            sample[nonempty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return arrays.mix64(np.ascontiguousarray(minima.T) | permutation_ids << 32)
