"""Shingle sets, their MinHash bands, and odd sketches of their MinHash samples.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches", 2014)
flips one bit per sample. Samples shared by two sets cancel in the XOR of their sketches, so all of its bits measure
the few that differ. At high similarities, a 64-byte sketch is nearly as accurate as the full kilobyte of samples.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    expand_runs,
    lengths_to_offsets,
    mix64,
)
from tillhouse.llm.texts import hash_words

SKETCH_BITS = 512
SIGNATURE_SCHEMA = "n_shingles long, fingerprint struct<a: long, b: long>, bands array<long>, sketch array<long>"
_MIN_SAMPLES = 256
_MAX_BANDS = 64


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, along with per-text offsets.

    A text shorter than `width` produces a single shingle of all its words, and a text without words produces none.
    """
    words, word_offsets = hash_words(texts)
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    padded = np.insert(words, np.repeat(word_offsets[1:], width - 1), 0)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    text_indices, positions = expand_runs(shingle_counts)
    shingles = mix64(
        rolling_hashes[
            word_offsets[text_indices] + text_indices * (width - 1) + positions
        ]
    )
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    is_new = (positions == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_new], lengths_to_offsets(
        np.bincount(text_indices[is_new], minlength=len(texts))
    )


class Sketcher:
    """Computes signatures for finding pairs at or above a Jaccard similarity `threshold`.

    A pair exactly at the threshold shares no band with probability `miss_rate`, and fails the sketch test with at
    most the same probability. Both false negative rates fall steeply for more similar pairs.
    """

    def __init__(self, width: int, threshold: float, miss_rate: float, seed: int = 0):
        if width < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
            raise ValueError(
                "Shingles need a word or more, the threshold lies in (0, 1] and the miss rate in (0, 1)."
            )
        self.width = width
        required_bands = {
            rows: math.log(miss_rate) / math.log1p(-min(threshold, 0.99) ** rows)
            for rows in range(1, 7)
        }
        self.band_rows = max(
            (rows for rows in required_bands if required_bands[rows] <= _MAX_BANDS),
            default=1,
        )
        self.bands = math.ceil(required_bands[self.band_rows])
        self.samples = max(_MIN_SAMPLES, self.bands * self.band_rows)
        self.max_odd_bits = self._odd_bits_bound(threshold, miss_rate)
        self._multipliers = np.random.default_rng(seed).integers(
            0, 1 << 32, self.samples, np.uint32
        ) | np.uint32(1)

    def _odd_bits_bound(self, similarity: float, miss_rate: float) -> int:
        """Return the XOR popcount that a pair with this similarity exceeds with probability at most `miss_rate`.

        Each differing sample flips two random bits, so the popcount's exact distribution follows an urn model.
        """
        set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

        def flip_bit(probabilities: np.ndarray) -> np.ndarray:
            return np.roll(probabilities * (1 - set_bit_fraction), 1) + np.roll(
                probabilities * set_bit_fraction, -1
            )

        probabilities = (set_bit_fraction == 0).astype(float)
        for _ in range(self.samples):
            probabilities = similarity * probabilities + (1 - similarity) * flip_bit(
                flip_bit(probabilities)
            )
        return int(np.count_nonzero(np.cumsum(probabilities[::-1]) > miss_rate)) - 1

    def similarity(self, odd_bits: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity from the popcount of the XOR of two sketches."""
        parity_bias = np.maximum(1 - 2 * odd_bits / SKETCH_BITS, 1e-9)
        return np.maximum(0, 1 + SKETCH_BITS / (4 * self.samples) * np.log(parity_bias))

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute a `SIGNATURE_SCHEMA` struct for each text. Equal shingle sets have the same 128-bit fingerprint."""
        shingles, offsets = shingle_sets(texts, self.width)
        sizes = np.diff(offsets)
        # Tag each sample with its index so that equal minima from different permutations stay distinct.
        sample_tags = np.arange(self.samples, dtype=np.uint64) << np.uint64(32)
        samples = mix64(self._minima(shingles, offsets).astype(np.uint64) | sample_tags)
        bands = (
            samples[:, : self.bands * self.band_rows]
            .reshape(len(texts), self.bands, -1)
            .sum(axis=2)
        )
        bits = (samples % np.uint64(SKETCH_BITS)).astype(
            np.int64
        ) + SKETCH_BITS * np.arange(len(texts))[:, None]
        sketches = np.packbits(
            np.bincount(bits.ravel(), minlength=SKETCH_BITS * len(texts)) & 1
        )
        hash_sums = [
            np.diff(np.insert(np.cumsum(hashes), 0, 0)[offsets])
            for hashes in (shingles, mix64(shingles))
        ]

        def to_long_lists(values: np.ndarray) -> pa.ListArray:
            longs = np.ascontiguousarray(values).ravel().view(np.int64)
            return to_list_array(
                np.arange(len(texts) + 1) * (len(longs) // len(texts)), longs
            )

        fingerprint = pa.StructArray.from_arrays(
            [half.view(np.int64) for half in hash_sums], ["a", "b"]
        )
        columns = {
            "n_shingles": sizes,
            "fingerprint": fingerprint,
            "bands": to_long_lists(bands),
            "sketch": to_long_lists(sketches),
        }
        return pa.record_batch(columns).to_struct_array()

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of MinHash values per text. Each permutation is a multiplication by an odd number."""
        has_shingles = np.diff(offsets) > 0
        minima = np.zeros((len(has_shingles), self.samples), np.uint32)
        if has_shingles.any():
            odd_hashes = shingles.astype(np.uint32) | np.uint32(1)
            starts = offsets[:-1][has_shingles]
            permuted = np.empty_like(odd_hashes)
            min_hashes = [
                np.minimum.reduceat(
                    np.multiply(odd_hashes, factor, out=permuted), starts
                )
                for factor in self._multipliers
            ]
            minima[has_shingles] = np.transpose(min_hashes)
        return minima
