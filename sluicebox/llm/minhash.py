"""b-bit MinHash (Li and König, 2010) with LSH banding, for sets of word shingles."""

from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from sluicebox.llm import ragged
from sluicebox.llm.words import mix_hash, shingles, split_words

PERMUTATIONS = 256
BITS_PER_HASH = 2
# Probability that the retained bits of two different minima match.
COLLISION_PROBABILITY = 2.0**-BITS_PER_HASH
# Selects the lowest bit of each b-bit field packed into a 64-bit word.
FIELD_LOW_BITS_MASK = np.uint64(sum(1 << bit for bit in range(0, 64, BITS_PER_HASH)))

SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, signature array<bigint>, bands array<bigint>"
)

ArrayOrColumn = np.ndarray | Column


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from packed signatures, correcting for random collisions."""
    diff_bits = any_diff = left ^ right
    for shift in range(1, BITS_PER_HASH):
        any_diff = any_diff | (diff_bits >> shift)
    match_rate = (
        1 - np.bitwise_count(any_diff & FIELD_LOW_BITS_MASK).sum(axis=-1) / PERMUTATIONS
    )
    return (match_rate - COLLISION_PROBABILITY) / (1 - COLLISION_PROBABILITY)


def signature_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a column of packed signatures to a matrix with one signature per row."""
    return (
        column.flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, PERMUTATIONS * BITS_PER_HASH // 64)
    )


class MinHash:
    """Builds sketches for finding text pairs with Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each becomes a set of shingles of
    ``shingle_words`` words, or one shingle if it is shorter; shingles are identified by 64-bit
    hashes. The band length and estimate cutoff are maximised subject to a false negative rate of at
    most ``miss`` for pairs exactly at the threshold. The rate is far lower for more similar pairs.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        miss: float = 1e-5,
        seed: int = 0,
    ):
        band_lengths = [
            length
            for length in range(1, PERMUTATIONS + 1)
            if (1 - threshold**length) ** (PERMUTATIONS // length) <= miss / 2
        ]
        if shingle_words < 1 or not 0 < threshold <= 1 or not band_lengths:
            raise ValueError(
                f"cannot find {shingle_words}-word shingle sets at {threshold}"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator()
        self.band_length = max(band_lengths)
        match_prob = threshold + (1 - threshold) * COLLISION_PROBABILITY
        binomial_pmf = (
            comb(PERMUTATIONS, k)
            * match_prob**k
            * (1 - match_prob) ** (PERMUTATIONS - k)
            for k in range(PERMUTATIONS + 1)
        )
        min_matches = sum(tail <= miss / 2 for tail in accumulate(binomial_pmf))
        self.cutoff = ((min_matches - 0.5) / PERMUTATIONS - COLLISION_PROBABILITY) / (
            1 - COLLISION_PROBABILITY
        )
        # Multiplying by an odd number permutes the 32-bit integers.
        self.multipliers = (
            np.random.default_rng(seed).integers(2**32, size=PERMUTATIONS) | 1
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return ragged.distinct(*shingles(split_words(texts), self.shingle_words))

    def full_sets(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's distinct shingle hashes as bytes."""
        return [ragged.to_binaries(*self._sets(texts))]

    def _minima(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        hashes32 = hashes.astype(np.uint32)
        minima = np.zeros((len(non_empty), PERMUTATIONS), np.uint64)
        minima[non_empty] = np.column_stack(
            [
                np.minimum.reduceat(hashes32 * factor, starts)
                for factor in self.multipliers.tolist()
            ]
        )
        # A product's low bits depend on only a few bits of the shingle hash, so mix in higher bits.
        return minima ^ (minima >> 8)

    def sketch(self, texts: pa.Array) -> list:
        """Compute the ``SKETCH_SCHEMA`` columns. Sets share a 128-bit digest iff they are equal."""
        hashes, offsets = self._sets(texts)
        digests = np.column_stack(
            [
                ragged.segment_sums(hashes, offsets),
                ragged.segment_sums(mix_hash(hashes), offsets),
            ]
        )
        minima = self._minima(hashes, offsets)
        fields = (minima & (2**BITS_PER_HASH - 1)).reshape(
            len(texts), -1, 64 // BITS_PER_HASH
        )
        signatures = (fields << np.arange(0, 64, BITS_PER_HASH, dtype=np.uint64)).sum(
            axis=2
        )
        n_bands = PERMUTATIONS // self.band_length
        bands = mix_hash(np.arange(1, n_bands + 1, dtype=np.uint64))
        for row in range(self.band_length):
            bands = mix_hash(bands + minima[:, row * n_bands : (row + 1) * n_bands])
        return [
            np.diff(offsets),
            ragged.to_binaries(digests.ravel(), 2 * np.arange(len(texts) + 1)),
            ragged.matrix_to_lists(signatures.view(np.int64)),
            ragged.matrix_to_lists(bands.view(np.int64)),
        ]

    def may_link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the signature pairs that are candidates for exact verification."""
        return estimate_similarity(left, right) >= self.cutoff

    def links(self, intersection: ArrayOrColumn, union: ArrayOrColumn) -> ArrayOrColumn:
        """Return whether each pair meets the Jaccard threshold, using integer arithmetic."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
