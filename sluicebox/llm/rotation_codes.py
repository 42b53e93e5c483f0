"""One-bit quantisation of randomly rotated unit vectors, with error bounds (Gao and Long, 2024)."""

from functools import cached_property

import numpy as np


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit L2 norm in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class RotationQuantizer:
    """Encoder for fixed-dimension vectors. The same seed gives the same rotation in every task."""

    def __init__(self, dimensions: int, seed: int):
        self.dimensions, self.seed = dimensions, seed

    @cached_property
    def rotation(self) -> np.ndarray:
        """A uniformly random orthogonal matrix."""
        gaussian = np.random.default_rng(self.seed).normal(
            size=(self.dimensions, self.dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        return q * np.sign(np.diag(r))

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each rotated vector's packed sign bits and its cosine similarity to that code."""
        rotated = unit_vectors @ self.rotation
        factors = np.abs(rotated).sum(axis=1) / np.sqrt(self.dimensions)
        return np.packbits(rotated > 0, axis=1), factors

    def quantise(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rotated vectors quantised to int8, and each vector's step size."""
        rotated = unit_vectors @ self.rotation
        steps = np.abs(rotated).max(axis=1) / np.iinfo(np.int8).max
        return np.rint(rotated / steps[:, None]).astype(np.int8), steps

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return unbiased cosine estimates between all encoded vectors and rotated unit queries."""
        signs = np.unpackbits(codes, axis=1, count=self.dimensions) * 2.0 - 1
        corrected = signs / (factors[:, None] * np.sqrt(self.dimensions))
        return corrected.astype(np.float32) @ queries.T

    def lowest_estimate(
        self,
        factors: np.ndarray,
        threshold: float,
        miss_probability: float,
        step: float = 0.0,
    ) -> np.ndarray:
        """Return a lower bound on the estimate for pairs with cosine at or above ``threshold``.

        The bound fails with probability at most ``miss_probability``. The error is one coordinate
        of a random unit vector orthogonal to the encoded vector, scaled by the orthogonal
        components of the code and the query. A coordinate is at most 1, which gives the bound for
        zero false negatives. Queries quantised with step size ``step`` add rounding error.
        """
        tail = -2 * np.log(miss_probability) if miss_probability else np.inf
        coordinate_bound = min(1.0, np.sqrt(tail / max(self.dimensions - 1, 1)))
        eps = np.finfo(np.float32).eps
        scale = np.sqrt(
            np.maximum(1 / factors**2 - 1 + 2 * eps, 0) * (1 - threshold**2)
        )
        rounding_error = (
            4 * self.dimensions * eps + step / 2 * np.sqrt(self.dimensions) / factors
        )
        return threshold - coordinate_bound * scale - rounding_error
