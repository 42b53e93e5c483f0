"""Maximal-scoring segments of a sequence and their statistical significance."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def maximal_segments(
    gains: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Find all maximal segments as ``(start, end, score)`` in linear time (Ruzzo and Tompa, 1999).

    ``gains`` yields each position with a positive score, and the prefix sums before and after it.
    """
    # Each entry also stores the index of the nearest earlier segment with a lower starting sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for position, start_sum, end_sum in gains:
        start, prev_idx = position, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= start_sum:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= end_sum:
                break
            merge_idx = prev_idx
            start, _, start_sum, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((start, position + 1, start_sum, end_sum, prev_idx))
    return [
        (start, end, end_sum - start_sum) for start, end, start_sum, end_sum, _ in stack
    ]


@dataclass(frozen=True)
class ChanceSegments:
    """Null distribution of segment scores in non-toxic text (Karlin and Altschul, 1990).

    Among n words, the number of segments that score x or more is Poisson with mean
    ``density * n * exp(-decay * x)``, so the maximum score follows a Gumbel distribution.
    """

    density: float
    decay: float

    @classmethod
    def fit(cls, n_segments: int, total_score: float, n_words: int) -> "ChanceSegments":
        """Fit by MLE with one pseudo-segment of score 1, since true log-odds decay at rate 1."""
        return cls(
            (n_segments + 1) / (n_words + 1), (n_segments + 1) / (total_score + 1)
        )

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the negative log E-value (expected chance segments scoring at least this high)."""
        return self.decay * scores - np.log(self.density * n_words)


def p_values(neg_log_e_values: np.ndarray) -> np.ndarray:
    """Return the probability that a segment at least this significant occurs by chance."""
    return -np.expm1(-np.exp(-neg_log_e_values))
