"""Exact top-k inner product search for clusters of similar anchors (Abuzaid et al., 2019).

If every anchor in a cluster is within an angle b of the centroid, a candidate at an angle c from
the centroid is at least c - b from each anchor. The candidate's norm times cos(c - b) is therefore
an upper bound on its score per unit of anchor norm. Candidates are sorted by this bound once per
cluster. All anchors in the cluster scan the sorted list together, and each stops early once the
bound proves that no remaining candidate can enter its top k.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sluicebox.llm.directions import l2_normalize

# Initial and maximum number of candidates per scan step. The stride doubles after each step.
FIRST_STRIDE, LAST_STRIDE = 128, 4096
# Tolerance larger than the rounding error of arccos, so an upper bound is never underestimated.
SLACK = 1e-6
# Integer dot products are exact in float64 while the product of the norms is below this limit.
EXACT_DOUBLES = 2.0**52
LOWEST = -np.iinfo(np.int64).max
HIGHEST = np.iinfo(np.int64).max


class VectorBatch(NamedTuple):
    """A batch of integer vectors with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray


@dataclass(frozen=True)
class TopKRequest:
    """A query for the top ``count`` candidates per anchor and score window, excluding self-matches.

    ``clusters`` holds the offsets that delimit each cluster's anchors. ``low`` and ``high`` are
    inclusive score bounds, with one row per anchor and one column per window.
    """

    anchors: VectorBatch
    clusters: np.ndarray
    same_label: bool
    low: np.ndarray
    high: np.ndarray
    count: int


class TopKAccumulator:
    """Running top-k results for a request over the candidate blocks processed so far."""

    def __init__(self, request: TopKRequest):
        self.request = request
        shape = (*request.low.shape, request.count)
        # Empty slots hold the window's lower bound, the minimum score a candidate must reach.
        self.scores = np.broadcast_to(request.low[..., None], shape).copy()
        self.ids = np.full(shape, HIGHEST)
        self.empty = np.ones(shape, bool)
        self.pairs_scored = 0
        self._lengths = np.linalg.norm(request.anchors.components, axis=1)

    def _needed(self, members: np.ndarray) -> np.ndarray:
        """Return, for each cluster member, the minimum score that could still enter any window."""
        is_valid_window = self.request.low[members] <= self.request.high[members]
        return self.scores[members, :, -1].min(
            axis=1, where=is_valid_window, initial=HIGHEST
        )

    def _enter(
        self, anchor_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored candidates into each anchor window where they outrank the k-th result."""
        kth_score = self.scores[anchor_idx, :, -1]
        kth_id = self.ids[anchor_idx, :, -1]
        new_score, new_id = scores[:, None], ids[:, None]
        outranks = (new_score > kth_score) | (
            (new_score == kth_score) & (new_id <= kth_id)
        )
        hit, window = np.nonzero(
            outranks & (new_score <= self.request.high[anchor_idx])
        )
        updated, group = np.unique(
            anchor_idx[hit] * kth_score.shape[1] + window, return_inverse=True
        )
        count = self.request.count
        buffers = [
            buffer.reshape(-1, count) for buffer in (self.empty, self.ids, self.scores)
        ]
        incoming = (np.zeros(len(hit), bool), ids[hit], scores[hit])
        empty, ids, scores = (
            np.append(old[updated], new) for old, new in zip(buffers, incoming)
        )
        group = np.append(np.arange(len(updated)).repeat(count), group)
        order = np.lexsort((empty, ids, -scores, group))
        top_k = order[
            group[order].searchsorted(np.arange(len(updated)))[:, None]
            + np.arange(count)
        ]
        for buffer, values in zip(buffers, (empty, ids, scores)):
            buffer[updated] = values[top_k]

    def _walk(
        self,
        members: np.ndarray,
        block: VectorBatch,
        sorted_rows: np.ndarray,
        bounds: np.ndarray,
    ):
        """Score ``members`` against ``sorted_rows``, using the descending ``bounds`` to stop early."""
        anchors = self.request.anchors
        offset = 0
        stride = FIRST_STRIDE
        while offset < len(sorted_rows):
            thresholds = self._needed(members)
            is_active = self._lengths[members] * bounds[offset] >= thresholds
            if not is_active.any():
                return
            members = members[is_active]
            rows = sorted_rows[offset : offset + stride]
            candidates = block.components[rows]
            scores = anchors.components[members].astype(candidates.dtype) @ candidates.T
            hits = np.flatnonzero(
                scores >= thresholds[is_active, None].astype(candidates.dtype)
            )
            anchor_idx = members[hits // len(rows)]
            row_idx = rows[hits % len(rows)]
            eligible = (
                anchors.labels[anchor_idx] == block.labels[row_idx]
            ) == self.request.same_label
            eligible &= anchors.ids[anchor_idx] != block.ids[row_idx]
            hit_scores = scores.ravel()[hits[eligible]].astype(np.int64)
            self._enter(anchor_idx[eligible], block.ids[row_idx[eligible]], hit_scores)
            self.pairs_scored += scores.size
            offset = offset + stride
            stride = min(2 * stride, LAST_STRIDE)

    def visit(self, block: VectorBatch) -> None:
        """For each cluster, sort the candidates in ``block`` by upper bound and scan them."""
        anchors = self.request.anchors
        block = _limit_duplicates(block, self.request.count + 1)
        norms = np.linalg.norm(block.components, axis=1)
        unit_vectors = l2_normalize(block.components)
        if self._lengths.max() * norms.max() < EXACT_DOUBLES:
            block = block._replace(components=block.components.astype(float))
        for members in np.split(
            np.arange(len(anchors.ids)), self.request.clusters[1:-1]
        ):
            eligible = slice(None)
            if self.request.same_label:
                eligible = np.isin(block.labels, anchors.labels[members])
            cosines = _cosine_upper_bounds(
                l2_normalize(anchors.components[members]), unit_vectors[eligible]
            )
            bounds = norms[eligible] * cosines
            order = np.argsort(-bounds)
            self._walk(
                members, block, np.arange(len(norms))[eligible][order], bounds[order]
            )

    def results(self) -> list[np.ndarray]:
        """Return the anchor id, window index, candidate id and score of every filled slot."""
        anchor_idx, window, _ = filled = np.nonzero(~self.empty)
        return [
            self.request.anchors.ids[anchor_idx],
            window,
            self.ids[filled],
            self.scores[filled],
        ]


def _limit_duplicates(block: VectorBatch, count: int) -> VectorBatch:
    """Keep at most ``count`` rows per label and vector; the rest would lose every tie-break on id."""
    hash_weights = np.random.default_rng(0).integers(
        HIGHEST, size=block.components.shape[1]
    )
    order = np.lexsort((block.ids, block.components @ hash_weights, block.labels))
    rows = np.column_stack([block.labels, block.components])[order]
    row_idx = np.arange(len(rows))
    is_first = np.append(True, (rows[1:] != rows[:-1]).any(axis=1))
    keep_idx = order[row_idx - np.maximum.accumulate(row_idx * is_first) < count]
    return VectorBatch(*(column[keep_idx] for column in block))


def _cosine_upper_bounds(members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return an upper bound on each unit candidate's cosine similarity to any cluster member."""
    centroid = l2_normalize(members.sum(axis=0))
    angular_radius = np.arccos(np.clip(members @ centroid, -1, 1)).max()
    angles = np.arccos(np.clip(candidates @ centroid, -1, 1))
    return np.cos(np.maximum(angles - angular_radius, 0)) + SLACK
