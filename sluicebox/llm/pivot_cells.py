"""Pivot-based partitioning of unit vectors, with angular bounds on which other cells to probe.

Two vectors match if their angle is at most ``max_angle``. Vectors within half that angle of a pivot
all match each other, so each dense region gets such a *core*, whose internal edges are counted
rather than enumerated. A vector can match a core member only if it is within ``max_angle`` plus the
core's radius of the pivot.

Every other vector belongs to the Voronoi cell of its nearest centroid. An edge between two such
cells crosses the hyperplane halfway between their centroids, so one endpoint lies within half the
edge's length of that hyperplane. That endpoint probes the other cell.

Cells are numbered from 0 upwards and cores from -1 downwards.
"""

import math
from typing import NamedTuple

import numpy as np

from sluicebox.llm import ragged
from sluicebox.llm.directions import l2_normalize, refine_centroids, chunk_slices

# Minimum number of sampled vectors within the match angle for a region to count as dense.
DENSE_REGION_SAMPLES = 8
# Larger than the rounding error of arccos.
TOLERANCE = 1e-6


class CellAssignment(NamedTuple):
    """Each vector's cell and the cells it probes. Angles are to the pivot for cores, else 0."""

    cell: np.ndarray
    angle: np.ndarray
    visits: np.ndarray
    visit_angles: np.ndarray
    offsets: np.ndarray


class Pivots(NamedTuple):
    """Core pivots and Voronoi cell centroids. Either array may be empty."""

    cores: np.ndarray
    centres: np.ndarray

    def _borders(
        self, vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid and a mask of other cells within ``margin``."""
        if not len(self.centres):
            return np.zeros(len(vectors), int), np.zeros((len(vectors), 0), bool)
        cosines = vectors @ self.centres.T
        cell = cosines.argmax(axis=1)
        distances = np.sqrt(np.maximum(2 - 2 * self.centres[cell] @ self.centres.T, 0))
        near_cell = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= margin * distances + TOLERANCE
        )
        near_cell[np.arange(len(vectors)), cell] = False
        return cell, near_cell

    def place(
        self, vectors: np.ndarray, max_angle: float, margin_scale: float = 1.0
    ) -> CellAssignment:
        """Assign unit vectors to cells. A ``margin_scale`` below 1 narrows the probing margin."""
        cell, near_cell = self._borders(vectors, margin_scale * math.sin(max_angle / 2))
        angles = np.arccos(np.clip(vectors @ self.cores.T, -1, 1))
        nearest_angle = angles.min(axis=1, initial=np.inf)
        in_core = nearest_angle <= max_angle / 2 - TOLERANCE
        near_core = angles <= 1.5 * max_angle + TOLERANCE
        if in_core.any():
            core = angles[in_core].argmin(axis=1)
            cell[in_core], near_cell[in_core] = -1 - core, False
            near_core[in_core] &= np.arange(len(self.cores)) > core[:, None]
        cell_ids = np.append(
            -1 - np.arange(len(self.cores)), np.arange(len(self.centres))
        )
        row, column = np.nonzero(np.hstack([near_core, near_cell]))
        probe_angles = np.zeros(len(row))
        is_core_probe = column < len(self.cores)
        probe_angles[is_core_probe] = angles[row[is_core_probe], column[is_core_probe]]
        offsets = ragged.lengths_to_offsets(np.bincount(row, minlength=len(vectors)))
        angle = np.where(in_core, nearest_angle, 0)
        return CellAssignment(cell, angle, cell_ids[column], probe_angles, offsets)


def fit_pivots(
    sample: np.ndarray, max_angle: float, most: int, per_cell: float
) -> Pivots:
    """Fit up to ``most`` pivots to shuffled unit vectors, with target cell size ``per_cell``."""
    threshold = math.cos(max_angle)
    sample_f32 = sample.astype(np.float32)
    chunks = chunk_slices(len(sample), len(sample))
    density = np.concatenate(
        [
            (sample_f32[chunk] @ sample_f32.T >= threshold).sum(axis=1)
            for chunk in chunks
        ]
    )
    cores = []
    unvisited = np.ones(len(sample), bool)
    outside_cores = np.ones(len(sample), bool)
    for seed in np.argsort(-density, kind="stable")[
        : np.sum(density >= DENSE_REGION_SAMPLES)
    ]:
        if unvisited[seed] and len(cores) < most:
            neighbours = unvisited & (sample @ sample[seed] >= threshold)
            unvisited &= ~neighbours
            pivot = l2_normalize(sample[neighbours].sum(axis=0))
            members = outside_cores & (sample @ pivot >= math.cos(max_angle / 2))
            if 2 * members.sum() >= DENSE_REGION_SAMPLES:
                cores.append(pivot)
                outside_cores &= ~members
    remaining = sample[outside_cores]
    n_cells = min(math.ceil(len(remaining) / per_cell), most - len(cores))
    centroids = (
        refine_centroids(remaining, remaining[:n_cells])
        if n_cells > 1
        else remaining[:0]
    )
    return Pivots(np.reshape(cores, (-1, sample.shape[1])), centroids)
