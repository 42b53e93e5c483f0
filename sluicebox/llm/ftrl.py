"""Sparse multinomial logistic regression by follow-the-regularised-leader (McMahan et al., 2013).

A class has weights only for the features that occur in its examples, so neither the model nor its
training state grows with features times classes. In each epoch, every shard of the examples streams
through its own task, and the per-shard updates are averaged (McDonald, Hall and Mann, 2010).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from sluicebox.llm import ragged
from sluicebox.llm.kernels import broadcast_model, text_slices

# Converts texts to unit-norm sparse rows in CSR form: feature indices, values and offsets.
Featuriser = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

# Grid of calibration temperatures over which the optimum is interpolated.
TEMPERATURES = np.geomspace(0.05, 20, 48)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Cells:
    """CSR index, by feature, of the (feature, class) cells that have a weight."""

    offsets: np.ndarray
    classes: np.ndarray
    n_classes: int

    def of_row(
        self, features: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of a sparse row's active cells and the feature value for each."""
        starts = self.offsets.take(features)
        counts = self.offsets[1:].take(features) - starts
        return ragged.expand_ranges(starts, counts), values.repeat(counts)

    def by_class(self, cell_indices: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Sum the per-cell ``terms`` by class."""
        return np.bincount(self.classes.take(cell_indices), terms, self.n_classes)

    def only(self, mask: np.ndarray) -> "Cells":
        """Return the cells selected by the boolean ``mask``."""
        return Cells(
            ragged.lengths_to_offsets(mask)[self.offsets],
            self.classes[mask],
            self.n_classes,
        )


def _featurise_batches(
    featurise: Featuriser, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            yield *featurise(batch["text"][rows]), batch["label"][rows].to_numpy()


def _extract_feature_label_pairs(
    featurise: Featuriser, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for features, _, offsets, labels in _featurise_batches(featurise, batches):
        pairs = features.astype(np.int64) << 32 | labels.repeat(np.diff(offsets))
        yield pa.record_batch([pa.array(pairs).unique()], ["pair"])


def find_active_cells(
    examples: DataFrame, featurise: Featuriser, shape: tuple[int, int]
) -> Cells:
    """Return the cells used by any ``text`` and its ``label``; ``shape`` is (features, classes)."""
    pairs_df = examples.mapInArrow(
        partial(_extract_feature_label_pairs, featurise), "pair bigint"
    )
    pairs = np.sort(pairs_df.distinct().toArrow()["pair"].to_numpy())
    offsets = pairs.searchsorted(np.arange(shape[0] + 1) << 32)
    return Cells(offsets, pairs.astype(np.int32), shape[1])


@dataclass(frozen=True)
class Ftrl:
    """FTRL trainer for unit-norm rows, with learning rate, elastic-net and sharding settings."""

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 1e-3
    l2: float = 1e-3
    epochs: int = 3
    shards: int = 8

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the linear (``z``) and squared-gradient (``n``) accumulators.

        A weight is exactly 0 while ``abs(z)`` does not exceed the L1 penalty.
        """
        thresholded = z - np.clip(z, -self.l1, self.l1)
        return -thresholded / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)

    def _learn(self, cells: Cells, state: np.ndarray, row: tuple, label: int) -> None:
        active, values = cells.of_row(*row)
        z, n_old = state.take(active, axis=1)
        weights = self.weights(z, n_old)
        error = softmax(cells.by_class(active, values * weights)).astype(np.float32)
        error[label] -= 1
        gradient = values * error.take(cells.classes.take(active))
        n_new = n_old + gradient**2
        z += gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.rate * weights
        state[0, active], state[1, active] = z, n_new

    def _epoch(
        self,
        examples: DataFrame,
        featurise: Featuriser,
        cells: Cells,
        state: np.ndarray,
    ):
        model_broadcast = broadcast_model(examples.sparkSession, (cells, state))

        def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells, initial_state = model_broadcast.value
            local_state = initial_state.copy()
            for features, values, offsets, labels in _featurise_batches(
                featurise, batches
            ):
                for (start, end), label in zip(pairwise(offsets), labels):
                    self._learn(
                        cells,
                        local_state,
                        (features[start:end], values[start:end]),
                        label,
                    )
            local_state -= initial_state
            changed = np.flatnonzero(local_state.any(axis=0))
            yield pa.record_batch(
                [changed, *local_state[:, changed]], ["cell", "pull", "squares"]
            )

        shard_id = pmod("turn", lit(self.shards)).cast("int")
        shards = examples.repartitionById(self.shards, shard_id).sortWithinPartitions(
            "turn"
        )
        deltas = shards.mapInArrow(
            train_shard, "cell bigint, pull float, squares float"
        )
        changed, *delta_sums = (
            deltas.groupBy("cell").sum("pull", "squares").toArrow().columns
        )
        model_broadcast.destroy()
        state[:, changed.to_numpy()] += np.stack(delta_sums) / self.shards

    def fit(
        self, examples: DataFrame, featurise: Featuriser, shape: tuple[int, int]
    ) -> tuple[Cells, np.ndarray]:
        """Train on ``text`` and ``label``, and return the non-zero cells and their weights.

        Each example's ``draw`` determines its shard and its position in the training order, so the
        result does not depend on the input partitioning.
        """
        cells = find_active_cells(examples.select("text", "label"), featurise, shape)
        state = np.zeros((2, len(cells.classes)), np.float32)
        for epoch in range(self.epochs):
            shuffle_key = xxhash64("draw", "label", lit(epoch)).alias("turn")
            self._epoch(
                examples.select("text", "label", shuffle_key), featurise, cells, state
            )
        weights = self.weights(*state)
        return cells.only(weights != 0), weights[weights != 0]


def calibration_sums(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return additive sufficient statistics for ``fit_temperature``.

    These are the example count, followed by the sums of the true-label logit, the mean logit and
    the expected logit at each of ``TEMPERATURES``.
    """
    expected = [
        (softmax(logits / temperature) * logits).sum() for temperature in TEMPERATURES
    ]
    label_logit_sum = logits[np.arange(len(labels)), labels].sum()
    return np.array(
        [len(labels), label_logit_sum, logits.mean(axis=1).sum(), *expected]
    )


def fit_temperature(sums: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out logits (Guo et al., 2017).

    At the optimum, the expected logit equals the true-label logit. Labels are smoothed by one
    example, so that a perfectly classified sample does not drive the temperature to zero.
    """
    count, label_logit_sum, mean_logit_sum, *expected = sums
    target = (count * label_logit_sum + mean_logit_sum) / (count + 1)
    return float(np.interp(-target, np.negative(expected), TEMPERATURES))
