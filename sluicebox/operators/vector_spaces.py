"""Broadcast and join strategies for k-means iterations over sparse vectors, chosen by model size.

The strategy affects only the execution plan, never the result. Both accept and return centroids as
``(cluster_id, term, weight)`` tables in which ``term`` is a vocabulary index. A negative index
denotes an out-of-vocabulary term that appears in no document.
"""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, spark_partition_id

from sluicebox.operators.centroids import (
    NOISE_TOLERANCE,
    TIE_TOLERANCE,
    assign_clusters,
    compute_centroids,
)
from sluicebox.operators.features import Features
from sluicebox.operators.skew import fan_out_partition_count
from sluicebox.session import override_conf
from sluicebox.sources.scratch import (
    broadcast,
    materialize,
    materialize_with_cleanup,
    release,
)

# Centroids are broadcast if clusters * dimension is at most this many doubles (128 MiB).
MAX_MODEL_CELLS = 1 << 24
# Batch size for documents sent to a Python worker and for the sums it returns. A packed row holds
# thousands of documents, so a row limit alone could load a whole partition in one batch.
BATCH_BYTES = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

ASSIGNMENT = "doc_id bigint, cluster_id bigint, dist2 double"


class Iteration(NamedTuple):
    """Iteration metrics: non-empty clusters, reassigned documents and sum of squared errors."""

    clusters: int
    moved: int | None
    wsse: float


def unpivot(vectors: DataFrame, *keys: str) -> DataFrame:
    """Explode sparse vectors into ``(*keys, term, weight)`` rows."""
    entries = vectors.selectExpr(*keys, "inline_outer(arrays_zip(indices, weights))")
    return entries.toDF(*keys, "term", "weight").fillna({"weight": 0.0})


@dataclass(frozen=True)
class DenseCentroids:
    """Centroids with one ``matrix`` row per id. Squared ``norms`` cover out-of-vocabulary terms."""

    ids: list[int]
    matrix: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ids: list[int], matrix: np.ndarray) -> "DenseCentroids":
        """Create centroids that have no out-of-vocabulary terms."""
        return cls(ids, matrix, np.einsum("ij,ij->i", matrix, matrix))

    def resembles(self, other: "DenseCentroids") -> bool:
        """Return whether the cluster ids match and the centroids are equal within tolerance."""
        return self.ids == other.ids and np.allclose(
            self.matrix, other.matrix, 1e-9, 1e-12
        )

    @property
    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids, matrix and squared norms that tasks need to compute distances."""
        return np.array(self.ids, np.int64), self.matrix, self.norms


class _Block:
    """A batch of sparse vectors stored as flat arrays, serializable to a single packed row."""

    PACKED = "lengths binary, indices binary, weights binary, parents binary"
    TYPES = {
        "lengths": np.int32,
        "indices": np.int32,
        "weights": np.float64,
        "parents": np.int64,
    }

    def __init__(
        self,
        lengths: np.ndarray,
        indices: np.ndarray,
        weights: np.ndarray,
        parents: np.ndarray,
    ):
        self.lengths = lengths
        self.indices = indices.astype(np.intp)
        self.weights = weights
        self.parents = parents
        self._filled = lengths > 0
        self._starts = (np.cumsum(lengths) - lengths)[self._filled]

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Block":
        indices, weights = (
            batch[name].flatten().to_numpy() for name in ("indices", "weights")
        )
        parents = (
            batch["parent"].to_numpy()
            if "parent" in batch.column_names
            else np.empty(0)
        )
        return cls(
            batch["indices"].value_lengths().to_numpy(), indices, weights, parents
        )

    def packed(self) -> pa.RecordBatch:
        arrays = [
            getattr(self, name).astype(dtype) for name, dtype in self.TYPES.items()
        ]
        return pa.record_batch(
            [[array.tobytes()] for array in arrays], list(self.TYPES)
        )

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> Iterator["_Block"]:
        for row in zip(*batch.columns):
            yield cls(
                *map(
                    np.frombuffer,
                    (cell.as_buffer() for cell in row),
                    cls.TYPES.values(),
                )
            )

    def _row_sums(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.lengths))
        sums[self._filled] = np.add.reduceat(values, self._starts)
        return sums

    def _dots_with_all(self, matrix: np.ndarray) -> np.ndarray:
        if len(self.weights) == len(self.lengths) * matrix.shape[1]:
            return matrix @ self.weights.reshape(len(self.lengths), matrix.shape[1]).T
        return np.array(
            [self._row_sums(row[self.indices] * self.weights) for row in matrix]
        )

    def _dots_with_own(self, matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
        flat_indices = np.repeat(rows * matrix.shape[1], self.lengths) + self.indices
        return self._row_sums(matrix.take(flat_indices) * self.weights)

    def nearest(
        self, ids: np.ndarray, matrix: np.ndarray, norms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index of each vector's nearest centroid and the squared distance to it.

        A vector with a parent is compared only with that parent's two child clusters.
        """
        if len(self.parents):
            # If only one child remains, the first and last index both point to it.
            rows = ids.searchsorted([2 * self.parents, 2 * self.parents + 2]) - [
                [0],
                [1],
            ]
            dots = np.array(
                [self._dots_with_own(matrix, child_rows) for child_rows in rows]
            )
        else:
            rows, dots = np.arange(len(ids))[:, None], self._dots_with_all(matrix)
        doc_sq_norms = self._row_sums(self.weights**2)
        distances = doc_sq_norms - 2 * dots + norms[rows]
        distances[distances < NOISE_TOLERANCE * doc_sq_norms] = 0.0
        tied = distances <= distances.min(axis=0) * (1 + TIE_TOLERANCE)
        best = tied.argmax(axis=0), np.arange(len(doc_sq_norms))
        return np.broadcast_to(rows, distances.shape)[best], distances[best]


class BroadcastSpace:
    """Runs k-means with broadcast centroids; tasks emit partial sums and no document is shuffled.

    Counting reassigned documents requires assigning them twice. Without ``counts_moves``, this is
    done only to confirm convergence once the centroids have stopped changing.
    """

    def __init__(self, features: Features, counts_moves: bool = True):
        self._features = features
        self._counts_moves = counts_moves
        self._spark = features.vectors.sparkSession
        # Packed blocks are copied to Python as is, whereas array columns are converted every pass.
        self._blocks = features.vectors.drop("doc_id").mapInArrow(
            lambda batches: (_Block.of(batch).packed() for batch in batches),
            _Block.PACKED,
        )
        self._tasks = math.inf

    @contextmanager
    def cached(self) -> Iterator["BroadcastSpace"]:
        """Persist the packed documents on the executors while iterations run."""
        batch_bytes = min(BATCH_BYTES, self._spark._jconf.arrowMaxBytesPerBatch())
        with override_conf(self._spark, BATCH_SETTING, batch_bytes):
            partition_ids = (
                self._blocks.persist().select(spark_partition_id()).distinct()
            )
            try:
                self._tasks = len(partition_ids.collect())
                yield self
            finally:
                self._blocks.unpersist()

    def load(self, table: DataFrame) -> DenseCentroids:
        """Collect a centroid table, aggregating its out-of-vocabulary terms under one index."""
        index = greatest("term", lit(-1)).alias("index")
        sums = [F.sum("weight").alias("weight"), expr("sum(weight * weight) AS square")]
        cells = table.groupBy("cluster_id", index).agg(*sums).toArrow()
        cluster_ids, indices, weights, squares = (
            column.to_numpy() for column in cells.columns
        )
        ids, rows = np.unique(cluster_ids, return_inverse=True)
        matrix = np.zeros((len(ids), self._features.dimension))
        in_vocab = indices >= 0
        matrix[rows[in_vocab], indices[in_vocab]] = weights[in_vocab]
        return DenseCentroids(ids.tolist(), matrix, np.bincount(rows, squares))

    def table(self, centroids: DenseCentroids) -> DataFrame:
        """Return the non-zero centroid weights, with a null term for each all-zero centroid."""
        rows, indices = np.nonzero(centroids.matrix)
        zero_rows = np.flatnonzero(~centroids.matrix.any(axis=1))
        padding = (0, len(zero_rows))
        terms = np.pad(indices, padding, constant_values=-1)
        cells = {
            "cluster_id": np.array(centroids.ids, np.int64)[
                np.concatenate([rows, zero_rows])
            ],
            "term": pa.array(terms, mask=terms < 0),
            "weight": np.pad(centroids.matrix[rows, indices], padding),
        }
        return self._spark.createDataFrame(pa.table(cells))

    def step(
        self, centroids: DenseCentroids, previous: DenseCentroids | None
    ) -> tuple[DenseCentroids, Iteration]:
        """Run one iteration and return the centroids of the non-empty clusters, with metrics."""
        if previous and not (self._counts_moves or centroids.resembles(previous)):
            previous = None
        num_clusters, dimension = centroids.matrix.shape
        # One flat vector accumulates weight sums, cluster sizes, the reassignment count and WSSE.
        num_cells = num_clusters * dimension + num_clusters + 2
        models = [model for model in (centroids, previous) if model]
        models_bc = self._spark.sparkContext.broadcast(
            [model.arrays for model in models]
        )

        def split_totals(totals: np.ndarray) -> list[np.ndarray]:
            return np.split(
                totals, np.cumsum([num_clusters * dimension, num_clusters, 1])
            )

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current, *previous_models = models_bc.value
            totals = np.zeros(num_cells)
            sums, sizes, moved, wsse = split_totals(totals)
            for block in (block for batch in batches for block in _Block.unpack(batch)):
                labels, distances = block.nearest(*current)
                row_offsets = np.repeat(labels * dimension, block.lengths)
                np.add.at(sums, row_offsets + block.indices, block.weights)
                sizes += np.bincount(labels, minlength=num_clusters)
                wsse += distances.sum()
                for prev in previous_models:
                    moved += np.sum(
                        current[0][labels] != prev[0][block.nearest(*prev)[0]]
                    )
            # Each (cell, total) row takes 16 bytes.
            for start in range(0, num_cells, BATCH_BYTES // 16):
                nonzero = start + np.flatnonzero(
                    totals[start : start + BATCH_BYTES // 16]
                )
                yield pa.record_batch([nonzero, totals[nonzero]], ["cell", "total"])

        totals = self._blocks.mapInArrow(
            compute_partial_sums, "cell bigint, total double"
        )
        # Aggregate on the executors first if the collected sums could exceed the model size limit.
        if self._tasks * num_cells > MAX_MODEL_CELLS:
            totals = totals.groupBy("cell").agg(F.sum("total").alias("total"))
        cells, values = (column.to_numpy() for column in totals.toArrow().columns)
        models_bc.destroy()
        sums, sizes, moved, wsse = split_totals(
            np.bincount(cells, values, num_cells).astype(float)
        )
        non_empty = np.flatnonzero(sizes)
        means = (
            sums.reshape(num_clusters, dimension)[non_empty] / sizes[non_empty, None]
        )
        updated = DenseCentroids.of([centroids.ids[row] for row in non_empty], means)
        return updated, Iteration(
            len(non_empty), int(moved[0]) if previous else None, float(wsse[0])
        )

    def assign(self, centroids: DenseCentroids) -> DataFrame:
        """Return each document's nearest cluster and squared distance to its centroid."""
        vectors = self._features.vectors
        ids = np.array(centroids.ids, np.int64)
        centroids_bc = broadcast(self._spark, centroids.arrays)

        def assign_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, distances = _Block.of(batch).nearest(*centroids_bc.value)
                columns = [batch["doc_id"], ids[rows], distances]
                yield pa.record_batch(columns, ["doc_id", "cluster_id", "dist2"])

        return (vectors if len(ids) else vectors.limit(0)).mapInArrow(
            assign_partition, ASSIGNMENT
        )


@dataclass
class StoredCentroids:
    """A materialized centroid table and its lazily computed cluster assignment."""

    ids: list[int]
    table: DataFrame
    assignment: DataFrame | None = None


class JoinSpace:
    """Runs k-means by joining centroid tables to the documents; supports any model size."""

    def __init__(self, features: Features):
        vectors = features.vectors
        self._weights = materialize(
            unpivot(vectors, *vectors.drop("indices", "weights").columns)
        )
        self._vectors = vectors.repartition(fan_out_partition_count(vectors), "doc_id")

    @contextmanager
    def cached(self) -> Iterator["JoinSpace"]:
        """Persist the vectors partitioned by document, so joins shuffle only the assignments."""
        self._vectors.persist()
        try:
            yield self
        finally:
            self._vectors.unpersist()
            release(self._weights)

    def load(self, table: DataFrame) -> StoredCentroids:
        """Materialize the centroids in shared storage, which also truncates their lineage."""
        stored = materialize(table.select("cluster_id", "term", "weight"))
        ids = sorted(row[0] for row in stored.select("cluster_id").distinct().collect())
        return StoredCentroids(ids, stored)

    def table(self, centroids: StoredCentroids) -> DataFrame:
        """Return the centroid table."""
        return centroids.table

    def step(
        self, centroids: StoredCentroids, previous: StoredCentroids | None
    ) -> tuple[StoredCentroids, Iteration]:
        """Run one iteration and return the centroids of the non-empty clusters, with metrics."""
        assignment = metrics_input = self.assign(centroids)
        metric_exprs = ["count(*) AS size", "sum(dist2) AS error"]
        if previous:
            previous_assignment = self.assign(previous).selectExpr(
                "doc_id", "cluster_id AS before"
            )
            metrics_input = assignment.join(previous_assignment, "doc_id")
            metric_exprs.append("count_if(cluster_id != before) AS moved")
        clusters = (
            metrics_input.groupBy("cluster_id").agg(*map(expr, metric_exprs)).collect()
        )
        labelled = unpivot(self._vectors.join(assignment, "doc_id"), "cluster_id")
        updated = self.load(
            compute_centroids(labelled, {c.cluster_id: c.size for c in clusters})
        )
        if previous:
            release(previous.table, previous.assignment)
        moved = sum(cluster.moved for cluster in clusters) if previous else None
        return updated, Iteration(
            len(clusters), moved, math.fsum(c.error for c in clusters)
        )

    def assign(self, centroids: StoredCentroids) -> DataFrame:
        """Return each document's nearest cluster and squared distance to its centroid."""
        if centroids.assignment is None:
            compute_assignment = partial(
                assign_clusters, self._weights, centroids.table
            )
            centroids.assignment = materialize_with_cleanup(compute_assignment)
        return centroids.assignment


Space = BroadcastSpace | JoinSpace


def open_vector_space(
    features: Features, num_clusters: int, counts_moves: bool = True
) -> AbstractContextManager[Space]:
    """Return a context manager for the broadcast or join strategy, depending on model size."""
    can_broadcast = num_clusters * features.dimension <= MAX_MODEL_CELLS
    return (
        BroadcastSpace(features, counts_moves) if can_broadcast else JoinSpace(features)
    ).cached()
