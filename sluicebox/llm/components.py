"""Compute connected components of arbitrarily large graphs by randomised contraction.

In each round, every task finds the local components of its edges and picks the node with the lowest
hash as each one's root. A node in several local components connects their roots, and those edges
form the next, smaller graph. Rehashing every round shrinks even a long chain by a constant factor
(Bögeholz, Brand and Todor, 2020), and each task emits a single row for a high-degree node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    collect_set,
    greatest,
    lit,
    xxhash64,
)

from sluicebox.operators.skew import lookup_join
from sluicebox.sources.scratch import materialize, materialize_with_cleanup

LINKS = "a bigint, b bigint"
ROOTS = "node bigint, root bigint"
# Target number of edges per task. A task buffers up to ten times this many at once.
LINKS_PER_TASK = 100_000


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges ``a``-``b`` into ``labels``, which maps each index to its component's lowest index."""
    while (is_unmerged := labels[a] != labels[b]).any():
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def _batches_to_tables(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + batch.num_rows) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in _batches_to_tables(batches, 10 * LINKS_PER_TASK):
        endpoints = np.concatenate([edges["a"], edges["b"]])
        hashes = np.concatenate([edges["draw_a"], edges["draw_b"]])
        nodes, first_indices, inverse = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(hashes[first_indices])
        labels = merge_labels(
            np.arange(len(nodes)), *np.split(np.argsort(hash_order)[inverse], 2)
        )
        yield pa.record_batch(
            [nodes[hash_order], nodes[hash_order][labels]], ["node", "root"]
        )


def _contract_graph(edges: DataFrame, depth: int) -> DataFrame:
    edges = materialize(edges.select("a", "b"))
    num_partitions = edges.count() // LINKS_PER_TASK + 1
    hashed = edges.withColumns(
        {f"draw_{endpoint}": xxhash64(endpoint, lit(depth)) for endpoint in "ab"}
    )
    if num_partitions == 1:
        return hashed.coalesce(1).mapInArrow(_pieces, ROOTS)
    # After the first round, co-locate each node with its lower-hash neighbours to guarantee progress.
    partitioned = (
        hashed.repartition(num_partitions, greatest("draw_a", "draw_b"))
        if depth
        else hashed
    )
    local_roots = partitioned.mapInArrow(_pieces, ROOTS)
    roots_by_node = materialize(
        local_roots.groupBy("node").agg(collect_set("root").alias("roots"))
    )
    roots = roots_by_node.select("node", array_min("roots").alias("root"))
    root_edges = roots_by_node.selectExpr(
        "explode(roots) AS a", "array_min(roots) AS b"
    ).filter("a != b")
    global_roots = materialize_with_cleanup(
        lambda: _contract_graph(root_edges.distinct(), depth + 1)
    )
    resolved = lookup_join(roots, global_roots.toDF("root", "top"), ["root"], "left")
    return resolved.select("node", coalesce("top", "root").alias("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``a``-``b`` to a ``root``, an arbitrary node of its component."""
    return materialize_with_cleanup(lambda: _contract_graph(edges, 0))


def with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a ``root`` column. A ``node`` missing from ``roots`` is its own root."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def with_component_ids(nodes: DataFrame, roots: DataFrame, key: str) -> DataFrame:
    """Add a ``component_id`` column: the minimum ``key`` among nodes with the same root."""
    connected_nodes = nodes.select("node", key).join(roots, "node")
    min_keys = materialize(
        connected_nodes.groupBy("root").agg(F.min(key).alias("component_id"))
    )
    component_ids = lookup_join(roots, min_keys, ["root"]).drop("root")
    labeled_nodes = nodes.join(component_ids, "node", "left")
    return labeled_nodes.withColumn("component_id", coalesce("component_id", key))
