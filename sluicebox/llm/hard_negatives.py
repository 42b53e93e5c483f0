"""Mine (anchor, positive, hard negative) triples for contrastive training.

Anchors are clustered by direction and broadcast in size-limited batches ("waves"); candidates are
scanned in place. Each task scans its candidates block by block, as described in ``shared_lists``,
and returns only its local top k per anchor. Each wave takes two such passes, because the positives'
scores determine the score windows in which to search for negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, size, struct, xxhash64

from sluicebox.llm import ragged
from sluicebox.llm.directions import l2_normalize, nearest, spherical_kmeans
from sluicebox.llm.kernels import (
    broadcast_model,
    group_batches_by_size,
    apply_column_kernel,
)
from sluicebox.llm.shared_lists import (
    HIGHEST,
    LOWEST,
    TopKRequest,
    VectorBatch,
    TopKAccumulator,
)
from sluicebox.operators.ordering import top_k, with_position
from sluicebox.operators.sampling import sample_exact
from sluicebox.sources.scratch import (
    literal_table,
    materialize,
    materialize_with_cleanup,
    release,
)

# Limit on the vector components plus result slots in one broadcast batch of anchors.
WAVE_CELLS = 1 << 21
# Size of the block of candidates that a task sorts and scans at a time.
BLOCK_BYTES = 16 << 20
# Maximum number of anchors that share one candidate list; larger clusters are split.
CLUSTER_ANCHORS = 512
# Anchors sampled per k-means centroid. The total sample is capped at the size of one wave.
SAMPLE_PER_CENTRE = 16

TRIPLES = """anchor_id bigint, positive_id bigint, rank int, negative_id bigint,
    positive_score bigint, negative_score bigint"""


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of ``positives`` per anchor and of ``negatives`` per positive.

    A negative scores between ``easiest`` and ``hardest`` times its positive's score, inclusive.
    Components are multiplied by ``scale`` and floored, so that scores are exact integers.
    """

    positives: int = 5
    negatives: int = 3
    easiest: float = 0.5
    hardest: float = 0.95
    scale: int = 256

    def window(self, positive_scores: np.ndarray) -> list[np.ndarray]:
        """Return the inclusive integer bounds on a negative's score for each positive score."""
        low, high = (
            Fraction(ratio).limit_denominator()
            for ratio in (self.easiest, self.hardest)
        )
        exact_scores = positive_scores.astype(object)
        lower = -(-exact_scores * low.numerator // low.denominator)
        upper = exact_scores * high.numerator // high.denominator
        return [
            np.clip(bound, LOWEST, HIGHEST).astype(np.int64) for bound in (lower, upper)
        ]


def _quantize_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Return one row of hashed ``label`` and quantized ``components`` per valid ``vec_id``."""
    scaled = f"transform(embedding, x -> double(x) * {scale})"
    squared_norm = f"aggregate({scaled}, 0D, (total, x) -> total + pow(abs(x) + 1, 2))"
    valid = vectors.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {squared_norm} < 9e18"
    )
    row = struct(
        col("label"),
        expr(f"transform({scaled}, x -> floor(x)) AS components"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    deduped = (
        valid.groupBy(col("vec_id").cast("bigint"))
        .agg(F.min(row))
        .toDF("vec_id", "row")
    )
    return deduped.select("vec_id", "row.*").withColumn("label", xxhash64("label"))


def _to_padded_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, truncating or zero-padding each to ``width`` components."""
    values, offsets = ragged.from_lists(lists)
    lengths = np.minimum(np.diff(offsets), width)
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values[
        ragged.expand_ranges(offsets[:-1], lengths)
    ]
    return matrix


def _vectors(table: pa.Table, width: int) -> VectorBatch:
    components = _to_padded_matrix(table["components"].combine_chunks(), width)
    return VectorBatch(
        table["vec_id"].to_numpy(), table["label"].to_numpy(), components
    )


def _cluster_anchors(
    anchors: DataFrame, count: int, width: int, wave: int
) -> DataFrame:
    """Assign each anchor a ``cluster`` and a row number ``pos`` that keeps clusters contiguous."""
    n_clusters = max(min(math.isqrt(count), wave // SAMPLE_PER_CENTRE), 1)
    sample = sample_exact(
        anchors, "vec_id", n_clusters * SAMPLE_PER_CENTRE, seed=0
    ).toArrow()
    unit_vectors = l2_normalize(_vectors(sample.sort_by("pos"), width).components)
    centroids = broadcast_model(
        anchors.sparkSession, spherical_kmeans(unit_vectors, n_clusters)
    )

    def assign_clusters(lists: pa.ListArray) -> list[np.ndarray]:
        return [nearest(l2_normalize(_to_padded_matrix(lists, width)), centroids.value)]

    cluster = apply_column_kernel(assign_clusters, "cluster bigint", "components")[
        "cluster"
    ]
    return with_position(
        anchors.withColumn("cluster", cluster), ["cluster", "vec_id"], start=0
    )


def _walk(
    request: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    accumulator = TopKAccumulator(request.value)
    width = request.value.anchors.components.shape[1]
    for block in group_batches_by_size(batches, BLOCK_BYTES):
        accumulator.visit(_vectors(pa.Table.from_batches(block), width))
    yield pa.record_batch(
        accumulator.results(), ["anchor", "window", "vec_id", "score"]
    )


def _find_top_k(rows: DataFrame, request: TopKRequest) -> DataFrame:
    """Merge per-task results for ``request`` into a materialized global top k with a ``rank``."""
    request_broadcast = broadcast_model(rows.sparkSession, request)
    schema = "anchor bigint, window bigint, vec_id bigint, score bigint"
    local_top_k = rows.drop("is_anchor").mapInArrow(
        partial(_walk, request_broadcast), schema
    )
    order = [desc("score"), "vec_id"]
    ranked = materialize(
        top_k(local_top_k, order, request.count, ["anchor", "window"], "rank")
    )
    request_broadcast.destroy()
    return ranked


def _mine_anchor_batch(
    rows: DataFrame, wave: pa.Table, width: int, recipe: MiningConfig
) -> DataFrame:
    anchors = _vectors(wave, width)
    cluster_ids = wave["cluster"].to_numpy()
    pos_in_cluster = np.arange(len(cluster_ids)) - cluster_ids.searchsorted(cluster_ids)
    offsets = np.append(
        np.flatnonzero(pos_in_cluster % CLUSTER_ANCHORS == 0), len(cluster_ids)
    )
    unbounded_window = (
        np.full((len(cluster_ids), 1), bound) for bound in (LOWEST, HIGHEST)
    )
    request = TopKRequest(anchors, offsets, True, *unbounded_window, recipe.positives)
    positives = _find_top_k(rows, request)

    anchor_id, rank, score = (
        positives.select("anchor", "rank", "score").toArrow().columns
    )
    positive_slots = (
        pc.index_in(anchor_id, wave["vec_id"]).to_numpy(),
        rank.to_numpy() - 1,
    )
    low, high = (
        np.full((len(cluster_ids), recipe.positives), bound)
        for bound in (HIGHEST, LOWEST)
    )
    low[positive_slots], high[positive_slots] = recipe.window(score.to_numpy())
    request = replace(
        request, same_label=False, low=low, high=high, count=recipe.negatives
    )
    positive_pairs = positives.selectExpr(
        "anchor",
        "rank - 1 AS window",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    triples = _find_top_k(rows, request).join(positive_pairs, ["anchor", "window"])
    return triples.selectExpr(
        "anchor AS anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, recipe: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triples, with the ``TRIPLES`` schema, for each row that matches ``is_anchor``.

    ``vectors`` must have ``vec_id``, ``embedding`` and ``label`` columns. Other columns are used
    only by ``is_anchor``.

    Rows are scored by inner product with the anchor and ranked by descending score, with ties going
    to the smaller id. Positives are the top rows with the anchor's label, excluding the anchor. The
    negatives for each positive are the top rows with other labels within the score window set by
    ``recipe``, ranked from 1. The search is exhaustive and exact; the sample used for clustering
    affects only performance.

    A row is dropped if its id, label or vector is null, a component is null or not finite, or its
    scaled norm reaches 3e9, beyond which scores overflow. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the lowest by label and components. A positive without negatives
    produces no rows, nor does an empty input.
    """
    if min(recipe.positives, recipe.negatives) < 1:
        raise ValueError("a triple needs at least one positive and one negative")
    rows = materialize(_quantize_vectors(vectors, is_anchor, recipe.scale))
    anchors = rows.filter("is_anchor").drop("is_anchor")
    n_anchors, width = anchors.agg(F.count("*"), F.max(size("components"))).first()
    results = [literal_table(vectors.sparkSession, [], TRIPLES)]
    if n_anchors:
        wave_size = max(WAVE_CELLS // (width + recipe.positives * recipe.negatives), 1)
        clustered = _cluster_anchors(anchors, n_anchors, width, wave_size)
        for start in range(0, n_anchors, wave_size):
            wave = clustered.filter(
                col("pos").between(start, start + wave_size - 1)
            ).toArrow()
            mine_batch = partial(
                _mine_anchor_batch, rows, wave.sort_by("pos"), width, recipe
            )
            results.append(materialize_with_cleanup(mine_batch))
    release(rows)
    return reduce(DataFrame.union, results)
