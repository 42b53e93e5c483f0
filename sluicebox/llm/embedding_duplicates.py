"""Group near-duplicate embeddings, filtering by rotation codes and verifying by cosine similarity.

1. Fit pivots on a bounded sample of each large label, then assign every vector a binary code and a
   cell (see ``pivot_cells``) without a shuffle. Identical vectors are deduplicated into one *node*.
2. Split each cell into bounded-size tiles. A tile's own nodes (*hosts*) are probed by a stream of
   codes from other tiles (*visitors*). A node is a candidate in a tile if any of its estimated
   similarities there is within the confidence bound of the threshold.
3. Join only the candidates back to their vectors and compute exact cosine similarities.

Tiles emit edge counts and a spanning forest rather than all matching pairs. Edges within a dense
core are counted from its size, without comparisons.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from sluicebox.functions.hashing import uniform_draw
from sluicebox.llm import ragged
from sluicebox.llm.components import (
    LINKS,
    connected_components,
    merge_labels,
    with_component_ids,
)
from sluicebox.llm.directions import chunk_slices
from sluicebox.llm.kernels import broadcast_model
from sluicebox.llm.key_filter import KeyFilter
from sluicebox.llm.pivot_cells import (
    DENSE_REGION_SAMPLES,
    TOLERANCE,
    Pivots,
    fit_pivots,
)
from sluicebox.llm.rotation_codes import RotationQuantizer, normalize_rows
from sluicebox.llm.tiles import map_visits
from sluicebox.operators.skew import lookup_join
from sluicebox.session import fits_broadcast
from sluicebox.sources.scratch import materialize, materialize_with_cleanup

# Host vectors per tile. Cells target two thirds of this size, so most fit in a single tile.
BLOCK_VECTORS = 8192
# Minimum rows per pivot within a label, which is also the smallest detectable dense region.
CROWD = 512
# Limits on pivot matrix elements: per label (fitted in one task) and in total (broadcast).
LABEL_PIVOT_CELLS, PIVOT_CELLS = 1 << 19, 1 << 22

TILE = ["space", "cell", "block"]
CODED = """digest binary, vec_id bigint, space bigint, code binary, factor float, levels binary,
    step float, cell int, angle double, visits array<int>, visit_angles array<double>"""


class SearchConfig:
    """Similarity search settings, with a cached quantizer for each embedding dimension."""

    def __init__(self, threshold: float, miss: float, border: float, seed: int):
        if not (0 < threshold < 1 and 0 <= miss < 1 and 0 <= border <= 1):
            raise ValueError("threshold, miss and border must lie between 0 and 1")
        self.threshold = threshold
        self.reach = math.acos(threshold)
        self.miss = miss
        self.border = border
        self.seed = seed
        self._coders: dict[int, RotationQuantizer] = {}

    def coder(self, dimensions: int) -> RotationQuantizer:
        return self._coders.setdefault(
            dimensions, RotationQuantizer(dimensions, self.seed)
        )


def _normalize_embeddings(rows: pa.RecordBatch) -> np.ndarray:
    return normalize_rows(rows["embedding"].flatten().to_numpy().reshape(len(rows), -1))


def _binary_to_matrix(column: pa.Array) -> np.ndarray:
    return ragged.to_bytes(column)[0].reshape(len(column), -1)


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    rows = ragged.to_binaries(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
    return rows.cast(pa.binary())


def _fit_label_pivots(search: SearchConfig, sample: pa.Table) -> pa.Table:
    (rows,) = sample.sort_by("digest").combine_chunks().to_batches()
    space, max_pivots, sample_rate = (
        rows[name][0].as_py() for name in ("space", "most", "rate")
    )
    pivots = fit_pivots(
        _normalize_embeddings(rows),
        search.reach,
        max_pivots,
        sample_rate * BLOCK_VECTORS * 2 / 3,
    )
    pivot_arrays = [
        pa.array([matrix.tolist()], pa.list_(pa.list_(pa.float64())))
        for matrix in pivots
    ]
    return pa.table([[space], *pivot_arrays], ["space", *Pivots._fields])


def _fit_pivots_by_space(
    rows: DataFrame, search: SearchConfig
) -> dict[int, list[np.ndarray]]:
    """Return the flattened ``Pivots`` arrays for each ``space`` large enough to need pivots."""
    sizes = rows.groupBy("space").agg(count("*"), F.max(size("embedding")))
    large_spaces = materialize(
        sizes.toDF("space", "rows", "width").filter(col("rows") >= 2 * CROWD)
    )
    (total_elements,) = large_spaces.selectExpr("sum(rows * width)").first()
    if not total_elements:
        return {}
    pivots_per_row = min(1 / CROWD, PIVOT_CELLS / total_elements)
    max_pivots = floor(
        least(col("rows") * pivots_per_row, LABEL_PIVOT_CELLS / col("width"))
    )
    sample_rate = least(max_pivots * DENSE_REGION_SAMPLES / col("rows"), lit(1.0))
    quotas = large_spaces.select(
        "space", max_pivots.alias("most"), sample_rate.alias("rate")
    )
    random_value = uniform_draw(search.seed, col("digest"))
    presampled = lookup_join(
        rows.filter(random_value <= pivots_per_row * DENSE_REGION_SAMPLES),
        quotas,
        ["space"],
    )
    sample = presampled.filter(random_value <= col("rate")).dropDuplicates(["digest"])
    schema = "space bigint, cores array<array<double>>, centres array<array<double>>"
    fitted = sample.groupBy("space").applyInArrow(
        lambda group: _fit_label_pivots(search, group), schema
    )
    return {
        space.as_py(): [matrix.values.flatten().to_numpy() for matrix in pivots]
        for space, *pivots in zip(*fitted.toArrow().columns)
    }


def _encode_batch(
    search: SearchConfig, pivots: Pivots, rows: pa.RecordBatch
) -> pa.RecordBatch:
    unit_vectors = _normalize_embeddings(rows)
    quantizer = search.coder(unit_vectors.shape[1])
    assignment = pivots.place(unit_vectors, search.reach, search.border)
    (codes, factors), (levels, steps) = quantizer.encode(
        unit_vectors
    ), quantizer.quantise(unit_vectors)
    return pa.record_batch(
        {
            **{name: rows[name] for name in ("digest", "vec_id", "space")},
            "code": _matrix_to_binary(codes),
            "factor": factors.astype(np.float32),
            "levels": _matrix_to_binary(levels),
            "step": steps.astype(np.float32),
            "cell": assignment.cell.astype(np.int32),
            "angle": assignment.angle,
            "visits": ragged.to_lists(
                assignment.visits.astype(np.int32), assignment.offsets
            ),
            "visit_angles": ragged.to_lists(
                assignment.visit_angles, assignment.offsets
            ),
        }
    )


def _encode_batches(
    search: SearchConfig, fitted: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spaces = batch["space"].to_numpy()
        is_fitted = np.isin(spaces, list(fitted.value))
        group_keys = np.column_stack(
            [batch["embedding"].value_lengths(), is_fitted, spaces * is_fitted]
        )
        for dimensions, has_pivots, space in np.unique(group_keys, axis=0).tolist():
            group = batch.filter(
                (group_keys == (dimensions, has_pivots, space)).all(axis=1)
            )
            flat_pivots = fitted.value[space] if has_pivots else np.empty((2, 0))
            pivots = Pivots(*(array.reshape(-1, dimensions) for array in flat_pivots))
            for chunk in chunk_slices(len(group), dimensions + sum(map(len, pivots))):
                yield _encode_batch(search, pivots, group[chunk])


def _build_nodes(rows: DataFrame, search: SearchConfig) -> DataFrame:
    """Return one row per distinct vector, with a ``node`` id, ``copies`` and the ``CODED`` columns."""
    fitted = broadcast_model(rows.sparkSession, _fit_pivots_by_space(rows, search))
    encoded = rows.mapInArrow(partial(_encode_batches, search, fitted), CODED)
    first_row = F.min(struct(*encoded.columns[1:])).alias("first")
    deduplicated = encoded.groupBy("digest").agg(first_row, count("*").alias("copies"))
    node_id = monotonically_increasing_id().alias("node")
    nodes = materialize(deduplicated.select(node_id, "digest", "copies", "first.*"))
    fitted.destroy()
    return nodes


class _CandidateFilter:
    """Filter codes by estimated similarity to ``queries``, the rotated host vectors of a tile."""

    def __init__(self, search: SearchConfig, queries: np.ndarray, step: float = 0.0):
        self.search = search
        self.coder = search.coder(queries.shape[1])
        self.queries = queries.astype(np.float32)
        self.step = step

    def passes(self, rows: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of ``rows``, each with a mask of the hosts that they may match.

        Hosts are compared only with earlier hosts, so each pair is counted once.
        """
        codes = _binary_to_matrix(rows["code"])
        factors = rows["factor"].to_numpy().astype(float)
        threshold = self.search.threshold
        miss = self.search.miss
        cutoffs = self.coder.lowest_estimate(
            factors, threshold, miss, self.step
        ).astype(np.float32)
        are_hosts = not rows["visiting"][0].as_py()
        for chunk in chunk_slices(len(rows), len(self.queries)):
            queries = self.queries[: chunk.stop] if are_hosts else self.queries
            mask = (
                self.coder.estimate(codes[chunk], factors[chunk], queries)
                >= cutoffs[chunk, None]
            )
            if are_hosts:
                mask[:, chunk] = np.tril(mask[:, chunk], -1)
            yield chunk, mask


def _find_tile_candidates(
    search: SearchConfig, hosts: pa.RecordBatch, visitors: Iterator
) -> Iterator[list]:
    levels = _binary_to_matrix(hosts["levels"]).view(np.int8)
    steps = hosts["step"].to_numpy()
    candidate_filter = _CandidateFilter(search, levels * steps[:, None], steps.max())
    is_candidate_host = np.zeros(len(hosts), bool)

    def mark_candidates(rows: pa.RecordBatch) -> np.ndarray:
        is_candidate = np.zeros(len(rows), bool)
        for chunk, mask in candidate_filter.passes(rows):
            is_candidate[chunk] = mask.any(axis=1)
            is_candidate_host[: mask.shape[1]] |= mask[is_candidate[chunk]].any(axis=0)
        return is_candidate

    def select_candidates(rows: pa.RecordBatch, mask: np.ndarray) -> list[np.ndarray]:
        return [
            np.asarray(rows[name])[mask]
            for name in ("node", "cell", "block", "visiting")
        ]

    for rows in visitors:
        yield select_candidates(rows, mark_candidates(rows))
    matches_other_host = hosts["cell"][0].as_py() >= 0 and mark_candidates(hosts)
    yield select_candidates(hosts, matches_other_host | is_candidate_host)


def _find_exact_edges(
    search: SearchConfig, hosts: pa.RecordBatch, visitors: Iterator
) -> Iterator[list]:
    """Yield each node with edges in a tile, along with its local root and matching row count."""
    cell = hosts["cell"][0].as_py()
    host_vectors = _normalize_embeddings(hosts)
    candidate_filter = _CandidateFilter(
        search, host_vectors @ search.coder(host_vectors.shape[1]).rotation
    )
    roots, host_degrees = np.arange(len(hosts)), np.zeros(len(hosts), np.int64)
    host_nodes = hosts["node"].to_numpy()
    host_copies = hosts["copies"].to_numpy()
    probed_cells, offsets = ragged.from_lists(hosts["visits"])
    # When two nodes probe each other's cells, count their edge only in the higher-numbered cell.
    deferred = np.zeros((probed_cells.max(initial=0) + 2, len(hosts)), bool)
    is_higher_cell = (probed_cells > cell) & (cell >= 0)
    deferred[probed_cells[is_higher_cell], ragged.owners(offsets)[is_higher_cell]] = (
        True
    )

    def match_hosts(
        rows: pa.RecordBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the degrees of ``rows`` and the merged ``labels``, updating ``host_degrees``.

        The last ``len(rows)`` entries of ``labels`` correspond to ``rows``.
        """
        vectors = _normalize_embeddings(rows)
        copies = rows["copies"].to_numpy()
        degrees = np.zeros(len(rows), np.int64)
        for chunk, mask in candidate_filter.passes(rows):
            a = np.flatnonzero(mask.any(axis=1))
            b = np.flatnonzero(mask.any(axis=0))
            adjacency, a = mask[a][:, b], a + chunk.start
            adjacency &= ~deferred.take(
                rows["home"].to_numpy()[a], axis=0, mode="clip"
            )[:, b]
            adjacency &= vectors[a] @ host_vectors[b].T >= search.threshold
            degrees[a] += adjacency @ host_copies[b]
            host_degrees[b] += copies[a] @ adjacency
            a += len(labels) - len(rows)
            row, column = np.nonzero(adjacency & (labels[a, None] != labels[b]))
            labels = merge_labels(labels, a[row], b[column])
        return degrees, labels

    if cell >= 0:
        degrees, roots = match_hosts(hosts, roots)
        host_degrees += degrees
    for rows in visitors:
        degrees, labels = match_hosts(
            rows, np.append(roots, len(hosts) + np.arange(len(rows)))
        )
        (roots, visitor_roots), has_edges = np.split(labels, [len(hosts)]), degrees > 0
        yield [
            rows["node"].to_numpy()[has_edges],
            host_nodes[visitor_roots[has_edges]],
            degrees[has_edges],
        ]
    yield [
        host_nodes[host_degrees > 0],
        host_nodes[roots][host_degrees > 0],
        host_degrees[host_degrees > 0],
    ]


def _find_candidate_nodes(
    nodes: DataFrame, cells: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return each candidate ``node`` with the ``tiles`` in which it passes the candidate filter."""
    cell_angles_sql = (
        "arrays_zip(array_append(visits, cell), array_append(visit_angles, angle))"
    )
    node_cols = ["space", "node", "code", "factor", "levels", "step", "cell AS home"]
    node_cells = nodes.selectExpr(
        *node_cols, f"inline({cell_angles_sql}) AS (cell, gap)"
    )
    with_cell_stats = lookup_join(
        node_cells, cells, ["space", "cell"], "left", sizes=cells
    ).fillna(1, "blocks")
    in_range = (col("cell") >= 0) | (
        col("gap") <= col("radius") + search.reach + TOLERANCE
    )
    # Each node is a host in one block of its cell. In non-core cells it also probes the later blocks.
    home_block = "pmod(xxhash64(node), blocks)"
    blocks_sql = f"sequence(IF(cell = home, {home_block}, 0), IF(cell = home AND cell < 0, {home_block}, blocks - 1))"
    node_blocks = with_cell_stats.filter(in_range).withColumn(
        "block", explode(expr(blocks_sql))
    )
    tiled = node_blocks.withColumn(
        "visiting", expr(f"cell != home OR block != {home_block}")
    ).selectExpr(
        *TILE,
        *("visiting", "node", "code", "factor"),
        *(f"IF(visiting, NULL, {name}) AS {name}" for name in ("levels", "step")),
    )
    schema = "node bigint, cell int, block bigint, visiting boolean"
    candidates = map_visits(tiled, TILE, partial(_find_tile_candidates, search), schema)
    return candidates.groupBy("node").agg(
        expr("collect_list((cell, block, visiting)) AS tiles")
    )


def _join_vectors(wanted: DataFrame, rows: DataFrame) -> DataFrame:
    join_keys = ["vec_id", "digest"]
    vectors = rows.drop("space")
    if not fits_broadcast(wanted):
        vectors, _ = KeyFilter(wanted, xxhash64(*join_keys)).split(vectors)
    return lookup_join(vectors, wanted, join_keys).dropDuplicates(join_keys)


def _build_edges(rows: DataFrame, nodes: DataFrame, search: SearchConfig) -> DataFrame:
    """Return edges from ``a`` to a node ``b`` in its component, with a partial ``links`` count for ``a``."""
    cells = nodes.groupBy("space", "cell").agg(
        count("*").alias("rows"),
        ceil(count("*") / BLOCK_VECTORS).alias("blocks"),
        F.max("angle").alias("radius"),
        F.min("node").alias("first"),
        F.sum("copies").alias("members"),
    )
    cells = materialize(cells.filter("cell < 0 OR blocks > 1"))
    core_nodes = lookup_join(
        nodes.filter("cell < 0"), cells, ["space", "cell"], sizes=cells
    )
    node_attrs = nodes.drop(
        "levels", "step", "angle", "visit_angles"
    ).withColumnRenamed("cell", "home")
    candidates = materialize(
        node_attrs.join(
            materialize(_find_candidate_nodes(nodes, cells, search)), "node"
        )
    )
    tiled = (
        _join_vectors(candidates, rows)
        .selectExpr("*", "inline(tiles)")
        .drop("tiles", "digest")
    )
    edges = map_visits(
        tiled, TILE, partial(_find_exact_edges, search), f"{LINKS}, links bigint"
    )
    return materialize(
        edges.union(core_nodes.selectExpr("node", "first", "members - copies"))
    )


def _compute_components(rows: DataFrame, search: SearchConfig) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each ``digest`` with at least one match."""
    nodes = _build_nodes(rows, search)
    edges = _build_edges(rows, nodes, search)
    degrees = edges.groupBy(col("a").alias("node")).agg(F.sum("links").alias("links"))
    labeled_nodes = with_component_ids(nodes, connected_components(edges), "vec_id")
    n_links = expr("coalesce(links, 0) + copies - 1 AS n_links")
    components = labeled_nodes.join(degrees, "node", "left").select(
        "digest", "component_id", n_links
    )
    return components.filter("n_links > 0")


def embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    miss: float = 1e-5,
    border: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Find near-duplicate groups among rows of ``vec_id``, ``embedding`` and ``label``.

    Vectors with the same label and dimension match when their double-precision cosine similarity is
    at least ``threshold``. Returns, per input row, ``vec_id``, ``n_links`` (the number of other rows
    it matches directly), ``component_id`` (the minimum id in its connected component) and ``kept``
    (whether ``component_id`` equals ``vec_id``).

    There are no false positives. A match exactly at the threshold is missed with probability below
    ``miss``, and ``miss=0`` gives exact results. The sample used to fit the cells affects only
    performance. Angle bounds prune little on unclustered data; with millions of such vectors in one
    label, ``border=0.25`` probes far fewer cells and has about 98% recall on the weakest matches.

    A row has no matches and is kept if its id or label is null, or if its vector is null, empty,
    all zeros or contains a null or non-finite element. A null id also gives a null component.
    Duplicate rows are treated like any other identical vectors: they match each other and get the
    same result. Other columns are ignored, and empty input returns no rows.
    """
    search = SearchConfig(threshold, miss, border, seed)
    is_valid = expr(
        """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('inf'))"""
    )
    space = xxhash64("label", size("embedding"))
    digest_parts = [
        lpad(F.hex(xxhash64(lit(salt), space, "embedding")), 16, "0") for salt in (0, 1)
    ]
    digest = when(is_valid, unhex(concat(*digest_parts))).alias("digest")
    rows = vectors.select(
        col("vec_id").cast("bigint"), "embedding", space.alias("space"), digest
    )
    components = materialize_with_cleanup(
        partial(_compute_components, rows.filter("digest IS NOT NULL"), search)
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(
        rows.select("vec_id", "digest"), components, ["digest"], "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
