"""K-means steps implemented as joins and aggregations, for vocabularies of any size.

Documents are ``(doc_id, term, weight)`` and centroids are ``(cluster_id, term, weight)``. Missing
terms have zero weight, and an empty vector is represented by one placeholder row with a null term.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, col, count, expr, struct

from sluicebox.functions.arrays import collect_in_order
from sluicebox.functions.numbers import long_array, lookup
from sluicebox.operators.ordering import top_k
from sluicebox.operators.skew import lookup_join, repartition_if_small, term_join
from sluicebox.sources.scratch import literal_table

# Distances within this relative tolerance of the minimum are tied; the lowest cluster id is used.
TIE_TOLERANCE = 1e-9
# In |x|^2 - 2 x.c + |c|^2, results below this fraction of |x|^2 are floating-point noise.
NOISE_TOLERANCE = 1e-13
# The number of terms that describe a cluster in reports.
TOP_TERMS = 10
# The maximum number of centroids whose dot products with a document are aggregated in one row.
PANEL_WIDTH = 16

CENTROID_NORMS_TYPE = "array<struct<cluster_id: bigint, norm: double>>"


def _pivot_centroid_weights(
    cells: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Pivot each key's weights by ``lane`` into the array ``centre``, with L1 norm ``mass``."""
    lane_sums = ", ".join(
        f"sum(IF(lane = {lane}, weight, 0D))" for lane in range(width)
    )
    agg_exprs = [f"array({lane_sums}) AS centre", "sum(abs(weight)) AS mass"]
    return cells.groupBy(*keys).agg(*map(expr, agg_exprs))


def _aggregate_dot_products(
    matched: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Compute each key's dot product with every lane (``dots``) and its squared ``norm``."""
    dots = ", ".join(f"nvl(sum(weight * centre[{lane}]), 0D)" for lane in range(width))
    return matched.groupBy(*keys).agg(
        expr(f"array({dots}) AS dots"), expr("sum(square) norm")
    )


def _dots_with_all(
    entries: DataFrame, centroids: DataFrame, cluster_ids: Sequence[int]
) -> DataFrame:
    """Compute each document's squared ``norm`` and centroid ``dots``, in ``cluster_ids`` order.

    Centroids are batched into fixed-width panels, and a term lists only the panels that use it.
    More clusters therefore add rows without widening the aggregation, and rare terms stay compact.
    """
    width = min(max(len(cluster_ids), 1), PANEL_WIDTH)
    index = array_position(long_array(cluster_ids), col("cluster_id")) - 1
    cells = centroids.withColumns(
        {"panel": (index / width).cast("int"), "lane": index % width}
    )
    if len(cluster_ids) <= width:
        by_term = _pivot_centroid_weights(cells, ["term"], width)
        return _aggregate_dot_products(
            term_join(entries, by_term, col("mass")), ["doc_id"], width
        )
    by_term = (
        _pivot_centroid_weights(cells, ["term", "panel"], width)
        .groupBy("term")
        .agg(
            expr("collect_list((panel, centre)) AS panels"), F.sum("mass").alias("mass")
        )
    )
    matched = (
        term_join(entries, by_term, col("mass"))
        .selectExpr("doc_id", "weight", "square", "posexplode_outer(panels)")
        .selectExpr("doc_id", "weight", "IF(pos > 0, 0D, square) AS square", "col.*")
    )
    dots_by_panel = "map_from_entries(collect_list((panel, dots)) FILTER (WHERE panel IS NOT NULL)) AS met"
    panels = f"sequence(0, {(len(cluster_ids) - 1) // width})"
    zeros = f"array_repeat(0D, {width})"
    return (
        _aggregate_dot_products(matched, ["doc_id", "panel"], width)
        .groupBy("doc_id")
        .agg(F.sum("norm").alias("norm"), expr(dots_by_panel))
        .withColumn(
            "dots",
            expr(f"flatten(transform({panels}, p -> coalesce(met[p], {zeros})))"),
        )
    )


def _child_centroid_dot_products(entries: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each document's squared ``norm`` and ``dots`` with its ``parent``'s two children."""
    join_key = struct(col("parent").cast("bigint").alias("parent"), "term")
    cells = centroids.selectExpr(
        "*", "shiftright(cluster_id, 1) parent", "cluster_id & 1 AS lane"
    )
    by_term = _pivot_centroid_weights(cells.withColumn("term", join_key), ["term"], 2)
    matched = term_join(entries.withColumn("term", join_key), by_term, col("mass"))
    return _aggregate_dot_products(matched, ["doc_id", "parent"], 2)


def _distance_entry(dot_expr: str) -> str:
    """Build the SQL for centroid ``c``'s ``(dist2, cluster_id)`` struct from its dot product."""
    dist2 = f"norm - 2 * {dot_expr} + c.norm"
    return f"struct(IF({dist2} < {NOISE_TOLERANCE} * norm, 0D, {dist2}) dist2, c.cluster_id cluster_id)"


def centroid_distances(weights: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return ``(doc_id, distances)`` with one ``(dist2, cluster_id)`` per centroid, in id order.

    Only shared terms contribute to a dot product, so one join on the term covers all centroids. A
    document with a ``parent`` p is compared only with clusters 2p and 2p + 1.
    """
    norms = sorted(
        centroids.groupBy("cluster_id").agg(expr("sum(weight * weight)")).collect()
    )
    entries = weights.withColumn("square", expr("weight * weight"))
    if "parent" in weights.columns:
        by_parent = [
            (p, list(map(tuple, children)))
            for p, children in groupby(norms, lambda row: row[0] >> 1)
        ]
        child_norms = literal_table(
            weights.sparkSession,
            by_parent,
            f"parent bigint, centres {CENTROID_NORMS_TYPE}",
        )
        dot_products = lookup_join(
            _child_centroid_dot_products(entries, centroids), child_norms, ["parent"]
        )
        distances = (
            f"transform(centres, c -> {_distance_entry('dots[int(c.cluster_id & 1)]')})"
        )
    else:
        dot_products = _dots_with_all(
            entries, centroids, [cluster for cluster, _ in norms]
        )
        norm_literals = ", ".join(
            f"({cluster}L, double('{norm}'))" for cluster, norm in norms
        )
        zip_args = f"cast(array({norm_literals}) AS {CENTROID_NORMS_TYPE}), slice(dots, 1, {len(norms)})"
        distances = f"zip_with({zip_args}, (c, dot) -> {_distance_entry('dot')})"
    return dot_products.selectExpr("doc_id", f"{distances} AS distances")


def assign_clusters(weights: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return ``(doc_id, cluster_id, dist2)``: the nearest centroid and its squared distance."""
    return (
        centroid_distances(weights, centroids)
        .withColumn("reach", array_min("distances")["dist2"] * (1 + TIE_TOLERANCE))
        .selectExpr(
            "doc_id", "inline(slice(filter(distances, d -> d.dist2 <= reach), 1, 1))"
        )
        .select("doc_id", "cluster_id", "dist2")
    )


def cluster_errors(assignment: DataFrame) -> DataFrame:
    """Return ``(cluster_id, size, error)`` with each non-empty cluster's sum of squared errors."""
    totals = [count("*").alias("size"), F.sum("dist2").alias("error")]
    return assignment.groupBy("cluster_id").agg(*totals)


def with_clusters(documents: DataFrame, assignment: DataFrame) -> DataFrame:
    """Add ``cluster_id`` to documents. Call this before exploding them into one row per term."""
    clusters = assignment.select("doc_id", "cluster_id")
    return repartition_if_small(documents, "doc_id").join(clusters, "doc_id")


def term_totals(labelled: DataFrame) -> DataFrame:
    """Sum the labelled weights by cluster and term, returning ``(cluster_id, term, total)``."""
    return labelled.groupBy("cluster_id", "term").agg(F.sum("weight").alias("total"))


def cluster_sizes(assignment: DataFrame) -> dict[int, int]:
    """Count the documents in each non-empty cluster."""
    return dict(assignment.groupBy("cluster_id").count().collect())


def compute_centroids(labelled: DataFrame, sizes: Mapping[int, int]) -> DataFrame:
    """Return each non-empty cluster's mean vector as ``(cluster_id, term, size, weight)``."""
    size = lookup(sizes, col("cluster_id")).cast("long")
    mean = (col("total") / size).alias("weight")
    return term_totals(labelled).select("cluster_id", "term", size.alias("size"), mean)


def top_centroid_weights(centroids: DataFrame, num_terms: int = TOP_TERMS) -> DataFrame:
    """Return each centroid's top non-zero weights with their rank ``pos``; break ties by term."""
    order = [F.round("weight", 9).desc(), "term"]
    return top_k(centroids.filter("weight != 0"), order, num_terms, ["cluster_id"])


def top_terms(centroids: DataFrame, num_terms: int = TOP_TERMS) -> DataFrame:
    """Return ``(cluster_id, terms)`` with each centroid's top terms by descending weight."""
    terms = collect_in_order(col("pos"), col("term")).alias("terms")
    return top_centroid_weights(centroids, num_terms).groupBy("cluster_id").agg(terms)


def fill_null_terms(centroids: DataFrame) -> DataFrame:
    """Replace null terms with the empty string, so a zero vector keeps its placeholder row."""
    filled = centroids.fillna({"term": ""})
    return filled.groupBy("cluster_id", "term").agg(F.sum("weight").alias("weight"))
