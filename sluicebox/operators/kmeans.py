"""Lloyd's k-means with sampled, supplied or learned initial centroids, and bisecting k-means."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
)

from sluicebox.functions.numbers import long_array, zero_below
from sluicebox.operators.centroids import (
    cluster_errors,
    top_centroid_weights,
    fill_null_terms,
    top_terms,
)
from sluicebox.operators.features import Features
from sluicebox.operators.sampling import sample_exact
from sluicebox.operators.starts import init_centroids_by_parent
from sluicebox.operators.tabular import union_all
from sluicebox.operators.vector_spaces import (
    Iteration,
    Space,
    unpivot,
    open_vector_space,
)
from sluicebox.session import run_concurrently
from sluicebox.sources.scratch import materialize, release, ensure_materialized

SAMPLE_SEED = 20181031
# Errors below this threshold are reported as zero.
NEGLIGIBLE_ERROR = 1e-6
# With learned initial centroids, stop once the relative improvement in WSSE falls below this.
MIN_PROGRESS = 1e-4


@dataclass(frozen=True)
class Clustering:
    """A fitted clustering of ``features``.

    ``assignment`` is ``(doc_id, cluster_id, dist2)``, ``cells`` holds the centroid weights by
    vocabulary index, ``ids`` lists clusters with a centroid, and ``trace`` has iteration metrics.
    """

    features: Features
    assignment: DataFrame
    cells: DataFrame
    ids: list[int]
    trace: list[Iteration] = field(default_factory=list)

    @property
    def centroids(self) -> DataFrame:
        """The centroids as ``(cluster_id, term, weight)``."""
        return indices_to_terms(self.cells, self.features)

    def renumbered(self, first_id: int = 1) -> "Clustering":
        """Return a copy with consecutive cluster ids from ``first_id``, preserving their order."""
        new_id = array_position(long_array(self.ids), col("cluster_id")) + (
            first_id - 1
        )
        return replace(
            self,
            assignment=self.assignment.withColumn("cluster_id", new_id),
            cells=self.cells.withColumn("cluster_id", new_id),
            ids=list(range(first_id, first_id + len(self.ids))),
        )


def _join_vocabulary(centroids: DataFrame, features: Features) -> DataFrame:
    indexed = centroids.withColumnRenamed("term", "term_index")
    return indexed.join(features.vocabulary, "term_index", "left")


def indices_to_terms(centroids: DataFrame, features: Features) -> DataFrame:
    """Replace the centroids' vocabulary indices with terms."""
    return fill_null_terms(_join_vocabulary(centroids, features))


def terms_to_indices(centroids: DataFrame, features: Features) -> DataFrame:
    """Replace the centroids' terms with vocabulary indices, using -1 for unknown terms."""
    indexed = centroids.join(features.vocabulary, "term", "left")
    return indexed.selectExpr("cluster_id", "nvl(term_index, -1) AS term", "weight")


def sample_initial_centroids(
    features: Features, k: int, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Uniformly sample ``k`` documents as centroids 1 to ``k``, keyed by vocabulary index."""
    sampled = sample_exact(features.vectors, "doc_id", k, seed)
    return unpivot(
        sampled.withColumn("cluster_id", col("pos").cast("long")), "cluster_id"
    )


def _check_limits(k: int, max_iter: int) -> None:
    if k < 1 or max_iter < 1:
        raise ValueError("k and max_iter must be at least 1")


def _assignments_unchanged(before: Iteration, last: Iteration) -> bool:
    return last.moved == 0


def _has_converged(before: Iteration, last: Iteration) -> bool:
    return last.moved == 0 or before.wsse - last.wsse < MIN_PROGRESS * before.wsse


def _iterate(
    features: Features,
    space: Space,
    initial_centroids: DataFrame,
    max_updates: int,
    on_update: Callable[[int, Callable[[], DataFrame]], None] | None = None,
    is_done: Callable[[Iteration, Iteration], bool] = _assignments_unchanged,
) -> Clustering:
    """Run up to ``max_updates`` iterations, stopping when ``is_done`` holds for the last two."""
    current, previous, trace = space.load(initial_centroids), None, []
    while (
        current.ids
        and len(trace) < max_updates
        and not (trace[1:] and is_done(*trace[-2:]))
    ):
        updated, iteration = space.step(current, previous)
        current, previous = updated, current
        trace.append(iteration)
        if on_update:
            on_update(
                len(trace), lambda: indices_to_terms(space.table(current), features)
            )
    return Clustering(
        features, space.assign(current), space.table(current), current.ids, trace
    )


def lloyd_kmeans(
    features: Features, k: int = 5, max_iter: int = 20, seed: int = SAMPLE_SEED
) -> Clustering:
    """Run Lloyd's algorithm from ``k`` sampled documents for up to ``max_iter`` assignment steps.

    The final assignment step does not update the centroids. Empty clusters are dropped, and the
    rest are renumbered from 1.
    """
    return lloyd_sweep(features, [k], max_iter, seed)[0]


def lloyd_sweep(
    features: Features,
    k_values: Sequence[int],
    max_iter: int = 20,
    seed: int = SAMPLE_SEED,
) -> list[Clustering]:
    """Run ``lloyd_kmeans`` concurrently for each k, sharing one cached copy of the vectors.

    With more than one k, the traces may omit the number of reassigned documents.
    """
    _check_limits(min(k_values), max_iter)
    with open_vector_space(features, max(k_values), len(k_values) == 1) as space:

        def fit(k: int) -> Clustering:
            initial_centroids = sample_initial_centroids(features, k, seed)
            return _iterate(
                features, space, initial_centroids, max_iter - 1
            ).renumbered()

        return run_concurrently(features.vectors.sparkSession, fit, k_values)


def refine_centroids(
    features: Features,
    centroids: DataFrame,
    max_updates: int = 19,
    on_update: Callable[[int, Callable[[], DataFrame]], None] | None = None,
) -> Clustering:
    """Run Lloyd's algorithm from ``(cluster_id, term, weight)`` centroids, preserving their ids.

    ``on_update`` is called after each update with the update count and a function that returns the
    current centroids.
    """
    with open_vector_space(
        features, centroids.select("cluster_id").distinct().count()
    ) as space:
        return _iterate(
            features,
            space,
            terms_to_indices(centroids, features),
            max_updates,
            on_update,
        )


def _learn(
    features: Features,
    k: int,
    num_parents: int,
    max_iter: int,
    seed: int,
    counts_moves: bool = False,
) -> Clustering:
    """Fit up to ``k`` clusters per parent cluster, processing all parents in each iteration."""
    initial_centroids = init_centroids_by_parent(features.vectors, k, seed)
    with open_vector_space(features, k * num_parents, counts_moves) as space:
        return _iterate(
            features, space, initial_centroids, max_iter, is_done=_has_converged
        )


def kmeans(
    features: Features, k: int = 8, max_iter: int = 20, seed: int = 42
) -> Clustering:
    """Run k-means with learned initial centroids that depend only on the vectors and the seed."""
    _check_limits(k, max_iter)
    return _learn(features, k, 1, max_iter, seed, counts_moves=True).renumbered()


def bisecting_kmeans(
    features: Features, k: int = 8, max_iter: int = 20, seed: int = 42
) -> Clustering:
    """Cluster by repeatedly splitting clusters in two (Steinbach, Karypis and Kumar, 2000).

    Each round splits as many of the highest-error clusters as ``k`` allows, sharing the passes over
    the data. Only their documents are rematerialized. Reassignments are not counted, since that
    would require a second copy of the centroids in every task.
    """
    _check_limits(k, max_iter)
    model = _learn(features, min(k, 2), 1, max_iter, seed).renumbered(2)
    model, attempted_ids = (
        replace(model, assignment=materialize(model.assignment)),
        set(),
    )
    while len(model.ids) < k:
        # A cluster without a sibling came from a failed split and is not divisible.
        divisible_ids = [
            cid for cid in model.ids if cid ^ 1 in attempted_ids.union(model.ids)
        ]
        errors = cluster_errors(
            model.assignment.filter(col("cluster_id").isin(divisible_ids))
        )
        ranked = sorted((-row.error, row.cluster_id) for row in errors.collect())
        split_ids = [cid for neg_error, cid in ranked if -neg_error > NEGLIGIBLE_ERROR][
            : k - len(model.ids)
        ]
        if not split_ids:
            break
        should_split = col("cluster_id").isin(split_ids)
        parents = model.assignment.filter(should_split).selectExpr(
            "doc_id", "cluster_id AS parent"
        )
        members = materialize(features.vectors.join(parents, "doc_id"))
        children = _learn(
            replace(features, vectors=members), 2, len(split_ids), max_iter, seed
        )
        model = Clustering(
            features,
            model.assignment.filter(~should_split).union(
                ensure_materialized(children.assignment)
            ),
            model.cells.filter(~should_split).union(children.cells),
            [cid for cid in model.ids if cid not in split_ids] + children.ids,
        )
        attempted_ids.update(split_ids)
        release(members)
    return model.renumbered()


def cluster_report(model: Clustering, k: int, algorithm: str) -> DataFrame:
    """Build a single-row report with ``algorithm``, ``WSSE`` and ``clusters``.

    ``clusters`` holds the id, size, error and top terms of clusters 1 to ``k``.
    """
    cluster_ids = model.cells.sparkSession.range(1, k + 1, 1, 1).toDF("cluster_id")
    # Indices sort in the same order as terms, so only the top weights need a vocabulary lookup.
    terms = top_terms(
        _join_vocabulary(top_centroid_weights(model.cells), model.features)
    )
    cluster_summary = struct(
        col("cluster_id").cast("int").alias("id"),
        expr("nvl(sum(size), 0)").alias("size"),
        zero_below(expr("nvl(sum(error), 0D)"), NEGLIGIBLE_ERROR).alias("error"),
        flatten(collect_list("terms")).alias("terms"),
    )
    return (
        union_all(cluster_ids, cluster_errors(model.assignment), terms)
        .groupBy("cluster_id")
        .agg(cluster_summary.alias("cluster"))
        .agg(
            lit(algorithm).alias("algorithm"),
            F.sum("cluster.error").alias("WSSE"),
            sort_array(collect_list("cluster")).alias("clusters"),
        )
    )
