"""Streaming clustering of reviews, using fixed centroids or online k-means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from sluicebox.operators.centroids import (
    assign_clusters,
    cluster_errors,
    fill_null_terms,
    term_totals,
    top_terms,
    with_clusters,
)
from sluicebox.operators.features import documents, word_counts
from sluicebox.operators.skew import lookup_join
from sluicebox.operators.tabular import union_all, with_overall_aggregates
from sluicebox.sources import tables
from sluicebox.sources.store import AppendTable, Store, Table
from sluicebox.streaming.runner import StreamSpec, run_micro_batches

ASSIGNMENTS = AppendTable(
    "assignments", "doc_id bigint, cluster_id bigint, dist2 double"
)
TOTALS = Table("totals", "cluster_id bigint, size bigint, error double")
# A cluster's mass is the weight of its current centroid relative to new documents.
ONLINE_TOTALS = Table("totals", f"{TOTALS.schema}, mass double")
ONLINE_CENTROIDS = Table("centroids", tables.CENTROIDS)


def _read_centroids(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(tables.CENTROIDS).parquet(path)


def _load_totals(store: Store, table: Table, initial_centroids: DataFrame) -> DataFrame:
    """Load the stored totals. Before the first batch, each centroid is weighted as one document."""
    stored = store.read(table)
    if store.version:
        return stored
    defaults = initial_centroids.selectExpr(
        "cluster_id", "0L AS size", "0D AS error", "1D AS mass"
    )
    return defaults.select(*stored.columns).distinct()


def _merge_totals(totals: DataFrame, batch_totals: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in totals.drop("cluster_id").columns]
    return union_all(totals, batch_totals).groupBy("cluster_id").agg(*sums)


def start_cluster_errors(
    spark: SparkSession, spec: StreamSpec, centroids_path: str
) -> StreamingQuery:
    """Assign incoming reviews to fixed centroids and track each cluster's size and error."""
    centroids = _read_centroids(spark, centroids_path)

    def process_batch(batch: DataFrame, store: Store) -> None:
        assignments = store.write(
            ASSIGNMENTS, assign_clusters(word_counts(batch), centroids)
        )
        store.write(
            TOTALS,
            _merge_totals(
                _load_totals(store, TOTALS, centroids), cluster_errors(assignments)
            ),
        )

    return run_micro_batches(
        documents(spec.read(spark, tables.CORPUS)), spec, process_batch
    )


def read_running_errors(store: Store, centroids_path: str) -> DataFrame:
    """Return the running ``(cluster_id, size, error, wsse)`` for every centroid."""
    totals = _load_totals(store, TOTALS, _read_centroids(store.spark, centroids_path))
    return with_overall_aggregates(totals, F.sum("error").alias("wsse"))


def _load_online_model(
    store: Store, initial_centroids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    centroids = store.read(ONLINE_CENTROIDS) if store.version else initial_centroids
    return centroids, _load_totals(store, ONLINE_TOTALS, initial_centroids)


def start_online_kmeans(
    spark: SparkSession, spec: StreamSpec, centroids_path: str, decay: float = 1.0
) -> StreamingQuery:
    """Assign each batch of reviews to clusters, then update the centroids.

    A centroid is the weighted mean of its initial value and its assigned reviews. Each batch
    scales the previous weight by ``decay``: 1 keeps the full history, and lower values adapt to
    drift. Centroids are keyed by term, so the vocabulary grows with the reviews.
    """
    if not 0 < decay <= 1:
        raise ValueError("decay must be above 0 and at most 1")
    initial_centroids = _read_centroids(spark, centroids_path)

    def process_batch(batch: DataFrame, store: Store) -> None:
        centroids, totals = _load_online_model(store, initial_centroids)
        assignments = store.write(
            ASSIGNMENTS, assign_clusters(word_counts(batch), centroids)
        )
        # Clamp the mass to avoid division by zero when a cluster gets no reviews for many batches.
        decayed_totals = totals.withColumn(
            "mass", greatest(col("mass") * decay, lit(1e-9))
        )
        batch_totals = cluster_errors(assignments).withColumn("mass", col("size"))
        updated_totals = store.write(
            ONLINE_TOTALS, _merge_totals(decayed_totals, batch_totals)
        )

        centroids_with_mass = lookup_join(centroids, decayed_totals, ["cluster_id"])
        term_sums = union_all(
            centroids_with_mass.selectExpr(
                "cluster_id", "term", "weight * mass AS total"
            ),
            term_totals(word_counts(with_clusters(batch, assignments))),
        )
        sums_with_mass = lookup_join(term_sums, updated_totals, ["cluster_id"])
        term_weights = sums_with_mass.withColumn("weight", col("total") / col("mass"))
        store.write(ONLINE_CENTROIDS, fill_null_terms(term_weights))

    return run_micro_batches(
        documents(spec.read(spark, tables.CORPUS)), spec, process_batch
    )


def read_online_clusters(store: Store, centroids_path: str) -> DataFrame:
    """Return each online cluster's size, error at assignment, vocabulary size and top terms."""
    centroids, totals = _load_online_model(
        store, _read_centroids(store.spark, centroids_path)
    )
    vocabulary_size = count_if(col("weight") != 0).alias("vocabulary")
    return (
        totals.drop("mass")
        .join(centroids.groupBy("cluster_id").agg(vocabulary_size), "cluster_id")
        .join(top_terms(centroids), "cluster_id", "left")
    )
