"""Document clustering jobs for text files (one document per line) or tables with document ids."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluicebox.operators import kmeans
from sluicebox.operators.cluster_model import CENTROIDS, ClusterModel
from sluicebox.operators.features import FEATURE_KINDS, Features, text_features
from sluicebox.sources.readers import read_basket_pairs, read_corpus
from sluicebox.sources.scratch import materialize
from sluicebox.sources.store import Store
from sluicebox.sources.writers import read_cluster_report, write_cluster_report

# Algorithms that initialize their own centroids, as (fit function, report title).
ALGORITHMS = {
    "kmeans": (kmeans.kmeans, "K-Means"),
    "bisecting": (kmeans.bisecting_kmeans, "Bisecting K-Means"),
}


def report_lloyd_clusters(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    feature_kind: str = "tfidf",
    k: int = 5,
    max_iter: int = 20,
    file_format: str = "text",
) -> DataFrame:
    """Run Lloyd's k-means on ``counts`` or ``tfidf`` features and write the JSON report.

    Centroids are initialized from sampled documents. Returns the report with one row per cluster.
    """
    if feature_kind not in FEATURE_KINDS:
        raise ValueError(
            f"unknown feature kind {feature_kind!r}; choose from {FEATURE_KINDS}"
        )
    features = text_features(read_corpus(spark, input_path, file_format), feature_kind)
    fitted = kmeans.lloyd_kmeans(features, k, max_iter)
    write_cluster_report(kmeans.cluster_report(fitted, k, "K-Means"), output_path)
    clusters = read_cluster_report(spark, output_path).selectExpr(
        "inline(clusters)", "WSSE"
    )
    return clusters.selectExpr(
        "id AS cluster_id", "size", "error", "WSSE AS wsse", "terms"
    )


def report_tfidf_clusters(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    algorithm: str = "bisecting",
    k: int = 8,
    max_iter: int = 20,
    file_format: str = "text",
) -> DataFrame:
    """Cluster TF-IDF vectors with ``kmeans`` or ``bisecting`` and write the JSON report.

    Returns each document's cluster and squared distance, along with the total error (WSSE).
    """
    if algorithm not in ALGORITHMS:
        raise ValueError(
            f"unknown algorithm {algorithm!r}; choose from {tuple(ALGORITHMS)}"
        )
    fit, title = ALGORITHMS[algorithm]
    fitted = fit(
        text_features(read_corpus(spark, input_path, file_format), "tfidf"), k, max_iter
    )
    assignment = materialize(fitted.assignment)
    report = kmeans.cluster_report(replace(fitted, assignment=assignment), k, title)
    write_cluster_report(report, output_path)
    wsse = read_cluster_report(spark, output_path).select("WSSE").scalar()
    return assignment.withColumns(
        {"cluster_id": col("cluster_id").cast("int"), "wsse": wsse}
    )


def store_cluster_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    k: int = 5,
    max_iter: int = 20,
    file_format: str = "text",
) -> None:
    """Fit a TF-IDF clustering model and save its vocabulary, term weights and centroids."""
    corpus = read_corpus(spark, input_path, file_format)
    ClusterModel.fit(corpus, k, max_iter).save(Store(spark, model_path))


def write_cluster_labels(
    pairs: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Label the reviews in ``(review, word)`` pairs with a saved model and write to Parquet."""
    spark = pairs.sparkSession
    labels = ClusterModel.load(Store(spark, model_path)).label(pairs)
    labels.write.parquet(output_path)
    return spark.read.schema(labels.schema).parquet(output_path)


def label_reviews(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Assign reviews in ``review,word`` files to the nearest saved cluster and write the labels."""
    return write_cluster_labels(
        read_basket_pairs(spark, input_path, strict), model_path, output_path
    )


def resumable_kmeans(
    features: Features,
    initial_centroids: DataFrame,
    store: Store,
    num_updates: int = 19,
    save_every: int = 5,
) -> DataFrame:
    """Run k-means from given centroids and return each document's cluster and squared distance.

    Centroids are checkpointed to ``store`` every ``save_every`` updates and at the end. If a
    checkpoint exists, the run resumes from it and gives the same result as an uninterrupted run.
    """
    completed_updates = store.last_batch or 0

    def save_checkpoint(iteration: int, centroids: DataFrame) -> None:
        with store.commit(batch_id=iteration):
            store.write(CENTROIDS, centroids)

    def checkpoint_if_due(
        iteration: int, get_centroids: Callable[[], DataFrame]
    ) -> None:
        if (
            completed_updates + iteration
        ) % save_every == 0 and completed_updates + iteration < num_updates:
            save_checkpoint(completed_updates + iteration, get_centroids())

    current_centroids = store.read(CENTROIDS) if store.version else initial_centroids
    fitted = kmeans.refine_centroids(
        features, current_centroids, num_updates - completed_updates, checkpoint_if_due
    )
    if completed_updates < num_updates or not store.version:
        save_checkpoint(num_updates, fitted.centroids)
    return fitted.assignment
