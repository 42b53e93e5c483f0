"""Queries for vectorizing and clustering review texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc, expr

from sluicebox.functions.numbers import zero_below
from sluicebox.jobs import clustering as jobs
from sluicebox.operators import centroids, cluster_profiles, features, kmeans
from sluicebox.operators.baskets import RelativeSupport
from sluicebox.operators.ordering import with_group_position
from sluicebox.operators.sampling import sample_exact
from sluicebox.operators.tabular import union_all, with_overall_aggregates
from sluicebox.operators.vector_spaces import Iteration
from sluicebox.sources.lines import BASKET_LINE_FORMAT
from sluicebox.sources.scratch import literal_table, materialize, new_scratch_path
from sluicebox.sources.store import Table, create_scratch_store
from sluicebox.sources.tables import read_table, table_path

VOCABULARY = Table(
    "vocabulary", "term string, term_index bigint, df bigint, occurrences bigint"
)
SAMPLED_DOCUMENTS = 5
TRACED_ITERATIONS = 20
SWEPT_CLUSTER_COUNTS = (2, 5, 8, 12)
EMBEDDING_SIZE = 64
CLUSTER_SUPPORT = RelativeSupport(percent=20)


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_texts")


def _read_initial_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "start_centroids")


def _report_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "review_texts"), new_scratch_path(spark, "clusters")


def _run_kmeans_step(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run one k-means iteration and return the assignments and updated centroids."""
    assignments = materialize(nearest_centroid(spark, data_dir))
    labelled_counts = features.word_counts(
        centroids.with_clusters(_read_corpus(spark, data_dir), assignments)
    )
    updated_centroids = centroids.compute_centroids(
        labelled_counts, centroids.cluster_sizes(assignments)
    )
    return assignments, materialize(updated_centroids)


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the vocabulary with contiguous term indices and frequencies."""
    vocabulary = features.build_vocabulary(
        features.term_frequency(_read_corpus(spark, data_dir))
    )
    return create_scratch_store(spark, "vocabulary").save(VOCABULARY, vocabulary)


def word_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each review as a sparse term-count vector over the sorted vocabulary."""
    return features.count_vectors(_read_corpus(spark, data_dir))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF with IDF based on vocabulary size (for clustering) and on document count."""
    return features.tfidf(_read_corpus(spark, data_dir))


def document_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic sample of five reviews used to initialize k-means."""
    documents = features.documents(_read_corpus(spark, data_dir))
    sample = sample_exact(documents, "doc_id", SAMPLED_DOCUMENTS, kmeans.SAMPLE_SEED)
    return sample.select("pos", "doc_id", "text")


def kmeans_word_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for k-means (k=5) on word counts, initialized from sampled reviews."""
    paths = _report_paths(spark, data_dir)
    return jobs.report_lloyd_clusters(spark, *paths, "counts", file_format="parquet")


def kmeans_tfidf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for k-means (k=5) on TF-IDF, initialized from sampled reviews."""
    paths = _report_paths(spark, data_dir)
    return jobs.report_lloyd_clusters(spark, *paths, "tfidf", file_format="parquet")


def kmeans_learned_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each review's cluster from k-means (k=8) with automatic initialization."""
    paths = _report_paths(spark, data_dir)
    return jobs.report_tfidf_clusters(spark, *paths, "kmeans", file_format="parquet")


def bisecting_kmeans_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each review's cluster from bisecting k-means (k=8)."""
    paths = _report_paths(spark, data_dir)
    return jobs.report_tfidf_clusters(spark, *paths, "bisecting", file_format="parquet")


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review to its nearest initial centroid."""
    counts = features.word_counts(_read_corpus(spark, data_dir))
    return centroids.assign_clusters(counts, _read_initial_centroids(spark, data_dir))


def centroid_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the centroids after one k-means iteration and rank their terms by weight."""
    _, updated_centroids = _run_kmeans_step(spark, data_dir)
    create_scratch_store(spark, "centroids").save(
        jobs.CENTROIDS, centroids.fill_null_terms(updated_centroids)
    )
    terms = updated_centroids.filter("term IS NOT NULL")
    return with_group_position(terms, ["cluster_id"], [desc("weight"), "term"])


def kmeans_given_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run resumable k-means from the initial centroids and return the cluster assignments."""
    vectors = features.text_features(_read_corpus(spark, data_dir), "counts")
    store = create_scratch_store(spark, "centroids")
    assignments = jobs.resumable_kmeans(
        vectors, _read_initial_centroids(spark, data_dir), store
    )
    return assignments.withColumn(
        "dist2", zero_below(col("dist2"), kmeans.NEGLIGIBLE_ERROR)
    )


def kmeans_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-empty clusters, reassignments and WSSE for each of 20 k-means iterations."""
    vectors = features.text_features(_read_corpus(spark, data_dir), "counts")
    result = kmeans.refine_centroids(
        vectors, _read_initial_centroids(spark, data_dir), TRACED_ITERATIONS
    )
    trace = result.trace or [Iteration(0, None, 0.0)]
    # Iterations after convergence are identical, so pad the trace with the last one.
    padding = [trace[-1]._replace(moved=0)] * (TRACED_ITERATIONS - len(trace))
    rows = [
        (iteration, *metrics)
        for iteration, metrics in enumerate(trace + padding, start=1)
    ]
    return literal_table(
        spark, rows, "iteration int, clusters int, moved bigint, wsse double"
    )


def dense_vector_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dense embeddings with the k-means implementation used for text features."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = features.dense_features(embeddings, "vec_id", "embedding", EMBEDDING_SIZE)
    return kmeans.lloyd_kmeans(vectors).assignment.select(
        col("doc_id").alias("vec_id"),
        col("cluster_id").cast("int"),
        zero_below(col("dist2"), 1e-9).alias("dist2"),
    )


def embedding_label_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the embedding count and squared error per label as a clustering baseline."""
    embeddings = read_table(spark, data_dir, "embeddings")
    valid_embeddings = features.filter_valid_vectors(
        embeddings, "embedding", EMBEDDING_SIZE
    )
    return cluster_profiles.dense_group_errors(
        valid_embeddings, "label", "embedding", EMBEDDING_SIZE
    )


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare WSSE and cluster balance across TF-IDF clusterings to help choose k."""
    vectors = features.text_features(_read_corpus(spark, data_dir), "tfidf")
    results = kmeans.lloyd_sweep(vectors, SWEPT_CLUSTER_COUNTS)
    metric_exprs = [
        "int(count(*)) AS clusters",
        "nvl(max(size), 0) AS largest",
        "nvl(sum(error), 0D) AS wsse",
    ]
    summaries = [
        centroids.cluster_errors(result.assignment).selectExpr(
            f"{k} AS k", *metric_exprs
        )
        for k, result in zip(SWEPT_CLUSTER_COUNTS, results)
    ]
    return union_all(*summaries)


def cluster_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest and five farthest reviews assigned to each initial centroid."""
    return cluster_profiles.select_representatives(nearest_centroid(spark, data_dir))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cluster and overall silhouette scores for the initial assignments, unsampled."""
    counts = features.word_counts(_read_corpus(spark, data_dir))
    scores = cluster_profiles.silhouettes(counts, *_run_kmeans_step(spark, data_dir))
    cluster_scores = scores.groupBy("cluster_id").agg(
        count("*").alias("size"), avg("score").alias("silhouette")
    )
    return with_overall_aggregates(
        cluster_scores, expr("sum(size * silhouette) / sum(size) AS overall")
    )


def cluster_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term pairs with at least 20% support in a cluster, along with their corpus support."""
    corpus = _read_corpus(spark, data_dir)
    assignments = nearest_centroid(spark, data_dir)
    return cluster_profiles.frequent_term_pairs(corpus, assignments, CLUSTER_SUPPORT)


def new_review_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the corpus, then write cluster labels for incoming reviews."""
    corpus_path, output_dir = _report_paths(spark, data_dir)
    jobs.store_cluster_model(
        spark, corpus_path, f"{output_dir}/model", file_format="parquet"
    )
    review_words = BASKET_LINE_FORMAT.valid_rows(
        read_table(spark, data_dir, "basket_lines")
    )
    return jobs.write_cluster_labels(
        review_words, f"{output_dir}/model", f"{output_dir}/labels"
    )
