"""A persistable TF-IDF clustering model that labels new documents without the training corpus."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from sluicebox.functions.numbers import zero_below
from sluicebox.operators.centroids import assign_clusters
from sluicebox.operators.features import inverse_document_frequency, text_features
from sluicebox.operators.kmeans import NEGLIGIBLE_ERROR, lloyd_kmeans
from sluicebox.operators.skew import term_join
from sluicebox.sources import tables
from sluicebox.sources.scratch import materialize
from sluicebox.sources.store import Store, Table

TERMS = Table("terms", "term string, df bigint, idf double")
CENTROIDS = Table("centroids", tables.CENTROIDS)


@dataclass(frozen=True)
class ClusterModel:
    """The vocabulary with each term's ``idf`` weight, and the centroids keyed by term."""

    terms: DataFrame
    centroids: DataFrame

    @classmethod
    def fit(cls, corpus: DataFrame, k: int = 5, max_iter: int = 20) -> "ClusterModel":
        """Cluster the corpus by running ``lloyd_kmeans`` on its TF-IDF vectors."""
        features = text_features(corpus, "tfidf")
        idf = inverse_document_frequency(features.dimension).alias("idf")
        terms = features.vocabulary.select("term", "df", idf)
        return cls(terms, lloyd_kmeans(features, k, max_iter).centroids)

    def save(self, store: Store) -> None:
        """Write the model to ``store`` in one commit to keep its two tables consistent."""
        with store.commit():
            store.write_all({TERMS: self.terms, CENTROIDS: self.centroids})

    @classmethod
    def load(cls, store: Store) -> "ClusterModel":
        """Load the latest model from ``store``."""
        if not store.version:
            raise FileNotFoundError("the store holds no cluster model")
        return cls(store.read(TERMS), store.read(CENTROIDS))

    def label(self, occurrences: DataFrame) -> DataFrame:
        """Assign each ``review`` to a cluster, given one row per ``word`` occurrence.

        Returns the counts ``words`` and ``unknown_words`` (out of vocabulary, so zero-weighted),
        and the ``cluster_id`` and squared distance ``dist2`` of the nearest centroid, if any.
        """
        term_counts = (
            occurrences.groupBy("review", "word").count().toDF("doc_id", "term", "tf")
        )
        with_idf = materialize(term_join(term_counts, self.terms, col("df")).drop("df"))
        totals = with_idf.groupBy("doc_id").agg(
            F.sum("tf").alias("words"),
            expr("sum(IF(idf IS NULL, tf, 0)) AS unknown_words"),
        )
        vectors = with_idf.selectExpr("doc_id", "term", "tf * nvl(idf, 0) AS weight")
        return totals.join(
            assign_clusters(vectors, self.centroids), "doc_id", "left"
        ).select(
            col("doc_id").alias("review"),
            "words",
            "unknown_words",
            col("cluster_id").cast("int"),
            zero_below(col("dist2"), NEGLIGIBLE_ERROR).alias("dist2"),
        )
