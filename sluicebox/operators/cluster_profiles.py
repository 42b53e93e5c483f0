"""Profile a ``(doc_id, cluster_id, dist2)`` assignment: examples, quality and frequent terms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    expr,
    inline,
    struct,
)

from sluicebox.functions.arrays import squared_distance
from sluicebox.functions.text import tokenize
from sluicebox.operators.baskets import RelativeSupport
from sluicebox.operators.centroids import (
    centroid_distances,
    cluster_errors,
    with_clusters,
)
from sluicebox.operators.itemsets import itemsets_by_part
from sluicebox.operators.ordering import top_k
from sluicebox.operators.skew import lookup_join
from sluicebox.sources.scratch import materialize


def select_representatives(assignment: DataFrame, num_docs: int = 5) -> DataFrame:
    """Return each cluster's ``nearest`` and ``farthest`` documents, labelled by ``side``."""
    sides = "stack(2, 'nearest', round(dist2, 6), 'farthest', -round(dist2, 6)) AS (side, rank_by)"
    stacked = assignment.selectExpr("*", sides)
    ranked = top_k(stacked, ["rank_by", "doc_id"], num_docs, ["cluster_id", "side"])
    return ranked.select("cluster_id", "side", "pos", "doc_id", "dist2")


def silhouettes(
    weights: DataFrame, assignment: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return ``(doc_id, cluster_id, score)``: exact silhouette scores using squared distance.

    ``centroids`` must be computed from ``assignment``. The mean squared distance to a cluster's
    members is the squared distance to their centroid plus their variance, which avoids pairwise
    document comparisons.
    """
    distances = centroid_distances(weights, centroids)
    labels = assignment.selectExpr("doc_id", "cluster_id AS own")
    exploded = materialize(distances.join(labels, "doc_id")).select(
        "*", inline("distances")
    )
    cluster_stats = materialize(cluster_errors(exploded.filter("cluster_id = own")))
    cohesion = (
        "min(IF(cluster_id = own, try_divide(size * dist2 + error, size - 1), NULL))"
    )
    separation = "min(IF(cluster_id = own, NULL, dist2 + error / size))"
    score = f"nvl(try_divide({separation} - {cohesion}, greatest({cohesion}, {separation})), 0D)"
    return (
        lookup_join(exploded.drop("distances"), cluster_stats, ["cluster_id"])
        .groupBy("doc_id", "own")
        .agg(expr(score).alias("score"))
        .withColumnRenamed("own", "cluster_id")
    )


def frequent_term_pairs(
    corpus: DataFrame, assignment: DataFrame, min_support: RelativeSupport
) -> DataFrame:
    """Return the term pairs that meet ``min_support`` in a cluster, with their corpus support."""
    terms = array_distinct(tokenize(col("text"))).alias("words")
    labelled = with_clusters(corpus, assignment).withColumnRenamed("doc_id", "review")
    baskets = materialize(labelled.select("review", "cluster_id", terms))
    sizes = baskets.groupBy("cluster_id").count().collect()
    thresholds = {cluster: min_support.of(size) for cluster, size in sizes}
    return (
        itemsets_by_part(baskets, col("cluster_id"), thresholds, max_size=2)
        .filter("size(words) = 2")
        .withColumn(
            "corpus_support", F.sum("support").over(Window.partitionBy("words"))
        )
        .filter("is_frequent")
        .selectExpr("part", "words[0]", "words[1]", "support", "corpus_support")
        .toDF("cluster_id", "term_a", "term_b", "support", "corpus_support")
    )


def dense_group_errors(
    df: DataFrame, group_col: str, vector_col: str, dimension: int
) -> DataFrame:
    """Return each group's ``size`` and the squared ``error`` of its vectors about their mean."""
    mean = array(*[avg(col(vector_col)[axis]) for axis in range(dimension)])
    # Wrap the join key in a struct to make the join null-safe.
    keyed = df.withColumn("key", struct(group_col))
    means = materialize(keyed.groupBy("key").agg(mean.alias("mean")))
    error = F.sum(squared_distance(col(vector_col), col("mean"))).alias("error")
    return (
        lookup_join(keyed, means, ["key"])
        .groupBy(group_col)
        .agg(count("*").alias("size"), error)
    )
