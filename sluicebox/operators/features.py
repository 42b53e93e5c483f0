"""Build the vocabulary, term weights and sparse vectors for a ``(doc_id, text)`` corpus."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    expr,
    forall,
    inline_outer,
    lit,
    log,
    sort_array,
    struct,
    when,
)

from sluicebox.functions.numbers import is_finite
from sluicebox.functions.text import tokenize
from sluicebox.operators.ordering import dense_index
from sluicebox.operators.skew import repartition_if_small, term_join
from sluicebox.sources.scratch import materialize, release

FEATURE_KINDS = ("counts", "tfidf")


@dataclass(frozen=True)
class Features:
    """Sparse ``vectors`` ``(doc_id, indices, weights)`` over a ``vocabulary`` of terms.

    The vocabulary maps each ``term`` to a ``term_index`` in ``[0, dimension)``.
    A vector with an optional ``parent`` p can only be assigned to cluster 2p or 2p + 1.
    """

    vectors: DataFrame
    vocabulary: DataFrame
    dimension: int


def documents(corpus: DataFrame) -> DataFrame:
    """Return the rows with non-null text, including blank and duplicate documents."""
    return corpus.filter(col("text").isNotNull())


def term_frequency(corpus: DataFrame) -> DataFrame:
    """Explode each ``text`` into one row per ``term`` with its frequency ``tf``.

    A document without terms yields one row with a null term and tf 0. Counts come from run-length
    encoding each document's sorted terms, which avoids a groupBy.
    """
    ends_sql = "array_compact(transform(terms, (term, i) -> IF(term = get(terms, i + 1), NULL, i)))"
    run_sql = "struct(terms[last] AS term, last - nvl(get(ends, i - 1), -1L) AS tf)"
    return (
        repartition_if_small(documents(corpus), "doc_id")
        .withColumn("terms", sort_array(tokenize(col("text"))))
        .withColumn("ends", expr(ends_sql))
        .withColumn("runs", expr(f"transform(ends, (last, i) -> {run_sql})"))
        .select(*corpus.drop("text").columns, inline_outer("runs"))
        .fillna(0, "tf")
    )


def word_counts(corpus: DataFrame) -> DataFrame:
    """Return ``term_frequency`` with raw counts as ``weight``, without building a vocabulary."""
    return (
        term_frequency(corpus).withColumn("weight", col("tf").cast("double")).drop("tf")
    )


def document_frequency(term_counts: DataFrame) -> DataFrame:
    """Aggregate ``term_frequency`` into each term's document count ``df`` and ``occurrences``."""
    aggregates = [count("*").alias("df"), F.sum("tf").alias("occurrences")]
    return term_counts.filter("tf > 0").groupBy("term").agg(*aggregates)


def build_vocabulary(term_counts: DataFrame) -> DataFrame:
    """Return ``document_frequency`` with a zero-based ``term_index`` in code-point order."""
    return dense_index(document_frequency(term_counts), "term", "term_index")


def inverse_document_frequency(total: int) -> Column:
    """Compute the smoothed IDF from the document frequency column ``df``.

    The clustering jobs pass the vocabulary size as ``total``; standard IDF uses the document count.
    """
    return log((total + 1) / (col("df") + 1))


def tfidf_weight(total: int) -> Column:
    """Compute unnormalised TF-IDF from ``tf`` and ``df``: ``tf * ln((total + 1) / (df + 1))``."""
    return col("tf") * inverse_document_frequency(total)


def tfidf(corpus: DataFrame) -> DataFrame:
    """Compute TF-IDF weights per document and term.

    ``weight`` bases the IDF on the vocabulary size, and ``weight_by_docs`` on the document count.
    """
    term_counts = materialize(term_frequency(corpus).filter("tf > 0"))
    doc_frequencies = materialize(document_frequency(term_counts).select("term", "df"))
    return term_join(term_counts, doc_frequencies, col("df")).select(
        "doc_id",
        "term",
        "tf",
        "df",
        tfidf_weight(doc_frequencies.count()).alias("weight"),
        tfidf_weight(documents(corpus).count()).alias("weight_by_docs"),
    )


def sparse_vectors(
    term_counts: DataFrame, vocabulary: DataFrame, weight: Column
) -> DataFrame:
    """Build ``(doc_id, indices, weights)`` vectors with indices in ascending order.

    The ``weight`` expression may reference the ``tf`` and ``df`` columns.
    """
    entry = when(
        col("term_index").isNotNull(), struct("term_index", weight.alias("weight"))
    )
    return (
        term_join(term_counts, vocabulary, col("df"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .selectExpr(
            "doc_id", "entries.term_index AS indices", "entries.weight AS weights"
        )
    )


def count_vectors(corpus: DataFrame) -> DataFrame:
    """Build ``(doc_id, dimension, indices, counts)`` count vectors over the sorted vocabulary."""
    term_counts = materialize(term_frequency(corpus))
    vocabulary = build_vocabulary(term_counts)
    dimension = lit(vocabulary.count()).cast("long").alias("dimension")
    vectors = sparse_vectors(term_counts, vocabulary, col("tf"))
    return vectors.select(
        "doc_id", dimension, "indices", col("weights").alias("counts")
    )


def text_features(corpus: DataFrame, kind: str) -> Features:
    """Build and materialize vectors of raw ``counts`` or ``tfidf`` weights for clustering."""
    if kind not in FEATURE_KINDS:
        raise ValueError(f"unknown feature kind {kind!r}; choose from {FEATURE_KINDS}")
    term_counts = materialize(term_frequency(corpus))
    vocabulary = build_vocabulary(term_counts)
    dimension = vocabulary.count()
    weight = tfidf_weight(dimension) if kind == "tfidf" else col("tf").cast("double")
    vectors = materialize(sparse_vectors(term_counts, vocabulary, weight))
    release(term_counts)
    return Features(vectors, vocabulary.select("term", "term_index", "df"), dimension)


def filter_valid_vectors(df: DataFrame, vector_col: str, dimension: int) -> DataFrame:
    """Cast ``vector_col`` to doubles and keep rows with ``dimension`` elements, all finite."""
    cast_df = df.withColumn(vector_col, col(vector_col).cast("array<double>"))
    return cast_df.filter(
        (array_size(vector_col) == dimension) & forall(vector_col, is_finite)
    )


def dense_features(
    df: DataFrame, id_col: str, vector_col: str, dimension: int
) -> Features:
    """Convert numeric arrays to features, dropping any with a wrong length or non-finite values."""
    valid_df = repartition_if_small(
        filter_valid_vectors(df, vector_col, dimension), id_col
    )
    vectors = valid_df.select(
        col(id_col).alias("doc_id"),
        expr(f"sequence(0L, {dimension - 1}L)").alias("indices"),
        col(vector_col).alias("weights"),
    )
    vocab = df.sparkSession.range(dimension).selectExpr(
        "string(id) AS term", "id AS term_index"
    )
    return Features(materialize(vectors), vocab, dimension)
