"""Predefined queries, ``query(spark, data_dir)``, that apply each operator to a whole table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_sort, col, crc32, length, sha2, size

from sluicebox.llm.byte_pairs import decode_ids, encode_texts, packed_ids
from sluicebox.llm.decontamination import benchmark_overlap
from sluicebox.llm.embedding_duplicates import embedding_duplicates
from sluicebox.llm.html_text import extract_main_text
from sluicebox.llm.kernels import with_small_batches
from sluicebox.llm.language import fit_languages, identify_languages
from sluicebox.llm.merge_replay import Ranks
from sluicebox.llm.minhash import MinHash
from sluicebox.llm.mixing import SOURCE_WEIGHTS, SourceMixture, assign_cyclic_weights
from sluicebox.llm.near_duplicates import near_duplicates
from sluicebox.llm.quality import fit_quality, score_quality
from sluicebox.llm.sharding import assign_shards
from sluicebox.llm.tables import repartition_for_reuse, read_table
from sluicebox.llm.token_files import read_token_files, write_token_files
from sluicebox.llm.toxicity import fit_toxicity, score_toxicity
from sluicebox.llm.training import assign_fold
from sluicebox.operators.skew import repartition_if_small
from sluicebox.sources import tables
from sluicebox.sources.scratch import new_scratch_path

TOKENIZER_FILENAME = "byte_bpe_50k.json"
RANKS_FILENAME = "byte_bpe_50k.tiktoken"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _resolve_tokenizer_path(tokenizer_dir: str, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


@with_small_batches
def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Write the documents to token files and return each document's location and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir),
        path,
        _resolve_tokenizer_path(tokenizer_dir, TOKENIZER_FILENAME),
    )
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(assign_fold(5) != 0)
    return labels.select("doc_id", col(label_col).alias("label"))


def _format_predictions(scored: DataFrame, cutoff: float) -> DataFrame:
    held_out = (assign_fold(5) == 0).alias("held_out")
    predicted = (col("score") >= cutoff).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, *scored.columns[2:])


@with_small_batches
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out 20% of the labels from training."""
    docs = repartition_for_reuse(_read_documents(spark, data_dir))
    model = fit_quality(docs, _read_training_labels(spark, data_dir, "quality"))
    return _format_predictions(score_quality(docs, model), cutoff=0.3)


@with_small_batches
def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = repartition_if_small(read_table(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("bigint"))


@with_small_batches
def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.8."""
    docs = repartition_for_reuse(_read_documents(spark, data_dir))
    return near_duplicates(docs, MinHash(shingle_words=4, threshold=0.8))


@with_small_batches
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, holding out a third of the documents from training."""
    docs = repartition_for_reuse(_read_documents(spark, data_dir))
    held_out = assign_fold(3) == 1
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


@with_small_batches
def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return embedding_duplicates(
        tables.read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def _item_digest(items: Column) -> dict[str, Column]:
    items_csv = array_join(array_sort(items.cast("array<string>")), ",")
    return {"n_items": size(items).cast("bigint"), "items_sha256": sha2(items_csv, 256)}


@with_small_batches
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark and digest matched items."""
    docs = repartition_if_small(_read_documents(spark, data_dir))
    benchmark = read_table(spark, data_dir, "benchmark")
    overlap = benchmark_overlap(docs, benchmark, window=10, describe=_item_digest)
    return overlap.drop("spans").withColumn("contaminated", col("n_hit") > 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a source mixture the size of the corpus."""
    docs = _read_documents(spark, data_dir)
    return SourceMixture(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    ).allotments()


@with_small_batches
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity and count its toxic passages, with a 20% holdout."""
    docs = repartition_for_reuse(_read_documents(spark, data_dir))
    scored = score_toxicity(
        docs, fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))
    )
    with_counts = scored.select("doc_id", "score", size("passages").alias("n_passages"))
    return _format_predictions(with_counts, cutoff=0.5)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a shard."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return assign_shards(docs).drop("text")


@with_small_batches
def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Round-trip every document through BPE and checksum its token ids and decoded bytes."""
    ranks = Ranks.read(_resolve_tokenizer_path(tokenizer_dir, RANKS_FILENAME))
    encoded = encode_texts(
        repartition_if_small(_read_documents(spark, data_dir)), ranks
    )
    return decode_ids(encoded, ranks).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(packed_ids(), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
