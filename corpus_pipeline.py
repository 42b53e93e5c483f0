"""Pipeline that turns raw documents into a mixed and sharded training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Results are written to shared storage as Parquet, so completed stages survive executor loss.
Stages process the full text, pass extra columns through, and return empty output for empty input.

Run as a script to write one Parquet file per shard: ``python corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sluicebox.llm.decontamination import drop_contaminated
from sluicebox.llm.kernels import with_small_batches
from sluicebox.llm.language import fit_languages, filter_by_language_score
from sluicebox.llm.minhash import MinHash
from sluicebox.llm.mixing import SOURCE_WEIGHTS, SourceMixture, assign_cyclic_weights
from sluicebox.llm.near_duplicates import drop_near_duplicates
from sluicebox.llm.sharding import assign_shards, write_shards
from sluicebox.llm.tables import repartition_for_reuse, read_table
from sluicebox.session import build_session
from sluicebox.sources.scratch import materialize_with_cleanup, release
from sluicebox.sources.tables import table_path


@with_small_batches
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, has no letters, or does not clearly match a corpus language.

    The language model is fitted on rows with a non-null ``lang``. Rows with a null or duplicate
    id, or a null ``lang``, are scored on their text like any other row.
    """
    return filter_by_language_score(docs, fit_languages(docs))


@with_small_batches
def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (0.8 similarity on 5-word shingles), keeping each group's smallest id.

    Identical rows are kept once. Rows with no words or a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


@with_small_batches
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark word 10-gram, or a shorter benchmark item in full.

    Each row is checked on its own text regardless of id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight and drop rows with no words.

    Upsampled documents are repeated under the same id. At most one text per source is truncated,
    and ``n_chars`` is recomputed from the resulting text.
    """
    mixed = SourceMixture(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    ).documents()
    return mixed.withColumn("n_chars", length("text").cast("bigint"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard. Rows with the same id, including null, go to the same shard.

    Adds ``n_bytes``, ``shard``, ``depth`` and ``shard_bytes``, overwriting them if they exist.
    """
    return assign_shards(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, keeping only the latest result on disk."""
    docs = repartition_for_reuse(spark.read.parquet(table_path(sf_dir, "documents")))
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline on the directories in ``argv``, creating a session if none is given."""
    parser = argparse.ArgumentParser(description="Prepare a sharded training corpus.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(
        run(spark or build_session("corpus pipeline"), args.tables), args.output
    )


if __name__ == "__main__":
    main()
