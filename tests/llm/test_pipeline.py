"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import shutil
from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from sluicebox.llm.tables import SCHEMAS
from sluicebox.sources.scratch import materialize
from sluicebox.sources.tables import table_path
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, read_parquet_rows
from tests.support import collect_sorted

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def collect_stage_results(
    spark, records: list[tuple], data_dir: str
) -> list[list[tuple]]:
    docs = make_corpus(spark, records, SCHEMAS["documents"])
    results = []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        results.append(collect_sorted(docs.select(*COLUMNS)))
    return results


def word_count(records: list[tuple]) -> int:
    return sum(len(brute_force.tokenize(record[1])) for record in records)


def test_pipeline_applies_every_stage(spark, small_dir, tmp_path):
    input_rows = read_parquet_rows(small_dir, "documents", *COLUMNS)
    identified, deduplicated, decontaminated, mixed, sharded = collect_stage_results(
        spark, input_rows, small_dir
    )
    assert set(identified) <= set(input_rows) and len(identified) >= 0.97 * len(
        input_rows
    )

    groups = brute_force.near_duplicates([record[:2] for record in identified], 5)
    assert deduplicated == [
        record for record, group in zip(identified, groups) if group[-1]
    ]
    assert deduplicated != identified

    benchmark_items = read_parquet_rows(small_dir, "benchmark", "item_id", "text")
    overlaps = brute_force.benchmark_overlap(
        [record[:2] for record in deduplicated], benchmark_items
    )
    assert (
        decontaminated
        == [record for record, overlap in zip(deduplicated, overlaps) if not overlap[2]]
        != deduplicated
    )

    assert (
        abs(word_count(mixed) - word_count(decontaminated))
        <= len({record[3] for record in decontaminated}) / 2
    )
    assert 1 < max(Counter(record[0] for record in mixed).values()) <= 3
    assert all(record[4] == len(record[1]) for record in mixed)

    shard_columns = ["n_bytes", "shard", "depth", "shard_bytes"]
    input_docs = make_corpus(spark, input_rows, SCHEMAS["documents"]).withColumns(
        dict.fromkeys(shard_columns, lit(-1))
    )
    input_docs.write.parquet(table_path(tmp_path, "documents"))
    shutil.copy(table_path(small_dir, "benchmark"), tmp_path)
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "shards")], spark)
    output_docs = spark.read.parquet(str(tmp_path / "shards"))
    assert sharded == mixed == collect_sorted(output_docs.select(*COLUMNS))
    assert sorted(output_docs.columns) == sorted(input_docs.columns)
    assert {
        value
        for row in collect_sorted(output_docs.drop(*COLUMNS, *shard_columns))
        for value in row
    } == {"other"}
    assert min(map(min, collect_sorted(output_docs.select(*shard_columns)))) >= 0


def test_handles_edge_case_rows(spark, small_dir):
    edge_case_rows = [
        (n, text, "aa", None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    input_rows = [
        *edge_case_rows,
        *edge_case_rows,
        (None, "no id", None, "s", 5),
        (None,) * 5,
    ]
    identified, deduplicated, decontaminated, mixed, sharded = collect_stage_results(
        spark, input_rows, small_dir
    )
    assert len(identified) == 13
    assert [record[0] for record in deduplicated] == [None, 3, 5, 6, 7, 8, 9]
    assert (
        decontaminated == deduplicated
        and word_count(mixed) == word_count(decontaminated)
        and sharded == mixed
    )


def test_handles_empty_table(spark, small_dir):
    assert collect_stage_results(spark, [], small_dir) == [[]] * 5
