"""Tests for sharding by extendible hashing, against a reference that splits buckets recursively."""

from collections import Counter

import pytest

from sluicebox.llm import sharding
from sluicebox.llm.queries import document_shards
from sluicebox.llm.sharding import assign_shards, write_shards
from sluicebox.sources.tables import table_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_text,
    read_parquet_rows,
)
from tests.support import get_executed_plan, collect_sorted

LIMIT = 2000
DOCS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(make_random_text(5 + seed % 60, seed) for seed in range(400)),
        ]
    ),
    *[(-1, "repeated " * 10)] * 40,
    *[(None, "no id")] * 2,
]


def split(records: list[tuple], max_bytes: int = LIMIT, bucket: int = 1) -> list[tuple]:
    """Shard (ID, 64 hash bits, size) records, returning (ID, size, shard, depth, shard bytes)."""
    depth = bucket.bit_length() - 1
    bucket_bytes = sum(record[2] for record in records)
    if bucket_bytes <= max_bytes or len({record[1] for record in records}) == 1:
        return [
            (doc_id, doc_bytes, bucket, depth, bucket_bytes)
            for doc_id, _, doc_bytes in records
        ]
    children = (
        [record for record in records if record[1][depth] == bit] for bit in "01"
    )
    return [
        row
        for bit, child in enumerate(children)
        for row in split(child, max_bytes, 2 * bucket + bit)
    ]


@pytest.mark.parametrize("round_bits", [3, 12])
def test_splits_only_oversized_buckets(spark, as_if_large, monkeypatch, round_bits):
    monkeypatch.setattr(sharding, "ROUND_BITS", round_bits)
    docs = make_corpus(spark, DOCS)
    hashes = dict(docs.selectExpr("doc_id", "xxhash64(doc_id)").collect())
    records = [
        (doc_id, f"{hashes[doc_id] % 2**64:064b}", len((text or "").encode()))
        for doc_id, text in DOCS
    ]
    sharded = assign_shards(docs, LIMIT)
    shard_columns = ["n_bytes", "shard", "depth", "shard_bytes"]
    assert sharded.columns == [*docs.columns, *shard_columns]
    assert Counter(collect_sorted(sharded.select("doc_id", *shard_columns))) == Counter(
        split(records)
    )


def test_adding_documents_only_splits_existing_shards(spark):
    before, after = (
        dict(
            assign_shards(make_corpus(spark, docs), LIMIT)
            .select("doc_id", "shard")
            .collect()
        )
        for docs in (DOCS[:200], DOCS)
    )
    assert all(
        bin(after[doc_id]).startswith(bin(shard)) for doc_id, shard in before.items()
    )


def test_writes_one_file_per_shard_after_resharding(spark, tmp_path):
    sharded = assign_shards(assign_shards(make_corpus(spark, DOCS)), 100 * LIMIT)
    write_shards(sharded, str(tmp_path / "shards"))
    columns = ["doc_id", "text", "shard"]
    expected = collect_sorted(sharded.select(*columns))
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path / "shards")).select(*columns))
        == expected
    )
    assert (
        len(list(tmp_path.glob("shards/*/part-*")))
        == len({row[2] for row in expected})
        > 1
    )


def test_handles_empty_table(spark):
    assert collect_sorted(assign_shards(make_corpus(spark, []))) == []


def test_query_shards_all_documents_without_python_udfs(spark, medium_dir):
    sharded = document_shards(spark, medium_dir)
    texts = read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    assert collect_sorted(sharded.select("doc_id", "n_bytes")) == [
        (doc_id, len(text.encode())) for doc_id, text in texts
    ]
    assert not any(
        keyword in get_executed_plan(sharded)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_query_splits_corpus_exceeding_shard_size_limit(spark, tmp_path):
    docs = spark.range(50).selectExpr(
        "id AS doc_id", "repeat('x', int(id * 40000)) AS text"
    )
    docs.write.parquet(table_path(tmp_path, "documents"))
    hashes = docs.selectExpr("doc_id", "xxhash64(doc_id)").collect()
    expected = split(
        [
            (doc_id, f"{id_hash % 2**64:064b}", doc_id * 40_000)
            for doc_id, id_hash in hashes
        ],
        16 << 20,
    )
    assert collect_sorted(document_shards(spark, str(tmp_path))) == sorted(expected)
    assert len({row[2] for row in expected}) > 2
