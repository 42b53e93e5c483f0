"""Test benchmark overlap detection against a brute-force n-gram lookup."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import size

from sluicebox.llm import decontamination, key_filter
from sluicebox.llm.decontamination import benchmark_overlap, drop_contaminated
from sluicebox.llm.queries import benchmark_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_words,
    make_random_text,
    read_parquet_rows,
)
from tests.support import collect_sorted

ITEM_SCHEMA = "item_id bigint, text string"
LONG_ITEM_WORDS = make_random_words(40, seed=1)


def make_two_word_text(count: int, seed: int) -> str:
    """Generate text from a two-word vocabulary to force repeated n-grams and tied hashes."""
    return " ".join(random.Random(seed).choices(["heads", "tails"], k=count))


def make_edge_cases() -> tuple[list, list]:
    items = [
        " ".join(LONG_ITEM_WORDS),
        " ".join(LONG_ITEM_WORDS[5:25]),
        "Three short words",
        "東京",
        "again " * 12,
    ]
    items += [
        make_random_text(8, seed=2),
        None,
        "",
        "?!",
        *(make_two_word_text(9 + 5 * n, n) for n in range(4)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "three short",
        "words",
        "THREE-short_words",
        f"a {items[5]} b {items[5]}",
    ]
    texts += [
        f"x {', '.join(LONG_ITEM_WORDS[start : start + n])} y"
        for start in range(31)
        for n in (9, 10, 11)
    ]
    texts += [
        " ".join(LONG_ITEM_WORDS[:15]),
        " ".join(LONG_ITEM_WORDS[15:]),
        make_random_text(20_000, seed=3) + " " + items[0],
    ]
    texts += [make_two_word_text(200, 100 + seed) for seed in range(20)]
    return list(enumerate(texts)), [
        *enumerate(items, start=8),
        (8, items[0]),
        (None, "nul"),
    ]


def collect_overlap_rows(overlap_df) -> list[tuple]:
    results = []
    for row in overlap_df.collect():
        matched_positions = [
            position for span in row.spans for position in range(span.start, span.end)
        ]
        assert row.n_hit == len(matched_positions)
        results.append((row.doc_id, row.n_words, matched_positions, row["items"]))
    return sorted(results)


@pytest.mark.parametrize(("window", "gram"), [(10, 6), (10, 2), (4, 6)])
def test_finds_all_shared_ngrams(spark, window, gram):
    docs, items = make_edge_cases()
    overlap_df = benchmark_overlap(
        make_corpus(spark, docs), make_corpus(spark, items, ITEM_SCHEMA), window, gram
    )
    assert collect_overlap_rows(overlap_df) == brute_force.benchmark_overlap(
        docs, items, window
    )


def test_saturated_filter_and_salted_join_preserve_results(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(key_filter, "MAX_WORD_BITS", 0)
    docs, items = make_edge_cases()
    overlap_df = benchmark_overlap(
        make_corpus(spark, docs), make_corpus(spark, items, ITEM_SCHEMA)
    )
    assert collect_overlap_rows(overlap_df) == brute_force.benchmark_overlap(
        docs, items
    )


def test_hits_do_not_fan_out_when_items_share_a_passage(spark, monkeypatch):
    hit_counts = []
    original_fn = decontamination._merged_hits

    def record_hit_count(hits_df):
        hit_counts.append(hits_df.count())
        return original_fn(hits_df)

    monkeypatch.setattr(decontamination, "_merged_hits", record_hit_count)
    preamble = " ".join(LONG_ITEM_WORDS[:12])
    items = [
        (n, f"before{n} {preamble} question{n} {make_random_text(8, n)}")
        for n in range(1_000)
    ]
    docs = [(n, f"page{n} {preamble} answer{n}") for n in range(2_000)]
    overlap_df = benchmark_overlap(
        make_corpus(spark, [*docs, (-1, "clean")]),
        make_corpus(spark, items, ITEM_SCHEMA),
        describe=lambda ids: {"n_items": size(ids)},
    )
    assert collect_sorted(overlap_df.groupBy("n_hit", "n_items").count()) == [
        (0, 0, 1),
        (12, 1_000, 2_000),
    ]
    assert hit_counts == [3 * len(docs)]


def test_query_matches_brute_force(spark, medium_dir):
    docs = read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    items = read_parquet_rows(medium_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, num_words, matched_positions, item_ids in brute_force.benchmark_overlap(
        docs, items
    ):
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                num_words,
                len(matched_positions),
                len(item_ids),
                digest,
                bool(matched_positions),
            )
        )
    assert collect_sorted(benchmark_contamination(spark, medium_dir)) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("word_bits", [0, 22])
def test_drop_contaminated_filters_by_text_not_doc_id(
    spark, as_if_large, monkeypatch, word_bits
):
    monkeypatch.setattr(key_filter, "MAX_WORD_BITS", word_bits)
    clean_rows = [(None, None), (None, "fine"), (1, "fine"), (1, "fine")]
    docs_df = make_corpus(
        spark, [*clean_rows, (None, "a leak"), *((n // 2, "leak") for n in range(200))]
    )
    clean_df = drop_contaminated(
        docs_df, make_corpus(spark, [(1, "Leak!")], ITEM_SCHEMA)
    )
    assert (
        clean_df.columns == docs_df.columns
        and collect_sorted(clean_df.select("doc_id", "text")) == clean_rows
    )


def test_handles_empty_inputs(spark):
    docs_df = make_corpus(spark, [(1, "a b")])
    items_df = make_corpus(spark, [(1, "a")], ITEM_SCHEMA)
    assert collect_overlap_rows(benchmark_overlap(docs_df, items_df.limit(0))) == [
        (1, 2, [], [])
    ]
    assert collect_overlap_rows(benchmark_overlap(docs_df.limit(0), items_df)) == []
