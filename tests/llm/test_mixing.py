"""Tests for weighted source mixing, using hand-computed targets and output word counts."""

from collections import Counter
from itertools import cycle

import pytest

from sluicebox.llm.mixing import SourceMixture, assign_cyclic_weights
from sluicebox.llm.queries import source_mix
from sluicebox.llm.tables import read_table
from tests.llm.brute_force import tokenize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_text,
    read_parquet_rows,
)
from tests.support import collect_sorted

DOC_SCHEMA = "doc_id bigint, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def sum_by_key(pairs) -> Counter:
    totals = Counter()
    for key, amount in pairs:
        totals[key] += amount
    return totals


def test_redistributes_excess_until_no_source_exceeds_its_limit(spark, as_if_large):
    sources = ["Z"] * 2 + ["a"] * 10 + ["é"] * 70 + [None] * 18
    docs = make_corpus(
        spark,
        [(n, make_random_text(10, n), source) for n, source in enumerate(sources)],
        DOC_SCHEMA,
    )
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    assert collect_sorted(weights) == [(None, 5), ("Z", 5), ("a", 2), ("é", 1)]
    mixture = SourceMixture(docs, weights)
    allocations = mixture.allotments().collect()
    # Z hits its limit immediately; the null source only after receiving its share of Z's excess.
    targets = {"Z": 60, None: 540, "a": 800 / 3, "é": 400 / 3}
    assert {row.source: row.target for row in allocations} == pytest.approx(targets)
    words_by_source = sum_by_key((row.source, row.taken) for row in allocations)
    assert words_by_source == {
        source: round(target) for source, target in targets.items()
    }
    assert (
        sorted(row.taken for row in allocations if row.source == "a")
        == [20] * 3 + [27] + [30] * 6
    )

    mixed = mixture.documents()
    assert mixed.columns == docs.columns
    texts = collect_sorted(mixed.select("doc_id", "text"))
    assert all(make_random_text(10, doc_id).startswith(text) for doc_id, text in texts)
    words_by_doc = sum_by_key((doc_id, len(text.split())) for doc_id, text in texts)
    assert words_by_doc == sum_by_key((row.doc_id, row.taken) for row in allocations)


def test_handles_edge_case_texts_ids_and_weights(spark):
    edge_case_rows = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_rows = [(None, "a b c d e", "same")] * 4
    docs = make_corpus(
        spark,
        [
            *edge_case_rows,
            *duplicate_rows,
            (50, "a b", "unweighted"),
            (51, None, "empty"),
        ],
        DOC_SCHEMA,
    )
    weights = [
        ("odd", 1000.0),
        ("odd", 1000.0),
        ("same", 1.0),
        ("empty", 1.0),
        ("absent", 9.0),
    ]
    mixture = SourceMixture(
        docs,
        make_corpus(spark, [*weights, ("unweighted", None)], WEIGHT_SCHEMA),
        share=0.6,
    )
    allocations = mixture.allotments().collect()
    assert sorted(row.size for row in allocations if row.source == "odd") == sorted(
        len(tokenize(text)) for text in EDGE_CASE_TEXTS
    )
    budget = 0.6 * sum(row.size for row in allocations)
    # The four duplicate rows have a combined target of nine words, but contribute two each.
    expected = Counter(odd=round(budget * 2000 / 2001), same=8)
    assert sum_by_key((row.source, row.taken) for row in allocations) == expected
    assert (
        sum_by_key(
            (row.source, len(tokenize(row.text)))
            for row in mixture.documents().collect()
        )
        == expected
    )


def test_handles_empty_table(spark):
    docs = make_corpus(spark, [], DOC_SCHEMA)
    mixture = SourceMixture(docs, assign_cyclic_weights(docs, [1]))
    assert (
        collect_sorted(mixture.allotments())
        == collect_sorted(mixture.documents())
        == []
    )


def reference_mix(docs: list[tuple]) -> dict[int, tuple]:
    """Return (source target, allocated words) by ID for (ID, source, size) rows in sampling order."""
    sizes = sum_by_key((source, size) for _, source, size in docs)
    weights = dict(zip(sorted(sizes), cycle([5, 2, 1])))
    targets = {}
    while weights:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 3 * sizes[source]
            )
    remaining = {source: round(target) for source, target in targets.items()}
    allocated = Counter()
    for doc_id, source, size in docs * 3:
        allocated[doc_id] += min(size, remaining[source])
        remaining[source] -= min(size, remaining[source])
    return {
        doc_id: (pytest.approx(targets[source]), allocated[doc_id])
        for doc_id, source, _ in docs
    }


def test_query_meets_all_targets_regardless_of_partitioning(spark, medium_dir, request):
    allocations = source_mix(spark, medium_dir).collect()
    texts = read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    assert {row.doc_id: row.size for row in allocations} == {
        doc_id: len(tokenize(text)) for doc_id, text in texts
    }
    targets = {row.source: row.target for row in allocations}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in allocations))
    assert sum_by_key((row.source, row.taken) for row in allocations) == pytest.approx(
        targets, abs=0.5
    )
    assert all(0 <= row.taken <= 3 * row.size for row in allocations)
    docs = read_table(spark, medium_dir, "documents")
    hash_ordered_rows = collect_sorted(
        docs.selectExpr("xxhash64(0, doc_id, text)", "doc_id", "source", "text")
    )
    expected = reference_mix(
        [
            (doc_id, source, len(tokenize(text)))
            for _, doc_id, source, text in hash_ordered_rows
        ]
    )
    assert {row.doc_id: (row.target, row.taken) for row in allocations} == expected
    request.getfixturevalue("as_if_large")
    assert collect_sorted(source_mix(spark, medium_dir)) == sorted(
        map(tuple, allocations)
    )
