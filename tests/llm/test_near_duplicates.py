"""Tests for near-duplicate detection against an all-pairs comparison of full shingle sets."""

import pyarrow as pa
import pytest

from sluicebox.llm import near_duplicates as module
from sluicebox.llm.minhash import MinHash, estimate_similarity, signature_matrix
from sluicebox.llm.near_duplicates import drop_near_duplicates, near_duplicates
from sluicebox.llm.queries import duplicate_documents
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    make_random_text,
    read_parquet_rows,
)
from tests.support import collect_sorted


def make_numbered_text(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def make_edge_case_texts() -> list:
    base = make_random_text(80, seed=1)
    boilerplate = make_random_text(50, seed=2)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base] * 40,
        base.upper().replace(" ", "\n "),
        *(replace_random_words(base, 1 + seed % 4, seed) for seed in range(120)),
        *(
            f"{boilerplate} {make_random_text(3 + seed % 20, 100 + seed // 2)}"
            for seed in range(60)
        ),
        # A transitive chain in which only adjacent texts are near duplicates.
        *(make_numbered_text(1000 + 8 * step, 1100 + 8 * step) for step in range(40)),
        # Sharing 80 of 100 shingles meets the similarity threshold; sharing 79 does not.
        *(
            make_numbered_text(0, 103),
            make_numbered_text(0, 83),
            make_numbered_text(200, 303),
            make_numbered_text(200, 282),
        ),
    ]


def test_matches_brute_force(spark):
    docs = list(enumerate(make_edge_case_texts(), start=-5))
    actual = near_duplicates(make_corpus(spark, docs), MinHash(shingle_words=4))
    assert collect_sorted(actual) == brute_force.near_duplicates(docs, 4)


@pytest.mark.parametrize("crowded", [3, 256])
def test_splitting_buckets_and_candidate_groups_preserves_matches(
    spark, as_if_large, monkeypatch, crowded
):
    monkeypatch.setattr(module, "CROWDED_BUCKET", crowded)
    monkeypatch.setattr(module, "BLOCK_SHINGLES", 12 * module.MIN_MEMBER_SHINGLES)
    docs = list(enumerate(make_edge_case_texts()))
    assert collect_sorted(
        near_duplicates(make_corpus(spark, docs))
    ) == brute_force.near_duplicates(docs, 5)


@pytest.fixture
def tiled(monkeypatch) -> list[int]:
    """Lower the bucket and block limits and record the input row count of each map_tiles call."""
    monkeypatch.setattr(module, "CROWDED_BUCKET", 8)
    monkeypatch.setattr(module, "BLOCK_SHINGLES", 20 * module.MIN_MEMBER_SHINGLES)
    row_counts = []
    original_map_tiles = module.map_tiles
    monkeypatch.setattr(
        module,
        "map_tiles",
        lambda *args: row_counts.append(args[0].count()) or original_map_tiles(*args),
    )
    return row_counts


def test_copies_connected_only_through_original_take_linear_work(spark, tiled):
    original = make_numbered_text(0, 130)
    docs = list(
        enumerate(
            [
                *(replace_random_words(original, 2, seed) for seed in range(300)),
                original,
            ]
        )
    )
    assert collect_sorted(
        near_duplicates(make_corpus(spark, docs)).select("component_id").distinct()
    ) == [(0,)]
    assert sum(tiled) < 1.5 * len(docs)


def test_copies_just_below_threshold_are_pruned_before_tiling(spark, tiled):
    original = make_numbered_text(0, 130)
    below_threshold = (original.replace("5 ", f"5x{n} ", 4) for n in range(300))
    docs = list(
        enumerate(
            [
                original,
                *(replace_random_words(original, 1, seed) for seed in range(99)),
                *below_threshold,
            ]
        )
    )
    assert collect_sorted(
        near_duplicates(make_corpus(spark, docs))
    ) == brute_force.near_duplicates(docs, 5)
    assert sum(tiled) < 150


def test_truncated_copies_do_not_prevent_pruning_before_tiling(spark, tiled):
    original = make_numbered_text(0, 130)
    below_threshold = (original.replace("5 ", f"5x{n} ", 4) for n in range(300))
    truncated = [
        make_numbered_text(0, 100),
        make_numbered_text(15, 115),
        make_numbered_text(30, 130),
    ]
    copies = (replace_random_words(original, 1, seed) for seed in range(99))
    docs = list(enumerate([original, *copies, *below_threshold, *truncated]))
    assert collect_sorted(
        near_duplicates(make_corpus(spark, docs))
    ) == brute_force.near_duplicates(docs, 5)
    # The truncated copies are still compared with the candidate group, in a second pass.
    assert max(tiled) < 150


def test_shared_boilerplate_does_not_cause_quadratic_work(spark, tiled):
    texts = [
        f"{make_numbered_text(0, 70)} {make_numbered_text(100 * n, 100 * n + 30)}"
        for n in range(1, 400)
    ]
    docs = list(enumerate([*texts, *(f"{text} more" for text in texts[:50])]))
    assert collect_sorted(
        near_duplicates(make_corpus(spark, docs))
    ) == brute_force.near_duplicates(docs, 5)
    assert sum(tiled) == 100


def test_query_matches_brute_force(spark, medium_dir):
    docs = read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    expected = brute_force.near_duplicates(docs, 4)
    assert collect_sorted(duplicate_documents(spark, medium_dir)) == expected
    assert not all(is_kept for *_, is_kept in expected)


@pytest.mark.parametrize("shared", [0, 100, 180])
def test_similarity_estimates_are_unbiased(shared):
    starts = [
        1000 * pair + side * (200 - shared) for pair in range(300) for side in (0, 1)
    ]
    texts = pa.array([make_numbered_text(start, start + 200) for start in starts])
    signatures = signature_matrix(MinHash(shingle_words=1).sketch(texts)[2])
    estimates = estimate_similarity(signatures[::2], signatures[1::2])
    assert estimates.mean() == pytest.approx(shared / (400 - shared), abs=0.01)
    assert estimates.std() < 0.05


def test_handles_null_ids_and_duplicate_rows(spark):
    text = make_random_text(30, seed=3)
    other_text = make_random_text(30, seed=4)
    docs = make_corpus(
        spark,
        [(1, text), (1, text), (2, text), (2, other_text), (None, text), (None, None)],
    )
    assert [(row[0], *row[2:]) for row in collect_sorted(near_duplicates(docs))] == [
        *[(None, None, True)] * 2,
        *[(1, 1, True)] * 2,
        (2, 1, False),
        (2, 2, True),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(None, None), (None, text), (1, text), (2, other_text)]
    assert collect_sorted(deduplicated.select("doc_id", "text")) == expected


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert collect_sorted(near_duplicates(make_corpus(spark, []))) == []
    with pytest.raises(ValueError):
        MinHash(threshold=1.5)
