"""Tests for the sorted-list scan and spelling groups against brute-force edit distance on synthetic words."""

import random
from collections import Counter
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit, sequence

from sluicebox.llm import edit_scan, spelling
from sluicebox.llm.edit_scan import SortedStringList
from sluicebox.llm.spelling import spelling_variants, extract_word_occurrences
from tests import support
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus
from tests.support import collect_sorted


def scan_pairs(entries: list[tuple[int, str]]) -> tuple[list[tuple], SortedStringList]:
    groups, strings = zip(*entries)
    string_list = SortedStringList(np.array(groups), pa.array(strings))
    batches = string_list.one_edit_from(np.arange(len(entries)))
    return sorted(pair for batch in batches for pair in zip(*batch)), string_list


def make_word_occurrences(spark, counts: dict):
    counts_df = make_corpus(spark, list(counts.items()), "word string, n int")
    return counts_df.withColumn("time", explode(sequence(lit(1), "n")))


@settings(deadline=None)
@given(st.sets(st.tuples(st.integers(0, 1), st.text("a\0😀", max_size=5)), min_size=1))
def test_scan_finds_exactly_the_pairs_at_edit_distance_one(entries):
    entries = sorted(entries)
    expected = [
        (i, j)
        for (i, (group_a, a)), (j, (group_b, b)) in permutations(enumerate(entries), 2)
        if group_a == group_b and brute_force.edit_distance(a, b) == 1
    ]
    assert scan_pairs(entries)[0] == expected


def test_scan_reuses_matrix_rows_and_prunes_distant_ranges(monkeypatch):
    monkeypatch.setattr(edit_scan, "STEP_ROWS", 5_000)
    pairs, string_list = scan_pairs(
        [(0, "".join(letters)) for letters in product("abcd", repeat=6)]
    )
    assert len(pairs) == 4**6 * 6 * 3
    assert string_list.rows_computed < 0.01 * 6 * (4**6) ** 2


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    rng = random.Random(0)
    words = ["".join(rng.choices("aabé😀", k=rng.randint(0, 6))) for _ in range(250)]
    words += [f"common{word[:3]}ending" for word in words]
    return {word: rng.choice([1, 1, 2, 3, 9, 9, 30, 90]) for word in words}


def test_spelling_groups_match_brute_force(spark, counts):
    expected = brute_force.spelling_variants(counts, 3)
    assert any(parent not in (None, root) for _, parent, root, *_ in expected)
    assert (
        collect_sorted(
            spelling_variants(make_word_occurrences(spark, counts), 0, 1, dominance=3)
        )
        == expected
    )


def test_splitting_oversized_lists_preserves_results(
    spark, counts, as_if_large, monkeypatch
):
    monkeypatch.setattr(spelling, "LIST_LETTERS", 60)
    with support.override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = collect_sorted(
            spelling_variants(make_word_occurrences(spark, counts), 0, 1, dominance=3)
        )
    assert actual == brute_force.spelling_variants(counts, 3)


def test_handles_thresholds_ties_chains_and_long_words(spark):
    long_word = "y" * 3_000
    counts = {
        "colored": 200,
        "coloured": 20,
        "colourred": 2,
        "coloureds": 3,
        "colores": 1,
    }
    counts |= {"marbles": 20, "warbles": 20, "garbles": 2, "arbles": 99, None: 5}
    counts |= {long_word: 20, long_word + "y": 2}
    assert collect_sorted(spelling_variants(make_word_occurrences(spark, counts))) == [
        ("colored", None, "colored", 200, 1, None),
        ("coloured", "colored", "colored", 20, 3, 200),
        ("coloureds", None, "coloureds", 3, 1, None),
        ("colourred", "coloured", "colored", 2, 1, 20),
        ("garbles", "marbles", "marbles", 2, 2, 20),
        ("marbles", None, "marbles", 20, 2, None),
        ("warbles", None, "warbles", 20, 2, None),
        (long_word, None, long_word, 20, 1, None),
        (long_word + "y", long_word, long_word, 2, 1, 20),
    ]


def test_extracts_words_from_edge_case_texts(spark):
    docs = [*enumerate(EDGE_CASE_TEXTS), (None, "Twice"), (None, "Twice")]
    occurrences = [
        (doc_id, word)
        for doc_id, text in docs
        for word in brute_force.tokenize(text, "[a-zÀ-ÿ]+")
    ]
    actual = Counter(
        collect_sorted(extract_word_occurrences(make_corpus(spark, docs), 4))
    )
    assert actual == Counter(
        (doc_id, word) for doc_id, word in occurrences if len(word) >= 4
    )


def test_empty_corpus_returns_no_variants(spark):
    assert (
        collect_sorted(
            spelling_variants(extract_word_occurrences(make_corpus(spark, [])))
        )
        == []
    )
