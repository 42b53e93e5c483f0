"""Tests comparing each frequent itemset mining strategy with a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sluicebox import cli
from sluicebox.jobs import itemsets as jobs
from sluicebox.operators import itemsets, support
from sluicebox.operators.baskets import RelativeSupport
from sluicebox.plans import itemsets as queries
from sluicebox.sources.store import Store
from sluicebox.sources.tables import BASKET_PAIRS, LINES
from tests.awkward import write_table
from tests.support import collect_sorted, read_report_text

BASKET_SCHEMA = "review int, words array<string>"


def brute_force_itemsets(
    baskets: list, min_support: int, max_size: int = 99
) -> list[tuple]:
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, min(len(basket), max_size) + 1)
        for subset in combinations(sorted(basket), size)
    )
    return sorted(
        (list(words), count) for words, count in counts.items() if count >= min_support
    )


@pytest.fixture(scope="module")
def baskets() -> list[list[str]]:
    rng = random.Random(3)
    words = ["10", "2", "Z", "a", "", "\uff5e", "\U0001f600", "b", "c"]
    return [rng.sample(words, rng.randint(0, 7)) for _ in range(150)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.sampled_from("abcdefg"))), st.integers(1, 4), st.integers(1, 8)
)
def test_mine_chunk_matches_brute_force(chunk, min_support, max_size):
    basket_array = pa.array([list(basket) for basket in chunk], pa.list_(pa.string()))
    expected = [
        words for words, _ in brute_force_itemsets(chunk, min_support, max_size)
    ]
    assert sorted(itemsets.mine_chunk(basket_array, min_support, max_size)) == expected


@pytest.mark.parametrize("chunk_words", [10_000, 60])
def test_result_is_independent_of_chunk_count(table, baskets, monkeypatch, chunk_words):
    monkeypatch.setattr(itemsets, "MAX_CHUNK_WORDS", chunk_words)
    actual_df = itemsets.frequent_itemsets(
        table(list(enumerate(baskets)), BASKET_SCHEMA), 12
    )
    assert collect_sorted(actual_df) == brute_force_itemsets(baskets, 12)


@pytest.mark.usefixtures("as_if_large")
def test_mining_falls_back_to_joins_above_broadcast_limit(table, baskets, monkeypatch):
    monkeypatch.setattr(support, "MAX_BROADCAST_SETS", 10)
    expected = brute_force_itemsets(baskets, 14)
    assert max(len(words) for words, _ in expected) == 4
    actual_df = itemsets.frequent_itemsets(
        table(list(enumerate(baskets)), BASKET_SCHEMA), 14
    )
    assert collect_sorted(actual_df) == expected


def test_duplicate_long_baskets_do_not_cause_candidate_explosion(table, monkeypatch):
    # Nine copies are below the global minimum support, but all 2^60 subsets are frequent in some chunk.
    monkeypatch.setattr(itemsets, "MAX_CHUNK_WORDS", 300)
    monkeypatch.setattr(support, "MAX_BROADCAST_SETS", 5000)
    long_basket = [f"w{i}" for i in range(60)]
    actual_df = itemsets.frequent_itemsets(
        table(list(enumerate([long_basket] * 9 + [long_basket[:2]])), BASKET_SCHEMA), 10
    )
    assert collect_sorted(actual_df) == [(["w0"], 10), (["w0", "w1"], 10), (["w1"], 10)]


@pytest.mark.parametrize("limit", [100, 1])
def test_bitmap_and_join_support_counts_match(table, baskets, monkeypatch, limit):
    monkeypatch.setattr(support, "MAX_BROADCAST_SETS", limit)
    monkeypatch.setattr(support, "BASKETS_PER_BITMAP", 70)
    candidates = [[], [""], ["a", "b"], ["absent", "a"], ["10", "2", "Z", "c"]]
    expected = [
        (words, group, count)
        for words in candidates
        for group in (0, 1)
        if (count := sum(set(words) <= set(basket) for basket in baskets[group::2]))
    ]
    baskets_df = table(list(enumerate(baskets)), BASKET_SCHEMA).coalesce(1)
    candidates_df = table([(words,) for words in candidates], "words array<string>")
    assert collect_sorted(
        support.count_support(baskets_df, candidates_df, col("review") % 2)
    ) == sorted(expected)


def test_baskets_are_pruned_before_candidate_join(table):
    words_by_basket = {
        1: ["rare", "often", *(f"idle{i}" for i in range(50))],
        2: ["often"],
        3: ["often", "x"],
    }
    entries_df = table(
        [(n, word) for n in words_by_basket for word in words_by_basket[n]],
        "basket int, word string",
    )
    candidates_df = table(
        [(["often", "rare"],), (["absent", "x"],)], "words array<string>"
    )
    anchored_df, pruned_baskets_df = support.anchor_by_rarest_word(
        entries_df, candidates_df
    )
    assert collect_sorted(anchored_df) == [
        (["absent", "x"], "absent"),
        (["often", "rare"], "rare"),
    ]
    assert collect_sorted(pruned_baskets_df) == [(1, "rare", ["rare", "often"])]


def test_skips_chunk_mining_when_all_itemsets_are_locally_frequent(
    table, baskets, monkeypatch
):
    monkeypatch.setattr(itemsets, "MAX_CHUNK_WORDS", 10)
    monkeypatch.setattr(itemsets, "mine_chunk", None)
    actual_df = itemsets.frequent_itemsets(
        table(list(enumerate(baskets)), BASKET_SCHEMA), 30
    )
    assert collect_sorted(actual_df) == brute_force_itemsets(baskets, 30)


def test_support_thresholds_are_exact_and_inclusive(table):
    assert [RelativeSupport(7, 1).of(n) for n in (0, 100, 101)] == [1, 7, 8]
    pairs_df = table(
        [(str(i), "x" if i < 7 else str(i)) for i in range(100)] * 2, BASKET_PAIRS
    )
    assert collect_sorted(jobs.mine_frequent_itemsets(pairs_df, 7)) == [(["x"], 7)]
    assert (
        collect_sorted(jobs.mine_frequent_itemsets(pairs_df, 8))
        == collect_sorted(jobs.mine_frequent_itemsets(pairs_df, 500))
        == []
    )
    with pytest.raises(ValueError, match="at least 1"):
        jobs.mine_frequent_itemsets(pairs_df, 0)


def test_report_has_one_line_per_itemset_size(spark, tmp_path):
    reviews = enumerate(["abc", "cbaa", "ab", "ad", "c"])
    (tmp_path / "in.txt").write_text(
        "".join(f"{i},{w}\n" for i, words in reviews for w in words)
    )
    cli.main(["itemsets", str(tmp_path / "in.txt"), "2", str(tmp_path / "out")], spark)
    expected = "(a), (b), (c)\n\n(a, b), (a, c), (b, c)\n\n(a, b, c)\n\n"
    assert read_report_text(tmp_path / "out") == expected


def test_refresh_is_idempotent(spark, table, tmp_path):
    store = Store(spark, str(tmp_path))
    min_support = RelativeSupport(50, 1)
    jobs.store_itemsets(
        table([("1", "a"), ("2", "b")], BASKET_PAIRS), store, min_support
    )
    lines_df = table(
        [(i, "f", x) for i, x in enumerate(["2,b", "2,c", "3,c", "3,b", "3"])], LINES
    )
    assert collect_sorted(jobs.refresh_itemsets(lines_df, store, min_support)) == [
        (["a"], 1, 1, "lost"),
        (["b"], 1, 2, "kept"),
        (["b", "c"], 0, 2, "gained"),
        (["c"], 0, 2, "gained"),
    ]
    snapshot = [
        collect_sorted(store.read(spec)) for spec in (jobs.BASKETS, jobs.FREQUENT_SETS)
    ]
    assert {
        row[-1]
        for row in collect_sorted(jobs.refresh_itemsets(lines_df, store, min_support))
    } == {"kept"}
    assert [
        collect_sorted(store.read(spec)) for spec in (jobs.BASKETS, jobs.FREQUENT_SETS)
    ] == snapshot


def test_sampled_support_estimates_are_within_25_percent(spark, tmp_path):
    rng = random.Random(5)
    word_probs = {"the": 1.0, "a": 0.3, "b": 0.1, "c": 0.045, "d": 0.014, "e": 0.007}
    baskets = [
        [w for w, prob in word_probs.items() if rng.random() < prob]
        for _ in range(200_000)
    ]
    write_table(
        tmp_path,
        "review_words",
        [(str(i), w) for i, b in enumerate(baskets) for w in b],
    )
    exact_support = {
        tuple(words): count for words, count in brute_force_itemsets(baskets, 1)
    }

    actual = queries.frequent_itemsets_approx(spark, str(tmp_path)).collect()
    estimates = {tuple(row.words): row.estimated_support for row in actual}
    assert {row.threshold for row in actual} == {2000}
    assert {words for words in exact_support if exact_support[words] >= 2500} <= set(
        estimates
    )
    assert all(
        exact_support[words] >= 1500 and estimates[words] >= 2000 for words in estimates
    )
    assert estimates == pytest.approx(
        {words: exact_support[words] for words in estimates}, rel=0.25
    )
    assert any(estimates[words] != exact_support[words] for words in estimates)


def test_itemsets_are_collected_only_within_broadcast_byte_limit(table, monkeypatch):
    candidates = [["a", "b"], [], None, ["long" * 1000]]
    candidates_df = table([(words,) for words in candidates], "words array<string>")
    assert support.collect_if_broadcastable(candidates_df).to_pylist() == candidates
    collected = []
    original_to_arrow = type(candidates_df).toArrow
    monkeypatch.setattr(
        type(candidates_df),
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    monkeypatch.setattr(support, "MAX_BROADCAST_BYTES", 1000)
    assert support.collect_if_broadcastable(candidates_df) is None
    assert 0 < sum(arrow_table.nbytes for arrow_table in collected) < 1000
