"""Tests for the storage layout of review baskets."""

import pytest

from sluicebox.jobs import itemsets
from sluicebox.sources.store import Store
from tests.support import collect_sorted


@pytest.mark.usefixtures("as_if_large")
def test_only_oversized_reviews_are_stored_in_chunks(spark, tmp_path):
    review_expr = "IF(id < 100, 'long', string(id DIV 10)) AS review"
    pairs_df = spark.range(150).selectExpr(review_expr, "string(id) AS word")
    store = Store(spark, tmp_path)
    itemsets.store_itemsets(pairs_df.union(pairs_df), store)
    baskets = collect_sorted(store.read(itemsets.BASKETS))
    assert sorted(
        (review, word) for review, words in baskets for word in words
    ) == collect_sorted(pairs_df)
    assert [review for review, _ in baskets if review != "long"] == [
        "10",
        "11",
        "12",
        "13",
        "14",
    ]
    assert max(len(words) for _, words in baskets) <= 20
