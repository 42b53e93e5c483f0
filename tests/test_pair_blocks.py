"""Tests that block-wise pairing of businesses finds the same neighbours with far less shuffle."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from sluicebox.operators import pair_blocks, similarity
from sluicebox.operators.matrix import build_rating_matrix
from sluicebox.sources.tables import RATINGS
from tests import plain
from tests.support import collect_sorted


@pytest.fixture
def in_blocks(monkeypatch):
    monkeypatch.setattr(pair_blocks, "MIN_PAIRS", 0)
    monkeypatch.setattr(pair_blocks, "PAIRS_PER_BLOCK", 400)
    monkeypatch.setattr(
        similarity, "_pair_sums", lambda *_: pytest.fail("not paired in blocks")
    )


def test_ratings_are_shuffled_compactly_at_most_once_per_block(spark):
    ratings_df = spark.range(20_000).selectExpr(
        "id DIV 100 AS user_id",
        "id * 7919 % 1009 AS business",
        "double(pmod(hash(id), 5)) AS stars",
        *["0L AS mask", "true AS wanted", "false AS hot"],
    )
    messages_df = pair_blocks.build_block_messages(
        ratings_df, spark.range(200).selectExpr("id user_id", "100 rows"), 4
    )
    payload_size = sum(
        length(name) for name, dtype in messages_df.dtypes if dtype == "binary"
    )
    num_copies, total_bytes = messages_df.agg(
        F.sum("ratings"), F.sum(payload_size)
    ).first()
    # For comparison, self-joining these ratings would produce 990,000 pairs.
    assert 20_000 <= num_copies <= 3 * 20_000 and total_bytes < 4 * num_copies


@pytest.mark.usefixtures("as_if_large", "in_blocks")
@pytest.mark.parametrize(
    ("long_history", "held", "step"), [(1000, 10**6, 1), (12, 10**6, 3), (1000, 150, 2)]
)
def test_blockwise_neighbours_match_reference_model(
    table, monkeypatch, long_history, held, step
):
    monkeypatch.setattr(similarity, "LONG_HISTORY", long_history)
    monkeypatch.setattr(pair_blocks, "MAX_HELD_RATINGS", held)
    rng = random.Random(8)
    pairs = {(f"u{u}", b) for u in range(60) for b in rng.sample(range(50), 1 + u % 9)}
    pairs |= {(f"u{u}", b) for b in (0, 24, 49) for u in rng.sample(range(60), 35)}
    pairs |= {(f"long{u}", 22 * u + b) for u in range(2) for b in range(28)}
    train = [
        (u, f"b{b:02}", rng.choice([1.0, 2.0, 10 / 3, 4.0, 5.0]))
        for u, b in sorted(pairs)
    ]
    requested_df = (
        table([(b,) for b in range(0, 50, step)], "business_id bigint")
        if step > 1
        else None
    )
    actual = collect_sorted(
        similarity.positive_neighbours(
            build_rating_matrix(table(train, RATINGS)), requested_df
        )
    )
    similarities = [((f"b{a:02}", f"b{b:02}"), r) for a, b, _, r in actual if a != b]
    expected = {
        (a, b): r
        for (a, b), r in plain.ItemModel(train).neighbours().items()
        if a != b and not (int(a[1:]) % step and int(b[1:]) % step)
    }
    assert len(similarities) == len(expected) and dict(similarities) == pytest.approx(
        expected
    )


@pytest.mark.usefixtures("in_blocks")
def test_block_sums_are_recomputed_on_overflow_or_cancellation(table):
    stars = {"a": [-1e308, 0, 1e308], "b": [1, 3, 2], "c": [4, 4.000001, 4.000002]}
    train = [
        (f"u{u}", b, float(rating)) for b in stars for u, rating in enumerate(stars[b])
    ]
    actual = collect_sorted(
        similarity.positive_neighbours(build_rating_matrix(table(train, RATINGS)))
    )
    expected = {(0, 1): 0.5, (0, 2): 1.0, (1, 2): 0.5}
    assert {(a, b): r for a, b, _, r in actual if a < b} == pytest.approx(expected)


def test_bytes_per_rating_copy_stay_low_with_many_blocks(spark):
    business_expr = "pmod(xxhash64(id), 1000000)"
    ratings_df = spark.range(30_000).selectExpr(
        "id DIV 100 AS user_id",
        f"{business_expr} AS business",
        "pmod(hash(id), 5) / 3D AS stars",
        f"IF({business_expr} % 3 = 0, shiftleft(1L, pmod(hash({business_expr}), 64)), 0L) AS mask",
        *["true AS wanted", "false AS hot"],
    )
    messages_df = pair_blocks.build_block_messages(
        ratings_df, spark.range(300).selectExpr("id user_id", "100 rows"), 64
    )
    payload_size = sum(
        length(name) for name, dtype in messages_df.dtypes if dtype == "binary"
    )
    num_copies, total_bytes = messages_df.agg(
        F.sum("ratings"), F.sum(payload_size)
    ).first()
    assert num_copies > 20 * 30_000 and total_bytes < 3 * num_copies
