"""Tests that operators for large and skewed data match their naive equivalents."""

import random
import re
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from sluicebox.operators import item_cf, ordering, similarity, skew
from sluicebox.plans import feed, pay
from sluicebox.sources.scratch import materialize
from tests.support import get_executed_plan, collect_sorted, override_settings


@pytest.fixture
def facts(spark):
    """Return skewed rows: a third are duplicates with key 0, and some have null keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id"))
    return spark.range(0, 3000, 1, 24).select(key.alias("key"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, facts, how):
    lookup = spark.range(1500).selectExpr("id % 1000 AS key", "id AS value")
    salted = skew.lookup_join(facts, lookup, ["key"], how)
    assert collect_sorted(salted) == collect_sorted(facts.join(lookup, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_salting_spreads_duplicate_rows_across_partitions(spark, facts):
    joined = skew.lookup_join(facts, spark.range(3000).toDF("key"), ["key"])
    key_partitions = joined.select("key", spark_partition_id()).collect()
    assert len({partition for key, partition in key_partitions if key == 0}) == 3


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_created_by_expansion_is_salted(spark, how):
    def expand(df):
        return df.selectExpr("id", "explode(array(0L, id, NULL)) AS key")

    ids = spark.range(1, 600, 1, 6)
    lookup = spark.range(300).selectExpr("id AS key", "-id AS value")
    joined = skew.expanded_join(ids, expand, lookup, ["key"], how)
    assert collect_sorted(joined) == collect_sorted(
        expand(ids).join(lookup, "key", how)
    )
    key_partitions = joined.select("key", spark_partition_id()).collect()
    assert len({partition for key, partition in key_partitions if key == 0}) == 3


def test_lookup_is_broadcast_only_below_size_threshold(spark, facts):
    lookup = materialize(spark.range(5000).toDF("key"))
    assert "BroadcastHashJoin" in get_executed_plan(
        skew.lookup_join(facts, lookup, ["key"])
    )
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_executed_plan(
            skew.lookup_join(facts, lookup, ["key"])
        )


@pytest.mark.usefixtures("as_if_large")
def test_tiling_emits_each_pair_once_across_multiple_tasks(table):
    groups = {"large": range(40), "small": range(3), "single": range(1)}
    members = table(
        [(g, m) for g in groups for m in groups[g]], "team string, member int"
    )
    pairs = skew.tiled_pairs(members, ["team"], "member").withColumn(
        "task", spark_partition_id()
    )
    actual = collect_sorted(pairs)
    expected = sorted((g, *pair) for g in groups for pair in combinations(groups[g], 2))
    assert [row[:3] for row in actual] == expected
    assert len({row[3] for row in actual if row[0] == "large"}) == 3


@pytest.mark.usefixtures("as_if_large")
def test_all_large_groups_are_tiled_beyond_max_listed_keys(spark):
    num_teams = 3 * skew.MAX_LISTED_KEYS
    members = spark.range(num_teams * 20).selectExpr(
        f"id % {num_teams} AS team", "id AS member"
    )
    hot_keys = skew.HotKeys(
        skew.estimate_key_sizes(members, ["team"], 1), ["team"], fans_out=True
    )
    assert collect_sorted(
        hot_keys.with_splits(members).select("_splits").distinct()
    ) == [(3,)]
    pairs = collect_sorted(skew.tiled_pairs(members, ["team"], "member"))
    assert len(pairs) == len(set(pairs)) == num_teams * 190


@pytest.mark.usefixtures("as_if_large")
def test_positions_and_running_totals_span_range_partitions(table):
    values = random.Random(1).sample(range(1000), 200)
    df = table([(value, value % 7 == 0) for value in values], "value int, rare boolean")
    ordered = sorted(values)
    indexed = ordering.dense_index(df, "value")
    assert collect_sorted(indexed.select("idx", "value")) == list(enumerate(ordered))
    totals = ordering.with_running_totals(df, ["value"], {"total": col("value")})
    assert collect_sorted(totals.select("value", "total")) == list(
        zip(ordered, accumulate(ordered))
    )
    grouped = ordering.with_group_position(df, ["rare"], [desc("value")]).filter(
        "NOT rare"
    )
    common = [value for value in reversed(ordered) if value % 7]
    assert collect_sorted(grouped.select("pos", "value")) == list(
        enumerate(common, start=1)
    )


def test_with_position_handles_empty_input(table):
    assert (
        collect_sorted(ordering.with_position(table([], "value int"), ["value"])) == []
    )


def test_top_k_applies_partial_limit_before_shuffle(facts):
    top_rows = ordering.top_k(
        facts.withColumn("odd", col("key") % 2), [desc("key")], 2, ["odd"]
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_rows)


def test_large_top_k_limits_each_partition_first(spark):
    values = spark.range(0, 9000, 1, 3).selectExpr(
        "id", "IF(id % 90 = 0, 'rare', NULL) AS kind"
    )
    top_rows = ordering.top_k(values, [desc("id")], 1500, ["kind"])
    common = [value for value in reversed(range(9000)) if value % 90][:1500]
    assert collect_sorted(top_rows.filter("kind IS NULL").select("pos", "id")) == list(
        enumerate(common, start=1)
    )
    assert top_rows.columns == ["id", "kind", "pos"] and top_rows.count() == 1600
    assert re.search(r"hashpartitioning\(kind#\d+, _part#", get_executed_plan(top_rows))


@pytest.mark.parametrize(
    "periods", [[5], [-3, -2, 0, 1, 4, 12, 13, 500], list(range(8)), []]
)
def test_cumulative_merge_covers_each_earlier_period_once(table, periods):
    def sum_flags(df, keys):
        return df.groupBy(*keys).agg(F.sum("flag").alias("flag"))

    flags = [1 << index for index in range(len(periods))]
    summaries = table(list(zip(periods, flags)), "period bigint, flag bigint")
    merged = ordering.cumulative_merge(summaries, "period", sum_flags)
    assert collect_sorted(merged) == list(zip(periods, accumulate(flags)))


@pytest.mark.usefixtures("as_if_large")
def test_mismatched_join_key_types_raise_type_error(spark, facts):
    with pytest.raises(TypeError, match="same types"):
        skew.lookup_join(facts, spark.range(5).selectExpr("int(id) AS key"), ["key"])


def test_hot_business_pair_triggers_adaptive_skew_join(spark, table):
    users = spark.range(0, 20_000, 1, 8)
    ratings = materialize(
        users.selectExpr("id AS user_id", "-1L AS business_id", "4D AS stars")
    )
    neighbours = materialize(table([(-2, -1, 9, 0.5)], item_cf.NEIGHBOURS.schema))
    model = item_cf.ItemModel(
        ratings, neighbours, table([], item_cf.OWNERS.schema), 4.0, 1
    )
    requests = users.selectExpr(
        "'warm' AS pair_kind",
        "struct(id AS idx, 1 AS ratings) AS user",
        "struct(id % 1 - 2 AS idx) AS business",
    )
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with override_settings(spark, overrides):
        assert "skew=true" in get_executed_plan(item_cf.expand_history(model, requests))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (pay.respondents_by_country, "struct<country:string,salary:string>"),
        (feed.top_hashtags, "struct<hashtags:array<string>>"),
    ],
)
def test_plan_uses_pruning_pushdown_and_partial_aggregation(
    spark, small_dir, query, columns
):
    plan = get_executed_plan(query(spark, small_dir))
    assert f"ReadSchema: {columns}" in plan and "PushedFilters: [IsNotNull" in plan
    assert "partial_count" in plan and plan.count("Exchange") == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("wanted", [None, "marked"])
def test_gathered_pairs_match_default_and_group_without_shuffle(spark, wanted):
    team = "CASE WHEN id < 30 THEN 0 WHEN id < 57 THEN id DIV 4 END AS team"
    members = spark.range(60).selectExpr(
        team, "id % 30 AS member", "id % 3 = 0 AS marked"
    )
    gathered = skew.tiled_pairs(
        members, ["team"], "member", wanted=wanted, gathered=True
    )
    assert collect_sorted(gathered) == collect_sorted(
        skew.tiled_pairs(members, ["team"], "member", wanted=wanted)
    )
    plan = get_executed_plan(gathered.groupBy("member_a", "member_b").count())
    assert not re.search(r"hashpartitioning\(member_a#\w+, member_b#", plan)


def test_long_history_user_does_not_reshuffle_model(spark, table):
    ids = spark.range(0, 40_000, 1, 1)
    ratings = materialize(
        ids.selectExpr("id AS user_id", "id AS business_id", "4D AS stars")
    )
    neighbours = ids.selectExpr(
        "id + 1 business_id", "id neighbour_id", "2 co_raters", "1D similarity"
    )
    owners = table([], item_cf.OWNERS.schema)
    max_history = similarity.LONG_HISTORY + 1
    model = item_cf.ItemModel(
        ratings, materialize(neighbours), owners, 4.0, max_history
    )
    requests = ids.selectExpr(
        "'warm' AS pair_kind",
        f"struct(id AS idx, IF(id = 0, {max_history}, 1) AS ratings) AS user",
        "struct(id + 1 AS idx) AS business",
    )
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        actual = item_cf.expand_history(model, materialize(requests))
        # Only the two joins for short-history users shuffle their inputs.
        assert get_executed_plan(actual).count("Exchange hashpartitioning") == 4
        assert actual.count() == 40_000


def test_long_history_users_expand_shorter_of_history_and_neighbours(
    spark, table, monkeypatch
):
    expanded_counts = []
    original_join = item_cf.expanded_join

    def counting_join(requests, expand, *args):
        expanded_counts.append(expand(requests).count())
        return original_join(requests, expand, *args)

    monkeypatch.setattr(item_cf, "expanded_join", counting_join)
    monkeypatch.setattr(similarity, "LONG_HISTORY", 12)
    ratings = spark.range(600).selectExpr(
        "id DIV 20 user_id", "id % 20 business_id", "4D stars"
    )
    degrees = {-1: 5000, -2: 20, -3: 3, -4: 0}
    rows = [
        (business, other, 2, 0.5)
        for business in degrees
        for other in range(degrees[business])
    ]
    neighbours = materialize(table(rows, item_cf.NEIGHBOURS.schema))
    model = item_cf.ItemModel(
        ratings, neighbours, table([], item_cf.OWNERS.schema), 4.0, 20
    )
    requested = [(user, business) for user in range(30) for business in degrees]
    requests = table(requested, "u bigint, b bigint").selectExpr(
        "'warm' AS pair_kind",
        "struct(u AS idx, 20 AS ratings) user",
        "struct(b AS idx) business",
    )
    actual = item_cf.expand_history(model, requests).select("user_id", *item_cf.LINK)
    assert collect_sorted(actual) == sorted(
        (u, b, n) for u, b in requested for n in range(min(degrees[b], 20))
    )
    assert sum(expanded_counts) == 30 * (20 + 20 + 3)
