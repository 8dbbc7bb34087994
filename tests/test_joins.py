"""Tests for skewed joins and connected components."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    floor,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from newsflow.operators import joins
from newsflow.operators.graph import connected_components
from newsflow.session import session_settings
from tests.comparison import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    collect_rows,
)
from tests.samples import make_df

BROADCAST_LIMIT_BYTES = 1000


@pytest.fixture
def low_limit(spark):
    settings = {
        joins.BROADCAST_LIMIT_SETTING: str(BROADCAST_LIMIT_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


def test_broadcasts_only_hot_keys_when_lookup_exceeds_limit(
    spark, low_limit, monkeypatch
):
    original_broadcast = broadcast
    broadcast_dfs = []
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    keys = (
        ["7"] * 1000 + ["absent"] * 500 + [None] * 500 + [str(i) for i in range(1000)]
    )
    facts_df = make_df(
        spark, [{"key": key, "n": n} for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_df = spark.range(900).select(col("id").cast("string").alias("key"), "id")

    assert_same_rows(
        collect_rows(joins.join_lookup(facts_df, lookup_df, ["key"])),
        collect_rows(facts_df.join(lookup_df, "key", "left")),
    )
    assert {key for df in broadcast_dfs for key in collect_column(df, "key")} == {
        "7",
        "absent",
        None,
    }


def test_remaining_broadcast_capacity_is_used_for_next_most_frequent_keys(
    spark, low_limit, monkeypatch
):
    original_broadcast = broadcast
    broadcast_dfs = []
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    key_counts = [5000, *[50] * 10, *[5] * 10, *[1] * 500, 0]
    lookup_df = make_df(
        spark,
        [{"key": key, "uses": n} for key, n in enumerate(key_counts)],
        "key bigint, uses int",
    )
    facts_df = lookup_df.selectExpr("explode(array_repeat(key, uses)) AS key")

    joined_df = joins.join_lookup(facts_df, lookup_df, ["key"], uses=col("uses"))
    assert_same_rows(
        collect_rows(joined_df), collect_rows(facts_df.join(lookup_df, "key"))
    )
    assert {key for df in broadcast_dfs for key in collect_column(df, "key")} == set(
        range(11)
    )


@pytest.mark.parametrize("rows, is_broadcast", [(10, True), (100, False)])
def test_salted_join_matches_inner_join_with_duplicate_keys(
    spark, low_limit, rows, is_broadcast
):
    keys = [1] * 100 + [-1, None, *range(60)]
    facts_df = make_df(
        spark,
        [{"key": key, "n": n or None} for n, key in enumerate(keys)] * 2,
        "key bigint, n int",
    )
    lookup_df = spark.range(rows).select(
        nullif(floor(col("id") / 2), lit(0)).alias("key"), "id"
    )

    joined_df = joins.join_salted(facts_df, lookup_df, ["key"], spread_by=["n"])
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert_same_rows(
        collect_rows(joined_df), collect_rows(facts_df.join(lookup_df, "key"))
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, low_limit):
    facts_df = spark.range(3000).withColumn(
        "key", when(col("id") < 2000, 7).otherwise(col("id"))
    )
    lookup_df = spark.range(3000).select(col("id").alias("key"))
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = joins.join_salted(facts_df, lookup_df, ["key"], spread_by=["id"])
        partition_sizes = collect_column(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 500


@pytest.mark.parametrize("rows, is_broadcast", [(10, True), (100, False)])
def test_join_results_broadcasts_only_within_limit(
    spark, low_limit, rows, is_broadcast
):
    joined_df = joins.join_results(
        spark.range(rows), spark.range(rows).groupBy("id").count(), "id", rows
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == rows


def test_bitmap_collisions_never_classify_duplicate_keys_as_unique(spark, low_limit):
    keys = [None, None, *range(3000), *range(300)]
    df = make_df(spark, [{"key": key} for key in keys], "key bigint")
    unique_rows, possible_duplicates = (
        collect_rows(split_df) for split_df in joins.split_by_key_uniqueness(df, "key")
    )
    assert_same_rows(unique_rows + possible_duplicates, collect_rows(df))
    assert len(unique_rows) > 1500
    assert all(row["key"] >= 300 for row in unique_rows)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *((n, n + 1) for n in range(500)),
        *((-1, -n) for n in range(1, 500)),
        *((rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)),
    ]
    expected: list[set[int]] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]

    components_df = connected_components(
        make_df(spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint")
    )
    groups = collect_column(
        components_df.groupBy("component").agg(collect_list("node").alias("nodes")),
        "nodes",
    )
    assert sorted(map(sorted, groups)) == sorted(map(sorted, expected))
