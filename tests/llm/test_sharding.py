"""Test hash ring invariants: bounded load, contiguous slots, overflow only from full shards, and few reassignments."""

from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit, pmod, xxhash64

from newsflow.llm.sharding import RING_POSITIONS, HashRing, assign_shards, write_shards
from tests.comparison import collect_column, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, count_row_values


def make_doc_ids_df(spark, n_rows, n_partitions=4):
    return spark.range(n_rows, numPartitions=n_partitions).toDF("doc_id")


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )


@pytest.mark.parametrize("n_rows", [0, 1, 15, 5003])
def test_shard_row_counts_differ_by_at_most_one(spark, n_rows):
    rows = collect_rows(
        assign_shards(make_doc_ids_df(spark, n_rows), HashRing(16)), "doc_id"
    )
    assert [row["doc_id"] for row in rows] == list(range(n_rows))
    assert_balanced_and_contiguous(rows, 16)


def test_clockwise_probing_skips_only_full_shards(spark):
    ring = HashRing(8, virtual_nodes=4, slack=0.1)
    positions_df = make_doc_ids_df(spark, 4000).withColumn(
        "position", pmod(xxhash64("doc_id"), lit(RING_POSITIONS))
    )
    rows = collect_rows(assign_shards(positions_df, ring))
    shard_counts, (positions, shards) = Counter(row["shard"] for row in rows), zip(
        *ring.nodes()
    )
    capacity = ring.capacities(4000)[0]
    overflow_count = 0
    assert max(shard_counts.values()) == capacity
    for row in rows:
        probe_order = (shards * 2)[bisect_left(positions, row["position"]) :]
        assert all(
            shard_counts[shard] == capacity
            for shard in probe_order[: probe_order.index(row["shard"])]
        )
        overflow_count += probe_order[0] != row["shard"]
    assert overflow_count


def test_adding_shard_reassigns_few_rows_and_repartitioning_reassigns_none(spark):
    baseline, repartitioned, resharded = (
        collect_column(
            assign_shards(
                make_doc_ids_df(spark, 20_000, n_partitions), HashRing(n_shards)
            ),
            "shard",
            "doc_id",
        )
        for n_shards, n_partitions in [(16, 4), (16, 7), (17, 4)]
    )
    assert baseline == repartitioned
    assert sum(old != new for old, new in zip(baseline, resharded)) < 2 * 20_000 / 17


@pytest.mark.parametrize("key", ["doc_id", "text"])
def test_hot_keys_nulls_and_duplicates_are_evenly_distributed(spark, key):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, str(i)) for i in range(300)],
        *[(1, "same")] * 200,
    ]
    documents_df = make_documents_df(spark, rows).withColumn(
        "Shard", create_map(lit("old"), lit(1))
    )
    sharded_df = assign_shards(documents_df, HashRing(16), key=[key], cell_rows=50)
    assert sharded_df.columns == [*documents_df.columns[:-1], "shard", "slot"]
    assert count_row_values(sharded_df, "doc_id", "text") == Counter(rows)
    assert_balanced_and_contiguous(collect_rows(sharded_df), 16)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_doc_ids_df(spark, 100), HashRing(2)),
        f"{tmp_path}/shards",
        rows_per_file=30,
    )
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/shards/shard=1/part=1"), "slot"
    ) == list(range(30, 50))
    assert spark.read.parquet(f"{tmp_path}/shards").count() == 100
