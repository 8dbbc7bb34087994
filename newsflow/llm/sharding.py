"""Sharding by consistent hashing with bounded loads.

Keys and the shards' virtual nodes are hashed onto a ring. Each row is assigned to the first virtual node clockwise
whose shard has capacity. This guarantees balance, and adding a shard moves little more than that shard's share of rows.
See Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads" (SODA 2018).

The ring has a fixed number of positions. Spark counts the rows per position, the driver plans placements from those
counts, and the plan is joined back to the rows. Planning cost depends on the ring size, not the data volume.
"""

import math
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    from_json,
    get,
    lit,
    pmod,
    raise_error,
    row_number,
    struct,
    to_json,
    xxhash64,
)

RING_POSITIONS = 2**16
ROWS_PER_CELL = 2_000_000


class _Bucket(NamedTuple):
    """Rows ranked by a single task: one ring position, or one salt value (``lane``) of a skewed position."""

    position: int
    lane: int
    n_rows: int


class _Placement(NamedTuple):
    """Maps rows ``[first, stop)`` of a bucket to consecutive slots of a shard, starting at ``first_slot``."""

    position: int
    lane: int
    first: int
    stop: int
    shard: int
    first_slot: int


@dataclass(frozen=True)
class HashRing:
    """A hash ring of ``n_shards`` shards, each capped at ``1 + slack`` times the average row count.

    With zero slack, row counts differ by at most one. With more, fewer rows move when the data or the ring changes.
    """

    n_shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.n_shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs a shard and a virtual node, and its slack can't be negative."
            )

    def nodes(self) -> list[tuple[int, int]]:
        """Return the ``(position, shard)`` of each virtual node in clockwise order."""
        node_hashes = sorted(
            (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()), shard)
            for shard in range(self.n_shards)
            for node in range(self.virtual_nodes)
        )
        return [
            (node_hash * RING_POSITIONS >> 64, shard)
            for node_hash, shard in node_hashes
        ]

    def capacities(self, n_rows: int) -> list[int]:
        if self.slack:
            return [
                math.ceil((1 + self.slack) * n_rows / self.n_shards)
            ] * self.n_shards
        base_capacity, remainder = divmod(n_rows, self.n_shards)
        return [base_capacity + (shard < remainder) for shard in range(self.n_shards)]


def assign_shards(
    df: DataFrame,
    ring: HashRing,
    key: Sequence[str] = ("doc_id",),
    cell_rows: int = ROWS_PER_CELL,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a contiguous, zero-based index within the shard), replacing any such columns.

    The result is independent of row order and partitioning. Rows with the same ``key``, including null, hash to the
    same position and may overflow into several shards like any other rows. Duplicate rows each get their own slot.
    Positions with more than ``cell_rows`` rows are salted to spread hot keys across tasks.
    ``df`` is scanned twice, and the job fails if the second scan returns a row that has no planned placement.
    """
    # Spark can't hash map columns, so fall back to hashing the row as JSON.
    row_hash = xxhash64(
        to_json(struct("*")) if "map<" in df.schema.simpleString() else struct("*")
    )
    bucketed_df = df.select(
        struct("*").alias("row"),
        pmod(xxhash64(*key), lit(RING_POSITIONS)).alias("position"),
        row_hash.alias("content"),
        lit(0).cast("bigint").alias("lane"),
    )
    buckets = _count_bucket_rows(bucketed_df)
    if salt_counts := {
        b.position: math.ceil(b.n_rows / cell_rows)
        for b in buckets
        if b.n_rows > cell_rows
    }:
        bucketed_df = bucketed_df.withColumn(
            "lane", pmod("content", _salt_count_at_position(salt_counts))
        )
        buckets = _count_bucket_rows(bucketed_df)

    columns = list(zip(*_plan_placements(ring, buckets))) or [[]] * len(
        _Placement._fields
    )
    table = pa.table(
        [pa.array(column, pa.int64()) for column in columns],
        names=list(_Placement._fields),
    )
    rank = (
        row_number().over(Window.partitionBy("position", "lane").orderBy("content")) - 1
    )
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    # Small enough to broadcast: one placement per bucket, plus at most one per shard.
    placements_df = broadcast(df.sparkSession.createDataFrame(table)).alias("cell")
    join_condition = expr(
        "own.position = cell.position AND own.lane = cell.lane AND rank >= first AND rank < stop"
    )
    shard = coalesce(
        col("shard"), raise_error("The rows changed while they were being sharded.")
    )
    return (
        bucketed_df.withColumn("rank", rank)
        .alias("own")
        .join(placements_df, join_condition, "left")
        .select(
            *(col("row")[name].alias(name) for name in passthrough_columns),
            shard.cast("int").alias("shard"),
            (col("first_slot") + col("rank") - col("first")).alias("slot"),
        )
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write sharded rows as Parquet to a new directory, partitioned as ``shard=<n>/part=<m>`` and sorted by slot."""
    if "part" in map(str.lower, sharded_df.columns):
        raise ValueError("The column name 'part' is needed for the folders.")
    parts_df = sharded_df.withColumn(
        "part", floor(col("slot") / rows_per_file)
    ).repartition("shard", "part")
    parts_df.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def _count_bucket_rows(bucketed_df: DataFrame) -> list[_Bucket]:
    counts = bucketed_df.groupBy("position", "lane").count().toArrow()
    return sorted(map(_Bucket, *(column.to_pylist() for column in counts.columns)))


def _salt_count_at_position(salt_counts: dict[int, int]) -> Column:
    counts_by_position = [
        salt_counts.get(position, 1) for position in range(RING_POSITIONS)
    ]
    return get(
        from_json(lit(str(counts_by_position)), "array<bigint>"),
        col("position").cast("int"),
    )


def _plan_placements(ring: HashRing, buckets: list[_Bucket]) -> Iterator[_Placement]:
    """Assign all rows to shards. To limit movement, every bucket tries its primary node before overflow is placed."""
    positions, shards = zip(*ring.nodes())
    capacities = ring.capacities(sum(bucket.n_rows for bucket in buckets))
    loads = [0] * ring.n_shards
    queue = deque(
        (bucket, 0, bisect_left(positions, bucket.position)) for bucket in buckets
    )
    while queue:
        bucket, start, node_idx = queue.popleft()
        shard = shards[node_idx % len(shards)]
        stop = min(bucket.n_rows, start + capacities[shard] - loads[shard])
        if stop > start:
            yield _Placement(
                bucket.position, bucket.lane, start, stop, shard, loads[shard]
            )
            loads[shard] += stop - start
        if stop < bucket.n_rows:
            queue.append((bucket, stop, node_idx + 1))
