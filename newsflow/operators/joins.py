"""Join strategies for skewed keys."""

import logging
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from newsflow.scratch import materialize

logger = logging.getLogger(__name__)

BROADCAST_LIMIT_SETTING = "spark.newsflow.broadcast.maxBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 24
_BITMAP_CELL_BYTES = 64
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    uses: Column | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Left-join ``facts`` to a ``lookup`` table with unique keys, handling any table size and key skew.

    The lookup table's size is estimated first, so it should be materialized or cheap to compute; a known ``max_rows``
    can avoid that scan. If it fits the broadcast limit, the whole table is broadcast. Otherwise, only the hot keys are
    broadcast: the rows with the most uses per byte, selected by ``_compute_min_broadcast_density`` so that their total
    size stays within the limit. Only facts with the remaining keys are shuffled, and each of those keys accounts for
    a tiny fraction of the facts.

    ``uses`` is an expression on ``lookup`` giving the number of fact rows with each key. Omit it if the facts may
    contain hot keys missing from the lookup table; key frequencies are then computed from ``facts``.
    """
    keys = list(keys)
    limit_bytes = get_broadcast_limit(lookup)
    row_bytes = _estimate_row_bytes(lookup)
    if _max_rows_fit_broadcast_limit(lookup, max_rows) or _fits_broadcast_limit(lookup):
        return facts.join(broadcast(lookup), keys, "left")

    logger.info(
        "The table by %s exceeds %d bytes, so only its frequent keys are broadcast.",
        keys,
        limit_bytes,
    )
    lookup_cols = lookup.columns
    if uses is None:
        lookup = materialize(
            facts.groupBy(*keys)
            .agg(count("*").alias("_uses"))
            .join(lookup, keys, "left")
        )
        uses = col("_uses")
    hot_lookup = materialize(
        lookup.filter(
            uses / row_bytes
            >= _compute_min_broadcast_density(lookup, uses, row_bytes, limit_bytes)
        ).select(*lookup_cols)
    )

    hot_joined = join_null_safe(facts, broadcast(hot_lookup), keys)
    cold_facts = join_null_safe(
        facts, broadcast(hot_lookup.select(*keys)), keys, "left_anti"
    )
    return cold_facts.join(lookup.select(*lookup_cols), keys, "left").unionByName(
        hot_joined
    )


def join_salted(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner-join skewed ``facts`` to a ``lookup`` table that may have duplicate keys. Both should be materialized.

    The lookup table is broadcast if it fits the limit. Otherwise, the facts are salted by a hash of their ``spread_by``
    columns, and each lookup row is replicated only for the salts that occur with its key.
    """
    if _fits_broadcast_limit(lookup):
        return facts.join(broadcast(lookup), list(keys))
    n_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_facts = facts.withColumn("_salt", pmod(xxhash64(*spread_by), lit(n_salts)))
    replicated_lookup = (
        salted_facts.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"]).drop("_salt")


def join_results(
    df: DataFrame, results: DataFrame, key: str, max_results: int
) -> DataFrame:
    """Join a wide ``df`` to narrow ``results`` on a key that is unique in both.

    If ``max_results`` rows fit the broadcast limit, ``results`` is broadcast to avoid shuffling the wide rows.
    """
    return df.join(
        (
            broadcast(results)
            if _max_rows_fit_broadcast_limit(results, max_results)
            else results
        ),
        key,
    )


def split_by_key_uniqueness(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a materialized DataFrame into rows with a definitely unique key and possible duplicates.

    Only key hashes are shuffled. Each duplicate key sets a bit in a bitmap sized to fit the broadcast limit. Possible
    duplicates are the rows whose bit is set: all rows with a duplicate key, plus false positives from hash collisions.
    """
    key_hash = xxhash64(key)
    n_cells = get_broadcast_limit(df) // _BITMAP_CELL_BYTES + 1

    def cell_index(hash_value: Column) -> Column:
        return pmod(shiftright(hash_value, 6), lit(n_cells))

    def bit_mask(hash_value: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("bigint"), hash_value.bitwiseAND(63).cast("int")
        )

    duplicate_hashes = (
        df.groupBy(key_hash.alias("_hash")).count().filter(col("count") > 1)
    )
    bitmap = duplicate_hashes.groupBy(cell_index(col("_hash")).alias("_cell")).agg(
        bit_or(bit_mask(col("_hash"))).alias("_bits")
    )
    joined = df.join(
        broadcast(materialize(bitmap)), cell_index(key_hash) == col("_cell"), "left"
    )
    is_unique = zeroifnull("_bits").bitwiseAND(bit_mask(key_hash)) == 0
    return joined.filter(is_unique).select(*df.columns), joined.filter(
        ~is_unique
    ).select(*df.columns)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size fits the broadcast limit."""
    return broadcast(df) if _fits_broadcast_limit(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the maximum size of a single broadcast, in bytes, configured for the DataFrame's session."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _compute_min_broadcast_density(
    lookup: DataFrame, uses: Column, row_bytes: Column, limit_bytes: int
) -> float:
    """Return the minimum density (uses per byte) at which a lookup row is broadcast.

    A row always qualifies if its fraction of total uses is at least its size as a fraction of the limit. With a long
    tail of rare keys, few rows qualify, so the threshold is lowered to fill up to half the limit with the densest rows.
    This leaves room for a separate broadcast of the keys.
    """
    density = uses / row_bytes
    # Build a log-scale histogram with two buckets per power of two.
    buckets = (
        lookup.filter(uses > 0)
        .groupBy(floor(2 * log2(density)))
        .agg(
            F.min(density).alias("least"),
            F.sum(uses).alias("uses"),
            F.sum(row_bytes).alias("size"),
        )
        .collect()
    )
    min_density = (sum(bucket.uses for bucket in buckets) or 1) / limit_bytes
    remaining_bytes = limit_bytes / 2
    for bucket in sorted(buckets, reverse=True):
        remaining_bytes -= bucket.size
        if remaining_bytes >= 0:
            min_density = min(min_density, bucket.least)
    return min_density


def _fits_broadcast_limit(df: DataFrame) -> bool:
    return (
        df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0
    ) <= get_broadcast_limit(df)


def _max_rows_fit_broadcast_limit(df: DataFrame, max_rows: int | None) -> bool:
    if max_rows is None or any(
        isinstance(field.dataType, _VARIABLE_WIDTH_TYPES) for field in df.schema
    ):
        return False
    return max_rows * _estimate_fixed_row_bytes(df) <= get_broadcast_limit(df)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in bytes in a broadcast hash table."""
    variable_width_bytes = (
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    )
    return reduce(
        operator.add, variable_width_bytes, lit(_estimate_fixed_row_bytes(df))
    )


def _estimate_fixed_row_bytes(df: DataFrame) -> int:
    return _ROW_OVERHEAD_BYTES + 8 * len(df.columns)
