"""General DataFrame helpers."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, from_json, inline, lit


def with_computed(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive expression exactly once per row.

    Catalyst inlines a projected expression into each downstream filter on it, but does not inline generator
    output. Filters on other columns are still pushed down to the scan. The expression itself stays in a
    projection, where it is fused with the upstream operators.
    """
    return rows.withColumn(name, expression).withColumn(name, explode(array(name)))


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their 1-based row number in ``place``.

    Spark applies the limit within each input partition before the shuffle, so a large group costs no more
    than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by a key with a bounded number of rows per value.

    Once the result is ``cached``, grouping or joining on the key needs no shuffle.
    """
    return rows.repartition(key).sortWithinPartitions(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across iterations, and unpersist it on exit.

    Lineage is preserved, so lost blocks are recomputed.
    """
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def literal_array(rows: Sequence[Mapping], schema: str) -> Column:
    """Build a constant array of structs from a few rows.

    Generated code holds the array by reference, so new values do not trigger recompilation.
    """
    return from_json(lit(json.dumps(rows, default=str)), f"array<struct<{schema}>>")


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as fitted weights, without using a Python worker."""
    return spark.range(1, numPartitions=1).select(inline(literal_array(rows, schema)))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that Catalyst can prune from joins and unions."""
    return literal_rows(spark, [], schema).limit(0)
