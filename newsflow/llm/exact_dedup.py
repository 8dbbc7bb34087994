"""Exact deduplication by most-significant-digit (MSD) radix partitioning.

All documents start in one group. Each pass consumes the next chunk of bytes from each text (the radix *digit*) and
splits the groups by it. A document is resolved once it is the only member of its group or its text is exhausted, so
most are resolved in the first pass. Documents in the same final group are byte-identical: no hashes are compared.

The chunk size grows 8x per pass. Even a gigabyte of text takes only nine passes, and the number of bytes compared
is bounded by a constant multiple of the longest prefix a text shares with another.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from newsflow.llm.documents import document_key_columns, keep_documents, text_or_empty
from newsflow.scratch import materialize

INITIAL_CHUNK_BYTES = 128
_CHUNK_GROWTH_FACTOR = 8

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalized_text() -> Column:
    """Collapse each run of ASCII whitespace to one space, without trimming. Null is treated as empty."""
    return regexp_replace(text_or_empty(), _IRREGULAR_SPACE, " ")


def find_exact_duplicates(
    documents: DataFrame,
    carry: Sequence[Column] = (),
    first_digit: int = INITIAL_CHUNK_BYTES,
) -> DataFrame:
    """Group documents with identical ``normalized_text``.

    Returns one row per input row: ``doc_id``, the group's smallest ID as ``keep_id``, the group's row count as
    ``group_size``, whether the two IDs are equal as ``kept``, and then the ``carry`` expressions. Other columns are
    ignored. Null and empty texts form one group. Duplicate rows count toward ``group_size`` and get the same
    result. ``keep_id`` is null only if every ID in the group is null.
    """
    if first_digit < 1:
        raise ValueError("A digit needs at least one byte.")
    pending = documents.select(
        struct("doc_id", *carry).alias("row"),
        lit(0).cast("bigint").alias("group"),
        normalized_text().cast("binary").alias("rest"),
    )
    resolved_dfs, chunk_bytes = [], first_digit
    while True:
        refined = materialize(_refine_groups(pending, chunk_bytes))
        resolved_dfs.append(
            refined.filter(col("group").isNull()).select("row", "keep_id", "group_size")
        )
        pending = refined.filter(col("group").isNotNull()).select(*pending.columns)
        if pending.isEmpty():
            break
        chunk_bytes = min(chunk_bytes * _CHUNK_GROWTH_FACTOR, 2**30)

    df = reduce(DataFrame.unionByName, resolved_dfs)
    doc_id, *carry_cols = (
        col("row")[name].alias(name) for name in df.schema["row"].dataType.names
    )
    return df.select(
        doc_id,
        "keep_id",
        "group_size",
        doc_id.eqNullSafe(col("keep_id")).alias("kept"),
        *carry_cols
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by normalized text, keeping one row with the smallest ``doc_id`` and all its columns unchanged."""
    return keep_documents(
        documents, find_exact_duplicates(documents, carry=document_key_columns())
    )


def _refine_groups(pending: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each group by the next ``chunk_bytes`` bytes. Resolved documents get a null ``group``.

    The join is salted to handle skew, such as a third of the corpus sharing one text. Each group's aggregates are
    replicated only to the salts used by its members.
    """
    n_salts = int(pending.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = pending.select(
        "row",
        "group",
        substring("rest", 1, chunk_bytes).alias("digit"),
        substr("rest", lit(chunk_bytes + 1)).alias("rest"),
        pmod(xxhash64("row.doc_id"), lit(n_salts)).alias("salt"),
    )
    # The new group IDs are nondeterministic, so materialize them before use.
    subgroups = materialize(
        members.groupBy("group", "digit")
        .agg(
            F.min("row.doc_id").alias("keep_id"),
            count("*").alias("size"),
            collect_set("salt").alias("salts"),
        )
        .filter(col("size") > 1)
        .withColumn("subgroup", monotonically_increasing_id())
    )
    salted_subgroups = subgroups.withColumn("salt", explode("salts")).drop("salts")
    is_unresolved = col("subgroup").isNotNull() & (length("digit") == chunk_bytes)
    return members.join(
        salted_subgroups.hint("shuffle_hash"), ["group", "digit", "salt"], "left"
    ).select(
        "row",
        coalesce("keep_id", "row.doc_id").alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        when(is_unresolved, col("subgroup")).alias("group"),
        when(is_unresolved, col("rest")).alias("rest"),
    )
