"""Document key definition and helpers for joining filter results back to the input rows.

A document is a row with a ``doc_id`` and a ``text``. A null text is treated as empty. IDs should be unique, but this
isn't required: rows with a duplicate or null ID are distinguished by their text, and null IDs always sort last.
Rows with the same ID and text are duplicates of a single document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, count, lit, struct, xxhash64

from newsflow.operators.joins import join_lookup
from newsflow.scratch import materialize

DOCUMENT_KEY = ("ordinal", "text_key")

_MAX_ORDINAL = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def document_key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns: two non-null integers that sort in ``doc_id`` order."""
    ordinal = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ORDINAL))
    return [
        ordinal.alias("ordinal"),
        xxhash64(text_or_empty(), col("doc_id").isNull()).alias("text_key"),
    ]


def keep_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each document flagged as ``kept``.

    ``keep_flags`` has the ``DOCUMENT_KEY`` columns and ``kept`` for every row of ``documents``. The lookup table only
    holds dropped or duplicated documents, so the text isn't shuffled as long as that table fits the broadcast limit.
    """
    dropped_or_duplicated = materialize(
        keep_flags.groupBy(*DOCUMENT_KEY)
        .agg(bool_and("kept").alias("kept"), count("*").alias("n_rows"))
        .filter(~col("kept") | (col("n_rows") > 1))
    )
    joined = join_lookup(
        _packed(documents), dropped_or_duplicated, DOCUMENT_KEY, uses=col("n_rows")
    )
    result = joined.filter(col("kept").isNull())
    if not dropped_or_duplicated.filter("kept").isEmpty():
        result = result.unionByName(
            joined.filter("kept").dropDuplicates(list(DOCUMENT_KEY))
        )
    return result.select("row.*")


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop all rows whose ``DOCUMENT_KEY`` appears in ``exclusions``, which must be unique on that key."""
    excluded_keys = materialize(
        exclusions.select(*DOCUMENT_KEY, lit(1).alias("listed"))
    )
    joined = join_lookup(
        _packed(documents), excluded_keys, DOCUMENT_KEY, uses=col("listed")
    )
    return joined.filter(col("listed").isNull()).select("row.*")


def _packed(documents: DataFrame) -> DataFrame:
    """Select the document key and nest the original row in a struct to avoid column name collisions."""
    return documents.select(*document_key_columns(), struct("*").alias("row"))
