"""Tests for per-task memory limits."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, repeat, when

from newsflow.llm.tasks import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    BoundedCache,
    use_small_batches,
)

TEXT_BYTES = 4000


def test_arrow_batches_are_bounded_without_truncating_text(spark):
    def get_lengths_by_batch(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [pc.binary_length(batch["text"]).to_pylist()]}
            )

    def count_batch_rows(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts))

    session = spark.newSession()
    use_small_batches(session)
    text_size = when(col("id") == 1000, 3 * BATCH_BYTES).otherwise(TEXT_BYTES)
    texts_df = session.range(2000, numPartitions=1).select(
        repeat(lit("x"), text_size).alias("text")
    )

    batches = [
        row.lengths
        for row in texts_df.mapInArrow(
            get_lengths_by_batch, "lengths array<bigint>"
        ).collect()
    ]
    assert sorted(length for batch in batches for length in batch) == [
        TEXT_BYTES
    ] * 1999 + [3 * BATCH_BYTES]
    assert all(sum(batch[:-1]) <= BATCH_BYTES for batch in batches)
    max_batch_rows = texts_df.agg(
        F.max(arrow_udf(count_batch_rows, "bigint")("text"))
    ).first()[0]
    assert max_batch_rows <= BATCH_BYTES // TEXT_BYTES + 1


def test_preserves_custom_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    use_small_batches(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"


def test_cache_respects_limits_and_returns_correct_values():
    cache = BoundedCache(str.upper, max_entries=3, max_length=4)
    for word in "a b a c d e longer a b longer".split():
        assert cache[word] == word.upper()
        assert len(cache) <= 3 and "longer" not in cache
