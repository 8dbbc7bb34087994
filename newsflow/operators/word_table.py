"""Look up words in a language resource from array expressions, keeping one row per article."""

import json
import logging
import uuid
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    struct,
)

from newsflow.operators.joins import join_lookup
from newsflow.scratch import materialize

logger = logging.getLogger(__name__)

INLINE_LIMIT_SETTING = "spark.newsflow.inline.maxEntries"
# Large enough for the noun forms of a full English dictionary.
DEFAULT_INLINE_LIMIT = 250_000
_INLINE_MAX_BYTES = 16 * 1024 * 1024

# Up to this many words, ``isin`` is the fastest membership test.
_MAX_LISTED_WORDS = 256


class Finder(NamedTuple):
    """Word lookup expressions: ``has`` tests membership, and ``value`` returns the word's value or null if absent."""

    has: Callable[[Column], Column]
    value: Callable[[Column], Column]

    @classmethod
    def of_values(cls, get_value: Callable[[Column], Column]) -> "Finder":
        return cls(lambda word: get_value(word).isNotNull(), get_value)


class WordLookupTable:
    """A ``(word, value)`` lookup table with one value per word, for use inside array functions.

    A small table is inlined into the query plan as a literal to avoid a shuffle. A larger one is joined to the
    input words instead. The join requires a batch DataFrame, which is why streaming queries do their lookups
    inside ``foreachBatch``.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries.toDF("word", "value")

    def attach(self, df: DataFrame, words_column: str) -> tuple[DataFrame, Finder]:
        """Return ``df``, possibly with an added helper column, and a ``Finder`` for the words in ``words_column``."""
        return (df, self._inline) if self._inline else self._joined(df, words_column)

    @cached_property
    def _inline(self) -> Finder | None:
        """Inline the table, or return None if too large. Spark scans maps linearly, so entries are hash-bucketed."""
        limit = int(
            self._entries.sparkSession.conf.get(
                INLINE_LIMIT_SETTING, str(DEFAULT_INLINE_LIMIT)
            )
        )
        entries = self._entries.select("word", "value", F.hash("word")).take(limit + 1)
        if len(entries) > limit:
            return None
        mask = (2 << len(entries).bit_length()) - 1
        buckets: dict[int, dict] = {}
        for word, value, word_hash in entries:
            buckets.setdefault(word_hash & mask, {})[word] = (
                value.asDict() if isinstance(value, Row) else value
            )
        buckets_json = json.dumps(
            [buckets.get(index) for index in range(mask + 1)], separators=(",", ":")
        )
        if len(buckets_json) > _INLINE_MAX_BYTES:
            return None
        value_type = self._entries.schema["value"].dataType.simpleString()
        bucket_maps = from_json(lit(buckets_json), f"array<map<string,{value_type}>>")
        finder = Finder.of_values(
            lambda word: get(bucket_maps, F.hash(word).bitwiseAND(mask))[word]
        )
        if len(entries) <= _MAX_LISTED_WORDS:
            return finder._replace(
                has=lambda word: word.isin(sorted({entry.word for entry in entries}))
            )
        return finder

    def _joined(self, df: DataFrame, words_column: str) -> tuple[DataFrame, Finder]:
        """Join the lookup table to add a map column of the entries matching each row's words."""
        logger.warning(
            "A language resource is too large for the plan and is joined, which is slower."
        )
        entries_column = f"_entries_{uuid.uuid4().hex}"
        with_row_id = materialize(df.withColumn("_row", monotonically_increasing_id()))
        row_words = with_row_id.select(
            "_row", explode(array_distinct(words_column)).alias("word")
        )
        matched_entries = (
            join_lookup(row_words, materialize(self._entries.distinct()), ["word"])
            .filter(col("value").isNotNull())
            .groupBy("_row")
            .agg(
                map_from_entries(collect_list(struct("word", "value"))).alias(
                    entries_column
                )
            )
        )
        finder = Finder.of_values(lambda word: col(entries_column)[word])
        return with_row_id.join(matched_entries, "_row", "left").drop("_row"), finder
