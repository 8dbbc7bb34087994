"""Language resources for labelling and tokenization: lexicon, modifiers, stop words and lemmas."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from newsflow import schemas
from newsflow.operators.word_table import WordLookupTable

RESOURCE_SCHEMAS = {
    "lexicon": schemas.LEXICON,
    "modifiers": schemas.MODIFIERS,
    "stop_words": schemas.STOP_WORDS,
    "lemmas": schemas.LEMMAS,
}

# Polarities and factors have three decimal places. Scaling them to integers keeps products and sums exact.
FIXED_POINT_SCALE = 1000

# Stop words that are kept because they carry sentiment.
STOP_WORD_EXCEPTIONS = ("not",)


class LanguageResources:
    """The four resource tables, each loaded lazily on first access."""

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        kept_stop_words: Sequence[str] = STOP_WORD_EXCEPTIONS,
    ):
        self._read = read
        self._kept_stop_words = list(kept_stop_words)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, **overrides: DataFrame
    ) -> "LanguageResources":
        """Read ``<folder>/<name>.parquet`` for each resource that isn't given as a DataFrame."""

        def read(name: str) -> DataFrame:
            if name in overrides:
                return overrides[name]
            return spark.read.schema(RESOURCE_SCHEMAS[name]).parquet(
                f"{folder}/{name}.parquet"
            )

        return cls(read)

    @classmethod
    def from_tables(cls, **tables: DataFrame) -> "LanguageResources":
        """Use the DataFrames given as ``lexicon``, ``modifiers``, ``stop_words`` and ``lemmas``."""
        return cls(tables.__getitem__)

    @cached_property
    def lexicon(self) -> WordLookupTable:
        """Lookup from word to polarity, in thousandths."""
        return WordLookupTable(
            self._read("lexicon").select("word", _to_fixed_point("polarity"))
        )

    @cached_property
    def modifiers(self) -> WordLookupTable:
        """Lookup from word to its ``factor`` in thousandths (intensifiers only) and ``negates`` flag."""
        modifier = struct(
            when(col("kind") == "intensifier", _to_fixed_point("factor")).alias(
                "factor"
            ),
            (col("kind") == "negator").alias("negates"),
        )
        return WordLookupTable(self._read("modifiers").select("word", modifier))

    @cached_property
    def stop_words(self) -> WordLookupTable:
        """Lookup that returns true for stop words to remove."""
        words_to_remove = self._read("stop_words").filter(
            ~col("word").isin(self._kept_stop_words)
        )
        return WordLookupTable(words_to_remove.select("word", lit(True)))

    @cached_property
    def lemmas(self) -> WordLookupTable:
        """Lookup from noun form to lemma."""
        return WordLookupTable(self._read("lemmas").select("form", "lemma"))


def _to_fixed_point(column: str) -> Column:
    return F.round(col(column) * FIXED_POINT_SCALE).cast("bigint")
