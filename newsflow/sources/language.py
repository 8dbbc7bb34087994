"""Readers that convert common language resource formats into the tables ``LanguageResources`` expects."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    lower,
    rtrim,
    size,
    split,
    trim,
)

from newsflow import schemas
from newsflow.operators.frames import literal_rows

# English words that invert the polarity of what follows.
NEGATORS = ("no", "not", "never")


def read_stop_words(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read ``schemas.STOP_WORDS`` from a text file with one word per line. Defaults to Spark's English list."""
    if path is None:
        words = StopWordsRemover.loadDefaultStopWords("english")
        return literal_rows(
            spark, [{"word": word} for word in words], schemas.STOP_WORDS
        )
    return (
        spark.read.text(path)
        .select(lower(trim("value")).alias("word"))
        .filter(col("word") != "")
    )


def read_wordnet_nouns(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``schemas.NOUNS`` from WordNet's ``index.noun`` and ``noun.exc``, as input for ``build_lemma_table``.

    Each index line starts with a noun, or with a space if it is part of the license header. Each exception line
    contains an irregular form followed by its base nouns.
    """
    fields = split(rtrim("value"), " ")
    regular = spark.read.text(f"{folder}/index.noun").select(fields[0].alias("noun"))
    irregular = spark.read.text(f"{folder}/noun.exc").select(
        explode(F.slice(fields, 2, size(fields))).alias("noun"),
        fields[0].alias("irregular_form"),
    )
    return irregular.unionByName(regular, allowMissingColumns=True).filter(
        col("noun") != ""
    )


def read_word_senses(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(word, pos, polarity, intensity)`` from XML, one ``<word form= pos= polarity= intensity=>`` per sense."""
    schema = "_form string, _pos string, _polarity double, _intensity double"
    senses = (
        spark.read.schema(schema)
        .xml(path, rowTag="word")
        .toDF("word", "pos", "polarity", "intensity")
    )
    return senses.dropna(subset=["word"]).withColumn("word", lower("word"))


def build_lexicon(senses: DataFrame) -> DataFrame:
    """Build ``schemas.LEXICON`` by averaging each word's polarity over its senses."""
    return senses.groupBy("word").agg(_mean("polarity").alias("polarity")).dropna()


def build_modifiers(senses: DataFrame) -> DataFrame:
    """Build ``schemas.MODIFIERS`` from ``NEGATORS`` and intensifiers (adverbs whose mean intensity isn't 1)."""
    negators = [{"word": word, "kind": "negator", "factor": -0.5} for word in NEGATORS]
    return (
        senses.filter((col("pos") == "RB") & ~col("word").isin(*NEGATORS))
        .groupBy("word")
        .agg(lit("intensifier").alias("kind"), _mean("intensity").alias("factor"))
        .filter(col("factor") != 1)
        .unionByName(literal_rows(senses.sparkSession, negators, schemas.MODIFIERS))
    )


def _mean(column: str) -> Column:
    return avg(column).cast("decimal(4,3)")
