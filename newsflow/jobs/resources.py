"""Job that builds the language resource folder."""

from pyspark.sql import SparkSession

from newsflow.operators.lemmas import build_lemma_table
from newsflow.sources import language
from newsflow.sources.table import Table


def build_resource_folder(
    spark: SparkSession, senses: str, wordnet: str, stop_words: str | None, folder: str
) -> None:
    """Convert the files read by ``sources.language`` into the tables used by ``LanguageResources.from_folder``."""
    word_senses = language.read_word_senses(spark, senses)
    tables = {
        "lexicon": language.build_lexicon(word_senses),
        "modifiers": language.build_modifiers(word_senses),
        "stop_words": language.read_stop_words(spark, stop_words),
        "lemmas": build_lemma_table(language.read_wordnet_nouns(spark, wordnet)),
    }
    for name, df in tables.items():
        Table(f"{folder}/{name}.parquet").create(df)
