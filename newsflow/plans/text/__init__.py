"""Feature preprocessing plans: timestamps, polarity, tokenization, word counts and lemmas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from newsflow.functions.text import compose_text, lowercase_text, strip_non_letters
from newsflow.functions.times import published_instant, utc_day
from newsflow.operators import counts
from newsflow.operators.lemmas import build_lemma_table
from newsflow.operators.polarity import filter_articles_with_text
from newsflow.operators.words import (
    add_words,
    explode_words,
    remove_stop_words,
    with_tokens,
)
from newsflow.plans.common import create_scratch_table
from newsflow.plans.data_folder import DataFolder
from newsflow.scratch import materialize


def published_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each article's publication timestamp and UTC date. Both are null if the timestamp is invalid."""
    timestamps = (
        DataFolder(spark, data_dir)
        .corpus()
        .select("article_id", published_instant().alias("timestamp"))
    )
    return timestamps.withColumn("published_day", utc_day(col("timestamp")))


def article_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's polarity and label from its raw text."""
    return (
        DataFolder(spark, data_dir)
        .labelled()
        .select("article_id", "scored", "polarity", "label", "actual_label")
    )


def article_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's ``tokens`` and its ``words`` after stop word removal and lemmatization."""
    data = DataFolder(spark, data_dir)
    return add_words(filter_articles_with_text(data.articles()), data.resources).select(
        "article_id", "tokens", "words"
    )


def article_text_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's concatenated, lowercased and cleaned text, and its tokens after stop word removal."""
    data = DataFolder(spark, data_dir)
    lowercased = lowercase_text(compose_text())
    return remove_stop_words(
        with_tokens(filter_articles_with_text(data.articles())), data.resources
    ).select(
        "article_id",
        compose_text().alias("text"),
        lowercased.alias("lowercased"),
        strip_non_letters(lowercased).alias("cleaned"),
        col("words").alias("kept_tokens"),
    )


def word_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts in long format, with one row per observed (word, label) pair."""
    return counts.word_label_counts(DataFolder(spark, data_dir).analyzed())


def word_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each word's negative and positive class counts to a table and read them back."""
    return create_scratch_table(spark, "word_counts").create(
        counts.count_words(DataFolder(spark, data_dir).analyzed())
    )


def word_count_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each word's label-to-count map as JSON for a key-value store."""
    count_maps = counts.word_count_map(
        counts.pivot_word_counts(word_label_counts(spark, data_dir))
    )
    return count_maps.withColumn("counts", to_json("counts"))


def word_occurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the class counts for each word occurrence. An article's features are the sums of these counts."""
    corpus = DataFolder(spark, data_dir).labelled_words()
    tokens = explode_words(corpus.select("article_id", "words"))
    token_counts = counts.lookup_word_counts(
        tokens, materialize(counts.count_words(corpus)), uses=counts.occurrences()
    )
    return token_counts.select("article_id", "word_pos", "word", "negative", "positive")


def lemma_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a lemma table from the nouns. It can replace the ``lemmas`` resource."""
    return create_scratch_table(spark, "lemmas").create(
        build_lemma_table(DataFolder(spark, data_dir).nouns())
    )
