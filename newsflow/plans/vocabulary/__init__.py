"""Vocabulary plans: word-sentiment associations and usage trends."""

from pyspark.sql import DataFrame, SparkSession

from newsflow.plans.common import TEST_START_TIME
from newsflow.plans.data_folder import DataFolder
from newsflow.reports import vocabulary


def top_words_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words per sentiment class."""
    return vocabulary.top_words(DataFolder(spark, data_dir).analyzed(keep_empty=False))


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 words per category and label that best separate positive from negative articles."""
    return vocabulary.find_discriminative_words(
        DataFolder(spark, data_dir).analyzed(keep_empty=False)
    )


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 trending words per week, with the sentiment of their articles."""
    return vocabulary.find_trending_words(
        DataFolder(spark, data_dir).analyzed(keep_empty=False)
    )


def word_sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate article sentiment by word and month."""
    return vocabulary.build_word_timeline(
        DataFolder(spark, data_dir).analyzed(keep_empty=False)
    )


def word_pair_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class counts for bigrams that occur at least twice."""
    return vocabulary.count_bigrams(
        DataFolder(spark, data_dir).analyzed(keep_empty=False)
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly vocabulary drift in new articles relative to the training period."""
    return vocabulary.compute_weekly_drift(
        DataFolder(spark, data_dir).worded(keep_empty=False), TEST_START_TIME
    )
