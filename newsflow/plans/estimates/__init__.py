"""Approximate queries based on fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from newsflow.operators.counts import count_words
from newsflow.operators.messages import get_accepted_messages
from newsflow.operators.sketch import estimate_class_sums, build_count_min_sketch
from newsflow.plans.common import create_scratch_table
from newsflow.plans.data_folder import DataFolder
from newsflow.reports import estimates


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per category and class."""
    return estimates.estimate_vocabulary_sizes(
        DataFolder(spark, data_dir).analyzed(keep_empty=False)
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words with a relative frequency of at least 0.2% in each class, using bounded memory."""
    return estimates.find_frequent_words(
        DataFolder(spark, data_dir).analyzed(keep_empty=False)
    )


def approx_class_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each article's class sums from a stored count-min sketch of the word counts."""
    corpus = DataFolder(spark, data_dir).labelled_words()
    sketch = create_scratch_table(spark, "sketch").create(
        build_count_min_sketch(count_words(corpus))
    )
    return estimate_class_sums(corpus.select("article_id", "words"), sketch)


def approx_polarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate polarity quantiles per category and month."""
    return estimates.estimate_polarity_quantiles(DataFolder(spark, data_dir).labelled())


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay from publication to landing for each outlet."""
    return estimates.estimate_arrival_delays(DataFolder(spark, data_dir).corpus())


def approx_rolling_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct articles in the topic per day and per trailing week."""
    return estimates.estimate_rolling_article_counts(
        get_accepted_messages(DataFolder(spark, data_dir).messages())
    )
