"""Streaming article scoring. Each output row depends only on its own message, so outputs are append-only."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.articles import feature_vector
from newsflow.models.sentiment import SentimentModel
from newsflow.operators.counts import class_frequency_sums, counts_of_words_in
from newsflow.operators.messages import get_accepted_messages
from newsflow.operators.polarity import label_articles
from newsflow.operators.words import analyze_articles, get_articles_with_words
from newsflow.resources import LanguageResources
from newsflow.schemas import MESSAGE_ID
from newsflow.scratch import materialize
from newsflow.sources.table import Table
from newsflow.sources.topic import Topic, read_article_stream
from newsflow.streaming.runner import StreamRun, start_foreach_batch

_MESSAGE_ID_SCHEMA = "msg_partition int, msg_offset bigint"
MESSAGE_LABELS_SCHEMA = f"{_MESSAGE_ID_SCHEMA}, uuid string, published_at string, source string, polarity double, label string"
MESSAGE_FEATURES_SCHEMA = f"{_MESSAGE_ID_SCHEMA}, uuid string, feature array<bigint>, unseen_words int, actual_label int"
MESSAGE_PREDICTIONS_SCHEMA = f"{_MESSAGE_ID_SCHEMA}, positive_freq bigint, negative_freq bigint, probability double, predicted_label int"


def start_label_stream(
    spark: SparkSession,
    topic: Topic,
    resources: LanguageResources,
    output: Table,
    run_config: StreamRun,
) -> StreamingQuery:
    """Append a ``MESSAGE_LABELS_SCHEMA`` row for each message that has text."""

    def compute_labels(articles_df: DataFrame) -> DataFrame:
        labelled_df = label_articles(articles_df, resources)
        return labelled_df.select(
            *MESSAGE_ID, "uuid", "published_at", "source", "polarity", "label"
        )

    return _start_scoring_stream(spark, topic, compute_labels, output, run_config)


def start_feature_stream(
    spark: SparkSession,
    topic: Topic,
    resources: LanguageResources,
    word_counts_df: DataFrame,
    output: Table,
    run_config: StreamRun,
) -> StreamingQuery:
    """Append a ``MESSAGE_FEATURES_SCHEMA`` row for each message that has words, using the stored word counts."""

    def compute_features(articles_df: DataFrame) -> DataFrame:
        analyzed_df = materialize(
            analyze_articles(articles_df, resources).select(
                *MESSAGE_ID, "uuid", "actual_label", "words"
            )
        )
        return class_frequency_sums(
            analyzed_df, counts_of_words_in(analyzed_df, word_counts_df)
        ).select(
            *MESSAGE_ID,
            "uuid",
            feature_vector().alias("feature"),
            "unseen_words",
            "actual_label",
        )

    return _start_scoring_stream(spark, topic, compute_features, output, run_config)


def start_prediction_stream(
    spark: SparkSession,
    topic: Topic,
    resources: LanguageResources,
    model: SentimentModel,
    output: Table,
    run_config: StreamRun,
) -> StreamingQuery:
    """Append a ``MESSAGE_PREDICTIONS_SCHEMA`` row for each message that has words."""

    def predict(articles_df: DataFrame) -> DataFrame:
        tokenized_df = materialize(
            get_articles_with_words(articles_df, resources).select(*MESSAGE_ID, "words")
        )
        return replace(
            model, word_counts=counts_of_words_in(tokenized_df, model.word_counts)
        ).predict(tokenized_df)

    return _start_scoring_stream(spark, topic, predict, output, run_config)


def _start_scoring_stream(
    spark: SparkSession,
    topic: Topic,
    score_fn: Callable[[DataFrame], DataFrame],
    output: Table,
    run_config: StreamRun,
) -> StreamingQuery:
    """Score each micro-batch and overwrite its own output partition, so replaying a batch is idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_fn(get_accepted_messages(batch_df))
        output.replace_partitions(
            scored_df.withColumn("batch_id", lit(batch_id)), ["batch_id"]
        )

    return start_foreach_batch(
        read_article_stream(spark, topic, run_config.checkpoint),
        process_batch,
        run_config,
    )
