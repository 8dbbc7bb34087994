"""Streaming plans. Each runs a job over the recorded topic and returns its final output table."""

from pyspark.sql import DataFrame, SparkSession

from newsflow.jobs.models import train_on_history
from newsflow.operators.counts import count_words
from newsflow.operators.frames import empty_dataframe
from newsflow.plans.common import (
    TEST_START_TIME,
    create_initial_run,
    new_path,
    create_scratch_table,
)
from newsflow.plans.data_folder import DataFolder
from newsflow.streaming import scoring
from newsflow.streaming.current import CategoryWindows, LiveWordCounts, NegativeAlerts
from newsflow.streaming.ingest import NEW_ARTICLES_SCHEMA, stream_new_article_events
from newsflow.streaming.monitoring import DeliveryLatency, IngestHealth
from newsflow.streaming.outlets import OutletSessions, SlidingWindowTone


def stream_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one event per article, regardless of duplicate or late deliveries."""
    data = DataFolder(spark, data_dir)
    output = create_scratch_table(spark, "new_articles")
    stream_new_article_events(
        spark, data.topic(), output.target, create_initial_run(spark)
    ).awaitTermination()
    return output.read(spark, NEW_ARTICLES_SCHEMA)


def stream_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a sentiment label to the article in each message."""
    data = DataFolder(spark, data_dir)
    output = create_scratch_table(spark, "labels")
    scoring.start_label_stream(
        spark, data.topic(), data.resources, output, create_initial_run(spark)
    ).awaitTermination()
    return output.read(spark, scoring.MESSAGE_LABELS_SCHEMA)


def stream_feature_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each message using a static snapshot of the stored corpus's word counts."""
    data = DataFolder(spark, data_dir)
    output = create_scratch_table(spark, "features")
    counts = create_scratch_table(spark, "word_counts").create(
        count_words(data.analyzed())
    )
    scoring.start_feature_stream(
        spark, data.topic(), data.resources, counts, output, create_initial_run(spark)
    ).awaitTermination()
    return output.read(spark, scoring.MESSAGE_FEATURES_SCHEMA)


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the article in each message with the saved sentiment model."""
    data = DataFolder(spark, data_dir)
    output = create_scratch_table(spark, "predictions")
    model = train_on_history(
        data.articles(), data.resources, TEST_START_TIME, new_path(spark, "model")
    )
    if model is None:
        return empty_dataframe(spark, scoring.MESSAGE_PREDICTIONS_SCHEMA)
    scoring.start_prediction_stream(
        spark, data.topic(), data.resources, model, output, create_initial_run(spark)
    ).awaitTermination()
    return output.read(spark, scoring.MESSAGE_PREDICTIONS_SCHEMA)


def stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly sentiment per category, using the latest version of each article."""
    data = DataFolder(spark, data_dir)
    windows = CategoryWindows(spark, new_path(spark, "windows"))
    windows.start(
        data.topic(), data.resources, create_initial_run(spark)
    ).awaitTermination()
    return windows.read()


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per class, using the latest version of each article."""
    data = DataFolder(spark, data_dir)
    counts = LiveWordCounts(spark, new_path(spark, "word_counts"))
    counts.start(
        data.topic(), data.resources, create_initial_run(spark)
    ).awaitTermination()
    return counts.read()


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for days when a category is far more negative than its stored corpus baseline."""
    data = DataFolder(spark, data_dir)
    alerts = NegativeAlerts(spark, new_path(spark, "alerts"))
    alerts.set_baseline(data.labelled())
    alerts.start(
        data.topic(), data.resources, create_initial_run(spark)
    ).awaitTermination()
    return alerts.read()


def stream_source_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each outlet's volume and sentiment over 24-hour windows that slide every six hours."""
    data = DataFolder(spark, data_dir)
    windows = SlidingWindowTone(spark, new_path(spark, "windows"))
    windows.start(
        data.topic(), data.resources, create_initial_run(spark)
    ).awaitTermination()
    return windows.read()


def stream_source_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each outlet's messages with a maximum gap of 30 minutes."""
    data = DataFolder(spark, data_dir)
    sessions = OutletSessions(spark, new_path(spark, "bursts"))
    sessions.start(
        data.topic(), data.resources, create_initial_run(spark)
    ).awaitTermination()
    return sessions.read()


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, rejected messages, stale articles and offsets per partition and hour."""
    health = IngestHealth(spark, new_path(spark, "health"))
    health.start(
        DataFolder(spark, data_dir).topic(), create_initial_run(spark)
    ).awaitTermination()
    return health.read()


def stream_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each polled article's deliveries within ten minutes and the latency of the first."""
    data = DataFolder(spark, data_dir)
    latency = DeliveryLatency(spark, new_path(spark, "latency"))
    latency.start(
        data.feed(), data.topic(), create_initial_run(spark)
    ).awaitTermination()
    return latency.read()
