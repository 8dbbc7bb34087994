"""CLI commands for streaming jobs. Streams run until stopped or, with ``--once``, until available input is consumed."""

from argparse import Namespace

from pyspark.sql import SparkSession

from newsflow import schemas
from newsflow.cli.options import (
    CommandRegistry,
    add_articles,
    add_feed,
    add_landing,
    add_model,
    add_optional_target,
    add_resources,
    add_run,
    add_topic,
    load_articles,
    write_or_show,
    build_feed,
    build_landing_zone,
    load_model,
    option,
    path_option,
    load_resources,
    build_stream_run,
    build_topic,
)
from newsflow.jobs.maintenance import StoredCorpus
from newsflow.operators.polarity import label_articles
from newsflow.sources.table import Table
from newsflow.sources.version_folders import VersionFolders
from newsflow.streaming import ingest, scoring
from newsflow.streaming.current import CategoryWindows, LiveWordCounts, NegativeAlerts
from newsflow.streaming.monitoring import DeliveryLatency, IngestHealth
from newsflow.streaming.outlets import OutletSessions, SlidingWindowTone

COMMANDS = CommandRegistry()

_LIVE_TABLES = {
    "category-windows": CategoryWindows,
    "word-counts": LiveWordCounts,
    "negative-alerts": NegativeAlerts,
    "sliding-tone": SlidingWindowTone,
    "bursts": OutletSessions,
    "ingest-health": IngestHealth,
    "delivery-latency": DeliveryLatency,
    "corpus": StoredCorpus,
}

_add_output = path_option("--output", "folder that the job writes to")
_CONSUMER_OPTIONS = (add_topic, add_run, _add_output)


@COMMANDS.add(add_feed, add_topic, add_run)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Poll the feed and publish each article to the topic."""
    ingest.stream_feed_to_topic(
        spark, build_feed(args), build_topic(args), build_stream_run(args)
    ).awaitTermination()


@COMMANDS.add(
    add_topic,
    add_landing,
    add_run,
    option("--run-number", type=int, default=1, help="stored with the rows written"),
)
def land(spark: SparkSession, args: Namespace) -> None:
    """Ingest the topic's articles into the landing zone and quarantine messages without a valid article."""
    ingest.stream_to_landing(
        spark,
        build_topic(args),
        build_landing_zone(args),
        build_stream_run(args),
        args.run_number,
    ).awaitTermination()


@COMMANDS.add(*_CONSUMER_OPTIONS)
def stream_new_articles(spark: SparkSession, args: Namespace) -> None:
    """Emit one event per new article, dropping duplicates."""
    ingest.stream_new_article_events(
        spark, build_topic(args), args.output, build_stream_run(args)
    ).awaitTermination()


@COMMANDS.add(*_CONSUMER_OPTIONS, add_resources)
def stream_labels(spark: SparkSession, args: Namespace) -> None:
    """Assign a sentiment label to each incoming article."""
    resources = load_resources(spark, args)
    output = Table(args.output)
    scoring.start_label_stream(
        spark, build_topic(args), resources, output, build_stream_run(args)
    ).awaitTermination()


@COMMANDS.add(
    *_CONSUMER_OPTIONS,
    add_resources,
    path_option("--counts", "word counts, as the command word-counts stores them")
)
def stream_features(spark: SparkSession, args: Namespace) -> None:
    """Compute each incoming article's feature vector from stored word counts."""
    resources = load_resources(spark, args)
    output = Table(args.output)
    counts = Table(args.counts).read_input(spark, schemas.WORD_COUNTS)
    scoring.start_feature_stream(
        spark, build_topic(args), resources, counts, output, build_stream_run(args)
    ).awaitTermination()


@COMMANDS.add(*_CONSUMER_OPTIONS, add_resources, add_model)
def stream_predictions(spark: SparkSession, args: Namespace) -> None:
    """Predict each incoming article's label with a saved model."""
    resources = load_resources(spark, args)
    output = Table(args.output)
    model = load_model(spark, args)
    scoring.start_prediction_stream(
        spark, build_topic(args), resources, model, output, build_stream_run(args)
    ).awaitTermination()


@COMMANDS.add(*_CONSUMER_OPTIONS, add_resources)
def stream_category_windows(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly sentiment aggregates per category."""
    windows = CategoryWindows(spark, args.output)
    windows.start(
        build_topic(args), load_resources(spark, args), build_stream_run(args)
    ).awaitTermination()


@COMMANDS.add(*_CONSUMER_OPTIONS, add_resources)
def stream_word_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain running word counts per class."""
    LiveWordCounts(spark, args.output).start(
        build_topic(args), load_resources(spark, args), build_stream_run(args)
    ).awaitTermination()


@COMMANDS.add(*_CONSUMER_OPTIONS, add_resources, add_articles)
def stream_negative_alerts(spark: SparkSession, args: Namespace) -> None:
    """Maintain alerts for days when a category is far more negative than its baseline in the stored corpus."""
    alerts = NegativeAlerts(spark, args.output)
    resources = load_resources(spark, args)
    alerts.set_baseline(label_articles(load_articles(spark, args), resources))
    alerts.start(
        build_topic(args), resources, build_stream_run(args)
    ).awaitTermination()


@COMMANDS.add(*_CONSUMER_OPTIONS, add_resources)
def stream_sliding_tone(spark: SparkSession, args: Namespace) -> None:
    """Aggregate each outlet's volume and tone over 24-hour sliding windows."""
    SlidingWindowTone(spark, args.output).start(
        build_topic(args), load_resources(spark, args), build_stream_run(args)
    ).awaitTermination()


@COMMANDS.add(*_CONSUMER_OPTIONS, add_resources)
def stream_bursts(spark: SparkSession, args: Namespace) -> None:
    """Sessionize each outlet's messages into bursts of activity."""
    OutletSessions(spark, args.output).start(
        build_topic(args), load_resources(spark, args), build_stream_run(args)
    ).awaitTermination()


@COMMANDS.add(*_CONSUMER_OPTIONS)
def stream_ingest_health(spark: SparkSession, args: Namespace) -> None:
    """Track message volume, rejected messages and offsets per partition and hour."""
    IngestHealth(spark, args.output).start(
        build_topic(args), build_stream_run(args)
    ).awaitTermination()


@COMMANDS.add(*_CONSUMER_OPTIONS, add_feed)
def stream_delivery_latency(spark: SparkSession, args: Namespace) -> None:
    """Join polled articles to their topic messages to measure delivery latency."""
    DeliveryLatency(spark, args.output).start(
        build_feed(args), build_topic(args), build_stream_run(args)
    ).awaitTermination()


@COMMANDS.add(option("table", choices=_LIVE_TABLES), _add_output, add_optional_target)
def export(spark: SparkSession, args: Namespace) -> None:
    """Show or export the current snapshot of a table maintained by a streaming or merge job."""
    write_or_show(_LIVE_TABLES[args.table](spark, args.output).read(), args)


@COMMANDS.add(
    path_option("--table", "a folder of numbered versions, below a job's output")
)
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List a versioned table's superseded folders so that a retention job can delete them."""
    for folder in VersionFolders(spark, args.table).superseded():
        print(folder.path)
