"""Ingestion plans for the feed, topic and landing zone."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, when

from newsflow.functions.articles import article_key
from newsflow.jobs.repairs import repair_outcomes, replay_quarantine
from newsflow.operators.feed import requested_articles
from newsflow.operators.messages import (
    get_accepted_messages,
    decode_messages,
    deduplicate_messages,
    encode_messages,
    get_header,
    is_accepted,
    get_quarantined_messages,
)
from newsflow.operators.versions import get_latest_articles, build_revision_history
from newsflow.plans.common import (
    TEST_START_TIME,
    create_initial_run,
    new_path,
    create_scratch_table,
)
from newsflow.plans.data_folder import DataFolder
from newsflow.reports.delivery import (
    find_offset_gaps,
    compute_poll_stats,
    reconcile_deliveries,
)
from newsflow.schemas import ARTICLE_FIELDS, MESSAGE_ID
from newsflow.sources.feed import LiveFeed, pages_to_responses
from newsflow.sources.landing import DEFAULT_PREFIX
from newsflow.sources.polling import FeedRequest
from newsflow.sources.topic import FolderTopic, Topic, drop_redeliveries
from newsflow.streaming.ingest import stream_feed_to_topic
from newsflow.streaming.runner import start


def live_feed_poll(
    spark: SparkSession, data_dir: str, live: LiveFeed | None = None
) -> DataFrame:
    """Poll the feed in parallel and return one row per article, plus one for each poll with no articles.

    If ``live`` is not given, each recorded page is replayed as the response to its poll.
    """
    request = live.request if live else FeedRequest()
    pages = (
        live.read(spark)
        if live
        else pages_to_responses(DataFolder(spark, data_dir).pages())
    )
    articles = requested_articles(
        pages, request.language, request.limit, keep_empty=True
    )
    return articles.select(
        "poll_id", "polled_at", "http_status", "status", "pos", *ARTICLE_FIELDS
    )


def feed_request(
    spark: SparkSession, data_dir: str, request: FeedRequest = FeedRequest()
) -> DataFrame:
    """Return the articles matching ``request`` on each recorded page (by default, the first three in English)."""
    articles = requested_articles(
        DataFolder(spark, data_dir).pages(), request.language, request.limit
    )
    return articles.select("poll_id", "pos", *ARTICLE_FIELDS)


def feed_poll_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poll's status and number of new articles."""
    return compute_poll_stats(DataFolder(spark, data_dir).pages())


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded pages to a topic, one message per list element, and read the topic back."""
    topic = FolderTopic(new_path(spark, "topic"))
    stream_feed_to_topic(
        spark, DataFolder(spark, data_dir).feed(), topic, create_initial_run(spark)
    ).awaitTermination()
    return decode_messages(topic.read(spark)).select(
        get_header("poll_id").cast("bigint").alias("poll_id"),
        get_header("pos").cast("int").alias("pos"),
        "uuid",
        "published_at",
        "title",
        col("raw").alias("message"),
    )


def article_republish(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Republish the stored corpus to a topic (by default, a new ``FolderTopic``) and decode the topic's messages."""
    topic = topic or FolderTopic(new_path(spark, "topic"))
    topic.publish(encode_messages(DataFolder(spark, data_dir).articles()))
    return decode_messages(topic.read(spark)).select(
        *ARTICLE_FIELDS, col("raw").alias("message")
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each accepted message into typed article columns, keeping the raw JSON."""
    accepted = get_accepted_messages(
        deduplicate_messages(DataFolder(spark, data_dir).topic().read(spark))
    )
    return accepted.select(*MESSAGE_ID, "msg_time", *ARTICLE_FIELDS, "raw")


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected messages with their raw payloads, and return each rejection reason and payload size."""
    rejected = get_quarantined_messages(
        decode_messages(DataFolder(spark, data_dir).messages())
    )
    quarantined = create_scratch_table(spark, "quarantine").create(rejected)
    return quarantined.select(
        *MESSAGE_ID,
        "msg_time",
        "reason",
        octet_length("msg_value").alias("value_bytes"),
    )


def topic_subscribe_latest(
    spark: SparkSession, data_dir: str, moment: datetime = TEST_START_TIME
) -> DataFrame:
    """Return the messages a consumer receives when starting from the latest offsets as of ``moment``."""
    topic = DataFolder(spark, data_dir).topic(start=moment)
    run = create_initial_run(spark)
    path = new_path(spark, "seen")
    accepted = is_accepted()
    consumed = decode_messages(topic.subscribe(spark, run.checkpoint)).select(
        *MESSAGE_ID,
        "msg_time",
        accepted.alias("accepted"),
        *(when(accepted, col(name)).alias(name) for name in ("uuid", "published_at")),
    )
    writer = (
        drop_redeliveries(consumed, topic)
        .writeStream.format("parquet")
        .option("path", path)
    )
    start(spark, writer, run).awaitTermination()
    return spark.read.schema(consumed.schema).parquet(path)


def topic_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a landing zone and read back the latest version of each article."""
    return DataFolder(spark, data_dir).landed().objects(spark)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, replay quarantined messages with the submitted repairs, and report each outcome."""
    data = DataFolder(spark, data_dir)
    landing_zone = data.landed()
    repairs = data.repairs()
    replay_quarantine(landing_zone, repairs)
    return repair_outcomes(landing_zone, repairs)


def latest_article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message with each article's latest version directly from the topic, bypassing the landing zone."""
    latest = get_latest_articles(
        get_accepted_messages(DataFolder(spark, data_dir).messages()), ["title"]
    )
    return latest.withColumn("object_name", article_key(DEFAULT_PREFIX))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each article key in the feed, topic and corpus to detect lost and duplicate deliveries."""
    data = DataFolder(spark, data_dir)
    return reconcile_deliveries(data.pages(), data.messages(), data.corpus())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each partition, which may indicate message loss."""
    return find_offset_gaps(DataFolder(spark, data_dir).topic().read(spark))


def article_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's revisions, including overwritten ones, and flag edits that changed the label."""
    data = DataFolder(spark, data_dir)
    return build_revision_history(
        get_accepted_messages(data.messages()), data.resources
    )
