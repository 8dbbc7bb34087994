"""Streaming ingestion: feed to topic, topic to landing zone, and an event for each new article."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from newsflow.operators.feed import parse_pages, unnest_feed
from newsflow.operators.messages import (
    get_accepted_messages,
    decode_messages,
    encode_elements,
)
from newsflow.schemas import ARTICLE_KEY, MESSAGE_ID
from newsflow.sources.feed import Feed
from newsflow.sources.landing import LandingZone
from newsflow.sources.topic import Topic, read_article_stream
from newsflow.streaming.runner import StreamRun, start

# Polling interval that stays within the live feed's quota.
LIVE_POLL_INTERVAL = "120 seconds"

NEW_ARTICLES_SCHEMA = "published_at string, uuid string, msg_partition int, msg_offset bigint, title string"

_NUM_SALT_BUCKETS = 256


def stream_feed_to_topic(
    spark: SparkSession, feed: Feed, topic: Topic, config: StreamRun
) -> StreamingQuery:
    """Publish one message per element of each valid feed page.

    Invalid pages are skipped and counted as ``failed`` in the query progress, under the ``feed`` observed metrics.
    """
    failed_count = count_if(~col("status").isin("ok", "empty")).alias("failed")
    pages = parse_pages(feed.stream(spark)).observe(
        "feed", count("*").alias("polls"), failed_count
    )
    return start(spark, topic.sink(encode_elements(unnest_feed(pages))), config)


def stream_to_landing(
    spark: SparkSession,
    topic: Topic,
    zone: LandingZone,
    config: StreamRun,
    run_number: int = 1,
) -> StreamingQuery:
    """Write each message to the landing zone once: articles to the log, rejected messages to quarantine.

    A failed write fails its micro-batch, which is retried on restart. ``run_number`` is stored with each row
    to identify the job run that wrote it. The ``landing`` observed metrics report the ``rejected`` count.
    """
    rejected_count = count("reason").alias("rejected")
    messages = decode_messages(
        read_article_stream(spark, topic, config.checkpoint)
    ).observe("landing", rejected_count)
    return start(spark, zone.land_articles(messages, run_number), config)


def stream_new_article_events(
    spark: SparkSession, topic: Topic, path: str, config: StreamRun
) -> StreamingQuery:
    """Append one ``NEW_ARTICLES_SCHEMA`` row to ``path`` the first time each article key is seen.

    Deduplicating on a salted key first limits skew: the task that handles a hot article key receives a
    bounded number of rows for it.
    """
    new_articles = (
        get_accepted_messages(topic.subscribe(spark, config.checkpoint))
        .select(
            *ARTICLE_KEY,
            *MESSAGE_ID,
            "title",
            pmod(F.hash(*MESSAGE_ID), lit(_NUM_SALT_BUCKETS)).alias("salt")
        )
        .dropDuplicates([*ARTICLE_KEY, "salt"])
        .drop("salt")
        .dropDuplicates(list(ARTICLE_KEY))
    )
    return start(
        spark, new_articles.writeStream.format("parquet").option("path", path), config
    )
