"""Batch job that writes the feature table."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from newsflow.functions.times import end_of_day
from newsflow.operators.features import sentiment_features
from newsflow.operators.objects import is_readable, scan_articles
from newsflow.resources import LanguageResources
from newsflow.schemas import ARTICLE_FIELDS, BUCKET_OBJECT, FEATURES
from newsflow.scratch import materialize, scratch_scope
from newsflow.sources.feed import Feed
from newsflow.sources.landing import LandingZone
from newsflow.sources.table import Table
from newsflow.sources.topic import Topic
from newsflow.streaming.ingest import stream_feed_to_topic, stream_to_landing
from newsflow.streaming.runner import StreamRun


@dataclass(frozen=True)
class FeatureJob:
    """Computes ``sentiment_features`` for a corpus and writes them to ``target``.

    A new article changes the features of every article that shares a word with it, so each run recomputes the full
    corpus instead of processing new articles incrementally.
    """

    resources: LanguageResources
    target: Table
    repeat_words: bool = True

    @scratch_scope()
    def append(self, articles: DataFrame) -> None:
        """Append the features of a corpus, creating the table if it doesn't exist."""
        self.target.append(self._features(articles))

    @scratch_scope()
    def append_from_bucket(
        self, objects: DataFrame, prefix: str, quarantine: Table
    ) -> None:
        """Append the features of a bucket's articles and write malformed objects to ``quarantine``."""
        self.append(_parse_and_quarantine(objects, prefix, quarantine))

    def append_from_feed(
        self,
        spark: SparkSession,
        feed: Feed,
        topic: Topic,
        zone: LandingZone,
        checkpoint_dir: str,
    ) -> None:
        """Publish new feed pages, ingest new messages into the landing zone, and append features for the full history.

        On its first run the consumer starts from the earliest offset, so it doesn't miss the messages just published.
        """
        stream_feed_to_topic(
            spark, feed, topic, StreamRun(f"{checkpoint_dir}/publish")
        ).awaitTermination()
        source_topic = replace(topic, start="earliest", redelivers=False)
        stream_to_landing(
            spark, source_topic, zone, StreamRun(f"{checkpoint_dir}/land")
        ).awaitTermination()
        self.append(materialize(zone.corpus(spark)))

    @scratch_scope()
    def append_daily(self, articles: DataFrame, run_date: date) -> None:
        """Append features for all articles landed by the end of ``run_date`` to that date's partition.

        Not idempotent: rerunning a date appends duplicate rows. Use ``refresh`` for safe retries.
        """
        features = self._features(
            articles.filter(col("landed_at") <= end_of_day(run_date))
        )
        self.target.append(
            features.withColumn("run_date", lit(run_date)), partition_by=["run_date"]
        )

    @scratch_scope()
    def refresh(self, spark: SparkSession, zone: LandingZone, run_date: date) -> None:
        """Overwrite the ``run_date`` partition with features as of the end of that day, even if the result is empty.

        Other partitions are unchanged. The target table is validated before any processing.
        """
        self.target.check_dated(spark, FEATURES, "run_date")
        articles = materialize(zone.corpus(spark, as_of=run_date))
        self.target.replace_date(self._features(articles), "run_date", run_date)

    @scratch_scope()
    def refresh_from_store(
        self, spark: SparkSession, zone: LandingZone, quarantine: Table, run_date: date
    ) -> None:
        """Like ``refresh``, but use the landing zone's current contents, including imported objects.

        Malformed objects are written to ``quarantine``.
        """
        self.target.check_dated(spark, FEATURES, "run_date")
        articles = _parse_and_quarantine(zone.bucket(spark), zone.prefix, quarantine)
        self.target.replace_date(self._features(articles), "run_date", run_date)

    def _features(self, articles: DataFrame) -> DataFrame:
        return sentiment_features(articles, self.resources, self.repeat_words)


def _parse_and_quarantine(
    objects: DataFrame, prefix: str, quarantine: Table
) -> DataFrame:
    """Return a bucket's valid articles, quarantining each version of a malformed object only once across runs.

    Opening one file per article is the most expensive step, so the bucket is scanned only once.
    """
    spark = objects.sparkSession
    bad_record = when(
        ~is_readable(), struct("object_name", "updated_at", "content")
    ).alias("set_aside")
    scanned = materialize(
        scan_articles(objects, prefix).select("status", bad_record, *ARTICLE_FIELDS)
    )
    malformed = scanned.filter(~is_readable()).select("set_aside.*")
    if quarantine.exists(spark):
        malformed = malformed.join(
            quarantine.read(spark, BUCKET_OBJECT),
            ["object_name", "updated_at"],
            "left_anti",
        )
    quarantine.append(malformed)
    return scanned.filter(is_readable())
