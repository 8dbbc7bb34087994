"""Read input tables stored in a folder as ``<name>.parquet``, each a single file or a directory of files."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from newsflow import schemas
from newsflow.operators.leakage import labelled_words
from newsflow.operators.polarity import label_articles
from newsflow.operators.words import analyze_articles, get_articles_with_words
from newsflow.plans.common import create_initial_run, new_path
from newsflow.resources import LanguageResources
from newsflow.sources.feed import RecordedFeed
from newsflow.sources.files import repartition_small_scan
from newsflow.sources.landing import LandingZone
from newsflow.sources.topic import FolderTopic, StartPosition
from newsflow.streaming.ingest import stream_to_landing


@dataclass
class DataFolder:
    """Input tables for the predefined queries, read with their declared schemas."""

    spark: SparkSession
    path: str

    @cached_property
    def resources(self) -> LanguageResources:
        return LanguageResources.from_folder(self.spark, self.path)

    def corpus(self) -> DataFrame:
        """Read stored articles without repartitioning, for queries that shuffle first or do little work per row."""
        return self._read("articles", schemas.STORED_ARTICLE)

    def articles(self) -> DataFrame:
        """Read stored articles, repartitioning small inputs to use all cores."""
        return repartition_small_scan(self.corpus())

    def labelled(self) -> DataFrame:
        return label_articles(self.articles(), self.resources)

    def worded(self, keep_empty: bool = True) -> DataFrame:
        return get_articles_with_words(self.articles(), self.resources, keep_empty)

    def analyzed(self, keep_empty: bool = True) -> DataFrame:
        return analyze_articles(self.articles(), self.resources, keep_empty)

    def labelled_words(self) -> DataFrame:
        return labelled_words(self.articles(), self.resources)

    def objects(self) -> DataFrame:
        """Read the bucket objects, one row per file."""
        return repartition_small_scan(
            self._read("bucket_objects", schemas.BUCKET_OBJECT)
        )

    def nouns(self) -> DataFrame:
        return self._read("nouns", schemas.NOUNS)

    def feed(self) -> RecordedFeed:
        return RecordedFeed(self._path_of("feed_pages"))

    def pages(self) -> DataFrame:
        return repartition_small_scan(self.feed().read(self.spark))

    def topic(self, start: StartPosition = "earliest") -> FolderTopic:
        return FolderTopic(self._path_of("topic_messages"), start=start)

    def messages(self) -> DataFrame:
        """Read the topic as a batch DataFrame, including redelivered messages."""
        return repartition_small_scan(self.topic().read(self.spark))

    def repairs(self) -> DataFrame:
        """Read the replacement values submitted for topic messages."""
        return self._read("message_repairs", schemas.MESSAGE_REPAIR)

    def landed(self) -> LandingZone:
        """Stream the entire topic into a new landing zone in the shared scratch folder and return the zone."""
        zone = LandingZone(new_path(self.spark, "landing"))
        stream_to_landing(
            self.spark, self.topic(), zone, create_initial_run(self.spark)
        ).awaitTermination()
        return zone

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path_of(name))

    def _path_of(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"
