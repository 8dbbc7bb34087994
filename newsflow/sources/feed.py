"""Live and recorded news feed sources. Both return pages as ``(poll_id, polled_at, body)``."""

from dataclasses import dataclass
from functools import partial
from http import HTTPStatus

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from newsflow import schemas
from newsflow.sources import polling
from newsflow.sources.files import stream_parquet
from newsflow.sources.polling import FeedRequest, Transport

# Pickle the polling module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(polling)


def read_feed(
    polls: DataFrame, request: FeedRequest, transport: Transport = polling.over_https
) -> DataFrame:
    """Send one request per row of ``polls`` from the executors. Supports batch and streaming DataFrames.

    ``polls`` must have a ``poll_id`` and any columns the transport needs: for HTTPS, the ``page`` to request.
    """
    schema = "poll_id bigint, polled_at timestamp, http_status int, body string"
    return polls.mapInArrow(partial(polling.answer_polls, request, transport), schema)


def pages_to_responses(pages: DataFrame) -> DataFrame:
    """Add ``http_status`` to recorded pages to match ``read_feed``: 200, or null if the body is missing."""
    return pages.withColumn(
        "http_status", when(col("body").isNotNull(), HTTPStatus.OK.value)
    )


@dataclass(frozen=True)
class LiveFeed:
    """The feed's HTTPS endpoint. Each poll cycle fetches ``pages`` pages using up to ``connections`` tasks."""

    request: FeedRequest
    pages: int = 1
    connections: int = 8
    transport: Transport = polling.over_https

    def read(self, spark: SparkSession) -> DataFrame:
        """Read one poll cycle. Every action on the result sends the requests again."""
        return self._fetch(
            spark.range(self.pages, numPartitions=self._tasks).toDF("poll_id")
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Run one poll cycle per micro-batch. Poll ids keep incrementing across restarts."""
        ticks = spark.readStream.load(
            format="rate-micro-batch",
            rowsPerBatch=self.pages,
            numPartitions=self._tasks,
        )
        return self._fetch(ticks.select(col("value").alias("poll_id")))

    @property
    def _tasks(self) -> int:
        return min(self.pages, self.connections)

    def _fetch(self, poll_ids: DataFrame) -> DataFrame:
        polls = poll_ids.withColumn("page", col("poll_id") % self.pages + 1)
        return read_feed(polls, self.request, self.transport)


@dataclass(frozen=True)
class RecordedFeed:
    """Pages that were fetched earlier and saved as Parquet."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.FEED_PAGE).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, schemas.FEED_PAGE, self.files_per_batch)


Feed = LiveFeed | RecordedFeed
