"""The article topic, backed by Kafka or a folder of Parquet files. Both use ``schemas.MESSAGE``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from newsflow import schemas
from newsflow.filesystem import Location
from newsflow.operators.joins import join_lookup
from newsflow.sources.files import stream_parquet
from newsflow.sources.versioned import VersionedTable

# Where a new consumer starts: the earliest offsets, the latest offsets, or the offsets at a timestamp.
StartPosition = Literal["earliest", "latest"] | datetime

_KAFKA_COLUMN_MAPPING = {
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_time",
    "topic": "topic",
    "key": "msg_key",
    "value": "msg_value",
    "headers": "msg_headers",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, accessed through Spark's ``spark-sql-kafka`` connector.

    With ``api_key`` and ``api_secret`` the connection uses SASL/PLAIN over TLS. ``options`` are passed
    through to the connector, for example ``maxOffsetsPerTrigger`` or ``minPartitions``.
    """

    servers: str
    name: str
    api_key: str = field(default="", repr=False)
    api_secret: str = field(default="", repr=False)
    start: StartPosition = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    # Spark tracks the offsets itself, and reads each of them once.
    redelivers: bool = False

    def connection_options(self) -> dict[str, str]:
        base_options = {"kafka.bootstrap.servers": self.servers}
        if self.api_key:
            credentials = f"username={_jaas_quote(self.api_key)} password={_jaas_quote(self.api_secret)}"
            base_options |= {
                "kafka.security.protocol": "SASL_SSL",
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": (
                    f"org.apache.kafka.common.security.plain.PlainLoginModule required {credentials};"
                ),
            }
        return base_options | dict(self.options)

    def reader_options(self, start: StartPosition) -> dict[str, str]:
        if isinstance(start, datetime):
            start_options = {
                "startingTimestamp": str(round(start.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        else:
            start_options = {"startingOffsets": start}
        return (
            {"subscribe": self.name, "includeHeaders": "true"}
            | start_options
            | self.connection_options()
        )

    def writer_options(self) -> dict[str, str]:
        return {"topic": self.name} | self.connection_options()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained in the topic."""
        return from_kafka(
            spark.read.load(format="kafka", **self.reader_options("earliest"))
        )

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return from_kafka(
            spark.readStream.load(format="kafka", **self.reader_options(self.start))
        )

    def publish(self, messages: DataFrame) -> None:
        to_kafka(messages).write.save(format="kafka", **self.writer_options())

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer with at-least-once delivery."""
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self.writer_options())
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, for replaying recorded messages or running without a broker.

    A folder supports either a single streaming writer or any number of sequential batch writers.
    """

    path: str
    name: str = "articles"
    start: StartPosition = "earliest"
    files_per_batch: int | None = None

    # A recorded topic may contain redelivered messages. Output written by ``sink`` never does.
    redelivers: bool = True

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the folder."""
        return spark.read.schema(schemas.MESSAGE).parquet(self.path)

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream messages from ``start``. Starting offsets are computed once and stored with the checkpoint."""
        messages = stream_parquet(
            spark, self.path, schemas.MESSAGE, self.files_per_batch
        )
        if self.start == "earliest":
            return messages
        offsets_table = VersionedTable(
            spark,
            f"{checkpoint}/start",
            "msg_partition int, start_offset bigint",
            ["msg_partition"],
        )
        if offsets_table.last_version() is None:
            offsets_table.commit(0, self._start_offsets(spark))
        return (
            join_lookup(messages, offsets_table.read(), ["msg_partition"], uses=lit(1))
            .filter(
                col("start_offset").isNull()
                | (col("msg_offset") >= col("start_offset"))
            )
            .drop("start_offset")
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages under unused partition numbers, so they aren't mistaken for redeliveries."""
        spark = messages.sparkSession
        if Location(spark, f"{self.path}/_spark_metadata").exists():
            raise ValueError(
                f"A stream publishes to {self.path}; readers wouldn't see other messages there."
            )
        next_partition = 0
        if Location(spark, self.path).exists():
            next_partition = (
                self.read(spark)
                .agg(coalesce(F.max("msg_partition") + 1, lit(0)))
                .first()[0]
            )
        renumbered_df = messages.withColumn(
            "msg_partition", col("msg_partition") + next_partition
        )
        self._complete(renumbered_df).write.mode("append").parquet(self.path)

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer with exactly-once delivery."""
        return (
            self._complete(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _complete(self, messages: DataFrame) -> DataFrame:
        return messages.withColumns(
            {"topic": lit(self.name), "msg_key": lit(None).cast("binary")}
        )

    def _start_offsets(self, spark: SparkSession) -> DataFrame:
        offset = F.max("msg_offset") + 1
        if isinstance(self.start, datetime):
            offset = coalesce(
                F.min(when(col("msg_time") >= self.start, col("msg_offset"))), offset
            )
        return (
            self.read(spark).groupBy("msg_partition").agg(offset.alias("start_offset"))
        )


Topic = KafkaTopic | FolderTopic


def read_article_stream(
    spark: SparkSession, topic: Topic, checkpoint: str
) -> DataFrame:
    """Read the topic as a stream, with redelivered messages removed."""
    return drop_redeliveries(topic.subscribe(spark, checkpoint), topic)


def drop_redeliveries(messages: DataFrame, topic: Topic) -> DataFrame:
    """Deduplicate a stream read from ``topic`` by message ID.

    Kafka needs no deduplication state. For a folder, the state holds one partition and offset per message.
    No watermark is used, as it would drop late messages or let late duplicates through.
    """
    return (
        messages.dropDuplicates(list(schemas.MESSAGE_ID))
        if topic.redelivers
        else messages
    )


def from_kafka(records: DataFrame) -> DataFrame:
    return records.select(
        *(col(source).alias(target) for source, target in _KAFKA_COLUMN_MAPPING.items())
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to keyless records, leaving Kafka to assign the partition, offset and timestamp."""
    return messages.select(
        col("msg_value").alias("value"), col("msg_headers").alias("headers")
    )


def _jaas_quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
