"""The landing zone: every message from the topic, partitioned by outcome and publication day."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    shiftleft,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from newsflow import schemas
from newsflow.filesystem import Location
from newsflow.functions.articles import article_key
from newsflow.functions.times import end_of_day, published_day
from newsflow.operators.joins import split_by_key_uniqueness
from newsflow.operators.messages import is_accepted, message_block_id
from newsflow.operators.versions import get_latest_articles
from newsflow.schemas import ARTICLE_FIELDS, CONTENT_FIELDS, MESSAGE_ID, MESSAGE_ORDER
from newsflow.sources.table import Table
from newsflow.sources.versioned import VersionedTable

DEFAULT_PREFIX = "landing/wire-"

_LANDED_ARTICLE_SCHEMA = f"{schemas.ARTICLE}, object_name string, raw string"
_LOG_SCHEMA = f"{schemas.REJECTED_MESSAGE}, run_number int, {_LANDED_ARTICLE_SCHEMA}, outcome string, published_day date"
_REPAIRED_SCHEMA = f"msg_partition int, msg_offset bigint, msg_time timestamp, {_LANDED_ARTICLE_SCHEMA}, published_day date, repair_id bigint"

# Folders whose names start with an underscore are ignored when reading the log.
_STREAM_COMMITS = "_spark_metadata"
_REPAIRS = "_repairs"
_IMPORTS = "_imports"

_PARTITION_BITS = 16


@dataclass(frozen=True)
class LandingZone:
    """An append-only log of Parquet, ORC or JSON files under ``<path>/outcome=<outcome>/published_day=<day>/``.

    Nothing is overwritten: keys are deduplicated on read, and the last write wins. The outcome is ``accepted`` or
    ``rejected``, so the quarantine is part of the same log, and one commit covers a batch's accepted and rejected
    messages. ``prefix`` is prepended to each article's ``object_name``.

    Repaired messages and objects imported from a bucket are stored in separate tables alongside the log.
    """

    path: str
    prefix: str = DEFAULT_PREFIX
    format: str = "parquet"

    def land_articles(
        self, decoded: DataFrame, run_number: int = 1
    ) -> DataStreamWriter:
        """Return a writer that appends each decoded message exactly once, tagged with ``run_number``.

        Repartitioning by day and message block gives low-volume days few files and high-volume days many tasks.
        """
        accepted = is_accepted()
        rows = decoded.select(
            *MESSAGE_ORDER,
            "reason",
            when(~accepted, col("msg_value")).alias("msg_value"),
            lit(run_number).alias("run_number"),
            *ARTICLE_FIELDS,
            article_key(self.prefix).alias("object_name"),
            when(accepted, col("raw")).alias("raw"),
            when(accepted, "accepted").otherwise("rejected").alias("outcome"),
            when(accepted, published_day()).alias("published_day"),
        )
        return (
            rows.repartition("published_day", message_block_id())
            .writeStream.format(self.format)
            .options(**self._table.all_options)
            .partitionBy("outcome", "published_day")
            .option("path", self.path)
        )

    def land_repairs(self, accepted: DataFrame) -> None:
        """Upsert decoded repairs, each with its ``repair_id``. The same commit resolves the rejected messages."""
        storage_columns = {
            "object_name": article_key(self.prefix),
            "published_day": published_day(),
        }
        self._repairs(accepted.sparkSession).upsert(
            accepted.withColumns(storage_columns)
        )

    def import_objects(self, objects: DataFrame) -> None:
        """Upsert a bucket's objects. A message with the same ``object_name`` takes precedence, regardless of time."""
        self._imports(objects.sparkSession).upsert(objects)

    def log(self, spark: SparkSession) -> DataFrame:
        """Return all accepted or repaired messages, that is, every version of every article."""
        landed = self._read(spark, "accepted").drop("reason", "msg_value")
        return landed.unionByName(
            self.repairs(spark).drop("repair_id"), allowMissingColumns=True
        )

    def repairs(self, spark: SparkSession) -> DataFrame:
        """Return the repaired messages, each with its ``repair_id``."""
        return self._repairs(spark).read()

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Return every rejected message with its reason, original bytes, and whether a repair has ``resolved`` it."""
        rejected = self._read(spark, "rejected").select(
            *MESSAGE_ID, "msg_time", "reason", "msg_value"
        )
        repaired = self.repairs(spark).select(*MESSAGE_ID, lit(True).alias("resolved"))
        return rejected.join(repaired, list(MESSAGE_ID), "left").fillna(
            {"resolved": False}
        )

    def corpus(self, spark: SparkSession, as_of: date | None = None) -> DataFrame:
        """Return the latest version of each article as ``schemas.STORED_ARTICLE``, the input to all jobs and reports.

        With ``as_of``, only messages sent by the end of that UTC day are used. ``landed_at`` is the message timestamp.
        """
        log = self.log(spark)
        if as_of:
            log = log.filter(col("msg_time") <= end_of_day(as_of))
        return get_latest_articles(log).select(
            _generate_article_id(), *ARTICLE_FIELDS, col("msg_time").alias("landed_at")
        )

    def objects(self, spark: SparkSession) -> DataFrame:
        """Return each article's latest version, with its ``object_name``, ``published_day`` and ``raw`` JSON."""
        storage_columns = ["object_name", "published_day", "raw"]
        return get_latest_articles(
            self.log(spark), [*CONTENT_FIELDS, *storage_columns]
        ).select(*ARTICLE_FIELDS, *storage_columns)

    def bucket(self, spark: SparkSession) -> DataFrame:
        """Return the zone as ``schemas.BUCKET_OBJECT``: the latest message per name, or else the imported object.

        Most names are written only once, and their contents aren't shuffled.
        """
        order = struct(*MESSAGE_ORDER)
        messages = self.log(spark).select(
            "object_name", *MESSAGE_ORDER, col("raw").alias("content")
        )
        # Imported objects have null ordering columns, so they sort before any message.
        versions = messages.unionByName(
            self._imports(spark).read(), allowMissingColumns=True
        )
        unique, duplicated = split_by_key_uniqueness(versions, "object_name")
        value_columns = (
            coalesce("msg_time", "updated_at").alias("updated_at"),
            "content",
        )
        latest = duplicated.groupBy("object_name").agg(
            max_by(struct(*value_columns), order).alias("last")
        )
        return unique.select("object_name", *value_columns).unionByName(
            latest.select("object_name", "last.*")
        )

    @property
    def _table(self) -> Table:
        return Table(self.path, self.format)

    def _repairs(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(
            spark, f"{self.path}/{_REPAIRS}", _REPAIRED_SCHEMA, MESSAGE_ID
        )

    def _imports(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(
            spark, f"{self.path}/{_IMPORTS}", schemas.BUCKET_OBJECT, ["object_name"]
        )

    def _read(self, spark: SparkSession, outcome: str) -> DataFrame:
        if not any(
            Location(spark, f"{self.path}/{folder}").exists()
            for folder in (_STREAM_COMMITS, _REPAIRS, _IMPORTS)
        ):
            raise FileNotFoundError(f"There is no landing zone at {self.path}.")
        return (
            self._table.read(spark, _LOG_SCHEMA)
            .filter(col("outcome") == outcome)
            .drop("outcome")
        )


def _generate_article_id() -> Column:
    """Pack a message's offset and partition into one id, or use a negative hash if they don't fit (Kafka's do)."""
    partition, offset = map(col, MESSAGE_ID)
    in_range = partition.between(0, 2**_PARTITION_BITS - 1) & offset.between(
        0, 2 ** (63 - _PARTITION_BITS) - 1
    )
    hashed = xxhash64(partition, offset).bitwiseOR(-(2**63))
    return (
        when(in_range, shiftleft(offset, _PARTITION_BITS) + partition)
        .otherwise(hashed)
        .alias("article_id")
    )
