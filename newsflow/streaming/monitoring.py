"""Ingestion monitoring: consumer health metrics and poll-to-publish latency."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.times import (
    to_micros,
    period_number,
    published_instant,
    utc_hour,
)
from newsflow.operators.feed import extract_article_occurrences
from newsflow.operators.messages import (
    get_accepted_messages,
    decode_messages,
    is_accepted,
)
from newsflow.schemas import ARTICLE_KEY, MESSAGE_ID
from newsflow.scratch import materialize
from newsflow.sources.feed import Feed
from newsflow.sources.topic import Topic, drop_redeliveries
from newsflow.sources.versioned import VersionedTable
from newsflow.streaming.runner import StreamRun, start_foreach_batch


class IngestHealth:
    """Track total, rejected, undated and stale message counts and the offset range per partition and UTC hour."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stale_after: timedelta = timedelta(hours=24),
    ):
        self._spark = spark
        self._stale_after = stale_after
        schema = (
            "msg_partition int, window_start timestamp, messages bigint, rejected bigint, undated bigint, "
            "stale bigint, first_offset bigint, last_offset bigint"
        )
        self._figures = VersionedTable(
            spark, path, schema, ["window_start", "msg_partition"]
        )

    def start(self, topic: Topic, run_config: StreamRun) -> StreamingQuery:
        age_micros = unix_micros("msg_time") - unix_micros(published_instant())
        messages_df = decode_messages(
            topic.subscribe(self._spark, run_config.checkpoint)
        ).select(
            *MESSAGE_ID,
            utc_hour(col("msg_time")).alias("window_start"),
            is_accepted().alias("accepted"),
            age_micros.alias("age"),
        )
        accepted = col("accepted")
        metrics_df = (
            drop_redeliveries(messages_df, topic)
            .groupBy("msg_partition", "window_start")
            .agg(
                count("*").alias("messages"),
                count_if(~accepted).alias("rejected"),
                count_if(accepted & col("age").isNull()).alias("undated"),
                count_if(accepted & (col("age") > to_micros(self._stale_after))).alias(
                    "stale"
                ),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
            )
        )
        return start_foreach_batch(
            metrics_df,
            lambda updates_df, batch_id: self._figures.commit(batch_id, updates_df),
            run_config,
            "update",
        )

    def read(self) -> DataFrame:
        return self._figures.read()


class DeliveryLatency:
    """For each polled article, count the same-key messages that follow ``within`` a time limit and the first one's latency.

    A stream-stream join would require a watermark and, for a hot key, would pair every occurrence with every
    message. Instead, both streams are unioned into events and grouped by key and by period of length ``within``.
    An occurrence can only match messages in its own period or the next, so each message is also assigned to the
    preceding period. Running counts then give the matches, and each batch recomputes only the affected groups.
    """

    _GROUP = ("period", *ARTICLE_KEY)

    def __init__(
        self, spark: SparkSession, path: str, within: timedelta = timedelta(minutes=10)
    ):
        self._spark, self._within = spark, within
        self._events = VersionedTable(
            spark,
            f"{path}/events",
            "period bigint, published_at string, uuid string, poll_id bigint, pos int, "
            "msg_partition int, msg_offset bigint, elapsed bigint",
            [*self._GROUP, "poll_id", "pos", *MESSAGE_ID],
        )
        self._latencies = VersionedTable(
            spark,
            f"{path}/latencies",
            "poll_id bigint, pos int, uuid string, matches bigint, latency_micros bigint",
            ["poll_id", "pos"],
        )

    def start(self, feed: Feed, topic: Topic, run_config: StreamRun) -> StreamingQuery:
        polled_df = self._file(
            extract_article_occurrences(feed.stream(self._spark)),
            "polled_at",
            periods_back=[0],
        )
        sent_df = self._file(
            get_accepted_messages(topic.subscribe(self._spark, run_config.checkpoint)),
            "msg_time",
            [0, 1],
        )
        events_df = polled_df.unionByName(sent_df, allowMissingColumns=True).select(
            *self._events.columns
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_events_df = materialize(batch_df.distinct())
            self._events.commit(batch_id, new_events_df)
            # The first batch has no earlier events to fetch.
            affected_df = (
                self._events.matching(
                    new_events_df.select(*self._GROUP), before=batch_id + 1
                )
                if batch_id
                else new_events_df
            )
            self._latencies.commit(batch_id, self._match(affected_df))

        return start_foreach_batch(events_df, process_batch, run_config)

    def read(self) -> DataFrame:
        return self._latencies.read()

    def _file(self, df: DataFrame, time_col: str, periods_back: list[int]) -> DataFrame:
        """Assign each row to one ``period`` per ``periods_back`` entry, with the microseconds ``elapsed`` since its start."""
        return (
            df.withColumn("back", explode(lit(periods_back)))
            .withColumn(
                "period", period_number(col(time_col), self._within) - col("back")
            )
            .withColumn(
                "elapsed",
                unix_micros(time_col) - col("period") * to_micros(self._within),
            )
        )

    def _match(self, events_df: DataFrame) -> DataFrame:
        """Compute the match count and first-message latency for each article occurrence.

        An occurrence matches messages at or after its ``phase`` (offset within the period) in its own period, and
        at or before that phase in the next. Each group's messages are pre-aggregated to one row per timestamp.
        """
        period_micros = to_micros(self._within)
        elapsed = col("elapsed")
        message_count = col("messages")
        group_window = Window.partitionBy(*self._GROUP)
        period_windows = [
            (elapsed < period_micros, group_window.orderBy(desc("phase"))),
            (elapsed >= period_micros, group_window.orderBy("phase")),
        ]
        match_count = sum(
            F.sum(when(in_period, message_count).otherwise(0)).over(window)
            for in_period, window in period_windows
        )
        first_match_times = (
            F.min(when(in_period & (message_count > 0), elapsed)).over(window)
            for in_period, window in period_windows
        )
        latency = least(*first_match_times) - elapsed
        return (
            events_df.groupBy(*self._GROUP, "poll_id", "pos", "elapsed")
            .agg(count("msg_offset").alias("messages"))
            .withColumn("phase", elapsed % period_micros)
            .select(
                "poll_id",
                "pos",
                "uuid",
                match_count.alias("matches"),
                latency.alias("latency_micros"),
            )
            .filter(col("poll_id").isNotNull())
        )
