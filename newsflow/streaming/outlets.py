"""Per-outlet activity metrics for the topic. All messages are counted, without deduplicating by article."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.articles import NEGATIVE, count_label
from newsflow.functions.basic import to_exact_decimal
from newsflow.functions.times import to_micros, period_number
from newsflow.operators.joins import broadcast_if_small
from newsflow.operators.messages import get_accepted_messages
from newsflow.operators.polarity import label_articles
from newsflow.resources import LanguageResources
from newsflow.scratch import materialize
from newsflow.sources.topic import Topic, read_article_stream
from newsflow.sources.versioned import VersionedTable
from newsflow.streaming.runner import StreamRun, start_foreach_batch


class SlidingWindowTone:
    """Aggregate volume and sentiment per outlet over UTC-aligned sliding windows of message time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
    ):
        self._spark = spark
        self._length = window_duration
        self._slide = slide_duration
        schema = "window_start timestamp, source string, messages bigint, negative bigint, polarity_sum decimal(32,15)"
        self._totals = VersionedTable(spark, path, schema, ["window_start", "source"])

    def start(
        self, topic: Topic, resources: LanguageResources, run_config: StreamRun
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            deltas_df = materialize(
                label_articles(get_accepted_messages(batch_df), resources)
                .groupBy(window("msg_time", self._length, self._slide), "source")
                .agg(
                    count("*").alias("messages"),
                    count_label(NEGATIVE),
                    F.sum(to_exact_decimal(col("polarity"))).alias("polarity_sum"),
                )
                .withColumn("window_start", col("window.start"))
                .drop("window")
            )
            self._totals.commit(
                batch_id, self._totals.added(deltas_df, before=batch_id)
            )

        return start_foreach_batch(
            read_article_stream(self._spark, topic, run_config.checkpoint),
            process_batch,
            run_config,
        )

    def read(self) -> DataFrame:
        mean_polarity = col("polarity_sum").cast("double") / col("messages")
        return self._totals.read().select(
            "source",
            "window_start",
            "messages",
            "negative",
            mean_polarity.alias("mean_polarity"),
        )


class OutletSessions:
    """Group each outlet's messages into sessions in which consecutive messages are at most ``gap`` apart.

    Spark's session windows require a watermark and process all of an outlet's messages in one task. Instead,
    messages are pre-aggregated into one span per outlet and period of length ``gap``; a span cannot cross a session
    boundary. Spans are then merged with stored sessions within ``gap`` of them, so late data can merge two sessions.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        self._spark, self._gap = spark, gap
        schema = "source string, first_time timestamp, last_time timestamp, messages bigint, negative bigint"
        self._bursts = VersionedTable(
            spark, path, schema, ["last_time", "first_time", "source"]
        )

    def start(
        self, topic: Topic, resources: LanguageResources, run_config: StreamRun
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            messages_df = get_accepted_messages(batch_df).filter(
                col("source").isNotNull()
            )
            spans_df = materialize(self._spans(label_articles(messages_df, resources)))
            intervals_df = materialize(
                self._numbered(self._reached_by(spans_df, batch_id), spans_df)
            )
            sessions_df = intervals_df.groupBy("source", "burst").agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("messages").alias("messages"),
                F.sum("negative").alias("negative"),
            )
            self._bursts.commit(
                batch_id, sessions_df, replacing=intervals_df.filter(~col("is_new"))
            )

        return start_foreach_batch(
            read_article_stream(self._spark, topic, run_config.checkpoint),
            process_batch,
            run_config,
        )

    def read(self) -> DataFrame:
        return self._bursts.read()

    def _spans(self, labelled_df: DataFrame) -> DataFrame:
        return (
            labelled_df.groupBy(
                "source", period_number(col("msg_time"), self._gap).alias("period")
            )
            .agg(
                F.min("msg_time").alias("first_time"),
                F.max("msg_time").alias("last_time"),
                count("*").alias("messages"),
                count_label(NEGATIVE),
            )
            .drop("period")
        )

    def _reached_by(self, spans_df: DataFrame, batch_id: int) -> DataFrame:
        """Return stored sessions within ``gap`` of a new span. The scan skips sessions that ended too early to match."""
        bounds_df = spans_df.select(
            col("source").alias("outlet"),
            timestamp_micros(unix_micros("first_time") - to_micros(self._gap)).alias(
                "since"
            ),
            timestamp_micros(unix_micros("last_time") + to_micros(self._gap)).alias(
                "until"
            ),
        )
        lower_bound = timestamp_micros(
            lit(bounds_df.agg(unix_micros(F.min("since"))).first()[0])
        )
        overlaps = expr(
            "source = outlet AND last_time >= since AND first_time <= until"
        )
        bounds_df = broadcast_if_small(bounds_df)
        return self._bursts.part(
            lambda df: df.filter(col("last_time") >= lower_bound).join(
                bounds_df, overlaps, "left_semi"
            ),
            batch_id,
        )

    def _numbered(self, stored_df: DataFrame, spans_df: DataFrame) -> DataFrame:
        """Union the new spans with the affected stored sessions and assign each a session number in ``burst``."""
        intervals_df = stored_df.withColumn("is_new", lit(False)).unionByName(
            spans_df.withColumn("is_new", lit(True))
        )
        outlet_window = Window.partitionBy("source").orderBy("first_time", "is_new")
        max_previous_end = F.max("last_time").over(
            outlet_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = unix_micros("first_time") - unix_micros(
            max_previous_end
        ) > to_micros(self._gap)
        return intervals_df.withColumn("apart", exceeds_gap).withColumn(
            "burst", count_if("apart").over(outlet_window)
        )
