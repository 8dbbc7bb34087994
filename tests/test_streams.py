"""Check that streaming output is correct regardless of micro-batch boundaries and restarts.

Messages arrive in random order, split across three files. Each stream is stopped after the first file and later
replays its final batch, simulating a crash between writing the output and committing the checkpoint.
"""

from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from newsflow import schemas
from newsflow.models.logistic import Weights
from newsflow.models.sentiment import SentimentModel
from newsflow.operators.counts import count_words
from newsflow.operators.messages import decode_messages
from newsflow.plans.data_folder import DataFolder
from newsflow.plans.sql import expand_subqueries
from newsflow.scratch import materialize
from newsflow.sources.feed import RecordedFeed
from newsflow.sources.landing import LandingZone
from newsflow.sources.table import Table
from newsflow.sources.topic import FolderTopic
from newsflow.streaming import ingest, scoring
from newsflow.streaming.current import CategoryWindows, LiveWordCounts, NegativeAlerts
from newsflow.streaming.monitoring import DeliveryLatency, IngestHealth
from newsflow.streaming.outlets import OutletSessions, SlidingWindowTone
from newsflow.streaming.runner import StreamRun
from tests import awkward
from tests.comparison import assert_matches_sql, collect_column, collect_rows
from tests.samples import add_stream_file, article, make_message, make_feed_page


@dataclass
class StreamHarness:
    """File-backed topic and feed sources, with checkpoint and output paths for a single stream."""

    spark: SparkSession
    data: DataFolder
    folder: Path

    def __post_init__(self):
        self.topic = FolderTopic(f"{self.folder}/topic", files_per_batch=1)
        self.feed = RecordedFeed(f"{self.folder}/feed", files_per_batch=1)
        self.run, self.output = (
            StreamRun(f"{self.folder}/checkpoint"),
            f"{self.folder}/output",
        )

    def send(self, *messages: dict) -> None:
        add_stream_file(Path(self.topic.path), list(messages), schemas.MESSAGE)

    def forget_last_commit(self) -> None:
        commits_dir = Path(self.run.checkpoint, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


def published(site: StreamHarness) -> DataFrame:
    topic = FolderTopic(site.output)
    ingest.stream_feed_to_topic(
        site.spark, site.feed, topic, site.run
    ).awaitTermination()
    return decode_messages(topic.read(site.spark)).selectExpr("raw AS message")


def landing_zone(site: StreamHarness) -> LandingZone:
    ingest.stream_to_landing(
        site.spark, site.topic, LandingZone(site.output), site.run
    ).awaitTermination()
    return LandingZone(site.output)


def landed_and_quarantined(site: StreamHarness) -> DataFrame:
    zone = landing_zone(site)
    combined_df = zone.log(site.spark).unionByName(
        zone.quarantine(site.spark), allowMissingColumns=True
    )
    return combined_df.select(*schemas.MESSAGE_ID, "reason")


def announced(site: StreamHarness) -> DataFrame:
    ingest.stream_new_article_events(
        site.spark, site.topic, site.output, site.run
    ).awaitTermination()
    return (
        Table(site.output)
        .read(site.spark, ingest.NEW_ARTICLES_SCHEMA)
        .select(*schemas.ARTICLE_KEY)
    )


def labels(site: StreamHarness) -> DataFrame:
    scoring.start_label_stream(
        site.spark, site.topic, site.data.resources, Table(site.output), site.run
    ).awaitTermination()
    return Table(site.output).read(site.spark, scoring.MESSAGE_LABELS_SCHEMA)


def features(site: StreamHarness) -> DataFrame:
    word_counts = materialize(count_words(site.data.analyzed()))
    output = Table(site.output)
    scoring.start_feature_stream(
        site.spark, site.topic, site.data.resources, word_counts, output, site.run
    ).awaitTermination()
    return output.read(site.spark, scoring.MESSAGE_FEATURES_SCHEMA)


def predictions(site: StreamHarness) -> DataFrame:
    word_counts = materialize(count_words(site.data.analyzed()))
    output = Table(site.output)
    model = SentimentModel(Weights(0.5, 2**-10, -(2**-10)), word_counts, summary=None)
    scoring.start_prediction_stream(
        site.spark, site.topic, site.data.resources, model, output, site.run
    ).awaitTermination()
    return output.read(site.spark, scoring.MESSAGE_PREDICTIONS_SCHEMA)


PREDICTIONS_SQL = """
    SELECT msg_partition, msg_offset, feature[2] AS positive_freq, feature[3] AS negative_freq,
           1 / (1 + exp((feature[3] - feature[2]) / 1024 - 0.5)) AS probability,
           (probability >= 0.5)::INT AS predicted_label
    FROM ${stream_feature_scoring}
"""


def make_incremental_runner(stream_cls: type):
    def run(site: StreamHarness) -> DataFrame:
        stream_cls(site.spark, site.output).start(
            site.topic, site.data.resources, site.run
        ).awaitTermination()
        return stream_cls(site.spark, site.output).read()

    return run


def alerts(site: StreamHarness) -> DataFrame:
    NegativeAlerts(site.spark, site.output).set_baseline(site.data.labelled())
    return make_incremental_runner(NegativeAlerts)(site)


def health(site: StreamHarness) -> DataFrame:
    IngestHealth(site.spark, site.output).start(site.topic, site.run).awaitTermination()
    return IngestHealth(site.spark, site.output).read()


def latencies(site: StreamHarness) -> DataFrame:
    DeliveryLatency(site.spark, site.output).start(
        site.feed, site.topic, site.run
    ).awaitTermination()
    return DeliveryLatency(site.spark, site.output).read()


STREAMS = {
    "alerts": (alerts, "FROM ${stream_negative_alerts}"),
    "category_windows": (
        make_incremental_runner(CategoryWindows),
        "FROM ${stream_category_windows}",
    ),
    "word_counts": (
        make_incremental_runner(LiveWordCounts),
        "FROM ${stream_word_counts}",
    ),
    "sliding_tone": (
        make_incremental_runner(SlidingWindowTone),
        "FROM ${stream_source_sliding}",
    ),
    "bursts": (make_incremental_runner(OutletSessions), "FROM ${stream_source_bursts}"),
    "latencies": (latencies, "FROM ${stream_delivery_latency}"),
    "health": (health, "FROM ${stream_ingest_health}"),
    "labels": (labels, "FROM ${stream_sentiment_labels}"),
    "features": (features, "FROM ${stream_feature_scoring}"),
    "predictions": (predictions, PREDICTIONS_SQL),
    "published": (published, "SELECT message FROM ${feed_to_topic}"),
    "landed": (
        lambda site: landing_zone(site).objects(site.spark),
        "FROM ${topic_to_landing}",
    ),
    "logged": (
        landed_and_quarantined,
        "SELECT msg_partition, msg_offset, reason FROM ${checked_messages}",
    ),
    "announced": (announced, "SELECT published_at, uuid FROM ${topic_to_landing}"),
}


def run_with_interruptions(name: str, site: StreamHarness) -> pa.Table:
    run_stream = STREAMS[name][0]
    for batch_index in range(3):
        site.send(*awkward.TABLES["topic_messages"][batch_index::3])
        add_stream_file(
            Path(site.feed.path),
            awkward.TABLES["feed_pages"][batch_index::3],
            schemas.FEED_PAGE,
        )
        if batch_index != 1:
            run_stream(site)
    site.forget_last_commit()
    return run_stream(site).toArrow()


@pytest.fixture(scope="module")
def new_site(spark, awkward_dir, tmp_path_factory):
    def make_harness() -> StreamHarness:
        session = spark.newSession()
        return StreamHarness(
            session, DataFolder(session, awkward_dir), tmp_path_factory.mktemp("site")
        )

    return make_harness


@pytest.fixture(scope="module")
def results(pool, selected, new_site):
    names = [
        case["name"] for case in selected(test_batches_stops_and_replays_change_nothing)
    ]
    return {
        name: pool.submit(run_with_interruptions, name, new_site()) for name in names
    }


@pytest.mark.parametrize("name", STREAMS)
def test_batches_stops_and_replays_change_nothing(results, awkward_dir, name):
    assert results[name].result().num_rows > 0
    assert_matches_sql(
        results[name].result(), expand_subqueries(STREAMS[name][1]), awkward_dir
    )


def test_uses_rocksdb_state_store_and_preserves_session_config(new_site):
    site = new_site()
    original_conf = site.spark.conf.getAll
    site.send(make_message(1, article()))
    query = ingest.stream_new_article_events(
        site.spark, site.topic, site.output, site.run
    )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert site.spark.conf.getAll == original_conf


def test_observed_metrics_report_failed_polls_and_rejected_messages(new_site):
    site = new_site()
    add_stream_file(
        Path(site.feed.path),
        [
            make_feed_page(1, [article(), "no article"]),
            make_feed_page(2, []),
            make_feed_page(3, None),
        ],
        schemas.FEED_PAGE,
    )
    publish_query = ingest.stream_feed_to_topic(
        site.spark, site.feed, site.topic, StreamRun(f"{site.folder}/publishing")
    )
    publish_query.awaitTermination()
    landing_query = ingest.stream_to_landing(
        site.spark, site.topic, LandingZone(site.output), site.run
    )
    landing_query.awaitTermination()
    assert publish_query.lastProgress.observedMetrics["feed"].asDict() == {
        "polls": 3,
        "failed": 1,
    }
    assert landing_query.lastProgress.observedMetrics["landing"].rejected == 1


def test_article_is_stale_only_after_24_hours(new_site):
    site = new_site()
    site.send(
        make_message(1, article(), minutes=24 * 60),
        make_message(2, article(), minutes=24 * 60 + 0.001),
    )
    assert [(row["messages"], row["stale"]) for row in collect_rows(health(site))] == [
        (2, 1)
    ]


def test_article_update_retracts_alert(new_site):
    site = new_site()
    site.send(
        *(
            make_message(offset, article(uuid, "bad", categories=["tech"]))
            for offset, uuid in enumerate("ab")
        )
    )
    assert collect_column(alerts(site), "negative") == [2]
    site.send(make_message(3, article("b", None), minutes=1))
    assert collect_rows(alerts(site)) == []


def test_late_message_merges_two_sessions(new_site):
    site = new_site()
    site.send(
        make_message(1, article(), minutes=0), make_message(2, article(), minutes=60)
    )
    assert collect_column(
        make_incremental_runner(OutletSessions)(site), "messages"
    ) == [1, 1]
    site.send(make_message(3, article(), minutes=30))
    assert collect_column(
        make_incremental_runner(OutletSessions)(site), "messages"
    ) == [3]


def test_articles_with_out_of_range_years_are_landed(new_site):
    site = new_site()
    timestamps = ["0000-01-01T00:00:00+01:00", "9999-12-31T23:00:00-02:00"]
    site.send(
        *(
            make_message(offset, article(published_at=timestamp))
            for offset, timestamp in enumerate(timestamps)
        )
    )
    days_df = (
        landing_zone(site)
        .objects(site.spark)
        .selectExpr("published_at", "string(published_day) AS day")
    )
    assert collect_column(days_df, "day", "published_at") == [
        "-0001-12-31",
        "+10000-01-01",
    ]
