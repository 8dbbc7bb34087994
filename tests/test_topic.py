"""Tests for topics and the landing zone. All credentials and malformed payloads are synthetic.

No broker is available, so the Kafka tests cover only options and column mappings.
"""

import json
from datetime import date, timedelta

import pytest

from newsflow import schemas
from newsflow.operators.feed import parse_pages, unnest_feed
from newsflow.operators.messages import (
    deduplicate_messages,
    encode_elements,
    encode_messages,
    message_block_id,
)
from newsflow.sources.landing import LandingZone
from newsflow.sources.topic import FolderTopic, KafkaTopic, from_kafka, to_kafka
from newsflow.streaming.ingest import stream_to_landing
from newsflow.streaming.runner import StreamRun
from tests.comparison import collect_column, collect_rows
from tests.samples import (
    T0,
    add_stream_file,
    article,
    corpus,
    make_df,
    make_message,
    make_feed_page,
)


def test_kafka_credentials_enable_sasl_ssl():
    topic = KafkaTopic("broker.example:9092", "news", "key", 'se"cret')
    options = topic.writer_options()
    assert (options["topic"], options["kafka.security.protocol"]) == (
        "news",
        "SASL_SSL",
    )
    assert options["kafka.sasl.jaas.config"].endswith(
        'required username="key" password="se\\"cret";'
    )
    assert "cret" not in repr(topic)
    assert KafkaTopic("b:1", "news").connection_options() == {
        "kafka.bootstrap.servers": "b:1"
    }


def test_kafka_consumer_starts_from_latest_offset_or_timestamp():
    topic = KafkaTopic("b:1", "news", options={"maxOffsetsPerTrigger": "5"})
    expected = {
        "subscribe": "news",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5",
    }
    assert topic.reader_options(topic.start).items() >= expected.items()
    assert topic.reader_options(T0)["startingTimestamp"] == "1709287200000"


def test_kafka_records_map_to_messages_and_back(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, headers array<struct<key: string, value: binary>>"
    )
    assert (
        from_kafka(make_df(spark, [], kafka_schema)).dtypes
        == make_df(spark, [], schemas.MESSAGE).dtypes
    )
    assert to_kafka(encode_messages(corpus(spark, article()))).columns == [
        "value",
        "headers",
    ]


def test_republished_articles_are_distinct_messages(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    for _ in range(2):
        topic.publish(encode_messages(corpus(spark, article("a"), article("b"))))
    assert deduplicate_messages(topic.read(spark)).count() == 4


@pytest.mark.parametrize(
    "start, backlog",
    [("latest", []), (T0 + timedelta(minutes=5), [(0, 2), (0, 3)])],
    ids=["latest", "moment"],
)
def test_consumer_skips_only_messages_before_starting_offsets(
    spark, tmp_path, start, backlog
):
    topic_dir = tmp_path / "topic"
    zone = LandingZone(f"{tmp_path}/landing")
    batches = [
        [
            make_message(1, article()),
            make_message(2, article(), 5),
            make_message(3, article(), 1),
            make_message(1, article(), partition=1),
        ],
        [
            make_message(4, article()),
            make_message(2, article(), partition=1),
            make_message(1, article(), partition=2),
        ],
    ]
    for messages in batches:
        add_stream_file(topic_dir, messages, schemas.MESSAGE)
        topic = FolderTopic(str(topic_dir), start=start)
        stream_to_landing(
            spark, topic, zone, StreamRun(f"{tmp_path}/checkpoint")
        ).awaitTermination()
    consumed_ids = [
        (row["msg_partition"], row["msg_offset"])
        for row in collect_rows(zone.log(spark), *schemas.MESSAGE_ID)
    ]
    assert consumed_ids == [*backlog, (0, 4), (1, 2), (2, 1)]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_landing_zone_preserves_raw_articles_and_quarantined_bytes(
    spark, tmp_path, file_format
):
    payload = article(keywords=["undeclared"])
    add_stream_file(
        tmp_path / "topic",
        [make_message(1, payload), make_message(2, b"\xff")],
        schemas.MESSAGE,
    )
    zone = LandingZone(f"{tmp_path}/landing", "news/", file_format)
    stream_to_landing(
        spark, FolderTopic(f"{tmp_path}/topic"), zone, StreamRun(f"{tmp_path}/c")
    ).awaitTermination()
    (landed,) = collect_rows(zone.objects(spark))
    assert (landed["object_name"], json.loads(landed["raw"])) == (
        f"news/{payload['published_at']}_u1.json",
        payload,
    )
    assert collect_column(zone.quarantine(spark), "msg_value") == [b"\xff"]


def test_partition_date_ignores_nested_published_at(spark, tmp_path):
    payload = {
        "origin": {"published_at": "2001-01-01T00:00:00Z"},
        **article(published_at="2024-03-05T23:30:00-02:00"),
    }
    add_stream_file(tmp_path / "topic", [make_message(1, payload)], schemas.MESSAGE)
    zone = LandingZone(f"{tmp_path}/landing")
    stream_to_landing(
        spark, FolderTopic(f"{tmp_path}/topic"), zone, StreamRun(f"{tmp_path}/c")
    ).awaitTermination()
    assert collect_column(zone.objects(spark), "published_day") == [date(2024, 3, 6)]


@pytest.mark.parametrize(
    "partition, offset, largest",
    [
        pytest.param("id % 50", "id div 50", 8 * 2**15, id="many partitions"),
        pytest.param("0", "3000000000 + id", 2**15, id="one partition"),
        pytest.param("0", "shiftleft(id div 3, 31) + id % 3", 3 * 2**16, id="feed"),
    ],
)
def test_message_block_size_is_bounded(spark, partition, offset, largest):
    messages_df = spark.range(3_000_000).selectExpr(
        f"int({partition}) AS msg_partition", f"{offset} AS msg_offset"
    )
    assert (
        max(collect_column(messages_df.groupBy(message_block_id()).count(), "count"))
        == largest
    )


def test_encoded_feed_elements_preserve_poll_order(spark):
    poll_ids = [-(2**63), -1, 0, 2**32 - 1, 2**32, 2**63 - 1]
    pages_df = make_df(
        spark,
        [make_feed_page(poll_id, [[poll_id, 0], [poll_id, 1]]) for poll_id in poll_ids],
        schemas.FEED_PAGE,
    )
    values = collect_column(
        encode_elements(unnest_feed(parse_pages(pages_df))),
        "msg_value",
        *schemas.MESSAGE_ORDER,
    )
    assert [json.loads(value) for value in values] == [
        [poll_id, pos] for poll_id in poll_ids for pos in (0, 1)
    ]
