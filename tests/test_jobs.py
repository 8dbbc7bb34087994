"""Tests for batch job reruns and failure handling."""

from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from newsflow import schemas
from newsflow.jobs.features import FeatureJob
from newsflow.jobs.maintenance import (
    StoredCorpus,
    StoredWordCounts,
    compact_bucket,
    read_compacted,
)
from newsflow.operators.counts import count_words, occurrences
from newsflow.operators.features import sentiment_features
from newsflow.operators.words import analyze_articles
from newsflow.sources.feed import RecordedFeed
from newsflow.sources.landing import LandingZone
from newsflow.sources.table import Table
from newsflow.sources.topic import FolderTopic
from newsflow.streaming.ingest import stream_to_landing
from newsflow.streaming.runner import StreamRun
from tests.comparison import assert_same_rows, collect_column, collect_rows
from tests.samples import (
    add_stream_file,
    article,
    make_bucket_object,
    corpus,
    make_df,
    make_message,
    make_feed_page,
)

RUN_DATE = date(2024, 3, 1)


@pytest.fixture(scope="module")
def objects(spark):
    # The second object is intentionally truncated.
    rows = [
        make_bucket_object("wire-a.json", article("a")),
        make_bucket_object("wire-b.json", '{"uuid": "b'),
    ]
    return make_df(spark, rows, schemas.BUCKET_OBJECT)


@pytest.fixture(scope="module")
def features(spark, resources):
    edge_case_article = article(
        published_at="2024-03-01T10:00:00.123456Z", source=None, categories=["a", None]
    )
    return sentiment_features(corpus(spark, edge_case_article), resources)


@pytest.mark.parametrize("kind", ["parquet", "orc", "json", "catalog"])
def test_table_append_round_trip(spark, tmp_path, features, kind):
    table = (
        Table("appended_features", in_catalog=True)
        if kind == "catalog"
        else Table(f"{tmp_path}/table", kind)
    )
    table.append(features)
    table.append(features)
    assert_same_rows(
        collect_rows(table.read(spark, schemas.FEATURES)), collect_rows(features) * 2
    )


def test_failed_overwrite_preserves_partition(spark, tmp_path):
    table = Table(f"{tmp_path}/table")
    df = spark.range(4).withColumn("run_date", lit(RUN_DATE))
    table.replace_partitions(df, ["run_date"])
    with pytest.raises(PySparkException):
        table.replace_partitions(
            df.withColumn("id", expr("6 div (3 - id)")), ["run_date"]
        )
    assert collect_column(table.read(spark, "id bigint"), "id", "id") == [0, 1, 2, 3]


@pytest.mark.parametrize("in_catalog", [False, True])
def test_replace_date_handles_empty_input_and_preserves_other_dates_on_failure(
    spark, tmp_path, in_catalog
):
    table = Table(
        "dated_rows" if in_catalog else f"{tmp_path}/table", in_catalog=in_catalog
    )
    next_day = RUN_DATE + timedelta(days=1)
    writes = [
        (RUN_DATE, 0, []),
        (RUN_DATE, 1, [0]),
        (next_day, 3, [0, 0, 1, 2]),
        (next_day, 2, [0, 0, 1]),
        (next_day, 0, [0]),
    ]
    for run_date, n_rows, expected in writes:
        table.check_dated(spark, "id bigint", "run_date")
        table.replace_date(spark.range(n_rows), "run_date", run_date)
        assert (
            collect_column(
                table.read(spark, "run_date date, id bigint"), "id", "run_date", "id"
            )
            == expected
        )
    with pytest.raises(PySparkException):
        table.replace_date(
            spark.range(4).selectExpr("6 div (3 - id) AS id"), "run_date", next_day
        )
    assert collect_column(
        table.read(spark, "run_date date, id bigint"), "run_date"
    ) == [RUN_DATE]


def test_rejects_invalid_target_before_reading_input(
    spark, tmp_path, resources, features
):
    unpartitioned_tables = [
        Table(f"{tmp_path}/undated"),
        Table("undated_features", in_catalog=True),
    ]
    for target in unpartitioned_tables:
        target.append(features)
    for target in (
        *unpartitioned_tables,
        Table("nowhere.features", in_catalog=True),
        Table("features", "jdbc"),
    ):
        with pytest.raises(ValueError):
            FeatureJob(resources, target).refresh(
                spark, LandingZone(f"{tmp_path}/missing"), RUN_DATE
            )
    with pytest.raises(FileNotFoundError):
        FeatureJob(resources, Table(f"{tmp_path}/new")).refresh(
            spark, LandingZone(f"{tmp_path}/undated"), RUN_DATE
        )


def test_refresh_overwrites_only_run_date_partition(spark, tmp_path, resources):
    topic = FolderTopic(f"{tmp_path}/topic")
    zone = LandingZone(f"{tmp_path}/landing")
    job = FeatureJob(resources, Table(f"{tmp_path}/features"))
    next_day = RUN_DATE + timedelta(days=1)
    for offset, (title, run_dates) in enumerate(
        [("good", [RUN_DATE, next_day]), ("bad", [next_day])]
    ):
        add_stream_file(
            tmp_path / "topic",
            [make_message(offset, article(title=title))],
            schemas.MESSAGE,
        )
        stream_to_landing(
            spark, topic, zone, StreamRun(f"{tmp_path}/checkpoint")
        ).awaitTermination()
        for run_date in run_dates:
            job.refresh(spark, zone, run_date)
    snapshots = collect_rows(job.target.read(spark, schemas.DATED_FEATURES), "run_date")
    assert [(row["run_date"], row["feature"]) for row in snapshots] == [
        (RUN_DATE, [1, 1, 0]),
        (next_day, [1, 0, 1]),
    ]


def test_feed_rerun_publishes_only_new_pages(spark, tmp_path, resources):
    topic = FolderTopic(f"{tmp_path}/topic", start="latest")
    zone = LandingZone(f"{tmp_path}/landing")
    job = FeatureJob(resources, Table(f"{tmp_path}/features"))
    for poll_id, title in enumerate(["good", "bad"]):
        add_stream_file(
            tmp_path / "feed",
            [make_feed_page(poll_id, [article(title=title), "no article"])],
            schemas.FEED_PAGE,
        )
        job.append_from_feed(
            spark,
            RecordedFeed(f"{tmp_path}/feed"),
            topic,
            zone,
            f"{tmp_path}/checkpoints",
        )
    assert (topic.read(spark).count(), zone.quarantine(spark).count()) == (4, 2)
    assert collect_column(
        job.target.read(spark, schemas.FEATURES), "title", "title"
    ) == ["bad", "good"]


def test_malformed_objects_are_quarantined_once(spark, tmp_path, resources, objects):
    job = FeatureJob(resources, Table(f"{tmp_path}/features"))
    quarantine = Table(f"{tmp_path}/quarantine")
    for _ in range(2):
        job.append_from_bucket(objects, "wire-", quarantine)
    assert collect_column(quarantine.read(spark, schemas.BUCKET_OBJECT), "content") == [
        '{"uuid": "b'
    ]
    assert (
        collect_column(job.target.read(spark, schemas.FEATURES), "feature")
        == [[1, 2, 0]] * 2
    )


def test_compaction_is_idempotent(spark, tmp_path, objects):
    table = Table(f"{tmp_path}/compacted")
    for _ in range(2):
        compact_bucket(objects, "wire-", table)
    assert collect_column(read_compacted(spark, table), "published_day") == [RUN_DATE]
    assert collect_column(
        read_compacted(spark, table, readable=False), "object_name"
    ) == ["wire-b.json"]


def test_merge_is_idempotent_and_keeps_word_counts_in_sync(spark, tmp_path, resources):
    counts = StoredWordCounts(spark, f"{tmp_path}/counts", resources)
    store = StoredCorpus(spark, f"{tmp_path}/corpus", counts)
    store.load(
        corpus(
            spark,
            article("a", "good rally"),
            article("a", "bad rain"),
            article(None, "vote"),
        )
    )
    messages = [
        make_message(1, article("a", "bad rain")),
        make_message(2, article("b", "rain")),
        make_message(3, None),
    ]
    messages_df = make_df(spark, messages, schemas.MESSAGE)

    for _ in range(2):
        store.merge(messages_df, version=1)
    assert collect_column(store.read(), "action", "article_id") == [
        "inserted",
        "updated",
        "unchanged",
        "unchanged",
    ]
    store.merge(messages_df, version=2)
    assert collect_column(store.read(), "action") == ["unchanged"] * 4
    assert collect_column(store.quarantine(), "reason") == ["null_value"]
    expected_df = count_words(analyze_articles(store.read(), resources))
    assert_same_rows(
        collect_rows(counts.read().filter(occurrences() > 0)), collect_rows(expected_df)
    )

    with pytest.raises(ValueError, match="at least 2"):
        store.merge(messages_df, version=1)
