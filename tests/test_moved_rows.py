"""Tests for the number of rows each job shuffles or broadcasts, including its intermediate table writes."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, lit

from newsflow import schemas
from newsflow.models.themes import theme_summary
from newsflow.models.word_weights import train_word_model
from newsflow.operators.features import sentiment_features
from newsflow.operators.joins import BROADCAST_LIMIT_SETTING
from newsflow.plans.data_folder import DataFolder
from newsflow.scratch import materialize
from newsflow.session import session_settings
from newsflow.sources.landing import LandingZone
from newsflow.sources.table import Table
from newsflow.sources.topic import FolderTopic
from newsflow.streaming.ingest import stream_to_landing
from newsflow.streaming.outlets import OutletSessions
from newsflow.streaming.runner import StreamRun
from newsflow.streaming.scoring import start_feature_stream
from tests.comparison import collect_column, get_physical_plan
from tests.samples import (
    PUBLISHED_AT,
    add_stream_file,
    article,
    make_bucket_object,
    corpus,
    make_df,
    make_message,
)

ROW_METRICS = {
    "Exchange": "shuffleRecordsWritten",
    "BroadcastExchange": "numOutputRows",
}


def collect_exchange_metrics(plan):
    """Yield the column names and row count of each exchange in an executed plan."""
    if metric := ROW_METRICS.get(plan.nodeName()):
        yield tuple(plan.schema().fieldNames()), plan.metrics().apply(metric).value()
    for child_index in range(plan.children().size()):
        yield from collect_exchange_metrics(plan.children().apply(child_index))


@pytest.fixture
def moved(spark, monkeypatch):
    """Yield a list that records each write's exchange metrics. AQE is off so small inputs are planned like large ones."""
    exchanges = []

    def instrument_write(write):
        def wrapper(writer, *args, **kwargs):
            plan = writer._df._jdf.queryExecution().executedPlan()
            plan.execute().count()
            exchanges.extend(collect_exchange_metrics(plan))
            write(writer, *args, **kwargs)

        return wrapper

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, instrument_write(getattr(DataFrameWriter, method))
        )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield exchanges


def test_feature_job_shuffles_text_once(spark, sample_dir, moved):
    data = DataFolder(spark, sample_dir)
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        materialize(sentiment_features(data.corpus(), data.resources))
    # Only the merge shuffles every article column. The other exchanges carry only words, hashes and numbers.
    wide_exchanges = [
        columns
        for columns, _ in moved
        if len(columns) > 6 or {"title", "words"} & set(columns)
    ]
    assert [columns[0] for columns in wide_exchanges] == ["identity"]


def test_rows_exchanged_per_scoring_batch_do_not_grow_with_vocabulary(
    spark, resources, tmp_path, moved
):
    add_stream_file(
        tmp_path / "topic",
        [make_message(1, article(title="good rally"))],
        schemas.MESSAGE,
    )
    topic = FolderTopic(f"{tmp_path}/topic", redelivers=False)
    row_counts = Counter()
    for size in (1000, 10_000):
        words = spark.range(size).select(
            expr("if(id = 0, 'good', string(id))").alias("word")
        )
        word_counts = materialize(
            words.withColumns({"negative": lit(1), "positive": lit(2)})
        )
        moved.clear()
        output = Table(f"{tmp_path}/{size}/output")
        run_config = StreamRun(f"{tmp_path}/{size}/checkpoint")
        start_feature_stream(
            spark, topic, resources, word_counts, output, run_config
        ).awaitTermination()
        row_counts[size] = sum(count for _, count in moved)
    assert 0 < row_counts[1000] == row_counts[10_000] < 20


def test_rows_exchanged_per_sessionization_batch_do_not_grow_with_history(
    spark, resources, tmp_path, moved
):
    row_counts = Counter()
    for hours in (100, 1000):
        topic = FolderTopic(f"{tmp_path}/topic{hours}", redelivers=False)
        run_config = StreamRun(f"{tmp_path}/{hours}/checkpoint")
        history = [
            make_message(hour, article(), minutes=60 * hour) for hour in range(hours)
        ]
        for batch in (
            history,
            [
                make_message(-1, article(), minutes=30),
                make_message(hours, article(), minutes=60 * hours),
            ],
        ):
            moved.clear()
            add_stream_file(tmp_path / f"topic{hours}", batch, schemas.MESSAGE)
            OutletSessions(spark, f"{tmp_path}/{hours}/bursts").start(
                topic, resources, run_config
            ).awaitTermination()
        row_counts[hours] = sum(count for _, count in moved)
    assert 0 < row_counts[1000] <= row_counts[100] + 2 < 30


def test_rows_exchanged_per_training_step_do_not_grow_with_corpus_for_fixed_vocabulary(
    spark, tmp_path, moved
):
    words = expr("transform(sequence(0, 9), n -> string((id + 7 * n) % 200))").alias(
        "words"
    )
    row_counts = Counter()
    for size in (400, 4000):
        ids = spark.range(size, numPartitions=2)
        training = ids.select(
            col("id").alias("article_id"), expr("int(id % 2) AS actual_label"), words
        )
        for iterations, sign in ((2, 1), (1, -1)):
            moved.clear()
            with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
                train_word_model(
                    training, f"{tmp_path}/{size}-{iterations}", iterations
                )
            row_counts[size] += sign * sum(count for _, count in moved)
    assert 0 < row_counts[400] == row_counts[4000] < 2000


def test_theme_summary_does_not_exchange_a_row_per_word_occurrence(spark, moved):
    analyzed = spark.range(2000, numPartitions=2).selectExpr(
        "transform(sequence(0, 9), n -> string((id + 7 * n) % 100)) AS words",
        "'positive' AS label",
        "0d AS polarity",
        "array('general') AS categories",
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        theme_summary(analyzed, themes=3, iterations=2)
    assert 0 < max(count for _, count in moved) < 1000


def test_feature_job_excludes_words_column_from_article_merge(spark, resources):
    physical_plan = get_physical_plan(
        sentiment_features(corpus(spark, article()), resources)
    )
    assert "first(title" in physical_plan
    assert "first(words" not in physical_plan


def test_landing_zone_shuffles_only_overwritten_objects(spark, tmp_path, moved):
    zone = LandingZone(f"{tmp_path}/landing")
    objects = [
        make_bucket_object(f"{zone.prefix}{PUBLISHED_AT}_u{n}.json", article(f"u{n}"))
        for n in range(300)
    ]
    zone.import_objects(make_df(spark, objects, schemas.BUCKET_OBJECT))
    add_stream_file(
        tmp_path / "topic",
        [make_message(1, article("u7", "Edited")), make_message(2, article("new"))],
        schemas.MESSAGE,
    )
    topic = FolderTopic(f"{tmp_path}/topic", redelivers=False)
    stream_to_landing(
        spark, topic, zone, StreamRun(f"{tmp_path}/checkpoint")
    ).awaitTermination()
    moved.clear()
    contents = collect_column(materialize(zone.bucket(spark)), "content")
    assert (len(contents), sum("Edited" in content for content in contents)) == (301, 1)
    assert sum(count for columns, count in moved if "object_name" in columns) == 2
