"""Tests for the CLI, run in the test Spark session. Addresses, secrets and word lists are dummy values."""

import json
import shlex
from decimal import Decimal

import pytest

from newsflow import schemas
from newsflow.cli import build_parser, main, options
from newsflow.sources.topic import KafkaTopic
from tests import samples
from tests.comparison import collect_column, collect_rows
from tests.samples import article


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    articles = [
        article("a", "Good markets"),
        article("b", "Bad rain"),
        article("c", "Fine markets"),
    ]
    return samples.write_data_folder(
        tmp_path_factory.mktemp("data"),
        articles=samples.make_stored_articles(*articles),
        feed_pages=[samples.make_feed_page(1, articles)],
        topic_messages=[
            samples.make_message(offset, article(uuid, "Bad losses"))
            for offset, uuid in enumerate("ad")
        ],
        bucket_objects=[
            samples.make_bucket_object(f"landing/wire-{record['uuid']}.json", record)
            for record in articles
        ],
    )


@pytest.fixture
def run(spark, data_dir, tmp_path):
    """Return a CLI runner that expands ``{data}`` to the input directory and ``{out}`` to an empty output directory."""
    placeholders = {
        "data": data_dir,
        "out": tmp_path,
        "articles": f"--articles {data_dir}/articles.parquet",
        "feed": f"--recorded-feed {data_dir}/feed_pages.parquet",
        "topic": f"--topic-folder {data_dir}/topic_messages.parquet",
        "objects": f"--object-table {data_dir}/bucket_objects.parquet",
        "resources": f"--resources {data_dir}",
    }
    return lambda command: main(shlex.split(command.format(**placeholders)))


def test_publish_land_and_refresh_in_sequence(spark, run, tmp_path):
    run(
        "publish {feed} --topic-folder {out}/topic --checkpoint {out}/publishing --once"
    )
    run(
        "land --topic-folder {out}/topic --landing {out}/landing --checkpoint {out}/consuming --once"
    )
    run(
        "daily-refresh --landing {out}/landing --run-date 2024-03-01 {resources} --target {out}/table --format orc"
    )
    assert collect_column(spark.read.orc(f"{tmp_path}/table"), "feature", "title") == [
        [1, 0, 2],
        [1, 3, 0],
        [1, 3, 0],
    ]


def test_pipeline_from_feed_to_catalog_table_and_model(spark, run, tmp_path):
    run(
        "publish {feed} --topic-folder {out}/topic --checkpoint {out}/publishing --once"
    )
    run(
        "land --topic-folder {out}/topic --landing {out}/landing --checkpoint {out}/consuming --once"
    )
    run(
        "daily-append --landing {out}/landing --run-date 2024-03-01 {resources} --target daily_features --in-catalog"
    )
    assert collect_column(spark.table("daily_features"), "feature", "title") == [
        [1, 0, 2],
        [1, 3, 0],
        [1, 3, 0],
    ]

    run(
        "train --landing {out}/landing {resources} --until 2024-04-01 --model {out}/model"
    )
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/model/summary"), "train_rows"
    ) == [3]
    run(
        "retrain --landing {out}/landing {resources} --until 2024-04-01 --model-store {out}/models"
    )
    run("export-corpus --landing {out}/landing --target {out}/corpus")
    run(
        "predict --articles {out}/corpus {resources} --model-store {out}/models --target {out}/scored"
    )
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/scored"), "predicted_label", "article_id"
    ) == [1, 0, 1]

    with pytest.raises(ValueError, match="lacks the columns article_id, landed_at"):
        run(
            "daily-append --articles {out}/landing --run-date 2024-03-01 {resources} --target {out}/table"
        )


def test_messages_and_repairs_apply_to_imported_bucket(spark, run, tmp_path):
    # The second message is intentionally truncated.
    samples.add_stream_file(
        tmp_path / "topic",
        [samples.make_message(1, article("a", "Bad")), samples.make_message(2, b"{")],
        schemas.MESSAGE,
    )
    samples.add_stream_file(
        tmp_path / "repairs",
        [samples.make_repair(1, 2, article("c", "Mended"))],
        schemas.MESSAGE_REPAIR,
    )
    (tmp_path / "bucket").mkdir()
    for uuid, content in {
        "a": json.dumps(article("a")),
        "b": json.dumps(article("b", "Kept")),
        "empty": "",
    }.items():
        (tmp_path / f"bucket/w-{samples.PUBLISHED_AT}_{uuid}.json").write_text(content)

    landing_args = "--landing {out}/landing --prefix w-"
    output_args = "--quarantine {out}/odd --target loaded --in-catalog"
    run(f"import-bucket --bucket {{out}}/bucket {landing_args}")
    run(
        f"land --topic-folder {{out}}/topic {landing_args} --checkpoint {{out}}/consuming --once"
    )
    for _ in range(2):
        run(f"replay {landing_args} --repairs {{out}}/repairs")
        run(
            f"daily-load {landing_args} {{resources}} --run-date 2024-03-01 {output_args}"
        )
    assert collect_column(spark.table("loaded"), "title", "title") == [
        "Bad",
        "Kept",
        "Mended",
    ]
    assert collect_column(spark.read.parquet(f"{tmp_path}/odd"), "content") == [""]


def test_batch_commands_write_output_tables(spark, run, pool, tmp_path):
    expected_counts = {
        "features {objects} {resources} --quarantine {out}/quarantine --target": 3,
        "daily-append {articles} {resources} --run-date 2024-03-01 --target": 3,
        "end-to-end {feed} {resources} --topic-folder {out}/t --landing {out}/l --checkpoint {out}/c --target": 3,
        "compact {objects} --target": 3,
        "republish {articles} --topic-folder": 3,
        "query category_sentiment_daily --data {data} --target": 1,
    }
    list(
        pool.map(
            run, [f"{command} {{out}}/{i}" for i, command in enumerate(expected_counts)]
        )
    )
    counts = [
        spark.read.parquet(f"{tmp_path}/{i}").count()
        for i in range(len(expected_counts))
    ]
    assert counts == list(expected_counts.values())


def test_stream_commands_maintain_output_tables(spark, run, pool, tmp_path):
    cases = {
        "category-windows": ("{resources}", 1),
        "word-counts": ("{resources}", 2),
        "negative-alerts": ("{resources} {articles}", 1),
        "sliding-tone": ("{resources}", 4),
        "bursts": ("{resources}", 1),
        "ingest-health": ("", 1),
        "delivery-latency": ("{feed}", 3),
    }

    def run_and_count_rows(name: str) -> int:
        base_dir = f"{tmp_path}/{name}"
        run(
            f"stream-{name} {{topic}} {cases[name][0]} --output {base_dir}/live --checkpoint {base_dir}/c --once"
        )
        run(f"export {name} --output {base_dir}/live --target {base_dir}/copy")
        return spark.read.parquet(f"{base_dir}/copy").count()

    assert list(pool.map(run_and_count_rows, cases)) == [
        row_count for _, row_count in cases.values()
    ]


def test_stored_counts_and_models_score_new_articles(spark, run, pool, tmp_path):
    run("word-counts {articles} {resources} --target {out}/counts")
    run("train {articles} {resources} --until 2024-04-01 --model {out}/model")
    run("predict {articles} {resources} --model {out}/model --target {out}/scored")
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/scored"), "predicted_label", "article_id"
    ) == [1, 0, 1]

    streams = {
        "new-articles": ("", "uuid", ["a", "d"]),
        "labels": ("{resources}", "label", ["negative"] * 2),
        "features": ("{resources} --counts {out}/counts", "feature", [[1, 0, 1]] * 2),
        "predictions": ("{resources} --model {out}/model", "negative_freq", [1] * 2),
    }

    def check_stream_output(name: str) -> None:
        input_args, column, expected = streams[name]
        run(
            f"stream-{name} {{topic}} {input_args} --output {{out}}/{name} --checkpoint {{out}}/{name}-checkpoint --once"
        )
        assert (
            collect_column(
                spark.read.parquet(f"{tmp_path}/{name}"), column, "msg_offset"
            )
            == expected
        )

    list(pool.map(check_stream_output, streams))


def test_merge_upserts_into_loaded_corpus(spark, run, tmp_path, capsys):
    for _ in range(2):
        run("load-corpus {articles} {resources} --store {out}/store")
    run("superseded --table {out}/store/articles")
    assert capsys.readouterr().out.split() == [
        f"{tmp_path}/store/articles/v0000000000-try1-from0"
    ]

    run("merge {topic} {resources} --store {out}/store --version 1")
    run("export corpus --output {out}/store --target {out}/copy")
    actions = collect_column(spark.read.parquet(f"{tmp_path}/copy"), "action", "uuid")
    assert actions == ["updated", "unchanged", "unchanged", "inserted"]


def test_analysis_uses_imported_resources(spark, run, tmp_path):
    (tmp_path / "senses.xml").write_text("""<sentiment language="en">
            <word form="fine" pos="JJ" polarity="-0.5" intensity="1.0" />
            <word form="Fine" pos="NN" polarity="0.25" intensity="1.0" />
            <word form="very" pos="RB" polarity="0.2" intensity="1.3" />
        </sentiment>""")
    (tmp_path / "index.noun").write_text(
        "  1 License text\nmarket n 1 0 1 0 00000001  \ngoose n 1 0 1 0 00000002  \n"
    )
    (tmp_path / "noun.exc").write_text("geese goose\n")
    run(
        "import-resources --senses {out}/senses.xml --wordnet {out} --resources {out}/resources"
    )

    def read_resource(name: str) -> list[tuple]:
        return [
            tuple(row.values())
            for row in collect_rows(
                spark.read.parquet(f"{tmp_path}/resources/{name}.parquet")
            )
        ]

    assert dict(read_resource("lexicon")) == {
        "fine": Decimal("-0.125"),
        "very": Decimal("0.2"),
    }
    assert {
        ("very", "intensifier", Decimal("1.3")),
        ("not", "negator", Decimal("-0.5")),
    } <= set(read_resource("modifiers"))
    assert sorted(read_resource("lemmas")) == [
        ("geese", "goose", 1),
        ("gooses", "goose", 1),
        ("markets", "market", 1),
    ]
    assert ("the",) in read_resource("stop_words")

    run("word-counts {articles} --resources {out}/resources --target {out}/counts")
    assert tuple(
        spark.read.parquet(f"{tmp_path}/counts").filter("word = 'market'").first()
    ) == ("market", 1, 1)


def test_live_sources_use_defaults_and_env_secrets(monkeypatch):
    monkeypatch.setenv(options.FEED_TOKEN_VARIABLE, "token")
    monkeypatch.setenv(options.KAFKA_KEY_VARIABLE, "key")
    monkeypatch.setenv(options.KAFKA_SECRET_VARIABLE, "secret")
    command = "publish --feed-url https://feed.example --kafka b:1 --topic news --kafka-option a=b=c --checkpoint c"
    args = build_parser().parse_args(command.split())
    request = options.build_feed(args).request
    assert (request.token, request.language, request.limit) == ("token", "en", 3)
    assert options.build_topic(args) == KafkaTopic(
        "b:1", "news", "key", "secret", "latest", {"a": "b=c"}
    )
    assert options.build_stream_run(args).interval == "120 seconds"


@pytest.mark.parametrize(
    "line",
    ["", "query unknown --data d", "republish --articles a --kafka k --topic-folder f"],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit) as exc_info:
        main(line.split())
    assert exc_info.value.code == 2
