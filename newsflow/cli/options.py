"""Shared CLI options. ``add_*`` declares an option group; ``build_*`` and ``load_*`` create objects from its values.

Secrets are read from environment variables because command-line arguments are visible to other users on the host.
"""

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from newsflow import schemas
from newsflow.models.sentiment import SentimentModel
from newsflow.models.store import ModelStore
from newsflow.resources import LanguageResources
from newsflow.sources.bucket import read_bucket
from newsflow.sources.feed import Feed, LiveFeed, RecordedFeed
from newsflow.sources.files import repartition_small_scan
from newsflow.sources.landing import DEFAULT_PREFIX, LandingZone
from newsflow.sources.polling import FeedRequest
from newsflow.sources.table import Table
from newsflow.sources.topic import FolderTopic, KafkaTopic, StartPosition, Topic
from newsflow.streaming.ingest import LIVE_POLL_INTERVAL
from newsflow.streaming.runner import StreamRun

FEED_TOKEN_VARIABLE = "NEWSFLOW_FEED_TOKEN"
KAFKA_KEY_VARIABLE = "NEWSFLOW_KAFKA_KEY"
KAFKA_SECRET_VARIABLE = "NEWSFLOW_KAFKA_SECRET"

OptionGroup = Callable[[ArgumentParser], object]
CommandHandler = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. Its name and help text come from the handler's name and docstring."""

    run: CommandHandler
    groups: tuple[OptionGroup, ...]

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")

    def add_to(self, subparsers) -> None:
        parser = subparsers.add_parser(
            self.name, help=self.run.__doc__, description=self.run.__doc__
        )
        parser.set_defaults(run=self.run)
        for add_options in self.groups:
            add_options(parser)


class CommandRegistry(list[Command]):
    def add(self, *groups: OptionGroup) -> Callable[[CommandHandler], CommandHandler]:
        """Return a decorator that registers a function as a command with the given option groups."""

        def register(handler: CommandHandler) -> CommandHandler:
            self.append(Command(handler, groups))
            return handler

        return register


def option(name: str, **kwargs) -> OptionGroup:
    """Wrap a single command-specific option as an option group."""
    return lambda parser: parser.add_argument(name, **kwargs)


def path_option(name: str, help_text: str, required: bool = True) -> OptionGroup:
    return option(name, metavar="PATH", required=required, help=help_text)


def moment(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def add_feed(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "feed", f"A live feed's token is read from {FEED_TOKEN_VARIABLE}."
    )
    source = group.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--feed-url", metavar="URL", help="HTTPS endpoint of the live feed"
    )
    source.add_argument(
        "--recorded-feed", metavar="PATH", help="Parquet files of recorded pages"
    )
    group.add_argument(
        "--language",
        default=FeedRequest.language,
        help="language to ask the live feed for",
    )
    group.add_argument(
        "--limit",
        type=int,
        default=FeedRequest.limit,
        help="articles to ask for per page",
    )
    group.add_argument(
        "--pages", type=int, default=LiveFeed.pages, help="pages to fetch per poll"
    )


def build_feed(args: Namespace) -> Feed:
    if args.recorded_feed:
        return RecordedFeed(args.recorded_feed)
    token = os.environ.get(FEED_TOKEN_VARIABLE, "")
    return LiveFeed(
        FeedRequest(args.feed_url, token, args.language, args.limit), args.pages
    )


def add_topic(parser: ArgumentParser) -> None:
    credentials_help = f"Kafka's SASL credentials are read from {KAFKA_KEY_VARIABLE} and {KAFKA_SECRET_VARIABLE}."
    group = parser.add_argument_group("topic", credentials_help)
    backend = group.add_mutually_exclusive_group(required=True)
    backend.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    backend.add_argument(
        "--topic-folder", metavar="PATH", help="folder that stands in for a broker"
    )
    group.add_argument(
        "--topic", default=FolderTopic.name, metavar="NAME", help="default: %(default)s"
    )
    group.add_argument(
        "--start",
        type=_start,
        help="where a new consumer begins: earliest, latest or a time (default: latest for Kafka, else earliest)",
    )
    group.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="work off a folder's backlog in steps",
    )
    group.add_argument(
        "--kafka-option",
        **_key_value_option_kwargs(
            "passed to the connector, such as maxOffsetsPerTrigger=100000"
        ),
    )


def build_topic(args: Namespace) -> Topic:
    if args.topic_folder:
        return FolderTopic(
            args.topic_folder,
            args.topic,
            args.start or FolderTopic.start,
            args.files_per_batch,
        )
    key = os.environ.get(KAFKA_KEY_VARIABLE, "")
    secret = os.environ.get(KAFKA_SECRET_VARIABLE, "")
    return KafkaTopic(
        args.kafka,
        args.topic,
        key,
        secret,
        args.start or KafkaTopic.start,
        dict(args.kafka_option),
    )


def add_run(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("stream")
    group.add_argument(
        "--checkpoint",
        metavar="PATH",
        required=True,
        help="where the stream keeps its position",
    )
    trigger = group.add_mutually_exclusive_group()
    trigger.add_argument(
        "--interval",
        default=LIVE_POLL_INTERVAL,
        help="time between batches (default: %(default)s)",
    )
    trigger.add_argument(
        "--once", action="store_true", help="handle the input that is there, and stop"
    )


def build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, None if args.once else args.interval)


def add_landing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landing", metavar="PATH", required=True, help="folder of the landing zone"
    )
    _add_landing_layout(parser)


def build_landing_zone(args: Namespace) -> LandingZone:
    return LandingZone(args.landing, args.prefix, args.landing_format)


def add_bucket(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--bucket",
        metavar="URI",
        help="bucket or folder with one JSON file per article",
    )
    source.add_argument(
        "--object-table",
        metavar="PATH",
        help="the same as Parquet, with one row per file",
    )
    parser.add_argument(
        "--inventory",
        metavar="PATH",
        help="each object_name of the bucket, to spare listing it",
    )
    _add_prefix(parser)


def load_bucket_objects(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.object_table:
        return Table(args.object_table).read_input(spark, schemas.BUCKET_OBJECT)
    inventory = (
        Table(args.inventory).read_input(spark, "object_name string")
        if args.inventory
        else None
    )
    return read_bucket(spark, args.bucket, args.prefix, inventory=inventory)


def add_articles(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--articles", metavar="PATH", help="the stored corpus, as Parquet"
    )
    source.add_argument(
        "--landing",
        metavar="PATH",
        help="a landing zone, whose last versions are the corpus",
    )
    _add_landing_layout(parser)


def load_articles(
    spark: SparkSession, args: Namespace, as_of: date | None = None
) -> DataFrame:
    """Load the corpus. For a landing zone, return the article versions current at the end of the ``as_of`` date."""
    if args.landing:
        return build_landing_zone(args).corpus(spark, as_of)
    return repartition_small_scan(
        Table(args.articles).read_input(spark, schemas.STORED_ARTICLE)
    )


def add_model(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--model", metavar="PATH", help="a model that train has saved")
    source.add_argument(
        "--model-store",
        metavar="PATH",
        help="a store that retrain keeps; its serving model is used",
    )


def load_model(spark: SparkSession, args: Namespace) -> SentimentModel:
    return (
        SentimentModel.load(spark, args.model)
        if args.model
        else ModelStore(spark, args.model_store).serving()
    )


def add_resources(parser: ArgumentParser) -> None:
    help_text = "folder with lexicon.parquet, modifiers.parquet, stop_words.parquet and lemmas.parquet"
    parser.add_argument("--resources", metavar="PATH", required=True, help=help_text)


def load_resources(spark: SparkSession, args: Namespace) -> LanguageResources:
    return LanguageResources.from_folder(spark, args.resources)


def add_target(parser: ArgumentParser, required: bool = True) -> None:
    group = parser.add_argument_group("output table")
    group.add_argument("--target", required=required, help="path or table name")
    group.add_argument(
        "--format",
        default=Table.format,
        help="any format that Spark can write (default: %(default)s)",
    )
    group.add_argument(
        "--option",
        **_key_value_option_kwargs(
            "passed to the writer, such as a warehouse connector's staging bucket"
        ),
    )
    group.add_argument(
        "--in-catalog",
        action="store_true",
        help="the target is a table in Spark's catalog",
    )


def add_optional_target(parser: ArgumentParser) -> None:
    add_target(parser, required=False)


def build_target_table(args: Namespace) -> Table:
    return Table(args.target, args.format, dict(args.option), args.in_catalog)


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Append ``df`` to the target table, or show its first rows if no target is set."""
    if args.target:
        build_target_table(args).append(df)
    else:
        df.show(truncate=60)


def _add_landing_layout(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landing-format",
        choices=["parquet", "orc", "json"],
        default=LandingZone.format,
    )
    _add_prefix(parser)


def _add_prefix(parser: ArgumentParser) -> None:
    """Add ``--prefix`` at most once, since a command's bucket and landing zone options share it."""
    if parser.get_default("prefix") is None:
        parser.add_argument(
            "--prefix",
            default=DEFAULT_PREFIX,
            help="start of articles' names (default: %(default)s)",
        )


def _start(text: str) -> StartPosition:
    return text if text in ("earliest", "latest") else moment(text)


def _key_value_option_kwargs(help_text: str) -> dict:
    return {
        "action": "append",
        "type": _pair,
        "default": [],
        "metavar": "KEY=VALUE",
        "help": help_text,
    }


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
