"""CLI commands for batch jobs."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from newsflow import schemas
from newsflow.cli.options import (
    CommandRegistry,
    add_articles,
    add_bucket,
    add_feed,
    add_landing,
    add_model,
    add_optional_target,
    add_resources,
    add_target,
    add_topic,
    load_articles,
    write_or_show,
    build_feed,
    build_landing_zone,
    load_model,
    moment,
    load_bucket_objects,
    option,
    path_option,
    load_resources,
    build_target_table,
    build_topic,
)
from newsflow.jobs.features import FeatureJob
from newsflow.jobs.maintenance import StoredCorpus, StoredWordCounts, compact_bucket
from newsflow.jobs.models import predict_corpus, retrain_model, train_on_history
from newsflow.jobs.repairs import replay_quarantine
from newsflow.jobs.resources import build_resource_folder
from newsflow.models.store import ModelStore
from newsflow.operators.counts import count_words
from newsflow.operators.messages import encode_messages
from newsflow.operators.words import analyze_articles
from newsflow.plans.catalog import get_all_queries
from newsflow.sources.table import Table

COMMANDS = CommandRegistry()

_FEATURE_JOB_OPTIONS = (
    add_resources,
    add_target,
    option(
        "--words-once",
        action="store_true",
        help="list a merged article's words once, not once per copy",
    ),
)
_add_run_date = option(
    "--run-date",
    type=date.fromisoformat,
    required=True,
    help="the UTC day, as YYYY-MM-DD",
)
_add_until = option(
    "--until",
    type=moment,
    required=True,
    help="train on the articles that landed before this time",
)
_add_quarantine = path_option("--quarantine", "table for the malformed objects")

_NO_MODEL_MESSAGE = "The training articles lack a class, so there is no model."


@COMMANDS.add(add_bucket, *_FEATURE_JOB_OPTIONS, _add_quarantine)
def features(spark: SparkSession, args: Namespace) -> None:
    """Compute features for a bucket's JSON articles and append them to a table."""
    _build_feature_job(spark, args).append_from_bucket(
        load_bucket_objects(spark, args), args.prefix, Table(args.quarantine)
    )


@COMMANDS.add(add_articles, _add_run_date, *_FEATURE_JOB_OPTIONS)
def daily_append(spark: SparkSession, args: Namespace) -> None:
    """Compute features over the full history and append them for a run date."""
    _build_feature_job(spark, args).append_daily(
        load_articles(spark, args, as_of=args.run_date), args.run_date
    )


@COMMANDS.add(add_landing, _add_run_date, *_FEATURE_JOB_OPTIONS)
def daily_refresh(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a run date's feature snapshot from the landing zone. Safe to retry."""
    _build_feature_job(spark, args).refresh(
        spark, build_landing_zone(args), args.run_date
    )


@COMMANDS.add(add_bucket, add_landing)
def import_bucket(spark: SparkSession, args: Namespace) -> None:
    """Import a bucket's objects into the landing zone. Messages with the same object name supersede them."""
    build_landing_zone(args).import_objects(load_bucket_objects(spark, args))


@COMMANDS.add(add_landing, _add_run_date, *_FEATURE_JOB_OPTIONS, _add_quarantine)
def daily_load(spark: SparkSession, args: Namespace) -> None:
    """Write a run date's features for the entire landing zone, including imported objects. Safe to retry."""
    _build_feature_job(spark, args).refresh_from_store(
        spark, build_landing_zone(args), Table(args.quarantine), args.run_date
    )


@COMMANDS.add(
    add_landing,
    path_option("--repairs", "replacement values for messages, as Parquet"),
    path_option(
        "--quarantine",
        "table of rejected messages (default: the landing zone's own)",
        required=False,
    ),
)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay quarantined messages that have a valid repair into the landing zone. Safe to retry."""
    rejected = (
        Table(args.quarantine).read_input(spark, schemas.REJECTED_MESSAGE)
        if args.quarantine
        else None
    )
    replay_quarantine(
        build_landing_zone(args),
        Table(args.repairs).read_input(spark, schemas.MESSAGE_REPAIR),
        rejected,
    )


@COMMANDS.add(add_landing, add_target)
def export_corpus(spark: SparkSession, args: Namespace) -> None:
    """Export the latest version of each landed article to a new table that the reports can read."""
    build_target_table(args).create(build_landing_zone(args).corpus(spark))


@COMMANDS.add(
    add_feed,
    add_topic,
    add_landing,
    *_FEATURE_JOB_OPTIONS,
    path_option("--checkpoint", "folder for both streams"),
)
def end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Publish new feed pages, ingest them into the landing zone, and append features for the full history."""
    _build_feature_job(spark, args).append_from_feed(
        spark,
        build_feed(args),
        build_topic(args),
        build_landing_zone(args),
        args.checkpoint,
    )


@COMMANDS.add(add_articles, add_topic)
def republish(spark: SparkSession, args: Namespace) -> None:
    """Republish the stored corpus to a topic."""
    build_topic(args).publish(encode_messages(load_articles(spark, args)))


@COMMANDS.add(add_bucket, add_target)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a bucket with one file per article into a table partitioned by publication date."""
    compact_bucket(
        load_bucket_objects(spark, args), args.prefix, build_target_table(args)
    )


@COMMANDS.add(
    add_articles,
    add_resources,
    path_option("--store", "folder for the corpus and its word counts"),
)
def load_corpus(spark: SparkSession, args: Namespace) -> None:
    """Initialize a stored corpus and its word counts for incremental merges."""
    _build_stored_corpus(spark, args).load(load_articles(spark, args))


@COMMANDS.add(
    add_topic,
    add_resources,
    path_option("--store", "the folder that load-corpus has set up"),
    option(
        "--version",
        type=int,
        required=True,
        help="number of this merge, from 1; repeat it to retry",
    ),
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert the topic's new and edited articles into the corpus and update its word counts."""
    _build_stored_corpus(spark, args).merge(build_topic(args).read(spark), args.version)


@COMMANDS.add(add_articles, add_resources, add_target)
def word_counts(spark: SparkSession, args: Namespace) -> None:
    """Write a corpus's per-class word counts to a new table."""
    build_target_table(args).create(
        count_words(
            analyze_articles(load_articles(spark, args), load_resources(spark, args))
        )
    )


@COMMANDS.add(
    add_articles,
    add_resources,
    path_option("--model", "new folder for the model"),
    _add_until,
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Fit the sentiment model and save it with its word counts."""
    model = train_on_history(
        load_articles(spark, args), load_resources(spark, args), args.until, args.model
    )
    if model is None:
        raise SystemExit(_NO_MODEL_MESSAGE)
    model.summary.show()


@COMMANDS.add(
    add_articles,
    add_resources,
    path_option("--model-store", "folder that keeps the model's versions"),
    _add_until,
    option(
        "--trial-from",
        type=moment,
        help="compare the models on the articles from this time on (default: --until)",
    ),
    option(
        "--version",
        type=int,
        help="number of the new version (default: the next); repeat it to retry",
    ),
)
def retrain(spark: SparkSession, args: Namespace) -> None:
    """Train a new sentiment model version and promote it only if it beats the serving model on the latest articles."""
    store = ModelStore(spark, args.model_store)
    articles = load_articles(spark, args)
    if not retrain_model(
        articles,
        load_resources(spark, args),
        store,
        args.until,
        args.trial_from,
        args.version,
    ):
        raise SystemExit(_NO_MODEL_MESSAGE)
    store.report().show()


@COMMANDS.add(add_articles, add_resources, add_model, add_target)
def predict(spark: SparkSession, args: Namespace) -> None:
    """Score a corpus with a saved model and append the predictions to a table."""
    predict_corpus(
        load_articles(spark, args),
        load_resources(spark, args),
        load_model(spark, args),
        build_target_table(args),
    )


@COMMANDS.add(
    path_option("--senses", "sentiment lexicon as XML, with one <word> per sense"),
    path_option("--wordnet", "folder with WordNet's index.noun and noun.exc"),
    path_option(
        "--stop-words",
        "text file with one word per line (default: Spark's English list)",
        required=False,
    ),
    path_option("--resources", "new folder for the four tables"),
)
def import_resources(spark: SparkSession, args: Namespace) -> None:
    """Build the language resource tables from their upstream source files."""
    build_resource_folder(
        spark, args.senses, args.wordnet, args.stop_words, args.resources
    )


@COMMANDS.add(
    option(
        "name", choices=get_all_queries(), metavar="NAME", help="one of: %(choices)s"
    ),
    path_option("--data", "folder with the input tables as <name>.parquet"),
    add_optional_target,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and show or write its result."""
    write_or_show(get_all_queries()[args.name](spark, args.data), args)


def _build_feature_job(spark: SparkSession, args: Namespace) -> FeatureJob:
    return FeatureJob(
        load_resources(spark, args),
        build_target_table(args),
        repeat_words=not args.words_once,
    )


def _build_stored_corpus(spark: SparkSession, args: Namespace) -> StoredCorpus:
    counts = StoredWordCounts(
        spark, f"{args.store}/word_counts", load_resources(spark, args)
    )
    return StoredCorpus(spark, args.store, counts)
