"""Plans for scanning and maintaining the landing bucket, corpus and word counts."""

from pyspark.sql import DataFrame, SparkSession

from newsflow.jobs.maintenance import (
    StoredCorpus,
    StoredWordCounts,
    compact_bucket,
    read_compacted,
)
from newsflow.operators.messages import get_accepted_messages
from newsflow.operators.objects import infer_members, scan_articles, scan_inferred
from newsflow.operators.versions import compute_corpus_changes, get_latest_articles
from newsflow.plans.common import new_path, create_scratch_table
from newsflow.plans.data_folder import DataFolder
from newsflow.reports.delivery import summarize_objects_by_day
from newsflow.schemas import ARTICLE_FIELDS
from newsflow.sources.landing import DEFAULT_PREFIX


def landed_object_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed objects as articles and validate each object name against its content.

    To scan a folder of files instead of an object table, pass the output of ``read_bucket`` to ``scan_articles``.
    """
    scanned = scan_articles(DataFolder(spark, data_dir).objects(), DEFAULT_PREFIX)
    return scanned.select("object_name", "status", *ARTICLE_FIELDS, "name_matches")


def landed_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and JSON types of the landed articles, and report when each appeared."""
    return infer_members(DataFolder(spark, data_dir).objects(), DEFAULT_PREFIX)


def landed_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed articles with all declared and undeclared fields, promoting common fields to typed columns."""
    return scan_inferred(DataFolder(spark, data_dir).objects(), DEFAULT_PREFIX)


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the bucket into a table by publication day and summarize its contents."""
    table = create_scratch_table(spark, "compacted")
    compact_bucket(DataFolder(spark, data_dir).objects(), DEFAULT_PREFIX, table)
    return summarize_objects_by_day(read_compacted(spark, table))


def landing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's new and updated articles into the stored corpus and return the result."""
    data = DataFolder(spark, data_dir)
    corpus = StoredCorpus(spark, new_path(spark, "corpus"))
    corpus.load(data.corpus())
    corpus.merge(data.messages(), version=1)
    return corpus.read()


def word_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored word counts from the topic's new and updated articles."""
    data = DataFolder(spark, data_dir)
    counts = StoredWordCounts(spark, new_path(spark, "word_counts"), data.resources)
    counts.load(data.articles())
    counts.apply(
        compute_corpus_changes(
            data.corpus(), get_latest_articles(get_accepted_messages(data.messages()))
        ),
        version=1,
    )
    return counts.read_with_change(since=1)
