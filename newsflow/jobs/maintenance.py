"""Maintenance jobs: bucket compaction and merging topic messages into the corpus and word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack, when, zeroifnull

from newsflow import schemas
from newsflow.functions.articles import LABELS
from newsflow.functions.times import published_day
from newsflow.operators.counts import count_words
from newsflow.operators.messages import (
    decode_messages,
    is_accepted,
    get_quarantined_messages,
)
from newsflow.operators.objects import is_readable, scan_articles
from newsflow.operators.versions import compute_corpus_changes, get_latest_articles
from newsflow.operators.words import analyze_articles
from newsflow.resources import LanguageResources
from newsflow.schemas import ARTICLE_FIELDS, ARTICLE_KEY, MESSAGE_ID, MESSAGE_ORDER
from newsflow.scratch import materialize, scratch_scope
from newsflow.sources.table import Table
from newsflow.sources.versioned import VersionedTable

_COMPACTED_SCHEMA = (
    f"{schemas.BUCKET_OBJECT}, {schemas.ARTICLE}, status string, published_day date"
)


def compact_bucket(objects: DataFrame, prefix: str, target: Table) -> None:
    """Compact one-file-per-article objects into a table partitioned as ``status=ok/published_day=<day>``.

    Every object keeps its name and full content; malformed objects are quarantined under
    ``status=malformed``. The rebalance hint produces one file per small partition and splits large ones.
    Compaction is idempotent.
    """
    partition_cols = ["status", "published_day"]
    scanned = (
        scan_articles(objects, prefix)
        .drop("name_matches")
        .withColumn("published_day", published_day())
    )
    target.replace_partitions(
        scanned.hint("rebalance", *partition_cols), partition_cols
    )


def read_compacted(
    spark: SparkSession, table: Table, readable: bool = True
) -> DataFrame:
    """Read the articles written by ``compact_bucket``, or the quarantined objects if ``readable`` is false."""
    return table.read(spark, _COMPACTED_SCHEMA).filter(
        is_readable() if readable else ~is_readable()
    )


class StoredWordCounts:
    """Incrementally maintained word counts that share version numbers with ``StoredCorpus``."""

    def __init__(self, spark: SparkSession, path: str, resources: LanguageResources):
        self._counts = VersionedTable(spark, path, schemas.WORD_COUNTS, ["word"])
        self._resources = resources

    @scratch_scope()
    def load(self, articles: DataFrame) -> None:
        self._counts.commit(0, count_words(analyze_articles(articles, self._resources)))

    @scratch_scope()
    def apply(self, changes: DataFrame, version: int) -> None:
        """Apply ``compute_corpus_changes`` output by adding the new rows' counts and subtracting the old rows'.

        Only the changed articles are analyzed.
        """
        signed_rows = stack(lit(2), lit(1), "new", lit(-1), "old").alias(
            "sign", "article"
        )
        signed_articles = changes.select(signed_rows).select("sign", "article.*")
        deltas = materialize(
            count_words(analyze_articles(signed_articles, self._resources), col("sign"))
        )
        self._counts.commit(version, self._counts.added(deltas, before=version))

    def read(self) -> DataFrame:
        """Return the current counts. Words that no longer occur are retained with zero counts."""
        return self._counts.read()

    def read_with_change(self, since: int) -> DataFrame:
        """Return the current counts and their net change from version ``since`` onward, inclusive."""
        baseline = self._counts.read(before=since).withColumnsRenamed(
            {label: f"{label}_before" for label in LABELS}
        )
        delta_cols = (
            (col(label) - zeroifnull(f"{label}_before")).alias(f"{label}_change")
            for label in LABELS
        )
        return (
            self.read()
            .join(baseline, "word", "left")
            .select("word", *LABELS, *delta_cols)
        )


class StoredCorpus:
    """A versioned article table that upserts messages with last-write-wins semantics.

    Version 0 is the initial load, and each merge has a higher version. A merge writes only the changed rows.
    Retry an interrupted merge with the same version. If provided, ``counts`` is kept in sync.
    """

    def __init__(
        self, spark: SparkSession, path: str, counts: StoredWordCounts | None = None
    ):
        self._articles = VersionedTable(
            spark,
            f"{path}/articles",
            f"article_id bigint, {schemas.ARTICLE}, action string, merge_version int",
            [*ARTICLE_KEY, "article_id"],
        )
        self._quarantine = VersionedTable(
            spark, f"{path}/quarantine", schemas.REJECTED_MESSAGE, MESSAGE_ID
        )
        self._counts = counts

    def load(self, articles: DataFrame) -> None:
        self._articles.commit(
            0,
            articles.withColumns({"action": lit("unchanged"), "merge_version": lit(0)}),
        )
        if self._counts:
            self._counts.load(articles)

    @scratch_scope()
    def merge(self, messages: DataFrame, version: int) -> None:
        """Upsert accepted messages, updating every row with a matching key, and quarantine rejected messages."""
        if version < 1:
            raise ValueError("Merges are numbered from 1.")
        rejected_value = when(~is_accepted(), col("msg_value")).alias("msg_value")
        decoded = materialize(
            decode_messages(messages).select(
                *MESSAGE_ORDER, *ARTICLE_FIELDS, "reason", rejected_value
            )
        )
        self._quarantine.commit(version, get_quarantined_messages(decoded))
        changes = compute_corpus_changes(
            self._articles.read(before=version),
            get_latest_articles(decoded.filter(is_accepted())),
        )
        if self._counts:
            changes = materialize(changes)
            self._counts.apply(changes, version)
        self._articles.commit(
            version,
            changes.select(
                "article_id",
                *ARTICLE_KEY,
                "new.*",
                "action",
                lit(version).alias("merge_version"),
            ),
        )

    def read(self) -> DataFrame:
        """Return the articles, each with the ``action`` applied to it by the latest merge."""
        in_latest_merge = col("merge_version") == self._articles.last_version()
        action = when(in_latest_merge, col("action")).otherwise("unchanged")
        return self._articles.read().select(
            "article_id", *ARTICLE_FIELDS, action.alias("action")
        )

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()
