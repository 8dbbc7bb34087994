"""Aggregates over the current version of each article, updated incrementally as articles arrive and are edited.

Streaming aggregations don't support retractions, so each job also stores every article's current contribution
and retracts it on an edit. Duplicate and stale messages have no effect, regardless of when they arrive.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from newsflow import schemas
from newsflow.functions.articles import NEGATIVE, count_label
from newsflow.functions.basic import to_exact_decimal, to_wide_decimal
from newsflow.functions.times import published_day, published_instant, utc_hour
from newsflow.operators.categories import per_category
from newsflow.operators.counts import class_totals, count_words, occurrences
from newsflow.operators.joins import join_lookup
from newsflow.operators.messages import get_accepted_messages
from newsflow.operators.polarity import score_polarity
from newsflow.operators.versions import get_latest_articles
from newsflow.operators.words import add_words
from newsflow.resources import LanguageResources
from newsflow.schemas import ARTICLE_KEY, MESSAGE_ORDER
from newsflow.scratch import materialize
from newsflow.sources.topic import Topic
from newsflow.sources.versioned import VersionedTable
from newsflow.streaming.runner import StreamRun, start_foreach_batch

_TONE_SCHEMA = "categories array<string>, polarity double, label string"


class CurrentArticles:
    """Stores the latest version of each article, keeping the ``value_schema`` columns produced by ``transform``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        value_schema: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        schema = (
            "published_day date, published_at string, uuid string, "
            f"msg_time timestamp, msg_partition int, msg_offset bigint, {value_schema}"
        )
        # published_day is derived from the article key. As the leading key, it lets a batch skip unaffected days.
        self._table = VersionedTable(
            spark, path, schema, ["published_day", *ARTICLE_KEY]
        )
        self._describe = transform

    def apply(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a micro-batch and return its changelog: ``sign`` is 1 for new versions and -1 for replaced ones."""
        table = self._table
        latest_df = get_latest_articles(get_accepted_messages(batch_df)).withColumn(
            "published_day", published_day()
        )
        incoming_df = materialize(self._describe(latest_df).select(*table.columns))
        existing_df = table.matching(incoming_df.select(*table.keys), before=batch_id)

        def nest_for_join(df: DataFrame, alias: str, sign: int) -> DataFrame:
            row = struct(*table.columns, lit(sign).alias("sign"))
            return df.select(
                *ARTICLE_KEY,
                row.alias(alias),
                struct(*MESSAGE_ORDER).alias(f"{alias}_order"),
            )

        changes = materialize(
            nest_for_join(incoming_df, "new", 1)
            .join(nest_for_join(existing_df, "old", -1), list(ARTICLE_KEY), "left")
            .filter(col("old").isNull() | (col("new_order") > col("old_order")))
            .select(inline(array_compact(array("new", "old"))))
        )
        table.commit(batch_id, changes.filter(col("sign") == 1))
        return changes


class CategoryWindows:
    """Sentiment per category and UTC hour of publication."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        schema = (
            "window_start timestamp, category string, negative bigint, positive bigint, "
            "polarity_sum decimal(32,15)"
        )
        self._totals = VersionedTable(
            spark, f"{path}/windows", schema, ["window_start", "category"]
        )

    def start(
        self, topic: Topic, resources: LanguageResources, config: StreamRun
    ) -> StreamingQuery:
        store = _create_current_tone_store(self._spark, self._path, resources)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            sign = col("sign")
            deltas = (
                _explode_valid_changes(store.apply(batch_df, batch_id))
                .groupBy(
                    utc_hour(published_instant()).alias("window_start"), "category"
                )
                .agg(
                    *class_totals(sign),
                    F.sum(to_exact_decimal(col("polarity") * sign)).alias(
                        "polarity_sum"
                    ),
                )
            )
            _apply_count_deltas(self._totals, deltas, batch_id)

        return start_foreach_batch(
            topic.subscribe(self._spark, config.checkpoint), process_batch, config
        )

    def read(self) -> DataFrame:
        return self._totals.read().select(
            "category",
            "window_start",
            occurrences().alias("articles"),
            "positive",
            "negative",
            (col("polarity_sum").cast("double") / occurrences()).alias("mean_polarity"),
        )


class LiveWordCounts:
    """Word counts per class."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._counts = VersionedTable(
            spark, f"{path}/counts", schemas.WORD_COUNTS, ["word"]
        )

    def start(
        self, topic: Topic, resources: LanguageResources, config: StreamRun
    ) -> StreamingQuery:
        store = CurrentArticles(
            self._spark,
            f"{self._path}/articles",
            "words array<string>, label string",
            lambda articles: add_words(score_polarity(articles, resources), resources),
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            _apply_count_deltas(
                self._counts,
                count_words(store.apply(batch_df, batch_id), col("sign")),
                batch_id,
            )

        return start_foreach_batch(
            topic.subscribe(self._spark, config.checkpoint), process_batch, config
        )

    def read(self) -> DataFrame:
        return self._counts.read()


class NegativeAlerts:
    """Alerts for days when a category's share of negative articles exceeds ``factor`` times its baseline."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        factor: Fraction = Fraction(3, 2),
        min_articles: int = 2,
    ):
        self._spark, self._path = spark, path
        self._factor = factor
        self._min_articles = min_articles
        keys = ["published_day", "category"]
        key_schema = "category string, published_day date"
        self._days = VersionedTable(
            spark,
            f"{path}/days",
            f"{key_schema}, negative bigint, positive bigint",
            keys,
        )
        self._alerts = VersionedTable(
            spark,
            f"{path}/alerts",
            f"{key_schema}, articles bigint, negative bigint, negative_share double, baseline_share double",
            keys,
        )
        self._baseline = VersionedTable(
            spark,
            f"{path}/baseline",
            "category string, usual_articles bigint, usual_negative bigint",
            ["category"],
        )

    def set_baseline(self, labelled_df: DataFrame) -> None:
        """Compute per-category baselines from a labelled corpus, unless they already exist."""
        if self._baseline.last_version() is None:
            baseline = (
                per_category(labelled_df)
                .groupBy("category")
                .agg(
                    count("*").alias("usual_articles"),
                    count_label(NEGATIVE).alias("usual_negative"),
                )
            )
            self._baseline.commit(0, baseline)

    def start(
        self, topic: Topic, resources: LanguageResources, config: StreamRun
    ) -> StreamingQuery:
        """Raise alerts and retract those invalidated by later messages. Categories without a baseline never alert."""
        store = _create_current_tone_store(self._spark, self._path, resources)
        baseline = self._baseline.read()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            changes = _explode_valid_changes(store.apply(batch_df, batch_id))
            deltas = changes.groupBy(*self._days.keys).agg(*class_totals(col("sign")))
            totals = _apply_count_deltas(self._days, deltas, batch_id)
            self._alerts.commit(
                batch_id,
                self._raised(join_lookup(totals, baseline, ["category"])),
                replacing=totals,
            )

        return start_foreach_batch(
            topic.subscribe(self._spark, config.checkpoint), process_batch, config
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _raised(self, daily_counts: DataFrame) -> DataFrame:
        articles = col("articles")
        negative = col("negative")
        observed = to_wide_decimal(
            negative * self._factor.denominator
        ) * to_wide_decimal("usual_articles")
        threshold = to_wide_decimal(
            articles * self._factor.numerator
        ) * to_wide_decimal("usual_negative")
        return (
            daily_counts.withColumn("articles", occurrences())
            .filter((articles >= self._min_articles) & (observed > threshold))
            .withColumn("negative_share", negative / articles)
            .withColumn("baseline_share", col("usual_negative") / col("usual_articles"))
        )


def _create_current_tone_store(
    spark: SparkSession, path: str, resources: LanguageResources
) -> CurrentArticles:
    return CurrentArticles(
        spark,
        f"{path}/articles",
        _TONE_SCHEMA,
        lambda articles: score_polarity(articles, resources),
    )


def _explode_valid_changes(changes: DataFrame) -> DataFrame:
    """Drop changes with no label (no text) or no valid publication time, then explode by category."""
    return per_category(changes.dropna(subset=["label", "published_day"]))


def _apply_count_deltas(
    table: VersionedTable, deltas: DataFrame, batch_id: int
) -> DataFrame:
    """Apply ``deltas`` to a table of class counts, deleting keys that reach zero. Return the affected totals."""
    deltas = materialize(deltas)
    totals = table.added(deltas, before=batch_id)
    table.commit(
        batch_id,
        totals.filter(occurrences() > 0),
        replacing=deltas.filter(occurrences() < 0),
    )
    return totals
