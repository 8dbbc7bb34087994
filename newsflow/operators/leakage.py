"""Class frequency sums that avoid label leakage.

In the feature table, an article's own words contribute to the counts, which inflates evaluation metrics.
Each variant here excludes some data from the counts: later articles, a test period, or the article itself.
All of them take the output of ``labelled_words``.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from newsflow.functions.articles import LABELS
from newsflow.functions.text import self_occurrences
from newsflow.functions.times import utc_day
from newsflow.operators.counts import class_frequency_sums, count_words, occurrences
from newsflow.operators.joins import join_lookup
from newsflow.operators.words import analyze_articles, explode_words
from newsflow.resources import LanguageResources
from newsflow.scratch import materialize

TRAIN = "train"
TEST = "test"

TrialPredicate = Callable[[Column, int], Column]


def labelled_words(articles: DataFrame, resources: LanguageResources) -> DataFrame:
    """Analyze articles once and materialize those with words, keeping only the columns needed for counts and models."""
    return materialize(
        analyze_articles(articles, resources).select(
            "article_id", "landed_at", "words", "label", "actual_label"
        )
    )


def split_by_time(articles: DataFrame, test_start: datetime) -> DataFrame:
    """Add a ``split`` column: ``train`` for articles that landed before ``test_start``, otherwise ``test``."""
    return articles.withColumn(
        "split", when(col("landed_at") < test_start, TRAIN).otherwise(TEST)
    )


def is_training() -> Column:
    return col("split") == TRAIN


def compute_training_counts(split_corpus: DataFrame) -> DataFrame:
    """Compute word counts from the training split."""
    return count_words(split_corpus.filter(is_training()))


def compute_holdout_sums(split_corpus: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each article's class sums from the materialized output of ``compute_training_counts``."""
    sums = class_frequency_sums(
        split_corpus.select("article_id", "split", "actual_label", "words"), counts
    )
    return sums.select(
        "article_id",
        "split",
        "positive_freq",
        "negative_freq",
        "unseen_words",
        "actual_label",
    )


def compute_leave_one_out_sums(corpus: DataFrame) -> DataFrame:
    """Compute each article's class sums over the whole corpus, then subtract its own contribution."""
    articles = corpus.select(
        "article_id",
        "actual_label",
        "words",
        self_occurrences(col("words")).alias("own"),
    )
    sums = class_frequency_sums(
        articles, materialize(count_words(corpus)), uses=occurrences()
    )
    own_contribution = col("own")
    is_positive = col("actual_label")
    return sums.select(
        "article_id",
        (col("positive_freq") - own_contribution * is_positive).alias("positive_freq"),
        (col("negative_freq") - own_contribution * (1 - is_positive)).alias(
            "negative_freq"
        ),
        "actual_label",
    )


def compute_point_in_time_sums(corpus: DataFrame) -> DataFrame:
    """Compute each article's class sums using only articles that landed on earlier days.

    Running totals are computed over daily counts, so even the most frequent word has only one row per day.
    """
    dated_corpus = corpus.withColumn("landed_day", utc_day(col("landed_at")))
    cumulative_window = Window.partitionBy("word").orderBy("landed_day")
    prior_counts = count_words(dated_corpus, per=["landed_day"]).select(
        "landed_day",
        "word",
        occurrences().alias("tokens"),
        *(
            (F.sum(label).over(cumulative_window) - col(label)).alias(label)
            for label in LABELS
        ),
    )
    sums = class_frequency_sums(
        dated_corpus.select("article_id", "landed_day", "actual_label", "words"),
        materialize(prior_counts),
        per=["landed_day"],
        uses=col("tokens"),
    )
    return sums.select(
        "article_id", "landed_day", "positive_freq", "negative_freq", "actual_label"
    )


def compute_per_trial_sums(
    corpus: DataFrame,
    split_key: Column,
    trials: Sequence[int],
    train_predicate: TrialPredicate,
) -> DataFrame:
    """Compute each article's class sums for every ``trial`` that includes it, using that trial's training counts.

    ``split_key`` divides the corpus into subsets, such as folds or months. ``train_predicate(split_key, trial)`` becomes
    the ``fitting`` column: true for training rows, false for test rows, and null for rows excluded from the trial. The
    counts table has a pair of columns per trial, so all trials share one word count aggregation and one lookup join.
    """
    tokens = explode_words(
        corpus.select(
            "article_id", "label", "actual_label", "words", split_key.alias("part")
        )
    )
    train_conditions = {trial: train_predicate(col("part"), trial) for trial in trials}
    count_exprs = {
        f"{label}_{trial}": count_if(train_conditions[trial] & (col("label") == label))
        for trial in trials
        for label in LABELS
    }
    counts = tokens.groupBy("word").agg(
        count("*").alias("tokens"),
        *(count_exprs[name].alias(name) for name in count_exprs),
    )
    sums = (
        join_lookup(tokens, materialize(counts), ["word"], uses=col("tokens"))
        .groupBy("article_id", "actual_label", "part")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )

    def build_trial_struct(trial: int) -> Column:
        class_sums = (
            col(f"{label}_{trial}").alias(f"{label}_freq") for label in LABELS
        )
        return struct(
            lit(trial).alias("trial"),
            train_conditions[trial].alias("fitting"),
            *class_sums,
        )

    trial_sums = sums.select(
        "article_id", "actual_label", inline(array(*map(build_trial_struct, trials)))
    )
    return trial_sums.filter(col("fitting").isNotNull())
