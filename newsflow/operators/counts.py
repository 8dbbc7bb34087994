"""Per-class word counts and their per-article sums.

The counts are always kept in a distributed table because the vocabulary grows with the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    first,
    lit,
    when,
    zeroifnull,
)

from newsflow.functions.articles import LABELS
from newsflow.operators.joins import broadcast_if_small, join_lookup
from newsflow.operators.words import explode_words
from newsflow.scratch import materialize


def class_totals(weight: Column | int = 1) -> list[Column]:
    """Return ``negative`` and ``positive`` aggregates that sum ``weight`` per label, or 0 if no rows have it."""
    return [
        F.sum(when(col("label") == label, weight).otherwise(0)).alias(label)
        for label in LABELS
    ]


def word_label_counts(analyzed_articles: DataFrame) -> DataFrame:
    """Return ``(word, label, occurrences)``, counting total term frequency rather than document frequency."""
    return (
        explode_words(analyzed_articles)
        .groupBy("word", "label")
        .agg(count("*").alias("occurrences"))
    )


def pivot_word_counts(label_counts: DataFrame) -> DataFrame:
    """Pivot ``word_label_counts`` into ``(word, negative, positive)``, filling missing classes with 0."""
    return label_counts.groupBy("word").agg(*class_totals(col("occurrences")))


def count_words(
    analyzed_articles: DataFrame, weight: Column | int = 1, per: Sequence[str] = ()
) -> DataFrame:
    """Count and pivot words into ``(word, negative, positive)`` in a single shuffle.

    Each article is weighted by ``weight``. ``per`` lists additional grouping columns.
    """
    return (
        explode_words(analyzed_articles)
        .groupBy(*per, "word")
        .agg(*class_totals(weight))
    )


def word_count_map(counts: DataFrame) -> DataFrame:
    """Return ``(word, counts)``, where ``counts`` maps each label to the word's count in that class."""
    map_args = (expr for label in LABELS for expr in (lit(label), col(label)))
    return counts.select("word", create_map(*map_args).alias("counts"))


def occurrences() -> Column:
    """Return a word's total count across both classes."""
    return col("negative") + col("positive")


def counts_of_words_in(articles: DataFrame, counts: DataFrame) -> DataFrame:
    """Filter ``counts`` to the words in a small set of articles. The vocabulary is scanned once and not shuffled."""
    distinct_words = materialize(explode_words(articles).select("word").distinct())
    return materialize(
        counts.join(broadcast_if_small(distinct_words), "word", "left_semi")
    )


def lookup_word_counts(
    tokens: DataFrame,
    counts: DataFrame,
    per: Sequence[str] = (),
    uses: Column | None = None,
) -> DataFrame:
    """Add each token's ``negative`` and ``positive`` counts. Out-of-vocabulary words get 0 and are flagged ``unseen``.

    See ``count_words`` for ``per`` and ``join_lookup`` for ``uses``.
    """
    joined = join_lookup(tokens, counts, [*per, "word"], uses)
    return joined.withColumn("unseen", col("positive").isNull()).fillna(
        0, subset=list(LABELS)
    )


def class_frequency_sums(
    articles: DataFrame,
    counts: DataFrame,
    per: Sequence[str] = (),
    uses: Column | None = None,
    dependent: Sequence[str] = (),
) -> DataFrame:
    """Sum the per-class counts over each article's ``words``, including repeated words.

    ``words`` is replaced with ``positive_freq``, ``negative_freq``, ``word_count`` and ``unseen_words``. The
    remaining columns form the grouping key, so they must uniquely identify the article and should be narrow. An
    article's tokens are in the same partition, so partial aggregation reduces them to one row before the shuffle.
    ``dependent`` columns are functionally dependent on the key and are retained without being grouped on.
    """
    group_cols = [
        name for name in articles.columns if name not in ("words", *dependent)
    ]
    return (
        lookup_word_counts(explode_words(articles), counts, per, uses)
        .groupBy(*group_cols)
        .agg(
            *(first(name).alias(name) for name in dependent),
            F.sum("positive").alias("positive_freq"),
            F.sum("negative").alias("negative_freq"),
            count("*").cast("int").alias("word_count"),
            count_if("unseen").cast("int").alias("unseen_words"),
        )
    )


def sum_over_words(
    articles: DataFrame, lookup: DataFrame, value_col: str, uses: Column | None = None
) -> DataFrame:
    """Sum ``value_col`` from ``lookup`` per article, as in ``class_frequency_sums``. Unmatched words contribute 0."""
    group_cols = [name for name in articles.columns if name != "words"]
    joined = join_lookup(explode_words(articles), lookup, ["word"], uses)
    return joined.groupBy(*group_cols).agg(
        F.sum(zeroifnull(value_col)).alias(value_col)
    )
