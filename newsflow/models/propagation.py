"""Infer polarities for new words by label propagation on the word-article graph (Zhu and Ghahramani, 2002)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    lit,
    size,
    transform,
)

from newsflow.functions.basic import array_sum
from newsflow.operators.counts import sum_over_words
from newsflow.operators.frames import cached, cluster_by_key
from newsflow.operators.words import explode_words
from newsflow.resources import FIXED_POINT_SCALE, LanguageResources
from newsflow.scratch import materialize


def expand_lexicon(
    tokenized_df: DataFrame, resources: LanguageResources, iterations: int = 5
) -> DataFrame:
    """Return ``(word, articles, score)`` for each out-of-lexicon word in the output of ``get_articles_with_words``.

    Each iteration scores an article as the mean of its distinct words, then each out-of-lexicon word as the
    mean of its articles. Lexicon words keep their polarity, so they contribute one constant sum per article.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    with_lexicon_df, lexicon = resources.lexicon.attach(
        tokenized_df.select("article_id", array_distinct("words").alias("words")),
        "words",
    )
    seed_sum = array_sum(array_compact(transform("words", lexicon.value)))
    adjacency_df = with_lexicon_df.select(
        "article_id",
        size("words").alias("degree"),
        (seed_sum / FIXED_POINT_SCALE).alias("seed_sum"),
        F.filter("words", lambda word: ~lexicon.has(word)).alias("words"),
    )
    with cached(cluster_by_key(adjacency_df, "article_id")) as articles:
        scores = _word_scores(articles.withColumn("score", lit(0.0)))
        for _ in range(iterations - 1):
            score_sums = sum_over_words(
                articles.select("article_id", "words"),
                scores,
                "score",
                uses=col("articles"),
            )
            scores = _word_scores(articles.join(score_sums, "article_id"))
    return scores


def _word_scores(articles: DataFrame) -> DataFrame:
    """Compute each word's mean article score. The input ``score`` is the sum over an article's out-of-lexicon words."""
    article_score = (col("seed_sum") + col("score")) / col("degree")
    return materialize(
        explode_words(articles.select("words", article_score.alias("value")))
        .groupBy("word")
        .agg(count("*").alias("articles"), avg("value").alias("score"))
    )
