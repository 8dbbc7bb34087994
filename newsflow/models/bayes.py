"""Multinomial naive Bayes over the full vocabulary. The model is a table of weights joined on ``word``."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, ln, try_divide, when

from newsflow.functions.articles import sentiment_label
from newsflow.functions.basic import sigmoid
from newsflow.operators.counts import class_totals, count_words, sum_over_words
from newsflow.operators.frames import cached, cluster_by_key
from newsflow.operators.leakage import is_training
from newsflow.operators.words import explode_words
from newsflow.scratch import materialize


def classify_holdout(split_df: DataFrame) -> DataFrame:
    """Predict each test article's label and positive-class ``log_odds`` from the training set's word counts."""
    train_df = split_df.filter(is_training())
    n_articles, n_positive = train_df.agg(
        count("*"), count_if(col("actual_label") == 1)
    ).first()
    prior_log_odds = math.log((n_positive + 1) / (n_articles - n_positive + 1))

    counts = materialize(count_words(train_df))
    totals = (
        counts.agg(F.sum("positive"), F.sum("negative"), count("*")).fillna(0).first()
    )
    weights = counts.select("word", _log_likelihood_ratio(*totals).alias("weight"))

    test_df = split_df.filter(~is_training()).select(
        "article_id", "actual_label", "words"
    )
    log_odds = col("weight") + prior_log_odds
    return sum_over_words(test_df, weights, "weight").select(
        "article_id",
        log_odds.alias("log_odds"),
        (log_odds >= 0).cast("int").alias("predicted_label"),
        "actual_label",
    )


def relabel_unscored(analyzed_df: DataFrame, iterations: int = 5) -> DataFrame:
    """Label the articles that contain no lexicon word, using expectation maximization (Nigam et al., 2000).

    Scored articles keep their labels, so their words are counted once. Each iteration then processes only
    the unscored articles and the words that occur in them.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    known_label = when(col("scored") > 0, col("label"))
    corpus = materialize(
        analyzed_df.select("article_id", "words", known_label.alias("label"))
    )
    unscored_token_count = count_if(col("label").isNull()).alias("tokens")
    counts = materialize(
        explode_words(corpus).groupBy("word").agg(*class_totals(), unscored_token_count)
    )
    is_fixed = col("tokens") == 0
    fixed_positive, fixed_negative, vocab_size = (
        counts.agg(
            *(F.sum(when(is_fixed, col(name))) for name in ("positive", "negative")),
            count("*")
        )
        .fillna(0)
        .first()
    )

    with cached(
        cluster_by_key(corpus.filter(col("label").isNull()).drop("label"), "article_id")
    ) as unscored_df:
        posteriors = unscored_df.withColumn("log_odds", lit(0.0))
        for _ in range(iterations):
            expected_counts = materialize(
                _expected_counts(posteriors, counts.filter(~is_fixed))
            )
            positive, negative = (
                expected_counts.agg(F.sum("positive"), F.sum("negative"))
                .fillna(0)
                .first()
            )
            weight = _log_likelihood_ratio(
                fixed_positive + positive, fixed_negative + negative, vocab_size
            )
            weights = expected_counts.select("word", weight.alias("log_odds"), "tokens")
            log_odds = sum_over_words(
                unscored_df, weights, "log_odds", uses=col("tokens")
            )
            posteriors = unscored_df.join(log_odds, "article_id")
        return materialize(
            log_odds.withColumn("label", sentiment_label(col("log_odds")))
        )


def _expected_counts(posteriors: DataFrame, labelled_counts: DataFrame) -> DataFrame:
    """Add each token of the unscored articles to ``labelled_counts``, weighted by its article's class probabilities."""
    prob = sigmoid(col("log_odds"))
    soft_counts = explode_words(
        posteriors.select("words", prob.alias("positive"), (1 - prob).alias("negative"))
    )
    return (
        labelled_counts.unionByName(soft_counts, allowMissingColumns=True)
        .groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in ("positive", "negative", "tokens")))
    )


def _log_likelihood_ratio(
    positive_total: float, negative_total: float, vocab_size: int
) -> Column:
    """Compute a word's log-likelihood ratio from its class counts, with add-one smoothing."""
    positive_likelihood = try_divide(
        col("positive") + 1, lit(positive_total + vocab_size)
    )
    negative_likelihood = try_divide(
        col("negative") + 1, lit(negative_total + vocab_size)
    )
    return ln(positive_likelihood) - ln(negative_likelihood)
