"""Sentiment model: per-class word counts, plus a logistic regression on the frequency sums derived from them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from newsflow import schemas
from newsflow.functions.basic import sigmoid
from newsflow.models.logistic import Weights, fit_logistic, linear_score, log_loss
from newsflow.operators.counts import class_frequency_sums, count_words, occurrences
from newsflow.scratch import materialize, scratch_scope
from newsflow.sources.table import Table

SUMMARY_SCHEMA = "train_rows bigint, train_positive bigint, w_bias double, w_positive double, w_negative double, log_loss double"


@dataclass(frozen=True)
class SentimentModel:
    """A persisted model. Weights and word counts share a directory because they are only valid together."""

    weights: Weights
    word_counts: DataFrame
    summary: DataFrame

    @classmethod
    def train(cls, train_df: DataFrame, path: str) -> "SentimentModel | None":
        """Train on ``labelled_words`` rows and save to a new directory. Return None if either class is missing."""
        word_counts = Table(f"{path}/word_counts").create(count_words(train_df))
        with scratch_scope():
            articles = train_df.select("article_id", "actual_label", "words")
            features_df = materialize(
                class_frequency_sums(articles, word_counts, uses=occurrences())
            )
            fit_results = fit_logistic(features_df.withColumn("trial", lit(0)))
            if not fit_results:
                return None
            summary = (
                features_df.withColumns(fit_results[0].weights.columns())
                .groupBy(*Weights._fields)
                .agg(
                    count("*").alias("train_rows"),
                    F.sum("actual_label").alias("train_positive"),
                    avg(log_loss(linear_score())).alias("log_loss"),
                )
            )
            Table(f"{path}/summary").create(summary)
        return cls.load(train_df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        summary = Table(f"{path}/summary").read(spark, SUMMARY_SCHEMA)
        weights = Weights(*summary.select(*Weights._fields).first())
        return cls(
            weights,
            Table(f"{path}/word_counts").read(spark, schemas.WORD_COUNTS),
            summary,
        )

    def predict(self, articles: DataFrame) -> DataFrame:
        """Replace ``words`` with the two frequency sums, the positive-class ``probability`` and ``predicted_label``.

        The other columns must identify the article, as required by ``class_frequency_sums``.
        """
        return (
            class_frequency_sums(articles, self.word_counts)
            .withColumns(self.weights.columns())
            .withColumn("probability", sigmoid(linear_score()))
            .withColumn("predicted_label", (col("probability") >= 0.5).cast("int"))
            .drop("word_count", "unseen_words", *Weights._fields)
        )
