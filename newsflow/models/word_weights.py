"""A sentiment classifier that uses one feature per word instead of the feature table's two sums.

The model is a logistic regression on binary bag-of-words features. Weights are stored in a table and joined on the
word, so there are no hash collisions and no limit on vocabulary size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, col, count, count_if, lit, size

from newsflow.functions.basic import sigmoid
from newsflow.models.blocks import Block, block_words, map_blocks, to_blocks
from newsflow.operators.counts import sum_over_words
from newsflow.operators.frames import cached, cluster_by_key
from newsflow.operators.words import explode_words
from newsflow.scratch import materialize
from newsflow.sources.table import Table

# Decimal sums are exact, so identical word lists get identical probabilities regardless of partitioning.
_WEIGHT_TYPE = "decimal(18,12)"

# Synthetic token added to every article; its weight is the intercept. Real words never contain parentheses.
_INTERCEPT = "(intercept)"

# Precision of the Gaussian prior on each weight (L2 regularization), which keeps the weights of rare words small.
_PRIOR = 1.0


def train_word_model(
    training: DataFrame, path: str, iterations: int = 12
) -> DataFrame | None:
    """Fit on the output of ``labelled_words`` and save ``(word, weight)`` to a new directory.

    Returns None if either class is missing.

    Each iteration is one step of Nesterov's accelerated gradient descent. Each word's step size is scaled by an upper
    bound on the loss curvature for that weight, so no learning rate or line search is needed.
    """
    n_articles, n_positive = training.agg(
        count("*"), count_if(col("actual_label") == 1)
    ).first()
    if not 0 < n_positive < n_articles:
        return None
    examples = training.select("actual_label", _words_with_intercept())
    state = materialize(
        explode_words(examples.withColumn("length", size("words")))
        .groupBy("word")
        .agg((F.sum("length") / 4 + _PRIOR).alias("curvature"))
        .withColumns({"weight": lit(0.0), "ahead": lit(0.0)})
    )
    example_blocks = to_blocks(examples)
    with cached(cluster_by_key(example_blocks, "block")) as blocks, cached(
        cluster_by_key(block_words(example_blocks), "word")
    ) as word_slots:
        for iteration in range(iterations):
            state = materialize(
                _gradient_step(
                    blocks, word_slots, state, momentum=iteration / (iteration + 3)
                )
            )
    return Table(path).create(state.select("word", col("weight").cast(_WEIGHT_TYPE)))


def load_word_model(spark: SparkSession, path: str) -> DataFrame:
    return Table(path).read(spark, f"word string, weight {_WEIGHT_TYPE}")


def predict_from_words(weights: DataFrame, articles: DataFrame) -> DataFrame:
    """Replace ``words`` with the positive-class ``probability`` and ``predicted_label``.

    The remaining columns must uniquely identify the article. Out-of-vocabulary words contribute 0.
    """
    return (
        sum_over_words(
            articles.withColumn("words", _words_with_intercept()), weights, "weight"
        )
        .withColumn("probability", sigmoid(col("weight").cast("double")))
        .withColumn("predicted_label", (col("probability") >= 0.5).cast("int"))
        .drop("weight")
    )


def _words_with_intercept() -> Column:
    return array_union("words", lit([_INTERCEPT])).alias("words")


def _gradient_step(
    blocks: DataFrame, word_slots: DataFrame, state: DataFrame, momentum: float
) -> DataFrame:
    """Take a gradient step from the lookahead weights (``ahead``), then apply momentum to get the next lookahead."""
    weights = word_slots.join(state.hint("merge"), "word").select(
        "block", "slot", "ahead"
    )
    partial_gradients = map_blocks(
        blocks, weights, _residuals_per_word, "word string, error double"
    )
    new_weight = col("ahead") - (col("error") + _PRIOR * col("ahead")) / col(
        "curvature"
    )
    return (
        state.unionByName(partial_gradients, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("curvature", "weight", "ahead", "error")
            )
        )
        .withColumns(
            {
                "weight": new_weight,
                "ahead": new_weight + momentum * (new_weight - col("weight")),
            }
        )
        .drop("error")
    )


def _residuals_per_word(block: Block, weights: pa.Table) -> pa.Table:
    """For each word, sum the residuals (probability minus label) of the block's articles that contain it."""
    log_odds = block.sum_per_article(
        block.per_occurrence(weights["slot"], weights["ahead"].to_numpy())
    )
    residuals = (1 + np.tanh(log_odds / 2)) / 2 - block.articles[
        "actual_label"
    ].to_numpy()
    return pa.table(
        {"word": block.words, "error": block.sum_per_word(residuals[block.rows])}
    )
