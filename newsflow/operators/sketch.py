"""Word counts in a count-min sketch (Cormode and Muthukrishnan, 2005), bounded in size for any vocabulary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from newsflow.functions.articles import LABELS
from newsflow.operators.words import explode_words

# On average a cell overestimates a word's count by the class total divided by the width, and an estimate is
# the minimum over one cell per row. The sketch has at most 262,144 cells, a few megabytes.
SKETCH_DEPTH = 4
SKETCH_WIDTH = 1 << 16


def build_count_min_sketch(counts: DataFrame) -> DataFrame:
    """Build a ``(cell, negative, positive)`` sketch from word counts. Sketches can be merged by summing per cell."""
    cells = array(*(_cell_index(row) for row in range(SKETCH_DEPTH)))
    return (
        counts.withColumn("cell", explode(cells))
        .groupBy("cell")
        .agg(*(F.sum(label).alias(label) for label in LABELS))
    )


def estimate_class_sums(articles: DataFrame, sketch: DataFrame) -> DataFrame:
    """Approximate ``class_frequency_sums`` from a stored sketch. Never underestimates."""
    tokens = explode_words(articles)
    for row in range(SKETCH_DEPTH):
        cells = sketch.toDF(*(f"{name}_{row}" for name in sketch.columns))
        tokens = tokens.join(
            broadcast(cells), _cell_index(row) == col(f"cell_{row}"), "left"
        )

    def class_sum(label: str) -> Column:
        estimate = least(*(zeroifnull(f"{label}_{row}") for row in range(SKETCH_DEPTH)))
        return F.sum(estimate).alias(f"{label}_freq")

    group_columns = [name for name in articles.columns if name != "words"]
    return tokens.groupBy(*group_columns).agg(
        count("*").cast("int").alias("word_count"),
        class_sum("positive"),
        class_sum("negative"),
    )


def _cell_index(row: int) -> Column:
    return pmod(xxhash64(lit(row), "word"), lit(SKETCH_WIDTH)) + row * SKETCH_WIDTH
