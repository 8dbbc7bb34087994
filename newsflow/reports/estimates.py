"""Approximate reports built on fixed-size, mergeable sketches, for when exact counts or sorts are too expensive."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    unix_micros,
    when,
    xxhash64,
)

from newsflow.functions.basic import floor_div
from newsflow.functions.times import (
    month_start,
    published_day,
    published_instant,
    utc_day,
)
from newsflow.operators.categories import per_category
from newsflow.operators.words import explode_words
from newsflow.schemas import ARTICLE_KEY, MESSAGE_ID

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2000


def estimate_vocabulary_sizes(analyzed: DataFrame) -> DataFrame:
    """Return the exact word count and approximate distinct word count per category and label."""
    return (
        per_category(analyzed, keep_empty=True)
        .transform(explode_words)
        .groupBy("category", "label")
        .agg(
            count("*").alias("occurrences"),
            hll_sketch_estimate(_build_hll_sketch("word")).alias("distinct_words"),
        )
    )


def find_frequent_words(analyzed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the words that make up at least ``min_share`` of a class, in one pass with bounded memory.

    Uses one frequent-items sketch per class (Anderson et al., 2017). Counts are never underestimated, so there
    are no false negatives, and are overestimated by at most a fifth of ``min_share``.
    """
    top_k = call_function(
        "approx_top_k",
        "word",
        lit(math.ceil(2 / min_share)),
        lit(math.ceil(16 / min_share)),
    )
    return (
        explode_words(analyzed)
        .groupBy("label")
        .agg(top_k.alias("top"), count("*").alias("label_total"))
        .select("label", inline("top").alias("word", "occurrences"), "label_total")
        .filter(col("occurrences") / col("label_total") >= min_share)
    )


def estimate_polarity_quantiles(labelled: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of polarity per category and month."""
    return (
        labelled.select(
            "polarity", month_start(published_day()).alias("month_start"), "categories"
        )
        .filter(col("month_start").isNotNull())
        .transform(per_category)
        .groupBy("category", "month_start")
        .agg(count("*").alias("articles"), *_approx_percentiles("polarity", 10, 50, 90))
    )


def estimate_arrival_delays(articles: DataFrame) -> DataFrame:
    """Return approximate percentiles and the maximum of publication-to-landing delay per outlet, in whole seconds."""
    delay_seconds = floor_div(col("delay_micros"), 1_000_000)
    return (
        articles.withColumn(
            "delay_micros", unix_micros("landed_at") - unix_micros(published_instant())
        )
        .filter(col("delay_micros").isNotNull())
        .withColumn("delay", delay_seconds)
        .groupBy("source")
        .agg(
            count("*").alias("articles"),
            *_approx_percentiles("delay", 50, 90, 99),
            F.max("delay").alias("max_delay"),
        )
    )


def estimate_rolling_article_counts(accepted: DataFrame) -> DataFrame:
    """Estimate the topic's distinct article keys per UTC day and, by merging daily sketches, per trailing week."""
    daily_sketches = (
        accepted.select(
            *MESSAGE_ID,
            utc_day(col("msg_time")).alias("day"),
            xxhash64(*ARTICLE_KEY).alias("key"),
        )
        .distinct()
        .groupBy("day")
        .agg(count("*").alias("messages"), _build_hll_sketch("key").alias("sketch"))
    )
    is_same_day = col("days_ahead") == 0
    return (
        daily_sketches.withColumn("days_ahead", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "days_ahead").alias("msg_day"))
        .agg(
            F.max(when(is_same_day, col("messages"))).alias("messages"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "articles_1d"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("articles_7d"),
        )
        .filter(col("messages").isNotNull())
    )


def _build_hll_sketch(column: str) -> Column:
    return hll_sketch_agg(xxhash64(column), _HLL_REGISTER_BITS)


def _approx_percentiles(column: str, *percents: int) -> list[Column]:
    estimates = percentile_approx(
        column, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return [estimates[i].alias(f"p{percent}") for i, percent in enumerate(percents)]
