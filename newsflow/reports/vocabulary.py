"""Word frequency and tone reports. ``analyzed`` is the output of ``analyze_articles`` without empty words."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    log2,
    stack,
    unix_date,
    when,
    zeroifnull,
)

from newsflow.functions.articles import NEGATIVE, POSITIVE, count_label
from newsflow.functions.text import adjacent_pairs
from newsflow.functions.times import month_start, published_day, utc_day, week_start
from newsflow.operators.categories import per_category
from newsflow.operators.counts import class_totals, count_words, occurrences
from newsflow.operators.frames import top_per_group
from newsflow.operators.joins import join_lookup
from newsflow.operators.words import explode_distinct_words, explode_words
from newsflow.scratch import materialize


def top_words(analyzed: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the most frequent words in each class, with their share of the class's total word count."""
    counts = _unpivot_by_label(materialize(count_words(analyzed))).filter(
        col("own_count") > 0
    )
    totals = counts.groupBy("label").agg(F.sum("own_count").alias("total"))
    top_words = top_per_group(
        counts, ["label"], [desc("own_count"), asc("word")], top_n
    )
    count = col("own_count")
    return top_words.join(totals, "label").select(
        "label",
        "place",
        "word",
        count.alias("occurrences"),
        (count / col("total")).alias("share"),
    )


def find_discriminative_words(
    analyzed: DataFrame, top_n: int = 20, min_count: int = 5
) -> DataFrame:
    """Return the top words per category and label, ranked by smoothed count ratio against the other label."""
    counts = count_words(per_category(analyzed), per=["category"])
    candidates = (
        _unpivot_by_label(counts)
        .filter(col("own_count") >= min_count)
        .withColumn("ratio", (col("own_count") + 1) / (col("other_count") + 1))
    )
    order = [desc("ratio"), desc("own_count"), asc("word")]
    return top_per_group(candidates, ["category", "label"], order, top_n).select(
        "category", "label", "place", "word", "own_count", "other_count", "ratio"
    )


def find_trending_words(
    analyzed: DataFrame, top_n: int = 20, min_articles: int = 3
) -> DataFrame:
    """Return each week's top words by week-over-week growth in the number of articles that use them."""
    weekly_counts = (
        _with_valid_period(analyzed, "week_start", week_start(published_day()))
        .transform(explode_distinct_words)
        .groupBy("week_start", "word")
        .agg(F.count("*").alias("articles"), count_label(POSITIVE))
    )
    prior_week_window = (
        Window.partitionBy("word").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    article_count = col("articles")
    prior_count = col("prior_articles")
    candidates = (
        weekly_counts.withColumn(
            "prior_articles",
            coalesce(F.sum(article_count).over(prior_week_window), lit(0)),
        )
        .filter((article_count >= min_articles) & (article_count > prior_count))
        .withColumns(
            {
                "growth": (article_count + 1) / (prior_count + 1),
                "positive_share": col("positive") / article_count,
            }
        )
    )
    order = [desc("growth"), article_count.desc(), asc("word")]
    return top_per_group(candidates, ["week_start"], order, top_n).select(
        "week_start",
        "place",
        "word",
        "articles",
        "prior_articles",
        "growth",
        "positive_share",
    )


def build_word_timeline(analyzed: DataFrame) -> DataFrame:
    """Aggregate article counts, distinct outlets and mean polarity per word and month."""
    return (
        _with_valid_period(analyzed, "month_start", month_start(published_day()))
        .transform(explode_distinct_words)
        .groupBy("word", "month_start")
        .agg(
            F.count("*").alias("articles"),
            count_label(NEGATIVE),
            count_distinct("source").alias("sources"),
            avg("polarity").alias("mean_polarity"),
        )
    )


def count_bigrams(analyzed: DataFrame, min_count: int = 2) -> DataFrame:
    """Count bigrams per class, to capture phrases such as ``not good``."""
    return (
        analyzed.select("label", inline(adjacent_pairs(col("words"))))
        .groupBy("first_word", "second_word")
        .agg(*class_totals())
        .filter(occurrences() >= min_count)
    )


def compute_weekly_drift(tokenized: DataFrame, baseline_until: datetime) -> DataFrame:
    """Measure each landing week's vocabulary drift from the articles that landed before ``baseline_until``.

    ``divergence`` is the Jensen-Shannon divergence in bits. A baseline word missing from a week contributes half its
    probability, so those words are summed as one term, which avoids cross joining the baseline with every week.
    """
    landed_at = col("landed_at")
    count = col("count")
    week = when(landed_at >= baseline_until, week_start(utc_day(landed_at)))
    counts = materialize(
        explode_words(tokenized.select(week.alias("week_start"), "words"))
        .groupBy("week_start", "word")
        .count()
    )
    is_baseline = col("week_start").isNull()
    totals = counts.groupBy("week_start").agg(F.sum(count).alias("occurrences"))
    baseline_total = lit(counts.filter(is_baseline).agg(F.sum(count)).first()[0]).cast(
        "bigint"
    )
    baseline_count_expr = F.max(when(is_baseline, count)).over(
        Window.partitionBy("word")
    )
    weekly = (
        join_lookup(counts, totals, ["week_start"])
        .withColumn("known", baseline_count_expr)
        .filter(~is_baseline)
    )

    baseline_count = col("known")
    p = count / col("occurrences")
    q = zeroifnull(baseline_count) / baseline_total
    observed_term = F.sum(
        p * log2(2 * p / (p + q)) + zeroifnull(q * log2(2 * q / (p + q)))
    )
    missing_mass = (baseline_total - F.sum(zeroifnull(baseline_count))) / baseline_total
    divergence = greatest(least((observed_term + missing_mass) / 2, lit(1.0)), lit(0.0))
    return weekly.groupBy("week_start", "occurrences").agg(
        count_if(baseline_count.isNull()).alias("new_words"),
        (
            F.sum(when(baseline_count.isNull(), count).otherwise(0))
            / col("occurrences")
        ).alias("unseen_share"),
        when(baseline_total.isNotNull(), divergence).alias("divergence"),
    )


def _unpivot_by_label(counts: DataFrame) -> DataFrame:
    """Unpivot counts into one row per word and ``label``, with ``own_count`` and ``other_count``."""
    stacked = stack(
        lit(2), lit(POSITIVE), POSITIVE, NEGATIVE, lit(NEGATIVE), NEGATIVE, POSITIVE
    )
    return counts.select("*", stacked.alias("label", "own_count", "other_count"))


def _with_valid_period(analyzed: DataFrame, column: str, period: Column) -> DataFrame:
    return analyzed.withColumn(column, period).filter(col(column).isNotNull())
