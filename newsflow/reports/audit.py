"""Audits of the feature job's implicit behaviour: deduplication, dropped articles and default labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from newsflow.functions.basic import array_sum
from newsflow.functions.text import compose_text
from newsflow.functions.times import published_instant
from newsflow.operators.features import identity_digest, with_identity
from newsflow.operators.polarity import (
    TONE_SCALE,
    filter_articles_with_text,
    with_word_scores,
)
from newsflow.operators.words import remove_stop_words, with_tokens
from newsflow.resources import LanguageResources


def find_duplicate_groups(articles: DataFrame) -> DataFrame:
    """Find groups of duplicate articles that the feature job merges into one."""
    duplicate_groups = (
        _compute_identity_digests(articles)
        .groupBy("identity")
        .agg(
            F.min("article_id").alias("first_article_id"),
            count("*").alias("copies"),
            count_distinct("uuid").alias("uuids"),
        )
        .filter(col("copies") > 1)
        .drop("identity")
    )
    article_details = articles.select(
        col("article_id").alias("first_article_id"),
        "title",
        "source",
        published_instant().alias("timestamp"),
    )
    return duplicate_groups.join(article_details, "first_article_id")


def audit_dropped_articles(
    articles: DataFrame, resources: LanguageResources
) -> DataFrame:
    """Report each article's row count in the feature table and, if it is dropped, the reason."""
    canonical_ids = (
        _compute_identity_digests(articles)
        .groupBy("identity")
        .agg(F.min("article_id").alias("article_id"))
        .select("article_id", lit(True).alias("is_first"))
    )
    # Skip lemmatization, since it doesn't affect the word count.
    sizes = remove_stop_words(with_tokens(articles), resources).select(
        "article_id",
        array_size("words").alias("words"),
        array_size("categories").alias("categories"),
    )
    outcome = (
        when(col("words").isNull(), "null_text")
        .when(col("words") == 0, "no_words")
        .when(zeroifnull("categories") == 0, "no_categories")
        .when(col("is_first").isNull(), "merged")
        .otherwise("kept")
    )
    return sizes.join(canonical_ids, "article_id", "left").select(
        "article_id",
        outcome.alias("outcome"),
        (zeroifnull("words") > 0).alias("in_counts"),
        when(outcome == "kept", col("categories")).otherwise(0).alias("feature_rows"),
    )


def compute_coverage_by_language(scored: DataFrame) -> DataFrame:
    """Summarize lexicon coverage per language from the output of ``score_polarity``.

    ``default_share`` is the share of positive labels assigned by default because the polarity is zero.
    """
    polarity = col("polarity")
    has_matches = col("scored") > 0
    default_count = col("unscored") + col("balanced")
    return (
        scored.groupBy("language")
        .agg(
            count("*").alias("articles"),
            count_if(polarity.isNull()).alias("null_text"),
            count_if(~has_matches).alias("unscored"),
            count_if(has_matches & (polarity == 0)).alias("balanced"),
            count_if(polarity > 0).alias("above_zero"),
            count_if(polarity < 0).alias("below_zero"),
        )
        .withColumn(
            "default_share",
            try_divide(default_count, default_count + col("above_zero")),
        )
    )


def compute_word_impact(articles: DataFrame, resources: LanguageResources) -> DataFrame:
    """Measure the impact of each matched lexicon word to identify entries worth reviewing.

    ``decisive`` counts the articles whose label would flip if the word scored zero.
    """
    total, score = col("total"), col("score")
    return (
        with_word_scores(
            filter_articles_with_text(articles), "scores", compose_text(), resources
        )
        .withColumn("total", array_sum(col("scores.score")))
        .select("article_id", "total", inline("scores"))
        .groupBy("article_id", "total", "word")
        .agg(count("*").alias("uses"), F.sum(score).alias("score"))
        .groupBy("word")
        .agg(
            F.sum("uses").alias("uses"),
            count("*").alias("articles"),
            count_if((total >= 0) != (total - score >= 0)).alias("decisive"),
            (F.sum(score) / F.sum("uses") / TONE_SCALE).alias("mean_score"),
        )
    )


def sweep_thresholds(
    labelled: DataFrame, thresholds_pct: Sequence[int] = range(-100, 101, 5)
) -> DataFrame:
    """Compute the class balance at each polarity threshold and count label changes relative to threshold 0."""
    max_score = greatest("scored", lit(1)).cast("bigint") * TONE_SCALE

    def count_positive(pct: int) -> Column:
        """Count positives using integer arithmetic, so a mean of exactly 0.1 meets a threshold of 0.1."""
        return count_if(col("tone.total") * 100 >= max_score * pct)

    counts = array(
        *(
            struct(lit(pct).alias("pct"), count_positive(pct).alias("positive"))
            for pct in thresholds_pct
        )
    )
    totals = labelled.agg(
        count("*").alias("articles"),
        count_positive(0).alias("usual"),
        counts.alias("balances"),
    )
    return totals.select("*", inline("balances")).select(
        col("pct").alias("threshold_pct"),
        "positive",
        (col("articles") - col("positive")).alias("negative"),
        F.abs(col("positive") - col("usual")).alias("relabelled"),
    )


def _compute_identity_digests(articles: DataFrame) -> DataFrame:
    return with_identity(articles).select("article_id", "uuid", identity_digest())
