"""Outlet-level reports on tone differences and reprints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, unix_micros

from newsflow.functions.articles import NEGATIVE, count_label
from newsflow.functions.basic import digest, to_exact_decimal
from newsflow.functions.text import compose_text
from newsflow.functions.times import published_day, week_start
from newsflow.operators.categories import per_category
from newsflow.operators.joins import join_lookup
from newsflow.operators.polarity import filter_articles_with_text, mean_score, with_tone
from newsflow.resources import LanguageResources
from newsflow.schemas import TEXT_FIELDS
from newsflow.scratch import materialize


def compute_tone_bias(labelled: DataFrame) -> DataFrame:
    """Compare each outlet's mean polarity with that of the other outlets in the same categories and weeks.

    Peer totals are computed as the category total minus the outlet's own, which avoids a pairwise join of outlets.
    """
    entries = col("entries")
    polarity = col("polarity")
    outlet_totals = materialize(
        labelled.select(
            "source",
            "polarity",
            week_start(published_day()).alias("week"),
            "categories",
        )
        .dropna(subset=["source", "week"])
        .transform(per_category)
        .groupBy("category", "week", "source")
        .agg(
            count("*").alias("entries"),
            F.sum(to_exact_decimal(polarity)).alias("polarity"),
        )
    )
    category_totals = outlet_totals.groupBy("category", "week").agg(
        F.sum(entries).alias("all_entries"), F.sum(polarity).alias("all_polarity")
    )
    peer_entries = col("all_entries") - entries
    peer_mean = (col("all_polarity") - polarity).cast("double") / peer_entries
    return (
        join_lookup(outlet_totals, category_totals, ["category", "week"])
        .filter(peer_entries > 0)
        .groupBy("source")
        .agg(
            F.sum(entries).alias("entries"),
            (F.sum(polarity).cast("double") / F.sum(entries)).alias("mean_polarity"),
            (F.sum(entries * peer_mean) / F.sum(entries)).alias("peer_polarity"),
        )
        .withColumn("bias", col("mean_polarity") - col("peer_polarity"))
    )


def compute_headline_tone_gap(
    articles: DataFrame, resources: LanguageResources
) -> DataFrame:
    """Compare title tone with body tone per outlet, for articles where the lexicon scores both."""
    title_score = mean_score(col("title_tone"))
    body_score = mean_score(col("body_tone"))
    return (
        filter_articles_with_text(articles)
        .transform(with_tone, "title_tone", col("title"), resources)
        .filter(col("title_tone.scored") > 0)
        .transform(
            with_tone, "body_tone", compose_text("description", "snippet"), resources
        )
        .filter(col("body_tone.scored") > 0)
        .groupBy("source")
        .agg(
            count("*").alias("articles"),
            count_if((title_score < 0) & (body_score >= 0)).alias("darker_titles"),
            count_if((title_score >= 0) & (body_score < 0)).alias("brighter_titles"),
            avg(title_score - body_score).alias("mean_gap"),
        )
    )


def summarize_reprints(labelled: DataFrame) -> DataFrame:
    """Return the reprint count, negative reprint count and mean lag per ``origin`` and reprinting outlet.

    A text's origin is the outlet whose copy landed first. Texts without a title are excluded.
    """
    copies = materialize(
        labelled.filter(col("source").isNotNull() & (col("title") != ""))
        .groupBy(digest(*TEXT_FIELDS).alias("text"), "label", "source")
        .agg(F.min(unix_micros("landed_at")).alias("landed"))
    )
    origins = materialize(
        copies.groupBy("text")
        .agg(
            F.min(struct("landed", "source")).alias("first"),
            count("*").alias("outlets"),
        )
        .filter(col("outlets") > 1)
    )
    return (
        join_lookup(copies, origins, ["text"])
        .filter(col("source") != col("first.source"))
        .groupBy(col("first.source").alias("origin"), "source")
        .agg(
            count("*").alias("texts"),
            count_label(NEGATIVE),
            avg((col("landed") - col("first.landed")) / 1_000_000).alias(
                "mean_lag_seconds"
            ),
        )
    )
