"""Story threads: articles linked by rewrites (same uuid) and reprints (same text)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    max_by,
    min_by,
    struct,
    when,
)

from newsflow.functions.articles import NEGATIVE, count_label
from newsflow.functions.basic import digest
from newsflow.operators.graph import connected_components, map_nodes_to_components
from newsflow.operators.joins import join_results, join_lookup
from newsflow.operators.polarity import filter_articles_with_text, label_articles
from newsflow.resources import LanguageResources
from newsflow.schemas import TEXT_FIELDS
from newsflow.scratch import materialize

_LINK_TYPES = ("rewrite", "reprint")


def summarize_threads(articles: DataFrame, resources: LanguageResources) -> DataFrame:
    """Return the size and tone of each thread from ``find_thread_members``. Only thread members are scored."""
    members = find_thread_members(articles)
    arrival_order = struct("landed_at", "article_id")
    return (
        label_articles(
            join_results(articles, members, "article_id", members.count()), resources
        )
        .groupBy("thread")
        .agg(
            F.min("article_id").alias("thread_id"),
            count("*").alias("articles"),
            count_label(NEGATIVE),
            count_distinct("source").alias("sources"),
            min_by("label", arrival_order).alias("first_label"),
            max_by("label", arrival_order).alias("last_label"),
        )
        .drop("thread")
    )


def find_thread_members(articles: DataFrame) -> DataFrame:
    """Return ``(article_id, thread)`` for articles connected to another through rewrites and reprints.

    To avoid a pairwise join, articles that share a uuid or a text form a group identified by its smallest
    ``article_id``, and an article in two groups becomes an edge between them. The graph therefore has one node
    per text regardless of the number of copies, and none for the many unlinked articles.
    """
    links = filter_articles_with_text(articles).select(
        "article_id",
        when(col("uuid") != "", digest("uuid")).alias("rewrite"),
        when(col("title") != "", digest(*TEXT_FIELDS)).alias("reprint"),
    )
    grouped = materialize(_with_link_groups(materialize(links)))
    edges = grouped.select(
        col("rewrite_group").alias("a"), col("reprint_group").alias("b")
    ).dropna()
    members = grouped.select(
        "article_id", coalesce("rewrite_group", "reprint_group").alias("thread")
    )
    return materialize(
        map_nodes_to_components(members, "thread", connected_components(edges))
    )


def _with_link_groups(articles: DataFrame) -> DataFrame:
    """Add ``rewrite_group`` and ``reprint_group``, keeping only articles that share a link with another."""
    groups = materialize(
        articles.select(
            "article_id", explode(array_compact(array(*_LINK_TYPES))).alias("link")
        )
        .groupBy("link")
        .agg(F.min("article_id").alias("group"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    for link_type in _LINK_TYPES:
        group_lookup = groups.withColumnsRenamed(
            {"link": link_type, "group": f"{link_type}_group"}
        )
        articles = join_lookup(articles, group_lookup, [link_type]).drop(
            link_type, "size"
        )
    return articles.dropna(
        how="all", subset=[f"{link_type}_group" for link_type in _LINK_TYPES]
    )
