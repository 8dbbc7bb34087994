"""The sentiment feature table: ``[1, positive sum, negative sum]`` and a label per article and category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, count, first, flatten

from newsflow.functions.articles import feature_vector
from newsflow.functions.basic import digest
from newsflow.functions.times import published_instant
from newsflow.operators.categories import explode_categories
from newsflow.operators.counts import class_frequency_sums, count_words, occurrences
from newsflow.operators.frames import with_computed
from newsflow.operators.joins import join_results
from newsflow.operators.polarity import filter_articles_with_text
from newsflow.operators.words import add_words, analyze_articles
from newsflow.resources import LanguageResources
from newsflow.schemas import TEXT_FIELDS
from newsflow.scratch import materialize

# Deduplication key: articles that match on these columns are duplicates, regardless of uuid.
IDENTITY_COLUMNS = (*TEXT_FIELDS, "language", "timestamp", "source", "categories")
OUTPUT_COLUMNS = (*IDENTITY_COLUMNS, "words", "feature", "actual_label")


def with_identity(articles: DataFrame) -> DataFrame:
    """Filter to articles with text and add the ``timestamp`` column needed for the deduplication key."""
    return filter_articles_with_text(articles).withColumn(
        "timestamp", published_instant()
    )


def identity_digest() -> Column:
    """Return a 32-byte hash of ``IDENTITY_COLUMNS``, used to match articles without shuffling their text."""
    return digest(*IDENTITY_COLUMNS).alias("identity")


def merge_identical(articles: DataFrame) -> DataFrame:
    """Deduplicate on ``identity``, which must determine all other columns, and add the row count as ``copies``."""
    first_values = (
        first(name).alias(name) for name in articles.columns if name != "identity"
    )
    return articles.groupBy("identity").agg(*first_values, count("*").alias("copies"))


def regroup_words(deduplicated: DataFrame) -> DataFrame:
    """Repeat each deduplicated article's ``words`` array ``copies`` times and flatten the result."""
    return deduplicated.withColumn(
        "words", flatten(array_repeat("words", col("copies").cast("int")))
    )


def project_output(features: DataFrame) -> DataFrame:
    """Select the feature table's ten output columns, where ``categories`` holds a single category."""
    return features.withColumnRenamed("category", "categories").select(*OUTPUT_COLUMNS)


def merged_features(articles: DataFrame, resources: LanguageResources) -> DataFrame:
    """Return ``identity``, ``copies``, one copy of ``words`` and ``feature`` for each distinct article with words.

    Articles are analyzed without a shuffle, and only their words and labels are materialized. The input is scanned
    again for the text columns, so it should be a materialized table. The text is shuffled once, by identity, for both
    deduplication and the join to the sums. Partial aggregation first reduces any number of duplicates to one row per
    task. A word array is larger to shuffle than its source text, so it is recomputed after the shuffle.
    """
    keyed_articles = with_computed(
        with_identity(articles).select(*IDENTITY_COLUMNS), "identity", identity_digest()
    )
    corpus = materialize(
        analyze_articles(keyed_articles, resources).select(
            "identity", "words", "label", "actual_label"
        )
    )
    counts = materialize(count_words(corpus))
    sums = class_frequency_sums(
        corpus.drop("label"), counts, uses=occurrences(), dependent=["actual_label"]
    )
    deduplicated = add_words(
        merge_identical(keyed_articles).join(sums.hint("merge"), "identity"), resources
    )
    feature = feature_vector().alias("feature")
    return deduplicated.select(
        "identity", *IDENTITY_COLUMNS, "copies", "words", feature, "actual_label"
    )


def sentiment_features(
    articles: DataFrame, resources: LanguageResources, repeat_words: bool = True
) -> DataFrame:
    """Build the feature table. Articles without categories contribute to the word counts but produce no rows.

    A deduplicated article includes the words of all its duplicates, so row size grows with the duplicate count. If a
    text can have millions of duplicates, set ``repeat_words`` to false to list the words once; the feature is unchanged.
    """
    features = explode_categories(merged_features(articles, resources))
    return project_output(regroup_words(features) if repeat_words else features)


def unmerged_features(articles: DataFrame, resources: LanguageResources) -> DataFrame:
    """Build features per ``article_id`` without deduplication, dropping empty words but not uncategorized articles."""
    corpus = materialize(
        analyze_articles(articles, resources, keep_empty=False).select(
            "article_id", "categories", "words", "label", "actual_label"
        )
    )
    counts = materialize(count_words(corpus))
    sums = class_frequency_sums(
        corpus.select("article_id", "words"), counts, uses=occurrences()
    )
    features = join_results(corpus, sums, "article_id", corpus.count())
    return explode_categories(features, keep_empty=True).select(
        "article_id",
        "category_pos",
        "category",
        "word_count",
        feature_vector().alias("feature"),
        "actual_label",
    )
