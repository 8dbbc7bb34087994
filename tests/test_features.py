"""Tests for the feature table, using a corpus small enough to verify by hand."""

import pytest

from newsflow.operators.counts import count_words, word_count_map
from newsflow.operators.features import sentiment_features
from newsflow.operators.words import analyze_articles
from newsflow.reports.audit import audit_dropped_articles
from tests.comparison import collect_column, collect_rows
from tests.samples import article, corpus

POSITIVE_ARTICLE = article(
    "g1",
    "Good markets",
    description="The markets rally",
    snippet="good",
    categories=["business", "tech"],
)
NEGATIVE_ARTICLE = article(
    "g6", "Rain", description="is", snippet="bad", categories=["general"]
)


@pytest.fixture(scope="module")
def articles(spark):
    return corpus(
        spark,
        POSITIVE_ARTICLE,
        article("g2", "Bad losses", description="Markets fall 5%", snippet="not good"),
        article("g3", "Rally", description=None, snippet="good"),
        article("g4", "Markets", description="open", snippet="today", categories=[]),
        article("g5", "The", description="is", snippet="a"),
        NEGATIVE_ARTICLE,
        NEGATIVE_ARTICLE | {"uuid": "g7", "published_at": "2024-03-01T12:00:00+02:00"},
    )


def test_word_counts(articles, resources):
    counts = collect_rows(count_words(analyze_articles(articles, resources)))
    assert {row["word"]: (row["negative"], row["positive"]) for row in counts} == {
        "": (1, 0),
        "bad": (3, 0),
        "fall": (1, 0),
        "good": (1, 2),
        "loss": (1, 0),
        "market": (1, 3),
        "not": (1, 0),
        "open": (0, 1),
        "rain": (2, 0),
        "rally": (0, 1),
        "today": (0, 1),
    }


def test_feature_table(articles, resources):
    rows = collect_rows(sentiment_features(articles, resources), "title", "categories")
    assert [
        (row["categories"], row["words"], row["feature"], row["actual_label"])
        for row in rows
    ] == [
        (
            "business",
            ["bad", "loss", "market", "fall", "", "not", "good"],
            [1, 5, 9],
            0,
        ),
        ("business", ["good", "market", "market", "rally", "good"], [1, 11, 4], 1),
        ("tech", ["good", "market", "market", "rally", "good"], [1, 11, 4], 1),
        ("general", ["rain", "bad", "rain", "bad"], [1, 0, 10], 0),
    ]


def test_audit_reports_outcome_for_every_article(articles, resources):
    outcomes = collect_column(
        audit_dropped_articles(articles, resources), "outcome", "article_id"
    )
    assert outcomes == [
        "kept",
        "kept",
        "null_text",
        "no_categories",
        "no_words",
        "kept",
        "merged",
    ]


def test_missing_class_count_defaults_to_zero(spark, resources):
    articles_df = corpus(spark, POSITIVE_ARTICLE)
    assert (
        collect_column(sentiment_features(articles_df, resources), "feature")
        == [[1, 9, 0]] * 2
    )
    counts_df = word_count_map(
        count_words(analyze_articles(articles_df, resources))
    ).filter("word = 'good'")
    assert counts_df.first().counts == {"negative": 0, "positive": 2}


def test_sums_over_duplicates_exceed_int32_without_repeating_words(spark, resources):
    duplicates_df = corpus(spark, NEGATIVE_ARTICLE).selectExpr(
        "*", "explode(sequence(1, 100000))"
    )
    (row,) = collect_rows(
        sentiment_features(duplicates_df, resources, repeat_words=False)
    )
    assert (row["words"], row["feature"]) == (["rain", "bad"], [1, 0, 2 * 100_000**2])
