"""Article text preprocessing: cleaning, tokenization, stop word removal and lemmatization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    explode,
    posexplode,
    size,
    transform,
)

from newsflow.functions.text import (
    compose_text,
    lowercase_text,
    strip_non_letters,
    tokenize,
)
from newsflow.operators.frames import with_computed
from newsflow.operators.polarity import filter_articles_with_text, label_articles
from newsflow.resources import LanguageResources


def with_tokens(articles: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Add the ``tokens`` of the cleaned text. A number between two spaces produces an empty token."""
    cleaned = strip_non_letters(lowercase_text(compose_text()))
    return articles.withColumn("tokens", tokenize(cleaned, keep_empty))


def remove_stop_words(articles: DataFrame, resources: LanguageResources) -> DataFrame:
    """Add ``words`` by removing stop words from ``tokens``, preserving order and duplicates."""
    with_lookup, stop_words = resources.stop_words.attach(articles, "tokens")
    filtered_tokens = F.filter("tokens", lambda token: ~stop_words.has(token))
    return with_lookup.select(*articles.columns, filtered_tokens.alias("words"))


def lemmatize(articles: DataFrame, resources: LanguageResources) -> DataFrame:
    """Replace each known noun form in ``words`` with its lemma, in a single pass."""
    with_lookup, lemmas = resources.lemmas.attach(articles, "words")
    lemmatized = transform("words", lambda word: coalesce(lemmas.value(word), word))
    return with_computed(with_lookup, "words", lemmatized).select(*articles.columns)


def add_words(
    articles: DataFrame, resources: LanguageResources, keep_empty: bool = True
) -> DataFrame:
    """Add ``tokens`` and ``words``. Either array may be empty; both are null for articles without text."""
    return (
        with_tokens(articles, keep_empty)
        .transform(remove_stop_words, resources)
        .transform(lemmatize, resources)
    )


def get_articles_with_words(
    articles: DataFrame, resources: LanguageResources, keep_empty: bool = True
) -> DataFrame:
    """Return the articles that have at least one word, with their ``words``."""
    return (
        add_words(filter_articles_with_text(articles), resources, keep_empty)
        .filter(size("words") > 0)
        .drop("tokens")
    )


def analyze_articles(
    articles: DataFrame, resources: LanguageResources, keep_empty: bool = True
) -> DataFrame:
    """Return the articles that have at least one word, with their ``words``, polarity and label."""
    return get_articles_with_words(
        label_articles(articles, resources), resources, keep_empty
    )


def explode_words(articles: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per occurrence, replacing it with ``word`` and its position ``word_pos``."""
    return articles.select("*", posexplode("words").alias("word_pos", "word")).drop(
        "words"
    )


def explode_distinct_words(articles: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per article and distinct ``word``."""
    return articles.withColumn("word", explode(array_distinct("words"))).drop("words")
