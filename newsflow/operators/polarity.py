"""Lexicon-based sentiment scoring with intensifiers and negation.

The model follows De Smedt and Daelemans, "Pattern for Python" (JMLR 2012): a text's polarity is the
mean score of the words found in the lexicon.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from newsflow.functions.articles import encode_label, sentiment_label
from newsflow.functions.basic import array_sum, let
from newsflow.functions.text import compose_text, has_text, tone_tokens
from newsflow.operators.frames import with_computed
from newsflow.operators.word_table import Finder
from newsflow.resources import FIXED_POINT_SCALE, LanguageResources

# Scores are fixed-point integers: polarity (in thousandths) * intensifier factor (in thousandths) * negation
# multiplier (in halves). Scores that cancel therefore sum to exactly 0, and rounding cannot flip a label.
TONE_SCALE = 2 * FIXED_POINT_SCALE * FIXED_POINT_SCALE

NEGATING_SUFFIX = "n't"


def filter_articles_with_text(articles: DataFrame) -> DataFrame:
    """Keep articles whose title, description and snippet are all non-null."""
    return articles.filter(has_text())


def with_tone(
    rows: DataFrame, name: str, text: Column, resources: LanguageResources
) -> DataFrame:
    """Add a struct with the number of words ``scored`` in ``text`` and their ``total``, scaled by ``TONE_SCALE``."""

    def summarize(words: Column, scores: Column) -> Column:
        return let(
            scores,
            lambda arr: struct(
                array_size(arr).alias("scored"), array_sum(arr).alias("total")
            ),
        )

    return _with_scores(rows, name, text, resources, summarize)


def with_word_scores(
    rows: DataFrame, name: str, text: Column, resources: LanguageResources
) -> DataFrame:
    """Add an array of ``(word, score)`` structs with the per-word scores that ``with_tone`` aggregates."""
    return _with_scores(
        rows,
        name,
        text,
        resources,
        lambda words, scores: arrays_zip(words.alias("word"), scores.alias("score")),
    )


def mean_score(tone: Column) -> Column:
    """Compute polarity from a ``with_tone`` struct: 0 if no word was scored, null if there was no text."""
    return tone["total"] / (
        greatest(tone["scored"], lit(1)).cast("bigint") * TONE_SCALE
    )


def score_polarity(
    articles: DataFrame, resources: LanguageResources, threshold: float = 0
) -> DataFrame:
    """Add ``tone``, ``scored``, ``polarity``, ``label`` and ``actual_label``, all computed from the raw text.

    Articles without text are kept, with a null polarity and label.
    """
    tone = col("tone")
    label = sentiment_label(col("polarity"), threshold)
    return (
        with_tone(articles, "tone", compose_text(), resources)
        .withColumns({"scored": tone["scored"], "polarity": mean_score(tone)})
        .withColumns({"label": label, "actual_label": encode_label(label)})
    )


def label_articles(articles: DataFrame, resources: LanguageResources) -> DataFrame:
    """Filter to articles with text and add the ``score_polarity`` columns."""
    return score_polarity(filter_articles_with_text(articles), resources)


def _with_scores(
    rows: DataFrame,
    name: str,
    text: Column,
    resources: LanguageResources,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add column ``name`` by applying ``combine`` to the tokens found in the lexicon and their scores."""
    tokenized = rows.withColumn("_tokens", tone_tokens(text))
    tokenized, lexicon = resources.lexicon.attach(tokenized, "_tokens")
    tokenized, modifiers = resources.modifiers.attach(tokenized, "_tokens")

    def score_tokens(tokens: Column) -> Column:
        def combine_matches(matched_positions: Column) -> Column:
            scores = transform(
                matched_positions,
                lambda position: _score_token(tokens, position, lexicon, modifiers),
            )
            return combine(
                transform(matched_positions, lambda position: tokens[position]), scores
            )

        # Positions run one past the end because ``sequence`` would count down for an empty array.
        positions = sequence(lit(0), array_size(tokens))
        return let(
            F.filter(positions, lambda position: lexicon.has(get(tokens, position))),
            combine_matches,
        )

    return with_computed(tokenized, name, let(col("_tokens"), score_tokens)).select(
        *rows.columns, name
    )


def _score_token(
    tokens: Column, position: Column, lexicon: Finder, modifiers: Finder
) -> Column:
    """Score the lexicon word at ``position``, applying any intensifier or negation in the two preceding tokens."""

    def negation_multiplier(word: Column) -> Column:
        is_negation = (
            modifiers.has(word) & modifiers.value(word)["negates"]
        ) | word.endswith(NEGATING_SUFFIX)
        return when(is_negation, -1).otherwise(2)

    polarity = lexicon.value(tokens[position])
    previous_token = get(tokens, position - 1)
    factor = modifiers.value(previous_token)["factor"]
    max_score = FIXED_POINT_SCALE * FIXED_POINT_SCALE
    clamped = greatest(least(polarity * factor, lit(max_score)), lit(-max_score))
    intensified_score = clamped * negation_multiplier(get(tokens, position - 2))
    base_score = polarity * FIXED_POINT_SCALE * negation_multiplier(previous_token)
    return when(
        modifiers.has(previous_token) & factor.isNotNull(), intensified_score
    ).otherwise(base_score)
