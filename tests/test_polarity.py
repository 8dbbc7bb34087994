"""Tests for sentiment polarity scoring."""

import re
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from newsflow.operators.polarity import score_polarity
from tests.comparison import collect_column, collect_rows
from tests.samples import LEXICON, MODIFIERS, article, corpus


def score_titles(spark, resources, titles, **kwargs):
    return score_polarity(
        corpus(spark, *(article(title=title) for title in titles)), resources, **kwargs
    )


def compute_expected_polarity(text: str) -> float:
    polarities = {row["word"]: row["polarity"] for row in LEXICON}
    factors = {
        row["word"]: row["factor"] for row in MODIFIERS if row["kind"] == "intensifier"
    }
    negators = {row["word"] for row in MODIFIERS if row["kind"] == "negator"}
    tokens = ["", "", *re.findall(r"[a-z]+(?:'[a-z]+)?", text.lower())]
    scores = []
    for prev_prev_token, prev_token, token in zip(tokens, tokens[1:], tokens[2:]):
        if token in polarities:
            score = max(-1, min(1, polarities[token] * factors.get(prev_token, 1)))
            modifier = prev_prev_token if prev_token in factors else prev_token
            scores.append(
                score * Decimal("-0.5")
                if modifier in negators or modifier.endswith("n't")
                else score
            )
    return float(sum(scores) / len(scores)) if scores else 0.0


def test_intensifiers_scale_and_negators_invert_polarity(spark, resources):
    cases = {
        "very good": 0.91,
        "NOT, very good": -0.455,
        "very best": 1.0,
        "isn't bad": 0.35,
        "isn’t bad": -0.7,
        "not so good": 0.7,
        "not very very good": 0.91,
        "terribly bad": -0.75,
        "good flat": 0.35,
    }
    assert collect_column(
        score_titles(spark, resources, cases), "polarity", "article_id"
    ) == pytest.approx(list(cases.values()))


def test_zero_polarity_is_labelled_positive(spark, resources):
    rows = collect_rows(
        score_titles(spark, resources, ["", "rain", "weak fine nice"]), "article_id"
    )
    assert [(row["scored"], row["polarity"], row["label"]) for row in rows] == [
        (0, 0, "positive"),
        (0, 0, "positive"),
        (3, 0, "positive"),
    ]


def test_positive_threshold_is_inclusive(spark, resources):
    assert collect_column(
        score_titles(spark, resources, ["fine", "nice"], threshold=0.2),
        "actual_label",
        "article_id",
    ) == [0, 1]


def test_null_text_has_null_label(spark, resources):
    assert collect_column(score_titles(spark, resources, [None]), "label") == [None]


def test_long_text_is_not_truncated(spark, resources):
    assert collect_column(
        score_titles(spark, resources, ["rain " * 200_000 + "not good"]), "polarity"
    ) == [-0.35]


TEXT_FRAGMENTS = [
    "good",
    "Best",
    "bad",
    "weak",
    "terribly",
    "very",
    "not",
    "no",
    "n't",
    "'",
    "é",
    "5",
    *[" "] * 8,
    ", ",
]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=20).map("".join),
        min_size=40,
        max_size=60,
    )
)
def test_polarity_matches_reference_implementation(spark, resources, titles):
    expected = [compute_expected_polarity(title) for title in titles]
    assert collect_column(
        score_titles(spark, resources, titles), "polarity", "article_id"
    ) == pytest.approx(expected)
