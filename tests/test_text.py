"""Tests for text cleaning, tokenization, word lookups and publication timestamp parsing."""

from collections import Counter
from datetime import UTC, date, datetime

from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col, split

from newsflow.functions import text, times
from newsflow.operators.words import add_words
from tests.comparison import collect_column, evaluate, collect_rows
from tests.samples import article, corpus, make_df


def test_cleaning_strips_non_letters_without_inserting_spaces(spark):
    cases = {
        "U.S.-led café don't": "usled caf dont",
        "up 5% now": "up  now",
        "a\xa0b\tc": "ab\tc",
        "İ\u212a": "ik",
    }
    assert (
        evaluate(
            spark, lambda raw: text.strip_non_letters(text.lowercase_text(raw)), cases
        )
        == cases
    )


def test_tokenize_drops_only_trailing_empty_tokens(spark):
    cases = {
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a \n": ["a"],
        " \t": [],
        "": [""],
        None: None,
    }
    assert evaluate(spark, text.tokenize, cases) == cases


def test_tokenize_drops_empty_tokens_when_keep_empty_is_false(spark):
    cases = {" a \x0b b ": ["a", "b"], "": []}
    assert (
        evaluate(spark, lambda line: text.tokenize(line, keep_empty=False), cases)
        == cases
    )


@given(
    st.lists(st.text("ab \t\n\x0b\f\r\xa0\x1c", max_size=8), min_size=30, max_size=60)
)
def test_tokenize_matches_mllib_tokenizer(spark, lines):
    lines_df = make_df(spark, [{"line": line} for line in lines], "line string")
    tokenized_df = Tokenizer(inputCol="line", outputCol="expected").transform(lines_df)
    assert (
        collect_rows(tokenized_df.filter(text.tokenize(col("line")) != col("expected")))
        == []
    )


def test_stop_words_are_removed_before_single_pass_lemmatization(spark, resources):
    articles_df = corpus(
        spark,
        article(
            title="The losses, its loss",
            description="not no",
            snippet="don't 5 markets",
        ),
    )
    expected = ["loss", "it", "los", "not", "dont", "", "market"]
    assert collect_column(add_words(articles_df, resources), "words") == [expected]


def test_null_text_field_yields_null_words(spark, resources):
    assert collect_column(
        add_words(corpus(spark, article(snippet=None)), resources), "words"
    ) == [None]


def test_adjacent_pairs_overlap(spark):
    cases = {"": [], "a": [], "a a b": [("a", "a"), ("a", "b")]}
    actual = evaluate(
        spark,
        lambda line: text.adjacent_pairs(text.tokenize(line, keep_empty=False)),
        cases,
    )
    assert {
        line: [tuple(pair.values()) for pair in pairs] for line, pairs in actual.items()
    } == cases


@given(st.lists(st.text("abc ", max_size=20), min_size=20, max_size=40))
def test_self_occurrences_equals_sum_of_squared_counts(spark, lines):
    expected = {
        line: sum(count**2 for count in Counter(line.split(" ")).values())
        for line in lines
    }
    assert (
        evaluate(spark, lambda line: text.self_occurrences(split(line, " ")), lines)
        == expected
    )


def test_parse_published_at_applies_utc_offset(spark):
    cases = {
        "2024-03-01T10:00:00Z": datetime(2024, 3, 1, 10, tzinfo=UTC),
        "2024-03-01T10:00:00.000000+02:00": datetime(2024, 3, 1, 8, tzinfo=UTC),
        "2024-02-29T23:59:59.25-18:00": datetime(
            2024, 3, 1, 17, 59, 59, 250000, tzinfo=UTC
        ),
        "1582-10-10T00:00:00-00:00": datetime(1582, 10, 10, tzinfo=UTC),
    }
    assert evaluate(spark, times.parse_published_at, cases) == cases


def test_parse_published_at_returns_null_for_invalid_input(spark):
    suffixes = ["", "z", "+18:01", "+0200", ".Z", ".1234567Z", "Z ", "Z\n"]
    invalid = [
        *(f"2024-03-01T10:00:00{suffix}" for suffix in suffixes),
        *(
            None,
            "",
            "2024-03-01",
            "2024-03-01 10:00:00Z",
            "2023-02-29T10:00:00Z",
            "2024-13-01T10:00:00Z",
        ),
        *("2024-03-01T24:00:00Z", "2024-03-01T23:59:60Z", "٢٠٢٤-03-01T10:00:00Z"),
    ]
    assert evaluate(spark, times.parse_published_at, invalid) == dict.fromkeys(invalid)


def test_utc_day_uses_utc_date_boundaries(spark):
    cases = {
        "2024-03-01T00:00:00Z": date(2024, 3, 1),
        "1969-12-31T23:59:59.999999Z": date(1969, 12, 31),
    }
    assert (
        evaluate(
            spark, lambda value: times.utc_day(times.parse_published_at(value)), cases
        )
        == cases
    )
