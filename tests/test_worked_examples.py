"""Check reports against hand-computed results, covering ties, date gaps, null categories and threshold boundaries.

The articles are synthetic. All expected values are derived independently of the library and its SQL.
"""

import math
from datetime import UTC, date, datetime, timedelta

import pytest

from tests.comparison import assert_same_rows
from tests.samples import (
    PUBLISHED_AT,
    T0,
    article,
    make_message,
    make_feed_page,
    make_stored_articles,
    write_data_folder,
)

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
MIDNIGHT = datetime(2024, 3, 2, tzinfo=UTC)
TICK = timedelta(microseconds=1)


def march_date(day: int) -> date:
    return date(2024, 3, day)


def article_on(day: int, title: str | None, **fields) -> dict:
    return article(title=title, published_at=f"{march_date(day)}T10:00:00Z") | fields


def corpus(*articles: dict) -> dict:
    return {"articles": make_stored_articles(*articles)}


def entropy(*probabilities: float) -> float:
    return -sum(p * math.log2(p) for p in probabilities)


def expected_storm_log_odds() -> float:
    """Compute the log odds for the unscored article "storm" after five iterations.

    The labelled articles are "good" (positive) and "bad storm" (negative), so the vocabulary size is three.
    """
    positive_prob = 0.5
    for _ in range(5):
        odds = (
            (positive_prob + 1)
            / (positive_prob + 4)
            / ((3 - positive_prob) / (6 - positive_prob))
        )
        positive_prob = odds / (1 + odds)
    return math.log(odds)


A, B, C, D = map(article, "abcd")
DELIVERIES = {
    "feed_pages": [
        make_feed_page(2, [A, A, None]),
        make_feed_page(1, [A, B]),
        make_feed_page(0, [C, article(None)], minutes=1),
        *(
            make_feed_page(3, []),
            make_feed_page(4, "{"),
            make_feed_page(5, '{"data": 1}'),
        ),
    ],
    "topic_messages": [
        make_message(1, A),
        make_message(1, A),
        make_message(2, B),
        make_message(3, B),
        make_message(4, b"{"),
    ],
    **corpus(A, D, article(None)),
}
DAILY_CORPUS = corpus(
    article_on(1, "good", landed_at=MIDNIGHT - TICK),
    article_on(1, "bad", landed_at=MIDNIGHT),
    article_on(2, "bad"),
    article_on(3, "weak", categories=["business", "business", None]),
    article_on(5, "bad"),
    article_on(8, "fine"),
    article_on(15, "fine nice weak"),
    article_on(1, "best", categories=[]),
    article_on(1, "bad", published_at="2024-02-30T10:00:00Z"),
)
# Word counts: "good" 1 positive; "rally" 2 positive and 3 negative; "bad" 3, the empty token 2 and "unheard" 1 negative.
WORD_CORPUS = corpus(
    article_on(
        1, "good rally rally", categories=["a", None], landed_at=MIDNIGHT - TICK
    ),
    article_on(1, "bad 5 rally", categories=[], landed_at=MIDNIGHT),
    article_on(
        1,
        "bad 5 rally",
        categories=[],
        landed_at=MIDNIGHT + TICK,
        uuid="u2",
        published_at="2024-03-01T12:00:00+02:00",
    ),
    article_on(1, "the"),
    article_on(
        1,
        "rally bad unheard",
        categories=None,
        landed_at=datetime(2024, 4, 1, tzinfo=UTC),
    ),
)
APRIL_DIVERGENCE = (
    entropy(3 / 42, 19 / 42, 13 / 42, 7 / 42)
    - (entropy(1 / 7, 4 / 7, 2 / 7) + math.log2(3)) / 2
)
SENTIMENT_CORPUS = corpus(
    *(
        article_on(1, title)
        for title in ("good bad bad", "fine nice weak", "rain", None)
    ),
    article_on(1, "very good", language=None),
    article_on(1, "bad", language="EN"),
)

CASES = {
    "feed_poll_yield": (
        DELIVERIES,
        [
            *((1, "ok", 2, 2, 2), (2, "ok", 3, 1, 0), (0, "ok", 2, 1, 1)),
            *(
                (3, "empty", 0, 0, 0),
                (4, "malformed", 0, 0, 0),
                (5, "no_data", 0, 0, 0),
            ),
        ],
    ),
    "delivery_reconciliation": (
        DELIVERIES,
        [
            (PUBLISHED_AT, "a", 3, 1, 1, "landed"),
            (PUBLISHED_AT, "b", 1, 2, 0, "not_landed"),
            (PUBLISHED_AT, "c", 1, 0, 0, "not_published"),
            (PUBLISHED_AT, "d", 0, 0, 1, "landed"),
        ],
    ),
    "feature_snapshot_change": (
        {
            "topic_messages": [
                *(
                    make_message(1, article("a", "good rally")),
                    make_message(2, article("b", "bad rally")),
                ),
                *(
                    make_message(3, article("b", "fine rally"), minutes=840),
                    make_message(4, article("c", "good rally"), minutes=840),
                ),
            ]
        },
        # The positive sum changes from 1 + 1 to 2 * (2 + 3), and the negative sum from 1 to 0.
        [(PUBLISHED_AT, "a", 1, 1, 2, 2, 1, 8, -1, 3.0)],
    ),
    "identical_article_groups": (
        WORD_CORPUS,
        [(2, 2, 2, "bad 5 rally", "wire.example", T0)],
    ),
    "unmerged_article_features": (
        WORD_CORPUS,
        [
            *((1, 0, "a", 3, [1, 5, 6], 1), (1, 1, None, 3, [1, 5, 6], 1)),
            *(
                (2, None, None, 2, [1, 2, 6], 0),
                (3, None, None, 2, [1, 2, 6], 0),
                (5, None, None, 3, [1, 2, 7], 0),
            ),
        ],
    ),
    "leave_one_out_features": (
        WORD_CORPUS,
        [(1, 0, 6, 1), (2, 2, 5, 0), (3, 2, 5, 0), (5, 2, 4, 0)],
    ),
    "point_in_time_features": (
        WORD_CORPUS,
        [
            (1, MARCH, 0, 0, 1),
            (2, march_date(2), 2, 0, 0),
            (3, march_date(2), 2, 0, 0),
            (5, APRIL, 2, 4, 0),
        ],
    ),
    "category_sentiment_daily": (
        DAILY_CORPUS,
        [
            ("business", MARCH, 2, 1, 1, 0.5, 0.0),
            ("business", march_date(2), 1, 0, 1, 0.0, -0.7),
            ("business", march_date(3), 1, 0, 1, 0.0, -0.3),
            ("business", march_date(5), 1, 0, 1, 0.0, -0.7),
            ("business", march_date(8), 1, 1, 0, 1.0, 0.1),
            ("business", march_date(15), 1, 1, 0, 1.0, 0.0),
            ("business", None, 1, 0, 1, 0.0, -0.7),
            (None, MARCH, 1, 1, 0, 1.0, 1.0),
        ],
    ),
    "category_sentiment_trend": (
        DAILY_CORPUS,
        [
            ("business", MARCH, 2, 1 / 2, 0, None),
            ("business", march_date(2), 3, 1 / 3, 0, None),
            ("business", march_date(3), 4, 1 / 4, 0, None),
            ("business", march_date(5), 5, 1 / 5, 0, None),
            ("business", march_date(8), 4, 1 / 4, 2, 1 / 2),
            ("business", march_date(15), 1, 1.0, 4, 1 / 4),
        ],
    ),
    "negative_spells": (
        DAILY_CORPUS,
        [
            ("business", march_date(2), march_date(3), 2, 2, 2),
            ("business", march_date(5), march_date(5), 1, 1, 1),
        ],
    ),
    "late_restatements": (
        DAILY_CORPUS,
        [("business", MARCH, 2, 1, 1.0, 0.5, MIDNIGHT)],
    ),
    "sentiment_shift_alerts": (
        corpus(
            *(
                article_on(1, "good"),
                article_on(1, "bad"),
                *[article_on(29, "bad")] * 9,
                article_on(30, "good"),
            ),
            *(
                article_on(day, title, categories=["tech"])
                for day, title in [(1, "good"), *[(1, "bad")] * 9, *[(2, "good")] * 4]
            ),
        ),
        [
            ("business", march_date(29), 9, 2, -3.0, "drop"),
            ("tech", march_date(2), 4, 10, 6.0, "none"),
        ],
    ),
    "sentiment_cube": (
        corpus(
            article_on(9, "good", categories=["a", "b"], source="s"),
            article_on(1, "bad", categories=[], source=None, published_at=""),
        ),
        [
            *(
                (
                    grouping_id + (0 if category else 4),
                    category,
                    source,
                    month,
                    1,
                    1,
                    0,
                    0.7,
                )
                for category in ("a", "b", None)
                for grouping_id, source, month in [
                    (0, "s", MARCH),
                    (1, "s", None),
                    (2, None, MARCH),
                    (3, None, None),
                ]
                if category or grouping_id < 3
            ),
            *(
                (grouping_id, None, None, None, 1, 0, 1, -0.7)
                for grouping_id in range(7)
            ),
            (7, None, None, None, 2, 1, 1, 0.0),
        ],
    ),
    "extreme_articles": (
        corpus(
            *(
                article_on(31, title)
                for title in (
                    "fine",
                    "good",
                    "good good",
                    "good",
                    "best",
                    "nice",
                    "flat",
                    "not good",
                )
            )
        ),
        [
            ("business", MARCH, "positive", 1, 5, "best", 1.0),
            ("business", MARCH, "positive", 2, 3, "good good", 0.7),
            ("business", MARCH, "positive", 3, 2, "good", 0.7),
            ("business", MARCH, "positive", 4, 4, "good", 0.7),
            ("business", MARCH, "positive", 5, 6, "nice", 0.2),
            ("business", MARCH, "negative", 1, 8, "not good", -0.35),
        ],
    ),
    "source_tone_bias": (
        corpus(
            *(
                article_on(1, "good", source="a"),
                article_on(3, "fine", source="a"),
                article_on(2, "bad", source="b"),
            ),
            *(
                article_on(2, "weak", source="c"),
                article_on(4, "best", source="b"),
                article_on(4, "best", source=None),
            ),
        ),
        [
            ("a", 2, 0.4, -0.5, 0.9),
            ("b", 1, -0.7, 1 / 6, -13 / 15),
            ("c", 1, -0.3, 1 / 30, -1 / 3),
        ],
    ),
    "headline_body_gap": (
        corpus(
            *(
                article_on(1, "bad", description="good"),
                article_on(1, "fine not", description="weak"),
            ),
            *(
                article_on(1, "good", description="rain"),
                article_on(1, "flat", snippet="good", source=None),
            ),
        ),
        [("wire.example", 2, 1, 1, -0.5), (None, 1, 0, 0, -0.7)],
    ),
    "reprint_flows": (
        corpus(
            *(
                article_on(
                    1, "bad rain", source=source, landed_at=T0 + timedelta(seconds=lag)
                )
                for source, lag in zip("abb", (0, 60, 600))
            ),
            *(
                article_on(1, title, source=source)
                for title in ("good", "")
                for source in ("b", "a", None)
            ),
        ),
        [("a", "b", 2, 1, 30.0)],
    ),
    "lexicon_word_impact": (
        SENTIMENT_CORPUS,
        [
            *(("good", 2, 2, 0, 0.805), ("bad", 3, 2, 2, -0.7)),
            *(("fine", 1, 1, 1, 0.1), ("nice", 1, 1, 1, 0.2), ("weak", 1, 1, 0, -0.3)),
        ],
    ),
    "lexicon_coverage": (
        SENTIMENT_CORPUS,
        [
            ("en", 4, 1, 1, 1, 0, 1, 1.0),
            (None, 1, 0, 0, 0, 1, 0, 0.0),
            ("EN", 1, 0, 0, 0, 0, 1, None),
        ],
    ),
    "label_threshold_sweep": (
        corpus(
            article_on(1, "fine fine fine"),
            article_on(1, "weak"),
            article_on(1, "rain"),
        ),
        [
            *((threshold, 3, 0, 1) for threshold in range(-100, -25, 5)),
            *((threshold, 2, 1, 0) for threshold in range(-25, 5, 5)),
            *((threshold, 1, 2, 1) for threshold in (5, 10)),
            *((threshold, 0, 3, 2) for threshold in range(15, 105, 5)),
        ],
    ),
    "top_words_per_class": (
        WORD_CORPUS,
        [
            *(("positive", 1, "rally", 2, 2 / 3), ("positive", 2, "good", 1, 1 / 3)),
            *(
                ("negative", 1, "bad", 3, 3 / 7),
                ("negative", 2, "rally", 3, 3 / 7),
                ("negative", 3, "unheard", 1, 1 / 7),
            ),
        ],
    ),
    "distinctive_words": (
        corpus(
            article_on(1, "good rain " * 5 + "vote " * 4, categories=["a", "a"]),
            article_on(1, "bad rain", categories=["a"]),
            article_on(1, "bad " * 9, categories=[None]),
        ),
        [
            ("a", "positive", 1, "good", 5, 0, 6.0),
            ("a", "positive", 2, "rain", 5, 1, 3.0),
        ],
    ),
    "trending_words": (
        corpus(
            *(article_on(3, title) for title in ("vote", "vote", "vote", "rain")),
            *(
                article_on(4, title)
                for title in ("rain rain vote", "rain vote", "bad rain vote")
            ),
            *[article_on(18, "rain")] * 3,
        ),
        [
            (date(2024, 2, 26), 1, "vote", 3, 0, 4.0, 1.0),
            (march_date(4), 1, "rain", 3, 1, 2.0, 2 / 3),
            (march_date(18), 1, "rain", 3, 0, 4.0, 1.0),
        ],
    ),
    "word_sentiment_timeline": (
        WORD_CORPUS,
        [
            *(("good", MARCH, 1, 0, 1, 0.7), ("rally", MARCH, 4, 3, 1, -0.35)),
            *(("bad", MARCH, 3, 3, 1, -0.7), ("unheard", MARCH, 1, 1, 1, -0.7)),
        ],
    ),
    "word_pair_class_counts": (WORD_CORPUS, [("bad", "rally", 2, 0)]),
    "vocabulary_drift": (WORD_CORPUS, [(APRIL, 3, 1, 1 / 3, APRIL_DIVERGENCE)]),
    # The prior odds are 2/3; the likelihood ratios are 10/7 for "rally" and 10/21 for "bad".
    "naive_bayes_sentiment": (WORD_CORPUS, [(5, math.log(200 / 441), 0, 0)]),
    "lexicon_expansion": (
        corpus(
            article_on(1, "good rally rally"),
            article_on(1, "rain"),
            article_on(1, "not bad"),
            article_on(1, "not bad"),
        ),
        [("rally", 1, 0.7 * 31 / 32), ("rain", 1, 0.0), ("not", 2, -0.7 * 31 / 32)],
    ),
    "unscored_article_relabel": (
        corpus(
            article_on(1, "good"),
            article_on(1, "bad storm"),
            article_on(1, "storm"),
            article_on(1, "the"),
        ),
        [(3, expected_storm_log_odds(), "negative")],
    ),
}


@pytest.fixture(scope="module")
def results(start_query, selected, tmp_path_factory):
    names = [
        case["name"] for case in selected(test_query_gives_the_rows_worked_out_by_hand)
    ]
    return {
        name: start_query(
            name, write_data_folder(tmp_path_factory.mktemp(name), **CASES[name][0])
        )
        for name in names
    }


@pytest.mark.parametrize("name", CASES)
def test_query_gives_the_rows_worked_out_by_hand(results, name):
    result = results[name].result()
    assert_same_rows(
        result.to_pylist(),
        [dict(zip(result.column_names, row, strict=True)) for row in CASES[name][1]],
    )
