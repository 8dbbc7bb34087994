"""Tests that each estimate is within its documented error bound of the exact value computed by DuckDB."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from newsflow.operators import sketch
from newsflow.operators.counts import count_words
from newsflow.plans import estimates
from newsflow.reports.estimates import find_frequent_words, estimate_vocabulary_sizes
from newsflow.scratch import materialize
from tests.comparison import collect_rows, collect_sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def wordy_corpus(spark):
    """Build a corpus that exceeds every sketch's capacity: 300,000 words that occur once, 100 common words and one hot key."""
    words = expr("array('hot', 'common' || id % 100, 'rare' || id)")
    return materialize(
        spark.range(300_000).withColumns(
            {"words": words, "label": lit("positive"), "categories": lit(["all"])}
        )
    )


def pair_rows_by_key(
    approx_df, exact_rows: list[dict], *key_cols: str
) -> list[tuple[dict, dict]]:
    approx_rows = collect_rows(approx_df)
    approx_by_key, exact_by_key = (
        {tuple(row[name] for name in key_cols): row for row in rows}
        for rows in (approx_rows, exact_rows)
    )
    assert (
        len(approx_rows) == len(exact_rows) > 0
        and approx_by_key.keys() == exact_by_key.keys()
    )
    return [(approx_by_key[key], exact_by_key[key]) for key in approx_by_key]


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def is_approx_quantile(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> bool:
    sorted_values, n = sorted(values), len(values)
    min_rank = math.floor((quantile - rank_error) * n)
    max_rank = math.ceil((quantile + rank_error) * n)
    return (
        sorted_values[max(min_rank, 1) - 1] - 1e-9
        <= estimate
        <= sorted_values[min(max_rank, n) - 1] + 1e-9
    )


def test_vocabulary_sizes(spark, data_dir):
    exact_sql = """
        SELECT category, label, count(*) AS occurrences, count(DISTINCT word) AS words
        FROM ${labelled_occurrences} LEFT JOIN ${article_categories} USING (article_id) WHERE word <> '' GROUP BY ALL
    """
    approx_df = estimates.approx_vocabulary_size(spark, data_dir)
    for approx, exact in pair_rows_by_key(
        approx_df, collect_sql_rows(exact_sql, data_dir), "category", "label"
    ):
        assert approx["occurrences"] == exact["occurrences"] and is_within_tolerance(
            approx["distinct_words"], exact["words"]
        )


def test_frequent_words(spark, data_dir):
    exact_sql = """
        SELECT *, (sum(occurrences) OVER (PARTITION BY label))::BIGINT AS n FROM ${word_label_counts} WHERE word <> ''
    """
    approx_by_key = {
        (row["label"], row["word"]): row
        for row in collect_rows(estimates.approx_frequent_words(spark, data_dir))
    }
    for exact in collect_sql_rows(exact_sql, data_dir):
        count, n = exact["occurrences"], exact["n"]
        if approx := approx_by_key.pop((exact["label"], exact["word"]), None):
            assert (
                count >= 0.001 * n
                and abs(approx["occurrences"] - count) <= 0.001 * n
                and approx["label_total"] == n
            )
        else:
            assert count < 0.002 * n
    assert not approx_by_key


def test_class_sums(spark, data_dir):
    exact_sql = """
        WITH counts AS ${word_class_counts}
        SELECT article_id, count(*) AS words, sum(positive)::BIGINT AS positive, sum(negative)::BIGINT AS negative,
               (SELECT {'positive': sum(positive)::BIGINT, 'negative': sum(negative)::BIGINT} FROM counts) AS totals
        FROM ${labelled_occurrences} JOIN counts USING (word) GROUP BY article_id
    """
    for approx, exact in pair_rows_by_key(
        estimates.approx_class_sums(spark, data_dir),
        collect_sql_rows(exact_sql, data_dir),
        "article_id",
    ):
        assert approx["word_count"] == exact["words"]
        for label, total in exact["totals"].items():
            assert (
                0
                <= approx[f"{label}_freq"] - exact[label]
                <= math.ceil(0.0001 * total * exact["words"])
            )


def test_polarity_quantiles(spark, data_dir):
    exact_sql = """
        SELECT category, month_start, list(polarity) AS polarities
        FROM ${labelled_articles} JOIN ${article_categories} USING (article_id) WHERE month_start NOT NULL GROUP BY ALL
    """
    approx_df = estimates.approx_polarity_quantiles(spark, data_dir)
    for approx, exact in pair_rows_by_key(
        approx_df, collect_sql_rows(exact_sql, data_dir), "category", "month_start"
    ):
        assert approx["articles"] == len(exact["polarities"])
        assert all(
            is_approx_quantile(approx[f"p{pct}"], exact["polarities"], pct / 100, 0.01)
            for pct in (10, 50, 90)
        )


def test_arrival_delays(spark, data_dir):
    exact_sql = """
        SELECT source, list(epoch_us(landed_at) - epoch_us("timestamp")) AS micros
        FROM articles JOIN ${published_instants} USING (article_id) WHERE "timestamp" NOT NULL GROUP BY ALL
    """
    for approx, exact in pair_rows_by_key(
        estimates.approx_arrival_delay(spark, data_dir),
        collect_sql_rows(exact_sql, data_dir),
        "source",
    ):
        delays = [micros // 1_000_000 for micros in exact["micros"]]
        assert (approx["articles"], approx["max_delay"]) == (len(delays), max(delays))
        assert all(
            is_approx_quantile(approx[f"p{pct}"], delays, pct / 100, 0.005)
            for pct in (50, 90, 99)
        )


def test_rolling_articles(spark, data_dir):
    exact_sql = """
        WITH sent AS (SELECT msg_time::DATE AS msg_day, (published_at, uuid) AS key FROM ${message_decode})
        SELECT msg_day, count(*) AS messages, count(DISTINCT key) AS articles_1d,
               (SELECT count(DISTINCT key) FROM sent s WHERE d.msg_day - s.msg_day BETWEEN 0 AND 6) AS articles_7d
        FROM sent d GROUP BY msg_day
    """
    for approx, exact in pair_rows_by_key(
        estimates.approx_rolling_articles(spark, data_dir),
        collect_sql_rows(exact_sql, data_dir),
        "msg_day",
    ):
        assert approx["messages"] == exact["messages"]
        assert all(
            is_within_tolerance(approx[name], exact[name])
            for name in ("articles_1d", "articles_7d")
        )


def test_large_vocabulary_size_estimate_is_within_tolerance(wordy_corpus):
    assert is_within_tolerance(
        estimate_vocabulary_sizes(wordy_corpus).first().distinct_words, 300_101
    )


def test_finds_frequent_words_in_large_vocabulary(wordy_corpus):
    actual = {
        row["word"]: row["occurrences"]
        for row in collect_rows(find_frequent_words(wordy_corpus))
    }
    expected = {"hot": 300_000} | {f"common{i}": 3000 for i in range(100)}
    assert actual == pytest.approx(expected, abs=0.0004 * 900_000)


def test_count_min_sketch_size_and_error_are_bounded_for_large_vocabulary(wordy_corpus):
    sketch_df = materialize(sketch.build_count_min_sketch(count_words(wordy_corpus)))
    assert sketch_df.count() <= sketch.SKETCH_DEPTH * sketch.SKETCH_WIDTH
    sums_df = sketch.estimate_class_sums(wordy_corpus.select("id", "words"), sketch_df)
    min_freq, max_freq = sums_df.agg(
        F.min("positive_freq"), F.max("positive_freq")
    ).first()
    assert 303_001 <= min_freq <= max_freq <= 303_001 + 0.0001 * 900_000 * 3
