"""Tests comparing deduplication by radix partitioning with a brute-force grouping by full text."""

import re
from collections import Counter, defaultdict

import pytest

from newsflow.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from newsflow.session import session_settings
from tests.llm.samples import (
    LOW_BROADCAST_LIMIT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    count_row_values,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for ids in groups.values()
        for doc_id in ids
    )


@pytest.mark.parametrize("first_digit", [3, 128])
def test_matches_brute_force_around_radix_digit_boundaries(spark, first_digit):
    prefixes = [
        "é" * (size // 2) + "x" * (size % 2)
        for size in (2, 3, 4, 26, 27, 28, 127, 128, 129, 1152, 1153)
    ]
    near_duplicates = ["a b", "a  b", "a\r\nb", "a b", " a b", "a b ", "a b\t", "A b"]
    # These texts have different prefixes but share a long suffix.
    shared_suffix_texts = [prefix + "same" * 100 for prefix in ("abc", "abd")]
    rows = list(
        enumerate(
            (prefixes + EDGE_CASE_TEXTS + shared_suffix_texts) * 2
            + near_duplicates
            + [f"{text}!" for text in prefixes],
            -20,
        )
    )
    result_df = find_exact_duplicates(
        make_documents_df(spark, rows[::-1]), first_digit=first_digit
    )
    assert count_row_values(result_df, *RESULT_COLUMNS) == brute_force_dedup(rows)


def test_handles_long_texts_differing_in_last_byte_and_skewed_group(spark):
    long_text = generate_text(1, 60_000)
    rows = list(
        enumerate(
            [
                f"{long_text}a",
                f"{long_text}b",
                f"{long_text}a",
                *[generate_text(2, 40)] * 1000,
                *map(str, range(2000)),
            ]
        )
    )
    assert count_row_values(
        find_exact_duplicates(make_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_dedup(rows)


EDGE_CASE_ROWS = [
    (None, "a"),
    (5, "a"),
    (5, "a"),
    (5, "b"),
    (4, "b"),
    (None, "c"),
    (None, "c"),
    (1, None),
    (2, ""),
]


def test_prefers_non_null_ids_and_counts_duplicate_rows(spark):
    assert count_row_values(
        find_exact_duplicates(make_documents_df(spark, EDGE_CASE_ROWS)), *RESULT_COLUMNS
    ) == {
        (None, 5, 3, False): 1,
        (5, 5, 3, True): 2,
        (5, 4, 2, False): 1,
        (4, 4, 2, True): 1,
        (None, None, 2, True): 2,
        (1, 1, 2, True): 1,
        (2, 1, 2, False): 1,
    }


@pytest.mark.parametrize("settings", [{}, LOW_BROADCAST_LIMIT])
def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark, settings):
    documents_df = make_documents_df(
        spark, EDGE_CASE_ROWS + [(doc_id, "copy") for doc_id in range(100, 200)]
    )
    with session_settings(spark, settings):
        deduplicated_df = drop_exact_duplicates(documents_df)
        assert deduplicated_df.dtypes == documents_df.dtypes
        assert count_row_values(deduplicated_df, "doc_id", "text") == Counter(
            [(5, "a"), (4, "b"), (None, "c"), (1, None), (100, "copy")]
        )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0
