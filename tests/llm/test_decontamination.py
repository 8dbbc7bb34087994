"""Tests comparing the prefix-filtered join with a brute-force check of every window at every position."""

import math
import random
import re

import pytest

from newsflow.llm.decontamination import drop_contaminated, find_contamination
from newsflow.session import session_settings
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.samples import (
    LOW_BROADCAST_LIMIT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    count_row_values,
    with_conflicting_columns,
)
from tests.samples import make_df

BENCHMARK_ITEM = generate_text(1, 14)


def make_benchmark_df(spark, rows):
    items = [{"item_id": item_id, "text": text} for item_id, text in rows]
    return with_conflicting_columns(
        make_df(spark, items, "item_id bigint, text string")
    )


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, min_containment):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(text))
        for item_id, text in items
        if tokenize_words(text)
    ):
        for window in (
            item_words[start : start + 10]
            for start in range(max(len(item_words) - 9, 1))
        ):
            offsets = range(max(len(window) - 2, 1))
            for start in range(len(words) - len(window) + 1):
                span = words[start : start + len(window)]
                shared_ngrams = sum(
                    span[offset : offset + 3] == window[offset : offset + 3]
                    for offset in offsets
                )
                if shared_ngrams >= math.ceil(min_containment * len(offsets)):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    "containment, settings", [(1.0, {}), (0.5, {}), (1.0, LOW_BROADCAST_LIMIT)]
)
def test_matches_brute_force(spark, containment, settings):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(item_id, size, 12))
        for item_id, size in enumerate([2, 3, 4, 9, 10, 11, 16, 25], 5)
    ]
    items += [
        (100, items[-1][1]),
        (9, "école"),
        (None, "Three!"),
        (1, None),
        (2, "?!"),
        (3, "ab " * 12),
        items[0],
    ]

    def sample_excerpt():
        words = (rng.choice(items)[1] or "").split()
        return (
            rng.choice([" ", ",\n", "_"])
            .join(words[rng.randint(0, 2) : rng.randint(8, 26)])
            .title()
        )

    rows = list(
        enumerate(
            [
                f"{sample_excerpt()} {generate_text(seed, seed % 9, 12)} {sample_excerpt()}"
                for seed in range(60)
            ]
            + EDGE_CASE_TEXTS
        )
    )
    with session_settings(spark, settings):
        result_df = find_contamination(
            make_documents_df(spark, rows),
            make_benchmark_df(spark, items),
            min_containment=containment,
        )
        actual = [
            (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"])
            for row in collect_rows(result_df, "doc_id")
        ]
    assert actual == [
        brute_force_contamination(text, items, containment) for _, text in rows
    ]


def test_finds_passage_at_end_of_long_text_without_python_udfs(spark):
    rows = [
        (1, f"{generate_text(7, 200_000)} {BENCHMARK_ITEM}"),
        (2, " ".join(BENCHMARK_ITEM.split()[:9])),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    )
    assert count_row_values(result_df, "doc_id", "n_words", "n_hit") == {
        (1, 200_014, 14): 1,
        (2, 9, 0): 1,
    }
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    documents_df = make_documents_df(
        spark,
        [
            (1, "x y"),
            (1, "x y"),
            (1, "clean"),
            (1, "clean"),
            (None, BENCHMARK_ITEM),
            (None, None),
        ],
    )
    benchmark_df = make_benchmark_df(spark, [(1, BENCHMARK_ITEM), (2, "x"), (3, "x y")])
    assert count_row_values(
        find_contamination(documents_df, benchmark_df), "doc_id", "n_hit"
    ) == {(1, 2): 2, (1, 0): 2, (None, 14): 1, (None, 0): 1}
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.dtypes == documents_df.dtypes
    assert count_row_values(clean_df, "doc_id", "text") == {
        (1, "clean"): 2,
        (None, None): 1,
    }


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
        ).count()
        == 0
    )
    assert count_row_values(
        find_contamination(
            make_documents_df(spark, [(1, BENCHMARK_ITEM)]),
            make_benchmark_df(spark, []),
        ),
        "n_hit",
    ) == {(0,): 1}
