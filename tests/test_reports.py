"""Tests for report edge cases that randomly generated data rarely covers."""

import itertools
import random

from newsflow import schemas
from newsflow.operators.messages import get_accepted_messages
from newsflow.operators.versions import build_revision_history
from newsflow.reports.delivery import find_offset_gaps
from newsflow.reports.threads import summarize_threads
from newsflow.session import session_settings
from tests.comparison import collect_rows
from tests.samples import article, corpus, make_df, make_message


def test_version_numbers_are_sequential_when_hot_key_spans_tasks(spark, resources):
    rng = random.Random(5)
    runs = [(title, rng.choice([1, 2, 3, 90])) for title in ["good", "bad", "weak"] * 6]
    titles = [title for title, deliveries in runs for _ in range(deliveries)]
    messages = [
        make_message(n, article(title=title), minutes=n)
        for n, title in enumerate(titles)
    ]
    accepted = get_accepted_messages(make_df(spark, messages, schemas.MESSAGE))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        history = collect_rows(build_revision_history(accepted, resources), "version")

    assert [(row["version"], row["deliveries"]) for row in history] == list(
        enumerate((n for _, n in runs), 1)
    )
    assert [row["label_flipped"] for row in history] == [
        False,
        True,
        False,
        *[True, True, False] * 5,
    ]
    assert all(
        row["valid_to"] == next_row["valid_from"]
        for row, next_row in itertools.pairwise(history)
    )


def test_threads_link_transitively_only_on_exact_nonempty_keys(spark, resources):
    linked = [
        article("a", "good"),
        article("a", "weak"),
        article("b", "weak", source=None),
        article("b", "bad"),
    ]
    unlinked = [
        article("", "x"),
        article("", "y"),
        article(None, ""),
        article(None, ""),
        article("A", "Good"),
    ]
    without_text = [article("a", None)]
    threads = summarize_threads(
        corpus(spark, *linked, *unlinked, *without_text), resources
    )
    assert [tuple(row) for row in threads.collect()] == [
        (1, 4, 3, 1, "positive", "negative")
    ]


def test_finds_small_and_large_offset_gaps(spark):
    offsets = [0, 1, 1, 4, 2**20 - 1, 2**20, 2**40]
    messages = [
        *(make_message(offset, None) for offset in offsets),
        make_message(2, None, partition=1),
    ]
    gaps = collect_rows(
        find_offset_gaps(make_df(spark, messages, schemas.MESSAGE)), "after_offset"
    )
    assert [(gap["after_offset"], gap["before_offset"]) for gap in gaps] == [
        (1, 4),
        (4, 2**20 - 1),
        (2**20, 2**40),
    ]
