"""Tests for physical plans: column pruning, predicate pushdown, shuffles and JVM-only execution."""

import re

import pytest

from newsflow.plans.catalog import get_all_queries
from tests.comparison import get_physical_plan


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_physical_plan(get_all_queries()[name](spark, sample_dir))


def count_keyed_shuffles(plan: str) -> int:
    return len(
        re.findall(
            r"Arguments: (hashpartitioning|rangepartitioning|SinglePartition)", plan
        )
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("article_polarity", 0),
        ("article_words", 0),
        ("feed_request", 0),
        ("live_feed_poll", 0),
        ("landed_object_scan", 0),
        ("message_decode", 1),
        ("word_label_counts", 1),
        ("category_sentiment_daily", 1),
        ("approx_frequent_words", 1),
        # One shuffle for the text and one for the sums. test_moved_rows.py covers the steps before this final one.
        ("sentiment_features", 2),
    ],
)
def test_plan_runs_in_jvm_with_expected_shuffle_count(plan, name, shuffles):
    physical_plan = plan(name)
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", physical_plan)
    assert count_keyed_shuffles(physical_plan) == shuffles


def test_scoring_prunes_columns_and_tokenizes_once(plan):
    physical_plan = plan("article_polarity")
    assert (
        "ReadSchema: struct<article_id:bigint,title:string,description:string,snippet:string>"
        in physical_plan
    )
    assert (
        "PushedFilters: [IsNotNull(title), IsNotNull(description), IsNotNull(snippet)]"
        in physical_plan
    )
    assert physical_plan.count("regexp_extract_all") == 1


def test_object_name_prefix_filter_is_pushed_down(plan):
    assert "StringStartsWith(object_name,landing/wire-)" in plan("landed_object_scan")


@pytest.mark.parametrize(
    "name", ["extreme_articles", "distinctive_words", "trending_words"]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))
