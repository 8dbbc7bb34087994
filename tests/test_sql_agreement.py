"""Check that each query with a SQL equivalent returns the same rows as its reference SQL."""

import pytest

from newsflow.operators.joins import BROADCAST_LIMIT_SETTING
from newsflow.operators.word_table import INLINE_LIMIT_SETTING
from newsflow.plans.catalog import get_all_queries
from newsflow.plans.sql import load_statement, list_statement_names
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = [
    name for name in get_all_queries() if name in list_statement_names()
]
QUERIES_WITHOUT_SQL = [
    name for name in get_all_queries() if name not in list_statement_names()
]

# Low thresholds force small test tables through the code paths for large tables.
LIMIT_CONFIGS = {
    "usual": {},
    "large_tables": {
        BROADCAST_LIMIT_SETTING: "900",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "large_resources": {INLINE_LIMIT_SETTING: "2"},
}
JOIN_QUERIES = [
    "sentiment_features",
    "unmerged_article_features",
    "holdout_features",
    "leave_one_out_features",
    "point_in_time_features",
    "landing_upsert",
    "source_tone_bias",
    "reprint_flows",
    "story_threads",
    "naive_bayes_sentiment",
    "lexicon_expansion",
    "unscored_article_relabel",
    "stream_feature_scoring",
]
LOOKUP_QUERIES = [
    "article_polarity",
    "article_words",
    "headline_body_gap",
    "lexicon_expansion",
    "stream_word_counts",
]

CASES = [
    *(
        (name, tables, "usual")
        for tables in ("awkward_dir", "sample_dir", "empty_dir")
        for name in QUERIES_WITH_SQL
    ),
    *((name, "awkward_dir", "large_tables") for name in JOIN_QUERIES),
    *((name, "awkward_dir", "large_resources") for name in LOOKUP_QUERIES),
]


@pytest.fixture(scope="module")
def results(request, start_query, selected):
    cases = [
        (case["name"], case["tables"], case["limits"])
        for case in selected(test_query_agrees_with_its_sql)
    ]
    return {
        (name, tables, limits): start_query(
            name, request.getfixturevalue(tables), LIMIT_CONFIGS[limits]
        )
        for name, tables, limits in cases
    }


@pytest.mark.parametrize("name, tables, limits", CASES)
def test_query_agrees_with_its_sql(request, results, name, tables, limits):
    assert_matches_sql(
        results[name, tables, limits].result(),
        load_statement(name),
        request.getfixturevalue(tables),
    )


def test_queries_without_sql_return_no_rows_for_empty_input(start_query, empty_dir):
    futures = {name: start_query(name, empty_dir) for name in QUERIES_WITHOUT_SQL}
    assert {
        name: future.result().num_rows for name, future in futures.items()
    } == dict.fromkeys(QUERIES_WITHOUT_SQL, 0)
