"""Tests comparing the models with NumPy reference implementations on features computed by DuckDB."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest

from newsflow.models.themes import theme_summary
from newsflow.models.word_weights import (
    load_word_model,
    predict_from_words,
    train_word_model,
)
from newsflow.operators.leakage import labelled_words
from tests import samples
from tests.comparison import collect_column, collect_rows, collect_sql_rows

SENTIMENT_QUERIES = [
    "sentiment_model_train",
    "sentiment_model_predict",
    "sentiment_model_evaluate",
    "sentiment_model_calibration",
    "sentiment_model_drift",
    "sentiment_model_tuning",
    "sentiment_model_backtest",
    "stream_model_scoring",
    "word_model_sentiment",
]
ARTICLES_SQL = """
    SELECT *, date_trunc('month', landed_at)::DATE AS month, date_trunc('week', landed_at)::DATE AS week_start,
           coalesce(list_distinct(categories), []) AS tags
    FROM articles JOIN ${article_words} USING (article_id) JOIN ${holdout_features} USING (article_id)
    ORDER BY article_id
"""


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result(start_query, data_dir):
    names = [*SENTIMENT_QUERIES, "category_prediction", "theme_sentiment"]
    futures = {name: start_query(name, data_dir) for name in names}
    return lambda name, *order: sorted(
        futures[name].result().to_pylist(), key=lambda row: [row[k] for k in order]
    )


@pytest.fixture(scope="module")
def articles(data_dir) -> list[dict]:
    return collect_sql_rows(ARTICLES_SQL, data_dir)


def filter_by_split(articles: list[dict], split: str) -> list[dict]:
    return [row for row in articles if row["split"] == split]


def get_labels(rows: list[dict]) -> np.ndarray:
    return np.array([row["actual_label"] for row in rows])


def build_design_matrix(rows: list[dict], training: list[dict]) -> np.ndarray:
    """Build the design matrix for ``rows`` using word counts from ``training``."""
    counts = Counter(
        (word, row["actual_label"]) for row in training for word in row["words"]
    )
    return np.array(
        [
            [
                1.0,
                *(
                    sum(counts[word, label] for word in row["words"])
                    for label in (1, 0)
                ),
            ]
            for row in rows
        ]
    )


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))


def fit_optimal_weights(training: list[dict], penalty: float = 0) -> np.ndarray:
    """Fit logistic regression weights using Newton's method on the scaled word-count features."""
    x = build_design_matrix(training, training)
    y = get_labels(training)
    scale = np.array([1, *x[:, 1:].std(axis=0, ddof=1)])
    x = x / scale
    weights = np.zeros(3)
    ridge = np.diag([0, penalty, penalty])
    for _ in range(100):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - y) / len(y) + ridge @ weights
        hessian = x.T * p * (1 - p) @ x / len(y) + ridge
        weights -= np.linalg.solve(hessian, gradient) / 2
    return weights / scale


def log_loss(training: list[dict], weights: np.ndarray) -> float:
    scores = build_design_matrix(training, training) @ weights
    return np.mean(np.logaddexp(0, scores) - get_labels(training) * scores)


def get_weights(row: dict) -> np.ndarray:
    return np.array([row["w_bias"], row["w_positive"], row["w_negative"]])


def auc(scores, labels: np.ndarray) -> float:
    scores = np.array(scores)
    return np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2


def test_training_minimizes_log_loss(result, articles):
    (model,), training = result("sentiment_model_train"), filter_by_split(
        articles, "train"
    )
    assert (model["train_rows"], model["train_positive"]) == (
        len(training),
        get_labels(training).sum(),
    )
    assert model["log_loss"] == pytest.approx(log_loss(training, get_weights(model)))
    assert model["log_loss"] == pytest.approx(
        log_loss(training, fit_optimal_weights(training))
    )


def test_predictions_match_reference_model(result, articles):
    training = filter_by_split(articles, "train")
    rows = result("sentiment_model_predict", "article_id")
    expected = sigmoid(
        build_design_matrix(articles, training) @ fit_optimal_weights(training)
    )
    assert [row["probability"] for row in rows] == pytest.approx(expected, abs=1e-6)
    assert [row["predicted_label"] for row in rows] == list(expected >= 0.5)
    for name in (
        "article_id",
        "split",
        "positive_freq",
        "negative_freq",
        "actual_label",
    ):
        assert [row[name] for row in rows] == [row[name] for row in articles]


def test_stream_scoring_uses_training_word_counts(result, articles, data_dir):
    stream_sql = """
        WITH articles AS ${message_articles}
        FROM articles JOIN ${article_words} USING (article_id) WHERE words <> [] ORDER BY msg_partition, msg_offset
    """
    training = filter_by_split(articles, "train")
    rows = result("stream_model_scoring", "msg_partition", "msg_offset")
    features = build_design_matrix(collect_sql_rows(stream_sql, data_dir), training)
    assert [
        [1, row["positive_freq"], row["negative_freq"]] for row in rows
    ] == features.tolist()
    assert [row["probability"] for row in rows] == pytest.approx(
        sigmoid(features @ fit_optimal_weights(training)), abs=1e-6
    )


def test_evaluation_metrics_are_consistent_with_reported_weights(result, articles):
    reports = result("sentiment_model_evaluate", "split")
    assert [report["split"] for report in reports] == ["test", "train"]
    for report in reports:
        rows = filter_by_split(articles, report["split"])
        scores = build_design_matrix(
            rows, filter_by_split(articles, "train")
        ) @ get_weights(report)
        labels = get_labels(rows)
        confusion = Counter(zip(scores >= 0, labels))
        tp, fp, tn, fn = (confusion[pair] for pair in [(1, 1), (1, 0), (0, 0), (0, 1)])
        assert [report[name] for name in ("articles", "tp", "fp", "tn", "fn")] == [
            len(rows),
            tp,
            fp,
            tn,
            fn,
        ]
        expected = [
            (tp + tn) / len(rows),
            2 * tp / (2 * tp + fp + fn),
            auc(scores, labels),
        ]
        assert [report["accuracy"], report["f1"], report["auc"]] == pytest.approx(
            expected
        )


@pytest.mark.parametrize(
    "query, slices",
    [
        ("sentiment_model_calibration", ["probability_from"]),
        ("sentiment_model_drift", ["week_start", "language"]),
    ],
)
def test_holdout_metrics_per_slice_match_reference(result, articles, query, slices):
    training = filter_by_split(articles, "train")
    holdout = filter_by_split(articles, "test")
    expected = defaultdict(list)
    for article, probability in zip(
        holdout,
        sigmoid(build_design_matrix(holdout, training) @ fit_optimal_weights(training)),
    ):
        binned_article = article | {
            "probability_from": min(int(probability * 10), 9) / 10
        }
        expected[tuple(binned_article[name] for name in slices)].append(
            (probability, article["actual_label"])
        )
    for row in result(query):
        p, y = np.transpose(expected.pop(tuple(row.pop(name) for name in slices)))
        metrics = [
            len(y),
            y.mean(),
            p.mean(),
            np.mean((p >= 0.5) == y),
            np.mean((p - y) ** 2),
        ]
        assert list(row.values()) == pytest.approx(metrics, abs=1e-6)
    assert not expected


def test_tuning_refits_word_counts_per_fold(result, articles):
    rows = result("sentiment_model_tuning")
    brier_totals = Counter()
    assert len(rows) == 9
    for row in rows:
        validation = [
            article
            for article in filter_by_split(articles, "train")
            if article["article_id"] % 3 == row["fold"]
        ]
        training = [
            article
            for article in filter_by_split(articles, "train")
            if article["article_id"] % 3 != row["fold"]
        ]
        predicted = sigmoid(
            build_design_matrix(validation, training)
            @ fit_optimal_weights(training, 10.0 ** row["penalty_exp"])
        )
        assert row["validation_rows"] == len(validation)
        assert row["brier"] == pytest.approx(
            np.mean((predicted - get_labels(validation)) ** 2)
        )
        brier_totals[row["penalty_exp"]] += row["brier"]
    assert all(
        row["chosen"] == (row["penalty_exp"] == min(brier_totals, key=brier_totals.get))
        for row in rows
    )


def test_backtest_trains_only_on_prior_months(result, articles):
    rows = result("sentiment_model_backtest", "month_start")
    assert [row["month_start"] for row in rows] == sorted(
        {article["month"] for article in articles}
    )[1:]
    for row in rows:
        training = [
            article for article in articles if article["month"] < row["month_start"]
        ]
        holdout = [
            article for article in articles if article["month"] == row["month_start"]
        ]
        assert (row["train_rows"], row["test_rows"]) == (len(training), len(holdout))
        assert log_loss(training, get_weights(row)) == pytest.approx(
            log_loss(training, fit_optimal_weights(training))
        )
        assert row["accuracy"] == pytest.approx(
            np.mean(
                (build_design_matrix(holdout, training) @ get_weights(row) >= 0)
                == get_labels(holdout)
            )
        )
        assert row["baseline_accuracy"] == pytest.approx(
            np.mean(get_labels(holdout) == (get_labels(training).mean() >= 0.5))
        )


def test_word_model_holdout_auc_is_comparable_to_naive_bayes(
    result, articles, data_dir
):
    rows = result("word_model_sentiment", "article_id")
    holdout = filter_by_split(articles, "test")
    assert [row["article_id"] for row in rows] == [
        article["article_id"] for article in holdout
    ]
    bayes_scores = [
        row["log_odds"]
        for row in collect_sql_rows(
            "FROM ${naive_bayes_sentiment} ORDER BY article_id", data_dir
        )
    ]
    assert (
        auc([row["probability"] for row in rows], get_labels(holdout))
        >= auc(bayes_scores, get_labels(holdout)) - 0.03
    )


def test_predicts_category_for_holdout_and_untagged_articles_from_words_only(
    result, articles
):
    training_tags = {
        tag for article in filter_by_split(articles, "train") for tag in article["tags"]
    }
    unseen_articles = [
        article
        for article in articles
        if article["split"] == "test" or not article["tags"]
    ]
    category_by_words = {}
    for row, article in zip(
        result("category_prediction", "article_id"), unseen_articles, strict=True
    ):
        assert (row["article_id"], row["split"]) == (
            article["article_id"],
            "test" if article["tags"] else "untagged",
        )
        assert (
            category_by_words.setdefault(
                tuple(article["words"]), row["predicted_category"]
            )
            == row["predicted_category"]
        )
    assert set(category_by_words.values()) <= training_tags


def test_category_predictions_beat_most_frequent_tag_baseline(start_query, sample_dir):
    articles = collect_sql_rows(ARTICLES_SQL, sample_dir)
    ((most_frequent_tag, _),) = Counter(
        tag for article in filter_by_split(articles, "train") for tag in article["tags"]
    ).most_common(1)
    tags = {article["article_id"]: article["tags"] for article in articles}
    rows = filter_by_split(
        start_query("category_prediction", sample_dir).result().to_pylist(), "test"
    )
    hit_rate = np.mean(
        [row["predicted_category"] in tags[row["article_id"]] for row in rows]
    )
    assert (
        hit_rate
        >= np.mean([most_frequent_tag in tags[row["article_id"]] for row in rows])
        + 0.15
    )


def test_themes_count_each_nonempty_article_once(result, articles):
    themes = result("theme_sentiment")
    nonempty_articles = [article for article in articles if any(article["words"])]
    assert sum(theme["articles"] for theme in themes) == len(nonempty_articles)
    assert (
        sum(theme["positive"] for theme in themes)
        == get_labels(nonempty_articles).sum()
    )
    assert all(theme["top_words"] for theme in themes)


def test_themes_separate_unrelated_subjects(start_query, tmp_path):
    subjects = [
        {"goal", "coach", "league", "match"},
        {"chip", "robot", "server", "patch"},
    ]
    titles = [
        " ".join(sorted(subject - {word}))
        for subject in subjects
        for word in sorted(subject)
    ] * 10
    data_dir = samples.write_data_folder(
        tmp_path,
        articles=samples.make_stored_articles(
            *(samples.article(title=t) for t in titles)
        ),
    )
    theme_words = [
        set(words)
        for words in start_query("theme_sentiment", data_dir)
        .result()["top_words"]
        .to_pylist()
    ]
    assert all(any(words <= subject for subject in subjects) for words in theme_words)
    assert set.union(*theme_words) == set.union(*subjects)


def test_recovers_synthetic_themes_with_large_vocabulary(spark):
    rng = random.Random(0)
    subjects = ["arts", "food", "law", "sport"]

    def make_article(subject: str, index: int) -> dict:
        words = [f"{subject}{rng.randrange(60)}" for _ in range(10)] + [
            f"rare-{subject}{index}-{n}" for n in range(100)
        ]
        return {
            "words": words,
            "label": "negative" if subject == "law" else "positive",
            "categories": [subject],
        }

    rows = [
        make_article(subject, index) for subject in subjects for index in range(250)
    ]
    analyzed = samples.make_df(
        spark,
        rows,
        "words array<string>, label string, polarity double, categories array<string>",
    )
    article_counts = Counter()
    for theme in collect_rows(theme_summary(analyzed, top_words=3, iterations=3)):
        article_counts[theme["top_category"]] += theme["articles"]
        assert theme["negative"] == (
            theme["articles"] if theme["top_category"] == "law" else 0
        )
        assert all(
            word.startswith(theme["top_category"]) for word in theme["top_words"]
        )
    assert article_counts == dict.fromkeys(subjects, 250)


def test_sentiment_queries_return_no_rows_for_single_class_training_data(
    start_query, tmp_path
):
    later_article = samples.article(
        title="bad", landed_at=datetime(2024, 4, 2, tzinfo=UTC)
    )
    data_dir = samples.write_data_folder(
        tmp_path,
        articles=samples.make_stored_articles(
            samples.article(title="good"), samples.article(title="rain"), later_article
        ),
        topic_messages=[samples.make_message(1, samples.article())],
    )
    futures = [start_query(name, data_dir) for name in SENTIMENT_QUERIES]
    assert [future.result().num_rows for future in futures] == [0] * len(futures)


def test_saved_word_model_can_be_loaded(spark, resources, tmp_path):
    titles = ["good rally", "bad rain"] * 5
    training = labelled_words(
        samples.corpus(spark, *(samples.article(title=title) for title in titles)),
        resources,
    )
    train_word_model(training, f"{tmp_path}/model")
    predicted = predict_from_words(
        load_word_model(spark, f"{tmp_path}/model"), training
    )
    assert collect_column(predicted, "predicted_label", "article_id") == [1, 0] * 5
    weights = load_word_model(spark, f"{tmp_path}/model")
    assert collect_column(weights, "word", "word") == [
        "(intercept)",
        "bad",
        "good",
        "rain",
        "rally",
    ]
