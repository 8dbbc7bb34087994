"""Tests for model retraining: version promotion and training data selection."""

import math
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from newsflow.jobs.models import retrain_model
from newsflow.models.store import ModelStore
from newsflow.operators.leakage import labelled_words
from tests.comparison import collect_rows
from tests.samples import T0, article, corpus, make_message, write_data_folder

MINUTES_PER_DAY = 24 * 60


def test_promotes_new_version_only_if_brier_score_improves(spark, resources, tmp_path):
    # The first two days share no vocabulary with the last two.
    titles = {0: ["good"], 1: ["bad"], 2: ["nice", "weak"], 3: ["nice", "weak"]}
    articles = corpus(
        spark,
        *(
            article(title=t, landed_at=T0 + timedelta(day))
            for day in titles
            for t in titles[day]
        )
    )
    store = ModelStore(spark, str(tmp_path))

    def retrain(days: int) -> bool:
        return retrain_model(
            articles,
            resources,
            store,
            T0 + timedelta(days),
            trial_from=T0 + timedelta(3),
        )

    assert not retrain(1)
    with pytest.raises(FileNotFoundError):
        store.serving()
    assert retrain(2) and retrain(3) and retrain(2)
    words = labelled_words(articles, resources)
    with pytest.raises(PySparkException):
        store.challenge(
            words, words.withColumn("actual_label", expr("1 div (article_id - 1)"))
        )

    report = collect_rows(ModelStore(spark, str(tmp_path)).report(), "version")
    assert [(row["version"], row["train_rows"], row["serving"]) for row in report] == [
        (1, 2, False),
        (2, 4, True),
        (3, 2, False),
    ]
    assert [row["brier"] for row in report] == pytest.approx([0.25, 0, 0.25], abs=1e-6)
    assert store.serving().word_counts.count() == 4


@pytest.mark.parametrize("trial", [[], [article("c", "good good bad")]])
def test_versions_train_on_latest_messages_before_cutoff(start_query, tmp_path, trial):
    march_articles = [
        article("a", "bad bad bad"),
        article("a", "good"),
        article("b", "bad"),
        *(record | {"title": "weak"} for record in trial),
    ]
    events = [
        *((record, 0) for record in march_articles),
        (article("d", "not good"), 40 * MINUTES_PER_DAY),
        *((record, 50 * MINUTES_PER_DAY) for record in trial),
    ]
    data_dir = write_data_folder(
        tmp_path,
        topic_messages=[make_message(n, *event) for n, event in enumerate(events)],
    )
    first, second = (
        start_query("landing_to_model", data_dir)
        .result()
        .sort_by("version")
        .to_pylist()
    )

    assert [(row["train_rows"], row["trial_rows"]) for row in (first, second)] == [
        (2, len(trial)),
        (3, len(trial)),
    ]
    for row, negative_sum in ((first, 1), (second, 3)):
        score = row["w_bias"] + 2 * row["w_positive"] + negative_sum * row["w_negative"]
        assert row["brier"] == (
            pytest.approx(1 / (1 + math.exp(score)) ** 2, abs=1e-6) if trial else None
        )
    assert (first["serving"], second["serving"]) == (True, False)
