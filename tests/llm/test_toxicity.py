"""Test the toxicity classifier on held-out texts. The insults are made-up words."""

import random

import numpy as np
import pytest

from newsflow.llm import toxicity
from newsflow.llm.subwords import NgramHasher
from newsflow.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.comparison import collect_column, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    count_row_values,
    with_conflicting_columns,
)
from tests.samples import make_df

INSULTS = ["grobnitch", "zwackhead", "pluxworm"]


def generate_text_with_insults(seed, insults, n_words=100):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for index in rng.sample(range(n_words), n_words // 25 if insults else 0):
        words[index] = rng.choice(insults)
    return " ".join(words)


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        make_df(
            spark,
            [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in rows],
            "doc_id bigint, toxic int",
        )
    )


@pytest.fixture(scope="module")
def training_data(spark):
    rows = [
        (doc_id, generate_text_with_insults(doc_id, INSULTS * (doc_id % 8 == 0)))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)]
    edge_case_rows = [(None, "no id"), (400, None), rows[0]]
    edge_case_labels = [(None, 1), (400, 0), (1, None), (999, 1), labels[0]]
    return make_documents_df(spark, rows + edge_case_rows), make_labels_df(
        spark, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(training_data):
    return train_toxicity(*training_data)


def test_classifies_held_out_texts(spark, model):
    rows = [
        (doc_id, generate_text_with_insults(doc_id, INSULTS * (doc_id % 2)))
        for doc_id in range(1000, 1200)
    ]
    assert (
        collect_column(
            score_toxicity(make_documents_df(spark, rows), model), "predicted", "doc_id"
        )
        == [0, 1] * 100
    )


def test_detects_unseen_misspellings(model):
    score = model.scorer()
    assert all(
        score(generate_text_with_insults(seed, ["GROBNITCHES", "zwackhed", "pluxw0rm"]))
        >= 0.3
        for seed in range(20)
    )


def test_scores_long_text_without_truncation(model):
    clean_text = generate_text(1, 50_000)
    score = model.scorer()
    assert score(clean_text) < 0.3 <= score(f"{clean_text} {' '.join(INSULTS * 700)}")


def test_edge_case_rows_are_scored_and_retained(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "one")]
    documents_df = make_documents_df(
        spark, [*clean_rows, (None, generate_text_with_insults(1, INSULTS))]
    )
    scores = collect_rows(score_toxicity(documents_df, model))
    assert len(scores) == len(clean_rows) + 1 and all(
        0 <= row["score"] <= 1 for row in scores
    )
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert count_row_values(filtered_df, "doc_id", "text") == count_row_values(
        make_documents_df(spark, clean_rows), "doc_id", "text"
    )


def test_training_sample_respects_limits_regardless_of_partitioning(
    training_data, monkeypatch
):
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels, training: texts)
    documents_df, labels_df = training_data
    assert (
        48
        <= len(train_toxicity(documents_df, labels_df, TrainingConfig(max_examples=50)))
        <= 50
    )
    sample = train_toxicity(documents_df, labels_df, TrainingConfig(max_bytes=20_000))
    assert 19_000 < sum(map(len, sample)) <= 20_000
    assert (
        train_toxicity(
            documents_df.repartition(5),
            labels_df.repartition(2),
            TrainingConfig(max_bytes=20_000),
        )
        == sample
    )


@pytest.mark.parametrize(
    "marks, expected", [([], 0.1), ([(1, 0)], 0.05), ([(1, 1)], 0.55)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, marks, expected):
    documents_df = make_documents_df(spark, [(1, "some words")])
    assert collect_column(
        score_toxicity(
            documents_df, train_toxicity(documents_df, make_labels_df(spark, marks))
        ),
        "score",
    ) == [pytest.approx(expected)]


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        collect_rows(
            score_toxicity(
                empty_df, train_toxicity(empty_df, make_labels_df(spark, [(1, 1)]))
            )
        )
        == []
    )


def test_save_and_load_preserve_scores(model, tmp_path):
    model.save(tmp_path / "model.npz")
    text = generate_text_with_insults(1, INSULTS[:1])
    assert ToxicityModel.load(tmp_path / "model.npz").scorer()(text) == model.scorer()(
        text
    )


def test_ngrams_do_not_cross_word_boundaries():
    hasher = NgramHasher(range(2, 6), 30)
    assert sorted(hasher("Ab, écd!")) == sorted(
        np.concatenate([hasher("ab"), hasher("ÉCD")])
    )
    assert [len(hasher(text)) for text in ("", "?!", "a", "abc")] == [
        0,
        0,
        2 + 1,
        4 + 3 + 2 + 1,
    ]


@pytest.mark.parametrize("characters", [1, 2, 5, 64])
def test_block_size_does_not_affect_ngrams_or_scores(model, monkeypatch, characters):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text_with_insults(1, INSULTS)
    ]
    hasher = NgramHasher(range(1, 7), 30)
    score = model.scorer()
    expected = [(sorted(hasher(text)), score(text)) for text in texts]
    monkeypatch.setattr("newsflow.llm.subwords.BLOCK_CHARACTERS", characters)
    assert [(sorted(hasher(text)), score(text)) for text in texts] == expected
