"""Compare models trained on article blocks with dense-matrix reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, xxhash64

from newsflow.models import blocks, themes
from newsflow.models.word_weights import train_word_model
from newsflow.session import session_settings
from tests.comparison import collect_column, collect_rows
from tests.samples import make_df

STORY_SCHEMA = "words array<string>, actual_label int, label string, polarity double, categories array<string>"


@pytest.fixture(autouse=True)
def small_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_WORDS", 300)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        yield


@pytest.fixture(scope="module")
def stories() -> list[dict]:
    """Generate synthetic stories with a few common words and many rare ones."""
    rng = random.Random(5)
    return [
        {
            "words": sorted(
                {f"w{int(400 ** rng.random())}" for _ in range(rng.randint(1, 12))}
            ),
            "actual_label": rng.randrange(2),
            "polarity": rng.random(),
        }
        for _ in range(300)
    ]


def build_incidence_matrix(stories: list[dict]) -> tuple[list[str], np.ndarray]:
    vocabulary = sorted({word for story in stories for word in story["words"]})
    return vocabulary, np.array(
        [[word in story["words"] for word in vocabulary] for story in stories], float
    )


def test_blocks_are_bounded_and_preserve_all_words(spark, stories):
    blocks_df = blocks.to_blocks(make_df(spark, stories, STORY_SCHEMA).coalesce(2))
    assert (
        max(
            collect_column(
                blocks_df.groupBy("block").agg(F.sum(size("slots")).alias("size")),
                "size",
            )
        )
        < 300 + 16 * 12
    )
    word_lookup = {
        (row["block"], row["slot"]): row["word"]
        for row in collect_rows(blocks.block_words(blocks_df))
    }
    restored = {
        row["polarity"]: [word_lookup[row["block"], slot] for slot in row["slots"]]
        for row in collect_rows(blocks_df)
    }
    assert restored == {story["polarity"]: story["words"] for story in stories}


def test_word_weights_match_dense_gradient_descent(spark, stories, tmp_path):
    vocabulary, features = build_incidence_matrix(
        [{"words": [*story["words"], "(intercept)"]} for story in stories]
    )
    labels = np.array([story["actual_label"] for story in stories])
    curvature = features.sum(axis=1) @ features / 4 + 1
    weights = lookahead = np.zeros(len(vocabulary))
    for iteration in range(3):
        next_weights = (
            lookahead
            - (
                (1 / (1 + np.exp(-features @ lookahead)) - labels) @ features
                + lookahead
            )
            / curvature
        )
        weights, lookahead = next_weights, next_weights + iteration / (
            iteration + 3
        ) * (next_weights - weights)

    model_df = train_word_model(
        make_df(spark, stories, STORY_SCHEMA).coalesce(2),
        f"{tmp_path}/model",
        iterations=3,
    )
    actual = {row["word"]: float(row["weight"]) for row in collect_rows(model_df)}
    assert actual == pytest.approx(dict(zip(vocabulary, weights)), abs=1e-11)


@pytest.mark.parametrize("strong_words", [0, 250, 1000])
def test_themes_match_dense_k_means_regardless_of_word_limit(
    spark, stories, monkeypatch, strong_words
):
    monkeypatch.setattr(themes, "_STRONG_WORDS", strong_words)
    analyzed_df, (_, features) = make_df(spark, stories, STORY_SCHEMA).coalesce(
        2
    ), build_incidence_matrix(stories)
    vectors = features * np.log(len(stories) / features.sum(axis=0))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sampling_hashes = collect_column(
        analyzed_df.select(xxhash64(lit(1), "words").alias("draw")), "draw"
    )
    centroids = vectors[np.unique(sampling_hashes, return_index=True)[1][:4]]
    for _ in range(3):
        similarities = vectors @ centroids.T / np.linalg.norm(centroids, axis=1)
        assignments = np.where(
            similarities.max(axis=1) > 0, similarities.argmax(axis=1), None
        )
        centroids = np.array(
            [vectors[assignments == theme].sum(axis=0) for theme in range(4)]
        )

    polarities = np.array([story["polarity"] for story in stories])
    summary = collect_rows(themes.theme_summary(analyzed_df, themes=4, iterations=3))
    actual = {row["theme"]: row["articles"] * row["mean_polarity"] for row in summary}
    assert actual == pytest.approx(
        {theme: polarities[assignments == theme].sum() for theme in set(assignments)}
    )
