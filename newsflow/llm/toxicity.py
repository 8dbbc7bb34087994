"""Toxicity classifier based on a bag of subwords.

A text is represented by the mean of its character n-gram embeddings, and a linear softmax layer maps that to a
probability. The embeddings and the layer are trained jointly. An unseen misspelling still shares most of its n-grams
with the original word. See Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification"
(EACL 2017).

Only n-grams that are more frequent in toxic texts get an embedding; all others map to the zero vector. This prevents
overfitting on a few hundred examples and keeps the model small enough to ship with every task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from newsflow.llm.documents import text_or_empty
from newsflow.llm.subwords import NgramHasher
from newsflow.llm.tasks import map_text, iter_strings
from newsflow.scratch import materialize

THRESHOLD = 0.3

_NGRAM_SIZES = range(3, 7)
_BUCKET_BITS = 22

# Pad every bag with this many zero vectors (about 30 words) so that a single n-gram can't dominate a short text.
_PADDING = 500
# During feature selection, texts with more n-grams than this are downweighted to this effective length.
_FULL_WEIGHT_LENGTH = 4000


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Training runs in one process, on a sample capped by ``max_examples`` and ``max_bytes``."""

    max_examples: int = 20_000
    max_bytes: int = 32 * 2**20
    max_ngrams: int = 20_000
    # Feature selection thresholds: the number of toxic texts containing the n-gram, its lift over the non-toxic
    # rate, and its G statistic (the default corresponds to a p-value of about 0.0001).
    min_toxic_texts: int = 3
    min_lift: float = 3.0
    min_evidence: float = 15.0
    dimensions: int = 8
    steps: int = 200
    learning_rate: float = 0.05
    # Regularization strength on the embedding norms, relative to one example's loss. Shrinks most embeddings to zero.
    penalty: float = 1.0
    # Each step randomly reduces each example's n-gram weights by up to this fraction, to simulate misspellings.
    fading: float = 0.3
    seed: int = 0


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """``vectors[i]`` is the embedding of hash bucket ``buckets[i]``. ``weights`` and ``bias`` produce class logits."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null or wordless text is scored on the bias alone."""
        return map_text(text, self.scorer, pa.float64())

    def scorer(self) -> Callable[[str], float]:
        """Return a function that computes the toxicity probability of a single string."""
        vectorize = _build_vectorizer(self.buckets)

        def score(text: str) -> float:
            indices, frequencies = vectorize(text)
            return float(
                _softmax(
                    frequencies @ self.vectors[indices] @ self.weights + self.bias
                )[1]
            )

        return score

    def save(self, path: str | Path) -> None:
        with open(path, "xb") as file:
            np.savez(
                file,
                **{field.name: getattr(self, field.name) for field in fields(self)},
            )

    @classmethod
    def load(cls, path: str | Path) -> "ToxicityModel":
        with np.load(path) as arrays:
            return cls(**arrays)


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Sampling is deterministic, by a hash of ``doc_id``, and never truncates a text. Null labels and labels without a
    matching document are ignored. Identical texts are deduplicated into one example, which is toxic if any of their
    labels is. If either class is missing, the model predicts a constant score: the smoothed fraction of toxic
    examples, which is 0.1 for an empty sample.
    """
    # Both broadcasts have at most max_examples rows.
    sampled_labels = materialize(
        labels.filter(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(config.max_examples)
    )
    labelled_df = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        labelled_df.filter(octet_length("text") <= config.max_bytes)
        .groupBy("text")
        .agg(
            F.max("toxic").alias("toxic"), xxhash64(F.min("draw"), "text").alias("draw")
        )
    )
    sizes = (
        examples.select("draw", octet_length("text").alias("size"))
        .orderBy("draw")
        .limit(config.max_examples)
    )
    cumulative_sizes = sizes.select(
        "draw", F.sum("size").over(Window.orderBy("draw")).alias("total")
    )
    within_budget_df = broadcast(
        cumulative_sizes.filter(col("total") <= config.max_bytes)
    )
    sample = examples.join(within_budget_df, "draw").toArrow().sort_by("draw")
    return fit(
        list(iter_strings(sample["text"])),
        sample["toxic"].to_numpy().astype(np.int64),
        config,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) per row, without a shuffle.

    The score is computed from the full text. Null ids and duplicate rows pass through. Other columns are ignored.
    """
    scores = documents.select("doc_id", model.score(col("text")).alias("score"))
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    return documents.filter(model.score(col("text")) < threshold)


def fit(
    texts: Sequence[str], labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Jointly fit the embeddings, weights and bias by minimizing regularized cross-entropy with full-batch Adam."""
    buckets = _select_discriminative_buckets(texts, labels, config)
    rng = np.random.default_rng(config.seed)
    vectors = np.zeros((len(buckets), config.dimensions))
    weights = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
    bias = np.log(np.bincount(labels, minlength=2) + [0.9, 0.1])
    if not len(buckets):
        return ToxicityModel(buckets, vectors, weights, bias)

    bags = list(map(_build_vectorizer(buckets), texts))
    example_idx = np.repeat(np.arange(len(bags)), [len(indices) for indices, _ in bags])
    feature_idx, frequencies = map(np.concatenate, zip(*bags))
    # Relative frequencies are tiny. Scale them by their median so that one learning rate suits all parameters.
    median_frequency = np.median(frequencies)
    frequencies = frequencies / median_frequency

    targets = np.eye(2)[labels]
    optimizer = _Adam(vectors, weights, bias)
    for step in range(config.steps):
        attenuation = rng.uniform(1 - config.fading, 1, (len(bags), 1))
        # The mean is linear, so per-n-gram logits can be computed before averaging.
        logits = (
            attenuation
            * _sums(
                example_idx, frequencies, (vectors @ weights).T, feature_idx, len(bags)
            )
            + bias
        )
        errors = _softmax(logits) - targets
        ngram_logit_grads = _sums(
            feature_idx,
            frequencies,
            (attenuation * errors).T,
            example_idx,
            len(buckets),
        )
        norms = np.sqrt((vectors**2).sum(axis=1, keepdims=True) + 1e-4)
        optimizer.step(
            config.learning_rate * (1 - step / config.steps),
            ngram_logit_grads @ weights.T + config.penalty * vectors / norms,
            vectors.T @ ngram_logit_grads + config.penalty * weights,
            errors.sum(axis=0),
        )
    return ToxicityModel(buckets, vectors / median_frequency, weights, bias)


class _Adam:
    """In-place Adam optimizer. See Kingma and Ba, "Adam: a method for stochastic optimization" (ICLR 2015)."""

    def __init__(self, *parameters: np.ndarray):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, learning_rate: float, *gradients: np.ndarray) -> None:
        self._steps += 1
        for (param, m, v), gradient in zip(self._state, gradients):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**self._steps)
                / (np.sqrt(v / (1 - 0.99**self._steps)) + 1e-8)
            )


def _select_discriminative_buckets(
    texts: Sequence[str], labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Select the hash buckets most significantly overrepresented in toxic texts, using a G-test."""
    if len(np.unique(labels)) < 2:
        return np.zeros(0, np.int64)
    hasher = NgramHasher(_NGRAM_SIZES, _BUCKET_BITS)
    class_totals = np.ones((2, 1))
    counts = np.zeros((2, 2**_BUCKET_BITS), np.float32)
    toxic_doc_freq = np.zeros(2**_BUCKET_BITS, np.int32)
    for text, label in zip(texts, labels):
        ngrams = hasher(text)
        weight = np.float32(_FULL_WEIGHT_LENGTH / max(len(ngrams), _FULL_WEIGHT_LENGTH))
        np.add.at(counts[label], ngrams, weight)
        class_totals[label] += weight * len(ngrams)
        if label:
            toxic_doc_freq[ngrams] += 1

    candidates = np.flatnonzero(toxic_doc_freq >= config.min_toxic_texts)
    observed = counts[:, candidates]
    expected = observed.sum(axis=0) * class_totals / class_totals.sum()
    g_statistic = 2 * (observed * np.log((observed + 1e-9) / expected)).sum(axis=0)
    non_toxic_rate, toxic_rate = observed / class_totals
    g_statistic[toxic_rate < config.min_lift * non_toxic_rate] = 0
    top_indices = np.argsort(-g_statistic, kind="stable")[: config.max_ngrams]
    return np.sort(
        candidates[top_indices[g_statistic[top_indices] >= config.min_evidence]]
    )


def _build_vectorizer(
    buckets: np.ndarray,
) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Build a function mapping a text to its n-grams' indices in ``buckets`` and their relative frequencies."""
    hasher = NgramHasher(_NGRAM_SIZES, _BUCKET_BITS)
    has_vector = np.zeros(2**_BUCKET_BITS, bool)
    has_vector[buckets] = True

    def vectorize(text: str) -> tuple[np.ndarray, np.ndarray]:
        known_ngrams, total_ngrams = [], _PADDING
        for ngrams in hasher.blocks(text):
            known_ngrams.append(ngrams[has_vector.take(ngrams)])
            total_ngrams += len(ngrams)
        matched_buckets, counts = np.unique(
            np.concatenate(known_ngrams), return_counts=True
        )
        return np.searchsorted(buckets, matched_buckets), counts / total_ngrams

    return vectorize


def _sums(
    group: np.ndarray,
    factor: np.ndarray,
    columns: np.ndarray,
    source: np.ndarray,
    n_groups: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix, with values ``factor`` at ``(group, source)``, by each vector in ``columns``."""
    return np.stack(
        [
            np.bincount(group, factor * column.take(source), n_groups)
            for column in columns
        ],
        axis=1,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
