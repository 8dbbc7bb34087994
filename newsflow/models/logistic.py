"""Logistic regression with the positive and negative class frequency sums as features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    inline,
    lit,
    log1p,
)

from newsflow.functions.basic import sigmoid
from newsflow.operators.frames import literal_array

# A fit has converged when the next step's predicted decrease in mean loss is below this value.
_TOLERANCE = 1e-11
_MAX_STEPS = 100

_FEATURE_COLUMNS = ("positive_freq", "negative_freq")


class Weights(NamedTuple):
    """Coefficients for the feature vector ``[1, positive_freq, negative_freq]``."""

    w_bias: float
    w_positive: float
    w_negative: float

    def columns(self) -> dict[str, Column]:
        return {name: lit(weight) for name, weight in self._asdict().items()}


@dataclass(frozen=True)
class FitResult:
    """Fitted weights and training row counts for one trial and penalty."""

    trial: int
    penalty: float
    train_rows: int
    train_positive: int
    weights: Weights


def linear_score() -> Column:
    """Compute the log odds from the two feature columns and the three weight columns."""
    return (
        col("w_bias")
        + col("w_positive") * col("positive_freq")
        + col("w_negative") * col("negative_freq")
    )


def log_loss(score: Column) -> Column:
    """Compute the numerically stable log loss of the logit ``score`` against ``actual_label``."""
    return (
        greatest(score, lit(0.0))
        - col("actual_label") * score
        + log1p(exp(-F.abs(score)))
    )


def fit_logistic(
    features_df: DataFrame, penalties: Sequence[float] = (0.0,)
) -> list[FitResult]:
    """Fit one model per penalty and ``trial`` (e.g. a fold or a month), skipping trials that lack either class.

    Each fit minimizes the mean log loss plus ``penalty / 2`` times the squared feature weights, with the features
    scaled by their sample standard deviation. A constant feature gets weight 0. The returned weights apply to the
    unscaled features.

    All fits share one grouped aggregation per Newton iteration, so ``features_df`` should be materialized.
    """
    trial_stats = features_df.groupBy("trial").agg(
        count("*").alias("rows"),
        F.sum("actual_label").alias("positive"),
        array(*map(avg, _FEATURE_COLUMNS)).alias("means"),
        array(*map(F.stddev, _FEATURE_COLUMNS)).alias("deviations"),
    )
    solvers = [
        _NewtonSolver(stats, penalty)
        for stats in sorted(trial_stats.collect())
        if 0 < stats.positive < stats.rows
        for penalty in penalties
    ]
    features = [
        lit(1.0),
        *(
            (col(name) - col("means")[i]) * col("scales")[i]
            for i, name in enumerate(_FEATURE_COLUMNS)
        ),
    ]
    score = sum(col("point")[i] * feature for i, feature in enumerate(features))
    probability = sigmoid(col("score"))
    loss_and_derivatives = [
        avg(log_loss(col("score"))),
        array(
            *(
                avg((probability - col("actual_label")) * feature)
                for feature in features
            )
        ),
        array(
            *(
                avg(probability * (1 - probability) * x_i * x_j)
                for x_i in features
                for x_j in features
            )
        ),
    ]
    for _ in range(_MAX_STEPS):
        params = [
            {"solver": i, **solver.question()}
            for i, solver in enumerate(solvers)
            if not solver.done
        ]
        if not params:
            break
        expanded_df = features_df.select(
            "*", inline(literal_array(params, _NewtonSolver.QUESTION))
        ).filter("trial = own_trial")
        for i, *aggregates in (
            expanded_df.withColumn("score", score)
            .groupBy("solver")
            .agg(*loss_and_derivatives)
            .collect()
        ):
            solvers[i].advance(*aggregates)
    return [solver.result() for solver in solvers]


class _NewtonSolver:
    """Newton solver state for one fit on standardized features. Halves any step that increases the loss."""

    QUESTION = "solver int, own_trial int, means array<double>, scales array<double>, point array<double>"

    def __init__(self, stats: Row, penalty: float):
        self._trial = stats
        self._penalty = penalty
        self._ridge = np.diag([0, penalty, penalty])
        self._scales = [1 / stddev if stddev else 0.0 for stddev in stats.deviations]
        self._point = np.array(
            [np.log(stats.positive / (stats.rows - stats.positive)), 0, 0]
        )
        self._best_loss, self._best_point, self.done = np.inf, self._point, False

    def question(self) -> dict:
        """Return the parameters for the next evaluation of the loss, gradient and Hessian."""
        return {
            "own_trial": self._trial.trial,
            "means": self._trial.means,
            "scales": self._scales,
            "point": self._point.tolist(),
        }

    def advance(self, loss: float, gradient: list[float], hessian: list[float]) -> None:
        loss += self._point @ self._ridge @ self._point / 2
        if loss > self._best_loss:
            self._point = (self._point + self._best_point) / 2
            return
        penalized_gradient = gradient + self._ridge @ self._point
        step = (
            np.linalg.pinv(np.reshape(hessian, (3, 3)) + self._ridge, 1e-13)
            @ penalized_gradient
        )
        self.done = penalized_gradient @ step / 2 < _TOLERANCE
        self._best_loss, self._best_point, self._point = (
            loss,
            self._point,
            self._point - step,
        )

    def result(self) -> FitResult:
        bias, *scaled_weights = self._point if self.done else self._best_point
        weights = np.multiply(scaled_weights, self._scales)
        unscaled_weights = Weights(
            float(bias - weights @ self._trial.means), *weights.tolist()
        )
        return FitResult(
            self._trial.trial,
            self._penalty,
            self._trial.rows,
            self._trial.positive,
            unscaled_weights,
        )
