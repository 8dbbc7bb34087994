"""Sentiment model evaluation: time-based holdout, k-fold cross-validation and monthly backtesting."""

from collections.abc import Sequence
from statistics import fmean

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_from_unix_date,
    first,
    floor,
    least,
    lit,
    log10,
    pmod,
    try_divide,
    unix_date,
    when,
)

from newsflow.functions.basic import sigmoid
from newsflow.functions.times import month_start, utc_day
from newsflow.models.logistic import FitResult, Weights, fit_logistic, linear_score
from newsflow.operators.frames import literal_rows, empty_dataframe
from newsflow.operators.leakage import is_training, compute_per_trial_sums
from newsflow.scratch import materialize

_WEIGHTS_SCHEMA = "w_bias double, w_positive double, w_negative double"
_FIT_SCHEMA = f"trial int, penalty double, train_rows bigint, train_positive bigint, {_WEIGHTS_SCHEMA}"
_BACKTEST_SCHEMA = f"month_start date, train_rows bigint, test_rows bigint, {_WEIGHTS_SCHEMA}, accuracy double, baseline_accuracy double"


def evaluate_holdout(sums: DataFrame) -> DataFrame:
    """Fit on the training rows of ``compute_holdout_sums`` and return the confusion matrix and metrics per split."""
    sums = materialize(sums.withColumn("trial", lit(0)))
    scored = _with_scores(sums, fit_logistic(sums.filter(is_training())))
    actual = col("actual_label") == 1
    predicted = col("score") >= 0
    confusion_counts = scored.groupBy("split").agg(
        count("*").alias("articles"),
        count_if(actual).alias("actual_positive"),
        *(first(name).alias(name) for name in Weights._fields),
        count_if(predicted & actual).alias("tp"),
        count_if(predicted & ~actual).alias("fp"),
        count_if(~predicted & ~actual).alias("tn"),
        count_if(~predicted & actual).alias("fn"),
    )

    # With binning disabled, the evaluator runs a distributed sort of the distinct scores and the AUC is exact.
    auc_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="actual_label", numBins=0
    )
    split_metrics = [row.asDict() for row in confusion_counts.collect()]
    for metrics in split_metrics:
        if 0 < metrics["actual_positive"] < metrics["articles"]:
            metrics["auc"] = auc_evaluator.evaluate(
                scored.filter(col("split") == metrics["split"])
            )

    tp, fp, tn, fn = map(col, ("tp", "fp", "tn", "fn"))
    return literal_rows(
        sums.sparkSession,
        split_metrics,
        f"{confusion_counts.schema.toDDL()}, auc double",
    ).select(
        *confusion_counts.columns,
        ((tp + tn) / col("articles")).alias("accuracy"),
        try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
        "auc",
    )


def prediction_quality(predictions: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Evaluate the output of ``SentimentModel.predict`` against ``actual_label`` for each group."""
    actual = col("actual_label")
    probability = col("probability")
    return predictions.groupBy(*group_cols).agg(
        count("*").alias("articles"),
        avg(actual).alias("positive_share"),
        avg(probability).alias("mean_probability"),
        avg((col("predicted_label") == actual).cast("int")).alias("accuracy"),
        avg((probability - actual) ** 2).alias("brier"),
    )


def calibration(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute ``prediction_quality`` per probability bin.

    For a well-calibrated model, ``positive_share`` matches ``mean_probability``.
    """
    bin_start = least(floor(col("probability") * n_bins), lit(n_bins - 1)) / n_bins
    return prediction_quality(predictions, bin_start.alias("probability_from"))


def cross_validate(
    training: DataFrame,
    penalty_exponents: Sequence[int] = (-6, -4, -2),
    n_folds: int = 3,
) -> DataFrame:
    """Return the Brier score per fold for each penalty ``10^penalty_exp``, flagging the best penalty as ``chosen``.

    Word counts are recomputed without the validation fold to avoid label leakage. Ties are broken in favor of the
    largest penalty.
    """
    fold_id = pmod("article_id", lit(n_folds))
    sums = materialize(
        compute_per_trial_sums(
            training, fold_id, range(n_folds), lambda fold, held_out: fold != held_out
        )
    )
    fits = fit_logistic(
        sums.filter("fitting"), [10.0**exponent for exponent in penalty_exponents]
    )
    fold_metrics = (
        _with_scores(sums.filter(~col("fitting")), fits)
        .groupBy(
            F.round(log10("penalty")).cast("int").alias("penalty_exp"),
            col("trial").alias("fold"),
        )
        .agg(
            count("*").alias("validation_rows"),
            avg((sigmoid(col("score")) - col("actual_label")) ** 2).alias("brier"),
        )
    )
    results = [row.asDict() for row in fold_metrics.collect()]

    def mean_brier(exponent: int) -> float:
        return fmean(row["brier"] for row in results if row["penalty_exp"] == exponent)

    best_exponent = min(
        sorted({row["penalty_exp"] for row in results}, reverse=True),
        key=mean_brier,
        default=None,
    )
    results_df = literal_rows(
        training.sparkSession, results, fold_metrics.schema.toDDL()
    )
    return results_df.withColumn("chosen", col("penalty_exp") == best_exponent)


def backtest_monthly(corpus: DataFrame) -> DataFrame:
    """Run an expanding-window backtest: for each month, fit counts and model on earlier data and test on that month."""
    month = unix_date(month_start(utc_day(col("landed_at"))))
    months = sorted(row[0] for row in corpus.select(month).distinct().collect())
    if len(months) < 2:
        return empty_dataframe(corpus.sparkSession, _BACKTEST_SCHEMA)
    sums = materialize(
        compute_per_trial_sums(
            corpus,
            month,
            months[1:],
            lambda row_month, test_month: when(
                row_month <= test_month, row_month < test_month
            ),
        )
    )

    def accuracy(predicted: Column) -> Column:
        return count_if(predicted.cast("int") == col("actual_label")) / count("*")

    return (
        _with_scores(sums.filter(~col("fitting")), fit_logistic(sums.filter("fitting")))
        .groupBy(date_from_unix_date("trial").alias("month_start"), "train_rows")
        .agg(
            count("*").alias("test_rows"),
            *(first(name).alias(name) for name in Weights._fields),
            accuracy(col("score") >= 0).alias("accuracy"),
            accuracy(2 * col("train_positive") >= col("train_rows")).alias(
                "baseline_accuracy"
            ),
        )
    )


def _with_scores(sums: DataFrame, fits: list[FitResult]) -> DataFrame:
    """Join each row to every model fitted for its trial, adding the model's columns and its linear ``score``."""
    fit_rows = [{**vars(fit), **fit.weights._asdict()} for fit in fits]
    # One row per trial and penalty.
    fits_df = broadcast(literal_rows(sums.sparkSession, fit_rows, _FIT_SCHEMA))
    return sums.join(fits_df, "trial").withColumn("score", linear_score())
