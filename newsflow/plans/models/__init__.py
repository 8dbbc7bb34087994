"""Plans for model training, scoring and evaluation. The train/test split is at ``TEST_START_TIME``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from newsflow.functions.articles import distinct_categories
from newsflow.functions.times import utc_day, week_start
from newsflow.jobs.models import retrain_model, train_on_history
from newsflow.models import bayes, validation
from newsflow.models.categories import predict_categories
from newsflow.models.propagation import expand_lexicon
from newsflow.models.sentiment import SUMMARY_SCHEMA, SentimentModel
from newsflow.models.store import ModelStore
from newsflow.models.themes import theme_summary
from newsflow.models.word_weights import predict_from_words, train_word_model
from newsflow.operators.frames import empty_dataframe
from newsflow.operators.leakage import (
    compute_holdout_sums,
    is_training,
    labelled_words,
    split_by_time,
    compute_training_counts,
)
from newsflow.plans.common import TEST_START_TIME, new_path, create_scratch_table
from newsflow.plans.data_folder import DataFolder
from newsflow.scratch import materialize

_PREDICTIONS_SCHEMA = (
    "article_id bigint, split string, positive_freq bigint, negative_freq bigint, actual_label int, "
    "probability double, predicted_label int"
)
_WORD_PREDICTIONS_SCHEMA = (
    "article_id bigint, probability double, predicted_label int, actual_label int"
)


def sentiment_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the sentiment model, and return the reloaded model's weights and loss."""
    data = DataFolder(spark, data_dir)
    model = train_on_history(
        data.articles(), data.resources, TEST_START_TIME, new_path(spark, "model")
    )
    return model.summary if model else empty_dataframe(spark, SUMMARY_SCHEMA)


def sentiment_model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full corpus with the saved model, write the predictions to a table and read them back."""
    dataset = _load_train_test_split(spark, data_dir)
    model = SentimentModel.train(
        dataset.filter(is_training()), new_path(spark, "model")
    )
    if model is None:
        return empty_dataframe(spark, _PREDICTIONS_SCHEMA)
    output = create_scratch_table(spark, "predictions")
    output.append(
        model.predict(dataset.select("article_id", "split", "actual_label", "words"))
    )
    return output.read(spark, _PREDICTIONS_SCHEMA)


def sentiment_model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, F1 and AUC on the training and holdout sets."""
    dataset = _load_train_test_split(spark, data_dir)
    return validation.evaluate_holdout(
        compute_holdout_sums(dataset, materialize(compute_training_counts(dataset)))
    )


def sentiment_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed positive rates on the holdout set."""
    return validation.calibration(_predict_holdout(spark, data_dir))


def sentiment_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdout performance by week and language to show when the model needs retraining."""
    week = week_start(utc_day(col("landed_at"))).alias("week_start")
    return validation.prediction_quality(
        _predict_holdout(spark, data_dir), week, "language"
    )


def sentiment_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the regularization strength with three-fold cross-validation on the training set."""
    data = DataFolder(spark, data_dir)
    training_articles = split_by_time(data.articles(), TEST_START_TIME).filter(
        is_training()
    )
    return validation.cross_validate(labelled_words(training_articles, data.resources))


def sentiment_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining, evaluating each model on the following month."""
    return validation.backtest_monthly(DataFolder(spark, data_dir).labelled_words())


def landing_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train two versions on landed data with cutoffs two weeks apart, and serve the best on the latest articles."""
    data = DataFolder(spark, data_dir)
    store = ModelStore(spark, new_path(spark, "models"))
    corpus = materialize(data.landed().corpus(spark))
    cutoffs = (TEST_START_TIME, TEST_START_TIME + timedelta(weeks=2))
    for version, cutoff in enumerate(cutoffs, start=1):
        retrain_model(
            corpus,
            data.resources,
            store,
            cutoff,
            trial_from=cutoffs[-1],
            version=version,
        )
    return store.report()


def naive_bayes_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the holdout set with naive Bayes, using the training word counts."""
    return bayes.classify_holdout(_load_train_test_split(spark, data_dir))


def word_model_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a bag-of-words classifier, and score the holdout set."""
    dataset = _load_train_test_split(spark, data_dir)
    model = train_word_model(
        dataset.filter(is_training()), new_path(spark, "word_model")
    )
    if model is None:
        return empty_dataframe(spark, _WORD_PREDICTIONS_SCHEMA)
    predictions = predict_from_words(model, dataset.filter(~is_training()))
    return predictions.select(
        "article_id", "probability", "predicted_label", "actual_label"
    )


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each holdout (``test``) and ``untagged`` article."""
    tokenized = split_by_time(
        DataFolder(spark, data_dir).worded(), TEST_START_TIME
    ).withColumn("tags", distinct_categories())
    split = when(size("tags") > 0, col("split")).otherwise("untagged").alias("split")
    articles = materialize(tokenized.select("article_id", split, "tags", "words"))
    return predict_categories(
        articles.filter(is_training()), articles.filter(~is_training()).drop("tags")
    )


def lexicon_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest polarities for words missing from the lexicon."""
    data = DataFolder(spark, data_dir)
    return expand_lexicon(data.worded(keep_empty=False), data.resources)


def unscored_article_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels for articles with no lexicon matches."""
    return bayes.relabel_unscored(
        DataFolder(spark, data_dir).analyzed(keep_empty=False)
    )


def theme_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from the articles' words and report each theme's top words and sentiment."""
    return theme_summary(DataFolder(spark, data_dir).analyzed(keep_empty=False))


def _load_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_by_time(DataFolder(spark, data_dir).labelled_words(), TEST_START_TIME)


def _predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    model = train_on_history(
        data.articles(), data.resources, TEST_START_TIME, new_path(spark, "model")
    )
    if model is None:
        return empty_dataframe(
            spark, f"landed_at timestamp, language string, {_PREDICTIONS_SCHEMA}"
        )
    holdout = split_by_time(data.analyzed(), TEST_START_TIME).filter(~is_training())
    return model.predict(
        materialize(
            holdout.select(
                "article_id", "landed_at", "language", "actual_label", "words"
            )
        )
    )
