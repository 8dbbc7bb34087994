"""Training and batch scoring jobs for the sentiment model."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from newsflow.models.sentiment import SentimentModel
from newsflow.models.store import ModelStore
from newsflow.operators.leakage import labelled_words
from newsflow.operators.words import get_articles_with_words
from newsflow.resources import LanguageResources
from newsflow.scratch import materialize, scratch_scope
from newsflow.sources.table import Table


@scratch_scope()
def train_on_history(
    articles: DataFrame, resources: LanguageResources, until: datetime, path: str
) -> SentimentModel | None:
    """Train on articles landed before ``until`` and save the model to ``path``. Return None if a class is missing."""
    return SentimentModel.train(
        labelled_words(articles.filter(col("landed_at") < until), resources), path
    )


@scratch_scope()
def retrain_model(
    articles: DataFrame,
    resources: LanguageResources,
    store: ModelStore,
    until: datetime,
    trial_from: datetime | None = None,
    version: int | None = None,
) -> bool:
    """Train a challenger on articles landed before ``until`` and compare it with the serving model.

    Both are evaluated on articles landed at or after ``trial_from``, which defaults to ``until``. Returns whether a
    new version was created, even if it wasn't promoted.
    """
    trial_from = trial_from or until
    landed_at = col("landed_at")
    if trial_from < until:
        raise ValueError("The trial can't begin before the training period has ended.")
    corpus = labelled_words(
        articles.filter((landed_at < until) | (landed_at >= trial_from)), resources
    )
    return store.challenge(
        corpus.filter(landed_at < until),
        corpus.filter(landed_at >= trial_from),
        version,
    )


@scratch_scope()
def predict_corpus(
    articles: DataFrame,
    resources: LanguageResources,
    model: SentimentModel,
    target: Table,
) -> None:
    """Score every article that has at least one word and append the predictions to ``target``."""
    target.append(
        model.predict(
            materialize(
                get_articles_with_words(articles, resources).select(
                    "article_id", "words"
                )
            )
        )
    )
