"""Versioned sentiment model registry with champion/challenger promotion."""

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from newsflow.functions.basic import to_exact_decimal
from newsflow.models.sentiment import SentimentModel
from newsflow.operators.frames import literal_rows
from newsflow.sources.versioned import VersionedTable

_REGISTRY_SCHEMA = (
    "version int, folder string, trial_rows bigint, brier double, serving boolean"
)
_REPORT_SCHEMA = (
    "version int, train_rows bigint, trial_rows bigint, w_bias double, w_positive double, w_negative double, "
    "brier double, serving boolean"
)


class ModelStore:
    """Stores each model version and its word counts in a directory, with a registry that tracks the serving version.

    A version becomes visible only once it is registered, in the same commit as any change of the serving model. A
    failed training run therefore leaves the registry unchanged and can be retried with the same version number.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._register = VersionedTable(
            spark, f"{path}/register", _REGISTRY_SCHEMA, ["version"]
        )

    def challenge(
        self, train_df: DataFrame, validation_df: DataFrame, version: int | None = None
    ) -> bool:
        """Train a version (the next by default) and promote it if its validation Brier score beats the champion's.

        Both inputs are ``labelled_words`` rows. The first model is always promoted; later ones never are if
        ``validation_df`` is empty. Returns False and registers no version if ``train_df`` lacks either class.
        """
        version = (
            (self._register.last_version() or 0) + 1 if version is None else version
        )
        folder = f"version-{version}-{uuid.uuid4().hex}"
        if SentimentModel.train(train_df, f"{self._path}/{folder}") is None:
            return False
        champion_rows = (
            self._register.read(before=version)
            .filter("serving")
            .select("version", "folder")
            .collect()
        )
        entries = [
            self._tried(*candidate, validation_df)
            for candidate in (*champion_rows, (version, folder))
        ]
        min(entries, key=lambda entry: entry["brier"] or 0)["serving"] = True
        self._register.commit(
            version, literal_rows(self._spark, entries, _REGISTRY_SCHEMA)
        )
        return True

    def serving(self) -> SentimentModel:
        entry = self._register.read().filter("serving").first()
        if entry is None:
            raise FileNotFoundError(f"No model serves in {self._path}.")
        return self._load(entry.folder)

    def report(self) -> DataFrame:
        """Return each version's persisted weights and the Brier score from its most recent evaluation."""

        def build_report_row(entry: Row) -> dict:
            return self._load(entry.folder).summary.first().asDict() | entry.asDict()

        return literal_rows(
            self._spark,
            list(map(build_report_row, self._register.read().collect())),
            _REPORT_SCHEMA,
        )

    def _tried(self, version: int, folder: str, validation_df: DataFrame) -> dict:
        predictions = self._load(folder).predict(
            validation_df.select("article_id", "actual_label", "words")
        )
        # Sum as exact decimals so that identical models get identical scores.
        squared_error = F.sum(
            to_exact_decimal((col("probability") - col("actual_label")) ** 2)
        )
        n_rows, brier = predictions.agg(
            count("*"), try_divide(squared_error.cast("double"), count("*"))
        ).first()
        return {
            "version": version,
            "folder": folder,
            "trial_rows": n_rows,
            "brier": brier,
            "serving": False,
        }

    def _load(self, folder: str) -> SentimentModel:
        return SentimentModel.load(self._spark, f"{self._path}/{folder}")
