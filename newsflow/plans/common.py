"""Shared parameters and scratch storage helpers for the predefined queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.times import utc_day
from newsflow.scratch import create_scratch_folder
from newsflow.sources.table import Table
from newsflow.streaming.runner import StreamRun

# Train/test cutoff: articles that landed before this time are training data; the rest are test data.
TEST_START_TIME = datetime(2024, 4, 1, tzinfo=UTC)


def new_path(spark: SparkSession, name: str) -> str:
    """Return a path in the shared scratch folder that does not exist yet."""
    return f"{create_scratch_folder(spark, name)}/{name}"


def create_scratch_table(spark: SparkSession, name: str) -> Table:
    return Table(new_path(spark, name))


def create_initial_run(spark: SparkSession) -> StreamRun:
    """Configure a stream run that starts from a new checkpoint, processes all available input and stops."""
    return StreamRun(new_path(spark, "checkpoint"))


def get_latest_date(df: DataFrame, time_column: str) -> date | None:
    """Return the UTC date of the latest timestamp in ``time_column``, or None if ``df`` is empty."""
    return df.agg(utc_day(F.max(time_column))).first()[0]
