"""Intermediate tables in the cluster's shared checkpoint folder.

Results reused by several steps are materialized there once. Unlike a cache, such a table survives executor loss,
truncates the lineage of iterative jobs, and lets each reader prune columns.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from newsflow.filesystem import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Text and word columns are about a third smaller than with Spark's default codec.
PARQUET_CODEC = "zstd"


class _ScratchFolder(Location):
    """A newly created, uniquely named folder. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.uri = f"{shared_folder(spark)}/newsflow-{purpose}-{uuid.uuid4().hex}"
        super().__init__(spark, self.uri)
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


_current_scope: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsflow-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = _ScratchFolder(spark, purpose)
    scope = _current_scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a block's scratch folders on exit. The block, such as a micro-batch, should end by writing its output."""
    folders: list[_ScratchFolder] = []
    token = _current_scope.set(folders)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back, so that it is computed only once."""
    spark = df.sparkSession
    path = create_scratch_folder(spark, "table")
    df.write.mode("append").parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(df.schema).parquet(path)
