"""Reader for a bucket or folder with one JSON file per article.

Spark's file sources hold the whole listing in one process, and skip empty files and names that start with ``_`` or
``.``. This reader keeps the listing in a DataFrame, and both lists and fetches files in tasks. The tasks use Arrow
file systems, which take their credentials from the executors' environment.
"""

import math
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_validate_utf8

from newsflow.filesystem import Location
from newsflow.functions.articles import OBJECT_SUFFIX
from newsflow.operators.frames import literal_rows
from newsflow.operators.objects import select_files
from newsflow.scratch import materialize
from newsflow.sources import storage

cloudpickle.register_pickle_by_value(storage)

_FILES_PER_TASK = 20_000


def read_bucket(
    spark: SparkSession,
    root: str,
    prefix: str = "",
    suffix: str = OBJECT_SUFFIX,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Read every file under ``root`` whose name matches ``prefix`` and ``suffix``, as ``schemas.BUCKET_OBJECT``.

    Content that isn't valid UTF-8 becomes null. Each folder is listed by a single task, so for very large folders
    pass the storage service's ``inventory`` instead: a table with one row per ``object_name``.
    """
    location = Location(spark, root)
    if not location.exists():
        raise FileNotFoundError(f"There is no bucket or folder at {root}.")
    listing = (
        list_bucket(spark, root, prefix)
        if inventory is None
        else inventory.select("object_name")
    )
    matching_files = select_files(listing, prefix, suffix)
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(matching_files.count() / _FILES_PER_TASK),
    )
    fetch = partial(storage.fetch_files, location.qualified())
    files = matching_files.repartition(n_tasks).mapInArrow(
        fetch, "object_name string, updated_at timestamp, content binary"
    )
    return files.withColumn("content", try_validate_utf8(col("content").cast("string")))


def list_bucket(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List the ``object_name`` of every file matching ``prefix``. Folders at the same depth are listed in parallel."""
    list_folders = partial(storage.list_folders, Location(spark, root).qualified())
    folders = literal_rows(
        spark, [{"object_name": prefix[: prefix.rfind("/") + 1]}], "object_name string"
    )
    files = []
    while not files or not folders.isEmpty():
        entries = folders.mapInArrow(
            list_folders, "object_name string, is_folder boolean"
        )
        matching_entries = materialize(
            entries.filter(col("object_name").startswith(prefix))
        )
        files.append(matching_entries.filter(~col("is_folder")).select("object_name"))
        folders = matching_entries.filter("is_folder").repartition(
            spark.sparkContext.defaultParallelism
        )
    return reduce(DataFrame.unionByName, files)
