"""Helpers for batch and streaming Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from newsflow.filesystem import Location

# By default Spark skips files a week older than the newest one. Raise the limit so late files are never dropped.
_UNLIMITED_FILE_AGE = "36500d"


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would leave at least half of them idle. Larger scans are unchanged."""
    return _repartition_if_scan_small(scan, scan)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a growing folder of Parquet files, or a single file, as a stream."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = Location(spark, path)
    if not location.is_file():
        return reader.parquet(path)
    # The file source requires a folder or a glob, so use a glob that matches only this file.
    folder, name = location.qualified().rsplit("/", 1)
    return _repartition_if_scan_small(
        reader.parquet(f"{folder}/{{{name}}}"), spark.read.schema(schema).parquet(path)
    )


def _repartition_if_scan_small(df: DataFrame, scan: DataFrame) -> DataFrame:
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * scan.rdd.getNumPartitions() <= parallelism
        else df
    )
