"""Output tables, in any format that Spark can write."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from newsflow.filesystem import Location
from newsflow.scratch import PARQUET_CODEC
from newsflow.session import session_settings

_FILE_FORMATS = ("parquet", "orc", "json", "avro")

_FORMAT_DEFAULTS = {
    "parquet": {"compression": PARQUET_CODEC},
    # The default JSON format truncates timestamps to milliseconds.
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
}


@dataclass(frozen=True)
class Table:
    """A file-based table, a connector table (e.g. in a warehouse), or a Spark catalog table.

    ``target`` is the path or table name. ``options`` are passed through to the reader and writer, for
    example to set a warehouse connector's staging bucket.
    """

    target: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    in_catalog: bool = False

    def create(self, df: DataFrame) -> DataFrame:
        """Write a new table and read it back. Fails if the table already exists."""
        self._save(self._writer(df).mode("errorifexists"))
        return self.read(df.sparkSession, df.schema.toDDL())

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append rows, creating the table if it doesn't exist."""
        self._save(self._writer(df, partition_by).mode("append"))

    def replace_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Overwrite the partitions present in ``df`` (file-based tables only).

        Existing data stays readable until the commit.
        """
        if self.in_catalog or self.format not in _FILE_FORMATS:
            raise ValueError(
                f"Partitions can be replaced only in a folder of {', '.join(_FILE_FORMATS)} files."
            )
        writer = self._writer(df, partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        self._save(writer.mode("overwrite"))

    def check_dated(self, spark: SparkSession, schema: str, date_col: str) -> None:
        """Validate that ``replace_date`` can write rows of ``schema`` to the target, partitioned by ``date_col``."""
        if self.in_catalog:
            namespace = self.target.rpartition(".")[0]
            if namespace and not spark.catalog.databaseExists(namespace):
                raise ValueError(f"The catalog has no database {namespace}.")
            if self.exists(spark):
                expected = dict.fromkeys(StructType.fromDDL(schema).names, False) | {
                    date_col: True
                }
                if {
                    column.name: column.isPartition
                    for column in spark.catalog.listColumns(self.target)
                } != expected:
                    raise ValueError(
                        f"{self.target} must have {', '.join(expected)}, partitioned by the last."
                    )
        elif self.format not in _FILE_FORMATS:
            raise ValueError(
                f"A date can be replaced only in a catalog table, or in {', '.join(_FILE_FORMATS)} files."
            )
        elif not all(
            name.startswith((f"{date_col}=", "_", "."))
            for name in Location(spark, self.target).children()
        ):
            raise ValueError(
                f"{self.target} holds files that aren't partitioned by {date_col}."
            )

    def replace_date(self, df: DataFrame, date_col: str, day: date) -> None:
        """Overwrite the ``date_col=day`` partition with ``df``, even if it is empty. Creates the table if needed.

        Other partitions are unchanged. In a file-based table, the old rows stay readable until the commit.
        """
        spark = df.sparkSession
        dated_df = df.withColumn(date_col, lit(day))
        if self.in_catalog:
            self._save(self._writer(dated_df.limit(0), [date_col]).mode("ignore"))
            query = f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION (`{date_col}` = '{day}') BY NAME TABLE {{rows}}"
            with session_settings(
                spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
            ):
                spark.sql(query, {"name": self.target}, rows=df)
            return
        partition_path = f"{self.target}/{date_col}={day}"
        old_files = set(Location(spark, partition_path).children("part-*"))
        self.replace_partitions(dated_df, [date_col])
        # Dynamic overwrite skips partitions with no new rows, so clear any stale files explicitly.
        if old_files.intersection(Location(spark, partition_path).children("part-*")):
            self._writer(df.limit(0)).mode("overwrite").save(partition_path)

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the catalog table or path exists."""
        return (
            spark.catalog.tableExists(self.target)
            if self.in_catalog
            else Location(spark, self.target).exists()
        )

    def read_input(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read an externally written table. Raises on missing columns, which ``read`` would fill with nulls."""
        reader = spark.read.format(self.format).options(**self.all_options)
        columns = {
            name.lower()
            for name in (reader.table if self.in_catalog else reader.load)(
                self.target
            ).columns
        }
        if missing := [
            name for name in StructType.fromDDL(schema).names if name not in columns
        ]:
            raise ValueError(f"{self.target} lacks the columns {', '.join(missing)}.")
        return self.read(spark, schema)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the columns declared in ``schema``, in schema order."""
        parsed_schema = StructType.fromDDL(schema)
        reader = spark.read.format(self.format).options(**self.all_options)
        if self.in_catalog:
            return reader.table(self.target).select(*parsed_schema.names)
        if self.format in _FILE_FORMATS:
            reader = reader.schema(parsed_schema)
        return reader.load(self.target).select(*parsed_schema.names)

    @property
    def all_options(self) -> dict[str, str]:
        return {**_FORMAT_DEFAULTS.get(self.format, {}), **self.options}

    def _writer(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrameWriter:
        writer = df.write.format(self.format).options(**self.all_options)
        return writer.partitionBy(*partition_by) if partition_by else writer

    def _save(self, writer: DataFrameWriter) -> None:
        if self.in_catalog:
            writer.saveAsTable(self.target)
        else:
            writer.save(self.target)
