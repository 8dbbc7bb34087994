"""Upserts and deletes on plain Parquet, for clusters without a table format that supports ``MERGE``."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import DateType, StructType, TimestampType

from newsflow.filesystem import Location
from newsflow.operators.frames import empty_dataframe
from newsflow.operators.joins import join_null_safe
from newsflow.sources.version_folders import VersionFolder, VersionFolders

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Above this many distinct values of the first key, scans use a range filter instead of an IN list.
_MAX_LISTED_VALUES = 200

# Collect dates and timestamps as numbers, since Python's datetime types only support years 1 to 9999.
_NUMERIC_CONVERTERS = {
    DateType(): (unix_date, date_from_unix_date),
    TimestampType(): (unix_micros, timestamp_micros),
}


class VersionedTable:
    """A merge-on-read table with unique ``keys``. Each commit writes its changes to a new version folder.

    Interrupted commits are never visible to readers. A job that computes version n from ``read(before=n)`` is
    idempotent, so it can be rerun without double counting.

    When the table would exceed ``max_folders`` folders, a commit compacts the small, recent ones into its own.
    A large folder is rewritten only once the newer changes reach its size, so write cost scales with the size of
    the updates rather than the table. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_folders: int = 16,
    ):
        self._spark = spark
        self._schema = schema
        self._max_folders = max_folders
        self._folders = VersionFolders(spark, path)
        self._fields = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.columns = self._fields.names
        self._values = [name for name in self.columns if name not in self.keys]

    def last_version(self, before: int | None = None) -> int | None:
        latest = self._folders.newest(before)
        return latest.version if latest else None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally before a given version."""
        return self._resolve(self._folders.current(before), lambda df: df)

    def part(
        self, key_filter: Callable[[DataFrame], DataFrame], before: int
    ) -> DataFrame:
        """Return ``key_filter(read(before))``, filtering before any shuffle. The filter must use only key columns."""
        return self._resolve(self._folders.current(before), key_filter)

    def matching(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the rows of ``read(before)`` that match ``keys_df``, whose columns must be the leading keys.

        Files are sorted by key, and compacted folders are range-partitioned by key. The scan can therefore use
        Parquet statistics on the first key to skip irrelevant data, such as days that aren't in the batch.
        """
        folders = self._folders.current(before)
        predicate = self._first_key_filter(keys_df) if folders else None

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return join_null_safe(
                df.filter(predicate), keys_df.distinct(), keys_df.columns, "left_semi"
            )

        return self._resolve(folders, filter_by_keys)

    def added(self, deltas: DataFrame, before: int) -> DataFrame:
        """Return the stored totals plus ``deltas`` for the affected keys. ``deltas`` must have one row per key."""
        if self.last_version(before) is None:
            return deltas.select(*self.columns)
        existing_df = self.matching(deltas.select(*self.keys), before)
        totals = (F.sum(name).alias(name) for name in self._values)
        return (
            existing_df.unionByName(deltas.select(*self.columns))
            .groupBy(*self.keys)
            .agg(*totals)
        )

    def upsert(self, df: DataFrame) -> None:
        """Commit ``df`` as the next version."""
        last_version = self.last_version()
        self.commit(0 if last_version is None else last_version + 1, df)

    def commit(
        self, version: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` as ``version``, deleting keys that are in ``replacing`` but not in ``df``."""
        if version < self._reached:
            raise ValueError(
                f"Version {version} is in the past; it must be at least {self._reached}."
            )
        folders = self._folders.current(before=version)
        changes = self._stamp(df, version, deleted=False)
        if folders and replacing is not None:
            tombstones = replacing.select(
                *self.keys, *(lit(None).alias(name) for name in self._values)
            )
            changes = changes.unionByName(
                self._stamp(tombstones, version, deleted=True)
            )

        to_compact = self._worth_absorbing(folders)
        retained = folders[len(to_compact) :]
        if to_compact:
            changes = self._net(
                changes.unionByName(self._scan(to_compact))
            ).repartitionByRange(*self.keys)
        if not retained:
            changes = changes.filter(~col("_deleted"))

        path = self._folders.new_path(
            version, on_top_of=retained[0] if retained else None
        )
        changes.sortWithinPartitions(*self.keys).write.options(
            **_SUCCESS_MARKER_OPTIONS
        ).parquet(path)
        self._reached = version

    @cached_property
    def _reached(self) -> int:
        """The last committed version. Earlier versions can't be rewritten because later ones depend on them."""
        return self.last_version() or 0

    def _stamp(self, df: DataFrame, version: int, deleted: bool) -> DataFrame:
        """Cast to the schema and add ``_rank`` and ``_deleted``. Within a version, upserts rank above tombstones."""
        typed_cols = (col(field.name).cast(field.dataType) for field in self._fields)
        rank = lit(2 * version + (not deleted)).cast("bigint")
        return df.select(
            *typed_cols, rank.alias("_rank"), lit(deleted).alias("_deleted")
        )

    def _net(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key."""
        latest = max_by(struct(*self._values, "_rank", "_deleted"), "_rank")
        return (
            changes.groupBy(*self.keys)
            .agg(latest.alias("_last"))
            .select(*self.keys, "_last.*")
        )

    def _resolve(
        self, folders: list[VersionFolder], key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge newer changes onto the base folder, which holds most of the data and is never aggregated."""
        if not folders:
            return empty_dataframe(self._spark, self._schema)
        *change_folders, base_folder = folders
        base_df = key_filter(self._scan([base_folder])).select(*self.columns)
        if not change_folders:
            return base_df
        changes = key_filter(self._scan(change_folders))
        unchanged_df = join_null_safe(
            base_df, changes.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            self._net(changes).filter(~col("_deleted")).select(*self.columns)
        )

    def _first_key_filter(self, keys_df: DataFrame) -> Column:
        key = col(self.keys[0])
        encode, decode = _NUMERIC_CONVERTERS.get(
            self._fields[self.keys[0]].dataType, (lit, lit)
        )
        values_df = keys_df.select(encode(key).alias("value")).dropna()
        values = [
            row.value for row in values_df.distinct().take(_MAX_LISTED_VALUES + 1)
        ]
        if len(values) <= _MAX_LISTED_VALUES:
            return key.isNull() | key.isin([decode(lit(value)) for value in values])
        bounds = values_df.agg(F.min("value"), F.max("value")).first()
        return key.isNull() | key.between(*(decode(lit(bound)) for bound in bounds))

    def _worth_absorbing(self, folders: list[VersionFolder]) -> list[VersionFolder]:
        """Select folders to compact, from the newest to the oldest that is no larger than all newer ones combined."""
        if len(folders) < self._max_folders:
            return []
        sizes = [Location(self._spark, folder.path).size() for folder in folders]
        oldest_index = max(
            (index for index, size in enumerate(sizes) if size <= sum(sizes[:index])),
            default=0,
        )
        return folders[: oldest_index + 1]

    def _scan(self, folders: list[VersionFolder]) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._schema}, _rank bigint, _deleted boolean"
        )
        return reader.parquet(*(folder.path for folder in folders))
