"""Tests for keyed upserts into versioned Parquet tables."""

import random
import shutil
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from newsflow.sources.version_folders import VersionFolders
from newsflow.sources.versioned import VersionedTable
from tests.comparison import collect_column, collect_rows
from tests.samples import make_df

SCHEMA = "key string, total bigint"


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, f"{tmp_path}/table", SCHEMA, ["key"], max_folders=3)


@pytest.fixture
def rows(spark):
    return lambda totals: make_df(
        spark, [{"key": k, "total": v} for k, v in totals.items()], SCHEMA
    ).coalesce(1)


def as_dict(df) -> dict:
    records = collect_rows(df)
    assert len({row["key"] for row in records}) == len(records)
    return {row["key"]: row["total"] for row in records}


def test_table_matches_reference_dict_after_deleting_superseded_folders(
    spark, table, rows, tmp_path
):
    keys, rng, expected = [None, "", *"abcdef"], random.Random(1), {}
    for version in [0, 1, 2, 3, 4, 7, 8, 9, 10]:
        upserts, deletes = dict.fromkeys(rng.sample(keys, 3), version), dict.fromkeys(
            rng.sample(keys, 2), 0
        )
        previous, expected = (
            expected,
            {k: v for k, v in expected.items() if k not in deletes} | upserts,
        )
        table.commit(version, rows(upserts), replacing=rows(deletes))
        for folder in VersionFolders(spark, f"{tmp_path}/table").superseded():
            shutil.rmtree(folder.path)
        assert as_dict(table.read()) == expected
        assert as_dict(table.read(before=version)) == previous


def test_compacting_small_updates_does_not_rewrite_large_folder(table, rows):
    table.commit(0, rows({str(number): number for number in range(20_000)}))
    for version in range(1, 8):
        table.commit(version, rows({"1": -version}))
    files = table.read().inputFiles()
    assert len(files) <= 3 and any("v0000000000-" in name for name in files)


def test_replayed_commit_is_idempotent(table, rows):
    table.commit(0, rows({"a": 1, "b": 1}))
    for _ in range(2):
        table.commit(1, table.added(rows({"a": 5, None: 2}), before=1))
    assert as_dict(table.read()) == {"a": 6, "b": 1, None: 2}


def test_commit_rejects_older_version(spark, table, rows, tmp_path):
    table.commit(0, rows({"a": 1}))
    table.commit(1, rows({"b": 1}))
    for writer in (table, VersionedTable(spark, f"{tmp_path}/table", SCHEMA, ["key"])):
        with pytest.raises(ValueError, match="at least 1"):
            writer.commit(0, rows({"c": 1}))


def test_failed_commit_leaves_table_unchanged(table, rows):
    table.commit(0, rows({"a": 1}))
    failing_df = table.read().withColumn("total", raise_error(col("key")))
    with pytest.raises(PySparkException):
        table.commit(1, failing_df)
    assert (table.last_version(), as_dict(table.read())) == (0, {"a": 1})
    table.commit(1, rows({"a": 2}))
    assert as_dict(table.read()) == {"a": 2}


def test_read_raises_on_missing_version(table, rows, tmp_path):
    for version in range(3):
        table.commit(version, rows({str(version): 1}))
    (marker,) = tmp_path.glob("table/v0000000001-*/_SUCCESS")
    marker.unlink()
    with pytest.raises(FileNotFoundError, match="version 1"):
        table.read()


@pytest.mark.parametrize("wanted", [4, 300])
def test_matching_handles_ambiguous_dst_timestamps(spark, tmp_path, wanted):
    schema = "hour timestamp, n int"
    before_dst_end = datetime(2023, 11, 5, 3, tzinfo=UTC)
    hours_df = make_df(
        spark,
        [{"hour": before_dst_end + timedelta(hours=n), "n": n} for n in range(400)],
        schema,
    )
    table = VersionedTable(spark, str(tmp_path), schema, ["hour"])
    table.commit(0, hours_df)
    matched_df = table.matching(
        hours_df.filter(col("n") < wanted).select("hour"), before=1
    )
    assert collect_column(matched_df, "n", "n") == list(range(wanted))
