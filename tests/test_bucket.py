"""Tests for reading a bucket with one JSON file per article. The malformed files are synthetic."""

import json

import pytest

from newsflow import schemas
from newsflow.operators.objects import scan_articles, scan_inferred
from newsflow.plans.data_folder import DataFolder
from newsflow.scratch import materialize
from newsflow.sources.bucket import read_bucket
from tests.comparison import assert_same_rows, collect_column, collect_rows
from tests.samples import PUBLISHED_AT, article, make_bucket_object, make_df

PREFIX = "landing/wire-"


def test_filters_files_by_literal_prefix_and_suffix(spark, tmp_path):
    content = json.dumps(article("a")).encode()
    files = {
        f"{PREFIX}{PUBLISHED_AT}_a.json": content,
        f"{PREFIX}old/10:00+02:00 50%.json": content,
        f"{PREFIX}cut.json": content[:20],
        f"{PREFIX}latin.json": b'{"title": "\xe9"}',
        f"{PREFIX}empty.json": b"",
        f"{PREFIX}sub/_b.json": content,
        f"{PREFIX}sub/_x/.c.json": content,
        f"{PREFIX}upload.json.part": content,
        f"{PREFIX}loud.JSON": content,
        "landing/test-a.json": content,
        f"archive/{PREFIX}a.json": content,
    }
    root = tmp_path / "my bucket"
    for name, data in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(data)

    scanned_rows = collect_rows(
        scan_articles(read_bucket(spark, str(root), PREFIX), PREFIX)
    )
    assert {
        row["object_name"]: (row["status"], row["uuid"], row["name_matches"])
        for row in scanned_rows
    } == {
        f"{PREFIX}{PUBLISHED_AT}_a.json": ("ok", "a", True),
        f"{PREFIX}old/10:00+02:00 50%.json": ("ok", "a", False),
        f"{PREFIX}cut.json": ("malformed", None, False),
        f"{PREFIX}latin.json": ("malformed", None, False),
        f"{PREFIX}empty.json": ("malformed", None, False),
        f"{PREFIX}sub/_b.json": ("ok", "a", False),
        f"{PREFIX}sub/_x/.c.json": ("ok", "a", False),
    }


def test_file_scan_matches_object_table_scan(spark, sample_dir, tmp_path):
    objects_df = DataFolder(spark, sample_dir).objects()
    for row in collect_rows(objects_df):
        (tmp_path / row["object_name"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / row["object_name"]).write_bytes((row["content"] or "").encode())

    def scan_rows(df):
        return collect_rows(scan_articles(df, PREFIX).drop("updated_at", "content"))

    for inventory in (None, objects_df):
        assert_same_rows(
            scan_rows(read_bucket(spark, str(tmp_path), PREFIX, inventory=inventory)),
            scan_rows(objects_df),
        )


def test_unmatched_prefix_returns_no_rows_and_missing_bucket_raises(spark, tmp_path):
    assert read_bucket(spark, str(tmp_path), PREFIX).count() == 0
    with pytest.raises(FileNotFoundError):
        read_bucket(spark, f"{tmp_path}/missing", PREFIX)


def scan_with_inferred_schema(spark, *contents):
    objects = [
        make_bucket_object(f"{PREFIX}{i}.json", content)
        for i, content in enumerate(contents)
    ]
    return materialize(
        scan_inferred(make_df(spark, objects, schemas.BUCKET_OBJECT), PREFIX)
    ).orderBy("object_name")


def test_inferred_schema_includes_all_fields(spark):
    scanned_df = scan_with_inferred_schema(
        spark,
        {"title": "a", "score": 1, "rank": 2, "tags": ["x"], "origin": {"uuid": "b"}},
        {"title": None, "score": "high", "rank": 0.5, "pay.wall": True},
        '{"lost": ',
    )
    assert collect_rows(scanned_df.drop("object_name", "other_members")) == [
        {
            "origin": '{"uuid":"b"}',
            "pay.wall": None,
            "rank": 2.0,
            "score": "1",
            "tags": ["x"],
            "title": "a",
        },
        {
            "origin": None,
            "pay.wall": True,
            "rank": 0.5,
            "score": "high",
            "tags": None,
            "title": None,
        },
    ]


def test_inferred_schema_preserves_integer_precision(spark):
    large_int = 9007199254740993
    scanned_df = scan_with_inferred_schema(
        spark,
        {"id": large_int, "huge": 10**30, "mixed": large_int},
        {"id": None, "huge": 1, "mixed": 0.5},
    )
    assert [collect_column(scanned_df, name) for name in ("id", "huge", "mixed")] == [
        [large_int, None],
        [10**30, 1],
        [str(large_int), "0.5"],
    ]


def test_colliding_field_names_get_unique_column_names(spark):
    scanned_df = scan_with_inferred_schema(
        spark,
        {"title": "a", "Title": "b", "object_name": "c", "Other_Members": "d", "": "e"},
        {"title": "f"},
    )
    expected = {
        "title": "a",
        "Title_2": "b",
        "object_name_2": "c",
        "Other_Members_2": "d",
        "_2": "e",
    }
    assert collect_rows(scanned_df)[0] == {
        "object_name": f"{PREFIX}0.json",
        "other_members": [],
        **expected,
    }


def test_fields_over_column_limit_are_stored_in_map(spark):
    fields = {f"m{i}": i for i in range(10_001)}
    wide_row, narrow_row = collect_rows(
        scan_with_inferred_schema(spark, fields | {"a": "x"}, {"a": "y"}).drop(
            "object_name"
        )
    )
    assert (narrow_row["a"], narrow_row["other_members"]) == ("y", [])
    assert {
        name: json.loads(value) for name, value in wide_row.pop("other_members")
    } | wide_row == fields | {"a": "x"}
