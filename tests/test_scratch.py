"""Tests for intermediate table storage and cleanup."""

from types import SimpleNamespace

import pytest

from newsflow.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    scratch_scope,
    shared_folder,
)


def make_fake_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_uses_configured_checkpoint_dir_on_cluster():
    assert (
        shared_folder(
            make_fake_cluster_session({CHECKPOINT_DIR_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_shared_folder_raises_without_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        shared_folder(make_fake_cluster_session({}))


def test_scratch_scope_removes_only_its_own_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("newsflow.scratch.shared_folder", lambda session: str(tmp_path))
    (tmp_path / "not ours").touch()
    with scratch_scope():
        outer_table = materialize(spark.range(3))
        with scratch_scope():
            materialize(outer_table)
            assert len(list(tmp_path.iterdir())) == 3
        assert outer_table.count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]
