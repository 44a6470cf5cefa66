"""The shared work folder comes from the session, with a local folder only when none is set."""

from __future__ import annotations

import os

import pytest

from boxsift import session


def test_work_root_uses_the_session_setting(spark):
    root = session.work_root(spark)
    assert root and spark.sparkContext.getCheckpointDir().startswith(root.rstrip("/"))
    assert session.new_run_dir(spark, "x") != session.new_run_dir(spark, "x")


def test_work_root_falls_back_to_a_new_local_folder(spark, monkeypatch):
    before = spark.sparkContext.getCheckpointDir()
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: default)
    root = session.work_root(spark)
    assert os.path.isdir(root) and os.path.basename(root).startswith("boxsift-work-")
    monkeypatch.undo()
    spark.sparkContext.setCheckpointDir(session._strip_uuid_leaf(before))


def test_a_cluster_without_a_shared_folder_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.work_root(spark)
