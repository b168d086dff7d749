"""The shared work folder: taken from the session, never machine-local on a cluster."""

from __future__ import annotations

import pytest

from tabwise.session import new_run_dir, work_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, conf=None):
        self.conf = _Conf(dict(conf or {}))
        self.sparkContext = _Context(master)


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        work_dir(_Session("yarn"))


def test_configured_folder_is_used_and_registered():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/work/"})
    assert work_dir(session) == "hdfs:///shared/work"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/work/"


def test_local_session_gets_a_fresh_folder_once(spark):
    first = work_dir(spark)
    assert work_dir(spark) == first
    assert new_run_dir(spark, "x") != new_run_dir(spark, "x")
