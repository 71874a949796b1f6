"""The shared work folder: the session's checkpoint folder, or a fallback without changing core settings."""

from __future__ import annotations

from trajframe import session


class _Conf:
    def __init__(self, values):
        self.values = values
        self.set_calls = []

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.set_calls.append(key)


class _Context:
    def __init__(self):
        self.dir = None
        self.master = "local[2]"

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context()


def test_named_checkpoint_folder_wins():
    s = _Session({session.CHECKPOINT_KEY: "hdfs://cluster/shared/cp/"})
    assert session.work_root(s) == "hdfs://cluster/shared/cp"


def test_fallback_sets_only_the_context_folder():
    s = _Session({"spark.sql.warehouse.dir": "file:/data/warehouse"})
    root = session.work_root(s)
    assert root == "file:/data/warehouse/trajframe-work"
    assert s.sparkContext.getCheckpointDir() == root
    assert s.conf.set_calls == []
    assert session.new_work_dir(s, "job").startswith(root + "/job-")
