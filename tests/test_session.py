"""The shared folder for written tables comes from the session."""

from __future__ import annotations

import pytest

from ledgerwatch.session import new_run_folder, shared_root


def test_shared_root_follows_the_setting(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b and a.startswith(f"{root}/job/") and b.startswith(f"{root}/job/")


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"file:{folder}/set-by-context"


class _Session:
    # A stand-in session: no checkpoint setting, as when a caller built its own.
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_local_session_without_setting_gets_a_private_folder():
    session = _Session("local[4]")
    first = shared_root(session)
    assert first.endswith("/set-by-context")
    assert shared_root(session) == first


def test_cluster_session_without_setting_is_an_error():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(_Session("yarn"))
