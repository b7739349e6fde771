"""Where jobs write: the session's checkpoint folder, a private one only in local mode."""

from __future__ import annotations

import pytest

from borrowlens.session import checkpoint_root, fresh_dir, work_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value is not None else default


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """A stand-in for a session: only the settings the folder logic reads."""

    def __init__(self, master, setting=None, context_folder=None):
        self.conf = _Conf(setting)
        self.sparkContext = _Context(master, context_folder)


def test_setting_wins():
    session = _Session("yarn", "hdfs://shared/checkpoints/")
    assert checkpoint_root(session) == "hdfs://shared/checkpoints"
    assert work_dir(session, "models", "m") == "hdfs://shared/checkpoints/borrowlens/models/m"
    assert fresh_dir(session, "run") != fresh_dir(session, "run")


def test_context_folder_is_used():
    assert checkpoint_root(_Session("yarn", None, "hdfs://shared/ck")) == "hdfs://shared/ck"


def test_local_session_without_setting_gets_a_private_folder():
    session = _Session("local[2]")
    root = checkpoint_root(session)
    assert root and session.sparkContext.getCheckpointDir() == root


def test_cluster_session_without_setting_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))
