"""Where jobs keep their files: the configured shared folder, or a private one only when local."""

from __future__ import annotations

import pytest

from reviewlens.session import run_dir, work_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.applicationId = f"app-{master}"

    def getCheckpointDir(self):
        return None


class _Session:
    """A stand-in exposing only what the working-folder lookup reads."""

    def __init__(self, master, checkpoint_dir=None):
        self.conf = _Conf(checkpoint_dir)
        self.sparkContext = _Context(master)


def test_configured_folder_wins():
    assert work_dir(_Session("yarn", "hdfs://nn/shared/checkpoints/")) == "hdfs://nn/shared/checkpoints"
    first = run_dir(_Session("yarn", "hdfs://nn/shared"), "export")
    second = run_dir(_Session("yarn", "hdfs://nn/shared"), "export")
    assert first.startswith("hdfs://nn/shared/export/run-") and first != second


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_dir(_Session("yarn"))


def test_session_folder_is_used(spark):
    assert work_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
