import pytest

from revlens.session import checkpoint_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _Session:
    """A stand-in exposing only what checkpoint_dir reads."""

    def __init__(self, conf, context_folder=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(context_folder)


def test_checkpoint_folder_resolution_order():
    shared = "hdfs://cluster/checkpoints"
    assert checkpoint_dir(_Session({"spark.checkpoint.dir": shared}, "other")) == shared
    assert checkpoint_dir(_Session({}, "hdfs://cluster/ctx")) == "hdfs://cluster/ctx"
    streaming = {"spark.sql.streaming.checkpointLocation": "hdfs://cluster/streams"}
    assert checkpoint_dir(_Session(streaming)) == "hdfs://cluster/streams"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(_Session({}))
