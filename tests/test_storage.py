"""Choice of the shared work folder."""

import pytest

from grantlake.sources import storage


class FakeConf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == storage.CHECKPOINT_SETTING and self.value else default


class FakeContext:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class FakeSession:
    def __init__(self, master, setting=None, checkpoint=None):
        self.conf = FakeConf(setting)
        self.sparkContext = FakeContext(master, checkpoint)


def test_setting_wins_and_becomes_checkpoint_dir():
    s = FakeSession("yarn", setting="hdfs:///shared/ck/")
    assert storage.work_root(s) == "hdfs:///shared/ck"
    assert s.sparkContext.checkpoint == "hdfs:///shared/ck/"


def test_existing_checkpoint_dir_is_used():
    s = FakeSession("yarn", checkpoint="hdfs:///ck/1234")
    assert storage.work_root(s) == "hdfs:///ck/1234"


def test_cluster_without_setting_fails():
    with pytest.raises(RuntimeError):
        storage.work_root(FakeSession("spark://master:7077"))


def test_local_without_setting_gets_one_private_folder():
    s = FakeSession("local[4]")
    first = storage.work_root(s)
    s.sparkContext.checkpoint = None
    assert storage.work_root(s) == first
