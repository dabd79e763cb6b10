"""Where checkpoints go: never to a machine-local folder on a cluster."""

from types import SimpleNamespace

import pytest

from quarry.session import checkpoint_root


def session(master, setting=None, registered=None):
    """A stand-in for a session with the given master and checkpoint folders."""
    conf, folders = {"spark.checkpoint.dir": setting}, [registered] if registered else []
    option = SimpleNamespace(isDefined=lambda: bool(folders), isEmpty=lambda: not folders, get=lambda: folders[0])
    context = SimpleNamespace(master=master, setCheckpointDir=folders.append, _jsc=SimpleNamespace(sc=lambda: SimpleNamespace(getCheckpointDir=lambda: option)))
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda k, d=None: conf.get(k) or d, set=conf.__setitem__)), folders


def test_checkpoint_folder():
    assert checkpoint_root(session("yarn", setting="hdfs://a/b")[0]) == "hdfs://a/b"
    assert checkpoint_root(session("yarn", registered="hdfs://a/c")[0]) == "hdfs://a/c"
    for cluster in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError):
            checkpoint_root(session(cluster)[0])
    spark, folders = session("local[4]")
    assert checkpoint_root(spark) == folders[0]
