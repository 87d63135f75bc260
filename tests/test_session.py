"""The shared work folder of a session."""

from types import SimpleNamespace

import pytest

from feedyard.session import checkpoint_root


def session(master, **settings):
    """A stand-in for a session, since tests have no cluster."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)), sparkContext=context)


def test_a_cluster_must_name_its_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session("spark://head:7077"))
    assert checkpoint_root(session("spark://head:7077", **{"spark.checkpoint.dir": "hdfs://a/b/"})) == "hdfs://a/b"
    assert checkpoint_root(session("local[2]")).endswith("_feedyard_checkpoints")
