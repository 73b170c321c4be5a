"""The checkpoint folder of local and cluster sessions."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from pricebook.session import checkpoint_dir


def _session(master: str, folder: str | None = None) -> SimpleNamespace:
    """As much of a session as the folder's choice looks at."""
    chosen = [None]
    conf = SimpleNamespace(get=lambda key, default=None: folder or default)
    context = SimpleNamespace(master=master, getConf=lambda: conf, getCheckpointDir=lambda: chosen[0], setCheckpointDir=lambda path: chosen.__setitem__(0, path))
    return SimpleNamespace(sparkContext=context)


def test_cluster_needs_a_shared_checkpoint_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(_session("spark://head:7077"))
    assert checkpoint_dir(_session("spark://head:7077", "hdfs:///shared")) == "hdfs:///shared"


def test_local_session_gets_a_folder_of_its_own():
    session = _session("local[8]")
    assert checkpoint_dir(session) == checkpoint_dir(session)
