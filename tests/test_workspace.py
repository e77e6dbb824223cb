"""The workspace follows the session's checkpoint folder."""

from __future__ import annotations

import pytest

from panelforge.plans.workspace import Workspace, WorkspaceError, shared_root


def test_workspace_lives_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root and shared_root(spark) == root
    ws = Workspace.for_tables(spark, "/some/tables")
    assert ws.refined.startswith(root) and ws.refined == Workspace.for_tables(spark, "/some/tables/").refined
    assert ws.refined != Workspace.for_tables(spark, "/other/tables").refined


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = "file:" + path + "/ctx"


class _Session:
    """Stands in for a session whose configuration names no checkpoint folder."""

    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_local_mode_without_a_folder_creates_one_and_keeps_it():
    session = _Session("local[4]")
    first = shared_root(session)
    assert first.startswith("file:/tmp/run-") and shared_root(session) == first


def test_cluster_without_a_folder_is_an_error():
    with pytest.raises(WorkspaceError):
        shared_root(_Session("yarn"))
