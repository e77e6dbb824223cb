"""Where jobs write their zones when the caller gives no explicit paths.

Jobs that must write (zones, manifests, quarantines, stream sinks and their
checkpoints) put their files under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, which every executor can reach and which survives
executor loss. The folder is read from the session; only in local mode,
where the executors share this machine's disk, is one created when unset.
"""

from __future__ import annotations

import hashlib
import tempfile
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


class WorkspaceError(RuntimeError):
    """The session names no shared folder to write into."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and Spark runs in local mode, where every executor
    is a thread of this one machine, a fresh local folder is created and
    set as the checkpoint folder. On a cluster an unset folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise WorkspaceError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """Zone paths of one deployment under the shared folder."""

    root: str

    @classmethod
    def for_tables(cls, spark: SparkSession, tables_dir: str) -> Workspace:
        """A stable workspace per input folder, so reruns overwrite the same zones."""
        tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(f"{shared_root(spark)}/panelforge/{tag}")

    @classmethod
    def for_build(cls, spark: SparkSession, tables_dir: str) -> Workspace:
        """A workspace of its own for one build, so that no later build replaces files a result still reads."""
        return cls(cls.for_tables(spark, tables_dir).path("builds", uuid4().hex))

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def raw(self) -> str:
        return self.path("raw")

    @property
    def trusted(self) -> str:
        return self.path("trusted")

    @property
    def refined(self) -> str:
        return self.path("refined")

    @property
    def quarantine(self) -> str:
        return self.path("refined_quarantine")

    @property
    def manifest(self) -> str:
        return self.path("manifest")
