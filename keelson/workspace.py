"""Locations for job outputs, quarantine tables and streaming checkpoints.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir`` so that
every executor can reach it. Only a local session may fall back to a private
temporary folder, and it registers that folder as its checkpoint directory.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared work folder: ``spark.checkpoint.dir``, or the checkpoint folder
    already set on the SparkContext."""
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc._conf.get(_CONF_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; a cluster job needs a shared folder for its outputs"
        )
    # A local session only: its own machine is the whole cluster.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keelson-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing is ever written there twice."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/keelson/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop-supported URI)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{folder}/_SUCCESS")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder to write to; returns it."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root
