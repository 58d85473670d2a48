"""Session helpers shared by every job: time zone, work folders and table paths."""

from __future__ import annotations

import logging
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Counts that jobs report (rows sent, loaded, deleted, cloned) go to this logger.
log = logging.getLogger("layerflow")


def use_utc(spark: SparkSession) -> None:
    """Trip times are UTC wall-clock text, so every job reads them under UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their tables, checkpoints and staging folders below it, so that
    any executor can reach them and a lost executor loses nothing. When the
    setting is missing on a local master (a test session), a fresh temporary
    folder is configured; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="layerflow-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


# Folders that this process named for itself, in that order. Nothing else is ever removed.
_own: dict[str, None] = {}


def own_folder(path: str) -> str:
    """Note a folder that this run is about to make, so that it may remove it later."""
    _own[_plain(path)] = None
    return path


def own_folders(below: str) -> list[str]:
    """This run's folders below a path, oldest first."""
    return [p for p in _own if p.startswith(f"{_plain(below)}/")]


def is_own(path: str) -> bool:
    """Whether this run made the folder or one above it."""
    return any(f"{_plain(path)}/".startswith(f"{p}/") for p in _own)


def _plain(path: str) -> str:
    """A path in one spelling: local files without ``file:``, no slash at the end."""
    return re.sub("^file:/+", "/", path).rstrip("/")


def same_folder(a: str, b: str) -> bool:
    """Whether two paths name one folder."""
    return _plain(a) == _plain(b)


def remove_folder(spark: SparkSession, path: str) -> bool:
    """Remove a folder that this run made; false if it isn't there any more."""
    if not is_own(path):
        raise ValueError(f"{path} was not made in this run")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder, unique to one run of ``job``, below the shared root."""
    return own_folder(f"{shared_root(spark)}/layerflow/{job}-{uuid.uuid4().hex[:12]}")


def local_path(path: str) -> str:
    """The local file system path of a ``file:`` URI, for helpers that list files."""
    return path[len("file:"):] if path.startswith("file:") else path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str, spark: SparkSession | None = None) -> str:
    """Create a folder (and its parents) if it is missing, locally or on the cluster's file system."""
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)
    elif spark is not None:
        jvm = spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on the local disk or the cluster's file system."""
    if is_local_path(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def move_folder(spark: SparkSession, finished: str, target: str) -> None:
    """Rename a finished folder, so that all of its files appear at ``target`` at once."""
    jvm = spark.sparkContext._jvm
    source, place = jvm.org.apache.hadoop.fs.Path(finished), jvm.org.apache.hadoop.fs.Path(target)
    if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, place):
        raise OSError(f"could not move {finished} to {target}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
