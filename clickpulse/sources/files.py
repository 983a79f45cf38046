"""File-system helpers over Hadoop's FileSystem API, so the same code works on local disk, HDFS
or object stores. Sessions without a JVM gateway (Spark Connect) fall back to the local file
system for local paths."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        return None, None
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def _local(path: str) -> str:
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        raise RuntimeError(f"{path}: remote paths need a session with a JVM gateway")
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    if fs is None:
        return os.path.exists(_local(path))
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    if fs is None:
        return os.path.isfile(_local(path))
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if fs is None:
        local = _local(path)
        if not os.path.isdir(local):
            return []
        return sorted(n for n in os.listdir(local) if os.path.isdir(os.path.join(local, n)))
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath) if s.isDirectory())


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a glob matching only it."""
    if is_file(spark, path):
        head, _, name = path.rstrip("/").rpartition("/")
        return f"{head}/{name[:-1]}[{name[-1]}]"
    return path


# ---------------------------------------------------------------- versioned tables
#
# A table that is rewritten as a whole keeps each rewrite in its own folder ``v=<version>``.
# Spark's job commit writes ``_SUCCESS`` only after every file is in place, so readers take the
# newest version that has it: a rewrite replaces the table only once it is complete, and a
# rewrite that dies half way is never seen. Old versions are left for a retention job.

_VERSION_PREFIX = "v="


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/{_VERSION_PREFIX}{version}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Versions under ``root`` whose write completed, oldest first."""
    out = []
    for name in child_dirs(spark, root):
        if name.startswith(_VERSION_PREFIX) and path_exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
            out.append(name[len(_VERSION_PREFIX):])
    return sorted(out)


def current_version(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """Path of the newest committed version (optionally older than ``before``), or None."""
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    return version_path(root, versions[-1]) if versions else None
