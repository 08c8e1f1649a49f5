"""Path checks through Hadoop's file system API, so they hold for local folders,
HDFS and object stores alike."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether the path exists."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether the path is a file."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents."""
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none where it does not exist."""
    fs, hpath = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()] if fs.exists(hpath) else []


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files in the folder."""
    fs, hpath = _fs_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; the target must not exist yet."""
    fs, old = _fs_path(spark, source)
    _, new = _fs_path(spark, target)
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a table that the calling job wrote itself in this run and needs no more."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def put_in_place(spark: SparkSession, staged: str, target: str) -> str:
    """Move the table at ``staged`` to ``target``; returns where the table that was there now lies."""
    fs, new = _fs_path(spark, staged)
    _, place = _fs_path(spark, target)
    kept = f"{target.rstrip('/')}_before_{uuid.uuid4().hex[:12]}"
    _, old = _fs_path(spark, kept)
    if not fs.rename(place, old):
        raise OSError(f"cannot move {target} aside")
    if not fs.rename(new, place):
        fs.rename(old, place)
        raise OSError(f"cannot move {staged} to {target}")
    return kept
