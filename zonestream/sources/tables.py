"""Batch reads of the stored tables, and the shared folder jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from zonestream.kinds import RAW_TABLE
from zonestream.sources import paths

MESSAGES = "sensor_messages"
REDELIVERED = "redelivered_messages"
ZONES = "sensor_zones"
RAW = RAW_TABLE


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``, stored as ``name.parquet`` (a file or a
    folder of that name)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a stored table."""
    return spark.read.parquet(table_path(folder, name))


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints (``spark.checkpoint.dir``).

    Jobs keep their tables, stream checkpoints and cut lineage there. When the
    setting is absent on a local master, a fresh local folder is taken and set as
    the session's checkpoint folder; on a cluster the setting is required, since a
    machine-local folder would not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    folder = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="zonestream-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    base = shared_folder(spark)
    folder = f"{base.rstrip('/')}/zonestream-runs/{job}-{uuid.uuid4().hex[:12]}"
    paths.make_folder(spark, folder)
    return folder
