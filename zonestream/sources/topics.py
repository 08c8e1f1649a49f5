"""Topic record sources, batch or streaming, from Kafka or from record files.

The file transport is a folder (or a single Parquet file) of records with the
columns a Kafka source gives. Streams start from the earliest record and have no
rate limit unless the caller passes one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream.kinds import RECORD_COLUMNS, RECORD_SCHEMA
from zonestream.sources import paths


def kafka_options(bootstrap_servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options of a Kafka source reading ``topic`` from its earliest offset."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": "earliest"}
    options.update({k: str(v) for k, v in extra.items()})
    return options


def _file_source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """A streaming file source needs a folder; a single file is read through its
    parent folder with a glob filter on its name."""
    if paths.is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return folder, {"pathGlobFilter": name}
    return path, {}


def read_records(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Batch read of topic records, optionally of one topic."""
    records = spark.read.parquet(path).select(*RECORD_COLUMNS)
    return records if topic is None else records.filter(F.col("topic") == topic)


def stream_records(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    source_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Streaming read of topic records, optionally of one topic.

    ``source_format="kafka"`` takes ``options`` from :func:`kafka_options` (``path``
    is then unused and ``topic`` is the subscription). The file transport reads
    ``path`` with the record schema declared, in file order.
    """
    if source_format == "kafka":
        reader = spark.readStream.format("kafka").options(**(options or {}))
        return reader.load().select(*RECORD_COLUMNS)
    folder, file_options = _file_source(spark, path)
    reader = spark.readStream.format(source_format).schema(RECORD_SCHEMA).options(**file_options)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if options:
        reader = reader.options(**options)
    records = reader.load(folder).select(*RECORD_COLUMNS)
    return records if topic is None else records.filter(F.col("topic") == topic)


def stream_table(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None, source_format: str = "parquet"
) -> DataFrame:
    """Streaming read of a stored table (such as the raw table) with a declared schema."""
    folder, file_options = _file_source(spark, path)
    reader = spark.readStream.format(source_format).schema(schema).options(**file_options)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(*schema.fieldNames())
