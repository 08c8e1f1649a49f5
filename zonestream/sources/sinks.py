"""Sinks: the checkpointed raw table, the aggregate snapshot, published records.

Table paths follow one rule: a table lives at ``base`` plus its name and its stream
checkpoint at that path plus ``_chk``. The Parquet file sink commits each
micro-batch in its ``_spark_metadata`` log, so a replayed batch is not written
twice; ``delta`` can be chosen when its connector is on the classpath.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonestream.kinds import CHECKPOINT_SUFFIX
from zonestream.sources.steps import Snapshots, put, read_latest


def table_location(base: str, name: str) -> str:
    """``base`` plus ``name``, with one separator between them."""
    return f"{base.rstrip('/')}/{name}"


def checkpoint_location(base: str, name: str, suffix: str = CHECKPOINT_SUFFIX) -> str:
    """The stream checkpoint of table ``base + name``."""
    return f"{table_location(base, name)}{suffix}"


def named(writer: DataStreamWriter, name: str | None) -> DataStreamWriter:
    """Name a query, with a short unique suffix: two runs of one job may be active
    in a session at once, and Spark refuses duplicate names among active queries."""
    return writer if not name else writer.queryName(f"{name}_{uuid.uuid4().hex[:8]}")


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger; by default process everything available and stop."""
    return writer.trigger(**(trigger if trigger is not None else {"availableNow": True}))


def append_stream(
    stream: DataFrame,
    base: str,
    name: str,
    table_format: str = "parquet",
    trigger: dict | None = None,
    query_name: str | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append a stream to the table ``base + name`` under checkpoint ``... + _chk``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default processes
    everything available and stops.
    """
    writer = (
        stream.writeStream.format(table_format)
        .outputMode("append")
        .option("checkpointLocation", checkpoint_location(base, name))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = named(writer, query_name)
    return with_trigger(writer, trigger).start(table_location(base, name))


def snapshot_stream(
    aggregate: DataFrame,
    path: str,
    checkpoint: str,
    table_format: str = "parquet",
    trigger: dict | None = None,
    query_name: str | None = None,
    output_mode: str = "complete",
    derive: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> StreamingQuery:
    """After every micro-batch, replace the table at ``path`` with the aggregate, or with what
    ``derive`` makes of it.

    In complete mode each batch carries the whole aggregate, so the last snapshot is
    current; a replayed batch gives the same rows. Parquet snapshots are versions that
    take each other's place in one action, so a reader always finds a whole one (see
    :func:`read_snapshot`). Other formats overwrite the table and need a log of their own.
    """
    snapshots = Snapshots(path)

    def replace(batch: DataFrame, batch_id: int) -> None:
        if table_format == "parquet":
            snapshots.replace(derive(batch))
        else:
            derive(batch).write.format(table_format).mode("overwrite").save(path)

    writer = aggregate.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = named(writer, query_name)
    return with_trigger(writer.foreachBatch(replace), trigger).start()


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The latest Parquet snapshot at ``path``."""
    latest = read_latest(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no snapshot has been written to {path}")
    return latest


def step_stream(
    stream: DataFrame, base: str, name: str, trigger: dict | None = None, query_name: str | None = None
) -> StreamingQuery:
    """Append a stream to the table ``base + name`` under checkpoint ``... + _chk``, each
    micro-batch as a step of its own (see :mod:`zonestream.sources.steps`).

    Such a table can be compacted while the stream runs. A replayed micro-batch is not
    written twice.
    """
    path = table_location(base, name)

    def add(batch: DataFrame, batch_id: int) -> None:
        put(batch, path, batch_id)

    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint_location(base, name))
    return with_trigger(named(writer.foreachBatch(add), query_name), trigger).start()


def console_stream(aggregate: DataFrame, output_mode: str = "complete", trigger: dict | None = None) -> StreamingQuery:
    """Print the aggregate after every micro-batch, as an operator's console does."""
    writer = aggregate.writeStream.outputMode(output_mode).format("console").option("truncate", "false")
    return with_trigger(writer, trigger).start()


def memory_stream(aggregate: DataFrame, name: str, output_mode: str = "complete", trigger: dict | None = None):
    """Keep the aggregate in Spark's in-memory table ``name`` (read it with
    ``spark.table(name)``); for interactive sessions on small aggregates, since the
    table lives on the driver."""
    writer = aggregate.writeStream.outputMode(output_mode).format("memory").queryName(name)
    return with_trigger(writer, trigger).start()


def append_batches(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    table_format: str = "parquet",
    trigger: dict | None = None,
    output_mode: str = "append",
    query_name: str | None = None,
) -> StreamingQuery:
    """Append every emitted row (append or update mode) to a table, keyed by batch.

    Each micro-batch lands in its own ``batch=<id>`` partition, overwritten on
    replay, so update-mode output keeps every re-emission exactly once.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(table_format).mode("overwrite").save(f"{path.rstrip('/')}/batch={batch_id}")

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = named(writer, query_name)
    return with_trigger(writer.foreachBatch(land), trigger).start()


def publish(
    records: DataFrame,
    path: str | None = None,
    sink_format: str = "parquet",
    options: dict[str, str] | None = None,
    mode: str = "append",
) -> None:
    """Write keyed topic records: to Kafka (``topic``, ``key``, ``value``), or to a
    folder partitioned by topic that keeps each record's timestamp."""
    if sink_format == "kafka":
        records.select("topic", "key", "value").write.format("kafka").options(**(options or {})).save()
        return
    records.write.format(sink_format).mode(mode).partitionBy("topic").save(path)


def publish_stream(
    records: DataFrame,
    base: str,
    name: str,
    sink_format: str = "parquet",
    options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish a stream of keyed records under the checkpoint ``base + name + _chk``.

    A folder partitioned by topic gets every record once, across restarts. Kafka may get
    the records of an interrupted micro-batch again.
    """
    if sink_format != "kafka":
        return append_stream(records, base, name, sink_format, trigger, name, partition_by=["topic"])
    writer = records.select("topic", "key", "value").writeStream.format("kafka").options(**(options or {}))
    writer = named(writer.option("checkpointLocation", checkpoint_location(base, name)), name)
    return with_trigger(writer, trigger).start()


def write_table(df: DataFrame, path: str, table_format: str = "parquet", mode: str = "overwrite") -> None:
    """Batch write of a table, replacing it by default."""
    df.write.format(table_format).mode(mode).save(path)
