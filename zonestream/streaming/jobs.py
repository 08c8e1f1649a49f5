"""Streaming jobs: monitoring, raw ingestion, snapshots, dedupe and watermarks.

Each job takes a streaming DataFrame of topic records (see
:mod:`zonestream.sources.topics`), starts its queries and returns their handles
with the paths of what they write. The same operators serve batch input, so a
job's output can always be checked against the batch computation.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonestream.functions import parsing
from zonestream.kinds import DEFAULT_ZONES, RAW_TABLE, RECORD_SCHEMA, TEMPERATURE_HUMIDITY, SensorKind, kind_of
from zonestream.operators import messages, zoning
from zonestream.operators.aggregates import window_means, zone_averages
from zonestream.operators.records import OFFSET_RANGES, merge_ranges, unseen_records
from zonestream.sources import paths, sinks, steps


@dataclass
class JobHandles:
    """Queries of one job and the tables they write, by role."""

    queries: list[StreamingQuery] = field(default_factory=list)
    tables: dict[str, str] = field(default_factory=dict)


def raw_table_name(kind: SensorKind) -> str:
    """Name of the raw table a kind's monitoring job appends to."""
    return RAW_TABLE if kind == TEMPERATURE_HUMIDITY else f"raw_{kind.name}_zone"


def quarantine_name(kind: SensorKind) -> str:
    """Name of a kind's quarantine table."""
    return f"quarantine_{kind.name}"


def snapshot_name(kind: SensorKind) -> str:
    """Name of a kind's 1-minute zone-mean snapshot."""
    return f"zone_minute_avg_{kind.name}"


def _zoned(ok_readings: DataFrame, mapping: Mapping[str, str], registry: zoning.CheckedRegistry | None):
    if registry is not None:
        return registry.join_to(ok_readings)
    return zoning.with_zone(ok_readings, mapping)


def monitor(
    records: DataFrame,
    kind: SensorKind | str,
    base: str,
    on_invalid: str = "quarantine",
    window: str = "1 minute",
    lateness: str = "1 minute",
    mapping: Mapping[str, str] = DEFAULT_ZONES,
    registry: zoning.CheckedRegistry | None = None,
    table_format: str = "parquet",
    trigger: dict | None = None,
    snapshot: bool = True,
    snapshot_sink: str = "table",
    compactable: bool = False,
) -> JobHandles:
    """The monitoring job for one topic.

    Outputs, each its own query over ``records``: zoned readings appended to the
    raw table, a complete per-zone window-mean snapshot replaced after every batch,
    and, with ``on_invalid="quarantine"``, invalid records with their verdicts. With
    ``on_invalid="fail"`` the first invalid record fails the job instead. The
    declared lateness has no effect in complete mode: no late row is dropped.
    ``snapshot_sink`` sends the snapshot to a table (``"table"``, replaced after
    every batch and checkpointed), to the console (``"console"``) or to Spark's
    in-memory table named after the snapshot (``"memory"``). ``compactable`` writes the
    raw table in steps, so that its small files can be merged while the job runs; read it
    with :func:`zonestream.sources.steps.read_steps`.
    """
    if snapshot_sink not in ("table", "console", "memory"):
        raise ValueError(f"snapshot_sink must be 'table', 'console' or 'memory', not {snapshot_sink!r}")
    kind = kind_of(kind)
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError(f"on_invalid must be 'quarantine' or 'fail', not {on_invalid!r}")
    judged = messages.with_verdict(records, (kind,), by_topic=False)
    if on_invalid == "fail":
        ok = messages.fail_on_invalid(judged)
    else:
        ok = judged.filter(F.col(messages.VERDICT) == parsing.OK)
    zoned = _zoned(messages.readings_of(ok, kind), mapping, registry)
    handles = JobHandles()
    try:
        raw = raw_table_name(kind)
        handles.tables["raw"] = sinks.table_location(base, raw)
        if compactable:
            handles.queries.append(sinks.step_stream(zoned, base, raw, trigger, f"{kind.name}_raw"))
        else:
            handles.queries.append(sinks.append_stream(zoned, base, raw, table_format, trigger, query_name=f"{kind.name}_raw"))
        if on_invalid == "quarantine":
            name = quarantine_name(kind)
            handles.tables["quarantine"] = sinks.table_location(base, name)
            handles.queries.append(
                sinks.append_stream(messages.quarantine(judged), base, name, table_format, trigger, f"{kind.name}_quarantine")
            )
        if snapshot:
            name = snapshot_name(kind)
            aggregate = zone_averages(zoned, kind.measures, window, lateness=lateness)
            if snapshot_sink == "console":
                handles.queries.append(sinks.console_stream(aggregate, trigger=trigger))
            elif snapshot_sink == "memory":
                handles.tables["snapshot_view"] = name
                handles.queries.append(sinks.memory_stream(aggregate, name, trigger=trigger))
            else:
                path = sinks.table_location(base, name)
                handles.tables["snapshot"] = path
                handles.queries.append(
                    sinks.snapshot_stream(
                        aggregate, path, sinks.checkpoint_location(base, name), table_format, trigger,
                        f"{kind.name}_snapshot",
                    )
                )
    except BaseException:
        for q in handles.queries:
            q.stop()
        raise
    return handles


def snapshot_job(
    zoned: DataFrame,
    measures: tuple[str, ...],
    base: str,
    name: str,
    window: str = "1 minute",
    lateness: str | None = "1 minute",
    counts: bool = False,
    table_format: str = "parquet",
    trigger: dict | None = None,
) -> JobHandles:
    """Keep per-zone window means of a zoned stream current in a complete snapshot."""
    aggregate = zone_averages(zoned, measures, window, lateness=lateness, counts=counts)
    path = sinks.table_location(base, name)
    query = sinks.snapshot_stream(aggregate, path, sinks.checkpoint_location(base, name), table_format, trigger, name)
    return JobHandles([query], {"snapshot": path})


def append_job(stream: DataFrame, base: str, name: str, table_format: str = "parquet", trigger: dict | None = None):
    """Append a stream to the checkpointed table ``base + name``."""
    query = sinks.append_stream(stream, base, name, table_format, trigger, query_name=name)
    return JobHandles([query], {"table": sinks.table_location(base, name)})


def watermarked_job(
    zoned: DataFrame,
    measures: tuple[str, ...],
    base: str,
    name: str,
    output_mode: str = "append",
    window: str = "1 minute",
    lateness: str | None = "1 minute",
    table_format: str = "parquet",
    trigger: dict | None = None,
) -> JobHandles:
    """Per-zone window means under a watermark.

    ``append`` emits each window once, after the watermark passes its end, and
    drops rows that arrive behind the watermark; the state of closed windows is
    evicted, so state stays bounded however long the stream runs. ``update``
    re-emits every window a batch changes; each batch's rows land in their own
    ``batch=<n>`` partition. ``lateness=None`` in update mode keeps every window
    open, so each batch re-emits the complete-mode means it revised.
    """
    aggregate = window_means(zoned, measures, window, lateness=lateness)
    path = sinks.table_location(base, name)
    checkpoint = sinks.checkpoint_location(base, name)
    if output_mode == "append":
        query = (
            aggregate.writeStream.format(table_format)
            .outputMode("append")
            .option("checkpointLocation", checkpoint)
        )
        query = sinks.named(query, name)
        query = sinks.with_trigger(query, trigger).start(path)
    elif output_mode == "update":
        query = sinks.append_batches(aggregate, path, checkpoint, table_format, trigger, "update", name)
    else:
        raise ValueError(f"output_mode must be 'append' or 'update', not {output_mode!r}")
    return JobHandles([query], {"table": path})


def dedupe_job(records: DataFrame, base: str, name: str, trigger: dict | None = None) -> JobHandles:
    """Store each record the first time its id is seen, across restarts.

    Each micro-batch adds a step to the table. What was seen is kept beside it as merged
    ranges of offsets, so it grows with the gaps between offsets and not with the records,
    and a redelivery of any age is recognised. A replayed micro-batch finds the ranges as
    they were before it.
    """
    path, seen = sinks.table_location(base, name), steps.Snapshots(sinks.table_location(base, f"{name}_seen"))

    def store(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = steps.read_latest(session, seen.path, before=batch_id)
        if before is None:
            before = session.createDataFrame([], OFFSET_RANGES)
        new = session.read.schema(RECORD_SCHEMA).parquet(steps.put(unseen_records(batch, before), path, batch_id))
        seen.replace(merge_ranges(before, new), batch_id)

    writer = records.writeStream.option("checkpointLocation", sinks.checkpoint_location(base, name))
    query = sinks.with_trigger(sinks.named(writer.foreachBatch(store), name), trigger).start()
    return JobHandles([query], {"table": path, "seen": seen.path})


def publish_job(records: DataFrame, base: str, name: str = "published", trigger: dict | None = None, **sink) -> JobHandles:
    """Publish the ok readings of every topic as keyed records while they stream in.

    ``sink`` takes the format and options of :func:`zonestream.sources.sinks.publish_stream`.
    """
    keyed = messages.to_records_by_topic(messages.ingest_all(records))
    query = sinks.publish_stream(keyed, base, name, trigger=trigger, **sink)
    return JobHandles([query], {"records": sinks.table_location(base, name)})


def late_rows_job(
    zoned: DataFrame,
    base: str,
    name: str,
    window: str = "1 minute",
    lateness_seconds: float = 60.0,
    table_format: str = "parquet",
    trigger: dict | None = None,
) -> JobHandles:
    """Divert rows that arrive behind the watermark into their own table.

    Spark drops such rows inside a watermarked aggregate without exposing them, so
    this query applies the rule itself. The aggregate judges a micro-batch by the
    watermark of the batch before it: the greatest event time up to two batches ago
    minus the lateness. A row whose window ends at or before that is diverted. The
    running greatest event time is carried from batch to batch in a one-row file
    per batch (``<name>_event_time/batch_id=<n>``), so each batch reads a single
    earlier file and a replayed batch gives the same answer.
    """
    from pyspark.sql.types import TimestampType

    side = sinks.table_location(base, name)
    marks = sinks.table_location(base, f"{name}_event_time")
    lateness_us = int(round(lateness_seconds * 1_000_000))

    def high_before(session, batch_id: int) -> int | None:
        previous = f"{marks}/batch_id={batch_id - 1}"
        if batch_id > 0 and paths.exists(session, previous):
            return session.read.parquet(previous).first()["high_us"]
        if paths.exists(session, marks):
            earlier = session.read.parquet(marks).filter(F.col("batch_id") < batch_id)
            return earlier.agg(F.max("high_us")).first()[0]
        return None

    def divert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        high = high_before(session, batch_id)
        batch.persist()
        try:
            batch_high = batch.agg(F.max(F.unix_micros("timestamp"))).first()[0]
            known = [v for v in (high, batch_high) if v is not None]
            running = max(known) if known else None
            session.createDataFrame([(running,)], "high_us bigint").write.format(table_format).mode("overwrite").save(
                f"{marks}/batch_id={batch_id}"
            )
            if high is None:
                return
            dropping = high_before(session, batch_id - 1)
            if dropping is None:
                return
            watermark = F.timestamp_micros(F.lit(dropping - lateness_us))
            windowed = batch.withColumn("_w", F.window("timestamp", window))
            late = windowed.filter(F.col("_w.end") <= watermark).select(
                *batch.columns,
                F.col("_w.start").alias("window_start"),
                F.col("_w.end").alias("window_end"),
                watermark.cast(TimestampType()).alias("watermark"),
            )
            late.write.format(table_format).mode("overwrite").save(f"{side}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = sinks.named(zoned.writeStream.option("checkpointLocation", sinks.checkpoint_location(base, name)), name)
    query = sinks.with_trigger(writer.foreachBatch(divert), trigger).start()
    return JobHandles([query], {"table": side, "event_time": marks})
