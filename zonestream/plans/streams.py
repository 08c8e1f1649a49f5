"""Streaming jobs over the stored tables, one function per job.

Each function streams a stored table through its job with ``availableNow`` (all
input processed, then stop) into a new folder under the session's shared
checkpoint folder, waits for every query of the job, and returns the sink's
contents as a batch DataFrame. On a live feed the same jobs run with a
processing-time trigger, a Kafka source and the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream.kinds import CO2, KINDS, RECORD_COLUMNS, SOIL_MOISTURE, TEMPERATURE_HUMIDITY, kind_of
from zonestream.kinds import ZONE_ID
from zonestream.operators import messages, zoning
from zonestream.sources import paths
from zonestream.sources.sinks import read_snapshot
from zonestream.sources.steps import read_steps
from zonestream.sources.tables import MESSAGES, RAW, ZONES, read_table, run_folder, table_path
from zonestream.sources.topics import stream_records, stream_table
from zonestream.streaming import alerts, jobs
from zonestream.streaming.runner import await_all

TH = TEMPERATURE_HUMIDITY
RAW_SCHEMA = TH.zoned_schema


def topic_stream(spark: SparkSession, folder: str, topic: str | None = None, max_files: int | None = None):
    """The stored feed as a stream, optionally of one topic."""
    return stream_records(spark, table_path(folder, MESSAGES), topic, max_files_per_trigger=max_files)


def _raw_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The stored raw table as a stream."""
    return stream_table(spark, table_path(folder, RAW), RAW_SCHEMA, max_files)


def _finish(spark: SparkSession, handles: jobs.JobHandles, role: str) -> DataFrame:
    await_all(handles.queries)
    return spark.read.parquet(handles.tables[role])


def topic_source(spark: SparkSession, folder: str, topic: str = TH.topic) -> DataFrame:
    """Every record of one topic, streamed from the first, all seven columns."""
    base = run_folder(spark, "topic_source")
    handles = jobs.append_job(topic_stream(spark, folder, topic), base, f"records_{topic}")
    return _finish(spark, handles, "table").select(*RECORD_COLUMNS)


def _monitor(
    spark: SparkSession, folder: str, kind, on_invalid: str, job: str, max_files: int | None = None, **options
) -> jobs.JobHandles:
    kind = kind_of(kind)
    base = run_folder(spark, job)
    records = topic_stream(spark, folder, kind.topic, max_files)
    handles = jobs.monitor(records, kind, base, on_invalid=on_invalid, **options)
    await_all(handles.queries)
    return handles


def monitor_temperature_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """The strict monitoring job: raw table and 1-minute snapshot, no quarantine.

    The first invalid record fails the job, and both outputs are stopped; the error
    names the record's verdict. Without invalid records it returns the snapshot.
    """
    handles = _monitor(spark, folder, TH, "fail", "monitor")
    return read_snapshot(spark, handles.tables["snapshot"])


def monitor_temperature_humidity_quarantine(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The monitoring job at scale: invalid records quarantined, the rest zoned,
    appended and averaged; returns the final 1-minute zone-mean snapshot.
    ``max_files`` bounds a micro-batch, for a long backlog."""
    handles = _monitor(spark, folder, TH, "quarantine", "monitor_th", max_files)
    return read_snapshot(spark, handles.tables["snapshot"])


def monitor_co2(spark: SparkSession, folder: str) -> DataFrame:
    """The monitoring job for CO2; returns the final 1-minute zone-mean snapshot."""
    handles = _monitor(spark, folder, CO2, "quarantine", "monitor_co2")
    return read_snapshot(spark, handles.tables["snapshot"])


def monitor_soil_moisture(spark: SparkSession, folder: str) -> DataFrame:
    """The monitoring job for soil moisture; returns the final 1-minute zone-mean snapshot."""
    handles = _monitor(spark, folder, SOIL_MOISTURE, "quarantine", "monitor_soil_moisture")
    return read_snapshot(spark, handles.tables["snapshot"])


def monitor_all_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The three monitoring jobs as one group of concurrent queries; a failure of
    any stops all. Returns what each topic's outputs hold."""
    base = run_folder(spark, "monitor_all")
    all_handles: list[jobs.JobHandles] = []
    try:
        for kind in KINDS:
            all_handles.append(jobs.monitor(topic_stream(spark, folder, kind.topic), kind, base))
    except BaseException:
        for q in [q for h in all_handles for q in h.queries]:
            q.stop()
        raise
    await_all([q for h in all_handles for q in h.queries])
    parts = None
    for kind, handles in zip(KINDS, all_handles):
        for role, column in (("raw", "raw_rows"), ("quarantine", "quarantined_rows"), ("snapshot", "snapshot_rows")):
            read = read_snapshot if role == "snapshot" else lambda session, path: session.read.parquet(path)
            counted = read(spark, handles.tables[role]).agg(F.count(F.lit(1)).alias("n"))
            counted = counted.select(F.lit(kind.topic).alias("topic"), F.lit(column).alias("role"), "n")
            parts = counted if parts is None else parts.unionByName(counted)
    report = parts.groupBy("topic").pivot("role", ["raw_rows", "quarantined_rows", "snapshot_rows"]).agg(F.sum("n"))
    return report.select(
        "topic", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("raw_rows", "quarantined_rows", "snapshot_rows")]
    )


def ingest_raw_temperature_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ingestion alone: zoned readings appended under ``<table>_chk``, invalid
    records quarantined; returns the raw table."""
    handles = _monitor(spark, folder, TH, "quarantine", "ingest_raw", snapshot=False)
    return spark.read.parquet(handles.tables["raw"]).select(*RAW_SCHEMA.fieldNames())


def stream_registry_zoning(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ingestion zoned by the registry, joined to each micro-batch as a static
    table; the registry is checked once, before the stream starts."""
    checked = zoning.check_registry(read_table(spark, folder, ZONES))
    handles = _monitor(spark, folder, TH, "quarantine", "registry_zoning", snapshot=False, registry=checked)
    return spark.read.parquet(handles.tables["raw"]).select(*RAW_SCHEMA.fieldNames())


def _zoned_readings_stream(spark: SparkSession, folder: str) -> DataFrame:
    return zoning.with_zone(messages.ingest(topic_stream(spark, folder, TH.topic), TH))


def running_zone_avg(spark: SparkSession, folder: str) -> DataFrame:
    """1-minute zone means kept across micro-batches in complete mode; late rows
    revise their old windows."""
    base = run_folder(spark, "running_zone_avg")
    handles = jobs.snapshot_job(_zoned_readings_stream(spark, folder), TH.measures, base, "zone_minute_avg")
    await_all(handles.queries)
    return read_snapshot(spark, handles.tables["snapshot"])


def watermarked_run(
    spark: SparkSession,
    landing: str,
    base: str,
    output_mode: str = "append",
    lateness: str = "1 minute",
    files_per_batch: int = 1,
) -> DataFrame:
    """Watermarked 1-minute zone means over the record files in ``landing``, taken
    in arrival order, ``files_per_batch`` per micro-batch.

    ``append`` returns each window once, after the watermark passed its end;
    ``update`` returns every re-emission with the ``batch_id`` that made it.
    """
    records = stream_records(spark, landing, TH.topic, max_files_per_trigger=files_per_batch)
    zoned = zoning.with_zone(messages.ingest(records, TH))
    name = "zone_minute_avg_final" if output_mode == "append" else "zone_minute_avg_updates"
    handles = jobs.watermarked_job(zoned, TH.measures, base, name, output_mode, lateness=lateness)
    await_all(handles.queries)
    path = handles.tables["table"]
    if output_mode == "append":
        return spark.read.parquet(path)
    if not paths.exists(spark, path):
        return spark.createDataFrame([], UPDATES_SCHEMA)
    return spark.read.parquet(path).select(
        "window_start", "window_end", ZONE_ID, "avg_temperature", "avg_humidity", F.col("batch").alias("batch_id")
    )


def revisions_run(spark: SparkSession, landing: str, base: str, files_per_batch: int = 1) -> DataFrame:
    """How often each 1-minute zone mean was revised after it was first published.

    The record files in ``landing`` are streamed in arrival order into per-zone
    means in update mode with no watermark, so every micro-batch re-emits exactly
    the windows its rows changed, late rows included. Per window: ``revisions`` is
    the number of emissions after the first, ``first_batch`` and ``last_batch``
    the micro-batches of the first and last emission, and the means as first
    published and as they finally stand, which equal the complete-mode means.
    Windows never revised are left out.
    """
    records = stream_records(spark, landing, TH.topic, max_files_per_trigger=files_per_batch)
    zoned = zoning.with_zone(messages.ingest(records, TH))
    handles = jobs.watermarked_job(zoned, ("temperature",), base, "zone_minute_avg_emissions", "update", lateness=None)
    await_all(handles.queries)
    if not paths.exists(spark, handles.tables["table"]):
        return spark.createDataFrame([], REVISIONS_SCHEMA)
    emitted = spark.read.parquet(handles.tables["table"])
    ordered = F.struct("batch", "avg_temperature")
    summary = emitted.groupBy("window_start", "window_end", ZONE_ID).agg(
        (F.count(F.lit(1)) - 1).alias("revisions"),
        F.min("batch").cast("int").alias("first_batch"),
        F.max("batch").cast("int").alias("last_batch"),
        F.min(ordered)["avg_temperature"].alias("first_avg_temperature"),
        F.max(ordered)["avg_temperature"].alias("final_avg_temperature"),
    )
    return summary.filter(F.col("revisions") > 0)


REVISIONS_SCHEMA = (
    "window_start timestamp, window_end timestamp, zoneId string, revisions bigint, first_batch int, "
    "last_batch int, first_avg_temperature double, final_avg_temperature double"
)


UPDATES_SCHEMA = (
    "window_start timestamp, window_end timestamp, zoneId string, avg_temperature double, avg_humidity double, "
    "batch_id int"
)


def late_rows_run(
    spark: SparkSession, landing: str, base: str, lateness_seconds: float = 60.0, files_per_batch: int = 1
) -> jobs.JobHandles:
    """The watermarked 1-minute zone means over the record files in ``landing``,
    and beside them the rows they drop.

    Files are taken in arrival order, ``files_per_batch`` per micro-batch. Both
    queries read the same stream and run as one group; the side table holds each
    diverted reading with its window, the watermark it missed and its batch.
    """

    def zoned():
        records = stream_records(spark, landing, TH.topic, max_files_per_trigger=files_per_batch)
        return zoning.with_zone(messages.ingest(records, TH))

    lateness = f"{int(lateness_seconds)} seconds"
    aggregate = jobs.watermarked_job(zoned(), TH.measures, base, "zone_minute_avg_final", lateness=lateness)
    try:
        side = jobs.late_rows_job(zoned(), base, "late_rows", lateness_seconds=lateness_seconds)
    except BaseException:
        for q in aggregate.queries:
            q.stop()
        raise
    await_all(aggregate.queries + side.queries)
    return jobs.JobHandles(aggregate.queries + side.queries, {"aggregate": aggregate.tables["table"], **side.tables})


LATE_ROWS_SCHEMA = (
    "sensorId string, temperature double, humidity double, timestamp timestamp, zoneId string, "
    "window_start timestamp, window_end timestamp, watermark timestamp, batch_id int"
)


def read_late_rows(spark: SparkSession, handles: jobs.JobHandles) -> DataFrame:
    """The side table of a :func:`late_rows_run`; empty when no row was late."""
    path = handles.tables["table"]
    if not paths.exists(spark, path):
        return spark.createDataFrame([], LATE_ROWS_SCHEMA)
    return spark.read.schema(LATE_ROWS_SCHEMA).parquet(path)


def raw_table_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table streamed into a new table under its checkpoint; returns it."""
    base = run_folder(spark, "raw_table_sink")
    handles = jobs.append_job(_raw_stream(spark, folder), base, RAW)
    return _finish(spark, handles, "table").select(*RAW_SCHEMA.fieldNames())


def snapshot_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table streamed into a complete 1-minute zone-mean snapshot."""
    base = run_folder(spark, "snapshot_sink")
    handles = jobs.snapshot_job(_raw_stream(spark, folder), TH.measures, base, "zone_minute_avg")
    await_all(handles.queries)
    return read_snapshot(spark, handles.tables["snapshot"])


def zone_climate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on zones that stayed too cold, too hot, too dry or too rich in CO2, kept current
    from the feed of all topics."""
    checked = zoning.check_registry(read_table(spark, folder, ZONES))
    handles = alerts.alert_job(topic_stream(spark, folder), checked, run_folder(spark, "climate_alerts"))
    await_all(handles.queries)
    return read_snapshot(spark, handles.tables["alerts"])


def stream_raw_table_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table streamed into complete hourly zone means with row counts."""
    base = run_folder(spark, "raw_table_hourly")
    handles = jobs.snapshot_job(
        _raw_stream(spark, folder), TH.measures, base, "zone_hourly_avg", window="1 hour", lateness=None, counts=True
    )
    await_all(handles.queries)
    return read_snapshot(spark, handles.tables["snapshot"])


def resumable_monitor(
    spark: SparkSession, landing: str, base: str, kind=TH, snapshot: bool = False, max_files: int | None = None
) -> jobs.JobHandles:
    """One run of restartable ingestion over the record files in ``landing``.

    Records already seen in this or an earlier run with the same ``base`` are
    skipped by record id, so a redelivery after a restart appends nothing twice;
    invalid records are quarantined. One query keeps the offsets seen and stores each new
    record; all outputs stream from that store. ``max_files`` bounds a micro-batch.
    Returns once every file present is processed.
    """
    kind = kind_of(kind)
    records = stream_records(spark, landing, kind.topic, max_files_per_trigger=max_files)
    unique = jobs.dedupe_job(records, base, f"records_{kind.name}")
    await_all(unique.queries)
    stored = {"recursiveFileLookup": "true"}
    records = stream_records(spark, unique.tables["table"], kind.topic, max_files_per_trigger=max_files, options=stored)
    handles = jobs.monitor(records, kind, base, snapshot=snapshot)
    await_all(handles.queries)
    return handles


def compactable_ingest(spark: SparkSession, landing: str, base: str, kind=TH, files_per_batch: int | None = None) -> str:
    """One run of raw ingestion over the record files in ``landing`` that no earlier run with
    the same ``base`` has read; returns the raw table's path.

    Every micro-batch leaves its own small files there.
    :func:`zonestream.sources.steps.compact` merges them, between runs or during one;
    :func:`read_raw` reads the table.
    """
    kind = kind_of(kind)
    records = stream_records(spark, landing, kind.topic, max_files_per_trigger=files_per_batch)
    handles = jobs.monitor(records, kind, base, snapshot=False, compactable=True)
    await_all(handles.queries)
    return handles.tables["raw"]


def read_raw(spark: SparkSession, path: str, kind=TH) -> DataFrame:
    """The rows of a raw table that :func:`compactable_ingest` writes."""
    return read_steps(spark, path, kind_of(kind).zoned_schema)


def dedupe_records_run(spark: SparkSession, landing: str, base: str, name: str = "records") -> jobs.JobHandles:
    """One run of the record-dedupe stream over the files in ``landing``: each record
    id is emitted the first time it is seen, across runs sharing ``base``."""
    handles = jobs.dedupe_job(stream_records(spark, landing), base, name)
    await_all(handles.queries)
    return handles


def publish_run(spark: SparkSession, landing: str, base: str, max_files: int | None = None) -> jobs.JobHandles:
    """Publish the readings of all record files in ``landing`` that no earlier run with the same ``base`` has read."""
    handles = jobs.publish_job(stream_records(spark, landing, max_files_per_trigger=max_files), base)
    await_all(handles.queries)
    return handles
