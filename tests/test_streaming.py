"""Streams over real micro-batches: output modes, restarts, job groups."""

from __future__ import annotations

import os
import shutil

import pytest

from tests.frames import assert_same_rows, spark_rows
from tests.rows import at
from zonestream.kinds import RECORD_SCHEMA, TEMPERATURE_HUMIDITY
from zonestream.operators import messages, zoning
from zonestream.operators.aggregates import zone_averages
from zonestream.plans import batch
from zonestream.sources.sinks import read_snapshot
from zonestream.sources.steps import read_steps
from zonestream.sources.topics import stream_records
from zonestream.streaming import jobs
from zonestream.streaming.runner import StreamGroupFailed, await_all

# Late-data scenario, all in zone zona1 on 2023-07-05: batch 1 advances event time,
# batch 2 is a spacer, batch 3 brings one row for a closed window and one for an open one.
LATE_BATCHES = [
    [("12:00:10", 10.0), ("12:00:50", 20.0)],
    [("12:05:00", 30.0)],
    [("12:05:30", 50.0)],
    [("12:00:30", 90.0), ("12:04:10", 70.0)],
]


def land_batches(spark, landing, batches, first_offset=0):
    """Write one record file per batch, with increasing modification times."""
    os.makedirs(landing, exist_ok=True)
    offset = first_offset
    for i, rows in enumerate(batches):
        recs = []
        for clock, temp in rows:
            recs.append((b"sensor1", f"sensor1,{temp},50".encode(), "temperature_humidity", 0, offset, at(f"2023-07-05 {clock}"), 0))
            offset += 1
        out = os.path.join(landing, f"_tmp{offset}")
        spark.createDataFrame(recs, RECORD_SCHEMA).coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        target = os.path.join(landing, f"batch-{offset:06d}.parquet")
        shutil.move(os.path.join(out, part), target)
        stamp = 1_700_000_000 + offset
        os.utime(target, (stamp, stamp))
    return offset


def zoned_stream(spark, landing):
    records = stream_records(spark, landing, "temperature_humidity", max_files_per_trigger=1)
    return zoning.with_zone(messages.ingest(records, TEMPERATURE_HUMIDITY))


def means(spark, table):
    rows = (spark.read.parquet(table) if isinstance(table, str) else table).select("window_start", "avg_temperature").collect()
    return sorted((r[0].strftime("%H:%M"), r[1]) for r in rows)


def test_complete_mode_never_drops_late_rows(spark, scratch):
    land_batches(spark, f"{scratch}/in", LATE_BATCHES)
    handles = jobs.snapshot_job(zoned_stream(spark, f"{scratch}/in"), ("temperature",), f"{scratch}/out", "snap")
    await_all(handles.queries)
    assert means(spark, read_snapshot(spark, handles.tables["snapshot"])) == [("12:00", 40.0), ("12:04", 70.0), ("12:05", 40.0)]


def test_update_mode_re_emits_changed_windows_and_drops_late_rows(spark, scratch):
    land_batches(spark, f"{scratch}/in", LATE_BATCHES)
    handles = jobs.watermarked_job(
        zoned_stream(spark, f"{scratch}/in"), ("temperature",), f"{scratch}/out", "upd", "update"
    )
    await_all(handles.queries)
    assert means(spark, handles.tables["table"]) == [("12:00", 15.0), ("12:04", 70.0), ("12:05", 30.0), ("12:05", 40.0)]


def test_append_mode_emits_closed_windows_once(spark, scratch):
    land_batches(spark, f"{scratch}/in", LATE_BATCHES)
    handles = jobs.watermarked_job(zoned_stream(spark, f"{scratch}/in"), ("temperature",), f"{scratch}/out", "fin")
    await_all(handles.queries)
    assert means(spark, handles.tables["table"]) == [("12:00", 15.0)]


def test_raw_table_survives_restart_and_replay(spark, scratch):
    landing, base = f"{scratch}/in", f"{scratch}/tables"
    last = land_batches(spark, landing, LATE_BATCHES)

    def run():
        await_all(jobs.append_job(zoned_stream(spark, landing), base, "raw").queries)
        return spark.read.parquet(f"{base}/raw").count()

    assert run() == 6
    assert run() == 6
    commits = f"{base}/raw_chk/commits"
    newest = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.makedirs(f"{scratch}/held", exist_ok=True)
    shutil.move(f"{commits}/{newest}", f"{scratch}/held/{newest}")
    if os.path.exists(f"{commits}/.{newest}.crc"):
        shutil.move(f"{commits}/.{newest}.crc", f"{scratch}/held/.{newest}.crc")
    assert run() == 6
    land_batches(spark, landing, [[("13:00:00", 1.0), ("13:00:01", 2.0)]], first_offset=last)
    assert run() == 8


def test_failing_query_stops_its_group(spark, scratch):
    landing = f"{scratch}/in"
    os.makedirs(landing)
    # A made-up feed with one unparsable record.
    recs = [(None, b"sensor1,1,2", "temperature_humidity", 0, 0, at("2023-07-05 12:00:00"), 0),
            (None, b"sensor1,x,2", "temperature_humidity", 0, 1, at("2023-07-05 12:00:01"), 0)]
    spark.createDataFrame(recs, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    handles = jobs.monitor(stream_records(spark, landing, "temperature_humidity"), TEMPERATURE_HUMIDITY,
                           f"{scratch}/tables", on_invalid="fail")
    with pytest.raises(StreamGroupFailed, match="bad_number"):
        await_all(handles.queries)
    assert not any(q.isActive for q in handles.queries)


def test_complete_snapshot_equals_batch_however_split(spark, scratch, data_root):
    folder = os.path.join(data_root, "sf0.001")
    landing = f"{scratch}/in"
    spark.read.parquet(f"{folder}/sensor_messages.parquet").repartition(5).write.parquet(landing)
    handles = jobs.monitor(stream_records(spark, landing, "temperature_humidity", max_files_per_trigger=1),
                           TEMPERATURE_HUMIDITY, f"{scratch}/tables")
    await_all(handles.queries)
    assert_same_rows(spark_rows(read_snapshot(spark, handles.tables["snapshot"])), spark_rows(batch.flagship(spark, folder)))
    raw = spark.read.parquet(handles.tables["raw"])
    assert_same_rows(spark_rows(raw), spark_rows(batch.zone_temperature_humidity(spark, folder)))
    quarantined = spark.read.parquet(handles.tables["quarantine"]).count()
    total = spark.read.parquet(f"{folder}/sensor_messages.parquet").filter("topic = 'temperature_humidity'").count()
    assert raw.count() + quarantined == total


def test_redelivered_records_are_emitted_once_and_late_new_ones_kept(spark, scratch):
    landing = f"{scratch}/in"
    first = land_batches(spark, landing, [[("12:00:00", 1.0), ("12:00:01", 2.0), ("12:00:02", 3.0)]])
    # The second file repeats offset 1 with the same content, then brings offset 3 and one that is hours late.
    recs = [(b"sensor1", b"sensor1,2.0,50", "temperature_humidity", 0, 1, at("2023-07-05 12:00:01"), 0),
            (b"sensor1", b"sensor1,4.0,50", "temperature_humidity", 0, first, at("2023-07-05 12:00:03"), 0),
            (b"sensor1", b"sensor1,5.0,50", "temperature_humidity", 0, first + 1, at("2023-07-05 02:00:00"), 0)]
    spark.createDataFrame(recs, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/second")
    part = [f for f in os.listdir(f"{scratch}/second") if f.endswith(".parquet")][0]
    shutil.move(f"{scratch}/second/{part}", f"{landing}/later.parquet")
    os.utime(f"{landing}/later.parquet", (1_800_000_000, 1_800_000_000))
    handles = jobs.dedupe_job(stream_records(spark, landing, max_files_per_trigger=1), f"{scratch}/out", "records")
    await_all(handles.queries)
    offsets = sorted(r["offset"] for r in read_steps(spark, handles.tables["table"], RECORD_SCHEMA).collect())
    assert offsets == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("sink", ["console", "memory"])
def test_snapshot_can_go_to_console_or_memory(spark, scratch, data_root, sink):
    folder = os.path.join(data_root, "sf0.001")
    handles = jobs.monitor(stream_records(spark, f"{folder}/sensor_messages.parquet", "co2"), "co2",
                           f"{scratch}/tables", snapshot_sink=sink)
    await_all(handles.queries)
    if sink == "memory":
        assert_same_rows(spark_rows(spark.table(handles.tables["snapshot_view"])),
                         spark_rows(batch.zone_co2_window_avg(spark, folder)))
