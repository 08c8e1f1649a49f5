"""The live command, streamed publishing, strict monitoring, rezoning and the daily load."""

from __future__ import annotations

import os
import signal
import threading
import time

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows, spark_rows
from zonestream.__main__ import main
from zonestream.kinds import TEMPERATURE_HUMIDITY as TH
from zonestream.operators import messages, records, zoning
from zonestream.plans import batch, reports, streams
from zonestream.sources.sinks import read_snapshot
from zonestream.sources.topics import stream_records
from zonestream.streaming import jobs
from zonestream.streaming.runner import await_all


@pytest.fixture()
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def land(spark, source, landing):
    spark.read.parquet(source).write.mode("append").parquet(landing)


def test_follow_takes_what_arrives_and_stops_on_a_signal(spark, folder, scratch):
    landing, base = f"{scratch}/landing", f"{scratch}/tables"
    land(spark, f"{folder}/sensor_messages.parquet", landing)
    rows = batch.zone_temperature_humidity(spark, folder).count()
    seen = []

    def stored():
        try:
            return spark.read.parquet(f"{base}/raw_temperature_humidity_zone").count()
        except Exception:  # the table is not there before the first micro-batch
            return 0

    def wait_for(n):
        deadline = time.monotonic() + 90
        while stored() < n and time.monotonic() < deadline:
            time.sleep(0.5)
        seen.append(stored())

    def arrive():
        wait_for(rows)
        land(spark, f"{folder}/sensor_messages.parquet", landing)
        wait_for(2 * rows)
        os.kill(os.getpid(), signal.SIGTERM)

    thread = threading.Thread(target=arrive)
    thread.start()
    assert main(["follow", landing, base, "--trigger", "1 second", "--max-input", "1"]) == 0
    thread.join()
    assert seen == [rows, 2 * rows]


def test_streamed_publish_survives_a_restart(spark, folder, scratch):
    landing, base = f"{scratch}/landing", f"{scratch}/tables"
    readings = batch.all_readings(spark, folder)
    for runs in (1, 2):
        land(spark, f"{folder}/sensor_messages.parquet", landing)
        published = spark.read.parquet(streams.publish_run(spark, landing, base).tables["records"])
        assert published.count() == runs * readings.count()
    streams.publish_run(spark, landing, base)
    back = messages.ingest_all(spark.read.parquet(f"{base}/published"))
    assert_same_rows(spark_rows(back), spark_rows(readings.unionAll(readings)))


def test_strict_monitor_on_a_clean_feed_gives_the_batch_means(spark, folder, scratch):
    judged = messages.with_verdict(batch.topic_messages(spark, folder, TH.topic))
    judged.filter(F.col("verdict") == "ok").select(*records.RECORD_COLUMNS).write.parquet(f"{scratch}/clean")
    handles = jobs.monitor(stream_records(spark, f"{scratch}/clean", TH.topic), TH, f"{scratch}/tables", on_invalid="fail")
    await_all(handles.queries)
    assert_same_rows(spark_rows(read_snapshot(spark, handles.tables["snapshot"])), spark_rows(batch.flagship(spark, folder)))


def test_rezoning_replaces_the_table_only_when_complete(spark, scratch):
    table = f"{scratch}/raw"
    rows = [("a", 1.0, 2.0, "old"), ("b", 3.0, 4.0, "old"), ("b", 3.0, 4.0, "old")]
    raw = spark.createDataFrame(rows, "sensorId string, temperature double, humidity double, zoneId string")
    raw.withColumn("timestamp", F.timestamp_seconds(F.lit(60))).write.parquet(table)
    broken = spark.createDataFrame([("a", "new")], "sensorId string, zoneId string")
    failing = zoning.CheckedRegistry(broken.withColumn("zoneId", F.raise_error(F.lit("registry lost")).cast("string")), 1)
    with pytest.raises(Exception, match="registry lost"):
        batch.rezone_table(spark, table, failing)
    assert {r["zoneId"] for r in spark.read.parquet(table).collect()} == {"old"}
    batch.rezone_table(spark, table, zoning.check_registry(broken))
    got = sorted((r["sensorId"], r["zoneId"], r["previous_zoneId"]) for r in spark.read.parquet(table).collect())
    assert got == [("a", "new", "old"), ("b", "unknown", "old"), ("b", "unknown", "old")]


def test_loading_days_again_changes_nothing(spark, folder, scratch):
    feed, zones = batch.topic_messages(spark, folder), batch.registry(spark, folder)
    first = spark_rows(reports.load_by_day(spark, feed, zones, scratch))
    again = reports.load_by_day(spark, feed, zones, scratch)
    assert_same_rows(spark_rows(again), first)
    totals = again.agg(F.sum("records"), F.sum(F.col("loaded") + F.col("quarantined"))).first()
    assert totals[0] == totals[1] == records.dedupe(feed).count()


def test_forecast_beats_the_zone_median(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    history = batch.raw_history(spark, folder).filter(~F.isnan("temperature") & (F.abs("temperature") < float("inf")))
    zones = history.groupBy("zoneId").agg(F.median("temperature").alias("flat"))
    overall = history.agg(F.median("temperature")).first()[0]
    forecast = reports.forecast_zone_temperature(spark, folder).join(zones, "zoneId", "left")
    error, flat = forecast.agg(
        F.median(F.abs(F.col("actual_temperature") - F.col("predicted_temperature"))),
        F.median(F.abs(F.col("actual_temperature") - F.coalesce("flat", F.lit(overall)))),
    ).first()
    assert error <= 0.9 * flat
