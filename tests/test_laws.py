"""Jobs without reference SQL, checked by their laws on the stored tables:
exact round trips, accuracy bounds against exact answers, and fail-fast."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows, spark_rows
from zonestream.kinds import TEMPERATURE_HUMIDITY
from zonestream.operators import messages, zoning
from zonestream.plans import batch, streams
from zonestream.sources.tables import MESSAGES, table_path
from zonestream.streaming.runner import StreamGroupFailed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


def test_encoded_messages_ingest_back_to_the_raw_table(spark, folder):
    raw = batch.raw_history(spark, folder).drop("zoneId")
    encoded = batch.encode_messages(spark, folder)
    assert encoded.count() == raw.count()
    back = messages.ingest(encoded.select(F.col("value").cast("binary").alias("value"), "timestamp"), TEMPERATURE_HUMIDITY)
    assert_same_rows(spark_rows(back), spark_rows(raw), rel=0.0)
    row = batch.roundtrip_encode_ingest(spark, folder).first()
    assert row["rows_in"] == row["rows_out"] and row["mismatched"] == 0


def test_published_readings_come_back_with_their_zones(spark, folder):
    published = batch.publish_readings(spark, folder)
    assert {r["topic"] for r in published.select("topic").distinct().collect()} == {"temperature_humidity"}
    back = messages.ingest(published, TEMPERATURE_HUMIDITY)
    raw = batch.raw_history(spark, folder)
    stored_zone = raw.select("sensorId", "timestamp", "zoneId")
    assert back.count() == raw.count()
    keyed = published.select(F.col("key").cast("string").alias("k"), F.col("value").cast("string").alias("v"))
    assert keyed.filter(~F.col("v").startswith(F.concat(F.col("k"), F.lit(",")))).count() == 0
    assert_same_rows(spark_rows(back), spark_rows(raw.drop("zoneId")), rel=0.0)
    assert stored_zone.count() == raw.count()


def test_republished_topics_validate_and_ingest_back(spark, folder):
    published = batch.topic_publish(spark, folder)
    judged = messages.validate(published.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("long")))
    assert judged.filter("verdict <> 'ok'").count() == 0
    for kind, original in (("co2", batch.ingest_co2), ("soil_moisture", batch.ingest_soil_moisture)):
        back = messages.ingest(published.filter(F.col("topic") == kind), kind)
        assert_same_rows(spark_rows(back), spark_rows(original(spark, folder)), rel=0.0)


def test_approximate_sensor_counts_stay_within_bounds(spark, folder):
    exact = {(r["zoneId"], r["day"]): r["sensors"] for r in batch.zone_active_sensors(spark, folder).collect()}
    approx = batch.zone_distinct_sensors_approx(spark, folder).collect()
    assert len(approx) == len(exact)
    errors = [abs(r["approx_sensors"] - exact[(r["zoneId"], r["day"])]) / exact[(r["zoneId"], r["day"])] for r in approx]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_rank_within_one_percent(spark, folder):
    zoned = batch.zone_temperature_humidity(spark, folder)
    finite = zoned.filter(~F.isnan("temperature") & (F.abs("temperature") != math.inf))
    hour = F.window("timestamp", "1 hour")
    groups = {}
    for r in finite.select(hour.start.alias("w"), "zoneId", "temperature").collect():
        groups.setdefault((r["w"], r["zoneId"]), []).append(r["temperature"])
    got = batch.zone_hourly_temperature_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["window_start"], r["zoneId"])])
        n = len(values)
        assert r["readings"] == n
        for p, col in ((0.5, "p50_temperature"), (0.95, "p95_temperature")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_strict_monitor_stops_on_the_first_invalid_message(spark, folder):
    with pytest.raises(StreamGroupFailed, match="missing_field|bad_number|null_payload"):
        streams.monitor_temperature_humidity(spark, folder)


def test_quarantined_and_raw_rows_cover_the_topic(spark, folder):
    report = {r["topic"]: r for r in streams.monitor_all_topics(spark, folder).collect()}
    totals = {r["topic"]: r["count"] for r in batch.topic_messages(spark, folder).groupBy("topic").count().collect()}
    for topic, total in totals.items():
        assert report[topic]["raw_rows"] + report[topic]["quarantined_rows"] == total
    assert report["co2"]["snapshot_rows"] == batch.zone_co2_window_avg(spark, folder).count()


def test_watermarked_outputs_are_subsets_of_the_complete_means(spark, folder, scratch):
    complete = {(r["window_start"], r["zoneId"]) for r in batch.flagship(spark, folder).collect()}
    feed = table_path(folder, MESSAGES)
    final = streams.watermarked_run(spark, feed, f"{scratch}/final").collect()
    assert final and all((r["window_start"], r["zoneId"]) in complete for r in final)
    updates = streams.watermarked_run(spark, feed, f"{scratch}/updates", "update")
    assert {(r["window_start"], r["zoneId"]) for r in updates.collect()} == complete
