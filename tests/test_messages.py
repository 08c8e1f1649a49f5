"""Payload verdicts, ingestion and encoding."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.rows import at, records
from zonestream.kinds import CO2, SOIL_MOISTURE, TEMPERATURE_HUMIDITY
from zonestream.operators import messages

# Temperature/humidity payloads and the verdicts the parse rules give them.
EDGE_CASES = [
    ("sensor1,25.5,60.0,1999-01-01 00:00:00.0", "ok"),
    ("sensor1, 25.5 ,60.0", "ok"),
    ("sensor4,8.869386358578701E-4,1.0", "ok"),
    ("sensor7,-500,900", "ok"),
    ("sensor1,NaN,Infinity", "ok"),
    ("sensor1,-Infinity,+NaN", "ok"),
    ("sensor1,1.5d,2F", "ok"),
    ("sensor1,1.,.5", "ok"),
    ("sensor1,1e400,-0.0", "ok"),
    ("sensor-defective-3,1,2", "ok"),
    ("Sensor1,1,2", "ok"),
    (",1,2", "ok"),
    ("sensor1,\t2\n,3", "ok"),
    ("sensor1,25.5", "missing_field"),
    ("", "missing_field"),
    ("sensor1,25.5,", "bad_number"),
    ("sensor1,,60.0", "bad_number"),
    ("sensor1,abc,60.0", "bad_number"),
    ('"a,b",1,2', "bad_number"),
    ("sensor1,nan,1", "bad_number"),
    ("sensor1,inf,1", "bad_number"),
    ("sensor1,0x1p3,1", "bad_number"),
    ("sensor1,1_000,1", "bad_number"),
    ("sensor1,25..1,1", "bad_number"),
    ("sensor1,1e,1", "bad_number"),
    ("sensor1,N/A,1", "bad_number"),
    ("sensor1,1,2\u2028", "bad_number"),
    ("sensor1,1,2 ", "ok"),
    (None, "null_payload"),
]


def test_verdicts_follow_the_parse_rules(spark):
    payloads = [p for p, _ in EDGE_CASES]
    got = messages.validate(records(spark, payloads)).orderBy("offset").collect()
    assert [r["verdict"] for r in got] == [v for _, v in EDGE_CASES]


def test_ingest_reads_a_plain_payload(spark):
    row = messages.ingest(records(spark, ["sensor1,25.5,60.0"]), TEMPERATURE_HUMIDITY).first()
    assert (row["sensorId"], row["temperature"], row["humidity"]) == ("sensor1", 25.5, 60.0)
    assert row["timestamp"].replace(tzinfo=None) == at("2023-07-05 12:00:00").replace(tzinfo=None)


def test_ingest_co2_and_soil_moisture(spark):
    co2 = messages.ingest(records(spark, ["sensor1,400.0", "sensor2,x"], "co2"), CO2).collect()
    assert [(r["sensorId"], r["co2Level"]) for r in co2] == [("sensor1", 400.0)]
    soil = messages.ingest(records(spark, ["s,1e3,2025-03-03 01:00:00.1"], "soil_moisture"), SOIL_MOISTURE).first()
    assert soil["soilMoisture"] == 1000.0


def test_ingest_keeps_odd_values_and_envelope_time(spark):
    payloads = [p for p, v in EDGE_CASES if v == "ok"]
    got = messages.ingest(records(spark, payloads), TEMPERATURE_HUMIDITY).orderBy("timestamp").collect()
    assert len(got) == len(payloads)
    assert got[0]["temperature"] == 25.5 and got[0]["timestamp"].year == 2023
    assert got[2]["temperature"] == 8.869386358578701e-4
    assert math.isnan(got[4]["temperature"]) and got[4]["humidity"] == math.inf
    assert got[5]["temperature"] == -math.inf and math.isnan(got[5]["humidity"])
    assert got[8]["temperature"] == math.inf
    assert [r["sensorId"] for r in got[9:12]] == ["sensor-defective-3", "Sensor1", ""]


def test_fail_mode_names_the_verdict(spark):
    df = messages.ingest(records(spark, ["sensor1,1,2", "sensor1,abc,2"]), TEMPERATURE_HUMIDITY, on_invalid="fail")
    with pytest.raises(Exception, match="bad_number"):
        df.collect()


def test_fail_mode_checks_even_when_no_value_is_used(spark):
    df = messages.ingest(records(spark, ["sensor1,25.5"]), TEMPERATURE_HUMIDITY, on_invalid="fail")
    with pytest.raises(Exception, match="missing_field"):
        df.select(F.lit(1)).count()


def test_quarantine_and_ok_rows_account_for_every_record(spark):
    judged = messages.with_verdict(records(spark, [p for p, _ in EDGE_CASES]))
    bad = messages.quarantine(judged).count()
    ok = judged.filter("verdict = 'ok'").count()
    assert bad + ok == len(EDGE_CASES)


def test_encode_round_trips_every_double(spark):
    values = [0.1, -0.0, 1.0e7, 8.869386358578701e-4, 1e-300, 123456789.123, math.nan, math.inf, -math.inf, -999.0]
    rows = [(f"s{i}", v, -v, at("2024-02-29 23:59:59.067")) for i, v in enumerate(values)]
    readings = spark.createDataFrame(rows, TEMPERATURE_HUMIDITY.reading_schema)
    encoded = messages.encode(readings, TEMPERATURE_HUMIDITY)
    back = messages.ingest(encoded.select(F.col("value").cast("binary").alias("value"), "timestamp"), TEMPERATURE_HUMIDITY)
    got = {r["sensorId"]: (r["temperature"], r["humidity"]) for r in back.collect()}
    for name, v, w, _ in rows:
        for a, b in zip(got[name], (v, w)):
            assert (math.isnan(a) and math.isnan(b)) or (a == b and math.copysign(1, a) == math.copysign(1, b))


def test_encode_writes_timestamp_text_like_java(spark):
    rows = [("s", 1.0, 2.0, at(t)) for t in ("2023-07-05 12:00:00", "2023-07-05 12:00:00.670", "2023-07-05 12:00:00.067")]
    readings = spark.createDataFrame(rows, TEMPERATURE_HUMIDITY.reading_schema)
    got = sorted(r["value"] for r in messages.encode(readings, TEMPERATURE_HUMIDITY).collect())
    assert got == ["s,1.0,2.0,2023-07-05 12:00:00.0", "s,1.0,2.0,2023-07-05 12:00:00.067", "s,1.0,2.0,2023-07-05 12:00:00.67"]


@pytest.mark.parametrize("row", [("a,b", 1.0, 2.0), (None, 1.0, 2.0), ("s", None, 2.0)])
def test_encode_refuses_what_would_not_read_back(spark, row):
    readings = spark.createDataFrame([(*row, at("2023-07-05 12:00:00"))], TEMPERATURE_HUMIDITY.reading_schema)
    with pytest.raises(Exception, match="cannot encode"):
        messages.encode(readings, TEMPERATURE_HUMIDITY).collect()


def test_encode_rejects_an_unknown_kind(spark):
    readings = spark.createDataFrame([], TEMPERATURE_HUMIDITY.reading_schema)
    with pytest.raises(ValueError):
        messages.encode(readings, "pressure")


def test_records_are_keyed_by_sensor(spark):
    readings = spark.createDataFrame([("sensör-7", 400.0, at("2023-07-05 12:00:00"))], CO2.reading_schema)
    rec = messages.to_records(readings, CO2).first()
    assert bytes(rec["key"]) == "sensör-7".encode() and rec["topic"] == "co2"
    assert bytes(rec["value"]).decode() == "sensör-7,400.0,2023-07-05 12:00:00.0"


def test_payload_time_is_utc_whatever_the_session_zone(spark):
    readings = spark.createDataFrame([("s", 1.0, 2.0, at("2024-03-10 09:30:00.5"))], TEMPERATURE_HUMIDITY.reading_schema)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        text = messages.encode(readings, TEMPERATURE_HUMIDITY).first()["value"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert text == "s,1.0,2.0,2024-03-10 09:30:00.5"
