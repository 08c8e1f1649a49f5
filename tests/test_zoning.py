"""Zone lookup from the fixed mapping and from the registry."""

from __future__ import annotations

import pytest

from tests.rows import at
from zonestream.kinds import TEMPERATURE_HUMIDITY, ZONES_SCHEMA
from zonestream.operators import zoning


def readings(spark, ids):
    rows = [(s, 1.0, 2.0, at("2023-07-05 12:00:00")) for s in ids]
    return spark.createDataFrame(rows, TEMPERATURE_HUMIDITY.reading_schema)


def test_default_mapping_is_exact(spark):
    ids = ["sensor1", "sensor3", "sensor4", "sensor9", "sensor10", "Sensor1", " sensor1", "", "sensör-7", None]
    got = {r["sensorId"]: r["zoneId"] for r in zoning.with_zone(readings(spark, ids)).collect()}
    assert got == {
        "sensor1": "zona1",
        "sensor3": "zona1",
        "sensor4": "zone2",
        "sensor9": "zone3",
        "sensor10": "unknown",
        "Sensor1": "unknown",
        " sensor1": "unknown",
        "": "unknown",
        "sensör-7": "unknown",
        None: "unknown",
    }


def test_mapping_and_default_are_parameters(spark):
    got = zoning.with_zone(readings(spark, ["a", "b"]), {"a": "north"}, default="elsewhere").collect()
    assert sorted((r["sensorId"], r["zoneId"]) for r in got) == [("a", "north"), ("b", "elsewhere")]


def test_registry_join_keeps_rows_and_ignores_repeats(spark):
    registry = spark.createDataFrame(
        [("sensor1", "zona1"), ("sensor1", "zona1"), ("sensor2", None), ("sensor3 ", "zone9")], ZONES_SCHEMA
    )
    zoned = zoning.with_registry_zone(readings(spark, ["sensor1", "sensor1", "sensor2", "sensor3", "x"]), registry)
    got = sorted((r["sensorId"], r["zoneId"]) for r in zoned.collect())
    assert got == [("sensor1", "zona1"), ("sensor1", "zona1"), ("sensor2", "unknown"), ("sensor3", "unknown"), ("x", "unknown")]


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_registry_join_is_the_same_broadcast_or_shuffled(spark, limit):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    registry = spark.createDataFrame([("sensor1", "a"), ("sensor2", "b")], ZONES_SCHEMA)
    zoned = zoning.check_registry(registry).join_to(readings(spark, ["sensor1", "sensor2", "sensor5"]))
    try:
        assert sorted(r["zoneId"] for r in zoned.collect()) == ["a", "b", "unknown"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_registry_with_two_zones_for_a_sensor_is_refused(spark):
    registry = spark.createDataFrame([("sensor1", "a"), ("sensor1", None), ("sensor2", "b")], ZONES_SCHEMA)
    with pytest.raises(zoning.RegistryConflict, match="sensor1"):
        zoning.with_registry_zone(readings(spark, ["sensor1"]), registry)
    dup = {r["sensorId"]: (r["copies"], r["zones"]) for r in zoning.registry_duplicates(registry).collect()}
    assert dup == {"sensor1": (2, 2)}


def test_nest_exposes_the_flat_values(spark):
    nested = zoning.nest(zoning.with_zone(readings(spark, ["sensor1"])), TEMPERATURE_HUMIDITY)
    row = nested.selectExpr("reading.sensorId", "reading.timestamp", "zoneId").first()
    assert (row[0], row[2]) == ("sensor1", "zona1")
    assert nested.schema["zoneId"].nullable
