"""Window means over a two-reading example, one minute apart."""

from __future__ import annotations

import math

import pytest

from tests.rows import at
from zonestream.kinds import TEMPERATURE_HUMIDITY
from zonestream.operators import zoning
from zonestream.operators.aggregates import window_means, window_quantiles, zone_averages


def example(spark):
    rows = [("sensor1", 25.0, 60.0, at("2023-07-05 12:00:00")), ("sensor1", 26.0, 61.0, at("2023-07-05 12:01:00"))]
    return zoning.with_zone(spark.createDataFrame(rows, TEMPERATURE_HUMIDITY.reading_schema))


@pytest.mark.parametrize(
    "duration, expected",
    [
        ("1 minute", [("12:00", "zona1", 25.0, 60.0), ("12:01", "zona1", 26.0, 61.0)]),
        ("2 minutes", [("12:00", "zona1", 25.5, 60.5)]),
    ],
)
def test_two_readings_per_window(spark, duration, expected):
    got = zone_averages(example(spark), ["temperature", "humidity"], duration).orderBy("window_start").collect()
    assert [(r["window_start"].strftime("%H:%M"), r["zoneId"], r["avg_temperature"], r["avg_humidity"]) for r in got] == expected


def test_empty_measure_list_is_an_error(spark):
    with pytest.raises(ValueError):
        zone_averages(example(spark), [])


def test_nan_and_infinities_spread(spark):
    t = at("2023-07-05 12:00:00")
    rows = [("a", math.nan, math.inf, t), ("a", 1.0, 1.0, t), ("b", math.inf, math.inf, t), ("b", -math.inf, 1.0, t)]
    readings = spark.createDataFrame(rows, TEMPERATURE_HUMIDITY.reading_schema)
    got = {r["sensorId"]: r for r in window_means(readings, ["temperature", "humidity"], keys=["sensorId"]).collect()}
    assert math.isnan(got["a"]["avg_temperature"]) and got["a"]["avg_humidity"] == math.inf
    assert math.isnan(got["b"]["avg_temperature"]) and got["b"]["avg_humidity"] == math.inf


def test_seven_minute_windows_start_at_the_epoch(spark):
    rows = [("sensor1", 1.0, 1.0, at("2024-01-01 00:00:00"))]
    readings = zoning.with_zone(spark.createDataFrame(rows, TEMPERATURE_HUMIDITY.reading_schema))
    start = zone_averages(readings, ["temperature"], "7 minutes").first()["window_start"]
    epoch_minutes = int(at("2024-01-01 00:00:00").timestamp() // 60)
    assert start.minute == (epoch_minutes - epoch_minutes % 7) % 60


def test_quantiles_are_group_values_within_rank_tolerance(spark):
    t = at("2023-07-05 12:00:00")
    values = [float(v) for v in range(1, 1001)] + [math.nan, math.inf]
    rows = [("sensor1", v, 0.0, t) for v in values]
    readings = zoning.with_zone(spark.createDataFrame(rows, TEMPERATURE_HUMIDITY.reading_schema))
    row = window_quantiles(readings, "temperature", [0.5, 0.95], "1 hour").first()
    assert row["readings"] == 1000
    assert abs(row["p50_temperature"] - 500) <= 10 and abs(row["p95_temperature"] - 950) <= 10
