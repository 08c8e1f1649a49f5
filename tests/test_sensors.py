"""Hourly series, normal ranges and their tables, on small rows made here."""

from __future__ import annotations

import math

import numpy as np

from tests.rows import at
from zonestream.operators.medians import exact_quantiles
from zonestream.operators.ranges import with_normal_range
from zonestream.operators.series import hourly_series
from zonestream.plans.sensors import set_abnormal_apart

READING = "sensorId string, temperature double, timestamp timestamp"


def readings(spark, *rows):
    return spark.createDataFrame([(s, v, at(f"2024-03-01 {t}")) for s, v, t in rows], READING)


def series(rows):
    return [(r.sensorId, r.window_start.hour, r.readings, r.avg_temperature) for r in rows.orderBy("sensorId", "window_start").collect()]


def test_values_hold_until_the_next_reading_and_fill_empty_hours(spark):
    rows = readings(
        spark, ("a", 10.0, "01:30:00"), ("a", 20.0, "01:45:00"), ("a", 40.0, "04:15:00"), ("b", 5.0, "23:00:00"),
        ("a", 20.0, "01:45:00"), ("a", 1.0, "01:45:00"),
    )
    found = series(hourly_series(rows, "sensorId", "timestamp", ["temperature"]))
    assert found == [("a", 1, 4, 15.0), ("a", 2, 0, 20.0), ("a", 3, 0, 20.0), ("a", 4, 1, 35.0), ("b", 23, 1, 5.0)]


def test_a_repeated_reading_changes_only_the_count(spark):
    rows = readings(spark, ("a", 10.0, "01:30:00"), ("a", 20.0, "02:45:00"))
    once, twice = (series(hourly_series(r, "sensorId", "timestamp", ["temperature"])) for r in (rows, rows.union(rows)))
    assert [(s, h, 2 * n, v) for s, h, n, v in once] == twice


def test_series_of_no_readings_is_empty(spark):
    assert hourly_series(readings(spark).limit(0), "sensorId", "timestamp", ["temperature"]).isEmpty()


def test_quantiles_equal_sorting(spark):
    rng = np.random.default_rng(5)
    groups = {"one": [7.5], "two": [1.0, 2.0], "ties": [3.0] * 50 + [4.0] * 3, "many": rng.normal(0, 40, 501).round(2).tolist()}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]], "g string, v double")
    wanted = {"least": 0.0, "q1": 0.25, "p90": 0.9, "most": 1.0}
    for r in exact_quantiles(rows, ["g"], "v", wanted, count="n").collect():
        assert r.n == len(groups[r.g])
        assert np.allclose([r[name] for name in wanted], np.quantile(groups[r.g], list(wanted.values())), rtol=1e-12)


def test_ranges_come_from_the_sensor_or_from_all_and_tables_split(spark, scratch):
    history = readings(
        spark, *[("a", float(i % 5), "01:00:00") for i in range(40)], *[("b", 100.0, "01:00:00")] * 19, ("a", math.nan, "02:00:00")
    )
    live = readings(
        spark, ("a", 9.0, "03:00:00"), ("a", 9.5, "03:00:00"), ("a", math.inf, "03:00:00"), ("b", 9.5, "03:00:00"), ("c", math.nan, "03:00:00")
    )
    judged = with_normal_range(live, history, "sensorId", ["temperature"])
    tables = set_abnormal_apart(judged, scratch)
    apart = spark.read.parquet(tables["abnormal_readings"]).collect()
    assert sorted((r.sensorId, str(r.temperature)) for r in apart) == [("a", "9.5"), ("a", "inf"), ("c", "nan")]
    assert {(r.low_temperature, r.high_temperature) for r in apart if r.sensorId == "a"} == {(-5.0, 9.0)}
    assert spark.read.parquet(tables["clean_readings"]).count() == 2


def test_without_history_only_values_that_are_not_finite_stand_out(spark, scratch):
    live = readings(spark, ("a", 1e9, "03:00:00"), ("a", 1.0, "03:00:00"))
    judged = with_normal_range(live, live.limit(0), "sensorId", ["temperature"])
    assert [r.low_temperature for r in judged.collect()] == [None, None]
    tables = set_abnormal_apart(judged, scratch)
    assert spark.read.parquet(tables["abnormal_readings"]).isEmpty()
    assert spark.read.parquet(tables["clean_readings"]).count() == 2
