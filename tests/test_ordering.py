"""Blocked ordered scans against brute force on small rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.rows import UTC, at
from zonestream.kinds import RECORD_SCHEMA, TEMPERATURE_HUMIDITY
from zonestream.operators.ordering import late_records, reading_sessions


def brute_late(rows, lateness_s):
    out = []
    for topic, part, off, ts in rows:
        earlier = [t for (tp, p, o, t) in rows if tp == topic and p == part and o < off]
        if earlier and ts < max(earlier) - dt.timedelta(seconds=lateness_s):
            lag = max(earlier) - ts
            out.append((topic, part, off, int(lag / dt.timedelta(milliseconds=1))))
    return sorted(out)


@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_late_records_match_brute_force(spark, block):
    rnd = random.Random(7)
    t0 = at("2025-03-03 00:00:00")
    rows = []
    for part in range(3):
        for off in range(40):
            ts = t0 + dt.timedelta(seconds=off * 30 + rnd.choice([0, 0, 0, -200, -61, -60, 45]))
            rows.append(("co2", part, 100 + off, ts))
    rows += rows[:5]  # exact copies of records
    records = spark.createDataFrame([(None, None, t, p, o, ts, 0) for t, p, o, ts in rows], RECORD_SCHEMA)
    got = sorted(tuple(r) for r in late_records(records, 60, block).select("topic", "partition", "offset", "lag_ms").collect())
    assert got == brute_late(rows, 60)
    assert got


def brute_sessions(times, gap_s):
    out = {}
    for sensor in {s for s, _ in times}:
        ts = sorted(t for s, t in times if s == sensor)
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if (t - last).total_seconds() >= gap_s:
                out[(sensor, start)] = (last + dt.timedelta(seconds=gap_s), n)
                start, n = t, 0
            last, n = t, n + 1
        out[(sensor, start)] = (last + dt.timedelta(seconds=gap_s), n)
    return out


def test_sessions_match_brute_force(spark):
    rnd = random.Random(3)
    t0 = at("2025-03-03 00:00:00")
    times = []
    for sensor in ("sensor4", "a", "b"):
        t = t0
        for _ in range(120):
            t += dt.timedelta(seconds=rnd.choice([0, 1, 30, 299, 599, 600, 601, 1500, 3600]))
            times.append((sensor, t))
    rows = [(s, 1.0, 1.0, t) for s, t in times]
    readings = spark.createDataFrame(rows, TEMPERATURE_HUMIDITY.reading_schema)
    got = {
        (r["sensorId"], r["session_start"].replace(tzinfo=UTC)): (r["session_end"].replace(tzinfo=UTC), r["readings"])
        for r in reading_sessions(readings, "sensorId", "timestamp", 600).collect()
    }
    assert got == brute_sessions(times, 600)


def test_gaps_match_brute_force(spark):
    from zonestream.operators.ordering import reading_gaps

    rnd = random.Random(5)
    t0 = at("2025-03-03 00:00:00")
    times = []
    for sensor in ("sensor4", "a"):
        t = t0
        for _ in range(150):
            t += dt.timedelta(seconds=rnd.choice([0, 5, 599, 600, 601, 3600, 7200]))
            times.append((sensor, t))
    expected = set()
    for sensor in {s for s, _ in times}:
        ts = sorted({t for s, t in times if s == sensor})
        for before, after in zip(ts, ts[1:]):
            if (after - before).total_seconds() >= 600:
                expected.add((sensor, before, after, int((after - before).total_seconds() * 1000)))
    readings = spark.createDataFrame([(s, 1.0, 1.0, t) for s, t in times], TEMPERATURE_HUMIDITY.reading_schema)
    got = {
        (r["sensorId"], r["silence_start"].replace(tzinfo=UTC), r["silence_end"].replace(tzinfo=UTC), r["silence_ms"])
        for r in reading_gaps(readings, "sensorId", "timestamp", 600).collect()
    }
    assert got == expected and expected
