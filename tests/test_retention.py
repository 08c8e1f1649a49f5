"""Old days of a raw table rolled up: nothing lost or doubled, whatever the moment of a stop."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.rows import at
from zonestream.kinds import TEMPERATURE_HUMIDITY
from zonestream.sources import paths, retention

SCHEMA = TEMPERATURE_HUMIDITY.zoned_schema


def rows(spark, *days, temperature=20.0):
    start = at("2024-03-01 10:10:00")
    made = {"sensorId": "s", "temperature": temperature, "humidity": 50.0, "zoneId": "z"}
    stamped = [made | {"timestamp": start + dt.timedelta(days=day)} for day in days]
    return spark.createDataFrame([tuple(r[name] for name in SCHEMA.fieldNames()) for r in stamped], SCHEMA)


def held(spark, table, summaries):
    raw = sorted(r.timestamp.day for r in retention.read_readings(spark, table).collect())
    return raw, {r.window_start.day: r.readings for r in retention.read_summaries(spark, summaries).collect()}


def test_late_rows_join_the_summary_and_another_run_changes_nothing(spark, scratch):
    table, summaries = f"{scratch}/raw", f"{scratch}/hourly"
    assert retention.roll_up(spark, table, summaries) == 0
    retention.add_readings(rows(spark, 0, 0, 1, 2, 3, 4, 4), table)
    assert retention.roll_up(spark, table, summaries) == 2
    assert held(spark, table, summaries) == ([3, 4, 5, 5], {1: 2, 2: 1})
    assert retention.roll_up(spark, table, summaries) == 0
    retention.add_readings(rows(spark, 0, temperature=26.0), table)
    retention.add_readings(rows(spark, 1, temperature=math.nan), table)
    assert retention.roll_up(spark, table, summaries) == 2
    assert held(spark, table, summaries) == ([3, 4, 5, 5], {1: 3, 2: 2})
    first, second = retention.read_summaries(spark, summaries).orderBy("window_start").collect()
    assert (first.min_temperature, first.max_temperature, first.avg_temperature) == (20.0, 26.0, 22.0)
    assert second.min_temperature == 20.0 and math.isnan(second.max_temperature) and math.isnan(second.avg_temperature)


class Stopped(Exception):
    pass


@pytest.mark.parametrize("moves_before_stop", range(4))
def test_the_next_run_finishes_one_that_stopped(spark, scratch, monkeypatch, moves_before_stop):
    table, summaries = f"{scratch}/raw", f"{scratch}/hourly"
    retention.add_readings(rows(spark, 0, 0, 1, 2, 3, 4), table)
    left, move = [moves_before_stop], paths.move

    def stopping(*args):
        if not left[0]:
            raise Stopped
        left[0] -= 1
        move(*args)

    monkeypatch.setattr(paths, "move", stopping)
    with pytest.raises(Stopped):
        retention.roll_up(spark, table, summaries)
    monkeypatch.setattr(paths, "move", move)
    retention.roll_up(spark, table, summaries)
    assert held(spark, table, summaries) == ([3, 4, 5], {1: 2, 2: 1})
