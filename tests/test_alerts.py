"""Climate alerts: runs of means outside their limits, kept current by a stream."""

from __future__ import annotations

import datetime as dt
import math

from tests.rows import at, records
from zonestream.operators.zoning import check_registry
from zonestream.sources.sinks import read_snapshot
from zonestream.sources.topics import stream_records
from zonestream.streaming import alerts
from zonestream.streaming.runner import await_all

START = at("2024-03-01 10:00:00")


def found(spark, *temperatures):
    rows = [("z", START + dt.timedelta(minutes=i), t, None, None) for i, t in enumerate(temperatures)]
    means = spark.createDataFrame(rows, "zoneId string, window_start timestamp, avg_temperature double, avg_co2Level double, avg_soilMoisture double")
    minute = lambda t: t and int((t.replace(tzinfo=START.tzinfo) - START).total_seconds() // 60)
    return sorted((minute(r.started), minute(r.ended), r.windows, r.min_mean, r.max_mean) for r in alerts.find_alerts(means).collect())


def test_runs_need_three_means_and_missing_ones_do_not_break_them(spark):
    assert found(spark, 31.0, 32.0, 20.0, 31.0, None, 5.0, math.nan, 33.0, 30.0, 30.0000001) == [(3, 8, 3, 5.0, 33.0)]
    assert found(spark, 9.0, 9.0, 9.0, None) == [(0, None, 3, 9.0, 9.0)]
    assert found(spark, 20.0, 31.0, 31.0) == found(spark) == []


def test_an_open_alert_is_corrected_by_late_rows_after_a_restart(spark, scratch):
    registry = check_registry(spark.createDataFrame([("s", "z"), ("t", None)], "sensorId string, zoneId string"))
    landing, base = f"{scratch}/landing", f"{scratch}/tables"

    def run(*batches):
        for payloads, start in batches:
            records(spark, payloads, start=start).write.mode("append").parquet(landing)
        handles = alerts.alert_job(stream_records(spark, landing), registry, base)
        await_all(handles.queries)
        rows = read_snapshot(spark, handles.tables["alerts"]).collect()
        return [(r.windows, r.ended is None) for r in rows], spark.read.parquet(handles.tables["quarantine"]).count()

    hot = [(["s,40,50", "t,40,50", "broken"], f"2024-03-01 10:0{i}:00") for i in range(4)]
    assert run(*hot) == ([(4, True)], 4)
    assert run() == ([(4, True)], 4)
    assert run((["s,-90,50"], "2024-03-01 10:03:30")) == ([(4, True)], 4)
    assert run((["s,95,50"], "2024-03-01 10:03:40")) == ([(3, False)], 4)
