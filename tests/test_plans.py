"""Physical plans: pruned scans, no Python evaluation, one shuffle of readings."""

from __future__ import annotations

import os

import pytest

from zonestream.operators import messages
from zonestream.plans import batch


def plan_text(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "job", ["flagship", "validate_messages", "zone_table_join", "zone_measure_crosstab", "sensor_report_sessions"]
)
def test_no_python_evaluation(spark, folder, job):
    text = plan_text(getattr(batch, job)(spark, folder))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_flagship_shuffles_readings_once_and_prunes_columns(spark, folder):
    df = batch.flagship(spark, folder)
    text = plan_text(df)
    assert text.count("Exchange hashpartitioning") == 1
    assert "EqualTo(topic,temperature_humidity)" in text.split("PushedFilters: ")[1]
    assert "ReadSchema: struct<value:binary,topic:string,timestamp:timestamp>" in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_default_zones_need_no_join(spark, folder):
    text = plan_text(batch.zone_temperature_humidity(spark, folder))
    assert "Join" not in text and "Exchange" not in text


def test_registry_join_is_broadcast_when_small(spark, folder):
    assert "BroadcastHashJoin" in plan_text(batch.zone_table_join(spark, folder))


def test_top_sensors_limits_rows_before_the_shuffle(spark, folder):
    text = plan_text(batch.top_sensors_by_topic(spark, folder))
    assert "WindowGroupLimit" in text


def test_publishing_scans_the_feed_once(spark, folder):
    published = messages.to_records_by_topic(batch.all_readings(spark, folder))
    assert plan_text(published).count("FileScan parquet") == 1
