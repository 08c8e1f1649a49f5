"""Properties over generated readings: encoding round-trips, zoning keeps rows."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.rows import UTC
from zonestream.kinds import CO2, TEMPERATURE_HUMIDITY
from zonestream.operators import messages, zoning

ids = st.text(alphabet=st.characters(blacklist_characters=",", blacklist_categories=("Cs",)), max_size=12)
measures = st.floats(allow_nan=True, allow_infinity=True, width=64)
times = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
    lambda t: t.replace(tzinfo=UTC)
)
rows = st.lists(st.tuples(ids, measures, measures, times), min_size=1, max_size=40)


def same(a, b):
    return (math.isnan(a) and math.isnan(b)) or (a == b and math.copysign(1, a) == math.copysign(1, b))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_encode_then_ingest_returns_each_reading(spark, batch):
    keyed = [(f"{i}|{s}", t, h, ts) for i, (s, t, h, ts) in enumerate(batch)]
    readings = spark.createDataFrame(keyed, TEMPERATURE_HUMIDITY.reading_schema)
    records = messages.to_records(readings, TEMPERATURE_HUMIDITY)
    back = {r["sensorId"]: r for r in messages.ingest(records, TEMPERATURE_HUMIDITY).collect()}
    assert len(back) == len(keyed)
    for sensor, t, h, ts in keyed:
        got = back[sensor]
        assert same(got["temperature"], t) and same(got["humidity"], h)
        assert round(got["timestamp"].timestamp() * 1e6) == round(ts.timestamp() * 1e6)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["sensor1", "sensor5", "sensor9", "Sensor1", "sensor1 ", "", "x"]), measures, times), max_size=30))
def test_zoning_keeps_every_row_and_never_leaves_a_null_zone(spark, batch):
    readings = spark.createDataFrame(batch, CO2.reading_schema)
    zoned = zoning.with_zone(readings)
    assert zoned.count() == len(batch)
    assert zoned.filter(F.col("zoneId").isNull()).count() == 0
