"""Record dedupe, merge of a redelivery, offset audits and resend reports."""

from __future__ import annotations

import datetime as dt

from tests.rows import at
from zonestream.kinds import RECORD_COLUMNS, RECORD_SCHEMA
from zonestream.operators import records
from zonestream.plans.batch import merge_into


def recs(spark, specs):
    """Records from (partition, offset, payload) triples on topic co2."""
    t0 = at("2025-03-03 00:00:00")
    rows = [(b"k", p.encode(), "co2", part, off, t0 + dt.timedelta(seconds=off), 0) for part, off, p in specs]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_dedupe_keeps_one_row_per_record_and_keeps_resends(spark):
    df = recs(spark, [(0, 1, "a,1"), (0, 1, "a,1"), (0, 2, "a,1"), (1, 1, "b,2")])
    got = sorted((r["partition"], r["offset"]) for r in records.dedupe(df).collect())
    assert got == [(0, 1), (0, 2), (1, 1)]


def test_merge_inserts_only_new_records_and_is_idempotent(spark, scratch):
    target = f"{scratch}/records"
    records.dedupe(recs(spark, [(0, 1, "a,1"), (0, 2, "a,2"), (1, 5, "b,1")])).write.parquet(target)
    arrivals = recs(spark, [(0, 2, "a,2"), (0, 3, "a,3"), (0, 3, "a,3"), (1, 5, "b,1"), (2, 0, "c,1")])
    assert merge_into(spark, target, arrivals) == 2
    assert merge_into(spark, target, arrivals) == 0
    got = sorted((r["partition"], r["offset"]) for r in spark.read.parquet(target).select(*RECORD_COLUMNS).collect())
    assert got == [(0, 1), (0, 2), (0, 3), (1, 5), (2, 0)]


def test_offset_audit_counts_gaps_and_repeats(spark):
    df = recs(spark, [(0, 10, "a,1"), (0, 11, "a,1"), (0, 11, "a,1"), (0, 14, "a,1")])
    row = records.offset_audit(df).first()
    assert (row["min_offset"], row["max_offset"], row["rows"], row["distinct_offsets"]) == (10, 14, 4, 3)
    assert (row["missing"], row["repeated"]) == (2, 1)


def test_resent_readings_need_two_offsets(spark):
    t = at("2025-03-03 00:00:00")
    rows = [
        (b"k", b"a,1", "co2", 0, 1, t, 0),
        (b"k", b"a,1", "co2", 0, 1, t, 0),
        (b"k", b"a,1", "co2", 0, 7, t, 0),
        (None, None, "co2", 0, 8, t, 0),
        (None, None, "co2", 0, 9, t, 0),
        (b"k", b"b,1", "co2", 0, 10, t, 0),
    ]
    got = records.resent_readings(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()
    found = sorted(((r["payload"], r["copies"], r["first_offset"], r["last_offset"]) for r in got), key=str)
    assert found == sorted([("a,1", 2, 1, 7), (None, 2, 8, 9)], key=str)


def test_upsert_replaces_by_key_and_leaves_other_days_alone(spark, scratch):
    import os

    from zonestream.kinds import TEMPERATURE_HUMIDITY
    from zonestream.operators.merge import upsert

    schema = TEMPERATURE_HUMIDITY.zoned_schema
    table = f"{scratch}/merged"
    key = ["sensorId", "timestamp"]
    first = [("a", 1.0, 1.0, at("2025-03-01 10:00:00"), "z1"), ("b", 2.0, 2.0, at("2025-03-02 10:00:00"), "z1")]
    upsert(spark, table, spark.createDataFrame(first, schema), key, "timestamp")
    untouched = f"{table}/day=2025-03-01"
    stamps = {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)}
    later = [("b", 9.0, 9.0, at("2025-03-02 10:00:00"), "z2"), ("c", 3.0, 3.0, at("2025-03-02 11:00:00"), "z1")]
    for _ in range(2):
        upsert(spark, table, spark.createDataFrame(later, schema), key, "timestamp")
        rows = sorted((r["sensorId"], r["temperature"], r["zoneId"]) for r in spark.read.parquet(table).collect())
        assert rows == [("a", 1.0, "z1"), ("b", 9.0, "z2"), ("c", 3.0, "z1")]
    assert {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)} == stamps
