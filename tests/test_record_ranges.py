"""Seen offsets kept as merged ranges, against a plain set of ids."""

from __future__ import annotations

import random

import pytest

from tests.rows import at
from zonestream.kinds import RECORD_SCHEMA
from zonestream.operators import records


def batch(spark, ids):
    when = at("2023-07-05 12:00:00")
    rows = [(None, f"{t}{p}{o}".encode(), t, p, o, when, 0) for t, p, o in ids]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


@pytest.mark.parametrize("block", [8, 1 << 20])
def test_new_records_and_ranges_equal_a_set_of_ids(spark, monkeypatch, block):
    monkeypatch.setattr(records, "OFFSETS_PER_BLOCK", block)
    rng = random.Random(4)
    seen, ranges = set(), spark.createDataFrame([], records.OFFSET_RANGES)
    for step in range(4):
        ids = [(rng.choice("ab"), rng.randint(0, 1), rng.randint(0, 12) + 7 * step) for _ in range(40)]
        new = records.unseen_records(batch(spark, ids), ranges)
        found = [(r.topic, r.partition, r.offset) for r in new.collect()]
        assert sorted(found) == sorted(set(ids) - seen)
        seen |= set(ids)
        rows = records.merge_ranges(ranges, new).collect()
        covered = [(r.topic, r.partition, o) for r in rows for o in range(r.first, r.last + 1)]
        assert sorted(covered) == sorted(seen)
        gaps = sum(1 for t, p, o in seen if (t, p, o - 1) not in seen or o % block == 0)
        assert len(rows) == gaps
        ranges = spark.createDataFrame(rows, records.OFFSET_RANGES)


def test_ranges_of_a_feed_without_gaps_do_not_grow_with_it(spark):
    none = spark.createDataFrame([], records.OFFSET_RANGES)
    feed = spark.range(50_000).selectExpr("'t' as topic", "0 as partition", "id as offset")
    assert [tuple(r) for r in records.merge_ranges(none, feed).collect()] == [("t", 0, 0, 0, 49_999)]
