"""Small topic records built inside the tests."""

from __future__ import annotations

import datetime as dt

from zonestream.kinds import RECORD_SCHEMA

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def records(spark, payloads, topic="temperature_humidity", start="2023-07-05 12:00:00", partition=0):
    """Topic records with one payload each (None for a null value), one second apart."""
    t0 = at(start)
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else p.encode("utf-8")
        rows.append((b"key", value, topic, partition, i, t0 + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, RECORD_SCHEMA)
