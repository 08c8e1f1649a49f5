"""Comparison of result rows from Spark and from DuckDB as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("sensor_messages", "redelivered_messages", "sensor_zones", "raw_temperature_humidity_zone", "ingest_batches")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.tz_convert("UTC").value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return int(dt.datetime(v.year, v.month, v.day, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_value(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_value(x) for x in v.asDict().values())
    if hasattr(v, "item"):
        return _value(v.item())
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_value(x) for x in r) for r in rows]


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan") if math.isnan(v) else (2, round(v, 6)))
        else:
            key.append((3, repr(v)))
    return [(a, str(b)) for a, b in key]


def spark_rows(df) -> list[tuple]:
    pdf = df.toPandas()
    return normalise(pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None))


def duck_rows(con, sql: str) -> list[tuple]:
    pdf = con.sql(sql).df()
    return normalise(pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None))


def close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> None:
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    ls, rs = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(ls, rs)):
        assert len(a) == len(b), f"row {i}: widths differ {a} {b}"
        for x, y in zip(a, b):
            assert close(x, y, rel), f"row {i} differs:\n  {a}\n  {b}"
