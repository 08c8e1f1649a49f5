"""Column expressions that write readings back as payload text and topic records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonestream.functions.parsing import FIELD_SEPARATOR
from zonestream.functions.timecols import utc_timestamp_text


def number_text(value: str | Column) -> Column:
    """Decimal text of a double that parses back to the same value.

    Spark writes doubles as the JVM's ``Double.toString`` does: the shortest digits
    that identify the value, exponent notation outside ``[1e-3, 1e7)``, and ``NaN``,
    ``Infinity`` and ``-Infinity`` spelled out.
    """
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def payload(sensor_id: Column, measures: list[Column], ts: Column) -> Column:
    """``sensorId,<measure>...,<time>`` with the time as UTC text."""
    return F.concat_ws(FIELD_SEPARATOR, sensor_id, *[number_text(m) for m in measures], utc_timestamp_text(ts))


def utf8(text: str | Column) -> Column:
    """Text as UTF-8 bytes."""
    col = F.col(text) if isinstance(text, str) else text
    return F.encode(col, "UTF-8")
