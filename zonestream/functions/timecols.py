"""Time helpers that give UTC results whatever the session time zone is.

``window`` already buckets on microseconds since the epoch; days, hours of day and
the timestamp text of payloads are derived the same way so that a session set to a
local zone does not shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of an instant."""
    return F.unix_micros(_col(ts))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: str | Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_timestamp_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` in UTC, the fraction without trailing zeros but with
    at least one digit, as ``java.sql.Timestamp`` prints it (``12:00:00.0``,
    ``12:00:00.67``)."""
    micros = epoch_micros(ts)
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    of_day = micros - day * F.lit(MICROS_PER_DAY)
    seconds = F.floor(of_day / F.lit(MICROS_PER_SECOND))
    fraction = F.lpad((of_day - seconds * F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0")
    fraction = F.regexp_replace(fraction, "0+$", "")
    fraction = F.when(fraction == "", F.lit("0")).otherwise(fraction)
    return F.format_string(
        "%s %02d:%02d:%02d.%s",
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.floor(seconds / 3600).cast("int"),
        F.pmod(F.floor(seconds / 60), F.lit(60)).cast("int"),
        F.pmod(seconds, F.lit(60)).cast("int"),
        fraction,
    )


def flat_window(window_col: str = "window") -> list[Column]:
    """``window_start`` and ``window_end`` from a window struct."""
    return [F.col(f"{window_col}.start").alias("window_start"), F.col(f"{window_col}.end").alias("window_end")]
