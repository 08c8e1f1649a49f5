"""Event-time window aggregates over readings, for batch and streaming input alike.

Every aggregate is a ``groupBy(window(...), keys).agg(...)``: Spark computes partial
sums and counts before the shuffle, so a hot zone or sensor costs one partial row
per task, not one row per reading. Means are plain: NaN spreads, one infinity wins,
opposite infinities give NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonestream.functions.timecols import flat_window
from zonestream.kinds import TIMESTAMP, ZONE_ID


def _measures(measures: Sequence[str]) -> list[str]:
    measures = list(measures)
    if not measures:
        raise ValueError("at least one measure column is needed")
    return measures


def is_finite(c: str | Column) -> Column:
    """True for a number that is neither NaN nor infinite."""
    col = F.col(c) if isinstance(c, str) else c
    return ~F.isnan(col) & (col != float("inf")) & (col != float("-inf"))


def window_means(
    readings: DataFrame,
    measures: Sequence[str],
    duration: str = "1 minute",
    keys: Sequence[str] = (ZONE_ID,),
    slide: str | None = None,
    lateness: str | None = None,
    counts: bool = False,
) -> DataFrame:
    """Mean of each measure per window and key, as ``avg_<measure>``.

    Windows are ``[start, start + duration)`` with starts at whole multiples of
    ``slide`` (default ``duration``) from the epoch. ``lateness`` declares a
    watermark, which only a streaming query in append or update mode acts on.
    ``counts`` adds ``readings``, the rows per group.
    """
    measures = _measures(measures)
    if lateness is not None:
        readings = readings.withWatermark(TIMESTAMP, lateness)
    win = F.window(TIMESTAMP, duration) if slide is None else F.window(TIMESTAMP, duration, slide)
    aggs = [F.count(F.lit(1)).alias("readings")] if counts else []
    aggs += [F.avg(m).alias(f"avg_{m}") for m in measures]
    grouped = readings.groupBy(win.alias("window"), *keys).agg(*aggs)
    out = [*flat_window("window"), *keys]
    if counts:
        out.append("readings")
    return grouped.select(*out, *[f"avg_{m}" for m in measures])


def zone_averages(
    zoned: DataFrame,
    measures: Sequence[str],
    duration: str = "1 minute",
    lateness: str | None = None,
    counts: bool = False,
) -> DataFrame:
    """Per-zone means over tumbling windows (the monitoring aggregate)."""
    return window_means(zoned, measures, duration, (ZONE_ID,), lateness=lateness, counts=counts)


def window_quantiles(
    readings: DataFrame,
    measure: str,
    probabilities: Sequence[float],
    duration: str = "1 hour",
    keys: Sequence[str] = (ZONE_ID,),
    accuracy: int = 1000,
    finite_only: bool = True,
) -> DataFrame:
    """Approximate quantiles of ``measure`` per window and key, with exact counts.

    ``percentile_approx`` keeps a mergeable summary per group, so the work is
    partial-aggregated like a mean. Each result is a value of the group whose rank
    is within ``n / accuracy`` of the exact rank.
    """
    rows = readings.filter(is_finite(measure)) if finite_only else readings
    grouped = rows.groupBy(F.window(TIMESTAMP, duration).alias("window"), *keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(measure, list(probabilities), accuracy).alias("_q"),
    )
    names = [f"p{round(p * 100):02d}_{measure}" for p in probabilities]
    return grouped.select(
        *flat_window("window"), *keys, "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )

