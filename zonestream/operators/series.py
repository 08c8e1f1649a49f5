"""Regular hourly series from readings that come at any time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonestream.functions.timecols import MICROS_PER_HOUR


def hourly_series(readings: DataFrame, key: str, ts: str, measures: Sequence[str]) -> DataFrame:
    """``key, window_start, window_end, readings`` and ``avg_<measure>`` for every hour from a
    key's first reading to its last, without holes.

    A reading's values hold until the key's next later reading, the last ones to the end of
    their hour. Means are weighted by how long each value holds within the hour; the time
    before the first reading does not count. Of readings at the same time the greatest values
    hold, compared measure by measure. ``readings`` is 0 in an hour that was only filled.

    Each hour of a key is reduced on its own. Only one row per hour enters the chain that
    carries the last values on, so its length follows the time span, not the number of readings.
    """
    hour_long = F.lit(MICROS_PER_HOUR)
    rows = readings.select(key, F.unix_micros(ts).alias("_at"), F.struct(*measures).alias("_values"))
    moments = rows.groupBy(key, "_at").agg(F.max("_values").alias("_values"), F.count(F.lit(1)).alias("_n"))
    moments = moments.withColumn("_hour", F.col("_at") - F.pmod("_at", hour_long))
    until = F.coalesce(F.lead("_at").over(Window.partitionBy(key, "_hour").orderBy("_at")), F.col("_hour") + hour_long)
    moments = moments.withColumn("_share", (until - F.col("_at")) / hour_long)
    hours = moments.groupBy(key, "_hour").agg(
        F.sum("_n").alias("_n"),
        F.min("_at").alias("_first"),
        F.max_by("_values", "_at").alias("_last"),
        *[F.sum(F.col(f"_values.{m}") * F.col("_share")).alias(f"_held_{m}") for m in measures],
    )
    chain = Window.partitionBy(key).orderBy("_hour")
    hours = hours.select("*", F.lag("_last").over(chain).alias("_carried"), F.lead("_hour").over(chain).alias("_next"))
    last_filled = F.coalesce(F.col("_next") - hour_long, F.col("_hour"))
    filled = hours.withColumn("_start", F.explode(F.sequence("_hour", last_filled, hour_long)))
    own = F.col("_start") == F.col("_hour")
    before = (F.col("_first") - F.col("_hour")) / hour_long

    def mean(m: str):
        held = F.col(f"_held_{m}")
        whole = F.when(F.col("_carried").isNull(), held / (1 - before)).otherwise(held + F.col(f"_carried.{m}") * before)
        return F.when(own, whole).otherwise(F.col(f"_last.{m}")).alias(f"avg_{m}")

    return filled.select(
        key,
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + hour_long).alias("window_end"),
        F.when(own, F.col("_n")).otherwise(F.lit(0)).cast("bigint").alias("readings"),
        *[mean(m) for m in measures],
    )
