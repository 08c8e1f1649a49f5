"""Retention: old days of a raw table give way to hourly summaries.

The raw table is partitioned by UTC day. Days that are no longer kept move, each by one
rename, out of readers' sight into a numbered hidden folder; their summary is added to the
summary table as the step of that number, which is never written twice. The kept days are
not touched. A run that breaks off leaves a numbered folder behind, and the next run finishes
it first, so no row is lost and none counted twice. Until then its rows are in neither table.

The moved days end in the hidden folder ``_summarised`` of the raw table, which may be
deleted. Only one run per table may go on at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream.functions.timecols import flat_window, utc_day
from zonestream.kinds import SENSOR_ID, TEMPERATURE_HUMIDITY, TIMESTAMP, ZONE_ID
from zonestream.sources import paths, steps

DAYS_KEPT = 3
_DAY = "day"
_MEASURES = TEMPERATURE_HUMIDITY.measures
_PARTS = (
    f"{SENSOR_ID} string, {ZONE_ID} string, window_start timestamp, window_end timestamp, readings bigint, "
    + ", ".join(f"min_{m} double, max_{m} double, sum_{m} double" for m in _MEASURES)
)


def add_readings(readings: DataFrame, table: str) -> None:
    """Append zoned readings to the raw table at ``table``, by UTC day."""
    by_day = readings.withColumn(_DAY, utc_day(TIMESTAMP)).hint("rebalance", _DAY)
    by_day.write.mode("append").partitionBy(_DAY).parquet(table)


def read_readings(spark: SparkSession, table: str) -> DataFrame:
    """The rows that the raw table still holds."""
    schema = TEMPERATURE_HUMIDITY.zoned_schema
    found = any(name.startswith(f"{_DAY}=") for name in paths.folder_names(spark, table))
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames()) if found else spark.createDataFrame([], schema)


def _summarised(readings: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in _MEASURES:
        aggs += [F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}"), F.sum(m).alias(f"sum_{m}")]
    hours = readings.groupBy(SENSOR_ID, ZONE_ID, F.window(TIMESTAMP, "1 hour").alias("window")).agg(*aggs)
    return hours.select(SENSOR_ID, ZONE_ID, *flat_window(), *[c for c in hours.columns if c not in (SENSOR_ID, ZONE_ID, "window")])


def read_summaries(spark: SparkSession, summaries: str) -> DataFrame:
    """One row per sensor, stored zone and hour: readings, and minimum, maximum and mean of each
    measure. Rows that came after their hour was summarised are included."""
    aggs = [F.sum("readings").alias("readings")]
    for m in _MEASURES:
        mean = F.sum(f"sum_{m}") / F.sum("readings")
        aggs += [F.min(f"min_{m}").alias(f"min_{m}"), F.max(f"max_{m}").alias(f"max_{m}"), mean.alias(f"avg_{m}")]
    return steps.read_steps(spark, summaries, _PARTS).groupBy(SENSOR_ID, ZONE_ID, "window_start", "window_end").agg(*aggs)


def _finish(spark: SparkSession, table: str, summaries: str) -> None:
    for number in sorted(paths.folder_names(spark, f"{table}/_leaving")):
        leaving = f"{table}/_leaving/{number}"
        rows = spark.read.schema(TEMPERATURE_HUMIDITY.zoned_schema).parquet(leaving)
        steps.put(_summarised(rows), summaries, int(number))
        paths.move(spark, leaving, f"{table}/_summarised/{number}")


def roll_up(spark: SparkSession, table: str, summaries: str, days_kept: int = DAYS_KEPT) -> int:
    """Keep the last ``days_kept`` UTC days up to the latest reading in the raw table and replace
    older ones by hourly summaries; returns how many days left. A run without old rows changes
    nothing."""
    _finish(spark, table, summaries)
    names = [name for name in paths.folder_names(spark, table) if name.startswith(f"{_DAY}=")]
    days = {dt.date.fromisoformat(name.removeprefix(f"{_DAY}=")): name for name in names}
    if not days:
        return 0
    kept_from = max(days) - dt.timedelta(days=days_kept - 1)
    old = [name for day, name in days.items() if day < kept_from]
    number = 1 + max((last for _, last in steps.current(spark, summaries)), default=-1)
    for name in old:
        paths.move(spark, f"{table}/{name}", f"{table}/_leaving/{number:012d}/{name}")
    _finish(spark, table, summaries)
    return len(old)
