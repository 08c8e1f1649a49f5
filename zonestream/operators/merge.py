"""Keyed upsert into a day-partitioned Parquet table, without a table format.

A merge touches only the day partitions its new rows fall in: the new rows are
staged in a checkpoint, their distinct days (a handful, bounded by the time span
of the rows) become a partition filter so only those days of the table are read,
the two are combined so that the new row wins on a key, staged again to cut the
lineage back to the table, and written back with dynamic partition overwrite.
Other days are never rewritten, and merging the same rows again writes the same
contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream.functions.timecols import utc_day
from zonestream.sources import paths

DAY = "day"


def one_per_key(rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """One row per key. Rows sharing a key keep the greatest values, which makes
    the choice deterministic when a key arrives twice with different values."""
    picked = rows.groupBy(*key).agg(F.max(F.struct(*values)).alias("_v"))
    return picked.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


def upsert(spark: SparkSession, table: str, rows: DataFrame, key: list[str], ts: str) -> None:
    """Merge ``rows`` into the table at ``table``: a row whose key is already there
    replaces it, any other row is inserted. The table is partitioned by the UTC day
    of ``ts``, which must be part of ``key``."""
    values = [c for c in rows.columns if c not in key]
    fresh = one_per_key(rows, key, values).withColumn(DAY, utc_day(ts))
    if not paths.exists(spark, f"{table.rstrip('/')}/_SUCCESS"):
        fresh.write.partitionBy(DAY).parquet(table)
        return
    fresh = fresh.checkpoint()
    days = [r[DAY] for r in fresh.select(DAY).distinct().collect()]
    touched = spark.read.parquet(table).filter(F.col(DAY).isin(days))
    kept = touched.join(fresh.select(*key), key, "left_anti")
    merged = kept.select(*key, *values, DAY).unionByName(fresh.select(*key, *values, DAY)).checkpoint()
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(table)
    )
