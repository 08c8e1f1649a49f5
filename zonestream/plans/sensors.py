"""Jobs on single sensors: even series, readings out of range, ids that miss the registry.

Each takes the session and the folder of stored tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream.kinds import SENSOR_ID, TIMESTAMP, ZONE_ID
from zonestream.operators.aggregates import is_finite
from zonestream.operators.ranges import ABNORMAL, with_normal_range
from zonestream.operators.series import hourly_series
from zonestream.plans.batch import TH, TH_MEASURES, all_readings, kind_readings, raw_history, registry
from zonestream.sources import paths
from zonestream.sources.sinks import table_location, write_table
from zonestream.sources.tables import run_folder

#: Everything up to the space counts as stray around an id.
STRAY = "".join(map(chr, range(0x21)))


def resample_sensor_series(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperature and humidity of every sensor without holes, weighted by time, from
    readings whose measures are both finite."""
    readings = kind_readings(spark, folder, TH).filter(is_finite("temperature") & is_finite("humidity"))
    return hourly_series(readings, SENSOR_ID, TIMESTAMP, TH_MEASURES)


def set_abnormal_apart(judged: DataFrame, base: str) -> dict[str, str]:
    """Write judged readings once, as the tables ``abnormal_readings`` and ``clean_readings``
    below ``base``; returns their paths."""
    spark, staged, tables = judged.sparkSession, table_location(base, "_judged"), {}
    judged.write.partitionBy(ABNORMAL).parquet(staged)
    for flag, name in (("true", "abnormal_readings"), ("false", "clean_readings")):
        part, tables[name] = f"{staged}/{ABNORMAL}={flag}", table_location(base, name)
        if paths.exists(spark, part):
            paths.move(spark, part, tables[name])
        else:
            write_table(spark.createDataFrame([], judged.drop(ABNORMAL).schema), tables[name])
    return tables


def flag_abnormal_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Live readings far outside the range that the stored history shows for their sensor, in a
    table of their own with the range; all others go to a clean table."""
    judged = with_normal_range(kind_readings(spark, folder, TH), raw_history(spark, folder), SENSOR_ID, TH_MEASURES)
    tables = set_abnormal_apart(judged, run_folder(spark, "abnormal_readings"))
    ends = [f"{end}_{m}" for m in TH_MEASURES for end in ("low", "high")]
    return spark.read.parquet(tables["abnormal_readings"]).select(SENSOR_ID, *TH_MEASURES, TIMESTAMP, *ends)


def _plain(sensor_id: str) -> Column:
    return F.lower(F.btrim(F.col(sensor_id), F.lit(STRAY)))


def match_unregistered_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Registered sensors with a zone whose id equals an unregistered one but for letter case and
    stray characters around it. Readings are counted per sensor before they meet the registry."""
    zones = registry(spark, folder).zones
    seen = all_readings(spark, folder).groupBy(SENSOR_ID).agg(F.count(F.lit(1)).alias("readings"))
    missing = seen.join(zones, SENSOR_ID, "left_anti").withColumn("_plain", _plain(SENSOR_ID)).filter("_plain <> ''")
    known = zones.filter(F.col(ZONE_ID).isNotNull())
    known = known.select(F.col(SENSOR_ID).alias("registered_sensorId"), ZONE_ID, _plain(SENSOR_ID).alias("_plain"))
    return missing.join(known, "_plain").select(SENSOR_ID, "registered_sensorId", ZONE_ID, "readings")
