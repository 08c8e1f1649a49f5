"""Jobs that bring topics side by side, judge sensors, forecast, and backfill tables.

Each takes the session and the folder of stored tables and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream.functions import parsing
from zonestream.functions.timecols import MICROS_PER_DAY, flat_window, utc_day, utc_hour_of_day
from zonestream.kinds import CO2, KINDS, RECORD_ID, SENSOR_ID, SOIL_MOISTURE, TIMESTAMP, UNKNOWN_ZONE, ZONE_ID
from zonestream.operators import messages, records
from zonestream.operators.aggregates import is_finite
from zonestream.operators.medians import exact_medians
from zonestream.operators.ordering import running_max
from zonestream.plans.batch import TH, all_readings, raw_history, registry, topic_messages, zone_table_join
from zonestream.sources.sinks import table_location
from zonestream.sources.tables import REDELIVERED, read_table, run_folder, shared_folder, table_path
from zonestream.sources.topics import read_records

BATCH_LOG = "ingest_batches"
OFFSETS_PER_BLOCK = 1 << 20


def micro_batch_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Age of records when a micro-batch read them, per batch and topic.

    A record belongs to the earliest batch whose last offset reaches its own. Log and
    records are merged into one row per offset, and a running minimum of the batch time
    is carried from high offsets to low ones, block by block.
    """
    log = read_table(spark, folder, BATCH_LOG)
    log = log.select("topic", "partition", F.col("lastOffset").alias("offset"), F.unix_micros("batchTime").alias("_batch"))
    read = topic_messages(spark, folder).select(*RECORD_ID, F.unix_micros(TIMESTAMP).alias("_sent"))
    points = read.unionByName(log, allowMissingColumns=True).groupBy(*RECORD_ID).agg(
        F.max("_sent").alias("_sent"), (-F.min("_batch")).alias("_earliest")
    )
    points = points.withColumn("_back", -F.col("offset"))
    block = F.floor(F.col("_back") / F.lit(OFFSETS_PER_BLOCK))
    covered = running_max(points, ["topic", "partition"], "_back", "_earliest", block, "_read_by", include_current=True)
    covered = covered.filter(F.col("_sent").isNotNull() & F.col("_read_by").isNotNull())
    lag = (-F.col("_read_by") - F.col("_sent")) / F.lit(1e6)
    shared_folder(spark)
    lags = covered.groupBy(F.timestamp_micros(-F.col("_read_by")).alias("batch_time"), "topic", lag.alias("lag"))
    lags = lags.agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    summary = lags.groupBy("batch_time", "topic").agg(
        F.sum("copies").alias("records"),
        (F.sum(F.col("lag") * F.col("copies")) / F.sum("copies")).alias("avg_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )
    middle = exact_medians(lags, ["batch_time", "topic"], "lag", "median_lag_seconds", "copies")
    return summary.join(middle, ["batch_time", "topic"]).select(
        "batch_time", "topic", "records", "avg_lag_seconds", "median_lag_seconds", "max_lag_seconds"
    )


def sensor_calibration_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's daily median temperature and humidity beside those of its zone.

    A sensor far from its zone is miscalibrated or badly placed. NaN and infinite values
    are left out. Readings are counted once per sensor, day, measure and value; the medians of
    sensors and zones both come from these counts, those of all measures together.
    """
    finite = F.posexplode(F.array(*[F.when(is_finite(m), F.col(m)) for m in TH.measures])).alias("measure", "value")
    zoned = zone_table_join(spark, folder).filter(F.col(ZONE_ID) != UNKNOWN_ZONE)
    sensor, zone = [SENSOR_ID, "day"], [ZONE_ID, "day"]
    counts = zoned.select(SENSOR_ID, utc_day(TIMESTAMP).alias("day"), ZONE_ID, finite)
    counts = counts.groupBy(*sensor, ZONE_ID, "measure", "value").agg(F.count(F.lit(1)).alias("copies"))
    shared_folder(spark)
    counts = counts.checkpoint()

    def medians(keys: list[str], prefix: str) -> DataFrame:
        found = exact_medians(counts, [*keys, "measure"], "value", "middle", "copies")
        each = [F.max(F.when(F.col("measure") == i, F.col("middle"))).alias(f"{prefix}{m}") for i, m in enumerate(TH.measures)]
        return found.groupBy(*keys).agg(*each)

    result = counts.filter("measure = 0").groupBy(*sensor, ZONE_ID).agg(F.sum("copies").alias("readings"))
    result = result.join(medians(sensor, "median_"), sensor, "left").join(medians(zone, "zone_median_"), zone, "left")
    columns = [c for m in TH.measures for c in (f"median_{m}", f"zone_median_{m}")]
    return result.select(SENSOR_ID, "day", ZONE_ID, "readings", *columns)


def sensor_readings_aligned(spark: SparkSession, folder: str) -> DataFrame:
    """Each CO2 reading with its sensor's latest climate and soil readings at that moment.

    The feed is read once and reduced to one row per sensor and instant. The latest
    reading is then a running maximum of (time, values), taken day by day, so a busy
    sensor is spread over many tasks. Of readings at one instant the greatest values count.
    """
    is_co2 = F.col("topic") == CO2.topic
    climate = F.when(F.col("topic") == TH.topic, F.struct(F.col(TIMESTAMP).alias("time"), *TH.measures))
    soil = F.when(F.col("topic") == SOIL_MOISTURE.topic, F.struct(F.col(TIMESTAMP).alias("time"), *SOIL_MOISTURE.measures))
    distinct = all_readings(spark, folder).groupBy(SENSOR_ID, TIMESTAMP, "co2Level").agg(
        F.count_if(is_co2).cast("int").alias("copies"), F.max(climate).alias("climate"), F.max(soil).alias("soil")
    )
    moments = distinct.groupBy(SENSOR_ID, TIMESTAMP).agg(
        F.collect_list(F.when(F.col("copies") > 0, F.struct("co2Level", "copies"))).alias("co2"),
        F.max("climate").alias("climate"),
        F.max("soil").alias("soil"),
    )
    day = F.floor(F.unix_micros(TIMESTAMP) / F.lit(MICROS_PER_DAY))
    shared_folder(spark)
    moments = moments.checkpoint()
    for column in ("climate", "soil"):
        moments = running_max(moments, [SENSOR_ID], TIMESTAMP, column, day, f"last_{column}", include_current=True)
    levels = moments.select(SENSOR_ID, TIMESTAMP, "last_climate", "last_soil", F.inline("co2"))
    return levels.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        SENSOR_ID,
        TIMESTAMP,
        "co2Level",
        *[F.col(f"last_climate.{m}").alias(m) for m in TH.measures],
        F.col("last_climate.time").alias("climate_time"),
        F.col("last_soil.soilMoisture").alias("soilMoisture"),
        F.col("last_soil.time").alias("soil_time"),
    )


def forecast_zone_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperature per zone, forecast from the stored history, beside the actual one.

    The forecast is the history's median for the zone and hour of day; for a zone or
    hour the history lacks, the median for the hour over all zones, then that of the
    whole history. Live readings are only used for the actual medians.
    """
    history = raw_history(spark, folder).filter(is_finite("temperature")).withColumn("hour", utc_hour_of_day(TIMESTAMP))
    by_zone = exact_medians(history, [ZONE_ID, "hour"], "temperature", "_zone")
    by_hour = exact_medians(history, ["hour"], "temperature", "_all")
    overall = (exact_medians(history, [], "temperature", "_overall").first() or [0.0])[0]
    live = zone_table_join(spark, folder).filter(is_finite("temperature"))
    live = live.select(ZONE_ID, F.window(TIMESTAMP, "1 hour").alias("window"), "temperature")
    actual = exact_medians(live, [ZONE_ID, "window"], "temperature", "actual_temperature")
    hours = actual.withColumn("hour", utc_hour_of_day("window.start"))
    return hours.join(by_zone, [ZONE_ID, "hour"], "left").join(by_hour, "hour", "left").select(
        ZONE_ID,
        *flat_window("window"),
        "actual_temperature",
        F.coalesce("_zone", "_all", F.lit(overall)).alias("predicted_temperature"),
    )


def load_by_day(spark: SparkSession, feed: DataFrame, zones, base: str) -> DataFrame:
    """Load topic records into one zoned table per topic and a quarantine, all by UTC day.

    Days in ``feed`` replace the same days in the tables below ``base``, so loading again
    changes nothing. Returns what the tables hold, per topic and day.
    """
    shared_folder(spark)
    judged = messages.with_verdict(records.dedupe(feed)).withColumn("day", utc_day(TIMESTAMP)).checkpoint()
    ok = F.col(messages.VERDICT) == parsing.OK

    def store(rows: DataFrame, name: str, by: list[str]) -> DataFrame:
        path = table_location(base, name)
        writer = rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*by).parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    bad = messages.quarantine(judged).withColumn("day", utc_day(TIMESTAMP))
    loads = [store(bad, "quarantine", ["topic", "day"]).select("topic", "day", F.lit(None).cast("string").alias(SENSOR_ID), F.lit(None).cast("string").alias(ZONE_ID))]
    for kind in KINDS:
        readings = zones.join_to(messages.readings_of(judged.filter(ok & (F.col("topic") == kind.topic)), kind))
        table = store(readings.withColumn("day", utc_day(TIMESTAMP)), f"readings_{kind.name}", ["day"])
        loads.append(table.select(F.lit(kind.topic).alias("topic"), "day", SENSOR_ID, ZONE_ID))
    return reduce(DataFrame.unionByName, loads).groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(ZONE_ID).alias("loaded"),
        F.count_if(F.col(ZONE_ID).isNull()).alias("quarantined"),
        F.count_if(F.col(ZONE_ID) == UNKNOWN_ZONE).alias("unknown_zone"),
        F.count_distinct(SENSOR_ID).alias("sensors"),
    )


def load_feed_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all stored records and their redelivery into tables by topic and day; returns the load report."""
    base = run_folder(spark, "load_feed_by_day")
    feed = topic_messages(spark, folder).unionByName(read_records(spark, table_path(folder, REDELIVERED)))
    return load_by_day(spark, feed, registry(spark, folder), base)
