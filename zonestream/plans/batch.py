"""Batch jobs over the stored tables, one function per job.

Every function takes the session and the folder holding the tables
(``sensor_messages``, ``redelivered_messages``, ``sensor_zones`` and
``raw_temperature_humidity_zone``) and returns a DataFrame. Jobs that write a table
write it into a new folder under the session's shared checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream.functions import parsing
from zonestream.functions.timecols import utc_day, utc_hour_of_day
from zonestream.kinds import (
    CO2,
    KINDS,
    RECORD_COLUMNS,
    SENSOR_ID,
    SOIL_MOISTURE,
    TEMPERATURE_HUMIDITY,
    TIMESTAMP,
    UNKNOWN_ZONE,
    ZONE_ID,
    kind_of,
)
from zonestream.operators import messages, records, zoning
from zonestream.operators.merge import upsert
from zonestream.operators.aggregates import is_finite, window_means, window_quantiles, zone_averages
from zonestream.operators.ordering import late_records, reading_gaps, reading_sessions
from zonestream.sources import paths, sinks
from zonestream.sources.tables import MESSAGES, RAW, REDELIVERED, ZONES, read_table, run_folder, shared_folder, table_path
from zonestream.sources.topics import read_records

TH = TEMPERATURE_HUMIDITY
TH_MEASURES = list(TH.measures)


# Inputs shared by the jobs.


def topic_messages(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Topic records of the stored feed, optionally of one topic."""
    return read_records(spark, table_path(folder, MESSAGES), topic)


def kind_readings(spark: SparkSession, folder: str, kind) -> DataFrame:
    """Ok readings of one kind from its topic."""
    kind = kind_of(kind)
    return messages.ingest(topic_messages(spark, folder, kind.topic), kind)


def all_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Ok readings of every topic from one scan, one measure column per kind."""
    return messages.ingest_all(topic_messages(spark, folder))


def registry(spark: SparkSession, folder: str) -> zoning.CheckedRegistry:
    """The sensor registry, checked for conflicting zones, one row per sensor."""
    return zoning.check_registry(read_table(spark, folder, ZONES))


def raw_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored raw table of zoned temperature/humidity readings."""
    return read_table(spark, folder, RAW).select(SENSOR_ID, *TH_MEASURES, TIMESTAMP, ZONE_ID)


def _written(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    path = sinks.table_location(run_folder(spark, job), name)
    sinks.write_table(df, path)
    return spark.read.parquet(path)


# Messages: decoding, verdicts, ingestion, quarantine.


def decode_messages(spark: SparkSession, folder: str, topic: str = TH.topic) -> DataFrame:
    """Payload text and envelope time of one topic's records, repeats kept."""
    return messages.decode(topic_messages(spark, folder, topic))


def validate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every record by the payload rules of its topic."""
    return messages.validate(topic_messages(spark, folder))


def verdict_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records per topic and verdict, to watch feed quality."""
    judged = messages.with_verdict(topic_messages(spark, folder))
    return judged.groupBy("topic", messages.VERDICT).agg(F.count(F.lit(1)).alias("messages"))


def quarantine_invalid_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid records with their verdict, written to their own table."""
    bad = messages.quarantine(messages.with_verdict(topic_messages(spark, folder)))
    return _written(spark, bad, "quarantine", "quarantine")


def ingest_temperature_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature/humidity readings of the ok records of their topic."""
    return kind_readings(spark, folder, TH)


def ingest_co2(spark: SparkSession, folder: str) -> DataFrame:
    """CO2 readings of the ok records of their topic."""
    return kind_readings(spark, folder, CO2)


def ingest_soil_moisture(spark: SparkSession, folder: str) -> DataFrame:
    """Soil-moisture readings of the ok records of their topic."""
    return kind_readings(spark, folder, SOIL_MOISTURE)


# Zones.


def zone_temperature_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature/humidity readings with their default zone; the row count is kept."""
    return zoning.with_zone(kind_readings(spark, folder, TH))


def zone_co2(spark: SparkSession, folder: str) -> DataFrame:
    """CO2 readings with their default zone; the row count is kept."""
    return zoning.with_zone(kind_readings(spark, folder, CO2))


def zone_soil_moisture(spark: SparkSession, folder: str) -> DataFrame:
    """Soil-moisture readings with their default zone; the row count is kept."""
    return zoning.with_zone(kind_readings(spark, folder, SOIL_MOISTURE))


def zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct sensor id of ok records with its zone from the default mapping."""
    return zoning.zone_lookup(all_readings(spark, folder))


def nest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """CO2 readings wrapped in a ``reading`` struct beside their zone."""
    return zoning.nest(zone_co2(spark, folder), CO2)


def zone_table_join(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature/humidity readings zoned by the registry instead of the mapping."""
    return registry(spark, folder).join_to(kind_readings(spark, folder, TH))


def zone_table_check(spark: SparkSession, folder: str) -> DataFrame:
    """Registry ids listed more than once, with how many zones they carry."""
    return zoning.registry_duplicates(read_table(spark, folder, ZONES))


def unknown_sensor_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor ids the registry does not zone, per topic, with volume and time range."""
    # A sensor has one zone, so readings are summarised per topic and sensor first
    # and only the summaries meet the registry.
    per_sensor = all_readings(spark, folder).groupBy("topic", SENSOR_ID).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(TIMESTAMP).alias("first_seen"),
        F.max(TIMESTAMP).alias("last_seen"),
    )
    zoned = registry(spark, folder).join_to(per_sensor)
    return zoned.filter(F.col(ZONE_ID) == UNKNOWN_ZONE).select(
        "topic", SENSOR_ID, "readings", "first_seen", "last_seen"
    )


def rezone_table(spark: SparkSession, table: str, zones: zoning.CheckedRegistry) -> DataFrame:
    """Replace the raw table at ``table`` by its rows zoned anew, previous zone kept beside.

    The new rows are written next to the table and put in its place when complete; the
    old version stays beside it under a name ending in ``_before_`` and a run id. A job
    that fails before the swap leaves the table as it was.
    """
    raw = spark.read.parquet(table).select(SENSOR_ID, *TH_MEASURES, TIMESTAMP, F.col(ZONE_ID).alias("previous_zoneId"))
    rezoned = zones.join_to(raw).select(SENSOR_ID, *TH_MEASURES, TIMESTAMP, ZONE_ID, "previous_zoneId")
    staged = f"{table.rstrip('/')}_rezoned_{uuid.uuid4().hex[:12]}"
    sinks.write_table(rezoned, staged)
    paths.put_in_place(spark, staged, table)
    return spark.read.parquet(table)


def sensor_zone_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors whose readings in the raw history are stored under a zone other than
    the registry's current one (``unknown`` when unregistered): one row per sensor
    and stored zone, with readings and time range. The history is reduced to one
    row per sensor and zone before it meets the registry."""
    stored = raw_history(spark, folder).groupBy(SENSOR_ID, F.col(ZONE_ID).alias("stored_zoneId")).agg(
        F.count(F.lit(1)).alias("readings"), F.min(TIMESTAMP).alias("first_seen"), F.max(TIMESTAMP).alias("last_seen")
    )
    zoned = registry(spark, folder).join_to(stored).withColumnRenamed(ZONE_ID, "registry_zoneId")
    return zoned.filter(F.col("stored_zoneId") != F.col("registry_zoneId")).select(
        SENSOR_ID, "stored_zoneId", "registry_zoneId", "readings", "first_seen", "last_seen"
    )


def _sensor_days(spark: SparkSession, folder: str) -> DataFrame:
    """Ok readings per sensor and UTC day, zoned by the registry. A sensor has one
    zone, so the readings are counted per sensor and day before the join, and only
    those counts meet the registry."""
    per_day = all_readings(spark, folder).groupBy(SENSOR_ID, utc_day(TIMESTAMP).alias("day")).agg(
        F.count(F.lit(1)).alias("_readings")
    )
    return registry(spark, folder).join_to(per_day)


def zone_active_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reporting sensors and readings per registry zone and UTC day."""
    return _sensor_days(spark, folder).groupBy(ZONE_ID, "day").agg(
        F.count(F.lit(1)).alias("sensors"), F.sum("_readings").alias("readings")
    )


def zone_distinct_sensors_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Like :func:`zone_active_sensors` with a HyperLogLog++ estimate of the sensors.

    Readings go straight into one sketch of fixed size per zone and day, so only the
    sketches are shuffled, not a row per sensor and day."""
    readings = all_readings(spark, folder).select(SENSOR_ID, utc_day(TIMESTAMP).alias("day"))
    return registry(spark, folder).join_to(readings).groupBy(ZONE_ID, "day").agg(
        F.count(F.lit(1)).alias("readings"), F.approx_count_distinct(SENSOR_ID, rsd).alias("approx_sensors")
    )


def zone_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and distinct sensors per topic and default zone."""
    zoned = zoning.with_zone(all_readings(spark, folder))
    return zoned.groupBy("topic", ZONE_ID).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct(SENSOR_ID).alias("sensors")
    )


# Encoding and publishing.


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-table readings written back as temperature/humidity payloads."""
    return messages.encode(raw_history(spark, folder), TH)


def roundtrip_encode_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the raw table, ingest the payloads again and compare as multisets.

    Both sides are counted per distinct reading in one aggregation; grouping treats
    NaN as equal to NaN and -0.0 as 0.0, as the comparison wants.
    """
    original = raw_history(spark, folder).select(SENSOR_ID, *TH_MEASURES, TIMESTAMP)
    encoded = messages.encode(original, TH).select(F.col("value").cast("binary").alias("value"), TIMESTAMP)
    back = messages.ingest(encoded, TH)
    cols = [SENSOR_ID, *TH_MEASURES, TIMESTAMP]
    tagged = original.select(*cols, F.lit(1).alias("_in"), F.lit(0).alias("_out")).unionByName(
        back.select(*cols, F.lit(0).alias("_in"), F.lit(1).alias("_out"))
    )
    per_reading = tagged.groupBy(*cols).agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out"))
    return per_reading.agg(
        F.coalesce(F.sum("_in"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum("_out"), F.lit(0)).cast("bigint").alias("rows_out"),
        F.coalesce(F.sum(F.abs(F.col("_in") - F.col("_out"))), F.lit(0)).cast("bigint").alias("mismatched"),
    )


def publish_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-table readings published as keyed temperature_humidity records."""
    out = sinks.table_location(run_folder(spark, "publish"), "records")
    sinks.publish(messages.to_records(raw_history(spark, folder), TH), out)
    return spark.read.parquet(out).select("key", "value", "topic", TIMESTAMP)


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings of all three topics re-published as keyed records."""
    published = messages.to_records_by_topic(all_readings(spark, folder))
    out = sinks.table_location(run_folder(spark, "topic_publish"), "records")
    sinks.publish(published, out)
    return spark.read.parquet(out).select("key", "value", "topic", TIMESTAMP)


# Records: dedupe, merge, audits.


def dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per topic record id; producer resends, which have new offsets, stay."""
    return records.dedupe(topic_messages(spark, folder))


def upsert_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the redelivery into a stored records table, inserting only new ids.

    The target starts as the deduplicated records; the merge appends what it lacks,
    so running it again appends nothing.
    """
    target = sinks.table_location(run_folder(spark, "upsert"), "records")
    sinks.write_table(records.dedupe(topic_messages(spark, folder)), target)
    merge_into(spark, target, read_records(spark, table_path(folder, REDELIVERED)))
    return spark.read.parquet(target).select(*RECORD_COLUMNS)


def merge_into(spark: SparkSession, target: str, arrivals: DataFrame) -> int:
    """Append to the records table at ``target`` the arrivals it lacks; returns how
    many were appended. The new rows are staged in a checkpoint first, so the table
    is never read while it is being appended to."""
    fresh = records.new_records(spark.read.parquet(target), arrivals).checkpoint()
    appended = fresh.count()
    if appended:
        sinks.write_table(fresh, target, mode="append")
    return appended


def partition_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Offset audit per topic partition over the records and their redelivery."""
    both = topic_messages(spark, folder).unionByName(read_records(spark, table_path(folder, REDELIVERED)))
    return records.offset_audit(both)


def duplicate_reading_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads the producer sent more than once under different offsets."""
    return records.resent_readings(topic_messages(spark, folder))


def late_message_report(spark: SparkSession, folder: str, lateness_seconds: float = 60.0) -> DataFrame:
    """Records whose time lags their partition's running maximum beyond the lateness."""
    return late_records(topic_messages(spark, folder), lateness_seconds)


def topic_minute_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Records, invalid records and distinct offsets per topic and minute."""
    judged = messages.with_verdict(topic_messages(spark, folder))
    grouped = judged.groupBy("topic", F.window(TIMESTAMP, "1 minute").alias("window")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col(messages.VERDICT) != parsing.OK, 1).otherwise(0)).cast("bigint").alias("invalid"),
        F.count_distinct("partition", "offset").alias("distinct_offsets"),
    )
    return grouped.select(
        "topic", "window.start", "window.end", "records", "invalid", "distinct_offsets"
    ).toDF("topic", "window_start", "window_end", "records", "invalid", "distinct_offsets")


def defective_sensor_hourly(spark: SparkSession, folder: str, prefix: str = "sensor-defective-") -> DataFrame:
    """Records of defective sensors (ids starting with ``prefix``) per topic and hour."""
    judged = messages.with_verdict(topic_messages(spark, folder))
    sensor = parsing.field(F.col("_parts"), 0)
    defective = judged.filter((F.col(messages.VERDICT) != parsing.NULL_PAYLOAD) & sensor.startswith(prefix))
    grouped = defective.groupBy("topic", F.window(TIMESTAMP, "1 hour").alias("window")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col(messages.VERDICT) == parsing.OK, 1).otherwise(0)).cast("bigint").alias("ok_records"),
    )
    return grouped.select(
        "topic",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "records",
        "ok_records",
    )


# Sensors.


def sensor_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last event time and reading count per exact sensor id."""
    return all_readings(spark, folder).groupBy(SENSOR_ID).agg(
        F.min(TIMESTAMP).alias("first_seen"), F.max(TIMESTAMP).alias("last_seen"), F.count(F.lit(1)).alias("readings")
    )


def nonfinite_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with a NaN measure, and with an infinite one, per topic and sensor."""
    readings = all_readings(spark, folder)
    measures = messages.measure_columns()
    nan = F.lit(False)
    infinite = F.lit(False)
    for m in measures:
        nan = nan | F.coalesce(F.isnan(m), F.lit(False))
        infinite = infinite | F.coalesce(F.abs(F.col(m)) == float("inf"), F.lit(False))
    counted = readings.groupBy("topic", SENSOR_ID).agg(
        F.sum(F.when(nan, 1).otherwise(0)).cast("bigint").alias("nan_readings"),
        F.sum(F.when(infinite, 1).otherwise(0)).cast("bigint").alias("infinite_readings"),
    )
    return counted.filter((F.col("nan_readings") > 0) | (F.col("infinite_readings") > 0))


def sensor_temperature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and sample standard deviation per sensor over finite values."""
    readings = kind_readings(spark, folder, TH)
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in TH_MEASURES:
        finite = F.when(is_finite(m), F.col(m))
        aggs += [F.avg(finite).alias(f"mean_{m}"), F.stddev_samp(finite).alias(f"stddev_{m}")]
    return readings.groupBy(SENSOR_ID).agg(*aggs)


def sensor_minute_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and means per exact sensor id and 1-minute window."""
    means = window_means(kind_readings(spark, folder, TH), TH_MEASURES, "1 minute", keys=[SENSOR_ID], counts=True)
    return means.select(SENSOR_ID, "window_start", "window_end", "readings", "avg_temperature", "avg_humidity")


def sensor_report_sessions(spark: SparkSession, folder: str, gap_seconds: float = 600.0) -> DataFrame:
    """Reporting sessions per sensor, split by silences of at least the gap."""
    sessions = reading_sessions(kind_readings(spark, folder, TH), SENSOR_ID, TIMESTAMP, gap_seconds)
    return sessions.select(SENSOR_ID, "session_start", "session_end", "readings")


def sensor_reading_gaps(spark: SparkSession, folder: str, gap_seconds: float = 600.0) -> DataFrame:
    """Silences of at least the gap between consecutive temperature/humidity
    readings of each sensor, to find sensors that drop out."""
    return reading_gaps(kind_readings(spark, folder, TH), SENSOR_ID, TIMESTAMP, gap_seconds)


def top_sensors_by_topic(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` sensors with most ok readings per topic and their share.

    The rank filter lets Spark keep only the top rows of each task before the
    shuffle, so a topic with many sensors never meets in one task.
    """
    from pyspark.sql import Window

    per_sensor = all_readings(spark, folder).groupBy("topic", SENSOR_ID).agg(F.count(F.lit(1)).alias("readings"))
    ranked = per_sensor.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("topic").orderBy(F.col("readings").desc(), F.col(SENSOR_ID).asc())),
    ).filter(F.col("rank") <= k)
    totals = per_sensor.groupBy("topic").agg(F.sum("readings").alias("_total"))
    # One row per topic of a known kind: bounded by the number of kinds.
    return ranked.join(F.broadcast(totals), "topic").select(
        "topic",
        F.col("rank").cast("int"),
        SENSOR_ID,
        "readings",
        (F.col("readings") / F.col("_total")).alias("share"),
    )


def silent_sensors(spark: SparkSession, folder: str, silence_hours: float = 24.0) -> DataFrame:
    """Registered sensors with a zone but no ok reading in the feed's last hours."""
    shared_folder(spark)
    # One row per sensor, staged once: the feed's latest time is the latest of the
    # per-sensor times, so the feed is read a single time.
    last = all_readings(spark, folder).groupBy(SENSOR_ID).agg(F.max(TIMESTAMP).alias("last_seen")).checkpoint()
    latest_us = last.agg(F.max(F.unix_micros("last_seen"))).first()[0]
    if latest_us is None:
        cutoff = F.lit(None).cast("timestamp")
    else:
        cutoff = F.timestamp_micros(F.lit(latest_us - int(silence_hours * 3_600_000_000)))
    zoned = registry(spark, folder).zones.filter(F.col(ZONE_ID).isNotNull())
    joined = zoned.join(last, SENSOR_ID, "left")
    return joined.filter(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff)).select(
        SENSOR_ID, ZONE_ID, "last_seen"
    )


# Window aggregates.


def zone_window_avg(
    spark: SparkSession, folder: str, duration: str = "1 minute", measures=tuple(TH_MEASURES)
) -> DataFrame:
    """Per stored zone and window, the means of the measures over the raw table."""
    return zone_averages(raw_history(spark, folder), list(measures), duration)


def zone_hourly_temperature_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperature and humidity means per default zone from the live topic."""
    return zone_averages(zone_temperature_humidity(spark, folder), TH_MEASURES, "1 hour")


def zone_co2_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """1-minute CO2 means per default zone."""
    return zone_averages(zone_co2(spark, folder), list(CO2.measures), "1 minute")


def zone_soil_moisture_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """1-minute soil-moisture means per default zone."""
    return zone_averages(zone_soil_moisture(spark, folder), list(SOIL_MOISTURE.measures), "1 minute")


def zone_minute_avg_registry(spark: SparkSession, folder: str) -> DataFrame:
    """1-minute temperature and humidity means per registry zone, unknown included."""
    return zone_averages(zone_table_join(spark, folder), TH_MEASURES, "1 minute")


def zone_sliding_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per default zone over 10-minute windows every 5 minutes."""
    zoned = zone_temperature_humidity(spark, folder)
    return window_means(zoned, ["temperature"], "10 minutes", slide="5 minutes", counts=True)


def zone_hourly_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of finite temperatures per zone and hour."""
    return window_quantiles(zone_temperature_humidity(spark, folder), "temperature", [0.5, 0.95], "1 hour")


def tumbling_windows(spark: SparkSession, folder: str, lengths_minutes=(60, 7)) -> DataFrame:
    """CO2 and soil-moisture readings and means per topic in epoch-aligned windows of
    each length. One scan feeds every length: each reading is repeated once per
    length and all windows are counted in one aggregation."""
    readings = all_readings(spark, folder).filter(F.col("topic").isin(CO2.topic, SOIL_MOISTURE.topic))
    value = F.coalesce(F.col("co2Level"), F.col("soilMoisture"))
    lengths = F.array(*[F.lit(int(m)) for m in lengths_minutes])
    exploded = readings.select("topic", TIMESTAMP, value.alias("_value"), F.explode(lengths).alias("window_minutes"))
    width = F.col("window_minutes").cast("bigint") * F.lit(60_000_000)
    start = F.floor(F.unix_micros(TIMESTAMP) / width) * width
    grouped = exploded.groupBy("topic", "window_minutes", start.alias("_start"), width.alias("_width")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("_value").alias("mean_value")
    )
    return grouped.select(
        "topic",
        F.col("window_minutes").cast("int"),
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.col("_width")).alias("window_end"),
        "readings",
        "mean_value",
    )


def zone_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count, min, max and mean per stored zone. Spark orders NaN above every
    number, so one NaN makes the maximum NaN, as the summary wants."""
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in TH_MEASURES:
        aggs += [F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}"), F.avg(m).alias(f"avg_{m}")]
    summary = raw_history(spark, folder).groupBy(ZONE_ID, utc_day(TIMESTAMP).alias("day")).agg(*aggs)
    order = [f"{s}_{m}" for m in TH_MEASURES for s in ("min", "max", "avg")]
    return summary.select(ZONE_ID, "day", "readings", *order)


def history_and_live_zone_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly zone means over the stored history plus the live readings, which are
    zoned by the registry."""
    both = raw_history(spark, folder).unionByName(zone_table_join(spark, folder))
    return window_means(both, TH_MEASURES, "1 hour", counts=True)


def zone_measure_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Per default zone and hour, the means of all four measures side by side; a
    kind with no reading in the group gives null."""
    zoned = zoning.with_zone(all_readings(spark, folder))
    return window_means(zoned, messages.measure_columns(), "1 hour")


def zone_hour_of_day_history_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Live-week temperature mean per zone and UTC hour of day against the history."""
    live = zone_table_join(spark, folder).select(ZONE_ID, TIMESTAMP, "temperature", F.lit(True).alias("_live"))
    history = raw_history(spark, folder).select(ZONE_ID, TIMESTAMP, "temperature", F.lit(False).alias("_live"))
    both = live.unionByName(history)
    compared = both.groupBy(ZONE_ID, utc_hour_of_day(TIMESTAMP).alias("hour_of_day")).agg(
        F.avg(F.when(F.col("_live"), F.col("temperature"))).alias("live_avg"),
        F.avg(F.when(~F.col("_live"), F.col("temperature"))).alias("history_avg"),
    )
    return compared.withColumn("delta", F.col("live_avg") - F.col("history_avg"))


MERGE_TABLE = "temperature_humidity_zone_merge"


def merge_temperature_humidity_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The merged temperature/humidity zone table: one row per sensor and event
    time over the stored history and the live readings, zoned by the registry.

    The history is loaded first, then the live week is upserted: a live reading
    replaces a stored row with the same sensor and time, and anything else is
    inserted. Only the days the live rows touch are rewritten.
    """
    table = sinks.table_location(run_folder(spark, "merge"), MERGE_TABLE)
    key = [SENSOR_ID, TIMESTAMP]
    upsert(spark, table, raw_history(spark, folder), key, TIMESTAMP)
    upsert(spark, table, zone_table_join(spark, folder), key, TIMESTAMP)
    return spark.read.parquet(table).select(SENSOR_ID, *TH_MEASURES, TIMESTAMP, ZONE_ID)


def flagship(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature and humidity per default zone and minute, from the live topic."""
    return zone_averages(zone_temperature_humidity(spark, folder), TH_MEASURES, "1 minute")
