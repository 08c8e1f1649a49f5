"""Assign readings to zones, from the fixed mapping or from the sensor registry.

Both paths keep the row count: every reading gets exactly one zone, ``unknown``
when the sensor is not mapped. The registry is checked once, up front, because a
sensor listed under two zones would multiply its readings in a join.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonestream.functions.zones import zone_of
from zonestream.kinds import DEFAULT_ZONES, SENSOR_ID, UNKNOWN_ZONE, ZONE_ID, SensorKind, kind_of


class RegistryConflict(ValueError):
    """A sensor id appears in the registry under more than one zone."""


def with_zone(
    readings: DataFrame, mapping: Mapping[str, str] = DEFAULT_ZONES, default: str = UNKNOWN_ZONE
) -> DataFrame:
    """Readings plus ``zoneId`` from a literal mapping; no join and no shuffle."""
    return readings.withColumn(ZONE_ID, zone_of(F.col(SENSOR_ID), mapping, default))


def zone_lookup(sensor_ids: DataFrame, mapping: Mapping[str, str] = DEFAULT_ZONES, default: str = UNKNOWN_ZONE):
    """One row per distinct sensor id with its zone from the mapping."""
    return with_zone(sensor_ids.select(SENSOR_ID).distinct(), mapping, default)


def registry_duplicates(registry: DataFrame) -> DataFrame:
    """Sensor ids listed more than once: ``copies`` rows and ``zones`` distinct zone
    values among them, a null zone counting as one value. ``zones`` above 1 is a
    conflict."""
    return (
        registry.groupBy(SENSOR_ID)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.count_distinct(ZONE_ID) + F.max(F.when(F.col(ZONE_ID).isNull(), 1).otherwise(0))).alias("zones"),
        )
        .filter(F.col("copies") > 1)
    )


@dataclass(frozen=True)
class CheckedRegistry:
    """A registry with one row per sensor id, and its row count."""

    zones: DataFrame
    sensors: int

    def join_to(self, readings: DataFrame, default: str = UNKNOWN_ZONE):
        """Readings plus the registry zone of their sensor; ``default`` when the
        sensor is unregistered or its zone is null."""
        zones = self.zones.withColumnRenamed(ZONE_ID, "_registry_zone")
        joined = readings.join(zones, SENSOR_ID, "left")
        return joined.withColumn(ZONE_ID, F.coalesce(F.col("_registry_zone"), F.lit(default))).drop("_registry_zone")


def check_registry(registry: DataFrame) -> CheckedRegistry:
    """Refuse a registry that gives a sensor two zones; drop repeated rows.

    One aggregation over the registry yields both the conflict count and the number
    of sensors. How readings are joined to it is left to Spark, which knows its size.
    """
    per_sensor = registry.groupBy(SENSOR_ID).agg(
        (F.count_distinct(ZONE_ID) + F.max(F.when(F.col(ZONE_ID).isNull(), 1).otherwise(0))).alias("zones")
    )
    stats = per_sensor.agg(
        F.count(F.lit(1)).alias("sensors"),
        F.coalesce(F.sum(F.when(F.col("zones") > 1, 1).otherwise(0)), F.lit(0)).alias("conflicts"),
    ).first()
    if stats["conflicts"]:
        sample = [r[SENSOR_ID] for r in per_sensor.filter(F.col("zones") > 1).select(SENSOR_ID).limit(5).collect()]
        raise RegistryConflict(f"{stats['conflicts']} sensor ids have more than one zone, e.g. {sample}")
    # With conflicts refused, each sensor has one zone value, so distinct pairs are
    # one row per sensor.
    zones = registry.select(SENSOR_ID, ZONE_ID).distinct()
    return CheckedRegistry(zones, int(stats["sensors"]))


def with_registry_zone(
    readings: DataFrame, registry: DataFrame, default: str = UNKNOWN_ZONE
) -> DataFrame:
    """Readings plus ``zoneId`` from the registry, matched on the exact sensor id."""
    return check_registry(registry).join_to(readings, default)


def nest(zoned: DataFrame, kind: SensorKind | str) -> DataFrame:
    """Wrap each reading into a ``reading`` struct next to its optional ``zoneId``."""
    kind = kind_of(kind)
    if ZONE_ID in zoned.columns:
        zone = F.when(F.col(ZONE_ID).isNotNull(), F.col(ZONE_ID))  # declared nullable: the zone is optional
    else:
        zone = F.lit(None).cast("string")
    return zoned.select(F.struct(*[F.col(c) for c in kind.columns]).alias("reading"), zone.alias(ZONE_ID))
