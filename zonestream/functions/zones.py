"""Zone lookup from a literal mapping, evaluated as a JVM map expression."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonestream.kinds import DEFAULT_ZONES, UNKNOWN_ZONE


def zone_map(mapping: Mapping[str, str] = DEFAULT_ZONES) -> Column:
    """A literal ``map<string,string>`` column; Catalyst folds it to a constant."""
    if not mapping:
        return F.create_map().cast("map<string,string>")
    pairs = []
    for sensor, zone in mapping.items():
        pairs += [F.lit(sensor), F.lit(zone)]
    return F.create_map(*pairs)


def zone_of(
    sensor_id: str | Column,
    mapping: Mapping[str, str] = DEFAULT_ZONES,
    default: str = UNKNOWN_ZONE,
) -> Column:
    """Zone of each sensor id by exact match; ``default`` for anything else or null.

    Ids are not trimmed or case-folded: ``"Sensor1"`` and ``" sensor1"`` are unknown.
    """
    col = F.col(sensor_id) if isinstance(sensor_id, str) else sensor_id
    return F.coalesce(F.try_element_at(zone_map(mapping), col), F.lit(default))
