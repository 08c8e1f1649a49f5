"""Sensor kinds, their schemas and the default zone mapping.

Every topic carries one kind of reading. A :class:`SensorKind` names the topic and
the measure columns of its payload, so one set of functions serves all three kinds
instead of one copy per kind.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Column names shared by every reading and topic record.
SENSOR_ID = "sensorId"
TIMESTAMP = "timestamp"
ZONE_ID = "zoneId"

# The zone given to a sensor that no mapping or registry knows.
UNKNOWN_ZONE = "unknown"

# Default sensor-to-zone mapping of the monitoring jobs. The first zone is spelled
# "zona1"; downstream dashboards depend on that spelling.
DEFAULT_ZONES: dict[str, str] = {
    "sensor1": "zona1",
    "sensor2": "zona1",
    "sensor3": "zona1",
    "sensor4": "zone2",
    "sensor5": "zone2",
    "sensor6": "zone2",
    "sensor7": "zone3",
    "sensor8": "zone3",
    "sensor9": "zone3",
}


@dataclass(frozen=True)
class SensorKind:
    """One kind of reading: the topic it travels on and its measure columns.

    Payloads are ``sensorId,<measure>,...`` in the order of ``measures``; any later
    field (such as the sender's wall-clock time) is ignored on ingestion.
    """

    name: str
    topic: str
    measures: tuple[str, ...]

    @property
    def field_count(self) -> int:
        """Fields a payload needs: the sensor id plus one per measure."""
        return 1 + len(self.measures)

    @property
    def reading_schema(self) -> T.StructType:
        fields = [T.StructField(SENSOR_ID, T.StringType())]
        fields += [T.StructField(m, T.DoubleType()) for m in self.measures]
        fields.append(T.StructField(TIMESTAMP, T.TimestampType()))
        return T.StructType(fields)

    @property
    def zoned_schema(self) -> T.StructType:
        return T.StructType(self.reading_schema.fields + [T.StructField(ZONE_ID, T.StringType())])

    @property
    def columns(self) -> list[str]:
        return [SENSOR_ID, *self.measures, TIMESTAMP]


TEMPERATURE_HUMIDITY = SensorKind("temperature_humidity", "temperature_humidity", ("temperature", "humidity"))
CO2 = SensorKind("co2", "co2", ("co2Level",))
SOIL_MOISTURE = SensorKind("soil_moisture", "soil_moisture", ("soilMoisture",))

KINDS: tuple[SensorKind, ...] = (TEMPERATURE_HUMIDITY, CO2, SOIL_MOISTURE)


def kind_named(name: str) -> SensorKind:
    """The kind with this name; raises ``ValueError`` for an unknown kind."""
    for kind in KINDS:
        if kind.name == name:
            return kind
    raise ValueError(f"unknown sensor kind {name!r}; known: {[k.name for k in KINDS]}")


def kind_of(kind: SensorKind | str) -> SensorKind:
    """A kind given as itself or by name."""
    return kind if isinstance(kind, SensorKind) else kind_named(kind)


# Topic records as a topic source delivers them (the columns these jobs use).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
RECORD_ID = ["topic", "partition", "offset"]

ZONES_SCHEMA = T.StructType([T.StructField(SENSOR_ID, T.StringType()), T.StructField(ZONE_ID, T.StringType())])

RAW_TABLE = "raw_temperature_humidity_zone"
CHECKPOINT_SUFFIX = "_chk"
