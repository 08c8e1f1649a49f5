"""zonestream: sensor telemetry monitoring on Spark.

Topic records of temperature/humidity, CO2 and soil-moisture sensors become
validated, typed readings; readings get a zone from a fixed mapping or from the
sensor registry; zoned readings are appended to checkpointed tables and averaged
per zone over event-time windows. The same DataFrame functions serve batch jobs and
Structured Streaming queries.
"""

from zonestream.kinds import CO2, KINDS, SOIL_MOISTURE, TEMPERATURE_HUMIDITY, SensorKind, kind_named

__all__ = ["CO2", "KINDS", "SOIL_MOISTURE", "TEMPERATURE_HUMIDITY", "SensorKind", "kind_named"]
