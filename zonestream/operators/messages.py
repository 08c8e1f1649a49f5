"""Topic records to typed readings and back.

``decode`` keeps the payload text and envelope time, ``with_verdict`` judges each
record, ``ingest`` turns the ok ones into readings of a kind, ``quarantine`` sets the
others aside, and ``encode`` / ``to_records`` write readings as payloads again. The
envelope timestamp is the event time; a time inside the payload is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonestream.functions import encoding, parsing
from zonestream.kinds import KINDS, SENSOR_ID, TIMESTAMP, SensorKind, kind_of

PAYLOAD = "payload"
VERDICT = "verdict"
_PARTS = "_parts"


def decode(records: DataFrame) -> DataFrame:
    """Payload text and envelope time; key, topic, partition and offset are dropped."""
    return records.select(
        parsing.payload_text("value").alias("value"), F.col("timestamp").cast("timestamp").alias(TIMESTAMP)
    )


def _computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` evaluated exactly once per row.

    A verdict filter above a plain projection is pushed below it with the projected
    expressions inlined, which would split (or even build) each payload once per
    reference. A one-row ``inline`` generator is a boundary the filter does not
    cross, and it stays inside whole-stage code generation.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def _split(records: DataFrame) -> DataFrame:
    with_payload = _computed_once(records, PAYLOAD, parsing.payload_text("value"))
    return _computed_once(with_payload, _PARTS, parsing.payload_fields(F.col(PAYLOAD)))


def with_verdict(records: DataFrame, kinds: tuple[SensorKind, ...] = KINDS, by_topic: bool = True) -> DataFrame:
    """Records plus ``payload`` (UTF-8 text), split ``_parts`` and ``verdict``.

    With ``by_topic`` each record is judged by the layout of its topic's kind;
    otherwise every record is judged by ``kinds[0]``.
    """
    parts = _split(records)
    topic = F.col("topic") if by_topic else None
    return parts.withColumn(VERDICT, parsing.verdict(F.col(_PARTS), F.col(PAYLOAD), topic, kinds))


def validate(records: DataFrame, kinds: tuple[SensorKind, ...] = KINDS) -> DataFrame:
    """One verdict per record: ``ok``, ``null_payload``, ``missing_field`` or ``bad_number``."""
    return with_verdict(records, kinds).select("topic", "partition", "offset", VERDICT)


def fail_on_invalid(judged: DataFrame) -> DataFrame:
    """Keep ok records and stop the job at the first record with another verdict.

    The check sits in a filter, so it runs even when no later column needs the
    parsed values.
    """
    message = F.concat(
        F.lit("invalid message: verdict "),
        F.col(VERDICT),
        F.lit(" at topic "),
        F.coalesce(F.col("topic"), F.lit("?")),
        F.lit(" partition "),
        F.coalesce(F.col("partition").cast("string"), F.lit("?")),
        F.lit(" offset "),
        F.coalesce(F.col("offset").cast("string"), F.lit("?")),
    )
    return judged.filter(F.when(F.col(VERDICT) == parsing.OK, F.lit(True)).otherwise(F.raise_error(message)))


def readings_of(judged: DataFrame, kind: SensorKind) -> DataFrame:
    """Typed readings of ``kind`` from judged records that are already known to be ok."""
    parts = F.col(_PARTS)
    return judged.select(
        parsing.field(parts, 0).alias(SENSOR_ID),
        *parsing.measure_values(parts, kind),
        F.col("timestamp").cast("timestamp").alias(TIMESTAMP),
    )


def ingest(records: DataFrame, kind: SensorKind | str, on_invalid: str = "drop") -> DataFrame:
    """Typed readings of ``kind`` from records of its topic.

    ``on_invalid="drop"`` leaves invalid records out (route them with
    :func:`quarantine`); ``"fail"`` stops the job on the first one, naming its verdict.
    """
    kind = kind_of(kind)
    judged = with_verdict(records, (kind,), by_topic=False)
    if on_invalid == "fail":
        judged = fail_on_invalid(judged)
    elif on_invalid == "drop":
        judged = judged.filter(F.col(VERDICT) == parsing.OK)
    else:
        raise ValueError(f"on_invalid must be 'drop' or 'fail', not {on_invalid!r}")
    return readings_of(judged, kind)


def measure_columns(kinds: tuple[SensorKind, ...] = KINDS) -> list[str]:
    """Measure column names of the kinds, each once, in kind order."""
    names: list[str] = []
    for kind in kinds:
        names += [m for m in kind.measures if m not in names]
    return names


def ingest_all(records: DataFrame, kinds: tuple[SensorKind, ...] = KINDS) -> DataFrame:
    """Ok records of every topic in one pass: ``topic``, ``sensorId``, ``timestamp``
    and one column per measure of all kinds, null where the record's kind lacks it."""
    judged = with_verdict(records, kinds).filter(F.col(VERDICT) == parsing.OK)
    parts = F.col(_PARTS)
    measures: list[Column] = []
    for name in measure_columns(kinds):
        expr = None
        for kind in kinds:
            if name in kind.measures:
                value = parsing.to_double(parsing.field(parts, kind.measures.index(name) + 1))
                cond = F.col("topic") == kind.topic
                expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        measures.append(expr.alias(name))
    return judged.select(
        "topic",
        parsing.field(parts, 0).alias(SENSOR_ID),
        F.col("timestamp").cast("timestamp").alias(TIMESTAMP),
        *measures,
    )


def quarantine(judged: DataFrame) -> DataFrame:
    """Records whose verdict is not ok, with their payload text and verdict."""
    return judged.filter(F.col(VERDICT) != parsing.OK).select(
        "topic", "partition", "offset", "timestamp", F.col(PAYLOAD), F.col(VERDICT)
    )


def _encoded_payload(kind: SensorKind) -> Column:
    """Payload text of each reading, or a job failure for a reading that would not
    read back the same: a null field, or a sensor id containing the separator."""
    bad = F.lit(False)
    for c in kind.columns:
        bad = bad | F.col(c).isNull()
    bad = bad | F.col(SENSOR_ID).contains(parsing.FIELD_SEPARATOR)
    text = encoding.payload(F.col(SENSOR_ID), [F.col(m) for m in kind.measures], F.col(TIMESTAMP))
    error = F.raise_error(
        F.concat(F.lit(f"cannot encode {kind.name} reading of sensor "), F.coalesce(F.col(SENSOR_ID), F.lit("null")))
    )
    return F.when(bad, error).otherwise(text)


def _require(readings: DataFrame, kind: SensorKind) -> None:
    missing = [c for c in kind.columns if c not in readings.columns]
    if missing:
        raise ValueError(f"readings lack columns {missing} needed to encode {kind.name}")


def encode(readings: DataFrame, kind: SensorKind | str) -> DataFrame:
    """Payload text in the layout of ``kind`` plus the reading's timestamp.

    Each measure comes from its own column. An unknown kind is rejected while the
    plan is built; a null field or a sensor id containing a comma fails the job.
    """
    kind = kind_of(kind)
    _require(readings, kind)
    return readings.select(_encoded_payload(kind).alias("value"), F.col(TIMESTAMP))


def to_records_by_topic(readings: DataFrame, kinds: tuple[SensorKind, ...] = KINDS) -> DataFrame:
    """Keyed records of readings of several kinds, each in the layout of its ``topic``,
    as :func:`ingest_all` gives them. The key is the sensor id."""
    payload = F.lit(None).cast("string")
    for kind in kinds:
        payload = F.when(F.col("topic") == kind.topic, _encoded_payload(kind)).otherwise(payload)
    return readings.select(
        encoding.utf8(F.col(SENSOR_ID)).alias("key"), encoding.utf8(payload).alias("value"), "topic", F.col(TIMESTAMP)
    )


def to_records(readings: DataFrame, kind: SensorKind | str, key: str | None = SENSOR_ID) -> DataFrame:
    """Keyed topic records (``key``, ``value``, ``topic``, ``timestamp``) of readings.

    By default the key is the sensor id in UTF-8, so one sensor's records share a
    topic partition and sensors spread over partitions; pass another string for a
    constant key, or None for no key. The timestamp stays the reading's event time.
    """
    kind = kind_of(kind)
    _require(readings, kind)
    if key == SENSOR_ID:
        key_col = encoding.utf8(F.col(SENSOR_ID))
    elif key is None:
        key_col = F.lit(None).cast("binary")
    else:
        key_col = encoding.utf8(F.lit(key))
    return readings.select(
        key_col.alias("key"),
        encoding.utf8(_encoded_payload(kind)).alias("value"),
        F.lit(kind.topic).alias("topic"),
        F.col(TIMESTAMP),
    )
