"""Column expressions that parse comma-separated sensor payloads.

The rules are those of the monitoring jobs: split at every comma with empty fields
kept, no quoting, field 1 is the sensor id taken as is, the measures follow, and any
later field is ignored. All of it stays inside Spark's generated code; no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonestream.kinds import KINDS, SensorKind

FIELD_SEPARATOR = ","

# Verdicts a message can get, in the order they are checked.
OK = "ok"
NULL_PAYLOAD = "null_payload"
MISSING_FIELD = "missing_field"
BAD_NUMBER = "bad_number"
UNKNOWN_TOPIC = "unknown_topic"
VERDICTS = (OK, NULL_PAYLOAD, MISSING_FIELD, BAD_NUMBER)

# The decimal syntax the JVM's Double.parseDouble accepts once characters up to
# U+0020 are trimmed from both ends: an optional sign, then NaN or Infinity spelled
# exactly so, or digits with an optional fraction (or a point and digits), an
# optional exponent and an optional d/D/f/F suffix. Hexadecimal floats and the
# lower-case spellings nan and inf are rejected.
NUMBER_PATTERN = (
    r"^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*\z"
)


def payload_text(value: str | Column = "value") -> Column:
    """The record value read as UTF-8 text; null stays null."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def payload_fields(payload: Column) -> Column:
    """All comma-separated fields of a payload, empty ones included."""
    return F.split(payload, FIELD_SEPARATOR, -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) of split parts, null when absent."""
    return F.get(parts, index)


def is_number(text: Column) -> Column:
    """True when ``text`` is a number by :data:`NUMBER_PATTERN`; false for null."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def to_double(text: Column) -> Column:
    """The nearest double of a text that passed :func:`is_number`.

    Spark's string-to-double cast is the JVM's own parser, which trims the same
    characters and gives the correctly rounded value, NaN and infinities included.
    """
    return text.try_cast("double")


def kind_verdict(parts: Column, payload: Column, kind: SensorKind) -> Column:
    """Verdict of one payload under the layout of ``kind``."""
    numeric = F.lit(True)
    for i in range(len(kind.measures)):
        numeric = numeric & is_number(field(parts, i + 1))
    return (
        F.when(payload.isNull(), F.lit(NULL_PAYLOAD))
        .when(F.size(parts) < kind.field_count, F.lit(MISSING_FIELD))
        .when(~numeric, F.lit(BAD_NUMBER))
        .otherwise(F.lit(OK))
    )


def verdict(
    parts: Column,
    payload: Column,
    topic: Column | None = None,
    kinds: tuple[SensorKind, ...] = KINDS,
) -> Column:
    """Verdict of each record, choosing the layout by its topic.

    With ``topic`` unset the first kind's layout is used for every row. A topic that
    no kind owns gets ``unknown_topic``.
    """
    if topic is None:
        return kind_verdict(parts, payload, kinds[0])
    expr = None
    for kind in kinds:
        branch = kind_verdict(parts, payload, kind)
        expr = F.when(topic == kind.topic, branch) if expr is None else expr.when(topic == kind.topic, branch)
    return expr.otherwise(F.lit(UNKNOWN_TOPIC))


def measure_values(parts: Column, kind: SensorKind) -> list[Column]:
    """The measure columns of ``kind``, parsed from split parts and named."""
    return [to_double(field(parts, i + 1)).alias(m) for i, m in enumerate(kind.measures)]
