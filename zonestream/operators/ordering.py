"""Order-dependent operators that never put a whole key into one task.

A running maximum per Kafka partition, or the reading sessions of one sensor, look
like one ordered scan per key. One key may hold a large share of all rows, so the
scan is split into blocks of the order column: each block is scanned on its own,
and a short scan over per-block summaries carries earlier blocks into later ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonestream.functions.timecols import MICROS_PER_SECOND

_BLOCK = "_block"


def running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    block: Column,
    out: str,
    include_current: bool,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``keys`` that come
    before the row in ``order`` (and the row itself with ``include_current``).

    ``rows`` must hold one row per ``keys`` and ``order`` value. ``block`` maps the
    order value to a block number that never decreases along ``order``.
    """
    keys = list(keys)
    blocked = rows.withColumn(_BLOCK, block)
    # The order column is aggregated too, so that this branch reads the same columns
    # as the row branch and Spark reuses the rows' shuffle instead of repeating it.
    summaries = blocked.groupBy(*keys, _BLOCK).agg(F.max(value).alias("_block_max"), F.max(order).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = summaries.select(*keys, _BLOCK, F.max("_block_max").over(earlier).alias("_carry"))
    upper = Window.currentRow if include_current else -1
    inside = Window.partitionBy(*keys, _BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, upper)
    return (
        blocked.join(carried, [*keys, _BLOCK], "left")
        .withColumn(out, F.greatest(F.max(value).over(inside), F.col("_carry")))
        .drop("_carry", _BLOCK)
    )


def late_records(records: DataFrame, lateness_seconds: float = 60.0, block_offsets: int = 1 << 20) -> DataFrame:
    """Records whose envelope time lags the greatest time of earlier offsets in the
    same topic partition by more than ``lateness_seconds``.

    Copies of a record share its offset and time, so the running maximum is taken
    over one row per record with its number of copies, and late rows are repeated at
    the end. ``lag_ms`` is that maximum minus the record's time.
    """
    ids = ["topic", "partition", "offset"]
    distinct = records.groupBy(*ids).agg(F.max("timestamp").alias("timestamp"), F.count(F.lit(1)).cast("int").alias("_copies"))
    prior = running_max(
        distinct,
        ["topic", "partition"],
        "offset",
        "timestamp",
        F.floor(F.col("offset") / F.lit(block_offsets)),
        "_prior_max",
        include_current=False,
    )
    lateness_us = int(round(lateness_seconds * MICROS_PER_SECOND))
    lag_us = F.unix_micros(F.col("_prior_max")) - F.unix_micros(F.col("timestamp"))
    late = prior.filter(lag_us > F.lit(lateness_us)).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return late.select(*ids, "timestamp", F.floor(lag_us / F.lit(1000)).cast("bigint").alias("lag_ms"))


def reading_sessions(readings: DataFrame, key: str, ts: str, gap_seconds: float) -> DataFrame:
    """Sessions per ``key``: maximal runs in which each next reading comes less than
    ``gap_seconds`` after the previous one; equal times share a session.

    Returns ``key``, ``session_start`` (first reading), ``session_end`` (last reading
    plus the gap) and ``readings``.

    Time is cut into blocks exactly one gap wide. Two readings of one block are
    less than a gap apart, so a block never holds a session break, and each block
    reduces to its first time, last time and count, computed partially before the
    shuffle. Sessions are then chained over consecutive blocks of a key: a block
    opens a session when its first reading comes a gap or more after the last
    reading of the key's previous block. A key's chain is as long as its number of
    busy blocks, bounded by the time span, not by its number of readings.
    """
    gap_us = int(round(gap_seconds * MICROS_PER_SECOND))
    block = F.floor(F.unix_micros(F.col(ts)) / F.lit(gap_us))
    blocks = readings.groupBy(key, block.alias(_BLOCK)).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    chain = Window.partitionBy(key).orderBy(_BLOCK)
    previous_last = F.lag("_last").over(chain)
    opens = previous_last.isNull() | (
        F.unix_micros(F.col("_first")) - F.unix_micros(previous_last) >= F.lit(gap_us)
    )
    blocks = blocks.withColumn("_opens", opens)
    so_far = chain.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = blocks.withColumn("session_start", F.max(F.when(F.col("_opens"), F.col("_first"))).over(so_far))
    return blocks.groupBy(key, "session_start").agg(
        F.timestamp_micros(F.unix_micros(F.max("_last")) + F.lit(gap_us)).alias("session_end"),
        F.sum("_n").alias("readings"),
    )


def reading_gaps(readings: DataFrame, key: str, ts: str, gap_seconds: float) -> DataFrame:
    """Silences of at least ``gap_seconds`` between consecutive readings of a key.

    Returns ``key``, ``silence_start`` (the last reading before the silence),
    ``silence_end`` (the next reading) and ``silence_ms``. Every such silence
    separates two reading sessions, so the gaps are read off the session chain of
    :func:`reading_sessions`, whose length per key is bounded by the time span.
    """
    gap_us = int(round(gap_seconds * MICROS_PER_SECOND))
    sessions = reading_sessions(readings, key, ts, gap_seconds)
    last_reading = F.timestamp_micros(F.unix_micros("session_end") - F.lit(gap_us))
    chain = Window.partitionBy(key).orderBy("session_start")
    gaps = sessions.select(
        key,
        F.lag(last_reading).over(chain).alias("silence_start"),
        F.col("session_start").alias("silence_end"),
    ).filter(F.col("silence_start").isNotNull())
    return gaps.withColumn(
        "silence_ms", F.floor((F.unix_micros("silence_end") - F.unix_micros("silence_start")) / F.lit(1000)).cast("bigint")
    )
