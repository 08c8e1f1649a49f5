"""Record-level bookkeeping: dedupe, merge of a redelivery, offset audits.

A topic record is identified by ``(topic, partition, offset)``; rows sharing the
three are copies of one record. A producer resend is a new record with a new offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonestream.kinds import RECORD_COLUMNS, RECORD_ID
from zonestream.sources.tables import shared_folder


OFFSETS_PER_BLOCK = 1 << 20
#: Offsets ``first`` to ``last`` of a topic partition, all seen; no range crosses a block.
OFFSET_RANGES = "topic string, partition int, block long, first long, last long"
_BLOCK_ID = ["topic", "partition", "block"]


def dedupe(records: DataFrame) -> DataFrame:
    """One row per record id.

    Copies of a record, including a redelivered one, are identical in every
    column, so a distinct over the record columns keeps exactly one row per id.
    It is a hash aggregation, run partially before the shuffle, so many copies of
    one record cost one row per task and nothing is sorted. (Keeping one row per
    id with ``dropDuplicates`` would need ``first`` of the binary columns, which
    Spark can only aggregate by sorting every record.)
    """
    return records.select(*RECORD_COLUMNS).distinct()


def new_records(target: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Records of ``arrivals`` whose id ``target`` lacks, once each.

    Only the target's offsets that can collide are compared: per topic partition,
    those from the smallest arriving offset on.
    """
    arrivals = dedupe(arrivals)
    bounds = arrivals.groupBy("topic", "partition").agg(F.min("offset").alias("_from"))
    shared_folder(arrivals.sparkSession)
    bounds = bounds.checkpoint()
    candidates = target.select(*RECORD_ID).join(bounds, ["topic", "partition"])
    candidates = candidates.filter(F.col("offset") >= F.col("_from")).select(*RECORD_ID)
    return arrivals.join(candidates, RECORD_ID, "left_anti")


def offset_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, rows, distinct offsets, offsets missing
    from the range and rows repeating an offset."""
    per_partition = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("offset").alias("distinct_offsets"),
    )
    return per_partition.select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "rows",
        "distinct_offsets",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
        (F.col("rows") - F.col("distinct_offsets")).alias("repeated"),
    )


def resent_readings(records: DataFrame) -> DataFrame:
    """Payloads sent more than once: same topic, key, value and envelope time under
    two or more distinct offsets. Null keys or values group together."""
    grouped = dedupe(records).groupBy("topic", "key", "value", "timestamp").agg(
        F.count_distinct("offset").alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return grouped.filter(F.col("copies") >= 2).select(
        "topic",
        F.col("value").cast("string").alias("payload"),
        "timestamp",
        "copies",
        "first_offset",
        "last_offset",
    )


def _block(offset: str) -> Column:
    return F.floor(F.col(offset) / F.lit(OFFSETS_PER_BLOCK)).cast("long")


def unseen_records(records: DataFrame, seen: DataFrame) -> DataFrame:
    """Records whose offset lies in no range of ``seen``, once each.

    Records and ranges are sorted together by offset, block by block, so that a record
    only has to look at the greatest end of the ranges that began before it.
    """
    starts = seen.select("topic", "partition", F.col("first").alias("offset"), F.col("last").alias("_seen_to"))
    rows = dedupe(records).unionByName(starts, allowMissingColumns=True).withColumn("block", _block("offset"))
    earlier = Window.partitionBy(*_BLOCK_ID).orderBy("offset", F.desc_nulls_last("_seen_to"))
    reached = F.max("_seen_to").over(earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    new = rows.withColumn("_reached", reached).filter("_seen_to is null and (_reached is null or _reached < offset)")
    return new.select(*RECORD_COLUMNS)


def merge_ranges(seen: DataFrame, records: DataFrame) -> DataFrame:
    """The ranges of ``seen`` with the offsets of ``records`` added, neighbours merged."""
    points = records.select("topic", "partition", _block("offset").alias("block"), F.col("offset").alias("first"), F.col("offset").alias("last"))
    in_block = Window.partitionBy(*_BLOCK_ID).orderBy("first", "last")
    before = F.max("last").over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before.isNull() | (F.col("first") > before + 1), F.col("first"))
    ranges = seen.unionByName(points.distinct()).withColumn("_opens", opens)
    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.withColumn("_start", F.max("_opens").over(so_far))
    return ranges.groupBy(*_BLOCK_ID, "_start").agg(F.max("last").alias("last")).select(*_BLOCK_ID, F.col("_start").alias("first"), "last")
