"""Alerts on zones whose climate stays outside its limits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonestream.kinds import UNKNOWN_ZONE, ZONE_ID
from zonestream.operators import messages
from zonestream.operators.aggregates import window_means
from zonestream.operators.zoning import CheckedRegistry
from zonestream.sources import sinks
from zonestream.streaming.jobs import JobHandles

#: Lowest and highest allowed mean of each measure; None where there is no such limit.
LIMITS = {"temperature": (10.0, 30.0), "co2Level": (None, 1000.0), "soilMoisture": (20.0, None)}
TOLERANCE = 1e-6
LEAST_WINDOWS = 3


def find_alerts(means: DataFrame, limits: Mapping[str, tuple] = LIMITS, least: int = LEAST_WINDOWS) -> DataFrame:
    """Unbroken runs of at least ``least`` means outside their limits, from rows of
    ``window_start, zoneId, avg_<measure>``.

    Returns ``zoneId, measure, started, ended, windows, min_mean, max_mean``. ``ended`` is the
    start of the next window with a mean, null while there is none. Windows without a mean, or
    with NaN, break no run.
    """
    judged = []
    for measure, (low, high) in limits.items():
        mean = F.col(f"avg_{measure}")
        below = F.lit(False) if low is None else mean < low - TOLERANCE
        above = F.lit(False) if high is None else mean > high + TOLERANCE
        judged.append(F.struct(F.lit(measure).alias("measure"), mean.alias("mean"), (below | above).alias("outside")))
    rows = means.select(ZONE_ID, "window_start", F.explode(F.array(*judged)).alias("_judged")).select(ZONE_ID, "window_start", "_judged.*")
    series = Window.partitionBy(ZONE_ID, "measure").orderBy("window_start")
    inside = F.sum(F.when(F.col("outside"), 0).otherwise(1)).over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.filter("mean is not null and not isnan(mean)")
    rows = rows.withColumn("_run", inside).withColumn("_next", F.lead("window_start").over(series))
    runs = rows.filter("outside").groupBy(ZONE_ID, "measure", "_run").agg(
        F.min("window_start").alias("started"),
        F.max_by("_next", "window_start").alias("ended"),
        F.count(F.lit(1)).alias("windows"),
        F.min("mean").alias("min_mean"),
        F.max("mean").alias("max_mean"),
    )
    return runs.filter(F.col("windows") >= least).drop("_run")


def alert_job(
    records: DataFrame,
    registry: CheckedRegistry,
    base: str,
    limits: Mapping[str, tuple] = LIMITS,
    window: str = "1 minute",
    trigger: dict | None = None,
) -> JobHandles:
    """Keep the alerts of all registered zones current while records of any topic stream in.

    The table ``zone_climate_alerts`` below ``base`` is replaced as a whole after every
    micro-batch, so it shows alerts that are still open, and late readings correct earlier ones;
    read it with :func:`zonestream.sources.sinks.read_snapshot`. Invalid records go to
    ``quarantine``. Started again with the same ``base``, the job goes on where it stopped.
    """
    zoned = registry.join_to(messages.ingest_all(records)).filter(F.col(ZONE_ID) != UNKNOWN_ZONE)
    name, invalid = "zone_climate_alerts", "quarantine"
    handles = JobHandles(tables={"alerts": sinks.table_location(base, name), "quarantine": sinks.table_location(base, invalid)})
    handles.queries.append(sinks.append_stream(messages.quarantine(messages.with_verdict(records)), base, invalid, trigger=trigger))
    try:
        query = sinks.snapshot_stream(
            window_means(zoned, list(limits), window),
            handles.tables["alerts"],
            sinks.checkpoint_location(base, name),
            trigger=trigger,
            query_name=name,
            derive=lambda means: find_alerts(means, limits),
        )
    except BaseException:
        handles.queries[0].stop()
        raise
    handles.queries.append(query)
    return handles
