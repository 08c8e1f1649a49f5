"""Exact medians and other quantiles of groups of any size.

No task holds or sorts a whole group. Equal values are counted together first, unless the
rows are counts already. Counts per range of values then tell in which ranges the wanted ranks
lie, and only the values of those ranges are put in order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_UNIT = 64


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, wanted: Mapping[str, float], copies: str | None = None, count: str | None = None
) -> DataFrame:
    """``keys`` and a column for each of ``wanted`` (name to probability) in every group that has values.

    With n values in order from position 0, the quantile of p stands at position p(n - 1),
    interpolated linearly between its neighbours. Null values are left out. ``copies`` names a
    column that tells how often a row counts, for rows that are counts already: they may repeat
    a value, but are not counted together before they are shuffled. ``count`` adds n under that
    name. Keys are never null. The number of ranges per group follows the span of its values,
    not their number.
    """
    keys = list(keys)
    times = F.lit(1) if copies is None else F.col(copies)
    values = rows.select(*keys, F.col(value).cast("double").alias("_value"), times.cast("long").alias("_n"))
    if copies is None:
        values = values.groupBy(*keys, "_value").agg(F.sum("_n").alias("_n"))
    values = values.filter("_value is not null").withColumn("_range", F.floor(F.col("_value") * RANGES_PER_UNIT))
    ranges = values.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in_range"))
    group = Window.partitionBy(*keys)
    upward = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.select("*", F.sum("_in_range").over(group).alias("_all"), F.sum("_in_range").over(upward).alias("_to_here"))
    ranges = ranges.withColumn("_before", F.col("_to_here") - F.col("_in_range"))

    # Ranks from 1: a quantile is one value or lies between two neighbours.
    position = {name: (F.col("_all") - 1) * F.lit(float(p)) for name, p in wanted.items()}
    ranks = {name: (F.floor(at) + 1, F.ceil(at) + 1) for name, at in position.items()}
    holds_any = F.lit(False)
    for lower, upper in ranks.values():
        holds_any = holds_any | ((F.col("_before") < upper) & (F.col("_to_here") >= lower))
    near = values.join(ranges.filter(holds_any).select(*keys, "_range", "_before", "_all"), [*keys, "_range"])
    ordered = Window.partitionBy(*keys, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = near.withColumn("_rank", F.col("_before") + F.sum("_n").over(ordered))

    def at_rank(rank: Column) -> Column:
        return F.max(F.when((F.col("_rank") >= rank) & (F.col("_rank") - F.col("_n") < rank), F.col("_value")))

    found = [F.max("_all").alias("_all")]
    for i, (lower, upper) in enumerate(ranks.values()):
        found += [at_rank(lower).alias(f"_low{i}"), at_rank(upper).alias(f"_high{i}")]
    between = []
    for i, (name, at) in enumerate(position.items()):
        low, high, part = F.col(f"_low{i}"), F.col(f"_high{i}"), at - F.floor(at)
        between.append(F.when(low == high, low).otherwise(low * (1 - part) + high * part).alias(name))
    counted = [] if count is None else [F.col("_all").alias(count)]
    return near.groupBy(*keys).agg(*found).filter("_all is not null").select(*keys, *between, *counted)


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str, out: str, copies: str | None = None) -> DataFrame:
    """``keys`` and ``out``: the median of the column ``value`` in every group that has one; for an
    even count the mean of the two middle values. See :func:`exact_quantiles`."""
    return exact_quantiles(rows, keys, value, {out: 0.5}, copies)
