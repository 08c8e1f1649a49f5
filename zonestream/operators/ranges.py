"""Normal ranges of measures, learnt from history, and readings outside them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonestream.operators.aggregates import is_finite
from zonestream.operators.medians import exact_quantiles

ABNORMAL = "abnormal"
LEAST_VALUES = 20
SPREADS = 3.0


def with_normal_range(
    readings: DataFrame,
    history: DataFrame,
    key: str,
    measures: Sequence[str],
    least_values: int = LEAST_VALUES,
    spreads: float = SPREADS,
) -> DataFrame:
    """Readings plus ``low_<measure>``, ``high_<measure>`` and whether any measure lies outside.

    A range reaches ``spreads`` times the distance between the quartiles beyond them, ends
    included. It comes from the finite values that ``history`` has for the reading's ``key``,
    or from everyone's where there are fewer than ``least_values``. Values that are not finite
    are always abnormal. Without any history the ends are null and finite values are normal.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
    values = history.select(key, pairs.alias("_pair")).select(key, "_pair.*").filter(is_finite("value"))
    counted = values.groupBy(key, "measure", "value").agg(F.count(F.lit(1)).alias("copies"))
    counted = counted.withColumn("everyone", F.explode(F.array(F.lit(False), F.lit(True))))
    counted = counted.withColumn(key, F.when(F.col("everyone"), F.lit("")).otherwise(F.col(key)))
    groups = ["everyone", key, "measure"]
    quartiles = exact_quantiles(counted, groups, "value", {"q1": 0.25, "q3": 0.75}, "copies", "n")
    reach = F.lit(spreads) * (F.col("q3") - F.col("q1"))
    ends = {"low": F.col("q1") - reach, "high": F.col("q3") + reach}
    trusted = F.col("everyone") | (F.col("n") >= least_values)
    names = [(f"{end}_{m}", end, m) for m in measures for end in ends]
    ranges = quartiles.filter(trusted).groupBy("everyone", key).agg(
        *[F.max(F.when(F.col("measure") == m, ends[end])).alias(name) for name, end, m in names]
    )
    overall = ranges.filter("everyone").first()
    own = ranges.filter("not everyone").select(key, *[F.col(name).alias(f"_{name}") for name, _, _ in names])
    known = [F.coalesce(f"_{name}", F.lit(overall and overall[name]).cast("double")).alias(name) for name, _, _ in names]
    judged = readings.join(own, key, "left").select(*[readings[c] for c in readings.columns], *known)
    outside = F.lit(False)
    for m in measures:
        beyond = (F.col(m) < F.col(f"low_{m}")) | (F.col(m) > F.col(f"high_{m}"))
        outside = outside | ~is_finite(m) | F.coalesce(beyond, F.lit(False))
    return judged.withColumn(ABNORMAL, outside)
