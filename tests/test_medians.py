"""Exact medians by rank selection, against the statistics module."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from zonestream.operators.medians import exact_medians


def test_medians_equal_sorted_ones(spark):
    rng = random.Random(8)
    odd = [-999.0, 1.0e300, -1.0e300, 0.0, 5e-324, None]
    rows = [(key, rng.choice([rng.gauss(20, 5), float(round(rng.gauss(20, 5))), rng.choice(odd)])) for key in range(60) for _ in range(key)]
    rows += [(100, 3.0)] * 7 + [(101, None)] + [(102, 1.0), (102, 90.0)]
    table = spark.createDataFrame(rows, "key long, reading double")
    groups = {}
    for key, value in rows:
        if value is not None:
            groups.setdefault(key, []).append(value)
    found = {r.key: r.middle for r in exact_medians(table, ["key"], "reading", "middle").collect()}
    assert found == {key: statistics.median(values) for key, values in groups.items()}
    counted = table.groupBy("key", "reading").agg(F.count(F.lit(1)).alias("copies"))
    assert {r.key: r.middle for r in exact_medians(counted, ["key"], "reading", "middle", "copies").collect()} == found
    everything = [value for values in groups.values() for value in values]
    assert exact_medians(table, [], "reading", "middle").first().middle == statistics.median(everything)
    assert exact_medians(table.limit(0), [], "reading", "middle").count() == 0


def test_no_aggregate_buffer_holds_a_group(spark):
    table = spark.range(10).selectExpr("id % 2 as key", "id / 3 as reading")
    plan = exact_medians(table, ["key"], "reading", "middle")._jdf.queryExecution().executedPlan().toString()
    assert "percentile" not in plan and "median" not in plan.replace("exact_medians", "") and "collect_list" not in plan


def test_counts_may_repeat_a_value(spark):
    rows = [(1, 5.0, 3), (1, 7.5, 1), (1, 5.0, 2), (1, 7.5, 9), (2, None, 4), (3, -0.0, 1), (3, 0.0, 1), (3, 4.0, 2)]
    counted = spark.createDataFrame(rows, "key long, reading double, copies int")
    assert {r.key: r.middle for r in exact_medians(counted, ["key"], "reading", "middle", "copies").collect()} == {1: 7.5, 3: 2.0}


def test_counts_are_not_shuffled_by_value(spark):
    counted = spark.createDataFrame([(i % 3, i / 7, 1) for i in range(200)], "key long, reading double, copies int")
    medians = exact_medians(counted, ["key"], "reading", "middle", "copies")
    medians.collect()
    plan = medians._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "_value#" in line]
