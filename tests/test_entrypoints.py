"""The command-line job runner and the Kafka source options."""

from __future__ import annotations

import os

from zonestream.__main__ import jobs, main
from zonestream.sources.topics import kafka_options


def test_command_line_lists_and_runs_jobs(spark, data_root, scratch, capsys):
    known = jobs()
    assert {"flagship", "validate_messages", "monitor_co2", "zone_window_avg"} <= set(known)
    assert "registry" not in known and "late_rows_run" not in known
    assert main(["--list"]) == 0
    assert "zone_window_avg:" in capsys.readouterr().out
    out = os.path.join(scratch, "result")
    assert main(["zone_window_avg", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == known["zone_window_avg"](spark, os.path.join(data_root, "sf0.001")).count()


def test_kafka_source_reads_from_the_earliest_offset():
    options = kafka_options("broker:9092", "co2", minPartitions=64)
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "co2",
        "startingOffsets": "earliest",
        "minPartitions": "64",
    }
