"""Run one job from the command line.

    python -m zonestream JOB TABLES_FOLDER [--out PATH] [--show N]
    python -m zonestream follow SOURCE BASE [--topic TOPIC] [--trigger INTERVAL] ...

``JOB`` is the name of a function in :mod:`zonestream.plans.batch`,
:mod:`zonestream.plans.reports`, :mod:`zonestream.plans.sensors` or :mod:`zonestream.plans.streams`; ``TABLES_FOLDER`` holds the stored tables. The
result is written as Parquet to ``--out`` when given, otherwise its first rows are
printed. ``python -m zonestream --list`` lists the jobs. ``follow`` starts the live
monitoring job, which runs until it gets SIGTERM or SIGINT.
"""

from __future__ import annotations

import argparse
import inspect
import signal
import sys
import threading

from pyspark.sql import SparkSession

from zonestream.kinds import KINDS, TEMPERATURE_HUMIDITY
from zonestream.plans import batch, reports, sensors, streams
from zonestream.sources.topics import kafka_options, stream_records
from zonestream.streaming.jobs import monitor
from zonestream.streaming.runner import follow_until


def jobs() -> dict:
    """Every function of the plan modules that takes a session and a table
    folder and returns a DataFrame."""
    found = {}
    for module in (batch, reports, sensors, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            takes_tables = [p.name for p in params[:2]] == ["spark", "folder"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_tables and rest_optional and signature.return_annotation == "DataFrame":
                found[name] = fn
    return found


def follow(argv: list[str]) -> int:
    """Monitor one topic as records arrive, until a signal asks to stop."""
    kinds = {kind.topic: kind for kind in KINDS}
    parser = argparse.ArgumentParser(prog="python -m zonestream follow", description="Monitor a live topic until stopped.")
    parser.add_argument("source", help="folder of record files, or Kafka servers with --kafka")
    parser.add_argument("base", help="folder for the raw table, snapshot, quarantine and checkpoints")
    parser.add_argument("--topic", choices=kinds, default=TEMPERATURE_HUMIDITY.topic)
    parser.add_argument("--kafka", action="store_true", help="read from Kafka")
    parser.add_argument("--trigger", default="10 seconds", help="time between micro-batches")
    parser.add_argument("--max-input", type=int, help="most files, or Kafka records, per micro-batch")
    parser.add_argument("--on-invalid", choices=["quarantine", "fail"], default="quarantine")
    args = parser.parse_args(argv)
    stop = threading.Event()
    spark = SparkSession.builder.appName(f"zonestream-follow-{args.topic}").getOrCreate()
    before = {s: signal.signal(s, lambda *_: stop.set()) for s in (signal.SIGTERM, signal.SIGINT)}
    try:
        if args.kafka:
            limit = {} if args.max_input is None else {"maxOffsetsPerTrigger": str(args.max_input)}
            records = stream_records(spark, "", source_format="kafka", options=kafka_options(args.source, args.topic, **limit))
        else:
            records = stream_records(spark, args.source, args.topic, max_files_per_trigger=args.max_input)
        trigger = {"processingTime": args.trigger}
        follow_until(monitor(records, kinds[args.topic], args.base, args.on_invalid, trigger=trigger).queries, stop)
    finally:
        for number, handler in before.items():
            signal.signal(number, handler)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["follow"]:
        return follow(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m zonestream", description="Run one zonestream job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list:
        for name, fn in sorted(known.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in known or not args.tables:
        parser.error(f"give a job name and a table folder; known jobs: {', '.join(sorted(known))}")
    spark = SparkSession.builder.appName(f"zonestream-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
