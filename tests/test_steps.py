"""Tables written in steps: whole for every reader, compacted while they grow, safe to stop at any point."""

from __future__ import annotations

import os
import threading

import pytest

from zonestream.sources import paths, steps

ROW = "n long"


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], ROW)


def stored(spark, table):
    return sorted(r.n for r in steps.read_steps(spark, table, ROW).collect())


def files(table):
    return sum(name.endswith(".parquet") for folder in os.listdir(table) if folder.startswith("steps-") for name in os.listdir(f"{table}/{folder}"))


class Stopped(Exception):
    pass


def test_compaction_keeps_rows_and_later_steps_follow(spark, scratch):
    table = f"{scratch}/t"
    assert stored(spark, table) == []
    for step in range(5):
        steps.put(numbers(spark, step, step).repartition(2), table, step)
    steps.put(numbers(spark, 99), table, 4)  # a replay: the step is there already
    before = files(table)
    assert steps.compact(spark, table) == 5
    assert files(table) < before and stored(spark, table) == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]
    steps.put(numbers(spark, 4, 4), table, 4)  # replayed after it was merged
    steps.put(numbers(spark, 5), table, 5)
    assert stored(spark, table) == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5]
    assert steps.compact(spark, table) == 2 and steps.current(spark, table) == [(0, 5)]
    assert steps.compact(spark, table) == 0
    assert stored(spark, table) == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5]


def test_large_folders_are_left_alone(spark, scratch):
    table = f"{scratch}/t"
    for step, values in enumerate([range(3), range(3), range(50_000), range(3), range(3)]):
        steps.put(numbers(spark, *values).coalesce(1), table, step)
    assert steps.compact(spark, table, file_bytes=100_000) == 4
    assert steps.current(spark, table) == [(0, 1), (2, 2), (3, 4)]


@pytest.mark.parametrize("moves_before_stop", range(5))
def test_a_stop_between_any_two_actions_loses_and_doubles_nothing(spark, scratch, monkeypatch, moves_before_stop):
    table = f"{scratch}/t"
    for step in range(3):
        steps.put(numbers(spark, step), table, step)
    done, move = [], paths.move

    def stopping(session, source, target):
        if len(done) == moves_before_stop:
            raise Stopped
        done.append(target)
        move(session, source, target)

    with monkeypatch.context() as patched:
        patched.setattr(paths, "move", stopping)
        try:
            steps.compact(spark, table)
        except Stopped:
            pass
    assert stored(spark, table) == [0, 1, 2]
    steps.put(numbers(spark, 3), table, 3)
    steps.compact(spark, table)
    assert stored(spark, table) == [0, 1, 2, 3] and steps.current(spark, table) == [(0, 3)]


def test_readers_always_find_a_whole_snapshot(spark, scratch):
    table, size, stop, failed = f"{scratch}/s", 200, threading.Event(), []
    snapshots = steps.Snapshots(table)
    snapshots.replace(numbers(spark, *[0] * size))

    def read():
        while not stop.is_set():
            rows = [r.n for r in steps.read_latest(spark, table).collect()]
            if len(rows) != size or len(set(rows)) != 1:
                failed.append(rows)

    reader = threading.Thread(target=read)
    reader.start()
    for version in range(1, 15):
        snapshots.replace(numbers(spark, *[version] * size).repartition(4))
    stop.set()
    reader.join()
    assert not failed and steps.read_latest(spark, table).first().n == 14
    assert len([name for name in os.listdir(table) if name.startswith("steps-")]) == 10


def test_a_stop_while_a_snapshot_is_written_leaves_the_last_one(spark, scratch, monkeypatch):
    snapshots = steps.Snapshots(f"{scratch}/s")
    snapshots.replace(numbers(spark, 1))

    def stopping(session, source, target):
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(paths, "move", stopping)
        with pytest.raises(Stopped):
            snapshots.replace(numbers(spark, 2))
    assert [r.n for r in steps.read_latest(spark, f"{scratch}/s").collect()] == [1]
    steps.Snapshots(f"{scratch}/s").replace(numbers(spark, 3))
    assert [r.n for r in steps.read_latest(spark, f"{scratch}/s").collect()] == [3]
