"""Tables that grow, shrink and change in whole steps while they are read.

A step's rows are first written to a hidden folder of the table and then renamed to their
place, so readers see a step whole or not at all. A folder's name tells which steps it
holds. Where one folder covers the steps of another, only the wider one counts; so one
rename also puts merged files in place of many small ones. A stop between two actions
leaves hidden or covered folders behind, which nobody reads.

The file system must rename a folder in one action, as HDFS and local disks do. On object
stores use a table format with its own log instead.
"""

from __future__ import annotations

import math
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonestream.sources import paths

FILE_BYTES = 128 << 20
_NAME = re.compile(r"steps-(\d{12})-(\d{12})")

Steps = tuple[int, int]


def _place(path: str, steps: Steps) -> str:
    return f"{path.rstrip('/')}/steps-{steps[0]:012d}-{steps[1]:012d}"


def _present(spark: SparkSession, path: str) -> list[Steps]:
    found = map(_NAME.fullmatch, paths.folder_names(spark, path))
    return sorted((int(m[1]), int(m[2])) for m in found if m)


def current(spark: SparkSession, path: str) -> list[Steps]:
    """First and last step of every folder that counts, in order."""
    kept: list[Steps] = []
    for first, last in sorted(_present(spark, path), key=lambda steps: (steps[0], -steps[1])):
        if not kept or last > kept[-1][1]:
            kept.append((first, last))
    return kept


def put(rows: DataFrame, path: str, first: int, last: int | None = None) -> str:
    """Add ``rows`` as the steps ``first`` to ``last``; steps that are there already stay as they are."""
    spark = rows.sparkSession
    place = _place(path, (first, first if last is None else last))
    if not paths.exists(spark, place):
        staged = f"{path.rstrip('/')}/_staged/{uuid.uuid4().hex}"
        rows.write.parquet(staged)
        paths.move(spark, staged, place)
    return place


def read_steps(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All rows of the table; none where it does not exist yet."""
    places = [_place(path, steps) for steps in current(spark, path)]
    return spark.read.schema(schema).parquet(*places) if places else spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The rows of the latest step (of those before ``before``), or None."""
    found = [steps for steps in _present(spark, path) if before is None or steps[0] < before]
    return spark.read.parquet(_place(path, found[-1])) if found else None


class Snapshots:
    """The whole content of a table, replaced step by step.

    The last ``keep`` versions stay, so a reader has the time of as many replacements to
    finish. Older ones go if this object wrote them.
    """

    def __init__(self, path: str, keep: int = 10):
        self.path, self.keep, self.written = path, keep, []

    def replace(self, rows: DataFrame, step: int | None = None) -> None:
        """Make ``rows`` the content; ``step`` numbers the version, by default one more than the last."""
        spark = rows.sparkSession
        if step is None:
            step = max((last for _, last in _present(spark, self.path)), default=-1) + 1
        known = paths.exists(spark, _place(self.path, (step, step)))
        place = put(rows, self.path, step)
        if not known:
            self.written.append(place)
        while len(self.written) > self.keep:
            paths.remove_own(spark, self.written.pop(0))


def compact(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge neighbouring folders smaller than ``file_bytes`` into files of about that size.

    A writer may go on adding later steps meanwhile, and the old files stay in place until
    the merged ones have theirs; then they move to the hidden folder ``_replaced`` of the
    table, which may be deleted once no reader that began earlier is left. Returns the
    number of folders merged. Only one compaction of a table may run at a time.
    """
    runs: list[list[tuple[Steps, int]]] = [[]]
    for steps in current(spark, path):
        size = paths.size(spark, _place(path, steps))
        if size < file_bytes:
            runs[-1].append((steps, size))
        else:
            runs.append([])
    merged = 0
    for run in (run for run in runs if len(run) > 1):
        rows = spark.read.parquet(*[_place(path, steps) for steps, _ in run])
        files = math.ceil(sum(size for _, size in run) / file_bytes)
        put(rows.coalesce(max(1, files)), path, run[0][0][0], run[-1][0][1])
        merged += len(run)
    counting = set(current(spark, path))
    for steps in _present(spark, path):
        if steps not in counting:
            paths.move(spark, _place(path, steps), f"{path.rstrip('/')}/_replaced/{uuid.uuid4().hex}")
    return merged
