"""Remove passages of a given length in bytes that occur more than once in a corpus.

Every window of ``length`` bytes is assigned to an anchor, the substring of half its length
with the least hash inside it, so equal windows have equal anchors wherever they lie.
Anchors that occur once settle all their windows at a stroke. Where a whole run of windows
with one anchor recurs byte for byte, all of them are repeated. Only the windows at the
edges of repeated passages are then counted one by one. All counting is by content hash
with partial sums per task, so no passage, however frequent, gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonestream.llm.texts import prefix_hash, slices, span_hash
from zonestream.sources.paths import remove_own
from zonestream.sources.tables import run_folder

LENGTH = 400
_HIGH = np.uint64(0xFFFFFFFF00000000)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def anchored_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one anchor: first window, number, anchor hash, and the
    hash of all bytes that the run covers."""
    gram = length // 2
    running = prefix_hash(data)
    grams = span_hash(running, np.arange(len(data) - gram + 1), np.arange(gram, len(data) + 1))
    least = _sliding_min((grams & _HIGH) | np.arange(len(grams), dtype=np.uint64), length - gram + 1)
    place = (least & ~_HIGH).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    sizes = np.diff(np.append(starts, len(place)))
    return starts, sizes, grams[place[starts]], span_hash(running, starts, starts + sizes - 1 + length)


def _run_finder(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                if not text.is_valid or len(text.as_buffer()) < length:
                    continue
                data = np.frombuffer(text.as_buffer(), np.uint8)
                starts, sizes, anchors, covered = anchored_runs(data, length)
                ids = np.full(len(starts), doc_id.as_py(), np.int64)
                arrays = [ids, starts.astype(np.int64), sizes.astype(np.int32), anchors.view(np.int64), covered.view(np.int64)]
                yield pa.record_batch([pa.array(x) for x in arrays], ["doc_id", "start", "size", "anchor", "covered"])

    return find


def _window_hasher(length: int):
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for doc_id, text, runs in zip(*(batch.column(c) for c in ("doc_id", "text", "runs")), strict=True):
                running = prefix_hash(np.frombuffer(text.as_buffer(), np.uint8))
                places = np.concatenate([np.arange(r["start"], r["start"] + r["size"]) for r in runs.as_py()])
                hashes = span_hash(running, places, places + length).view(np.int64)
                ids = np.full(len(places), doc_id.as_py(), np.int64)
                yield pa.record_batch([pa.array(ids), pa.array(places), pa.array(hashes)], ["doc_id", "start", "window"])

    return hash_windows


def _remover(as_text: bool = False):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = text.as_py().encode() if text.is_valid else b""
                merged: list[list[int]] = []
                for a, b in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], b)
                    else:
                        merged.append([a, b])
                ends = [0, *(x for span in merged for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))
                rows.append((len(data), len(data) - len(kept), len(merged), kept.decode(errors="ignore") if as_text else kept))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary())
            arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
            yield pa.record_batch([batch.column("doc_id"), *arrays], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return remove


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, start, end``: byte ranges, possibly overlapping, that together cover every
    ``length``-byte string which also starts anywhere else in the texts of ``doc_id, text``."""
    spark = docs.sparkSession
    folder = run_folder(spark, "repeated-passages")
    texts = docs.select("doc_id", "text").filter(F.octet_length("text") >= length)
    runs = texts.mapInArrow(_run_finder(length), "doc_id long, start long, size int, anchor long, covered long")
    runs.write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    again = runs.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    runs.join(again, "anchor").write.parquet(f"{folder}/anchored")
    remove_own(spark, f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/anchored")

    content = ["anchor", "covered", "size"]
    alike = runs.groupBy(content).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
    alike.write.parquet(f"{folder}/contents")
    alike = spark.read.parquet(f"{folder}/contents")
    whole = runs.join(alike.filter("n > 1").select(content), content, "left_semi")
    several = alike.groupBy("anchor").agg(F.count("*").alias("contents")).filter("contents > 1").select("anchor")
    edges = alike.join(several, "anchor", "left_semi").select("first.doc_id", F.struct("first.start", "size").alias("run"))
    edges = edges.groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
    hashed = texts.join(edges, "doc_id").select("doc_id", "text", "runs")
    hashed.mapInArrow(_window_hasher(length), "doc_id long, start long, window long").write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1").select("window")
    single = windows.join(twice, "window", "left_semi")
    spans = single.select("doc_id", "start", (F.col("start") + length).alias("end")).union(
        whole.select("doc_id", "start", F.col("start") + F.col("size") - 1 + length)
    )
    spans.write.parquet(f"{folder}/spans")
    for table in ("anchored", "contents", "windows"):
        remove_own(spark, f"{folder}/{table}")
    return spark.read.parquet(f"{folder}/spans")


def _removed(docs: DataFrame, length: int, as_text: bool) -> DataFrame:
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select("doc_id", "text").join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    kept = "string" if as_text else "binary"
    return rows.mapInArrow(_remover(as_text), f"doc_id long, n_bytes long, n_removed long, n_spans long, kept {kept}")


def remove_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``doc_id, text``.

    Removes each byte covered by a ``length``-byte string that also starts anywhere else,
    in the same text or another, judged on the texts as given. A null text counts as
    empty. ``kept`` holds the remaining bytes, which may break a multi-byte character at
    a cut. Strings are compared by 64-bit hashes.
    """
    return _removed(docs, length, as_text=False)


def without_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut from ``text``; other columns stay.

    A character broken by a cut goes too. A document of which nothing is left is dropped,
    one that was null or empty before is kept, with empty text.
    """
    left = _removed(docs, length, as_text=True).filter("kept <> '' or n_bytes = 0").select("doc_id", F.col("kept").alias("text"))
    return docs.drop("text").join(left, "doc_id").select(docs.columns)
