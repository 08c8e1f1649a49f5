"""Remove benchmark passages from training text with a suffix automaton.

All test items, as sequences of normalised words, go into one generalised suffix
automaton. Reading a document word by word, the automaton always knows the longest
stretch ending here that occurs in some item, so every shared window is found in one
pass. The automaton only runs over stretches of words that items use at all.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonestream.llm.texts import slices
from zonestream.sources.tables import run_folder

WINDOW_WORDS = 10
MAX_COVERAGE = 0.5
#: Text in one automaton, which takes some 150 times as much memory.
PART_BYTES = 1 << 20

_FOLD = np.full(256, 32, dtype=np.uint8)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
_FOLD = _FOLD.tobytes()
_WORD = re.compile(rb"[^ ]+")


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased; none for null."""
    return (text or "").encode().translate(_FOLD).split()


class ItemAutomaton:
    """Generalised suffix automaton of test items, with the windows to look for."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int = WINDOW_WORDS):
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(item_id, words) for item_id, text in items if (words := words_of(text))]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.vocabulary = frozenset(w for _, words in texts for w in words)
        own: list[dict[int, set[int]]] = [{} for _ in self.step]
        for item_id, words in texts:
            self._mark(own, item_id, words, window)
        #: Per state, the windows that end wherever the state is reached: (words, items), longest last.
        self.found: list[tuple[tuple[int, frozenset[int]], ...]] = [()] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            new = tuple((n, frozenset(ids)) for n, ids in sorted(own[state].items()))
            self.found[state] = self.found[self.link[state]] + new
        self.shortest = min((min(len(words), window) for _, words in texts), default=1)

    def _extend(self, last: int, word: bytes) -> int:
        step, link, length = self.step, self.link, self.length

        def split(state: int, target: int) -> int:
            step.append(dict(step[target]))
            link.append(link[target])
            length.append(length[state] + 1)
            link[target] = copy = len(step) - 1
            while state >= 0 and step[state].get(word) == target:
                step[state][word] = copy
                state = link[state]
            return copy

        target = step[last].get(word)
        if target is not None:
            return target if length[target] == length[last] + 1 else split(last, target)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        new = len(step) - 1
        while last >= 0 and word not in step[last]:
            step[last][word] = new
            last = link[last]
        if last >= 0:
            target = step[last][word]
            link[new] = target if length[target] == length[last] + 1 else split(last, target)
        return new

    def _mark(self, own: list[dict[int, set[int]]], item_id: int, words: list[bytes], window: int) -> None:
        """Note the item at the state of each of its windows."""
        width, state = min(window, len(words)), 0
        for i, word in enumerate(words):
            state = self.step[state][word]
            while self.length[self.link[state]] >= width:
                state = self.link[state]
            if i + 1 >= width:
                own[state].setdefault(width, set()).add(item_id)

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Merged ranges of words inside windows that occur in the items, and those items."""
        ranges: list[tuple[int, int]] = []
        items: set[int] = set()
        known = bytes(map(self.vocabulary.__contains__, words))
        for run in re.finditer(b"\x01{%d,}" % self.shortest, known):
            state = matched = 0
            for i in range(*run.span()):
                word = words[i]
                while state and word not in self.step[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if word in self.step[state]:
                    state, matched = self.step[state][word], matched + 1
                longest = 0
                for n, ids in self.found[state]:
                    if n <= matched:
                        longest = max(longest, n)
                        items |= ids
                if longest:
                    start = i + 1 - longest
                    while ranges and ranges[-1][1] >= start:
                        start = min(start, ranges.pop()[0])
                    ranges.append((start, i + 1))
        return ranges, items


def _pieces(window: int):
    """Cut long items so that every window lies whole in one piece."""
    step = max(1, PART_BYTES // 64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item_id, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = words_of(text)
                last = max(len(words) - window, 0)
                rows += [(item_id, b" ".join(words[at : at + step + window - 1]).decode()) for at in range(0, last + 1, step)]
            ids, texts = zip(*rows, strict=True) if rows else ((), ())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(texts, pa.string())], ["item_id", "text"])

    return cut


Item = tuple[int | None, str]


def item_parts(items: DataFrame, window: int = WINDOW_WORDS) -> tuple[int, Iterator[list[Item]]]:
    """All of ``item_id, text`` in parts of about ``PART_BYTES`` of text: their number, and each in turn."""
    spark = items.sparkSession
    table = f"{run_folder(spark, 'benchmark-items')}/items"
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null").distinct()
    rows.mapInArrow(_pieces(window), "item_id long, text string").write.parquet(table)
    pieces = spark.read.parquet(table)
    size = pieces.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    number = max(1, math.ceil(size / PART_BYTES))
    own = lambda part: pieces.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(number)) == part)
    return number, ([(row.item_id, row.text) for row in own(part).collect()] for part in range(number))


SCANNED = "doc_id long, n_words long, ranges array<struct<first: int, last: int>>, items array<long>"


def _finder(items: list[Item], window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton(items, window)
        kinds = (pa.int64(), pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])), pa.list_(pa.int64()))
        for batch in slices(batches):
            rows = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                ranges, found = automaton.hits(words)
                rows.append((len(words), [{"first": a, "last": b} for a, b in ranges], sorted(found - {None})))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 3
            arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
            yield pa.record_batch([batch.column("doc_id"), *arrays], ["doc_id", "n_words", "ranges", "items"])

    return find


def _joined(ranges: F.Column) -> F.Column:
    """Sorted ranges with overlapping and adjoining ones merged."""
    last = lambda done: F.element_at(done, -1)
    begin = F.slice(ranges, 1, 1)

    def add(done: F.Column, new: F.Column) -> F.Column:
        grown = F.struct(last(done)["first"].alias("first"), F.greatest(last(done)["last"], new["last"]).alias("last"))
        merged = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown))
        return F.when(new["first"] <= last(done)["last"], merged).otherwise(F.concat(done, F.array(new)))

    return F.when(F.size(ranges) > 0, F.aggregate(ranges, begin, add)).otherwise(ranges)


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, ranges, items`` for every row of ``doc_id, text``: its words inside
    windows of items, as ranges from ``first`` to before ``last``, and those items' ids.

    Items that fill several automata take a pass over the documents each, whose hits are
    stored and merged by ``doc_id``; ids must be distinct then.
    """
    texts = docs.select("doc_id", "text")
    number, parts = item_parts(items, window)
    if number == 1:
        return texts.mapInArrow(_finder(next(parts), window), SCANNED)
    table = f"{run_folder(docs.sparkSession, 'benchmark-hits')}/hits"
    for part in parts:
        texts.mapInArrow(_finder(part, window), SCANNED).write.mode("append").parquet(table)
    merged = docs.sparkSession.read.schema(SCANNED).parquet(table).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("ranges"))).alias("ranges"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return merged.withColumn("ranges", _joined(F.col("ranges")))


def scan(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every row of ``doc_id, text``.

    A window is ``window`` consecutive words of an item, or a whole shorter item.
    ``n_hit`` counts the document's words inside any occurrence of one; ``items`` lists
    the items whose windows occur, without those that have no id. A null or wordless text has no hits.
    """
    hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda total, r: total + r["last"] - r["first"])
    return find_items(docs, items, window).select("doc_id", "n_words", hit.alias("n_hit"), "items")


def _clean(text: str | None, ranges: list[tuple[int, int]], max_coverage: float) -> str | None:
    """The text without the ranges of words; null where they are too much of it."""
    if not ranges:
        return text
    data, kept, at = text.encode(), [], 0
    places = [m.span() for m in _WORD.finditer(data.translate(_FOLD))]
    if sum(b - a for a, b in ranges) > max_coverage * len(places):
        return None
    for first, last in ranges:
        kept.append(data[at : places[first][0]])
        at = places[last - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def remove_items(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """The rows of ``docs`` with every hit passage cut from ``text``; other columns stay.

    A document with more than ``max_coverage`` of its words in hit passages is dropped.
    Documents without hits are returned unchanged. Items of any size will do; where they
    fill several automata, ``doc_id`` must be distinct.
    """
    number, parts = item_parts(items, window)
    only = next(parts) if number == 1 else None
    found = "_ranges_in_items"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = None if only is None else ItemAutomaton(only, window)
        for batch in slices(batches):
            before = batch.column("text")
            if automaton is not None:
                ranges = [automaton.hits(words_of(text.as_py()))[0] for text in before]
            else:
                ranges = [[(r["first"], r["last"]) for r in row or ()] for row in batch.column(found).to_pylist()]
                batch = batch.drop_columns([found])
            after = pa.array([_clean(text.as_py(), own, max_coverage) for text, own in zip(before, ranges, strict=True)], pa.string())
            keep = pa.compute.or_(after.is_valid(), before.is_null())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", after).filter(keep)

    if only is None:
        docs_and_ranges = docs.join(find_items(docs, items, window).select("doc_id", F.col("ranges").alias(found)), "doc_id", "left")
        return docs_and_ranges.select(*docs.columns, found).mapInArrow(remove, docs.schema)
    return docs.mapInArrow(remove, docs.schema)
