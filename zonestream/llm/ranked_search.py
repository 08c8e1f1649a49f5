"""Ranked full-text search with a K2-treap over the grid of terms and documents.

A cell of the grid holds the impact of a term on a document, and most cells are empty. The
treap is a quadtree over that grid which leaves out empty cells and keeps the greatest
impact below every node, so it is an index and a table of upper bounds in one. A search
follows the row of each of its terms downwards, all of them over the same range of
documents: the weighted sum of their maxima bounds every score in the range. Ranges are
halved best bound first until the best documents are certain.

Documents are indexed in shards of bounded size, where they lie, without a shuffle. Search
items are dealt in blocks of bounded size, and each block meets every shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonestream.llm.texts import LOWER, joined_bytes, prefix_hash, slices, span_hash, word_counts_by_text, word_spans
from zonestream.sources import paths

SHARD_BYTES = 4 << 20
BLOCK_TERMS = 1 << 18
CELLS_AT_ONCE = 1 << 16
INDEX = (
    "corpus_docs long, terms array<long>, frequency array<long>, docs array<long>, depth int, children binary, drops binary"
)
FOUND = "item long, doc_id long, score long"

#: ASCII characters other than letters and digits separate terms.
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[:128] = [not chr(c).isalnum() for c in range(128)]
CHILDREN = np.array([bin(mask).count("1") for mask in range(16)], dtype=np.int64)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts, in order, and where each text's terms begin."""
    data, offsets = joined_bytes(texts)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, SEPARATOR) if len(data) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    return span_hash(prefix_hash(data), starts, ends).view(np.int64), word_counts_by_text(starts, offsets)


class Treap:
    """Quadtree nodes level by level from the root: which of four children exist, and the greatest value below."""

    def __init__(self, depth: int, children: np.ndarray, maxima: np.ndarray):
        self.depth = depth
        self.absent = len(maxima)
        self.children = np.concatenate([children, np.zeros(len(maxima) + 1 - len(children), dtype=np.uint8)])
        self.maxima = np.append(maxima, 0)
        self.first = 1 + np.cumsum(CHILDREN[self.children]) - CHILDREN[self.children]

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> Treap:
        """The treap over the cells; at least one, none twice, and all values above zero."""
        depth = max(1, int(max(rows.max(), columns.max())).bit_length())
        codes = np.zeros(len(rows), dtype=np.int64)
        for bit in range(depth):
            codes |= (((rows >> bit) & 1) << (2 * bit + 1)) | (((columns >> bit) & 1) << (2 * bit))
        order = np.argsort(codes)
        codes, maxima = codes[order], values[order]
        levels, masks = [maxima], []
        for _ in range(depth):
            parents = codes >> 2
            begin = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
            masks.append(np.bitwise_or.reduceat(1 << (codes & 3), begin).astype(np.uint8))
            levels.append(np.maximum.reduceat(levels[-1], begin))
            codes = parents[begin]
        return cls(depth, np.concatenate(masks[::-1]), np.concatenate(levels[::-1]))

    def stored(self) -> tuple[int, bytes, bytes]:
        """Depth, children, and by how much each maximum lies below its parent's: mostly little."""
        inner = int(np.count_nonzero(self.children))
        above = np.repeat(self.maxima[:inner], CHILDREN[self.children[:inner]])
        drops = np.concatenate([self.maxima[:1], above - self.maxima[1 : self.absent]]).astype("<u4")
        return self.depth, self.children[:inner].tobytes(), drops.view(np.uint8).reshape(-1, 4).T.tobytes()

    @classmethod
    def restored(cls, depth: int, children: bytes, drops: bytes) -> Treap:
        """The treap from its stored form."""
        masks = np.frombuffer(children, dtype=np.uint8)
        maxima = np.ascontiguousarray(np.frombuffer(drops, dtype=np.uint8).reshape(4, -1).T).view("<u4")[:, 0].astype(np.int64)
        begin, end = 0, 1
        for _ in range(depth):
            counts = CHILDREN[masks[begin:end]]
            begin, end, after = end, end + int(counts.sum()), begin
            maxima[begin:end] = np.repeat(maxima[after : after + len(counts)], counts) - maxima[begin:end]
        return cls(depth, masks, maxima)

    def best(
        self, rows: np.ndarray, weights: np.ndarray, names: np.ndarray, k: int, known: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scores and names of the ``k`` best of the columns and those ``known``, best first.

        A column's score is the weighted sum of its cells in ``rows``. ``names`` rise with
        the columns; equal scores go to the smaller name, and scores of zero are left out.
        """
        scores, winners = known
        level, column = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
        nodes, bound = np.zeros((1, len(rows)), dtype=np.int64), np.full(1, np.iinfo(np.int64).max)
        batch = max(1, min(512, CELLS_AT_ONCE // len(rows)))
        while len(bound):
            if len(bound) > batch:
                # Best first; deepest first while many ranges of a long item are open, which closes them.
                rank = -bound if bound.size * len(rows) < 64 * CELLS_AT_ONCE else -level
                order = np.argpartition(rank, batch - 1)
            else:
                order = np.arange(len(bound))
            now, rest = order[:batch], order[batch:]
            at, mask, shift = nodes[now], self.children[nodes[now]], (self.depth - 1 - level[now])[:, None]
            halves = []
            for half in (0, 1):
                child = 2 * ((rows >> shift) & 1) + half
                place = self.first[at] + CHILDREN[mask & ((1 << child) - 1)]
                place = np.where((mask >> child) & 1, place, self.absent)
                halves.append((level[now] + 1, 2 * column[now] + half, place, (self.maxima[place] * weights).sum(axis=1)))
            lower = [np.concatenate(parts) for parts in zip(*halves, strict=True)]
            done = (lower[0] == self.depth) & (lower[3] > 0)
            if done.any():
                scores, winners = np.append(scores, lower[3][done]), np.append(winners, names[lower[1][done]])
                top = np.lexsort((winners, -scores))[:k]
                scores, winners = scores[top], winners[top]
            level, column, nodes, bound = (
                np.concatenate([old[rest], new[lower[0] < self.depth]]) for old, new in zip((level, column, nodes, bound), lower, strict=True)
            )
            open_ranges = bound > 0
            if len(scores) == k:
                first_name = names[np.minimum(column << (self.depth - level), len(names) - 1)]
                open_ranges &= (bound > scores[-1]) | ((bound == scores[-1]) & (first_name < winners[-1]))
            level, column, nodes, bound = level[open_ranges], column[open_ranges], nodes[open_ranges], bound[open_ranges]
        return scores, winners


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts = np.diff(_terms(batch.column("text"))[1])
        yield pa.record_batch([pa.array([np.count_nonzero(counts)]), pa.array([counts.sum()])], ["docs", "terms"])


def _shard(parts: list[tuple], corpus_docs: int, corpus_terms: int) -> pa.RecordBatch:
    """The index row of some documents, given as ids, lengths, and the postings' documents, terms and counts."""
    before = np.cumsum([0] + [len(part[0]) for part in parts])
    names, length = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
    doc = np.concatenate([part[2] + start for part, start in zip(parts, before, strict=False)])
    term, count = (np.concatenate([part[i] for part in parts]) for i in (3, 4))
    by_name = np.argsort(names, kind="stable")
    column = np.empty_like(by_name)
    column[by_name] = np.arange(len(names))
    terms, row, frequency = np.unique(term, return_inverse=True, return_counts=True)
    common_first = np.argsort(-frequency, kind="stable")
    place = np.empty_like(common_first)
    place[common_first] = np.arange(len(terms))
    size = 10 + 90 * length * corpus_docs // corpus_terms
    impact = 1_000_000_000 * count // (1000 * count + 8 * size[doc])
    some = impact > 0
    treap = Treap.build(place[row[some]], column[doc[some]], impact[some]) if some.any() else Treap(0, np.zeros(0, np.uint8), np.zeros(1, np.int64))
    values = [corpus_docs, terms[common_first], frequency[common_first], names[by_name], *treap.stored()]
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.binary()]
    fields = [field.split()[0] for field in INDEX.split(", ")]
    return pa.record_batch([pa.array([v], t) for v, t in zip(values, types, strict=True)], fields)


def _indexer(corpus_docs: int, corpus_terms: int, shard_bytes: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in slices(batches):
            terms, begin = _terms(batch.column("text"))
            if len(terms):
                length = np.diff(begin)
                known, code = np.unique(terms, return_inverse=True)
                pairs, count = np.unique(np.repeat(np.arange(len(length)), length) * len(known) + code, return_counts=True)
                parts.append((batch.column("doc_id").to_numpy(), length, pairs // len(known), known[pairs % len(known)], count))
                held += batch.column("text").nbytes
            if held >= shard_bytes:
                yield _shard(parts, corpus_docs, corpus_terms)
                parts, held = [], 0
        if parts:
            yield _shard(parts, corpus_docs, corpus_terms)

    return index


def build_index(docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> None:
    """Write the index of ``doc_id, text`` to the folder ``path``, a row for each shard.

    Terms are runs of letters, digits and characters beyond ASCII, with A to Z in lower case.
    A null text has none. Rows without ``doc_id`` are left out. A shard takes documents until
    they hold ``shard_bytes``; one longer text makes a shard of its own.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    totals = rows.select("text").mapInArrow(_sizes, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    shards = rows.mapInArrow(_indexer(totals[0] or 0, max(totals[1] or 0, 1), shard_bytes), INDEX)
    # Writers and readers hold a row group in memory whole, and writers the least and greatest value of every group.
    bounded = {"parquet.block.row.count.limit": 1, "parquet.column.statistics.enabled": False}
    shards.write.options(compression="zstd", **bounded).parquet(path)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        terms, begin = _terms(batch.column("text"))
        found = [np.unique(terms[a:b]) for a, b in zip(begin[:-1], begin[1:], strict=True)]
        yield pa.record_batch([batch.column("item"), pa.array(found, pa.list_(pa.int64()))], ["item", "terms"])


def weighted_items(index: DataFrame, items: DataFrame) -> DataFrame:
    """``item, terms``: the distinct terms of every row of ``item, text`` with their weights, which fall with the documents that hold them."""
    asked = items.mapInArrow(_split, "item long, terms array<long>").select("item", F.explode("terms").alias("term"))
    shards = index.select("corpus_docs", F.inline(F.arrays_zip(F.col("terms").alias("term"), "frequency")))
    held = shards.join(asked.select("term").distinct(), "term", "left_semi")
    held = held.groupBy("term").agg(F.sum("frequency").alias("df"), F.max("corpus_docs").alias("n"))
    weight = F.floor(1000 * F.log((2.0 * F.col("n") + 2) / (2.0 * F.col("df") + 1)))
    weighted = asked.join(held.select("term", weight.alias("weight")), "term").filter("weight > 0")
    return weighted.groupBy("item").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))


def _blocks(items: DataFrame, most_terms: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The items in lists of about ``most_terms`` terms, each item with its terms and weights."""
    block, held = [], 0
    for row in items.toLocalIterator():
        block.append((row.item, np.array(row.terms, dtype=np.int64)))
        held += len(row.terms)
        if held >= most_terms:
            yield block
            block, held = [], 0
    if block:
        yield block


def _searcher(block: list[tuple[int, np.ndarray]], k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
        best = {item: nothing for item, _ in block}
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda name: batch.column(name)[row]
                terms, names = value("terms").values.to_numpy(), value("docs").values.to_numpy()
                treap = Treap.restored(value("depth").as_py(), value("children").as_py(), value("drops").as_py())
                order = np.argsort(terms)
                for item, asked in block:
                    place = np.minimum(np.searchsorted(terms, asked[:, 0], sorter=order), len(terms) - 1)
                    rows = order[place]
                    held = terms[rows] == asked[:, 0]
                    if held.any() and treap.depth:
                        best[item] = treap.best(rows[held], asked[held, 1], names, k, best[item])
        for item, (scores, winners) in best.items():
            if len(scores):
                yield pa.record_batch([pa.array(np.full(len(scores), item)), pa.array(winners), pa.array(scores)], ["item", "doc_id", "score"])

    return search


def search(spark: SparkSession, path: str, items: DataFrame, work: str, k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of the index for each row of ``item_id, text``.

    Scores are above zero, equal ones go to the smaller ``doc_id``. Items repeated with the
    same id and text are answered once. Intermediate tables are written below ``work``.
    """
    index = spark.read.schema(INDEX).parquet(path)
    items.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id()).write.parquet(f"{work}/items")
    items = spark.read.parquet(f"{work}/items")
    weighted_items(index, items.select("item", "text")).write.parquet(f"{work}/weighted")
    paths.make_folder(spark, f"{work}/found")
    for block in _blocks(spark.read.parquet(f"{work}/weighted"), block_terms):
        index.mapInArrow(_searcher(block, k), FOUND).write.mode("append").parquet(f"{work}/found")
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = spark.read.schema(FOUND).parquet(f"{work}/found").withColumn("rank", F.row_number().over(best_first))
    return ranked.filter(F.col("rank") <= k).join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
