"""Pack tokenised documents into fixed-length training sequences, best fit decreasing.

Documents are cut only where they exceed a sequence. Pieces are dealt at random into
shards of many sequences each; within a shard the longest piece goes first, into the
open sequence with the least room that still holds it. A segment tree over remaining
capacities finds that sequence in logarithmic time. As a shard fills thousands of
sequences, only its last few stay partly empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonestream.llm.chunked_tokens import read_tokenizer, tokenizer_for
from zonestream.llm.texts import slices

SEQUENCE_TOKENS = 4096
SHARD_PIECES = 100_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenBins:
    """Open bins by remaining capacity: a segment tree of how many bins each range of capacities holds."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, room: int) -> None:
        self.bins[room].append(bin_id)
        node = self.size + room
        while node:
            self.count[node] += 1
            node >>= 1

    def tightest(self, need: int) -> tuple[int, int] | None:
        """Take out the bin with the least room of at least ``need``: its id and room."""
        count, node = self.count, self.size + need
        while not count[node]:
            while node & 1:  # a right child: everything larger lies beyond the parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.size
        while node:
            count[node] -= 1
            node >>= 1
        return self.bins[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; ``lengths`` must already be in decreasing order."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    bins_open, made = OpenBins(capacity), 0
    for i, length in enumerate(lengths.tolist()):
        found = bins_open.tightest(length)
        if found is None:
            found, made = (made, capacity), made + 1
        bins[i], offsets[i] = found[0], capacity - found[1]
        if found[1] > length:
            bins_open.add(found[0], found[1] - length)
    return bins, offsets


def _cutter(tokenizer_file: bytes, end_id: int, capacity: int, keep_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_for(tokenizer_file)
        for batch in slices(batches):
            ids, bounds = tokenizer.encode(batch.column("text"))
            ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            first = np.append(bounds[doc] + start, len(ids))
            crcs = [zlib.crc32(ids[a:b]) for a, b in pairwise(first.tolist())]
            columns = {
                "doc_id": batch.column("doc_id").cast(pa.int64()).take(pa.array(doc)),
                "piece": pa.array(piece.astype(np.int32)),
                "start": pa.array(start),
                "length": pa.array(np.diff(first)),
                "ids_crc32": pa.array(crcs, pa.int64()),
            }
            if keep_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    return cut


def cut_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every row of ``doc_id, text``.

    Each document's ids are closed by ``end_id``; a null or empty text has that id alone.
    ``start`` is the number of its document's ids before the piece. ``keep_ids`` adds the
    ids themselves in the column ``ids``.
    """
    schema = PIECES + (", ids array<int>" if keep_ids else "")
    return docs.select("doc_id", "text").mapInArrow(_cutter(read_tokenizer(tokenizer_path), end_id, capacity, keep_ids), schema)


def _packer(capacity: int):
    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        bins, offsets = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
        return pieces.drop(columns="shard").assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    return pack


def pack(pieces: DataFrame, n_pieces: int, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` in that sequence, without gaps.

    ``n_pieces`` sets the number of shards, so that a shard has about ``shard_pieces``
    pieces however large the table is. Pieces keep all their columns; ``length`` must lie
    between 1 and ``capacity``.
    """
    shards = max(1, round(n_pieces / shard_pieces))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    return dealt.groupBy("shard").applyInPandas(_packer(capacity), ", ".join([*fields, "sequence_id long", "offset long"]))
