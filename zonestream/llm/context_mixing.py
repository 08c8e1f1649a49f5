"""Score text with a language model that mixes several bit predictors online.

A text is predicted bit by bit. Each predictor looks at another context (the last two
bytes, the last four, the word so far) and keeps, in a table by hash, how often a one
followed. The predictions are combined in the logistic domain with weights chosen by how
often the word so far was seen, and the weights are refined after every bit of the text
being scored. Bytes are written in a prefix code, so frequent ones take few bits.

What followed each context in the training texts is counted in Spark, so the table grows with
the texts. It stays a distributed table: texts are dealt into lots of similar length, each lot
asks for the contexts that occur in it, and one sorted pass over the table answers them. No task
and no driver holds more than one block of it. A unigram word model, counted over the same texts,
gives the base score to compare with.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonestream.llm.texts import LOWER, WHITESPACE, joined_bytes, prefix_hash, slices, span_hash, word_counts_by_text, word_spans

CONTEXTS = 3
FREQUENT_WORDS = 1 << 16
_BLOCK_BITS = 10
_HELD = 1 << 23
_SEEN = (1, 4, 16, 64, 256)
_GATES = len(_SEEN) + 1
#: Weights of the contexts at the start of a text, for each gate.
START_WEIGHTS = [(0.4, 0.4, 0.4)] * _GATES
_RATE = 0.02
_SLICE_BYTES = 1 << 18
_COUNTED_BYTES = 1 << 20
_STEPPED_BITS = 1 << 18
#: Text scored together: the more texts take a step at once, the fewer steps in all.
LOT_BYTES = 6 << 20
#: A pair is a context's 32-bit hash and 8 bits for the byte that follows.
_BLOCK_SHIFT = 40 - _BLOCK_BITS
_COUNTS = "context int, block int, pairs binary"
_ASKED = "lot long, context int, block int, pairs binary"
_ANSWERS = "lot long, context int, block int, logits binary, gates binary"
SCORED = "doc_id long, score double, n_tokens long, n_frequent long, frequent_logs double, rest array<long>"
_END_WORD = 0


class PrefixCode(NamedTuple):
    """All bytes' code words end to end: where each byte's begins and its length, and for each bit
    its value and how many code words sort before the branch of ones. Then each byte's place among
    the sorted code words, and the bytes in that order."""

    start: np.ndarray
    length: np.ndarray
    bit: np.ndarray
    split: np.ndarray
    rank: np.ndarray
    byte: np.ndarray


class Steps(NamedTuple):
    """The distinct pairs of one context and the byte that follows, ascending, and which pair each
    byte of the text is."""

    of_byte: np.ndarray
    pairs: np.ndarray


class Odds(NamedTuple):
    """For each context, the log odds of every bit that comes, in sixteenths, along the code words of
    its pairs in turn; for the last context also the gates that its numbers of observations open."""

    logits: list[np.ndarray]
    gates: np.ndarray


def prefix_code(counts: np.ndarray) -> PrefixCode:
    """Huffman code of the 256 bytes; every byte has one, however rare."""
    heap = [(int(c) + 1, i, i) for i, c in enumerate(counts)]
    heapq.heapify(heap)
    parent, inner = {}, 256
    while len(heap) > 1:
        (x, _, left), (y, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[left], parent[right] = (inner, 0), (inner, 1)
        heapq.heappush(heap, (x + y, inner, inner))
        inner += 1
    words = []
    for byte in range(256):
        word, at = [], byte
        while at in parent:
            at, bit = parent[at]
            word.append(bit)
        words.append(tuple(word[::-1]))
    ordered = sorted(words)
    split = [bisect_left(ordered, (*word[:i], 1)) for word in words for i in range(len(word))]
    length = np.array([len(word) for word in words], np.int32)
    rank = np.array([bisect_left(ordered, word) for word in words], np.uint8)
    bit = np.array([bit for word in words for bit in word], bool)
    return PrefixCode(np.cumsum(length, dtype=np.int32) - length, length, bit, np.array(split), rank, np.argsort(rank))


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(256, np.int64)
    for batch in slices(batches):
        total += np.bincount(_closed(batch.column("text"))[0], minlength=256)
    yield pa.record_batch([pa.array(range(256), pa.int32()), pa.array(total)], ["byte", "n"])


def code_for(docs: DataFrame) -> PrefixCode:
    """A code fitted to the bytes of all texts."""
    counted = docs.select("text").mapInArrow(_count_bytes, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n"))
    counts = np.zeros(256, np.int64)
    for row in counted.collect():
        counts[row.byte] = row.n
    return prefix_code(counts)


def _closed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts with A-Z lower-cased, a zero byte after each, and their offsets."""
    data, offsets = joined_bytes(texts)
    return np.insert(LOWER[data], offsets[1:], 0), offsets + np.arange(len(offsets))


def _steps(data: np.ndarray, code: PrefixCode) -> Iterator[Steps]:
    """The steps of each context in turn: the last two bytes, the last four, the word so far."""
    n = len(data)
    padded = np.concatenate([np.zeros(4, np.uint8), data]).astype(np.uint32)
    before = [padded[3 : 3 + n]]
    for j in range(2, 5):  # a zero byte ends a text: nothing before it is seen
        before.append(np.where(before[-1] == 0, 0, padded[4 - j : 4 - j + n]))
    two = before[0] | before[1] << np.uint32(8)
    yield _distinct(two, data, 0, code)
    yield _distinct(two | before[2] << np.uint32(16) | before[3] << np.uint32(24), data, 1, code)
    del padded, before, two
    gap = WHITESPACE[data] | (data == 0)
    starts = np.zeros(n, np.int32)
    starts[1:] = np.maximum.accumulate(np.where(gap, np.arange(1, n + 1, dtype=np.int32), np.int32(0)))[:-1]
    word, a = np.empty(n, np.uint32), 0
    while a < n:  # in slices that end where a word does
        b = int(np.searchsorted(starts, np.int32(a + _SLICE_BYTES)))
        word[a:b] = span_hash(prefix_hash(data[a:b]), starts[a:b] - a, np.arange(b - a)).astype(np.uint32)
        a = b
    del gap, starts
    yield _distinct(word, data, 2, code)


def _distinct(contexts: np.ndarray, data: np.ndarray, k: int, code: PrefixCode) -> Steps:
    hashed = (contexts + np.uint32(k + 1)) * np.uint32(0x85EBCA6B)
    hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0xC2B2AE35)
    keys = hashed.astype(np.int64)
    keys <<= 8
    keys |= code.rank[data]
    of_byte, pairs = pd.factorize(keys)
    del keys
    order = np.argsort(pairs)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return Steps(place[of_byte], pairs[order])


def _added(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, ascending, with the sum of its counts."""
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    firsts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[firsts], np.add.reduceat(counts[order], firsts)


def _packed(block: int, pairs: np.ndarray, *counts: np.ndarray) -> bytes:
    """A block's pairs as steps, then their counts, all lowest bytes first: most upper bytes are
    zero, so stored and shuffled blocks compress well."""
    steps = np.diff(pairs, prepend=block << _BLOCK_SHIFT).astype("<u4")
    counts = [x.astype("<f4").view("<u4") for x in counts]
    return np.concatenate([steps, *counts]).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(block: int, data: pa.Scalar, columns: int = 2) -> list[np.ndarray]:
    numbers = np.frombuffer(data.as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<u4").reshape(columns, -1)
    return [np.cumsum(numbers[0], dtype=np.int64) + (block << _BLOCK_SHIFT), *(x.view("<f4").astype(np.float64) for x in numbers[1:])]


def _by_block(pairs: np.ndarray, *counts: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Each block that ascending pairs reach, with its pairs packed."""
    bounds = np.searchsorted(pairs, np.arange((1 << _BLOCK_BITS) + 1) << _BLOCK_SHIFT).tolist()
    for block, (a, b) in enumerate(pairwise(bounds)):
        if b > a:
            yield block, _packed(block, pairs[a:b], *(x[a:b] for x in counts))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    names, kinds = zip(*(field.split() for field in schema.split(", ")), strict=True)
    return pa.record_batch([pa.array(x, types[kind]) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _counter(code: PrefixCode):
    def blocks(held: list[list[tuple]]) -> Iterator[pa.RecordBatch]:
        for k, parts in enumerate(held):
            counted = _added(*(np.concatenate(x) for x in zip(*parts, strict=True)))
            yield _batch([(k, *row) for row in _by_block(*counted)], _COUNTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple]] = [[] for _ in range(CONTEXTS)]
        for batch in slices(batches, _COUNTED_BYTES):
            for parts, steps in zip(held, _steps(_closed(batch.column("text"))[0], code), strict=True):
                parts.append((steps.pairs, np.bincount(steps.of_byte)))
            if sum(len(pairs) for parts in held for pairs, _ in parts) > _HELD:
                yield from blocks(held)
                held = [[] for _ in range(CONTEXTS)]
        if held[0]:
            yield from blocks(held)

    return count


def _sum_block(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    k, block = (x.as_py() for x in key)
    total = np.zeros(0, np.int64), np.zeros(0)
    for batch in batches:
        parts = [total, *(_unpacked(block, x) for x in batch.column("pairs"))]
        total = _added(*(np.concatenate(x) for x in zip(*parts, strict=True)))
    yield _batch([(k, block, _packed(block, *total))], _COUNTS)


def learn_contexts(training: DataFrame, code: PrefixCode) -> DataFrame:
    """``context, block, pairs``: every context of every text of ``training`` with the bytes that
    followed and how often, one row for each context's block of hashes."""
    parts = training.select("text").mapInArrow(_counter(code), _COUNTS)
    return parts.groupBy("context", "block").applyInArrow(_sum_block, _COUNTS)


def in_lots(docs: DataFrame, lot_bytes: int = LOT_BYTES) -> DataFrame:
    """``docs`` with a ``lot``: texts of similar length, about ``lot_bytes`` of them. A longer text
    shares its lot only with texts that fall in it by chance."""
    length = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    sized = docs.withColumn("lot", F.floor(F.log2(length)).cast("long"))
    totals = sized.groupBy("lot").agg(F.sum(length).alias("n")).collect()  # one row for each doubling of length
    if not totals:
        return sized
    lots = F.create_map(*(F.lit(x).cast("long") for r in totals for x in (r.lot, -(-r.n // lot_bytes))))
    return sized.withColumn("lot", F.shiftleft("lot", 48) + F.pmod(F.xxhash64("doc_id", "text"), lots[F.col("lot")]))


def _asker(code: PrefixCode):
    def ask(key: tuple, texts: pa.Table) -> pa.Table:
        """The distinct pairs of a lot, by block."""
        steps = _steps(_closed(texts.column("text").combine_chunks())[0], code)
        return pa.Table.from_batches([_batch([(key[0].as_py(), k, *row) for row in _by_block(x.pairs)], _ASKED) for k, x in enumerate(steps)])

    return ask


def _odds_along(wanted: np.ndarray, pairs: np.ndarray, counts: np.ndarray, code: PrefixCode) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds and gates for every bit along the code words of ``wanted`` pairs, and where each
    pair's begin. Bytes are sorted by code word, so those below one branch are neighbours and a
    running sum counts them. Where nothing was seen the odds are even and the first gate is open."""
    byte, context = code.byte[wanted & 255], wanted >> 8 << 8
    length, running = code.length[byte], np.concatenate([[0], np.cumsum(counts)])
    first = np.cumsum(np.concatenate([[0], length]))
    logits, gates = np.zeros(first[-1], np.int8), np.zeros(first[-1], np.int8)
    low, high = np.searchsorted(pairs, context), np.searchsorted(pairs, context + 256)
    live, depth = np.arange(len(wanted)), 0
    while len(live):
        going = (high > low) & (length[live] > depth)
        live, low, high = live[going], low[going], high[going]
        place = code.start[byte[live]] + depth
        middle, bit = np.searchsorted(pairs, context[live] + code.split[place]), code.bit[place]
        zeros, ones = running[middle] - running[low] + 0.1, running[high] - running[middle] + 0.1
        odds = np.clip(np.rint(16 * np.log(ones / zeros)), -127, 127)
        logits[first[live] + depth] = np.where(bit, odds, -odds)
        gates[first[live] + depth] = np.searchsorted(_SEEN, zeros + ones)
        low, high = np.where(bit, middle, low), np.where(bit, high, middle)
        depth += 1
    return logits, gates, first


def _answerer(code: PrefixCode):
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Answer what lots ask of a block from the block's own row, which has no lot and comes first."""
        owner, known = None, []
        for batch in batches:
            rows = zip(*(batch.column(x).to_pylist() for x in ("context", "block", "lot")), batch.column("pairs"), strict=True)
            answered = []
            for (k, block), group in groupby(rows, key=lambda row: row[:2]):
                group = list(group)
                if group[0][2] is None:
                    owner, known = (k, block), _unpacked(block, group.pop(0)[3])
                elif owner != (k, block):
                    owner, known = (k, block), [np.zeros(0, np.int64), np.zeros(0)]
                if not group:
                    continue
                wanted = [_unpacked(block, row[3], 1)[0] for row in group]
                logits, gates, first = _odds_along(np.concatenate(wanted), *known, code)
                for row, (a, b) in zip(group, pairwise(first[np.cumsum([0, *map(len, wanted)])].tolist()), strict=True):
                    answered.append((row[2], k, block, logits[a:b].tobytes(), gates[a:b].tobytes() if k == CONTEXTS - 1 else b""))
            if answered:
                yield _batch(answered, _ANSWERS)

    return answer


def answers(lots: DataFrame, contexts: DataFrame, code: PrefixCode) -> DataFrame:
    """``lot, context, block, logits, gates``: what ``contexts`` say of every bit along the distinct
    pairs of each lot, ascending within a block."""
    wanted = lots.select("lot", "text").groupBy("lot").applyInArrow(_asker(code), _ASKED)
    asked = wanted.unionByName(contexts.withColumn("lot", F.lit(None).cast("long"))).repartition("context", "block")
    return asked.sortWithinPartitions("context", "block", F.asc_nulls_first("lot")).mapInArrow(_answerer(code), _ANSWERS)


def _odds(rows: pa.Table) -> Odds:
    rows = rows.sort_by([("context", "ascending"), ("block", "ascending")])
    context = rows.column("context").to_numpy()
    logits, gates = rows.column("logits").to_pylist(), rows.column("gates").to_pylist()
    bounds = np.searchsorted(context, np.arange(CONTEXTS + 1))
    joined = [np.frombuffer(b"".join(logits[a:b]), np.int8) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return Odds(joined, np.frombuffer(b"".join(gates), np.int8))


def _laid_out(texts: pa.Array, odds: Odds, code: PrefixCode) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the contexts say of every bit, first bits of all texts first, longest text first: a row
    of each context's log odds of the bit that came, in sixteenths, and the gate. Then how many texts have
    a bit at each step, and the texts from longest to shortest."""
    data, offsets = _closed(texts)
    length = code.length[data]
    sizes = np.add.reduceat(length, offsets[:-1], dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    rank = np.argsort(order)
    live = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    starts = np.cumsum(live) - live
    laid = np.empty(int(sizes.sum()), np.uint32)
    before = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
    # Texts in pieces that no slice boundary cuts: each piece's text and the text's bits before it.
    edges = np.arange(0, len(data), _SLICE_BYTES)
    pieces = np.union1d(offsets, edges)
    owner = np.searchsorted(offsets, pieces[:-1], side="right") - 1
    since = before[pieces[:-1]] - before[offsets[owner]]
    runs = list(zip(since.tolist(), np.diff(before[pieces]).tolist(), rank[owner].tolist(), strict=True))
    cuts = [*np.searchsorted(pieces, edges).tolist(), len(runs)]
    begins = []
    for steps in _steps(data, code):
        along = code.length[code.byte[steps.pairs & 255]]
        begins.append((np.cumsum(along, dtype=np.int32) - along)[steps.of_byte])
    for a, b in pairwise(cuts):
        part = slice(pieces[a], pieces[b])
        along = np.arange(before[part.start], before[part.stop]) - np.repeat(before[part], length[part])
        said = np.empty((len(along), CONTEXTS + 1), np.int8)
        for k, begin in enumerate(begins):
            bits = np.repeat(begin[part], length[part]) + along
            said[:, k] = odds.logits[k][bits]
        said[:, CONTEXTS] = odds.gates[bits]
        rows, first = said.view(np.uint32).ravel(), 0
        for skipped, size, column in runs[a:b]:
            laid[starts[skipped : skipped + size] + column] = rows[first : first + size]
            first += size
    return laid.view(np.int8).reshape(-1, CONTEXTS + 1), live, order


def log10_probability(texts: pa.Array, odds: Odds, code: PrefixCode) -> np.ndarray:
    """log10 probability of each text with its end, by the ``odds`` along their distinct pairs. Each
    text has weights of its own, which learn from its first bit to its last; all texts take a step
    together."""
    laid, live, order = _laid_out(texts, odds, code)
    ends = np.cumsum(live)
    weights = np.zeros((len(order) * _GATES, CONTEXTS + 1), np.float32)
    weights[:, :CONTEXTS] = np.tile(np.array(START_WEIGHTS) / 16, (len(order), 1))
    logs, product = np.zeros(len(order)), np.ones(len(order))
    one, most, least, done = np.float32(1), np.float32(12), np.float32(-12), 0
    while done < len(live):
        begin = ends[done] - live[done]
        until = max(done + 1, int(np.searchsorted(ends, begin + _STEPPED_BITS)))
        rows, counts = laid[begin : ends[until - 1]], live[done:until]
        against = -rows.astype(np.float32)
        against[:, CONTEXTS] = 0
        learned = against * np.float32(_RATE / 256)
        text = np.arange(len(rows)) - np.repeat(ends[done:until] - counts - begin, counts)
        gates, start = text * _GATES + rows[:, CONTEXTS], 0
        for step, n in enumerate(counts.tolist(), 1):
            at, stop = gates[start : start + n], start + n
            w = weights.take(at, axis=0)
            wrong = np.exp(np.minimum(np.maximum(np.einsum("ij,ij->i", against[start:stop], w), least), most))
            right = one / (one + wrong)
            product[:n] *= right
            wrong *= right
            w -= wrong[:, None] * learned[start:stop]
            weights[at] = w
            start = stop
            if step % 32 == 0 or step == len(counts):  # 32 factors of at least exp(-13) stay above the smallest double
                logs += np.log(product)
                product[:] = 1
        done = until
    scores = np.empty(len(order))
    scores[order] = logs / np.log(10)
    return scores


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and each text's offsets in them."""
    data, offsets = joined_bytes(texts)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, WHITESPACE)
    return span_hash(prefix_hash(data), starts, ends).view(np.int64), word_counts_by_text(starts, offsets)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, counts = np.unique(_words(batch.column("text"))[0], return_counts=True)
        words, counts = np.append(words, _END_WORD), np.append(counts, batch.num_rows)
        yield pa.record_batch([pa.array(words), pa.array(counts)], ["word", "n"])


def word_counts(training: DataFrame) -> DataFrame:
    """``word, n``: how often each word, by hash, occurs in ``training``; each text's end is a word."""
    return training.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _scorer(model: Broadcast):
    def score(lot: pa.Table, rows: pa.Table) -> pa.Table:
        code, frequent, frequent_logs = model.value
        texts = lot.column("text").combine_chunks()
        parts = [_words(part.column("text")) for part in slices(iter([pa.record_batch([texts], ["text"])]), _SLICE_BYTES)]
        words = np.concatenate([found for found, _ in parts])
        first = np.cumsum(np.concatenate([[0], *(np.diff(offsets) for _, offsets in parts)]))
        place = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        known = frequent[place] == words
        logs = np.concatenate([[0], np.cumsum(np.where(known, frequent_logs[place], 0))])
        before = np.concatenate([[0], np.cumsum(known)])[first]
        arrays = [
            lot.column("doc_id"),
            pa.array(log10_probability(texts, _odds(rows), code)),
            pa.array(np.diff(first) + 1),
            pa.array(np.diff(before)),
            pa.array(np.diff(logs[first])),
            pa.ListArray.from_arrays(pa.array((first - before).astype(np.int32)), pa.array(words[~known])),
        ]
        return pa.table(arrays, ["doc_id", "score", "n_tokens", "n_frequent", "frequent_logs", "rest"])

    return score


def score_texts(docs: DataFrame, training: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``doc_id, text``.

    ``score`` is the log10 probability that the mixing model gives the text and its end,
    A-Z lower-cased. ``base_score`` is the sum of ``log10((c + 1) / (N + V + 1))`` over
    its words and end, with c the word's count in the training texts, N all counts and V
    the distinct words; ``n_known`` words have c > 0. A null text is empty. Counts of the
    ``FREQUENT_WORDS`` most frequent words go to every task; the others are joined.
    Intermediate tables are written under ``folder``.
    """
    spark = docs.sparkSession
    word_counts(training).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    frequent = np.array(sorted((r.word, r.n) for r in top.collect()) or [(_END_WORD, 0)], dtype=np.int64)
    ends = int(words.filter(F.col("word") == _END_WORD).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    code = code_for(training)
    model = spark.sparkContext.broadcast((code, frequent[:, 0].copy(), np.log10(frequent[:, 1] + 1.0)))
    lots = in_lots(docs.select("doc_id", "text"))
    answered = answers(lots, learn_contexts(training, code), code)
    scored = lots.groupBy("lot").cogroup(answered.groupBy("lot")).applyInArrow(_scorer(model), SCORED)
    scored.write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    rare = scored.select("doc_id", F.explode("rest").alias("word")).join(words, "word")
    rare = rare.groupBy("doc_id").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    joined = scored.drop("rest").join(rare, "doc_id", "left").fillna(0, ["n_rare", "rare_logs"])
    size = F.log10(F.lit(float(totals.n + totals.v + 1)))
    logs = F.col("frequent_logs") + F.col("rare_logs") + F.log10(F.lit(ends + 1.0))
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.col("n_rare") + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(totals.n).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * size).alias("base_score"),
        "score",
    )
