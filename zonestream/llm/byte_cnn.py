"""Language identification with a small convolutional network over bytes.

Filters two, three and four bytes wide slide over fixed-length windows of a text; each
filter keeps its strongest response in the window, and a softmax layer turns these into
language probabilities. A text's languages are judged by the mean over all its windows.

Bytes are first folded into 64 symbols: letters without case, the parts of accented
letters, and one symbol for everything else. A filter's response is then a sum of two
table look-ups by symbol pair, which numpy does for whole batches of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonestream.llm.texts import joined_bytes, slices

UNDETERMINED = "und"
WINDOW = 256
FILTERS = 12
DOCS_PER_LANGUAGE = 2000
WINDOWS_PER_DOC = 3
_AT_ONCE = 256

SYMBOLS = np.zeros(256, dtype=np.uint8)
SYMBOLS[65:91] = SYMBOLS[97:123] = np.arange(1, 27)
SYMBOLS[0x80:0xC0] = 27 + np.arange(64) % 32
SYMBOLS[0xC0:] = 59 + np.arange(64) % 5


class Network(NamedTuple):
    """``taps[w][j]`` holds, per symbol, what byte ``j`` adds to the filters of the ``w``-th width."""

    languages: list[str]
    taps: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of consecutive windows of every text, the last one padded, and the text of each window."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // WINDOW))
    owner = np.repeat(np.arange(len(sizes)), counts)
    flat = np.zeros(counts.sum() * WINDOW, dtype=np.uint8)
    firsts = (np.cumsum(counts) - counts) * WINDOW
    flat[np.arange(len(data)) + np.repeat(firsts - offsets[:-1], sizes)] = SYMBOLS[data]
    return flat.reshape(-1, WINDOW), owner


def _responses(windows: np.ndarray, taps: list[np.ndarray]) -> np.ndarray:
    """Responses of all filters at every position, as (windows, positions, filters)."""
    two, three, four = taps
    pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(64 * 64, -1)
    zero = np.zeros_like(two[0])
    here = np.hstack([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])])
    later = np.hstack([pair(three[2], zero), pair(four[2], four[3])])
    pairs = windows[:, :-1].astype(np.int16) * 64 + windows[:, 1:]
    found = here.take(pairs[:, :-2], axis=0)
    found[:, :, two.shape[2] :] += later.take(pairs[:, 2:], axis=0)
    return found


def probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Language probabilities of each window."""
    parts = []
    for at in range(0, len(windows), _AT_ONCE):
        pooled = np.maximum(_responses(windows[at : at + _AT_ONCE], network.taps).max(axis=1) + network.bias, 0)
        parts.append(pooled @ network.dense + network.offset)
    logits = np.concatenate(parts)
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6, batch: int = 128) -> Network:
    """Train by gradient descent (Adam) on labelled windows; the same input gives the same network."""
    rng = np.random.default_rng(7)
    taps = [rng.normal(0, 0.3, (width, 64, FILTERS)).astype(np.float32) for width in (2, 3, 4)]
    dense = rng.normal(0, 0.2, (3 * FILTERS, len(languages))).astype(np.float32)
    weights = [*taps, np.zeros(3 * FILTERS, np.float32), dense, np.zeros(len(languages), np.float32)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    share = np.bincount(labels, minlength=len(languages)) / len(labels)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            x, y = windows[rows], labels[rows]
            found = _responses(x, weights[:3])
            place = found.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(found, place[:, None, :], axis=1)[:, 0] + weights[3], 0)
            logits = pooled @ weights[4] + weights[5]
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(y)), y] -= 1
            error *= (1 / (share[y] * len(languages) * len(y)))[:, None]
            back = (error @ weights[4].T) * (pooled > 0)
            slopes = [np.zeros_like(w) for w in weights[:3]]
            for w, slope in enumerate(slopes):
                own = slice(w * FILTERS, (w + 1) * FILTERS)
                for j in range(len(slope)):
                    symbol = np.take_along_axis(x, place[:, own] + j, axis=1)
                    np.add.at(slope[j], (symbol, np.arange(FILTERS)), back[:, own])
            slopes += [back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]
            step += 1
            for weight, slope, (mean, square) in zip(weights, slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                weight -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return Network(languages, weights[:3], weights[3], weights[4], weights[5])


def train(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> Network | None:
    """Learn from rows of ``doc_id, text, lang``; null when none has both a text and a language.

    Takes at most ``docs_per_language`` documents of each language, those with the
    smallest hashes of their id, and ``WINDOWS_PER_DOC`` windows from hashed places
    anywhere in each text.
    """
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    # Twice the wanted number by hash passes the first cut, in every task by itself, so no
    # language sends more than that through the exact choice.
    found = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not found:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in found.items() for x in (lang, 2 * docs_per_language / n)])
    rows = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    rows = rows.withColumn("place", F.row_number().over(by_hash)).filter(F.col("place") <= docs_per_language)
    room = F.greatest(F.char_length("text") - WINDOW, F.lit(0)) + 1
    starts = [F.pmod(F.xxhash64("doc_id", F.lit(i)), room).cast("int") + 1 for i in range(WINDOWS_PER_DOC)]
    cut = rows.select("lang", F.explode(F.array(*[F.col("text").substr(s, F.lit(WINDOW)) for s in starts])).alias("text"))
    sample = sorted((row.lang, row.text) for row in cut.collect())
    if not sample:
        return None
    languages = sorted({lang for lang, _ in sample})
    data, offsets = joined_bytes(pa.array([text for _, text in sample]))
    windows, owner = windows_of(data, offsets)
    labels = np.array([languages.index(lang) for lang, _ in sample])[owner]
    full = (windows > 0).sum(axis=1) >= 16
    return fit(windows[full], labels[full], languages) if full.any() else fit(windows, labels, languages)


def _mean_probabilities(network: Network, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Likeliest language of each text by number, and all probabilities, averaged over its windows."""
    windows, owner = windows_of(*joined_bytes(texts))
    firsts = np.searchsorted(owner, np.arange(len(texts)))
    mean = np.add.reduceat(probabilities(network, windows), firsts, axis=0) / np.bincount(owner)[:, None]
    return mean.argmax(axis=1), mean


def _identifier(network: Network):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            likeliest, mean = _mean_probabilities(network, batch.column("text"))
            names = pa.array([network.languages[i] for i in likeliest])
            score = np.clip(mean.max(axis=1), 0, 1).astype(np.float64)
            yield pa.record_batch([batch.column("doc_id"), names, pa.array(score), batch.column("letters")], ["doc_id", "lang_pred", "score", "letters"])

    return identify


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``doc_id, text``, from the whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text when
    there is no network.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    unknown = [F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")]
    if network is None:
        return rows.select("doc_id", *unknown)
    found = rows.mapInArrow(_identifier(network), "doc_id long, lang_pred string, score double, letters boolean")
    return found.select(
        "doc_id",
        F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
    )


def keep_identified(docs: DataFrame, network: Network | None, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language the network tells with at least ``min_score``.

    Texts that are null or have no letter go. Without a network, all others stay.
    """
    worded = docs.filter(F.col("text").rlike(r"\p{L}"))
    if network is None:
        return worded

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, mean = _mean_probabilities(network, batch.column("text"))
            yield batch.filter(pa.array(mean.max(axis=1) >= min_score))

    return worded.mapInArrow(keep, docs.schema)
