"""Approximate nearest neighbours with a permutation index.

Every vector is described by the order in which it sees a fixed set of pivots, nearest
first. Each pivot has an inverted file of the vectors that rank it among their nearest,
with that rank. A query adds up, over the files of its own nearest pivots, how well the
ranks agree (the footrule distance between the two orders), and only the best-agreeing
share of vectors is compared exactly.

The index is split into shards of bounded size. Queries are a stated set and meet every
shard in blocks, so memory stays bounded and work grows with queries times vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonestream.sources.tables import shared_folder

PIVOTS = 256
PREFIX = 64
COMPARED = 0.3
SHARD_VECTORS = 16_384
QUERY_BLOCK = 8192
ORDERED_AT_ONCE = 1024
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` as floats if they are stored so and else as doubles, without vectors
    that are null, empty, all zero or hold a null, NaN or infinite component."""
    stored = vectors.schema["embedding"].dataType.simpleString()
    values = F.col("embedding").cast("array<float>" if stored == "array<float>" else "array<double>")
    least, most = F.array_min("embedding"), F.array_max("embedding")
    # NaN is greater than infinity. Where a component is null, array_contains is null, not false.
    finite = (least > float("-inf")) & (most < float("inf")) & ~F.array_contains("embedding", float("inf"))
    return vectors.select("vec_id", values.alias("embedding")).filter(finite & ((least != 0.0) | (most != 0.0)))


def choose_pivots(vectors: DataFrame, n: int = PIVOTS) -> np.ndarray:
    """``n`` at most of the vectors, all different, those with the smallest hashes, scaled to length one."""
    vectors = vectors.select(F.col("embedding").cast("array<double>").alias("embedding"))
    rows = vectors.orderBy(F.xxhash64("embedding"), "embedding").limit(n).collect()
    pivots = np.array([row.embedding for row in rows], dtype=np.float64)
    return pivots / np.linalg.norm(pivots, axis=1, keepdims=True) if len(pivots) else pivots


def nearness_order(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The ``prefix`` nearest pivots of each vector, nearest first. Only some vectors have all pivots ordered at a time."""
    order = np.empty((len(vectors), min(prefix, len(pivots))), dtype=np.int32)
    for start in range(0, len(vectors), ORDERED_AT_ONCE):
        some = slice(start, start + ORDERED_AT_ONCE)
        order[some] = np.argsort(-(vectors[some] @ pivots.T), axis=1, kind="stable")[:, :prefix]
    return order


class Shard:
    """Pivot inverted files over some vectors.

    A file has an entry for every vector: ``prefix`` less the pivot's rank, or 0 if the pivot
    is not among the vector's nearest. With a quarter of all vectors in each file, adding up
    whole files costs less than picking their members.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, prefix: int):
        self.ids, self.vectors = ids, vectors
        self.prefix = min(prefix, len(pivots))
        order = nearness_order(vectors, pivots, self.prefix)
        falling = np.arange(self.prefix, 0, -1, dtype=np.uint8)
        self.files = np.zeros((len(pivots), len(ids)), dtype=np.uint8)
        self.files[order, np.arange(len(ids))[:, None]] = falling
        self.most = np.repeat(falling[:, None], len(ids), axis=1)
        self.longest = np.linalg.norm(vectors, axis=1).max()

    def agreement(self, order: np.ndarray) -> np.ndarray:
        """Per vector, the sum over shared pivots of ``prefix`` less the worse of both ranks:
        the footrule distance of the two orders, turned round and halved."""
        shared = self.files[order]
        np.minimum(shared, self.most, out=shared)
        return shared.sum(axis=0, dtype=np.uint16).astype(np.int32)

    def search(self, query_id: int, query: np.ndarray, order: np.ndarray, k: int, compared: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest among the ``compared`` best-agreeing vectors."""
        rows = np.arange(len(self.ids))
        if compared + 1 < len(rows):
            rows = np.argpartition(-self.agreement(order), compared)[: compared + 1]
        rows = rows[self.ids[rows] != query_id]
        near = self.vectors[rows]
        if len(rows) > k:
            # A matrix product may round equal vectors differently, so it only rules out
            # those that rounding cannot bring among the nearest.
            rough = near @ query
            rounding = 4 * len(query) * np.finfo(np.float64).eps * (np.linalg.norm(query) * self.longest)
            close = ~(rough < np.partition(rough, -k)[-k] - rounding)
            rows, near = rows[close], near[close]
        scores = (near * query).sum(axis=1)
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][best], scores[best]


def _matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["embedding"]).astype(np.float64, copy=False)


def _searcher(pivots: np.ndarray, prefix: int, k: int, share: float):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        shard = Shard(vectors["vec_id"].to_numpy(), _matrix(vectors), pivots, prefix)
        compared = max(10 * k, math.ceil(share * len(vectors)))
        query_ids, points = queries["query_id"].to_numpy(), _matrix(queries)
        orders = nearness_order(points, pivots, shard.prefix)
        found = [shard.search(*query, k, compared) for query in zip(query_ids, points, orders, strict=True)]
        ids, scores = zip(*found, strict=True)
        asked = np.repeat(query_ids, [len(x) for x in ids])
        return pd.DataFrame({"query_id": asked, "vec_id": np.concatenate(ids), "score": np.concatenate(scores)})

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = COMPARED) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` vectors of largest inner product.

    ``vectors`` and ``queries`` have ``vec_id, embedding`` of one length. A query never
    finds the vector with its own id. Equal scores go to the smaller ``vec_id``. Of equal
    vectors, the ``k + 1`` smallest ids can be in any answer and only those are indexed.
    ``share`` is the part of each shard compared exactly; more finds more.
    """
    shared_folder(vectors.sparkSession)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    base = usable(vectors).withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1).checkpoint()
    asked = usable(queries).withColumnRenamed("vec_id", "query_id")
    pivots = choose_pivots(base.filter("copy = 1"))
    base = base.drop("copy")
    shards = max(1, math.ceil(base.count() / SHARD_VECTORS))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    base = base.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    pairs = base.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    found = pairs.applyInPandas(_searcher(pivots, PREFIX, k, share), FOUND)
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
