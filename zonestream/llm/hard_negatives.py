"""Hard negatives for contrastive training, found exactly.

For an anchor vector, positives are its best-scoring vectors of the same label, and hard
negatives are vectors of other labels that score almost as high as a positive. Searching
every anchor by itself would order all candidates anew each time. Instead, anchors that
point the same way form a cluster and share one list: candidates by an upper bound on
their score with any member, from their length and their angle to the cluster's centre.
Each member walks that list from the top and stops once nothing further down can change
its answer, so answers are those of a full comparison.

Candidates are split into shards and anchors into blocks, both of bounded size. Every
block meets every shard, and the best of all shards are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonestream.sources.tables import shared_folder

SHARD_VECTORS = 8192
BLOCK_ANCHORS = 8192
CLUSTER_ANCHORS = 32
STEP = 512
NONE = np.iinfo(np.int64).min
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector`` with every component x as floor(scale * x).

    Rows with a null label, a null or empty vector, or a null, NaN or infinite component
    are left out.
    """
    values = F.col("embedding").cast("array<double>")
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select("vec_id", "label", values.alias("vector")).filter("label is not null and size(vector) > 0")
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
    return rows.filter(~F.exists("vector", odd)).withColumn("vector", whole)


def clusters(vectors: np.ndarray, size: int = CLUSTER_ANCHORS) -> list[np.ndarray]:
    """Row numbers of the vectors, grouped by direction: nearest of evenly chosen centres, refined twice."""
    units = _units(vectors)
    centres = units[:: max(1, size)]
    for _ in range(3):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = _units(sums)
    return [rows for rows in (np.flatnonzero(nearest == c) for c in range(len(centres))) if len(rows)]


def _units(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


class SharedList:
    """Candidates in falling order of the highest score they can have with a cluster's members, per length of the member."""

    def __init__(self, members: np.ndarray, candidates: np.ndarray):
        centre = _units(_units(members).sum(axis=0, keepdims=True))[0]
        angle = lambda vectors, lengths: np.arccos(np.clip(vectors @ centre / np.where(lengths > 0, lengths, 1), -1, 1))
        widest = angle(members, np.linalg.norm(members, axis=1)).max()
        lengths = np.linalg.norm(candidates, axis=1)
        bound = lengths * np.cos(np.maximum(0, angle(candidates, lengths) - widest))
        self.order = np.argsort(-bound, kind="stable")
        # Rounding may lower a bound slightly; a little is added so that it stays one.
        self.bound = bound[self.order] + 1e-6 * (1 + np.abs(bound[self.order]))


def _best(kept: np.ndarray, found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest keys of both arrays in every row, largest first; ``NONE`` is the least."""
    both = np.concatenate([kept, found], axis=-1)
    return np.sort(np.partition(both, both.shape[-1] - k, axis=-1)[..., -k:], axis=-1)[..., ::-1]


def walk(
    members: np.ndarray,
    candidates: np.ndarray,
    k: int,
    wanted: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    floor: np.ndarray,
) -> np.ndarray:
    """For each member and slot, the keys of its ``k`` best candidates, largest first.

    A key is ``score * len(candidates) + len(candidates) - 1 - row``: ties go to the
    earlier row. ``wanted(rows, places, scores)`` tells which of the members ``rows`` takes
    which of the candidates ``places``, for every slot; ``floor`` holds the least score
    that each slot can take. Unused places hold ``NONE``.
    """
    shared, n = SharedList(members, candidates), len(candidates)
    length = np.linalg.norm(members, axis=1)
    keys = np.full((len(members), floor.shape[1], k), NONE, dtype=np.int64)
    walking = np.arange(len(members))
    for start in range(0, n, STEP):
        worst = keys[walking, :, -1]
        least = np.maximum(np.where(worst == NONE, -np.inf, worst // n), floor[walking])
        open_slots = (length[walking] * shared.bound[start])[:, None] + 1e-6 >= least
        going = open_slots.any(axis=1)
        walking, least = walking[going], np.where(open_slots, least, np.inf)[going].min(axis=1)
        if not len(walking):
            break
        places = shared.order[start : start + STEP]
        scores = np.rint(members[walking] @ candidates[places].T)
        # Most candidates score too low for every member; only the others are looked at per slot.
        near = (scores >= least[:, None]).any(axis=0)
        places, scores = places[near], scores[:, near].astype(np.int64)
        found = scores * n + (n - 1 - places)
        better = wanted(walking, places, scores) & (found[:, None, :] > keys[walking, :, -1:])
        row, slot = np.nonzero(better.any(axis=-1))
        member = walking[row]
        keys[member, slot] = _best(keys[member, slot], np.where(better[row, slot], found[row], NONE), k)
    return keys


def _search(k: int, same_label: bool, low: int, high: int):
    """One block of anchors against one shard of candidates."""

    def search(shard: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(anchors):
            return pd.DataFrame({name.split()[0]: [] for name in FOUND.split(", ")})
        shard = shard.sort_values("vec_id", kind="stable")
        ids, labels, vectors = shard["vec_id"].to_numpy(), shard["label"].to_numpy(), np.stack(shard["vector"])
        points, own, own_label = np.stack(anchors["point"]), anchors["anchor_id"].to_numpy(), anchors["anchor_label"].to_numpy()
        slots = max(1, anchors["positives"].map(len).max())
        positive = np.full((len(anchors), slots, 2), -1, dtype=np.int64)
        for row, pairs in enumerate(anchors["positives"]):
            for slot, pair in enumerate(pairs):
                positive[row, slot] = pair["score"], pair["vec_id"]
        empty = np.arange(slots) >= anchors["positives"].map(len).to_numpy()[:, None]
        floor = np.full(empty.shape, -np.inf) if same_label else np.where(empty, np.inf, positive[..., 0] * low / 100)
        found = []
        for rows in clusters(points):

            def wanted(walking: np.ndarray, places: np.ndarray, scores: np.ndarray) -> np.ndarray:
                who = rows[walking]
                same = own_label[who][:, None] == labels[places]
                if same_label:
                    return (same & (own[who][:, None] != ids[places]))[:, None, :]
                limit, score = positive[who][:, :, :1], 100 * scores[:, None, :]
                return ~same[:, None, :] & ~empty[who][:, :, None] & (low * limit <= score) & (score <= high * limit)

            keys = walk(points[rows], vectors, k, wanted, floor[rows])
            member, slot, place = np.nonzero(keys != NONE)
            score, back = np.divmod(keys[member, slot, place], len(ids))
            pair = positive[rows[member], slot]
            found.append(np.stack([own[rows[member]], pair[:, 1], pair[:, 0], ids[len(ids) - 1 - back], score], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=[name.split()[0] for name in FOUND.split(", ")])

    return search


def _best_of_all(vectors: DataFrame, anchors: DataFrame, shards: int, blocks: int, k: int, search, by: list[str]) -> DataFrame:
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    shard = vectors.withColumn("shard", part("vec_id", shards)).withColumn("block", every(blocks))
    block = anchors.withColumn("block", part("anchor_id", blocks)).withColumn("shard", every(shards))
    found = shard.groupBy("shard", "block").cogroup(block.groupBy("shard", "block")).applyInPandas(search, FOUND)
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, vector`` as :func:`integer_vectors` gives them, with
    distinct ids and one length of vector; ``anchor`` is the condition that chooses anchors.
    Scores are inner products and stay exact while they are below 2**49. An anchor's
    positives are its ``positives`` best other vectors of its label. For each, up to
    ``negatives`` best vectors of other labels follow whose score lies within ``percent`` of
    the positive's. Equal scores go to the smaller id. An anchor without a positive, or a
    positive without a negative, gives no row.
    """
    shared_folder(vectors.sparkSession)
    vectors = vectors.select("vec_id", "label", "vector").checkpoint()
    anchors = vectors.filter(anchor).select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("point")
    )
    shards = max(1, math.ceil(vectors.count() / SHARD_VECTORS))
    blocks = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))
    none = F.array().cast("array<struct<score: bigint, vec_id: bigint>>")
    alike = _best_of_all(
        vectors, anchors.withColumn("positives", none), shards, blocks, positives, _search(positives, True, *percent), ["anchor_id"]
    )
    alike = alike.groupBy("anchor_id").agg(F.collect_list(F.struct("score", "vec_id")).alias("positives"))
    found = _best_of_all(
        vectors, anchors.join(alike, "anchor_id"), shards, blocks, negatives, _search(negatives, False, *percent), ["anchor_id", "positive_id"]
    )
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
