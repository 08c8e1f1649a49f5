from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonestream.llm import hard_negatives, queries

ROWS = "vec_id long, embedding array<float>, label int, more int"


def compared(rows: list[tuple], every: int) -> set[tuple]:
    """All triples, from the scores of every anchor with every row."""
    found = set()
    for anchor, point, label in (r for r in rows if r[0] % every == 0):
        scored = sorted(((-int(point @ v), i, own) for i, v, own in rows if i != anchor))
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            found |= {(anchor, i, rank + 1, j, -positive, -score) for rank, (score, j, _) in enumerate(near[:3])}
    return found


def whole(vector) -> np.ndarray:
    return np.floor(256 * np.array(vector, dtype=np.float64))


def test_triples_equal_a_full_comparison(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    moved = [(r.vec_id, whole(r.embedding), (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label) for r in rows]
    found = {tuple(r) for r in queries.contrastive_triples(spark, f"{data_root}/sf0.1").collect()}
    assert found == compared(moved, 50) and len(found) > 100


@pytest.mark.parametrize("shard, block, step", [(8192, 8192, 512), (40, 7, 16)])
def test_clustered_tied_and_odd_vectors(spark, monkeypatch, shard, block, step):
    monkeypatch.setattr(hard_negatives, "SHARD_VECTORS", shard)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "STEP", step)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + rng.normal(size=8) * 0.2).tolist() for i in range(240)]
    vectors += [vectors[0]] * 80 + [[0.0] * 8, [-0.5] * 8, [1e-9] * 8]
    rows = [(i, v, int(rng.integers(0, 3)), 0) for i, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] * 8]
    table = spark.createDataFrame(rows + [(1000 + 4 * i, v, 1, 0) for i, v in enumerate(odd)] + [(2000, vectors[0], None, 0)], ROWS)
    found = hard_negatives.mine(hard_negatives.integer_vectors(table), F.col("vec_id") % 4 == 0)
    stored = [(i, whole(np.array(v, dtype=np.float32)), label) for i, v, label, _ in rows]
    assert {tuple(r) for r in found.collect()} == compared(stored, 4)


def test_long_lists_are_left_early():
    rng = np.random.default_rng(1)
    near = np.round(np.tile([200.0, 0, 0, 0], (20, 1)) + rng.normal(size=(20, 4)) * 3)
    far = np.round(rng.normal(size=(5000, 4)) * 5)
    seen = []

    def wanted(rows, places, scores):
        seen.extend(places)
        return np.ones((len(rows), 1, len(places)), dtype=bool)

    hard_negatives.walk(near, np.concatenate([far, near]), 3, wanted, np.full((20, 1), -np.inf))
    assert len(seen) == hard_negatives.STEP


def test_a_list_is_walked_until_all_places_are_taken(monkeypatch):
    monkeypatch.setattr(hard_negatives, "STEP", 1)
    candidates = np.array([[90.0, 0], [80, 0], [70, 0], [60, 0], [50, 0]])
    odd_rows = lambda rows, places, scores: np.broadcast_to(places % 2 == 1, (len(rows), 1, len(places)))
    keys = hard_negatives.walk(np.array([[1.0, 0]]), candidates, 3, odd_rows, np.full((1, 1), -np.inf))
    assert keys[0, 0].tolist() == [80 * 5 + 3, 60 * 5 + 1, hard_negatives.NONE]


def test_only_candidates_that_can_improve_an_answer_are_judged():
    rng = np.random.default_rng(2)
    members, candidates = np.round(rng.normal(size=(10, 40)) * 50), np.round(rng.normal(size=(6000, 40)) * 50)
    judged = []

    def wanted(rows, places, scores):
        judged.extend(places)
        return np.ones((len(rows), 2, len(places)), dtype=bool)

    keys = hard_negatives.walk(members, candidates, 3, wanted, np.full((10, 2), -np.inf))
    every = (members @ candidates.T).astype(np.int64) * 6000 + np.arange(5999, -1, -1)
    assert (keys == -np.sort(-every, axis=1)[:, None, :3]).all()
    assert len(judged) < 1500


def test_no_rows(spark):
    table = hard_negatives.integer_vectors(spark.createDataFrame([], ROWS))
    assert hard_negatives.mine(table, F.lit(True)).count() == 0
    alone = hard_negatives.integer_vectors(spark.createDataFrame([(0, [1.0], 1, 0), (1, [0.9], 2, 0)], ROWS))
    assert hard_negatives.mine(alone, F.lit(True)).count() == 0
