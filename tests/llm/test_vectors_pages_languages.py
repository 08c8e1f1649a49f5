from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tests.llm.rows import documents
from zonestream.llm import byte_cnn, permutation_index, queries, url_filter, warc_bundles


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_nearest_vectors_are_mostly_the_true_ones(spark, data_root, scale):
    rows = spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet").orderBy("vec_id").collect()
    vectors = np.array([r.embedding for r in rows])
    found = queries.nearest_vectors(spark, f"{data_root}/{scale}").collect()
    hits = 0
    for query in range(0, len(rows), 20):
        scores = vectors @ vectors[query]
        true = sorted((i for i in range(len(rows)) if i != query), key=lambda i: (-scores[i], i))[:20]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21))
        np.testing.assert_allclose([r.score for r in mine], scores[[r.vec_id for r in mine]])
        hits += len({r.vec_id for r in mine} & set(true))
    assert hits >= 0.9 * len(rows)


def test_odd_vectors_take_no_part_and_ties_go_to_the_smaller_id(spark):
    odd = [None, [], [0.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0]]
    rows = [(i, [1.0, 0.0]) for i in range(60)] + [(100 + i, v) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = permutation_index.nearest(vectors, vectors.filter("vec_id in (3, 50, 100, 102, 103)"), k=5).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == {(q, i + 1, v) for q, ids in ((3, [0, 1, 2, 4, 5]), (50, range(5))) for i, v in enumerate(ids)}
    assert permutation_index.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["float", "double"])
def test_vectors_are_told_apart_once_and_keep_their_type(spark, kind):
    nan, inf = float("nan"), float("inf")
    odd = [[None, 0.0], [None], [0.0, -0.0], [nan, None], [-inf, 1.0], [0.0, nan]]
    rows = [[1.0, 0.0], [-1.0, 0.0], [-0.5, -1.0], [0.0, 2.0], [-0.0, 2.0]] + odd
    vectors = spark.createDataFrame(list(enumerate(rows)), f"vec_id long, embedding array<{kind}>")
    usable = permutation_index.usable(vectors)
    assert [r.vec_id for r in usable.collect()] == [0, 1, 2, 3, 4] and usable.schema["embedding"] == vectors.schema["embedding"]
    nearest = permutation_index.nearest(vectors, vectors, k=1)
    assert {(r.query_id, r.vec_id, r.score) for r in nearest.collect()} == {(0, 3, 0.0), (1, 2, 0.5), (2, 1, 0.5), (3, 4, 4.0), (4, 3, 4.0)}
    plan = nearest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1, "the copies of each vector are numbered before the search"


def test_a_shard_compares_the_best_agreeing_vectors():
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(300, 6)), 1)
    vectors[100:140] = vectors[7]
    vectors[200] *= 1e200
    pivots = vectors[:20] / np.linalg.norm(vectors[:20], axis=1, keepdims=True)
    shard = permutation_index.Shard(np.arange(300) * 2, vectors, pivots, 8)
    ranks = [{pivot: rank for rank, pivot in enumerate(order)} for order in permutation_index.nearness_order(vectors, pivots, 8)]
    for query in (7, 50, 200):
        agreement = [sum(8 - max(rank, mine[pivot]) for pivot, rank in ranks[query].items() if pivot in mine) for mine in ranks]
        order = np.array(list(ranks[query]))
        assert shard.agreement(order).tolist() == agreement
        chosen = np.argpartition(-np.array(agreement, dtype=np.int32), 90)[:91]
        scores = {2 * row: (vectors[row] * vectors[query]).sum() for row in chosen if row != query}
        ids, found = shard.search(2 * query, vectors[query], order, 10, 90)
        assert ids.tolist() == sorted(scores, key=lambda i: (-scores[i], i))[:10]
        assert found.tolist() == [scores[i] for i in ids]


def test_block_sizes_do_not_change_the_answer(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(90, 5)))], "vec_id long, embedding array<double>")
    whole = {tuple(r) for r in permutation_index.nearest(vectors, vectors, k=3).collect()}
    monkeypatch.setattr(permutation_index, "QUERY_BLOCK", 40)
    monkeypatch.setattr(permutation_index, "ORDERED_AT_ONCE", 7)
    assert {tuple(r) for r in permutation_index.nearest(vectors, vectors, k=3).collect()} == whole and len(whole) == 270


def test_pages_come_back_from_the_archive(spark, scratch):
    big = "<p>é</p>" * 300
    html = [big, "small", None, big, "small", big + "!", ""]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://a.b/{i}\n", h, 0) for i, h in enumerate(html)], "page_id long, url string, html string, more int")
    index = warc_bundles.write_bundles(pages, scratch, frame_bytes=4000)
    found = {r.page_id: r for r in warc_bundles.read_records(index, scratch).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {0: 3} | dict.fromkeys(range(1, 7))
    assert {i: bytes(r.payload) for i, r in found.items() if i} == {i: (h or "").encode() for i, h in enumerate(html) if i}
    one = warc_bundles.read_records(index.filter("page_id = 5"), scratch).collect()
    assert [hashlib.sha1(r.payload).hexdigest() for r in one] == [hashlib.sha1(html[5].encode()).hexdigest()]


def test_url_rules_and_learned_verdicts(spark):
    urls = [None, "", "no scheme", "HTTP://A.Example.ORG/es/1?x", "http://example.org/en/12", "http://org/x", "http://xorg/x", "http://b.com#/de/", "http://b.com/de/"]
    urls += [f"http://h{i}.com/{'de' if i % 2 else 'fr'}/{i}" for i in range(60)] + ["http://h.net/de/5", "http://h.net/fr/5"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge(pages, queries.URL_RULES).collect()}
    assert [found[i][:3] for i in range(5)] == [("", "", None)] * 3 + [("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1")]
    assert [found[i][2:] for i in (5, 8)] == [("org/", "allow"), ("com/de/", "block")]
    assert found[6][2] is None and found[7][:3] == ("b.com", "", None)
    assert [found[i][3] for i in (69, 70)] == ["block", "allow"]
    assert {r.verdict for r in url_filter.judge(pages.limit(3), queries.URL_RULES).collect()} == {"allow"}


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = queries.document_languages(spark, f"{data_root}/sf0.01").filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.filter("lang_pred <> 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    odd = byte_cnn.identify(documents(spark, [None, "", "12 .", "é"]), None).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
