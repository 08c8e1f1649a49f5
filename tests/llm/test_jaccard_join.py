from __future__ import annotations

import random
import re

import pytest

from tests.llm.rows import ODD_TEXTS, documents, prose
from zonestream.llm import jaccard_join
from zonestream.llm.components import connected


def grouped_by_hand(texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
        sets.append(grams)
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            both = len(x & sets[j])
            if both and 100 * both >= percent * (len(x) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def edited(text, edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_a_comparison_of_all_pairs(spark, width, percent):
    chain = [" ".join(f"w{i}" for i in range(a, a + 100)) for a in range(0, 60, 6)]
    line = prose(900, 30)
    texts = [edited(prose(i % 12, 60 + 10 * (i % 12)), i % 7, i) for i in range(120)]
    texts += chain + [line + " " + prose(700 + i, 12) for i in range(40)] + ["same words here"] * 4 + ["Same  words\nhere", "here"] + ODD_TEXTS
    found = jaccard_join.near_duplicates(documents(spark, texts), width, percent).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == grouped_by_hand(texts, width, percent)


@pytest.mark.parametrize("together", [jaccard_join._TOGETHER, 2])
def test_stored_documents_group_as_all_pairs_do(spark, data_root, monkeypatch, together):
    monkeypatch.setattr(jaccard_join, "_TOGETHER", together)
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").orderBy("doc_id")
    texts = [r.text for r in docs.collect()]
    found = jaccard_join.near_duplicates(docs, 4, 85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == grouped_by_hand(texts, 4, 85)


def test_only_ngrams_shared_by_sets_of_like_size_are_stored(spark):
    far = [("a", 1, 100, 0), ("a", 2, 50, 0), ("a", 2, 50, 0), ("a", 3, 20, 0)]
    near = [("b", 1, 100, 0), ("b", 1, 100, 0), ("b", 4, 85, 0), ("b", 3, 20, 0), ("c", 5, 30, 0), ("c", 6, 30, 0)]
    spread = [("d", 7, 10, 1)]
    posted = spark.createDataFrame(far + near + spread, "gram string, set_id long, n int, spread int")
    kept = {tuple(r) for r in jaccard_join._in_several(posted, 85).collect()}
    assert kept == {("b", 1, 100), ("b", 4, 85), ("c", 5, 30), ("c", 6, 30), ("d", 7, 10)}


def test_one_of_each_group_stays_with_all_columns(spark):
    docs = documents(spark, [prose(1, 50), prose(2, 50), prose(1, 50), None, None, ""])
    kept = jaccard_join.one_of_each(docs)
    assert set(kept.columns) == set(docs.columns)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4, 5]


def test_empty_table(spark):
    assert jaccard_join.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_long_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 30)] + [(50, 51), (51, 50), (7, 7)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 1 for i in range(1, 30)} | {50: 50, 51: 50}
