from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.rows import ODD_TEXTS, documents, prose
from zonestream.llm import queries, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs: list[tuple[int, str]], items: list[tuple[str, str]]) -> set[tuple]:
    """All documents scored for all items, the best 10 of each."""
    counts = {i: Counter(terms(text)) for i, text in docs}
    counts = {i: c for i, c in counts.items() if c}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    found = set()
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in set(terms(text)) if df[t]}
        scores = {}
        for i, c in counts.items():
            m = 10 + 90 * sum(c.values()) * n // total
            scores[i] = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if t in c)
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:10]
        found |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    return found


def test_stored_items_find_what_a_full_scan_finds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert {tuple(r) for r in queries.documents_by_relevance(spark, folder).collect()} == ranked(docs, items)


@pytest.mark.parametrize("shard_bytes, block_terms, cells", [(1 << 24, 1 << 18, 1 << 16), (3000, 5, 8)])
def test_ties_odd_texts_and_long_items(spark, scratch, monkeypatch, shard_bytes, block_terms, cells):
    monkeypatch.setattr(ranked_search, "CELLS_AT_ONCE", cells)
    texts = [*ODD_TEXTS, *["ba ke lo"] * 40, *[prose(i, 5 + i) for i in range(60)], prose(99, 5000)]
    asked = [("a", "Ba, KE; lo!"), ("b", None), ("c", "nothing-like-it"), ("d", prose(99, 5000)), ("e", "東京　は a"), (None, "mi"), ("a", "Ba, KE; lo!")]
    items = spark.createDataFrame([(*item, 1) for item in asked], "item_id string, text string, score int")
    ranked_search.build_index(documents(spark, texts), f"{scratch}/index", shard_bytes)
    found = ranked_search.search(spark, f"{scratch}/index", items, scratch, block_terms=block_terms).collect()
    assert {tuple(r) for r in found} == ranked(list(enumerate(texts)), asked) and len(found) == len(set(found))


def test_empty_tables(spark, scratch):
    docs, items = documents(spark, ["a b"]), spark.createDataFrame([("x", "a")], "item_id string, text string")
    for name, some, asked in (("docs", docs.limit(0), items), ("items", docs, items.limit(0)), ("blank", documents(spark, ["", None]), items)):
        ranked_search.build_index(some, f"{scratch}/{name}/index")
        assert ranked_search.search(spark, f"{scratch}/{name}/index", asked, f"{scratch}/{name}").count() == 0


def test_shards_are_written_and_read_one_at_a_time(spark, scratch):
    texts = [f"{word} " * 400_000 for word in ("ba", "ke", "lo")]
    ranked_search.build_index(documents(spark, texts).coalesce(1), f"{scratch}/index", 1000)
    (file,) = (pq.ParquetFile(path).metadata for path in Path(scratch, "index").glob("*.parquet"))
    groups = [file.row_group(i) for i in range(file.num_row_groups)]
    assert [group.num_rows for group in groups] == [1, 1, 1]
    assert not any(group.column(i).is_stats_set for group in groups for i in range(group.num_columns))


def test_treap_survives_storage():
    rng = np.random.default_rng(3)
    cells = np.unique(rng.integers(0, 200, (500, 2)), axis=0)
    treap = ranked_search.Treap.build(cells[:, 0], cells[:, 1], rng.integers(1, 1_000_000, len(cells)))
    again = ranked_search.Treap.restored(*treap.stored())
    assert (treap.maxima == again.maxima).all() and (treap.first == again.first).all()
