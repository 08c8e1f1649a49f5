from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, prose
from zonestream.llm import decontamination, repeated_passages
from zonestream.llm import texts as text_arrays


def removed_by_hand(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        hit = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                hit[i : i + length] = b"\1" * length
        out.append((len(d), sum(hit), len(re.findall(b"\1+", bytes(hit))), bytes(b for b, h in zip(d, hit) if not h)))
    return out


def check_removed(docs, texts, length):
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.remove_repeated(docs, length).collect()}
    assert [found[i] for i in sorted(found)] == removed_by_hand(texts, length)


def test_removes_what_a_count_of_all_windows_says(spark):
    shared = [prose(s, 40) for s in range(3)]
    texts = [prose(100 + i, 30) + shared[i % 3][i : i + 90 + 5 * i] + prose(200 + i, 30) for i in range(24)]
    texts += [prose(1, 80)] * 3 + ["ab" * 200, "é" * 150, "abc" * 20, "z" * 60, "z" * 61] + ODD_TEXTS
    check_removed(documents(spark, texts), texts, 60)


def test_stored_documents_lose_exactly_their_repeated_passages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    check_removed(docs, texts, repeated_passages.LENGTH)


def test_nothing_is_removed_from_an_empty_table_or_single_texts(spark):
    assert repeated_passages.remove_repeated(documents(spark, []), 60).count() == 0
    check_removed(documents(spark, [prose(1, 50), None]), [prose(1, 50), None], 60)


def test_a_large_batch_is_cut_in_pieces_and_unused_memory_given_back(monkeypatch):
    class Pool:
        released = 0

        def release_unused(self):
            self.released += 1

    pool, text = Pool(), "a" * (text_arrays.SLICE_BYTES // 2)
    monkeypatch.setattr(text_arrays.pa, "default_memory_pool", lambda: pool)
    spans = pa.array([[{"start": 0, "end": len(text) - 1}], None, [], None], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
    batch = pa.record_batch([pa.array(range(4)), pa.array([text, text, text, None]), spans], ["doc_id", "text", "spans"])
    pieces = list(repeated_passages._remover(as_text=True)(iter([batch])))
    assert [p.num_rows for p in pieces] == [2, 2] and pool.released == 2
    assert [t for p in pieces for t in p.column("kept").to_pylist()] == ["a", text, text, ""]


@pytest.mark.parametrize("letters", [2, 5])
def test_the_corpus_loses_a_repeated_passage_of_51_words(spark, letters):
    passage = " ".join(prose(5, 400).replace(" ", "").replace("é", "e")[i * letters : (i + 1) * letters] for i in range(51))
    around = [prose(20 + i, 60) for i in range(4)]
    docs = documents(spark, [f"{around[0]} 1 {passage} 2 {around[1]}", f"{around[2]} 3 {passage} 4 {around[3]}"])
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert kept == {0: f"{around[0]} 12 {around[1]}", 1: f"{around[2]} 34 {around[3]}"}


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def hits_by_hand(text, items, window=10):
    where = defaultdict(set)
    for item_id, item in items:
        words = WORD.findall(lowered(item))
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            where[tuple(words[i : i + n])].add(item_id)
    words, hit, found = WORD.findall(lowered(text)), set(), set()
    for n in {len(w) for w in where}:
        for i in range(len(words) - n + 1):
            if ids := where.get(tuple(words[i : i + n])):
                hit.update(range(i, i + n))
                found |= ids
    return len(words), len(hit), sorted(found - {None})


def check_scan(docs, items):
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.scan(docs, items).collect()}
    tests = [(r.item_id, r.text) for r in items.collect()]
    for row in docs.collect():
        assert found[row.doc_id] == hits_by_hand(row.text, tests), row.doc_id
    return found


def test_hits_equal_a_search_for_every_window(spark):
    items = [(i, prose(i, 14 + i)) for i in range(6)] + [(7, "one TWO three"), (8, "three"), (9, None), (10, "..."), (11, prose(0, 14)), (12, "ba ba ba ba ba ba ba ba ba ba ba ba")]
    texts = [prose(50, 20) + " - " + prose(i, 12).replace("a", "A") + ", " + prose(60 + i, 9) for i in range(6)]
    texts += ["One, two; three four", "two three", "ba " * 25, " ".join(prose(3, 17).split()[5:14])] + ODD_TEXTS
    table = spark.createDataFrame(items, "item_id long, text string")
    found = check_scan(documents(spark, texts), table)
    assert found[0][1] == 12


def test_stored_documents_against_stored_items(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = check_scan(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert any(n_hit for _, n_hit, _ in found.values())


def test_cut_leaves_the_rest_of_the_text_and_other_columns(spark):
    passage, before, after = prose(1, 12), prose(8, 30), prose(9, 30)
    texts = [f"{before}\n«{passage}»! {after}", passage, before, None, ""]
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = documents(spark, texts)
    cleaned = decontamination.remove_items(docs, items)
    assert cleaned.schema == docs.schema
    kept = {r.doc_id: r.text for r in cleaned.collect()}
    assert kept.keys() == {0, 2, 3, 4}
    assert kept[2] == before and kept[3] is None and kept[4] == ""
    assert passage not in kept[0] and kept[0].startswith(before) and kept[0].endswith(after)


def test_items_without_an_id_are_found_and_cut_but_not_listed(spark):
    passage, other = prose(1, 12), prose(2, 12)
    items = spark.createDataFrame([(None, passage), (4, other), (None, other)], "item_id long, text string")
    docs = documents(spark, [f"{prose(8, 30)} {passage}", f"{prose(9, 30)} {other}"])
    found = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.scan(docs, items).collect()}
    assert found == {0: (12, []), 1: (12, [4])}
    assert {r.text for r in decontamination.remove_items(docs, items).collect()} == {prose(8, 30) + " ", prose(9, 30) + " "}


def test_no_items(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.scan(documents(spark, ["a b", None]), none).filter("n_hit > 0").count() == 0


def test_items_in_many_parts_give_what_one_automaton_gives(spark, monkeypatch):
    items = [(i, prose(i, 14 + 9 * i)) for i in range(8)] + [(None, prose(20, 30)), (9, "three"), (10, prose(1, 23))]
    table = spark.createDataFrame(items, "item_id long, text string")
    inner = prose(7, 77).split()
    texts = [f"{prose(50, 20)} {prose(i, 14 + 9 * i)} {prose(60 + i, 90)}" for i in range(8)]
    texts += [" ".join(inner[20:50]) + " " + prose(3, 41) + " " + prose(70, 99), "one two three", prose(20, 30) + " " + prose(71, 60), None, ""]
    docs = documents(spark, texts)
    cleaned = {r.doc_id: r.text for r in decontamination.remove_items(docs, table).collect()}
    monkeypatch.setattr(decontamination, "PART_BYTES", 900)
    assert decontamination.item_parts(table)[0] > 2
    check_scan(docs, table)
    parts = decontamination.remove_items(docs, table)
    assert parts.schema == docs.schema and {r.doc_id: r.text for r in parts.collect()} == cleaned
