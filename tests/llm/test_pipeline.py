"""The whole pipeline on a small documents table; every text is made up."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from tests.llm.rows import documents, prose


def test_sequences_can_be_built_from_the_result(spark, scratch):
    copied, passage, item = prose(900, 120), prose(901, 60), prose(902, 30)
    texts = [prose(i, 150) for i in range(20)] + [copied, copied, copied + " end", None, "", "12 34"]
    texts += [f"{prose(30, 80)} {passage} {prose(31, 70)}", f"{prose(32, 90)} {passage}", f"{prose(33, 100)} {item} {prose(34, 90)}"]
    table = documents(spark, texts)
    table.union(table.filter("doc_id = 3")).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in rows} == {*range(21), 26, 27, 28}
    assert len({(r.doc_id, r.piece) for r in rows}) == len(rows)
    sequences = defaultdict(dict)
    for r in rows:
        assert len(r.ids) == r.length
        sequences[r.sequence_id][r.offset] = r.ids
    for pieces in sequences.values():
        at = 0
        for offset in sorted(pieces):
            assert offset == at
            at += len(pieces[offset])
        assert at <= 4096
    size = {r.doc_id: r.length for r in rows}
    assert size[27] < 0.8 * size[3] and size[28] < 1.5 * size[3]
