from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, prose
from zonestream.llm import quality_cascade

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(3)}
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), sum(n - 1 for n in lines.values()), len(repeated)


def test_measures_equal_a_plain_count(spark):
    texts = [*ODD_TEXTS, "a b c a b c a b", "a a a a", "x\nx \nx\n\n \n", "# & |a", prose(1, 400) + "\n" + prose(2, 30) + " " + prose(1, 90)]
    texts += [" ".join(str((i * i) % 7) for i in range(n)) for n in range(2, 40)] + ["w " * 30_000]
    found = {r.doc_id: tuple(r[c] for c in COUNTS) for r in quality_cascade.measure(documents(spark, texts)).collect()}
    assert found == {i: counted(text) for i, text in enumerate(texts)}


def test_verdicts_do_not_depend_on_the_order_of_rules(spark):
    texts = [prose(i, 80) for i in range(30)] + [prose(i, 80).replace(" ", " ### ") for i in range(10)] + ["short", None, "A\n" * 60, "x" * 900]
    docs = documents(spark, texts)
    measured = quality_cascade.measure(docs.union(docs.limit(1)))
    names = list(quality_cascade.RULES)
    first, last = [measured.filter(quality_cascade.passes(quality_cascade.RULES, order)) for order in (names, names[::-1])]
    assert first.exceptAll(last).isEmpty() and last.exceptAll(first).isEmpty()
    verdicts = {r.doc_id: (r.base_failed, r.kept) for r in quality_cascade.judge(docs, "n_words < 5").collect()}
    assert [verdicts[i] for i in range(30)] == [(False, True)] * 30
    assert [verdicts[i] for i in range(30, 40)] == [(False, False)] * 10
    assert [verdicts[i] for i in range(40, 44)] == [(True, False), (True, False), (False, False), (True, False)]


def test_rules_that_reject_most_for_their_time_come_first(spark):
    # Both of the first two rules reject half of the rows, one of them slowly; the third rejects none.
    slow = "id % 2 = 1 and aggregate(sequence(1, 5000), 0L, (total, x) -> total + x) > 0"
    rules = {"slow": slow, "never": "id < 0", "quick": "id % 2 = 0"}
    assert quality_cascade.cascade_order(spark.range(4000), rules) == ["quick", "slow", "never"]


def test_no_rows_and_the_plan_has_no_python(spark):
    docs = spark.range(1).selectExpr("id as doc_id", "'a' as text")
    assert quality_cascade.judge(docs.limit(0)).count() == 0
    plan = quality_cascade.judge(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_null_conditions_do_not_reject(spark):
    kept = quality_cascade.judge(documents(spark, ["a b"]), first="null", rules={"none": "null > 1"}).select("base_failed", "kept")
    assert [tuple(r) for r in kept.collect()] == [(False, True)]
    assert kept.filter(F.col("kept")).count() == 1
