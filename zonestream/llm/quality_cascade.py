"""Quality rules as a short-circuit cascade.

A document is kept if no rule rejects it, so a rule only has to look at what the rules
before it let through. Rules that reject much for little time should therefore come first.
Both are estimated on a sample: the time of each rule, and which rules reject which rows.
The order changes the cost of a run, never its result.

Everything here is built from Spark's own column expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 2000
SYMBOLS = "[#*$%&|<>]+"
WINDOW = 3

#: What rejects a document, over its ``text``, ``n_words``, ``n_lines`` and the other measures.
RULES = {
    "many_symbols": "n_symbols > 0.1 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": "n_dup_lines > 0.5 * n_lines",
    "few_letters": r"char_length(regexp_replace(text, '\\P{L}+', '')) < 0.5 * word_chars",
    "shouting": r"char_length(regexp_replace(text, '\\P{Lu}+', '')) > 0.5 * word_chars",
    "broken_off_lines": r"regexp_count(text, '(?:\\.\\.\\.|…)\\r?(?:\\n|\\z)') > 0.3 * n_lines",
    "bullet_lines": r"regexp_count(text, '(?m)^[ \\t]*+[-*•‣]') > 0.9 * n_lines",
    "filler_text": "contains(lower(text), 'lorem ipsum')",
}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside the runs of ``WINDOW`` words that occur twice or more."""
    first_places = F.sequence(F.lit(0), F.size(words) - WINDOW)
    runs = F.transform(first_places, lambda i: F.struct(F.xxhash64(*[words[i + j] for j in range(WINDOW)]).alias("run"), i.alias("place")))

    def covered(ordered: Column) -> Column:
        same = lambda x, i: x["run"].eqNullSafe(F.get(ordered, i)["run"])
        again = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(*[x["place"] + j for j in range(WINDOW)])))))

    return F.when(F.size(words) > WINDOW, _bound(F.sort_array(runs), covered)).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and the counts that rules use, for every row of ``doc_id, text``.

    A null text counts as empty and has no words. ``n_words`` counts runs of characters
    other than white space and ``word_chars`` their characters; ``n_dup_lines`` are lines
    with a word that equal an earlier line, ``n_repeat_words`` the words in three-word runs
    that the text holds more than once (compared by 64-bit hashes).
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", r"\s+"), "")
    lines = F.split("text", "\n")
    full_lines = F.filter(lines, lambda line: line.rlike(r"\S"))
    parts = texts.select("doc_id", "text", words.alias("words"), full_lines.alias("full_lines"), F.size(lines).alias("n_lines"))
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.char_length("text") - F.char_length(F.regexp_replace("text", SYMBOLS, "")),
        "n_dup_lines": F.size("full_lines") - F.size(F.array_distinct("full_lines")),
        "n_repeat_words": _repeated_words(F.col("words")),
        "n_lines": F.col("n_lines"),
    }
    # A one-row generator: a filter on a measure stays above it and does not measure again.
    return parts.select("doc_id", "text", F.inline(F.array(F.struct(*[value.cast("long").alias(name) for name, value in measures.items()]))))


def _rejects(rule: str) -> Column:
    return F.coalesce(F.expr(rule), F.lit(False))


def _seconds(rows: DataFrame, test: Column) -> float:
    """Time to apply the test to stored rows, the better of two runs."""
    taken = []
    for _ in range(2):
        start = time.perf_counter()
        rows.agg(F.count_if(test)).collect()
        taken.append(time.perf_counter() - start)
    return min(taken)


def cascade_order(sample: DataFrame, rules: Mapping[str, str], first: str = "false") -> list[str]:
    """Names of the rules, each with the most rejections for its time among the rows
    that ``first`` and the rules before it let through."""
    stored = sample.persist()
    try:
        rows = stored.filter(~_rejects(first))
        patterns = rows.groupBy(*[_rejects(rule).alias(name) for name, rule in rules.items()]).count().collect()
        idle = _seconds(rows, F.lit(False))
        cost = {name: max(_seconds(rows, _rejects(rule)) - idle, 1e-4) for name, rule in rules.items()}
    finally:
        stored.unpersist()
    order: list[str] = []
    while len(order) < len(rules):
        left = [row for row in patterns if not any(row[name] for name in order)]
        worth = {name: sum(row["count"] for row in left if row[name]) / cost[name] for name in rules if name not in order}
        order.append(max(worth, key=lambda name: (worth[name], -cost[name])))
    return order


def passes(rules: Mapping[str, str], order: list[str]) -> Column:
    """True where no rule rejects; a rule runs only where those before it did not reject."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(_rejects(rules[name]), False).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, first: str = "false", rules: Mapping[str, str] = RULES, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The measures of every document of ``doc_id, text``, whether ``first`` rejects it
    (``base_failed``) and whether it is ``kept``: neither ``first`` nor a rule rejects it.

    ``first`` and the rules are SQL conditions over the columns of :func:`measure`; one
    that is null does not reject. The order of the rules is chosen on about ``sample``
    documents. Repeated rows stay, each with its own result.
    """
    share = min(1.0, sample / max(docs.count(), 1))
    order = cascade_order(measure(docs.sample(share, seed=1)), rules, first)
    judged = measure(docs).withColumn("base_failed", _rejects(first))
    return judged.withColumn("kept", ~F.col("base_failed") & passes(rules, order)).drop("text")
