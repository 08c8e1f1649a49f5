"""Small document tables for tests; every text in them is made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "so", "ti", "vu", "zé"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


#: Made-up texts that once broke text code: null, empty, blanks, symbols, odd white space, a very long word.
ODD_TEXTS = [None, "", " ", "\n\t \x0b", "...", "a", "A a a  a\x1ca", "İstanbul ΣΑΣ 東京　は", "x" * 5000, "<|endoftext|> a <|endoftext|>", "é ́ !\n\n  b \r\n"]


def documents(spark, texts):
    """A documents table with ids in order and one column more than usual."""
    rows = [(i, t, "en", "web", None if t is None else len(t), 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS + ", score int").repartition(3)
