from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents, prose
from zonestream.llm import chunked_tokens, context_mixing, packing, token_counts

TEXTS = [prose(i, 5 + 40 * i) for i in range(30)] + [prose(3, 9000), prose(3, 125), "a  b \n c\t d\n\n\ne  "] + ODD_TEXTS


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name):
    tokenizer = Tokenizer.from_file(path(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_counts_equal_the_library_and_a_second_run_encodes_nothing(spark, scratch, monkeypatch):
    docs, cache = documents(spark, TEXTS), f"{scratch}/cache"
    for _ in range(2):
        found = token_counts.count_tokens(docs, path("byte_bpe_50k.json"), cache).orderBy("doc_id").collect()
        assert [r.n_tokens for r in found] == [len(x) for x in library_ids("byte_bpe_50k.json")]
        assert [r.n_bytes for r in found] == [len((t or "").encode()) for t in TEXTS]
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_many_new_words_go_to_the_library_in_one_piece(name):
    class Counting:
        """The library's tokenizer, counting the strings it is given."""

        def __init__(self, inner):
            self.inner, self.given = inner, 0

        def __getattr__(self, method):
            def call(texts, **options):
                self.given += len(texts)
                return getattr(self.inner, method)(texts, **options)

            return call

    tokenizer = chunked_tokens.ChunkedTokenizer(chunked_tokens.read_tokenizer(path(name)))
    tokenizer.tokenizer = counting = Counting(tokenizer.tokenizer)
    texts = [*TEXTS, "so \u4e2d, \u0130, caf\u00e9. it's <|endoftext|>, we'll...", *[" ".join(f"w{i}x{j}." for j in range(100)) for i in range(40)]]
    ids, bounds = tokenizer.encode(pa.array(texts))
    expected = [counting.inner.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == expected
    assert counting.given < 4000 / 10


@pytest.mark.parametrize("capacity", [64, 4096])
def test_every_token_is_packed_once_without_gaps(spark, capacity):
    pieces = packing.cut_documents(documents(spark, TEXTS), path("word_bpe_49k.json"), 1, capacity)
    rows = packing.pack(pieces, len(TEXTS), capacity).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, ids in enumerate(library_ids("word_bpe_49k.json")):
        ids = np.array([*ids, 1], "<u4")
        expected = [(i, at, len(x := ids[at : at + capacity]), zlib.crc32(x.tobytes())) for i, at in enumerate(range(0, len(ids), capacity))]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in sorted(by_doc[doc_id], key=lambda r: r.piece)] == expected
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(by_sequence) <= 1.05 * sum(r.length for r in rows) / capacity + 1


def test_best_fit_takes_the_tightest_open_bin():
    lengths = np.sort(np.random.default_rng(1).integers(1, 101, 500))[::-1]
    bins, offsets = packing.best_fit_decreasing(lengths, 100)
    room: list[int] = []
    for length, bin_id, offset in zip(lengths.tolist(), bins.tolist(), offsets.tolist(), strict=True):
        fits = [r for r in room if r >= length]
        if not fits:
            assert bin_id == len(room)
            room.append(100)
        assert room[bin_id] == (min(fits) if fits else 100) and offset == 100 - room[bin_id]
        room[bin_id] -= length


def test_base_scores_are_exact_and_unseen_texts_cost_less_than_their_letters_alone(spark, scratch):
    texts = [prose(i, 60) for i in range(300)] + [None, "", "x" * 3000]
    docs = documents(spark, texts)
    training = docs.filter("doc_id % 5 <> 0")
    found = {r.doc_id: r for r in context_mixing.score_texts(docs, training, f"{scratch}/scores").collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in [*(t or "").split(), "\n"])
    size = np.log10(counts.total() + len(counts) + 1)
    for i, text in enumerate(texts):
        words = [*(text or "").split(), "\n"]
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), counts.total())
        assert row.base_score == pytest.approx(sum(np.log10(counts[w] + 1) - size for w in words))
        assert row.score < 0
    unseen = [texts[i].encode() for i in range(0, 300, 5)]
    letters = Counter(b"".join(unseen))
    alone = sum(n * np.log10(n / letters.total()) for n in letters.values())
    assert sum(found[i].score for i in range(0, 300, 5)) > 0.8 * alone


def plain_contexts(text, code):
    """For every bit of a text and its end: the three contexts by their own bytes, and the bit."""
    data = (text or "").encode().lower() + b"\0"
    word = 0
    for i, byte in enumerate(data):
        bits = code.bit[code.start[byte] : code.start[byte] + code.length[byte]].tolist()
        for j, bit in enumerate(bits):
            yield [(k, data[start:i], tuple(bits[:j])) for k, start in enumerate((max(i - 2, 0), max(i - 4, 0), word))], bit
        if byte in b" \t\n\r\x0b\x0c":
            word = i + 1


def plain_score(text, counts, code):
    """The mixing model over a dictionary of context counts, one bit at a time."""
    weights, total = np.array(context_mixing.START_WEIGHTS), 0.0
    for contexts, bit in plain_contexts(text, code):
        seen = [np.array([counts[c, 0], counts[c, 1]]) + 0.1 for c in contexts]
        x = np.array([np.clip(np.rint(16 * np.log(ones / zeros)), -127, 127) for zeros, ones in seen]) / 16 * (1 if bit else -1)
        gate = np.searchsorted(context_mixing._SEEN, seen[-1].sum())
        right = 1 / (1 + np.exp(-np.clip(weights[gate] @ x, -12, 12)))
        weights[gate] += context_mixing._RATE * (1 - right) * x
        total += np.log10(right)
    return total


def test_scores_equal_a_plain_model_over_all_contexts(spark, scratch, monkeypatch):
    monkeypatch.setattr(context_mixing, "_SLICE_BYTES", 1000)  # so that texts span several slices
    texts = [prose(i, 3 + 5 * i) for i in range(24)] + [prose(1, 8), None, "", " \n", "É" * 700, "q"]
    docs = documents(spark, texts)
    code = context_mixing.code_for(docs.filter("doc_id % 4 <> 1"))
    counts = Counter((c, bit) for i, t in enumerate(texts) if i % 4 != 1 for contexts, bit in plain_contexts(t, code) for c in contexts)
    found = context_mixing.score_texts(docs, docs.filter("doc_id % 4 <> 1"), f"{scratch}/scores").collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        assert r.score == pytest.approx(plain_score(texts[r.doc_id], counts, code), rel=1e-3), texts[r.doc_id]


def test_without_training_texts_every_bit_costs_the_same(spark, scratch):
    docs = documents(spark, ["ab", None])
    found = {r.doc_id: r for r in context_mixing.score_texts(docs, docs.limit(0), f"{scratch}/scores").collect()}
    assert found[0].score == pytest.approx(24 * np.log10(0.5)) and found[1].score == pytest.approx(8 * np.log10(0.5))
    assert context_mixing.score_texts(docs.limit(0), docs, f"{scratch}/none").count() == 0


def made_up_odds(texts, code):
    """Odds that depend on nothing but the pair and the bit's place in the code word."""
    numbers, rows = np.random.default_rng(2).integers(-60, 60, 1 << 20).astype(np.int8), []
    for _, pairs in context_mixing._steps(context_mixing._closed(texts)[0], code):
        length = code.length[code.byte[pairs & 255]]
        place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        rows.append(numbers[(np.repeat(pairs, length) * 31 + place) % len(numbers)])
    return context_mixing.Odds(rows, rows[-1] % len(context_mixing.START_WEIGHTS))


def test_a_text_scores_the_same_after_any_other():
    code = context_mixing.prefix_code(np.arange(256))

    def score(*texts):
        texts = pa.array(texts)
        return context_mixing.log10_probability(texts, made_up_odds(texts, code), code)

    alone = score(prose(1, 60))[0]
    for other in (prose(2, 40), "x", "", None, "é\n", "abc\x00"):
        assert score(other, prose(1, 60))[1] == pytest.approx(alone, rel=1e-6)
        assert score(prose(1, 60), other)[0] == pytest.approx(alone, rel=1e-6)


def test_texts_in_lots_of_any_size_score_the_same(spark):
    docs = documents(spark, [prose(i, 20 + i) for i in range(40)])
    code = context_mixing.code_for(docs)
    contexts, found = context_mixing.learn_contexts(docs, code), []
    for size in (1 << 23, 500):
        lots = context_mixing.in_lots(docs, size)
        answered = context_mixing.answers(lots, contexts, code)
        model = spark.sparkContext.broadcast((code, np.zeros(1, np.int64), np.zeros(1)))
        scored = lots.groupBy("lot").cogroup(answered.groupBy("lot")).applyInArrow(context_mixing._scorer(model), context_mixing.SCORED)
        found.append({r.doc_id: r.score for r in scored.collect()})
    whole, small = found
    assert len(whole) == 40
    assert whole == pytest.approx(small, rel=1e-6)


def test_every_context_is_kept_with_its_counts(spark):
    letters = np.random.default_rng(1).integers(97, 123, (60_000, 10), np.uint8)
    letters[:, -1] = 32
    texts = [x.tobytes().decode() for x in np.split(letters, 30)]
    code = context_mixing.prefix_code(np.arange(256))
    rows = context_mixing.learn_contexts(documents(spark, texts), code).orderBy("context", "block").collect()
    data = np.frombuffer("\0".join([*texts, ""]).encode(), np.uint8)
    for k, steps in enumerate(context_mixing._steps(data, code)):
        blocks = [context_mixing._unpacked(r.block, pa.scalar(bytes(r.pairs))) for r in rows if r.context == k]
        pairs, counts = (np.concatenate(x) for x in zip(*blocks, strict=True))
        assert np.array_equal(pairs, steps.pairs) and np.array_equal(counts, np.bincount(steps.of_byte))
        assert len(set(zip((pairs >> 8).tolist(), code.byte[pairs & 255].tolist(), strict=True))) == len(pairs)


def test_the_byte_code_counts_every_byte_of_every_text(spark):
    texts = ["a" * 5000 + "q" * 90_000, None, "B"]
    code = context_mixing.code_for(documents(spark, texts))
    assert code.length[ord("q")] == 1
    expected = context_mixing.prefix_code(np.bincount(np.frombuffer(("".join(t or "" for t in texts).lower() + "\0" * 3).encode(), np.uint8), minlength=256))
    assert all(np.array_equal(a, b) for a, b in zip(code, expected, strict=True))
