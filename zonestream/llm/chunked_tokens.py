"""Tokenizer output for long texts from remembered short chunks.

Texts repeat most of their words, and a byte-pair tokenizer never merges across a word
boundary, so a text's ids are the ids of its chunks end to end. Only chunks not seen
before by this process go through the tokenizer library.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CHUNKS_KEPT = 400_000
CHUNKS_JOINED = 256
#: Longer chunks, such as paragraphs without spaces, hardly recur and are not remembered.
CHUNK_CHARACTERS = 64
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")


class ChunkedTokenizer:
    """Ids of whole texts, without added special tokens, equal to the library's own.

    ``drops_spaces`` says that the tokenizer discards white space, so any space or line
    feed separates chunks; otherwise a chunk keeps the single space before it and wider
    white space stays inside a chunk. ``parts_marks`` says that it also parts a word from
    the mark after it, so that the two are chunks of their own.
    """

    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_spaces = not self._ids([" \n "])[0]
        spaced = [self._ids([f"a{mark}", f"a {mark}"]) for mark in ".,;:!?"]
        self.parts_marks = self.drops_spaces and all(close == apart for close, apart in spaced)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # what was known before; chunks still in use move back

    def _ids(self, chunks: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _joins(self, chunk: str) -> bool:
        """Whether the chunk may follow others in one text and still be a chunk there."""
        return self.drops_spaces or (chunk[:1] == " " and chunk[1:].strip() == chunk[1:] != "")

    def _ids_together(self, chunks: list[str]) -> dict[str, bytes]:
        """The ids of distinct chunks, many to a call: a call costs more than a short chunk in it."""
        alone = [chunk for chunk in chunks if not self._joins(chunk)]
        found = dict(zip(alone, self._ids(alone), strict=True)) if alone else {}
        joined, gap = [chunk for chunk in chunks if chunk not in found], " " if self.drops_spaces else ""
        lots = [joined[i : i + CHUNKS_JOINED] for i in range(0, len(joined), CHUNKS_JOINED)]
        for lot, encoded in zip(lots, self.tokenizer.encode_batch([gap.join(x) for x in lots], add_special_tokens=False), strict=True):
            ends = np.cumsum([len(chunk) + len(gap) for chunk in lot])
            owner = np.searchsorted(ends, [start for start, _ in encoded.offsets], side="right")
            bounds = 4 * np.searchsorted(owner, np.arange(len(lot) + 1))
            ids = np.array(encoded.ids, dtype="<u4").tobytes()
            found.update((chunk, ids[a:b]) for chunk, (a, b) in zip(lot, pairwise(bounds.tolist()), strict=True))
        return found

    def chunks(self, texts: pa.Array) -> pa.Array:
        """The chunks of each text, as lists."""
        if self.drops_spaces:
            if self.parts_marks:
                texts = pc.replace_substring_regex(texts, r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?])", r"\1 \2")
            return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        parts = [_INNER_SPACE.split(text) for text in texts.to_pylist()]
        return pa.array([[first, *[" " + x for x in rest]] for first, *rest in parts], pa.list_(pa.string()))

    def _remembered(self, chunks: list[str]) -> list[bytes]:
        """The ids of distinct chunks; only those not known yet are encoded."""
        if len(self.known) > CHUNKS_KEPT:
            self.older, self.known = self.known, {}
        missing = [chunk for chunk in chunks if chunk not in self.known]
        self.known.update((chunk, self.older[chunk]) for chunk in missing if chunk in self.older)
        long = {}
        for chunk, ids in self._ids_together([chunk for chunk in missing if chunk not in self.older]).items():
            (self.known if len(chunk) <= CHUNK_CHARACTERS else long)[chunk] = ids
        return [long[chunk] if chunk in long else self.known[chunk] for chunk in chunks]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and each text's offsets in them. A null text is empty."""
        chunks = self.chunks(pc.fill_null(texts, ""))
        distinct = chunks.flatten().dictionary_encode()
        known, place = self._remembered(distinct.dictionary.to_numpy(zero_copy_only=False).tolist()), distinct.indices.to_numpy()
        lengths = np.array([len(ids) // 4 for ids in known], np.int64)
        sizes, first = lengths[place], (np.cumsum(lengths) - lengths)[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.frombuffer(b"".join(known), "<u4")[np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)]
        counts = pc.list_value_length(chunks).to_numpy(zero_copy_only=False)
        return ids, ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]


def read_tokenizer(path: str) -> bytes:
    """The tokenizer's file, to be sent to every task: executors may not see the path."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def tokenizer_for(content: bytes) -> ChunkedTokenizer:
    """One tokenizer per process and file.

    Spark already runs a process per core. Threads of the library's own would only contend
    for the same cores, and cost more than they give on short chunks.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChunkedTokenizer(content)
