"""Byte-pair encoding and decoding with a given vocabulary.

A word begins as a doubly linked list of its bytes. A priority queue holds the
ranks of all possible merges; the best one joins two neighbours and queues
their new neighbours, and entries whose symbols are gone are skipped. Decoding
concatenates the vocabulary's byte strings.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import documents, text_slices
from emporia.llm.tokens import SPLIT_PATTERN, byte_letters, default_tokenizer, encode_column, read_vocabulary

#: Words that a worker remembers with their ids; beyond that it starts over, so memory stays bounded.
REMEMBERED_WORDS = 500_000


class BytePairCoder:
    """Encodes texts to ids of a tokenizer file, and ids back to bytes."""

    def __init__(self, path: str):
        vocabulary, merges, self.special = read_vocabulary(path)
        letters = byte_letters()
        as_id = lambda symbol: vocabulary[bytes(letters[c] for c in symbol)]
        self.merges = {(as_id(a), as_id(b)): (rank, as_id(a + b)) for rank, (a, b) in enumerate(merges)}
        self.single = [vocabulary[bytes([b])] for b in range(256)]
        self.strings = {i: s for s, i in vocabulary.items()} | {i: s.encode() for s, i in self.special.items()}
        self.words = regex.compile(SPLIT_PATTERN)
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.known: dict[str, list[int]] = {}

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        symbols = [self.single[b] for b in word]
        n, merges = len(symbols), self.merges
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        queue = [(*found, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)) if (found := merges.get((a, b)))]
        # Entries hold rank, merged id, place and both symbols; an equal rank goes to the leftmost place, as the merged id is the same.
        heapify(queue)
        while queue:
            _, merged, i, a, b = heappop(queue)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue
            symbols[i], symbols[j] = merged, -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((merged, symbols[k])):
                    heappush(queue, (*found, i, merged, symbols[k]))
            h = before[i]
            if h >= 0 and (found := merges.get((symbols[h], merged))):
                heappush(queue, (*found, h, symbols[h], merged))
        return [s for s in symbols if s >= 0]

    def word(self, word: str) -> list[int]:
        ids = self.known.get(word)
        if ids is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            ids = self.known[word] = self.merge(word.encode())
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; special tokens in it keep their own ids."""
        out, at = [], 0
        for m in self.specials.finditer(text) if self.specials else ():
            out += [i for w in self.words.findall(text, at, m.start()) for i in self.word(w)] if m.start() > at else []
            out.append(self.special[m[0]])
            at = m.end()
        rest = text[at:] if at else text
        return out + [i for w in self.words.findall(rest) for i in self.word(w)]

    def units(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [self.encode(" " + u) for u in units.to_pylist()]
        return np.fromiter((i for f in found for i in f), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column of texts, and how many each text has."""
        return encode_column(texts, self.units, self.encode)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


_coders: dict[str, BytePairCoder] = {}


def coder(path: str) -> BytePairCoder:
    """The coder for a tokenizer file; each worker process builds it once."""
    if path not in _coders:
        _coders[path] = BytePairCoder(path)
    return _coders[path]


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode every row's text and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (digest of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (digest of
    the decoded text in UTF-8). A null text counts as empty.
    """
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(path)
        for part in text_slices(batches):
            ids, counts = own.encode_all(part["text"])
            digests, texts, at = [], [], 0
            for n in counts.tolist():
                some = ids[at:at + n]
                at += n
                digests.append(hashlib.sha256(some.astype("<u4").tobytes()).hexdigest())
                texts.append(hashlib.sha256(own.decode(some.tolist()).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counts), pa.array(digests), pa.array(texts)],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded and decoded."""
    return encode_and_decode(documents(spark, data_dir))
