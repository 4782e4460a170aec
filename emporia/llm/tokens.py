"""Token ids of whole texts under a byte-level BPE vocabulary, encoded a column at a time.

The split pattern of these vocabularies never lets a token reach from a
character that isn't white space over a following space, so a text falls into
independent units, each a word with the space before it. A batch encodes each
distinct unit once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emporia.llm.common import ranges

#: The split pattern of byte-level BPE vocabularies of this family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space that begins a unit: what follows isn't white space. Python counts U+001C to U+001F as white space, the split pattern doesn't.
UNIT_START = re.compile(r" (?=[\S\x1c-\x1f])")
#: A space before more white space or at the end, in the syntax of Arrow's expressions.
LOOSE_SPACE = r" (?:[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|\z)"

#: White space of so many characters is encoded apart: the split pattern keeps a state for each of them.
LONG_SPACE = 50_000
LONG_RUN = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_SPACE},}}")


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable Latin-1 characters for themselves, letters from U+0100 on for the rest."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], list[tuple[str, str]], dict[str, int]]:
    """Byte strings with their ids, merges in order of rank, and special tokens of a tokenizer file."""
    with open(path, encoding="utf-8") as f:
        parsed = json.load(f)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    vocabulary = {bytes(letters[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parsed["model"]["merges"]]
    return vocabulary, merges, special


#: Distinct units, each after a space, to all their ids and how many each has.
UnitEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def split_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The units of all ``texts`` without the space before them, and where each text's begin (one more than texts)."""
    texts = texts.cast(pa.large_string())
    loose = pc.match_substring_regex(texts, LOOSE_SPACE).to_numpy(zero_copy_only=False)
    if loose.any():
        parts = pc.split_pattern(pc.if_else(pa.array(loose), "", texts), " ").to_pylist()
        for i in np.flatnonzero(loose):
            parts[i] = UNIT_START.split(texts[int(i)].as_py())
        lists = pa.array(parts, pa.large_list(pa.large_string()))
    else:
        lists = pc.split_pattern(texts, " ")
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.values.slice(offsets[0], offsets[-1] - offsets[0]), offsets - offsets[0]


def encode_column(texts: pa.Array, encode_units: UnitEncoder, encode_text: Callable[[str], list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``texts`` (no nulls), and how many each text has.

    ``encode_text`` is for the unit that begins a text, which has no space before it.
    """
    if not len(texts):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    units, offsets = split_units(texts)
    firsts = [encode_text(u) for u in units.take(pa.array(offsets[:-1])).to_pylist()]
    rest = np.ones(len(units), bool)
    rest[offsets[:-1]] = False
    coded = units.filter(pa.array(rest)).dictionary_encode()
    pool, count = encode_units(coded.dictionary)
    index = np.empty(len(units), np.int64)
    index[rest] = coded.indices.to_numpy()
    index[offsets[:-1]] = len(count) + np.arange(len(firsts))
    count = np.concatenate((count, np.fromiter(map(len, firsts), np.int64, len(firsts))))
    pool = np.concatenate([pool, np.fromiter((i for f in firsts for i in f), np.uint32)])
    start = np.cumsum(count) - count
    length = count[index]
    upto = np.concatenate(([0], np.cumsum(length)))
    return pool[ranges(start[index], length)], np.diff(upto[offsets])


class LibraryEncoder:
    """Encodes with a compiled BPE library; all distinct units of a batch go through it in one call."""

    def __init__(self, path: str):
        import tiktoken

        vocabulary, _, special = read_vocabulary(path)
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens=special)
        self.white_space = tiktoken.Encoding("white space", pat_str=r"\s+", mergeable_ranks=vocabulary, special_tokens={})
        self.special = tuple(special)
        self.size = np.zeros(max([*vocabulary.values(), *special.values()]) + 1, np.int64)
        for token, i in [*vocabulary.items(), *((t.encode(), i) for t, i in special.items())]:
            self.size[i] = len(token)

    def text(self, text: str) -> list[int]:
        out, at = [], 0
        for run in LONG_RUN.finditer(text) if len(text) >= LONG_SPACE else ():
            # The last character of a run goes with the word after it, if there is one.
            end = run.end() - (run.end() < len(text) and not text.startswith(self.special, run.end()))
            out += self.encoding.encode(text[at:run.start()], allowed_special="all") + self.white_space.encode(text[run.start():end])
            at = end
        return out + self.encoding.encode(text[at:], allowed_special="all")

    def units(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(units):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if pc.max(pc.binary_length(units)).as_py() >= LONG_SPACE:
            found = [self.text(" " + u) for u in units.to_pylist()]
            return np.fromiter((i for f in found for i in f), np.uint32), np.fromiter(map(len, found), np.int64, len(found))
        ids = np.asarray(self.encoding.encode_to_numpy(" " + " ".join(units.to_pylist()), allowed_special="all"), np.uint32)
        ends = np.cumsum(pc.binary_length(units).to_numpy().astype(np.int64) + 1)
        upto = np.searchsorted(np.cumsum(self.size[ids]), ends) + 1
        return ids, np.diff(upto, prepend=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return encode_column(texts, self.units, self.text)


_encoders: dict[str, LibraryEncoder] = {}


def text_encoder(path: str) -> LibraryEncoder:
    """The encoder for a vocabulary file; each worker process builds it once."""
    if path not in _encoders:
        _encoders[path] = LibraryEncoder(path)
    return _encoders[path]
