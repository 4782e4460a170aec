"""Repeated passages by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends wherever the hash
is the lowest for some way around. Such places depend on the text nearby only,
so an insertion moves no others, and texts that share a passage share the whole
chunks inside it. Chunks are looked up by digest. Adjoining ones that adjoin in
one earlier text too make a stretch, whose ends are then extended word by word
against that text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import documents, saved, text_slices

#: Words that a repeated passage has at least.
LEAST_WORDS = 20
#: Characters that count as much as a word in scripts without spaces.
CHARACTERS_PER_WORD = 3

#: Bytes that the rolling hash remembers, a power of two, and how far around its place the lowest hash ends a chunk.
HASHED, AROUND = 16, 28
#: Bytes looked at beyond a stretch; a passage ends within a chunk of its last whole one.
REACH = 256
#: Places of one chunk whose surroundings are compared in one task.
ENDS_AT_ONCE = 2_000
GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)
SPACES = frozenset(b" \t\n\v\f\r")
#: First two UTF-8 bytes of characters in scripts without spaces: Thai to Tibetan, Burmese, Khmer, Chinese and Japanese.
UNSPACED = np.zeros(1 << 16, bool)
for low, high in ((0xE0B8, 0xE0BF), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE2BA, 0xE2BF), (0xE380, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0B3)):
    UNSPACED[low:high + 1] = True


def word_starts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a UTF-8 text begin, and which of them are single characters of a script without spaces."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    single = np.zeros(len(data), bool)
    if (data >= 0xE0).any():
        single[:-1] = UNSPACED[(data[:-1].astype(np.uint16) << 8) | data[1:]]
    starts = np.flatnonzero(single | (~space & np.concatenate(([True], space[:-1]))))
    return starts, single[starts]


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at each byte: the numbers of the last ``HASHED`` bytes, each shifted by its distance."""
    value, width = GEAR[data], 1
    while width < HASHED:
        value[width:] = value[width:] + (value[:-width] << np.uint32(width))
        width *= 2
    return value * np.uint32(0x9E3779B1)


def chunks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of a text begin and end. What lies before the first end and after the last belongs to none."""
    value, reach = gear_hashes(data), 1
    if len(value) <= 2 * AROUND:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lowest = value
    while reach < 2 * AROUND + 1:
        step = min(reach, 2 * AROUND + 1 - reach)
        lowest, reach = np.minimum(lowest[:-step], lowest[step:]), reach + step
    ends = np.flatnonzero(value[AROUND:len(value) - AROUND] == lowest) + AROUND + 1
    # In a run of equal bytes every place is the lowest; there a chunk takes several.
    far = np.concatenate(([True], np.diff(ends) > 1))[:len(ends)]
    ends = ends[far | ((ends - ends[np.maximum.accumulate(np.where(far, np.arange(len(ends)), 0))]) % 64 == 0)] if len(ends) else ends
    return ends[:-1], ends[1:]


def hashed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``text_hash``, which tells the texts of rows with the same id apart."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.hash("text").alias("text_hash"))


def placed_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``start``, ``end`` (bytes), ``digest`` and where the text had it ``before`` (or -1), of every chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            starts, ends, digests, before, count = [], [], [], [], []
            for text in part["text"].cast(pa.binary()).to_pylist():
                start, end = chunks(np.frombuffer(text, np.uint8))
                own = np.array([xxhash.xxh64_intdigest(text[a:b]) for a, b in zip(start.tolist(), end.tolist(), strict=True)], np.uint64)
                _, first, place = np.unique(own, return_index=True, return_inverse=True)
                earlier = start[first[place]]
                starts.append(start)
                ends.append(end)
                digests.append(own)
                before.append(np.where(earlier < start, earlier, -1))
                count.append(len(own))
            of = pa.array(np.repeat(np.arange(part.num_rows), count))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(of), part["text_hash"].take(of), *(pa.array(np.concatenate(x).astype(np.int32)) for x in (starts, ends)),
                 pa.array(np.concatenate(digests).view(np.int64)), pa.array(np.concatenate(before).astype(np.int32))],
                ["doc_id", "text_hash", "start", "end", "digest", "before"])

    return hashed(docs).mapInArrow(run, "doc_id long, text_hash int, start int, end int, digest long, before int")


def stretch_ends(repeats: list[dict]) -> list[dict]:
    """Both ends of every stretch of chunks that adjoin here and in the earlier text: the stretch, whether it is the ``last`` end, and the chunk there."""
    found: list[list[dict]] = []
    where = lambda r: (r["source"], r["start"] - r["first"])
    for r in sorted(repeats, key=lambda r: r["start"]):
        if found and r["start"] == found[-1][1]["end"] and where(r) == where(found[-1][1]):
            found[-1][1] = r
        else:
            found.append([r, r])
    return [{"start": a["start"], "end": b["end"], "last": k == 1, "before": -1 if r["source"] else r["first"], "length": r["end"] - r["start"], "digest": r["digest"], "shares": r["shares"]}
            for a, b in found for k, r in enumerate((a, b))]


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Per id and text, ``repeats``: both ends of its stretches that occur earlier in the corpus, with the text ``beyond`` them there.

    Earlier means in a document with a smaller id, or ``before`` in the same one.
    """
    own = placed_chunks(docs)
    # Only digests of several chunks go on. Written to a table, they let Spark split a very frequent one over tasks when joining.
    place = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash", "start", "end"))
    firsts = saved(own.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("at")).filter("n > 1").select(
        "digest", "at", F.ceil(F.col("n") / ENDS_AT_ONCE).cast("int").alias("shares")))
    elsewhere = F.coalesce(F.col("doc_id") > F.col("at.doc_id"), F.lit(False))
    # A source of 0 is the text itself.
    source, first = F.when(elsewhere, F.xxhash64("at.doc_id", "at.text_hash")).otherwise(0), F.when(elsewhere, F.col("at.start")).otherwise(F.col("before"))
    repeats = own.join(firsts, "digest").filter(elsewhere | (F.col("before") >= 0)).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "end", "digest", source.alias("source"), first.alias("first"), "shares")).alias("repeats"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretch_ends(r) for r in batch["repeats"].to_pylist()]
            of = pa.array(np.repeat(np.arange(batch.num_rows), [len(f) for f in found]).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(of), batch["text_hash"].take(of), *(pa.array([e[c] for f in found for e in f], kind) for c, kind in ENDS.items())],
                ["doc_id", "text_hash", *ENDS])

    ends = saved(repeats.mapInArrow(run, "doc_id long, text_hash int, start int, end int, last boolean, before int, length int, digest long, shares int"))
    around = surroundings(docs, firsts.join(ends.filter("before < 0").select("digest").distinct(), "digest"))
    # The text around a frequent chunk is there once for each share of its ends.
    around = around.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
    return ends.withColumn("share", F.pmod(F.hash("doc_id", "start"), "shares")).join(around, ["digest", "share"], "left").groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(
        "start", "end", "last", "before", "length", F.when(F.col("last"), F.col("right")).otherwise(F.col("left")).alias("beyond"))).alias("repeats"))


ENDS = {"start": pa.int32(), "end": pa.int32(), "last": pa.bool_(), "before": pa.int32(), "length": pa.int32(), "digest": pa.int64(), "shares": pa.int32()}


def beyond(text: bytes, start: int, end: int) -> tuple[bytes, bytes]:
    """The text left and right of a chunk, as far as a passage can reach beyond it."""
    return text[max(0, start - REACH):start], text[end:end + REACH]


def surroundings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each ``digest`` of ``wanted``, the text ``left`` and ``right`` of its place ``at``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            digests, shares, sides = [], [], []
            for row, places in enumerate(part["places"].to_pylist()):
                text = part["text"][row].as_py().encode() if places else b""
                for p in places or []:
                    digests.append(p["digest"])
                    shares.append(p["shares"])
                    sides.append(beyond(text, p["start"], p["end"]))
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.int64()), *(pa.array([s[k] for s in sides], pa.binary()) for k in (0, 1)), pa.array(shares, pa.int32())],
                                             ["digest", "left", "right", "shares"])

    places = wanted.select("at.*", "digest", "shares").groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("digest", "start", "end", "shares")).alias("places"))
    # A left join, as for the result, so that both share one shuffle of the texts. Equal rows give equal surroundings.
    return hashed(docs).join(places, ["doc_id", "text_hash"], "left").mapInArrow(run, "digest long, left binary, right binary, shares int").dropDuplicates(["digest"])


def begins_word(text: bytes, at: int) -> bool:
    return at == 0 or at == len(text) or (text[at - 1] in SPACES and text[at] not in SPACES) or bool(UNSPACED[int.from_bytes(text[at:at + 2], "big")])


def ends_word(text: bytes, at: int) -> bool:
    return at == len(text) or text[at] in SPACES or begins_word(text, at)


def same_bytes(a: bytes, b: bytes) -> int:
    """How many bytes two texts begin with alike."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return int((np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)).argmax())


def extended(text: bytes, starts: np.ndarray, start: int, end: int, left: bytes, right: bytes) -> tuple[int, int]:
    """The whole words of a stretch and of what around it also stands in ``left`` and ``right``; ``starts`` has where words begin."""
    n = same_bytes(text[max(0, start - len(left)):start][::-1], left[::-1])
    m = same_bytes(text[end:end + len(right)], right)
    start, end = start - n, end + m
    if not (begins_word(text, start) and begins_word(left, len(left) - n)):
        i = int(np.searchsorted(starts, start, side="right"))
        start = int(starts[i]) if i < len(starts) else end
    if not (ends_word(text, end) and ends_word(right, m)):
        end = int(starts[max(0, int(np.searchsorted(starts, end)) - 1)]) if len(starts) else start
    return start, max(start, end)


def passages(text: bytes, repeats: list[dict], least_words: int) -> list[tuple[int, int]]:
    """The repeated stretches of a text, extended, that have at least ``least_words`` words; those that meet are one."""
    starts, single = word_starts(np.frombuffer(text, np.uint8))
    size = np.concatenate(([0], np.cumsum(np.where(single, 1, CHARACTERS_PER_WORD))))
    sides: dict[tuple[int, int], list[bytes]] = {}
    for r in repeats:
        own = beyond(text, r["before"], r["before"] + r["length"])[r["last"]] if r["before"] >= 0 else r["beyond"]
        sides.setdefault((r["start"], r["end"]), [b"", b""])[r["last"]] = own or b""
    found: list[tuple[int, int]] = []
    for (start, end), (left, right) in sides.items():
        a, b = extended(text, starts, start, end, left, right)
        if size[np.searchsorted(starts, b)] - size[np.searchsorted(starts, a)] >= least_words * CHARACTERS_PER_WORD:
            found.append((a, b))
    merged: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if merged and a <= merged[-1][1]:
            a, b = merged[-1][0], max(b, merged.pop()[1])
        merged.append((a, b))
    return merged


def drop_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The text of every row of ``docs`` without passages that occur earlier in the corpus.

    Returns ``doc_id``, ``text``, ``removed_chars`` and ``spans``, the removed
    stretches as ``start:end`` in code points, joined by commas. Stretches of
    fewer than ``least_words`` words stay; in scripts without spaces three
    characters count as a word. A null text becomes empty. Rows
    that share an id count as one document, so copies among them stay; so do
    copies among rows without an id. A passage is found by a whole chunk inside
    it: practically always from 50 words on, less often the shorter it is. Its
    ends are those that it shares with the first text that holds it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts, removed, spans = [], [], []
            for text, repeats in zip(part["text"].to_pylist(), part["repeats"].to_pylist(), strict=True):
                raw, kept, at, where = (text.encode() if repeats else b""), [], 0, []
                for a, b in passages(raw, repeats, least_words) if repeats else []:
                    kept.append(raw[at:a].decode())
                    start = (where[-1][1] if where else 0) + len(kept[-1])
                    where.append((start, start + len(raw[a:b].decode())))
                    at = b
                texts.append("".join([*kept, raw[at:].decode()]) if where else text)
                removed.append(sum(b - a for a, b in where))
                spans.append(",".join(f"{a}:{b}" for a, b in where))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.string()), pa.array(removed, pa.int64()), pa.array(spans, pa.string())],
                                             ["doc_id", "text", "removed_chars", "spans"])

    return hashed(docs).join(repeated_stretches(docs), ["doc_id", "text_hash"], "left").mapInArrow(run, "doc_id long, text string, removed_chars long, spans string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    return drop_repeated_passages(documents(spark, data_dir))
