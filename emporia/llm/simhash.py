"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint of 64 bits is cut into segments, one more than half the allowed
distance. Two fingerprints within that distance then agree in some segment up
to one bit, so a lookup of every segment's value and of its one-bit neighbours
finds all links. The complete distance is checked inside the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import documents, saved, text_slices
from emporia.llm.components import smallest_reachable

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Shingles hashed at once, so that a very long text needs no more memory.
SHINGLES_AT_ONCE = 200_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a UTF-8 text, with A-Z in lower case; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    total = len(words) - k + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + k - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(k)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit integer, for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in part["text"].cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, "doc_id long, print long")


def near_prints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs ``a``, ``b`` of the distinct fingerprints in ``prints`` that differ in 1 to ``max_distance`` bits."""
    count = max(2, max_distance // 2 + 1)
    ends = [round(64 * i / count) for i in range(count + 1)]
    segments = [(i, lo, hi - lo) for i, (lo, hi) in enumerate(zip(ends, ends[1:], strict=False))]

    def value(lo: int, width: int) -> Column:
        return F.shiftrightunsigned("print", lo).bitwiseAND(F.lit((1 << width) - 1))

    def key(i: int, v: Column) -> Column:
        return F.struct(F.lit(i).alias("segment"), v.alias("value"))

    table = prints.select(F.col("print").alias("b"), F.explode(F.array(*(key(i, value(lo, w)) for i, lo, w in segments))).alias("k"))
    def ball(i: int, lo: int, width: int) -> Column:
        # Of two values one bit apart, one has the bit set; it looks up the other by clearing it. Bit 0 stands for the value itself.
        v = value(lo, width)
        bits = F.array(F.lit(0).cast("long"), *(F.lit(1 << j).cast("long") for j in range(width)))
        return F.transform(F.filter(bits, lambda bit: v.bitwiseAND(bit) == bit), lambda bit: key(i, v.bitwiseXOR(bit)))

    balls = F.flatten(F.array(*(ball(*s) for s in segments)))
    probes = prints.select(F.col("print").alias("a"), F.explode(balls).alias("k"))
    found = probes.join(table, (probes["k.segment"] == table["k.segment"]) & (probes["k.value"] == table["k.value"])
                        & (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its fingerprint and the smallest id reachable over near fingerprints.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``. Texts that are null or have no words share the zero
    fingerprint. Repeated rows share theirs; a null id never names a
    component unless it is alone. An empty table gives an empty result.
    """
    rows = saved(fingerprints(docs, shingle_words, id_col, text_col))
    prints = saved(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = smallest_reachable(near_prints(prints.select("print"), max_distance))
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = saved(rooted.join(least, "root").select("print", "component_id"))
    return rows.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id; a null id comes last.

    Rows are told apart by a number of their own, so ids may repeat.
    """
    rows = saved(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("number")))
    groups = near_groups(rows.select("number", F.col("doc.text").alias("text")), shingle_words, max_distance, "number")
    ids = rows.select("number", F.col("doc.doc_id").cast("long").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "number")).alias("first")
    kept = groups.withColumnRenamed("doc_id", "number").join(ids, "number").groupBy("component_id").agg(first).select("first.number")
    return rows.join(kept, "number", "left_semi").select("doc.*")


def document_near_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_groups(documents(spark, data_dir))
