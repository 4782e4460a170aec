"""Token ids in files with random access, by directly addressable codes.

An id is split into 8-bit chunks. Level 0 holds the lowest chunk of every id,
level 1 the next chunk of the ids that have one, and so on. A bitmap per level
says which ids continue, and a directory of counts turns a place in one level
into the place in the next, so any token or range of tokens is read without
decoding what comes before it.

A file is a Parquet folder of segments. Each row holds the levels of some
thousand documents in ascending order of ids, with where each document begins,
so any store that Spark writes to can keep it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import documents, text_slices
from emporia.llm.tokens import default_tokenizer, text_encoder
from emporia.session import scratch_path

END_ID = 2
#: Continuation bits between two entries of a rank directory.
DIRECTORY_BITS = 512

SEGMENT = ("shard int, segment int, doc_ids array<long>, starts array<long>, "
           "levels array<struct<chunks binary, more binary, ranks binary>>")
LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of ``ids``: chunks, continuation bitmap and counts of set bits before each stretch of the bitmap."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bits = np.concatenate((more, np.zeros(-len(more) % DIRECTORY_BITS, bool)))
        before = np.concatenate(([0], np.cumsum(bits.reshape(-1, DIRECTORY_BITS).sum(1))))
        levels.append({"chunks": (rest & 255).astype(np.uint8).tobytes(), "more": np.packbits(bits, bitorder="little").tobytes(),
                       "ranks": before.astype("<u8").tobytes()})
        rest = rest[more] >> 8
    return levels


def read_range(levels: list[dict[str, bytes]], start: int, end: int) -> np.ndarray:
    """The ids at places ``start`` to ``end`` (exclusive), from the chunks of these ids alone."""
    ids = np.zeros(end - start, np.uint32)
    where = np.arange(end - start)
    for depth, level in enumerate(levels):
        ids[where] |= np.frombuffer(level["chunks"], np.uint8, end - start, start).astype(np.uint32) << (8 * depth)
        block = start // DIRECTORY_BITS
        low = block * DIRECTORY_BITS
        bits = np.unpackbits(np.frombuffer(level["more"], np.uint8, -(-end // 8) - low // 8, low // 8), bitorder="little")
        following = bits[start - low:end - low]
        if not following.any():
            break
        rank = int(np.frombuffer(level["ranks"], "<u8", 1, 8 * block)[0]) + int(bits[:start - low].sum())
        where = where[following.astype(bool)]
        start, end = rank, rank + len(where)
    return ids


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every row of ``docs``, each followed by ``end_id``, and write the ids to ``path`` in ascending order of ``doc_id``.

    A null text counts as empty. Rows that share an id follow one another by
    their texts; rows without an id come first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = text_encoder(tokenizer), TaskContext.get().partitionId()
        for k, part in enumerate(text_slices(batches)):
            ids, counts = encoder.encode(part["text"])
            ends = np.cumsum(counts)
            levels = encode_levels(np.insert(ids, ends, end_id))
            starts = np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([k], pa.int32()), pa.array([part["doc_id"].to_pylist()], pa.list_(pa.int64())),
                 pa.array([starts.tolist()], pa.list_(pa.int64())), pa.array([levels], pa.list_(LEVEL))],
                ["shard", "segment", "doc_ids", "starts", "levels"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, SEGMENT).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold, per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers."""
    files = spark.read.schema(SEGMENT).parquet(path)
    # One number per segment, each of some megabytes of text.
    sizes = sorted(files.select("shard", "segment", F.element_at("starts", -1)).collect())
    before = np.cumsum([0, *(n for *_, n in sizes)])
    first = spark.sparkContext.broadcast({(s, k): int(b) for (s, k, _), b in zip(sizes, before, strict=False)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, segment, ids, starts, levels = (batch.column(i)[row].as_py() for i in range(5))
                sums = [zlib.crc32(read_range(levels, a, b).astype("<u4")) for a, b in zip(starts, starts[1:], strict=False)]
                at = np.array(starts, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(at[:-1] + first.value[shard, segment]), pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to a new folder in the shared checkpoint folder, and read them back."""
    path = scratch_path(spark, "tokens")
    write_tokens(documents(spark, data_dir), path, default_tokenizer())
    return read_tokens(spark, path)
