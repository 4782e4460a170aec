"""Packing documents into training sequences by the sum-of-squares rule.

Each piece, longest first, goes where the squared counts of open sequences per
remaining gap become smallest, which keeps gaps of all sizes rare; a new
sequence opens only for a piece that fits into none. Only piece lengths travel;
large shares of them are packed independently.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import documents, saved, text_slices
from emporia.llm.tokens import default_tokenizer, text_encoder

SEQUENCE_TOKENS = 2_048
END_ID = 0
#: Pieces packed by one task. Each task leaves a few sequences part empty, so larger shares waste less.
PIECES_PER_TASK = 150_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of every row's token ids with ``end_id`` after them.

    Only documents of more than ``size`` ids are cut, into pieces of ``size``
    of which the first may be shorter. A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], "<u4")
        for part in text_slices(batches):
            ids, counts = encoder.encode(part["text"])
            rows, at = [], 0
            for doc, n in zip(part["doc_id"].to_pylist(), counts.tolist(), strict=True):
                own = np.concatenate((ids[at:at + n], end)).astype("<u4")
                at += n
                cuts = [0, *range((n + 1) % size or size, n + 2, size)]
                rows += [(doc, k, a, b - a, zlib.crc32(own[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, placed in the given order."""
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    count = np.zeros(size + 1, np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = 0
    for i, n in enumerate(lengths.tolist()):
        # Change of the sum of squares if the piece goes into a gap g: one gap g less, one gap g - n more. Full sequences don't count.
        change = 2 * (count[:size + 1 - n] - count[n:]) + 2
        change[0] -= 1 + 2 * count[0]
        change[count[n:] == 0] = np.iinfo(np.int64).max
        gap = int(change.argmin()) + n
        if not count[gap]:
            gap, bin_ = size, used
            used += 1
        else:
            bin_ = open_by_gap[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = bin_, size - gap
        if gap > n:
            open_by_gap[gap - n].append(bin_)
            count[gap - n] += 1
    return sequence, offset


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of at most ``size`` tokens without gaps.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` from 1 to ``size``.
    Repeated rows each get a place. Sequence ids are unique but not dense.
    """
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if b.num_rows]
        if not own:
            return
        # A fixed order gives a repeated task the same result.
        table = pa.Table.from_batches(own).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = sum_of_squares(table["length"].to_numpy(), size)
        first = TaskContext.get().partitionId() << 40
        yield from table.append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset)).combine_chunks().to_batches()

    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"
    return pieces.repartition(tasks).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every piece of ``docs`` with its place in a training sequence."""
    return pack(saved(token_pieces(docs, tokenizer or default_tokenizer())))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(documents(spark, data_dir))
