"""What the corpus operators share: reading documents, durable intermediate tables, and bounded slices of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from emporia.session import checkpoint_root
from emporia.sources.tables import read_table

#: Tokens of a text: runs of anything but ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Text handled at once inside a task, in bytes. One longer document is a slice of its own.
SLICE_BYTES = 8 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the cluster's shared checkpoint folder.

    Later reads see the same rows even when executors that made them are lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that a slice holds about ``most`` bytes of text; null texts become empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(text)
        column = batch.column(at)
        if column.null_count:
            batch = batch.set_column(at, text, pc.fill_null(column, pa.scalar("", column.type)))
        size = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            base = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, base + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + lengths[i] - 1`` of every range, one range after the other."""
    lengths = lengths.astype(np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts.astype(np.int64) - before, lengths) + np.arange(int(lengths.sum()))
