"""Rows that windowed streams leave out because they arrive after the watermark.

Each statistics stream is run as a real stream with its own delay, which counts
the rows of every window. What a window lacks in the end was dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import logs, orders
from emporia.sources.tables import read_table
from emporia.streaming.jobs import await_done, stream_table

#: Partitions that hold the counts of a stream's open windows.
COUNT_PARTITIONS = 4


@dataclass(frozen=True)
class WindowedStream:
    """The rows of ``table`` that a statistics stream counts at their time ``at``, waiting ``delay`` seconds for late ones."""

    name: str
    table: str
    rows: Callable[[DataFrame], DataFrame]
    at: Column
    delay: int

    def times(self, table: DataFrame) -> DataFrame:
        return self.rows(table).select(self.at.alias("at"))


def statistics_streams() -> list[WindowedStream]:
    sent, created = F.timestamp_millis("ts"), F.col("create_time")
    return [
        WindowedStream("visitor_stats", "app_log", logs.page_rows, sent, 3),
        WindowedStream("keyword_stats", "app_log", logs.search_phrases, sent, 2),
        WindowedStream("order_wide", "order_detail", lambda lines: lines, created, 3),
        WindowedStream("province_stats", "order_info", lambda versions: versions.filter(F.col("order_status") == orders.PLACED), created, 0),
    ]


def _per_window(times: DataFrame, window_seconds: int) -> DataFrame:
    return times.groupBy(F.window("at", f"{window_seconds} seconds").alias("w")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), "rows")


def late_rows_dropped(spark: SparkSession, data_dir: str, root: str, files_per_batch: int, window_seconds: int = 10) -> DataFrame:
    """Rows dropped per stream and window, after each stream has read all files present, oldest first.

    The watermark moves on between batches of ``files_per_batch`` files, so a single batch drops nothing.
    """
    streams = statistics_streams()
    # A day has few windows however many rows it has, so their counts need few partitions, each of which costs time in every batch.
    counting = spark.newSession()
    counting.conf.set("spark.sql.shuffle.partitions", COUNT_PARTITIONS)
    # Listed before the streams start, so that files that arrive meanwhile don't count as dropped.
    present = {s.name: _per_window(s.times(read_table(spark, data_dir, s.table)), window_seconds) for s in streams}
    running = []
    for s in streams:
        counts = _per_window(s.times(stream_table(counting, data_dir, s.table, files_per_batch)).withWatermark("at", f"{s.delay} seconds"), window_seconds)

        def store(batch: DataFrame, batch_id: int, name: str = s.name) -> None:
            batch.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")

        running.append(counts.writeStream.queryName(f"late_{s.name}").outputMode("update").foreachBatch(store).option(
            "checkpointLocation", f"{root}/checkpoints/{s.name}").trigger(availableNow=True).start())
    for query in running:
        await_done(query)
    dropped = []
    for s in streams:
        # A window's count only grows while it is open, and no row reaches it later.
        kept = spark.read.schema("stt timestamp, rows bigint").parquet(f"{root}/{s.name}").groupBy("stt").agg(F.max("rows").alias("kept"))
        missing = F.col("rows") - F.coalesce("kept", F.lit(0))
        dropped.append(present[s.name].join(kept, "stt", "left").select(F.lit(s.name).alias("stream"), "stt", "edt", missing.alias("dropped")).filter("dropped > 0"))
    first, *rest = dropped
    for d in rest:
        first = first.unionByName(d)
    return first
