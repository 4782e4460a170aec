"""Joins between order streams without state: partners are looked up among stored rows.

Every order, line and payment is kept by the day and hour of its own time. Rows that
belong together lie within seconds or minutes of each other, so a batch finds
all partners of its rows in the hours around them, whether they came a second
or a month ago. Nothing waits in memory, and a batch opens no other hours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.functions import timecols as tc
from emporia.operators.orders import PLACED
from emporia.sources.batches import BatchTable
from emporia.sources.tables import read_table
from emporia.streaming.jobs import stream_table

HOUR = ("dt", "hr")
#: Local day and two-digit hour, as text.
Hour = tuple[str | None, str | None]
#: Tables of one stream, by name.
Rows = dict[str, DataFrame]


def by_hour(rows: DataFrame, time: str) -> DataFrame:
    """``rows`` with the local day and hour of ``time``."""
    return rows.withColumn("dt", tc.local_date(time)).withColumn("hr", tc.local_hour(time))


def hour_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema, T.StructField("dt", T.DateType()), T.StructField("hr", T.StringType())])


def hours_of(rows: DataFrame) -> set[Hour]:
    """The hours of the rows of a batch: few, as it holds what came in within seconds."""
    return {tuple(r) for r in rows.select(F.col("dt").cast("string"), "hr").distinct().collect()}


def hours_around(hours: Iterable[Hour]) -> set[Hour]:
    """``hours`` with those before and after them."""
    out: set[Hour] = set()
    for dt, hr in hours:
        if dt is None or hr is None:
            out.add((dt, hr))
            continue
        at = datetime.fromisoformat(f"{dt} {hr}:00")
        out |= {tuple((at + timedelta(hours=h)).strftime("%Y-%m-%d %H").split(" ")) for h in (-1, 0, 1)}
    return out


class HourTable(BatchTable):
    """A table with a folder per day, whose files are sorted by hour."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        super().__init__(spark, path, schema, ("dt",), sort=("hr",))

    def read_hours(self, hours: Iterable[Hour], last: int) -> DataFrame:
        """The rows of some hours up to batch ``last``."""
        days: dict[str | None, list[str | None]] = {}
        for dt, hr in sorted(hours, key=str):
            days.setdefault(dt, []).append(hr)
        chosen = F.lit(False)
        for dt, hrs in days.items():
            chosen = chosen | (F.col("dt").eqNullSafe(F.lit(dt).cast("date")) & (F.col("hr").isNull() if hrs == [None] else F.col("hr").isin(hrs)))
        return self.read(last, [(dt,) for dt in days]).filter(chosen)


def together(spark: SparkSession, data_dir: str, names: Iterable[str], files: int | None = None,
             needed: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Several tables as one stream, each in a struct column of its own name; ``source`` names the table of a row.

    ``needed`` turns the rows of a table into what the stream needs of them.
    """
    def rows(n: str) -> DataFrame:
        return (needed or {}).get(n, lambda table: table)(stream_table(spark, data_dir, n, files))

    streams = [rows(n).select(F.lit(n).alias("source"), F.struct("*").alias(n)) for n in names]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def apart(batch: DataFrame, names: Iterable[str]) -> Rows:
    """The tables of a batch of ``together``."""
    # A stored file has rows of one source, so the others are skipped unread.
    return {n: batch.filter(F.col("source") == n).select(f"{n}.*") for n in names}


class OrderHistory:
    """Placed orders, and the lines and payments of orders, that have been read so far."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str, names: tuple[str, ...] = ("order_info", "order_detail")):
        self.names = names
        self.tables = {n: HourTable(spark, f"{root}/{n}", hour_schema(read_table(spark, data_dir, n).schema.add("arrived", "timestamp"))) for n in names}

    def add(self, batch: Rows, batch_id: int, arrived: datetime | None = None) -> tuple[Rows, Rows]:
        """Store the rows of a batch; returns all rows of the orders in it, as of this batch and as of the one before.

        A row that repeats counts once, from when it first ``arrived``.
        """
        new = {n: batch[n] for n in self.names}
        new["order_info"] = new["order_info"].filter(F.col("order_status") == PLACED)
        touched: set[Hour] = set()
        for n, rows in new.items():
            placed = by_hour(rows.withColumn("arrived", F.lit(arrived).cast("timestamp")), "create_time")
            touched |= hours_of(placed)
            self.tables[n].add(placed, batch_id)
        near = hours_around(touched)
        key = lambda n: "id" if n == "order_info" else "order_id"
        ids = reduce(DataFrame.unionByName, (rows.select(F.col(key(n)).alias("_order")) for n, rows in new.items())).distinct()

        def known(last: int) -> Rows:
            out = {}
            for n, table in self.tables.items():
                rows = table.read_hours(near, last).drop(*HOUR)
                own = rows.join(ids, rows[key(n)] == ids["_order"], "left_semi")
                out[n] = own.groupBy("id").agg(F.min_by(F.struct(*rows.columns), "arrived").alias("r") if arrived else F.first(F.struct(*rows.columns)).alias("r")).select("r.*")
            return out

        return known(batch_id), known(batch_id - 1)


def added(now: Rows, before: Rows, job: Callable[[Rows], DataFrame], key: tuple[str, ...]) -> DataFrame:
    """The rows of a ``job`` over some tables that a batch adds to those it had before."""
    return job(now).join(job(before).select(*key), list(key), "left_anti")
