"""The latest value known at each row's time: prices, channels and visits as they stood at that moment.

A key may hold a large share of all rows, so its rows are first looked at in
short slices of time. Only one row per key and slice then carries values on to
later slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filled_forward(rows: DataFrame, key: str, at: str, column: str, slice_size: int) -> DataFrame:
    """``rows`` with each ``column`` replaced by its last non-null value at or before the row's ``at``.

    Rows of one ``key`` belong together, and ``at`` is a whole number. Rows with
    equal ``key`` and ``at`` must agree on ``column`` where it isn't null. A null key has no earlier slices.
    """
    sliced = rows.withColumn("_slice", F.floor(F.col(at) / F.lit(slice_size)))
    near = sliced.withColumn(column, F.last(column, True).over(Window.partitionBy(key, "_slice").orderBy(at)))
    ends = sliced.groupBy(key, "_slice").agg(F.max_by(column, F.when(F.col(column).isNotNull(), F.col(at))).alias("_end"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_slice", F.last("_end", True).over(before).alias("_carried"))
    return near.join(carried, [key, "_slice"], "left").withColumn(column, F.coalesce(column, "_carried")).select(*rows.columns)


def with_latest(rows: DataFrame, events: DataFrame, key: str, at: str, value: str, slice_size: int) -> DataFrame:
    """``rows`` with the ``value`` of their key's latest event at or before their own ``at``; null if there is none.

    ``events`` has ``key``, ``at`` and a non-null ``value``, at most one for each key and instant.
    """
    asked = rows.select(key, at, F.struct(*rows.columns).alias("_row"))
    both = asked.unionByName(events.select(key, at, value), allowMissingColumns=True)
    return filled_forward(both, key, at, value, slice_size).filter("_row is not null").select("_row.*", value)
