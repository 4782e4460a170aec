"""Stored tables whose rows are changed in place, a few folders at a time.

Rows lie in folders by a hash of their key. A change first looks for the
folders with rows that it concerns, and only those are written anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.operators import search
from emporia.sources import sinks


class KeyedTable:
    """The table at ``path`` with the columns of ``schema``, spread over ``parts`` folders by its column ``key``.

    ``parts`` never changes for a table; choose it so that a folder holds a few hundred megabytes at most.
    Changes run one after another. Each returns the number of folders it wrote.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str = "id", parts: int = 64):
        self.spark, self.path, self.schema, self.key, self.parts = spark, path.rstrip("/"), schema, key, parts

    def read(self) -> DataFrame:
        return self._stored().select(*self.schema.names)

    def update_where(self, where: Column, changes: dict[str, Column]) -> int:
        """Set columns of matching rows. The key must stay as it is."""
        if self.key in changes:
            raise ValueError(f"the key {self.key} can't be changed")
        return self._rewrite(self._parts_of(self._stored().filter(where)), lambda rows: search.update_where(rows, where, changes))

    def delete_where(self, where: Column) -> int:
        return self._rewrite(self._parts_of(self._stored().filter(where)), lambda rows: search.delete_where(rows, where))

    def copy_from(self, rows: DataFrame) -> int:
        """Add ``rows`` in place of those with the same keys."""
        return self._rewrite(self._parts_of(self._placed(rows)), lambda old: search.copy_into(rows.select(*self.schema.names), old, self.key))

    def apply(self, actions: DataFrame) -> int:
        """Apply ordered actions, as ``search.bulk_apply`` takes them."""
        return self._rewrite(self._parts_of(self._placed(actions)), lambda old: search.bulk_apply(old, actions, self.key))

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", F.pmod(F.xxhash64(F.col(self.key).cast(self.schema[self.key].dataType)), F.lit(self.parts)).cast("int"))

    def _stored(self) -> DataFrame:
        schema = T.StructType([*self.schema, T.StructField("row", T.BooleanType()), T.StructField("part", T.IntegerType())])
        if not sinks.path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path).filter("row")

    def _parts_of(self, rows: DataFrame) -> list[int]:
        return [r.part for r in rows.select("part").distinct().collect()]  # at most self.parts numbers

    def _rewrite(self, parts: list[int], change: Callable[[DataFrame], DataFrame]) -> int:
        if not parts:
            return 0
        old = self._stored().filter(F.col("part").isin(parts)).select(*self.schema.names)
        new = self._placed(change(old).select(*self.schema.names)).withColumn("row", F.lit(True))
        # Spark replaces only folders that get a row, so each gets one that stands for none: a folder may lose all others.
        marks = self.spark.createDataFrame([(p, False) for p in parts], "part int, row boolean")
        staged = f"{self.path}-staged-{uuid.uuid4().hex[:12]}"
        rows = sinks.stage(new.unionByName(marks, allowMissingColumns=True).hint("rebalance", "part"), staged)
        sinks.overwrite_days(rows.hint("rebalance", "part"), self.path, "part")
        sinks.remove_staging(self.spark, staged)
        return len(parts)
