"""Stored documents of every source table, kept current by a feed of row changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.operators import documents
from emporia.plans.stored import store_rows
from emporia.sources.batches import BatchTable

#: Folders that the documents of a table are spread over.
BUCKETS = 8


class DocumentTables:
    """A table of documents for each source table, in folders under ``root``.

    A batch adds what its messages change and nothing else. Elements without an id are set aside in ``unusable``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.unusable = spark, f"{root}/unusable"
        schema = T.StructType.fromDDL(documents.FIELDS + ", bucket int")
        self.fields = BatchTable(spark, f"{root}/tables", schema, ("table", "bucket"), lambda f: _bucketed(documents.latest_fields(f)))

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Apply messages, in any order; running a batch again replaces what it added."""
        changes = documents.row_changes(messages)
        self.fields.add(_bucketed(documents.changed_fields(changes)), batch_id)
        store_rows(changes.filter("pk is null").select("table", "type", "at", "row"), self.unusable, str(batch_id))

    def documents(self) -> DataFrame:
        """Every document as ``table``, ``pk`` and ``row``, a JSON object."""
        return documents.documents(documents.latest_fields(self.fields.read()))


def _bucketed(fields: DataFrame) -> DataFrame:
    return fields.withColumn("bucket", F.pmod(F.xxhash64("pk"), F.lit(BUCKETS)).cast("int"))
