"""Documents kept current by a feed of row changes: whole rows, partial updates and deletes.

The feed is that of Canal messages, each with the JSON objects of the rows it
changed. Only the latest value of every field and the latest change that
began a document anew are kept, with their place in the feed. So any part of
the feed can be applied again, or in another order, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.logs import json_object

KINDS = ("INSERT", "UPDATE", "DELETE")
#: ``k`` is null for the change that wrote or removed the whole document.
FIELDS = "table string, pk string, k string, v string, at struct<es: bigint, id: bigint, pos: int>"


def row_changes(messages: DataFrame) -> DataFrame:
    """The elements of all messages that change rows; ``pk`` is null where an element isn't an object with an id."""
    rows = messages.filter(~F.col("is_ddl") & F.col("type").isin(*KINDS)).select("table", "type", "es", "id", F.posexplode("data").alias("pos", "row"))
    parsed = rows.withColumn("fields", json_object("row"))
    return parsed.select("table", "type", F.struct("es", "id", "pos").alias("at"), "row", "fields",
                         F.try_variant_get(F.col("fields")["id"], "$", "string").alias("pk"))


def changed_fields(changes: DataFrame) -> DataFrame:
    """What usable changes leave of each document's fields."""
    usable = changes.filter("pk is not null")
    whole = usable.filter("type != 'UPDATE'").select("table", "pk", F.lit(None).cast("string").alias("k"), F.lit(None).cast("string").alias("v"), "at")
    fields = usable.filter("type != 'DELETE'").select("table", "pk", F.explode("fields").alias("k", "v"), "at").withColumn(
        "v", F.coalesce(F.to_json("v"), F.lit("null")))
    return latest_fields(whole.unionByName(fields))


def latest_fields(fields: DataFrame) -> DataFrame:
    return fields.groupBy("table", "pk", "k").agg(F.max_by(F.struct("v", "at"), "at").alias("f")).select("table", "pk", "k", "f.v", "f.at")


def documents(fields: DataFrame) -> DataFrame:
    """The documents as ``table``, ``pk`` and ``row``, a JSON object of the fields written since each last began anew."""
    whole = fields.groupBy("table", "pk").agg(
        F.max(F.when(F.col("k").isNull(), F.col("at"))).alias("began"),
        F.collect_list(F.when(F.col("k").isNotNull(), F.struct("k", "v", "at"))).alias("fields"))
    kept = F.filter("fields", lambda f: F.col("began").isNull() | (f["at"] >= F.col("began")))
    return whole.select("table", "pk", kept.alias("fields")).filter("size(fields) > 0").select(
        "table", "pk", F.to_json(F.map_from_entries(F.transform("fields", lambda f: F.struct(f["k"], F.parse_json(f["v"]))))).alias("row"))
