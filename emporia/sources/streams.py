"""Message streams and typed tables over them.

Producers publish one JSON document per message. ``stream_source`` reads the
messages of a topic as a stream of strings, from Kafka when connection
options are given, otherwise from a folder of text files (one message per
line, new files are new messages). ``json_table`` turns those strings into
typed columns with an event-time column, the form every statistics job
starts from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stream_source(spark: SparkSession, topic: str, start: str = "latest", kafka_options: dict | None = None,
                  max_per_trigger: int | None = None) -> DataFrame:
    """Messages of ``topic`` as a stream with one string column, ``value``.

    With ``kafka_options`` (including ``kafka.bootstrap.servers``) the topic is
    read from Kafka; ``start`` is ``latest``, ``earliest`` or a JSON object of
    per-partition offsets, and applies only when the query has no checkpoint
    yet. Otherwise ``topic`` is a folder of text files, read from its first
    file; a restarted query resumes from its checkpoint either way.
    """
    if kafka_options:
        r = (spark.readStream.format("kafka").options(**kafka_options)
             .option("subscribe", topic).option("startingOffsets", start))
        if max_per_trigger:
            r = r.option("maxOffsetsPerTrigger", max_per_trigger)
        return r.load().select(F.col("value").cast("string").alias("value"))
    r = spark.readStream.format("text")
    if max_per_trigger:
        r = r.option("maxFilesPerTrigger", max_per_trigger)
    return r.load(topic)


def parse_records(raw: Column, schema: StructType | str) -> list[Column]:
    """Typed columns of a JSON document column, one per field of ``schema``.

    Keys the schema does not name are ignored; a quoted number is read as a
    number; a value that does not fit its type becomes null instead of
    failing the row.
    """
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    doc = F.try_parse_json(raw)
    return [F.try_variant_get(doc, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in st.fields]


def encode_records(df: DataFrame, keep_nulls: bool = False, name: str = "value") -> DataFrame:
    """Each row as one JSON document; null fields are left out unless ``keep_nulls``."""
    opts = {"ignoreNullFields": "false"} if keep_nulls else {}
    return df.select(F.to_json(F.struct(*df.columns), opts).alias(name))


def json_table(raw: DataFrame, schema: StructType | str, time_expr: Column | None = None,
               time_name: str = "row_time", delay: str | None = None, value_col: str = "value",
               view: str | None = None) -> DataFrame:
    """Typed rows of a stream (or table) of JSON strings, with a computed event-time column.

    ``time_expr`` (for example ``F.timestamp_millis("ts")``) becomes
    ``time_name``; with ``delay`` (such as ``"2 seconds"``) it is also the
    watermark, so event-time windows over the result close that long after
    the newest event seen. ``view`` registers the result for SQL.
    """
    out = raw.select(*parse_records(F.col(value_col), schema))
    if time_expr is not None:
        out = out.withColumn(time_name, time_expr)
        if delay:
            out = out.withWatermark(time_name, delay)
    if view:
        out.createOrReplaceTempView(view)
    return out
