"""Jobs that store what they compute: log archives, split log tables, fact streams, orders, statistics and dimension tables.

Each takes the folder to write to and the name of its batch. Running a batch
again replaces what it wrote before and leaves other batches alone, so a job
that failed half way can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.functions import timecols as tc
from emporia.operators import cdc, logs, orders
from emporia.sources import sinks


def store_rows(rows: DataFrame, table: str, batch: str, day: Column | None = None) -> DataFrame:
    """Write the rows of a batch to ``table``, in folders by ``day`` where given, and return them as stored."""
    read = rows.sparkSession.read
    if day is None:
        rows.write.mode("overwrite").parquet(f"{table}/batch={batch}")
        return read.schema(rows.schema).parquet(f"{table}/batch={batch}")
    sinks.write_batch(rows.withColumn("day", day), table, batch, "day")
    schema = T.StructType([*rows.schema, T.StructField("batch", T.StringType()), T.StructField("day", T.DateType())])
    return read.schema(schema).parquet(table).filter(F.col("batch") == batch).select(*rows.columns)


def store_current(rows: DataFrame, root: str, batch: str) -> DataFrame:
    """Replace the table of current rows under ``root`` and return it as stored."""
    sinks.replace_table(rows, f"{root}/current", f"{root}/staged-{batch}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{root}/current")


def store_published(rows: DataFrame, root: str, batch: str, topic: str, day: Column | None = None) -> DataFrame:
    """Store the rows of a batch, publish them to ``topic`` from there, and return them as stored."""
    kept = store_rows(rows, f"{root}/rows", batch, day)
    sinks.publish(kept.withColumn("topic", F.lit(topic)), f"{root}/topics", batch)
    return kept


def store_buyers(buyers: DataFrame, root: str, batch: str) -> None:
    """Add the users of ``buyers`` to the buyer history under ``root``."""
    store_rows(buyers.select("user_id", F.lit("1").alias("if_consumed")), f"{root}/buyers", batch)


def earlier_buyers(rows: DataFrame, root: str, batch: str) -> DataFrame | None:
    """Users that bought in batches before ``batch``, or None when there is no history yet."""
    spark, path = rows.sparkSession, f"{root}/buyers"
    if not sinks.path_exists(spark, path):
        return None
    return spark.read.schema("user_id bigint, if_consumed string, batch string").parquet(path).filter(F.col("batch") < batch)


def store_orders(order_info: DataFrame, changes: DataFrame, root: str, batch: str) -> DataFrame:
    """Enrich the placed orders of a batch, store them by local day and add first-time buyers to the history.

    Only users without an order in earlier batches have a first order, so names
    of batches must sort in the order of their time.
    """
    enriched = orders.order_info_enriched(order_info, changes, history=earlier_buyers(order_info, root, batch))
    kept = store_rows(enriched.select(*orders.ENRICHED_ORDER_COLUMNS), f"{root}/orders", batch, F.col("dt"))
    store_buyers(kept.filter("if_first_order = '1'"), root, batch)
    return kept


def store_collected_lines(lines: DataFrame, root: str, batch: str) -> DataFrame:
    """Classify raw collector lines and store them.

    Every line goes to ``archive`` as text by received day, lines that aren't
    JSON objects also to ``quarantine``, launches and other events to the
    topics ``start_log`` and ``event_log`` under ``topics``.
    """
    found = logs.classify_collector_lines(lines)
    valid = F.col("line_kind") != "invalid"
    sinks.archive_lines(found, f"{root}/archive", batch)
    sinks.archive_lines(found.filter(~valid), f"{root}/quarantine", batch)
    sinks.publish(found.filter(valid).select(F.concat("line_kind", F.lit("_log")).alias("topic"), "line"), f"{root}/topics", batch)
    return found


def store_split_log(log: DataFrame, root: str, batch: str, zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Split the behaviour log into ``launches``, ``pages`` and ``displays`` by local day; returns the page rows."""
    pages = logs.page_stream(log, zone)
    for name, rows in (("launches", logs.launch_stream(log, zone)), ("pages", pages), ("displays", logs.display_rows(log.filter(~logs.is_launch(log))))):
        sinks.write_batch(rows.withColumn("dt", tc.local_date_ms("ts", zone)), f"{root}/{name}", batch, "dt")
    return pages


def store_routed_changes(changes: DataFrame, rules: DataFrame, root: str, batch: str) -> DataFrame:
    """Route database changes: facts to a topic each, dimensions to a table each, and a count of changes without a rule.

    A dimension table (``dimensions``) holds the current row of every key in
    this change log.
    """
    routed = cdc.route_changes(changes, rules)
    facts = routed.filter((F.col("sink") == "fact") & F.col("sink_table").isNotNull())
    sinks.publish(facts.select(F.col("sink_table").alias("topic"), "seq", "payload"), f"{root}/facts", batch)
    sinks.write_batch(cdc.dimension_upsert(routed), f"{root}/dimensions", batch, "sink_table")
    cdc.unrouted_changes(changes, rules).write.mode("overwrite").parquet(f"{root}/unrouted/batch={batch}")
    return routed
