"""Database change records: validation, routing, fan-out and upserts.

Changes arrive in Maxwell form (one row per change, ``data`` a JSON object as
text, ``ts`` epoch seconds, ``seq`` the log position) or Canal form (an array
of row objects per message). Payloads are handled as ``map<string, variant>``
so numbers keep their value and quoted numbers stay text until a typed read.

"Latest" always means greatest ``ts``, then greatest ``seq``; it is taken with
``max_by`` in a grouped aggregate, which combines partially on the map side.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAYLOAD = "map<string,variant>"
ROUTED_TYPES = ("insert", "update")
ROW_TYPES = ("insert", "update", "bootstrap-insert")
RULES_BROADCAST_MAX_ROWS = 100_000


def payload_map(text: Column | str) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, PAYLOAD)


def op_of(type_col: Column | str = "type") -> Column:
    """Operation name with ``bootstrap-insert`` read as ``insert``."""
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.when(c == "bootstrap-insert", F.lit("insert")).otherwise(c)


def valid_changes(cdc: DataFrame) -> DataFrame:
    """Changes with a table and a payload longer than three characters (drops ``{}``)."""
    return cdc.filter(F.col("table").isNotNull() & F.col("data").isNotNull() & (F.length("data") > 3))


def _is_empty_object(data: Column) -> Column:
    m = payload_map(data)
    return m.isNotNull() & (F.size(m) == 0)


def rules_for_join(rules: DataFrame) -> DataFrame:
    """Routing rules, one per (table, operation), broadcast when their count allows.

    The rule table is configuration of fixed size; it is counted before it is
    broadcast, and joined by shuffle if it ever grows past the bound.
    """
    r = rules.dropDuplicates(["source_table", "operate_type"])
    n = r.count()
    return F.broadcast(r) if n <= RULES_BROADCAST_MAX_ROWS else r


def route_changes(cdc: DataFrame, rules: DataFrame) -> DataFrame:
    """Route valid insert/update changes to 'dim' or 'fact' outputs by their rule.

    Returns ``seq, table, op, sink, sink_table, sink_pk, ts, payload`` where
    ``payload`` keeps only the rule's comma-separated columns (as a JSON object).
    """
    v = valid_changes(cdc).withColumn("op", op_of("type")).filter(F.col("op").isin(*ROUTED_TYPES))
    r = rules_for_join(rules).select("source_table", "operate_type", "sink_type", "sink_table",
                                     "sink_columns", "sink_pk")
    j = v.join(r, (F.col("table") == F.col("source_table")) & (F.col("op") == F.col("operate_type")), "inner")
    sink = (F.when(F.lower("sink_type") == "hbase", F.lit("dim"))
            .when(F.lower("sink_type") == "kafka", F.lit("fact")))
    cols = F.split(F.col("sink_columns"), ",")
    kept = F.map_filter(payload_map("data"), lambda k, _v: F.array_contains(cols, k))
    return j.select(
        "seq", "table", "op", sink.alias("sink"), "sink_table", "sink_pk", "ts",
        F.to_json(kept).alias("payload"),
    ).filter(F.col("sink").isNotNull())


def unrouted_changes(cdc: DataFrame, rules: DataFrame) -> DataFrame:
    """Valid changes that no rule accepts, counted per (table, type)."""
    v = valid_changes(cdc).withColumn("op", op_of("type"))
    r = rules_for_join(rules).select(
        "source_table", "operate_type",
        F.lower("sink_type").isin("hbase", "kafka").alias("_ok"),
    )
    j = v.join(r, (F.col("table") == F.col("source_table")) & (F.col("op") == F.col("operate_type")), "left")
    unrouted = ~F.col("op").isin(*ROUTED_TYPES) | F.col("source_table").isNull() | ~F.coalesce(F.col("_ok"), F.lit(False))
    return j.filter(unrouted).groupBy("table", "type").agg(F.count(F.lit(1)).alias("n"))


def maxwell_fanout(cdc: DataFrame) -> DataFrame:
    """Each non-delete change with a payload, addressed to ``ods_maxwell_<table>``."""
    keep = (F.col("table").isNotNull() & F.col("data").isNotNull() & ~_is_empty_object(F.col("data"))
            & (F.coalesce(F.col("type"), F.lit("")) != "delete"))
    return cdc.filter(keep).select(
        "seq", F.concat(F.lit("ods_maxwell_"), F.col("table")).alias("topic"), "type", "data",
    )


def canal_fanout(canal: DataFrame) -> DataFrame:
    """One raw row per inserted row of Canal INSERT messages, addressed to ``ods_canal_<table>``."""
    return canal.filter((F.col("type") == "INSERT") & F.col("data").isNotNull()).select(
        "id", F.concat(F.lit("ods_canal_"), F.col("table")).alias("topic"),
        F.posexplode("data").alias("pos", "row"),
    ).select("id", F.col("pos").cast("int").alias("pos"), "topic", "row")


def unified_change_feed(cdc: DataFrame, canal: DataFrame) -> DataFrame:
    """One feed over both change formats, one row per changed row."""
    mx = cdc.filter(
        F.col("table").isNotNull() & F.col("data").isNotNull() & ~_is_empty_object(F.col("data"))
        & F.col("type").isin("insert", "update", "delete", "bootstrap-insert")
    ).select(
        F.lit("maxwell").alias("source"), F.col("seq").alias("position"), F.lit(0).alias("pos"),
        "table", op_of("type").alias("op"), (F.col("ts") * 1000).alias("change_ms"),
        F.col("data").alias("row"),
    )
    cn = canal.filter(
        (F.col("is_ddl") == F.lit(False)) & F.col("type").isin("INSERT", "UPDATE", "DELETE")
    ).select(
        F.lit("canal").alias("source"), F.col("id").alias("position"), "table",
        F.lower("type").alias("op"), F.col("es").alias("change_ms"),
        F.posexplode("data").alias("pos", "row"),
    ).select("source", "position", F.col("pos").cast("int").alias("pos"), "table", "op", "change_ms", "row")
    return mx.unionByName(cn)


def dimension_cells(routed: DataFrame) -> DataFrame:
    """The latest value of every column ``k`` of every dimension row, as JSON text, with the ``ts`` and ``seq`` of its change."""
    return changed_cells(dimension_changes(routed))


def dimension_changes(routed: DataFrame) -> DataFrame:
    """Routed dimension changes as ``sink_table``, ``pk``, ``row`` (the rule's columns as a JSON object), ``ts`` and ``seq``."""
    return routed.filter(F.col("sink") == "dim").select("sink_table", payload_key().alias("pk"), F.col("payload").alias("row"), "ts", "seq")


def changed_cells(changes: DataFrame) -> DataFrame:
    """The latest value of every column that ``changes`` carry."""
    return latest_cells(changes.select("sink_table", "pk", "ts", "seq", F.explode(payload_map("row")).alias("k", "v")).withColumn("v", F.to_json("v")))


def payload_key() -> Column:
    """The value of a routed change's key column, as text."""
    return F.try_variant_get(payload_map("payload")[F.col("sink_pk")], "$", "string")


def latest_cells(cells: DataFrame) -> DataFrame:
    return cells.groupBy("sink_table", "pk", "k").agg(F.max_by(F.struct("v", "ts", "seq"), F.struct("ts", "seq")).alias("c")).select(
        "sink_table", "pk", "k", "c.v", "c.ts", "c.seq")


def dimension_rows(cells: DataFrame) -> DataFrame:
    """Dimension rows as JSON objects, from the latest value of each of their columns."""
    return cells.groupBy("sink_table", "pk").agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("k", F.parse_json("v"))))).alias("row"))


def dimension_upsert(routed: DataFrame) -> DataFrame:
    """Current row per (sink_table, key) from routed dimension changes.

    Each column takes the value of the latest change that carries it, even a
    null; columns a change leaves out keep their earlier value. Replaying a
    change again leaves the result unchanged.
    """
    return dimension_rows(dimension_cells(routed))


def dimension_versions(changes: DataFrame, columns: list[str]) -> DataFrame:
    """Every version of each dimension row, with the time from which and until which it was valid.

    ``changes`` are those of ``dimension_changes``, which carry some of ``columns``. Changes of one second make one
    version, and a version equal to the one before is left out. A key thus has at most one row a second to go through.
    """
    row, at = F.from_json("row", PAYLOAD), ["sink_table", "pk", "ts"]
    carried = changes.select(*at, "seq", row.alias("m"))
    seconds = carried.groupBy(*at).agg(*(
        F.max_by(F.coalesce(F.to_json(F.col("m")[c]), F.lit("null")), F.when(F.map_contains_key("m", F.lit(c)), F.col("seq"))).alias(f"c{i}")
        for i, c in enumerate(columns)))
    key = Window.partitionBy("sink_table", "pk").orderBy("ts")
    cells = F.array(*(F.struct(F.lit(c).alias("k"), F.last(f"c{i}", True).over(key).alias("v")) for i, c in enumerate(columns)))
    merged = seconds.select(*at, F.filter(cells, lambda c: c["v"].isNotNull()).alias("cells"))
    changed = merged.withColumn("before", F.lag("cells").over(key)).filter("size(cells) > 0 and not cells <=> before")
    return changed.select(
        "sink_table", "pk", F.timestamp_seconds("ts").alias("valid_from"), F.timestamp_seconds(F.lead("ts").over(key)).alias("valid_to"),
        F.to_json(F.map_from_entries(F.transform("cells", lambda c: F.struct(c["k"], F.parse_json(c["v"]))))).alias("row"))


# Catalogue and reference tables: their size follows the product range, not the
# traffic. Their latest versions are found in one shared pass over the change
# log (see latest_catalogue_rows). Tables that grow with users or orders
# (user_info, coupon_use) are deduplicated on their own, so a job that needs
# only the catalogue never shuffles them.
CATALOGUE_TABLES = (
    "base_province", "sku_info", "spu_info", "base_trademark", "base_category3",
    "activity_info", "activity_sku", "activity_rule", "coupon_info", "coupon_range", "holiday_info",
)


def _row_changes(cdc: DataFrame, tables: tuple[str, ...], key: str) -> DataFrame:
    return cdc.filter(
        F.col("table").isin(*tables) & F.col("type").isin(*ROW_TYPES) & F.col("data").isNotNull()
        & ~_is_empty_object(F.col("data"))
    ).select("table", "ts", "seq", "data",
             F.try_variant_get(F.try_parse_json("data"), f"$.{key}", "bigint").alias("_k"))


def latest_catalogue_rows(cdc: DataFrame) -> DataFrame:
    """Latest payload per (table, id) of every catalogue table, in one scan and one shuffle.

    The result column ``latest`` is a struct of ``table`` and ``data``. A job
    picks its tables by filtering on ``latest.table``, an aggregate output that
    the optimizer cannot push below the aggregation, so all lookups of a job
    share the same scan and exchange of the change log instead of scanning it
    once per dimension.
    """
    rows = _row_changes(cdc, CATALOGUE_TABLES, "id")
    return rows.groupBy("table", "_k").agg(
        F.max_by(F.struct("table", "data"), F.struct("ts", "seq")).alias("latest"))


class CurrentRows(Protocol):
    """Dimension tables that are kept up to date elsewhere."""

    def current_rows(self, table: str, fields: dict[str, str]) -> DataFrame: ...


def current_rows(cdc: DataFrame | CurrentRows, table: str, fields: dict[str, str], key: str = "id") -> DataFrame:
    """Current typed rows of one source table: the latest insert or update per key.

    ``fields`` maps payload keys to Spark SQL types; values are read with
    ``try_variant_get``, so quoted numbers are accepted and bad values become null.
    Stored dimension tables may stand for the change log.
    """
    if not isinstance(cdc, DataFrame):
        return cdc.current_rows(table, fields)
    if table in CATALOGUE_TABLES and key == "id":
        latest = latest_catalogue_rows(cdc).filter(F.col("latest.table") == table).select(
            F.col("latest.data").alias("data"))
    else:
        rows = _row_changes(cdc, (table,), key)
        latest = rows.groupBy("_k").agg(F.max_by("data", F.struct("ts", "seq")).alias("data"))
    v = F.try_parse_json("data")
    return latest.select(
        *[F.try_variant_get(v, f"$.{name}", typ).alias(name) for name, typ in fields.items()]
    )


def order_table_replay(cdc: DataFrame) -> DataFrame:
    """Replay order changes, deletes included: the last change per id decides."""
    rows = cdc.filter(
        (F.col("table") == "order_info") & F.col("data").isNotNull() & ~_is_empty_object(F.col("data"))
        & F.col("type").isin("insert", "bootstrap-insert", "update", "delete")
    ).select("ts", "seq", "type", "data",
             F.try_variant_get(F.try_parse_json("data"), "$.id", "bigint").alias("id"))
    last = rows.groupBy("id").agg(F.max_by(F.struct("type", "data"), F.struct("ts", "seq")).alias("l"))
    return last.filter(F.col("l.type") != "delete").select("id", F.col("l.data").alias("row"))
