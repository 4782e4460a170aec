"""Streams over orders, payments and database changes whose stored results end equal to the batch jobs.

Rows of different streams meet in ``order_history``: a pair counts however late
one of its rows comes, and repeated rows count once. Each micro-batch writes
what it adds and then renews only the hours that this touches. A batch that runs
again after a stop therefore writes the same. Stored tables merge their parts,
so a batch opens no more files after a year than after an hour. Names come from
the dimensions when the results are read, so a later change of a name reaches
rows stored earlier too.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporia.functions import timecols as tc
from emporia.functions.money import MONEY
from emporia.operators import cdc, logs, orders, stats
from emporia.plans.dimensions import DimensionTables
from emporia.sources import sinks
from emporia.sources.batches import BatchTable
from emporia.streaming.jobs import stream_table
from emporia.streaming.order_history import HOUR, HourTable, OrderHistory, Rows, added, apart, by_hour, hours_of, together


def start(rows: DataFrame, write: Callable[[DataFrame, int], None], root: str, name: str, trigger_seconds: int = 5,
          available_now: bool = False) -> StreamingQuery:
    """Run ``write`` on every micro-batch of ``rows``, with the progress kept under ``root``.

    ``write`` reads its batch several times. A stored copy, which goes after
    that, lets each time open only the tables and columns it needs; unpacked in
    memory, the rows of one file would take many times its size.
    """
    def kept(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{root}/arrived/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        try:
            write(spark.read.schema(batch.schema).parquet(path), batch_id)
        finally:
            sinks.remove_staging(spark, path)

    writer = rows.writeStream.queryName(name).foreachBatch(kept).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")).start()


def renew_hours(rows: DataFrame, batch_id: int, parts: str, table: str, renew: Callable[[DataFrame], DataFrame]) -> None:
    """Add the rows of a batch to ``parts`` and write the hours they touch anew to ``table``.

    ``renew`` turns all rows of some hours, from this batch and those before
    it, into the rows that ``table`` holds for them.
    """
    known = HourTable(rows.sparkSession, parts, rows.schema)
    known.add(rows, batch_id)
    if touched := hours_of(known.batch(batch_id)):
        (renew(known.read_hours(touched, batch_id)).hint("rebalance", *HOUR).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*HOUR).parquet(table))


def lines_of(rows: Rows, within_ms: int = 5_000) -> DataFrame:
    """Order lines with their order, where both lie within so long of each other."""
    return orders.interval_lines(rows["order_detail"], rows["order_info"], -within_ms, within_ms)


# ---------------------------------------------------------------- payments


NO_NAMES = ("spu_id", "tm_id", "category3_id")


def payment_lines(payments: DataFrame, wide: DataFrame) -> DataFrame:
    """Payments with the lines they pay for, without the ids that the SKU dimension adds."""
    return orders.payment_wide(payments, wide.withColumns({c: F.lit(None).cast("bigint") for c in NO_NAMES})).drop(*NO_NAMES)


PAID_KEY = ("payment_id", "detail_id")
PAYMENT_TABLES = ("payment_info", "order_info", "order_detail")


def run_payment_wide_stream(spark: SparkSession, data_dir: str, root: str, skus: DataFrame, available_now: bool = False,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Attach payments to the lines of their order; rows go to ``rows`` and, with the ids of ``skus``, to the topic ``payment_wide``."""
    history = OrderHistory(spark, data_dir, f"{root}/history", PAYMENT_TABLES)

    def write(batch: DataFrame, batch_id: int) -> None:
        now, before = history.add(apart(batch, PAYMENT_TABLES), batch_id)
        rows = added(now, before, lambda t: payment_lines(t["payment_info"], lines_of(t)), PAID_KEY).withColumn("dt", tc.local_date("order_create_time"))
        table = BatchTable(spark, f"{root}/rows", rows.schema, ("dt",))
        new = table.add(rows, batch_id).drop("dt")
        sinks.publish(with_sku_ids(new, skus).withColumn("topic", F.lit("payment_wide")), f"{root}/topics", str(batch_id))

    return start(together(spark, data_dir, PAYMENT_TABLES, max_files_per_trigger), write, root, "payment_wide", available_now=available_now)


PAYMENT_SCHEMA = """payment_id bigint, payment_create_time timestamp, callback_time timestamp, payment_type string, total_amount decimal(18,2), user_id bigint,
    order_id bigint, detail_id bigint, sku_id bigint, sku_name string, order_price decimal(18,2), sku_num bigint, split_total_amount decimal(18,2),
    province_id bigint, order_create_time timestamp, dt date"""


def stored_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments with the lines they pay for, as stored."""
    return BatchTable(spark, f"{root}/rows", PAYMENT_SCHEMA, ("dt",)).read().drop("dt")


def with_sku_ids(rows: DataFrame, skus: DataFrame) -> DataFrame:
    """``rows`` with the product family, brand and category of their SKU."""
    return rows.join(skus.select("sku_id", *NO_NAMES), "sku_id", "left").select(*rows.columns, *NO_NAMES)


# ---------------------------------------------------------------- order lines and provinces


def run_order_wide_stream(spark: SparkSession, data_dir: str, root: str, available_now: bool = False, max_files_per_trigger: int | None = None,
                          window_ms: int = 10_000) -> StreamingQuery:
    """Join lines to orders placed within seconds of them in ``lines``, and keep the amount and orders of each province and window in ``provinces``."""
    history = OrderHistory(spark, data_dir, f"{root}/history")

    def renew(known: DataFrame) -> DataFrame:
        return known.groupBy(*HOUR, tc.window_start_ts("create_time", window_ms).alias("stt"), "province_id").agg(
            F.sum("split_total_amount").cast(MONEY).alias("order_amount"), F.count_distinct("order_id").alias("order_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = added(*history.add(apart(batch, history.names), batch_id), lines_of, ("detail_id",))
        renew_hours(by_hour(new, "create_time"), batch_id, f"{root}/lines", f"{root}/provinces", renew)

    return start(together(spark, data_dir, history.names, max_files_per_trigger), write, root, "order_wide", available_now=available_now)


LINE_SCHEMA = """detail_id bigint, order_id bigint, sku_id bigint, sku_name string, order_price decimal(18,2), sku_num bigint, split_total_amount decimal(18,2),
    split_activity_amount decimal(18,2), split_coupon_amount decimal(18,2), user_id bigint, province_id bigint, order_status string, total_amount decimal(18,2),
    activity_reduce_amount decimal(18,2), coupon_reduce_amount decimal(18,2), original_total_amount decimal(18,2), feight_fee decimal(18,2),
    create_time timestamp, dt date"""


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with their order, as stored."""
    return BatchTable(spark, f"{root}/lines", LINE_SCHEMA, ("dt",)).read().drop("dt")


def named_provinces(amounts: DataFrame, provinces: DataFrame, window_ms: int = 10_000) -> DataFrame:
    """Province statistics from stored amounts, with the names and codes of ``provinces``."""
    names = provinces.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"), "area_code", "iso_code", "iso_3166_2")
    return amounts.join(names, "province_id", "left").select(
        "stt", tc.plus_ms("stt", window_ms).alias("edt"), *names.columns, "order_amount", "order_count")


# ---------------------------------------------------------------- brand amounts


def run_brand_amount_stream(spark: SparkSession, data_dir: str, root: str, available_now: bool = False,
                            max_files_per_trigger: int | None = None, window_ms: int = 5_000, ttl_s: int = 600) -> StreamingQuery:
    """Keep the allocated amount per SKU and window of the order's time in ``amounts``.

    All lines of an order belong to the hour of the order, so a line that comes
    late changes the shares of the others within that hour only.
    """
    history = OrderHistory(spark, data_dir, f"{root}/history")

    def pairs(t: Rows) -> DataFrame:
        return lines_of(t, ttl_s * 1000).select(
            F.col("detail_id").alias("id"), "order_id", "sku_id", "order_price", "sku_num", "total_amount", "original_total_amount", "create_time")

    def renew(known: DataFrame) -> DataFrame:
        return orders.allocate(known).groupBy(*HOUR, tc.window_start_ts("create_time", window_ms).alias("stat_time"), "sku_id").agg(
            F.sum("final_detail_amount").cast(MONEY).alias("amount"))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = added(*history.add(apart(batch, history.names), batch_id), pairs, ("id",))
        renew_hours(by_hour(new, "create_time"), batch_id, f"{root}/pairs", f"{root}/amounts", renew)

    return start(together(spark, data_dir, history.names, max_files_per_trigger), write, root, "brand_amount", available_now=available_now)


def brand_amounts(amounts: DataFrame, skus: DataFrame) -> DataFrame:
    """Amounts per window and brand from amounts per window and SKU; SKUs without a brand form one group."""
    return amounts.join(skus.select("sku_id", "tm_id", "tm_name"), "sku_id", "left").groupBy("stat_time", F.col("tm_id").alias("trademark_id")).agg(
        F.max("tm_name").alias("trademark_name"), F.sum("amount").cast(MONEY).alias("amount"))


# ---------------------------------------------------------------- orders and buyers


ORDER_SCHEMA = """id bigint, user_id bigint, province_id bigint, order_status string, total_amount decimal(18,2),
    original_total_amount decimal(18,2), feight_fee decimal(18,2), create_time timestamp,
    activity_reduce_amount decimal(18,2), coupon_reduce_amount decimal(18,2), dt date, hr string"""
FIRST_SCHEMA = "user_id bigint, first struct<create_time: timestamp, id: bigint>, bucket int"
#: Folders that buyers are spread over; a batch opens those of its own buyers.
BUYER_BUCKETS = 64


def order_table(spark: SparkSession, root: str) -> HourTable:
    return HourTable(spark, f"{root}/orders", ORDER_SCHEMA)


def first_order_table(spark: SparkSession, root: str) -> BatchTable:
    """The oldest order of each buyer; of several rows the oldest decides."""
    return BatchTable(spark, f"{root}/firsts", FIRST_SCHEMA, ("bucket",), lambda rows: rows.groupBy("user_id", "bucket").agg(F.min("first").alias("first")))


def run_order_info_stream(spark: SparkSession, data_dir: str, root: str, dimensions: tuple[DataFrame, DataFrame], available_now: bool = False,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep placed orders by local day and hour in ``orders``, and every buyer once in ``buyers``.

    A buyer's first order may turn up after later ones. ``firsts`` therefore
    gets a row whenever a batch brings an older order of a buyer; the oldest decides.
    Enriched orders are published to the topic ``order_info``.
    """
    kept, firsts = order_table(spark, root), first_order_table(spark, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        placed = by_hour(orders.placed_orders(batch), "create_time").select(*kept.schema.names)
        # Copies of an order have its time, so they can only be in its own hour.
        known_orders = kept.read_hours(hours_of(placed), batch_id - 1).select("id")
        rows = kept.add(placed.join(known_orders, "id", "left_anti"), batch_id)
        oldest = rows.groupBy("user_id").agg(F.min(F.struct("create_time", "id")).alias("first")).withColumn(
            "bucket", F.pmod(F.xxhash64("user_id"), F.lit(BUYER_BUCKETS)).cast("int"))
        places = firsts.places_of(oldest)
        known = firsts.read(batch_id - 1, places).groupBy("user_id").agg(F.min("first").alias("known"))
        new = oldest.join(known, "user_id", "left").filter("known is null or first < known")
        firsts.add(new, batch_id)
        new.filter("known is null").select("user_id", F.lit("1").alias("if_consumed")).write.mode("overwrite").parquet(f"{root}/buyers/batch={batch_id}")
        published = enriched_orders(rows, firsts.read(batch_id, places), dimensions)
        sinks.publish(published.withColumn("topic", F.lit("order_info")), f"{root}/topics", str(batch_id))

    return start(stream_table(spark, data_dir, "order_info", max_files_per_trigger), write, root, "order_info", available_now=available_now)


def stored_orders(spark: SparkSession, root: str) -> DataFrame:
    return order_table(spark, root).read()


def stored_firsts(spark: SparkSession, root: str) -> DataFrame:
    return first_order_table(spark, root).read()


def enriched_orders(rows: DataFrame, firsts: DataFrame, dimensions: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Stored orders with province and user attributes and the first-order flag as ``firsts`` has it."""
    first = firsts.groupBy("user_id").agg(F.min("first").alias("first")).select(F.col("first.id").alias("first_order_id"))
    return orders.enrich_orders(rows.drop(*HOUR), first, dimensions).select(*orders.ENRICHED_ORDER_COLUMNS)


# ---------------------------------------------------------------- database changes


def run_change_routing_stream(spark: SparkSession, data_dir: str, root: str, rules: DataFrame, available_now: bool = False,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish facts to ``facts`` and add dimension changes to the tables of ``dimensions``, making those that are missing.

    Changes without a rule are counted in ``unrouted``.
    """
    tables = DimensionTables(spark, f"{root}/dimensions", rules)
    tables.provision()

    def write(batch: DataFrame, batch_id: int) -> None:
        routed = cdc.route_changes(batch, rules)
        facts = routed.filter(F.col("sink") == "fact").select(
            F.col("sink_table").alias("topic"), "seq", cdc.payload_key().alias("pk"), F.col("payload").alias("row"))
        sinks.write_batch(facts, f"{root}/facts", str(batch_id), "topic")
        tables.upsert(routed, batch_id)
        cdc.unrouted_changes(batch, rules).write.mode("overwrite").parquet(f"{root}/unrouted/batch={batch_id}")

    return start(stream_table(spark, data_dir, "db_changes", max_files_per_trigger), write, root, "change_routing", available_now=available_now)


def routed_outputs(spark: SparkSession, root: str, rules: DataFrame) -> DataFrame:
    """Published facts and current dimension rows, together."""
    facts = spark.read.schema("topic string, seq bigint, pk string, row string, batch string").parquet(f"{root}/facts")
    return facts.select(F.lit("fact").alias("sink"), F.col("topic").alias("sink_table"), "pk", "seq", "row").unionByName(
        DimensionTables(spark, f"{root}/dimensions", rules).rows().select(F.lit("dim").alias("sink"), "sink_table", "pk", F.lit(None).cast("bigint").alias("seq"), "row"))


# ---------------------------------------------------------------- product statistics


#: Kinds of rows whose orders are counted once per window and SKU, with the count that they feed.
ORDER_COUNTS = {"order": "order_ct", "payment": "paid_order_ct", "refund": "refund_order_ct"}
VIEW_COUNTS = ("display_ct", "click_ct")
SUMMED = [c for c in (*stats.PRODUCT_COUNTS, *stats.PRODUCT_AMOUNTS) if c not in ORDER_COUNTS.values()]


PRODUCT_TABLES = ("app_log", "favor_info", "cart_info", "refund_info", "comment_info", *PAYMENT_TABLES)


def sku_views(log: DataFrame) -> DataFrame:
    """Impressions of SKUs and looks at their own pages, one row each."""
    return logs.page_rows(log).select(F.timestamp_millis("ts").alias("create_time"), F.explode(stats.sku_views()).alias("m")).select("create_time", "m.*")


def per_order(rows: DataFrame) -> DataFrame:
    """Product events with one row for each window, SKU, kind and order."""
    return rows.groupBy("stt", "sku_id", "kind", "order_id").agg(*[F.sum(c).cast(MONEY if c in stats.PRODUCT_AMOUNTS else "bigint").alias(c) for c in SUMMED])


def product_events(batch: Rows, wide: DataFrame, paid: DataFrame, window_ms: int) -> DataFrame:
    """What a batch says about each SKU, as rows of one form: window, SKU, kind, order and measures.

    ``wide`` and ``paid`` are the order lines and payments that it adds. Of the log it has the ``sku_views``.
    These outnumber all other rows and have two measures only, so they are summed before they take the common form.
    """
    def event(rows: DataFrame, kind: str, time: str = "create_time", order: str | None = None, **measures: object) -> DataFrame:
        given = {c: F.col(v) if isinstance(v, str) else F.lit(v) if isinstance(v, int) else v for c, v in measures.items()}
        return rows.select(
            tc.window_start_ts(time, window_ms).alias("stt"), "sku_id", F.lit(kind).alias("kind"),
            (F.col(order) if order else F.lit(None)).cast("bigint").alias("order_id"),
            *[given.get(c, F.lit(0)).cast(MONEY if c in stats.PRODUCT_AMOUNTS else "bigint").alias(c) for c in SUMMED])

    views = batch["app_log"].groupBy(tc.window_start_ts("create_time", window_ms).alias("stt"), "sku_id").agg(F.sum("d").alias("d"), F.sum("c").alias("c"))
    others = [
        event(batch["favor_info"].filter(F.coalesce("is_cancel", F.lit("")) != "1"), "favor", favor_ct=1),
        event(batch["cart_info"], "cart", cart_ct=1),
        event(wide, "order", order="order_id", order_sku_num="sku_num", order_amount="split_total_amount"),
        event(paid, "payment", "order_create_time", "order_id", payment_amount="split_total_amount"),
        event(batch["refund_info"], "refund", order="order_id", refund_amount="refund_amount"),
        event(batch["comment_info"], "comment", comment_ct=1, good_comment_ct=F.coalesce((F.col("appraise") == "1201").cast("int"), F.lit(0))),
    ]
    return event(views, "view", "stt", display_ct="d", click_ct="c").unionByName(per_order(reduce(DataFrame.unionByName, others)))


def product_measures(events: DataFrame) -> DataFrame:
    """All measures of each window and SKU, from the events of some hours.

    Views are summed apart from the others, with their own two measures only. Sums without
    a time or SKU stay apart in the result; ``stats.product_stats`` adds them up.
    """
    is_view, keys = F.col("kind") == "view", ["stt", "sku_id"]
    views = events.filter(is_view).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in VIEW_COUNTS])
    counts = [F.count(F.when(F.col("kind") == kind, F.col("order_id"))).alias(c) for kind, c in ORDER_COUNTS.items()]
    others = per_order(events.filter(~is_view)).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMMED if c not in VIEW_COUNTS], *counts)
    return views.join(others, keys, "full").fillna(0, subset=[*stats.PRODUCT_COUNTS, *stats.PRODUCT_AMOUNTS])


def run_product_stats_stream(spark: SparkSession, data_dir: str, root: str, available_now: bool = False,
                             max_files_per_trigger: int | None = None, window_ms: int = 10_000) -> StreamingQuery:
    """Keep the measures of every SKU and window in ``measures``, by local day and hour."""
    history = OrderHistory(spark, data_dir, f"{root}/history", PAYMENT_TABLES)

    def renew(known: DataFrame) -> DataFrame:
        return by_hour(product_measures(known), "stt")

    def write(batch: DataFrame, batch_id: int) -> None:
        tables = apart(batch, PRODUCT_TABLES)
        now, before = history.add(tables, batch_id)
        paid = added(now, before, lambda t: payment_lines(t["payment_info"], lines_of(t)), PAID_KEY)
        events = product_events(tables, added(now, before, lines_of, ("detail_id",)), paid, window_ms)
        renew_hours(by_hour(events, "stt"), batch_id, f"{root}/events", f"{root}/measures", renew)

    rows = together(spark, data_dir, PRODUCT_TABLES, max_files_per_trigger, {"app_log": sku_views})
    return start(rows, write, root, "product_stats", available_now=available_now)


# ---------------------------------------------------------------- waiting orders and lines


WAITING = "kind string, id bigint, order_id bigint, arrived timestamp"


def now_utc() -> datetime:
    return datetime.now(UTC)


def run_order_buffered_stream(spark: SparkSession, data_dir: str, root: str, available_now: bool = False, max_files_per_trigger: int | None = None,
                              wait_s: int = 600, clock: Callable[[], datetime] = now_utc) -> StreamingQuery:
    """Join orders and lines that arrive in either order and keep the allocated lines in ``wide``, by the order's day and hour.

    A row waits ``wait_s`` seconds for its partner, from when ``clock`` says it
    arrived. The first batch after that puts it in ``unmatched``, and a partner
    that comes later doesn't count. ``waiting`` has the rows that still wait.
    """
    history = OrderHistory(spark, data_dir, f"{root}/history")

    def pairs(t: Rows) -> DataFrame:
        l_, o = t["order_detail"].alias("l"), t["order_info"].alias("o")
        apart_us = lambda c: F.abs(F.unix_micros(f"l.{c}") - F.unix_micros(f"o.{c}"))
        near = (apart_us("create_time") <= wait_s * 1_000_000) & (apart_us("arrived") <= wait_s * 1_000_000)
        return l_.join(o, (F.col("l.order_id") == F.col("o.id")) & near).select(
            F.col("l.id").alias("order_detail_id"), "l.order_id", "o.order_status", "o.create_time", "o.user_id", "l.sku_id",
            F.col("l.order_price").alias("sku_price"), "l.sku_num", "l.sku_name",
            (F.col("o.activity_reduce_amount") + F.col("o.coupon_reduce_amount")).cast(MONEY).alias("benefit_reduce_amount"),
            "o.original_total_amount", "o.feight_fee", F.col("o.total_amount").alias("final_total_amount"), "o.province_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = clock()
        now, before = history.add(apart(batch, history.names), batch_id, arrived)
        new = added(now, before, pairs, ("order_detail_id",)).persist()
        renew_hours(by_hour(new, "create_time"), batch_id, f"{root}/pairs", f"{root}/wide", lambda known: orders.allocate(
            known, "final_total_amount", part_price="sku_price", line_key="order_detail_id"))
        came = [now[n].join(before[n].select("id"), "id", "left_anti").select(F.lit(kind).alias("kind"), "id", F.col(order).alias("order_id"), "arrived")
                for n, kind, order in (("order_detail", "line", "order_id"), ("order_info", "order", "id"))]
        found = new.select(F.lit("line").alias("kind"), F.col("order_detail_id").alias("id")).unionByName(
            new.select(F.lit("order").alias("kind"), F.col("order_id").alias("id")).distinct())
        # A line that comes for an order which has others already finds it in the history, so each row leaves once.
        left = waiting_rows(spark, root, batch_id - 1).unionByName(came[0]).unionByName(came[1]).join(found, ["kind", "id"], "left_anti").persist()
        over = F.col("arrived") < F.lit(arrived - timedelta(seconds=wait_s))
        left.filter(~over).select("kind", "id", "order_id", "arrived").write.mode("overwrite").parquet(f"{root}/waiting/batch={batch_id}")
        left.filter(over).select("order_id", F.when(F.col("kind") == "line", F.col("id")).alias("order_detail_id")).write.mode("overwrite").parquet(
            f"{root}/unmatched/batch={batch_id}")
        left.unpersist()
        new.unpersist()

    return start(together(spark, data_dir, history.names, max_files_per_trigger), write, root, "order_buffered", available_now=available_now)


def waiting_rows(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Orders and lines that waited for a partner after a batch."""
    path = f"{root}/waiting/batch={batch_id}"
    return spark.read.schema(WAITING).parquet(path) if sinks.path_exists(spark, path) else spark.createDataFrame([], WAITING)


def named_lines(wide: DataFrame, firsts: DataFrame, dimensions: tuple[DataFrame, DataFrame], skus: DataFrame) -> DataFrame:
    """Allocated lines with names from the dimensions and the first-order flag as ``firsts`` has it."""
    provinces, users = dimensions
    first = firsts.groupBy("user_id").agg(F.min("first").alias("first")).select(F.col("first.id").alias("first_id"))
    names = skus.select(F.col("sku_id").alias("_sku"), *NO_NAMES, "spu_name", "tm_name", "category3_name")
    return (wide.join(provinces, wide["province_id"] == provinces["_pid"], "left").join(users, wide["user_id"] == users["_uid"], "left")
            .join(names, wide["sku_id"] == names["_sku"], "left").join(first, wide["order_id"] == first["first_id"], "left")
            .withColumn("if_first_order", F.when(F.col("first_id").isNull(), "0").otherwise("1")).select(*orders.WIDE_COLUMNS))


# ---------------------------------------------------------------- collector lines


LOG_SCHEMA = """mid string, ts bigint, is_new_sent string, dt date, page_id string, item string, item_type string, entry string,
    line string, kind string, batch bigint"""


def run_log_split_stream(spark: SparkSession, data_dir: str, root: str, available_now: bool = False,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Split raw collector lines into a table each of launches, pages and displays, and one of unusable lines.

    The tables are the folders ``kind=...`` of ``log``. ``claims`` keeps the first day of each batch on which a device said it was new.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        logs.split_lines(batch).withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("kind", "batch").parquet(f"{root}/log")
        split = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log").filter((F.col("batch") == batch_id) & F.col("kind").isin("launch", "page"))
        split.filter("is_new_sent = '1'").groupBy("mid").agg(F.min("dt").alias("dt")).write.mode("overwrite").parquet(f"{root}/claims/batch={batch_id}")

    return start(stream_table(spark, data_dir, "log_lines", max_files_per_trigger), write, root, "log_split", available_now=available_now)


def split_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Launches, pages and displays together, with each device's claim to be new repaired over all days."""
    rows = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log").filter("kind <> 'unusable'")
    claims = spark.read.schema("mid string, dt date").parquet(f"{root}/claims").groupBy("mid").agg(F.min("dt").alias("dt"))
    return logs.apply_new_flag(rows, claims).select("kind", "mid", "ts", "is_new", "page_id", "item", "item_type", "entry")
