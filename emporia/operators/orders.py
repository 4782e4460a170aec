"""Orders: current versions, first orders, order-line joins and amount allocation.

Order headers are stored once per status version; lines, payments and carts
may repeat exactly. Every operator removes repeats by key before joining.
Joins between orders and lines are equi-joins on ``order_id`` with a time
condition, so they shuffle once on the order key; an order's lines are few,
which bounds every per-order window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import timecols as tc
from emporia.functions.money import MONEY, share_of, zero
from emporia.operators import dims
from emporia.operators.relational import key_counts
from emporia.session import stored_table

PLACED = "1001"
NEVER = -(2 ** 62)


def order_status_latest(order_info: DataFrame) -> DataFrame:
    """The newest stored version of each order (null operate_time is oldest; ties by status)."""
    cols = order_info.columns
    newest = F.struct(F.coalesce(F.unix_micros("operate_time"), F.lit(NEVER)).alias("t"), F.col("order_status"))
    return order_info.groupBy("id").agg(F.max_by(F.struct(*cols), newest).alias("o")).select("o.*")


def unpaid_orders(latest: DataFrame) -> DataFrame:
    return latest.filter(F.col("order_status") == PLACED).select(
        "id", "user_id", "total_amount", "create_time", "expire_time")


def placed_orders(order_info: DataFrame) -> DataFrame:
    """The placed (status 1001) version of each order, once per id."""
    return order_info.filter(F.col("order_status") == PLACED).dropDuplicates(["id"])


def distinct_lines(order_detail: DataFrame) -> DataFrame:
    """Order lines, one per line id (repeated rows of a line are copies)."""
    return order_detail.dropDuplicates(["id"])


def _orders_once(order_info: DataFrame) -> DataFrame:
    return order_info.groupBy("id").agg(
        F.max("user_id").alias("user_id"), F.min("create_time").alias("create_time"))


def _first_orders(orders: DataFrame, history: DataFrame | None) -> DataFrame:
    firsts = orders.groupBy("user_id").agg(F.min(F.struct("create_time", "id")).alias("f"))
    if history is not None:
        firsts = firsts.join(history.select("user_id").distinct(), "user_id", "left_anti")
    return firsts.select("user_id", F.col("f.id").alias("first_order_id"),
                         F.col("f.create_time").alias("first_order_time"))


def first_order_flag(order_info: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """'1' for each user's earliest order (by create_time, then id) unless the user bought before.

    The flag is joined back on the order id, which is unique, so a user with a
    great many orders never concentrates in one task.
    """
    orders = _orders_once(order_info)
    firsts = _first_orders(orders, history).select(F.col("first_order_id").alias("id"), F.lit("1").alias("_f"))
    return orders.join(firsts, "id", "left").select(
        "id", "user_id", "create_time", F.coalesce(F.col("_f"), F.lit("0")).alias("if_first_order"))


def new_buyers(order_info: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Users who become buyers, with the order that made them buyers."""
    return _first_orders(_orders_once(order_info), history)


ENRICHED_ORDER_COLUMNS = (
    "id", "user_id", "province_id", "order_status", "total_amount", "original_total_amount",
    "feight_fee", "create_time", "dt", "province_name", "province_area_code", "province_iso_code",
    "user_age_group", "user_gender", "if_first_order",
)


def order_dimensions(cdc: DataFrame, as_of: _dt.date = dims.DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Provinces and users as placed orders show them, derived from the change log and stored."""
    provinces = stored_table(dims.province_dimension(cdc).select(
        F.col("id").alias("_pid"), F.col("name").alias("province_name"),
        F.col("area_code").alias("province_area_code"), F.col("iso_code").alias("province_iso_code")), "provinces")
    users = stored_table(dims.user_dimension(cdc, as_of).select(
        F.col("id").alias("_uid"), F.col("age_group").alias("user_age_group"),
        F.col("gender_label").alias("user_gender")), "users")
    return provinces, users


def order_info_enriched(order_info: DataFrame, cdc: DataFrame, as_of: _dt.date = dims.DEFAULT_AS_OF,
                        history: DataFrame | None = None, zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Placed orders with province and user attributes and the first-order flag.

    The result also carries the two reduction amounts the wide table needs;
    select ``ENRICHED_ORDER_COLUMNS`` for the stored form.
    """
    placed = placed_orders(order_info)
    firsts = _first_orders(placed.select("id", "user_id", "create_time"), history)
    return enrich_orders(placed, firsts, order_dimensions(cdc, as_of), zone)


def enrich_orders(placed: DataFrame, firsts: DataFrame, dimensions: tuple[DataFrame, DataFrame],
                  zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Placed orders with names from ``order_dimensions``; those whose id is a ``first_order_id`` of ``firsts`` are flagged."""
    prov, users = dimensions
    firsts = firsts.select(F.col("first_order_id").alias("_fid"), F.lit("1").alias("_f"))
    j = (placed.join(prov, placed.province_id == prov._pid, "left")
         .join(users, placed.user_id == users._uid, "left")
         .join(firsts, placed.id == firsts._fid, "left"))
    return j.select(
        *ENRICHED_ORDER_COLUMNS[:8], tc.local_date("create_time", zone).alias("dt"),
        "province_name", "province_area_code", "province_iso_code", "user_age_group", "user_gender",
        F.coalesce(F.col("_f"), F.lit("0")).alias("if_first_order"),
        "activity_reduce_amount", "coupon_reduce_amount",
    )


def order_detail_enriched(order_detail: DataFrame, sku_expanded: DataFrame) -> DataFrame:
    """Lines with SPU, brand and category ids and names of their SKU."""
    lines = distinct_lines(order_detail)
    s = sku_expanded.select(F.col("sku_id").alias("_sku"), "spu_id", "tm_id", "category3_id",
                            "spu_name", "tm_name", "category3_name")
    return lines.join(s, lines.sku_id == s._sku, "left").select(
        "id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time",
        "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name",
    )


def allocate(lines: DataFrame, amount: str = "total_amount", whole: str = "original_total_amount",
             part_price: str = "order_price", part_num: str = "sku_num", order_key: str = "order_id",
             line_key: str = "id", out: str = "final_detail_amount") -> DataFrame:
    """Split ``amount`` over the lines of each order to the cent.

    Every line but the one with the greatest ``line_key`` gets
    round_half_up(price × num × amount / whole, 2); the last takes the
    remainder, so the lines add up to ``amount`` exactly.
    """
    share = share_of(F.col(part_price) * F.col(part_num), F.col(amount), F.col(whole))
    w = Window.partitionBy(order_key)
    x = lines.withColumn("_s", share).withColumn("_last", F.max(line_key).over(w)).withColumn(
        "_sum", F.sum("_s").over(w))
    final = F.when(F.col(line_key) == F.col("_last"), F.col(amount) - (F.col("_sum") - F.col("_s"))).otherwise(
        F.col("_s"))
    return x.withColumn(out, final.cast(MONEY)).drop("_s", "_last", "_sum")


def allocate_order_amount(order_info: DataFrame, order_detail: DataFrame) -> DataFrame:
    orders = placed_orders(order_info).select(F.col("id").alias("_oid"), "total_amount", "original_total_amount")
    lines = distinct_lines(order_detail).select("id", "order_id", "sku_id", "order_price", "sku_num")
    j = lines.join(orders, lines.order_id == orders._oid, "inner").drop("_oid")
    return allocate(j).select(
        F.col("id").alias("detail_id"), "order_id", "sku_id", "order_price", "sku_num",
        "total_amount", "original_total_amount", "final_detail_amount")


def order_wide_allocated(orders_enriched: DataFrame, lines_enriched: DataFrame,
                         ttl_s: int = 600, zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Lines joined to their order within ``ttl_s`` seconds, with the total split to the cent."""
    o = orders_enriched.alias("o")
    l_ = lines_enriched.alias("l")
    cond = (F.col("l.order_id") == F.col("o.id")) & (
        F.abs(F.unix_micros(F.col("l.create_time")) - F.unix_micros(F.col("o.create_time"))) <= ttl_s * 1_000_000)
    j = l_.join(o, cond, "inner").select(
        F.col("l.id").alias("order_detail_id"), F.col("l.order_id").alias("order_id"),
        F.col("o.order_status").alias("order_status"), F.col("o.create_time").alias("create_time"),
        F.col("o.user_id").alias("user_id"), F.col("l.sku_id").alias("sku_id"),
        F.col("l.order_price").alias("sku_price"), F.col("l.sku_num").alias("sku_num"),
        F.col("l.sku_name").alias("sku_name"),
        F.col("o.original_total_amount").alias("original_total_amount"),
        F.col("o.feight_fee").alias("feight_fee"), F.col("o.total_amount").alias("final_total_amount"),
        F.col("o.if_first_order").alias("if_first_order"), F.col("o.province_name").alias("province_name"),
        F.col("o.province_area_code").alias("province_area_code"),
        F.col("o.user_age_group").alias("user_age_group"), F.col("o.user_gender").alias("user_gender"),
        F.col("o.dt").alias("dt"),
        *[F.col(f"l.{c}").alias(c) for c in ("spu_id", "tm_id", "category3_id", "spu_name", "tm_name",
                                             "category3_name")],
        (F.col("o.activity_reduce_amount") + F.col("o.coupon_reduce_amount")).cast(MONEY).alias(
            "benefit_reduce_amount"),
    )
    a = allocate(j, amount="final_total_amount", whole="original_total_amount", part_price="sku_price",
                 part_num="sku_num", order_key="order_id", line_key="order_detail_id")
    return a.select(*WIDE_COLUMNS)


WIDE_COLUMNS = (
    "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "sku_price",
    "sku_num", "sku_name", "benefit_reduce_amount", "original_total_amount", "feight_fee",
    "final_total_amount", "final_detail_amount", "if_first_order", "province_name", "province_area_code",
    "user_age_group", "user_gender", "dt", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name",
    "category3_name",
)


def order_wide_interval(order_info: DataFrame, order_detail: DataFrame, cdc: DataFrame,
                        lo_ms: int = -5000, hi_ms: int = 5000, as_of: _dt.date = dims.DEFAULT_AS_OF,
                        zone: str = tc.SHOP_ZONE, skus: DataFrame | None = None) -> DataFrame:
    """Lines joined to orders placed within [lo, hi] of them, enriched from six dimensions."""
    j = interval_lines(distinct_lines(order_detail), placed_orders(order_info), lo_ms, hi_ms)
    return enrich_wide(j, cdc, as_of, zone, skus)


def interval_lines(lines: DataFrame, placed: DataFrame, lo_ms: int = -5000, hi_ms: int = 5000) -> DataFrame:
    """Each line with its order's columns, when the line's time is within [lo, hi] of the order's.

    The condition is an equality on the order id plus a time range, so the
    same expression serves a batch join and a stream-stream join, where the
    range lets Spark drop joined state once the watermarks pass it.
    """
    o = placed.alias("o")
    l_ = lines.alias("l")
    cond = ((F.col("l.order_id") == F.col("o.id"))
            & (F.col("l.create_time") >= F.col("o.create_time") + F.make_dt_interval(secs=F.lit(lo_ms / 1000)))
            & (F.col("l.create_time") <= F.col("o.create_time") + F.make_dt_interval(secs=F.lit(hi_ms / 1000))))
    return l_.join(o, cond, "inner").select(
        F.col("l.id").alias("detail_id"), F.col("l.order_id").alias("order_id"),
        F.col("l.sku_id").alias("sku_id"), F.col("l.sku_name").alias("sku_name"),
        F.col("l.order_price").alias("order_price"), F.col("l.sku_num").alias("sku_num"),
        F.col("l.split_total_amount").alias("split_total_amount"),
        F.col("l.split_activity_amount").alias("split_activity_amount"),
        F.col("l.split_coupon_amount").alias("split_coupon_amount"),
        *[F.col(f"o.{c}").alias(c) for c in ("user_id", "province_id", "order_status", "total_amount",
                                             "activity_reduce_amount", "coupon_reduce_amount",
                                             "original_total_amount", "feight_fee", "create_time")],
    )


def enrich_wide(j: DataFrame, cdc: DataFrame, as_of: _dt.date = dims.DEFAULT_AS_OF,
                zone: str = tc.SHOP_ZONE, skus: DataFrame | None = None) -> DataFrame:
    """Joined lines with user age and gender, province codes and SKU, SPU, brand and category names.

    The dimensions are derived from the change log and stored once, so a
    stream's batches don't read the log again. ``skus`` takes a stored SKU
    dimension where the caller has one.
    """
    local = tc.local_micros("create_time", zone)
    users = stored_table(dims.current_rows(cdc, "user_info", dims.USER_FIELDS).select(
        F.col("id").alias("_uid"),
        (F.lit(as_of.year) - F.year(F.try_to_date("birthday", "yyyy-MM-dd"))).cast("int").alias("user_age"),
        F.col("gender").alias("user_gender")), "users")
    prov = stored_table(dims.province_dimension(cdc).select(
        F.col("id").alias("_pid"), F.col("name").alias("province_name"),
        F.col("area_code").alias("province_area_code"), F.col("iso_code").alias("province_iso_code"),
        F.col("iso_3166_2").alias("province_3166_2_code")), "provinces")
    sku = (skus if skus is not None else stored_table(dims.sku_dimension_expanded(cdc, zone), "skus")).select(
        F.col("sku_id").alias("_sku"), "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name")
    e = (j.join(users, j.user_id == users._uid, "left")
         .join(prov, j.province_id == prov._pid, "left")
         .join(sku, j.sku_id == sku._sku, "left"))
    return e.select(
        "detail_id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "split_total_amount",
        "split_activity_amount", "split_coupon_amount", "user_id", "province_id", "order_status",
        "total_amount", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount",
        "feight_fee", "create_time",
        tc.date_of_local(local).cast("string").alias("create_date"),
        tc.hour_of_local(local).alias("create_hour"),
        "user_age", "user_gender", "province_name", "province_area_code", "province_iso_code",
        "province_3166_2_code", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name",
    )


def payment_wide(payment_info: DataFrame, wide: DataFrame, lo_ms: int = -20_000, hi_ms: int = 0) -> DataFrame:
    """Payments attached to the wide lines of their order placed within [lo, hi] before them."""
    p = payment_info.dropDuplicates(["id"]).alias("p")
    w = wide.alias("w")
    diff = F.unix_micros(F.col("w.create_time")) - F.unix_micros(F.col("p.create_time"))
    cond = (F.col("w.order_id") == F.col("p.order_id")) & diff.between(lo_ms * 1000, hi_ms * 1000)
    return p.join(w, cond, "inner").select(
        F.col("p.id").alias("payment_id"), F.col("p.create_time").alias("payment_create_time"),
        F.col("p.callback_time").alias("callback_time"), F.col("p.payment_type").alias("payment_type"),
        F.col("p.total_amount").alias("total_amount"), F.col("p.user_id").alias("user_id"),
        F.col("w.order_id").alias("order_id"), F.col("w.detail_id").alias("detail_id"),
        F.col("w.sku_id").alias("sku_id"), F.col("w.sku_name").alias("sku_name"),
        F.col("w.order_price").alias("order_price"), F.col("w.sku_num").alias("sku_num"),
        F.col("w.split_total_amount").alias("split_total_amount"),
        F.col("w.province_id").alias("province_id"), F.col("w.create_time").alias("order_create_time"),
        F.col("w.spu_id").alias("spu_id"), F.col("w.tm_id").alias("tm_id"),
        F.col("w.category3_id").alias("category3_id"),
    )


def order_window_join(order_info: DataFrame, order_detail: DataFrame, size_ms: int = 50_000,
                      slide_ms: int = 5_000) -> DataFrame:
    """Orders and lines sharing a sliding window, each pair once.

    Two times share a window ``[k·slide, k·slide + size)`` exactly when their
    slide buckets differ by less than size/slide; that bound replaces the
    per-window copies a windowed join would make.
    """
    reach = -(-size_ms // slide_ms) - 1
    o = placed_orders(order_info).alias("o")
    l_ = distinct_lines(order_detail).alias("l")
    slide_us = slide_ms * 1000
    bo = F.floor(F.unix_micros(F.col("o.create_time")) / F.lit(slide_us))
    bl = F.floor(F.unix_micros(F.col("l.create_time")) / F.lit(slide_us))
    cond = (F.col("l.order_id") == F.col("o.id")) & (F.abs(bo - bl) <= reach)
    return l_.join(o, cond, "inner").select(
        F.col("l.id").alias("detail_id"), F.col("l.order_id").alias("order_id"),
        F.col("l.sku_id").alias("sku_id"), F.col("l.sku_num").alias("sku_num"),
        F.col("l.order_price").alias("order_price"), F.col("o.create_time").alias("order_create_time"),
        F.col("l.create_time").alias("line_create_time"), F.col("o.total_amount").alias("total_amount"),
    )


def order_buffered_join(order_info: DataFrame, order_detail: DataFrame, ttl_s: int = 600) -> DataFrame:
    """Lines and orders matched within ``ttl_s``, plus the rows left without a partner."""
    o = placed_orders(order_info).select(F.col("id").alias("o_id"), F.col("create_time").alias("order_create_time"))
    l_ = distinct_lines(order_detail).select(F.col("id").alias("detail_id"), F.col("order_id").alias("l_oid"),
                                             F.col("create_time").alias("line_create_time"))
    cond = (F.col("l_oid") == F.col("o_id")) & (
        F.abs(F.unix_micros("line_create_time") - F.unix_micros("order_create_time")) <= ttl_s * 1_000_000)
    j = l_.join(o, cond, "full")
    matched = (F.when(F.col("detail_id").isNotNull() & F.col("o_id").isNotNull(), F.lit("both"))
               .when(F.col("detail_id").isNotNull(), F.lit("line_only")).otherwise(F.lit("order_only")))
    return j.select(F.coalesce("l_oid", "o_id").alias("order_id"), "detail_id", "order_create_time",
                    "line_create_time", matched.alias("matched"))


def dedupe_order_lines(order_detail: DataFrame, ttl_s: int = 600) -> DataFrame:
    """Drop repeats of a line seen again within ``ttl_s`` of an earlier kept row.

    Copies are first reduced per (id, create_time) by aggregation, so a line
    repeated a great many times collapses before any per-id step. The kept
    times per id are then chosen greedily from the distinct times only.
    """
    cols = order_detail.columns
    reps = order_detail.groupBy("id", "create_time").agg(F.min(F.struct(*cols)).alias("r"))
    times = reps.groupBy("id").agg(F.sort_array(F.collect_list(F.unix_micros("create_time"))).alias("ts"))
    ttl_us = ttl_s * 1_000_000
    kept = times.select("id", F.explode(F.aggregate(
        "ts", F.array().cast("array<bigint>"),
        lambda acc, x: F.when((F.size(acc) == 0) | (x > F.element_at(acc, -1) + F.lit(ttl_us)),
                              F.concat(acc, F.array(x))).otherwise(acc),
    )).alias("_t"))
    out = reps.join(kept, (reps.id == kept.id) & (F.unix_micros(reps.create_time) == kept._t), "left_semi")
    return out.select("r.*")


def order_totals_check(order_info: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Recompute each placed order from its lines and flag disagreements."""
    o = placed_orders(order_info)
    lines = distinct_lines(order_detail).groupBy("order_id").agg(
        F.sum(F.col("order_price") * F.col("sku_num")).alias("lo"),
        F.sum(F.col("order_price") * F.col("sku_num") - F.coalesce("split_activity_amount", zero())
              - F.coalesce("split_coupon_amount", zero())).alias("ln"),
    )
    j = o.join(lines, o.id == lines.order_id, "left")
    lo = F.coalesce(F.col("lo"), zero()).cast(MONEY)
    ln = F.coalesce(F.col("ln"), zero()).cast(MONEY)
    exp = (lo - F.col("activity_reduce_amount") - F.col("coupon_reduce_amount")
           + F.coalesce("feight_fee", zero())).cast(MONEY)
    return j.select(
        "id", "total_amount", "original_total_amount", lo.alias("lines_original"), ln.alias("lines_net"),
        exp.alias("expected_total"),
        F.coalesce((exp == F.col("total_amount")) & (lo == F.col("original_total_amount")), F.lit(False)).alias(
            "matches"),
    )


def multi_line_orders(order_detail: DataFrame, min_count: int = 2) -> DataFrame:
    return key_counts(order_detail, "order_id", min_count, distinct_of="id")


def brand_amount_by_window(wide_alloc: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """Allocated amounts per brand per epoch-aligned window of the order's time."""
    return wide_alloc.groupBy(tc.window_start_ts("create_time", size_ms).alias("stat_time"),
                              F.col("tm_id").alias("trademark_id")).agg(
        F.max("tm_name").alias("trademark_name"),
        F.sum("final_detail_amount").cast(MONEY).alias("amount"),
    )
