"""Offers: best activity rule, best coupon and the split of reductions over lines.

Eligibility is an equi-join of lines with the (small, fixed) offer tables, then
a grouped sum per order and offer; choosing the best rule or coupon is a
``max_by`` per group, so no per-order window or candidate list is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.money import MONEY, share_of
from emporia.operators import dims
from emporia.operators.orders import distinct_lines, placed_orders

AMOUNT_THRESHOLD = "3101"
QUANTITY_THRESHOLD = "3102"
COUPON_FIXED = "3201"
COUPON_RATE = "3202"
COUPON_FIXED_ALT = "3203"
COUPON_UNUSED = "1401"
# Coupon range kinds and the SKU attribute each one matches.
RANGE_CATEGORY3 = "3301"
RANGE_BRAND = "3302"
RANGE_SPU = "3303"


def rate_reduction(amount, discount):
    """round_half_up(amount × (1 − discount), 2)."""
    return F.round(amount * (F.lit(1) - discount), 2).cast(MONEY)


def eligible_lines(order_detail: DataFrame, cdc: DataFrame) -> DataFrame:
    """(line, activity) pairs where the activity covers the line's SKU."""
    lines = distinct_lines(order_detail).select("id", "order_id", "sku_id", "order_price", "sku_num")
    links = dims.current_rows(cdc, "activity_sku", dims.ACTIVITY_SKU_FIELDS).select(
        "activity_id", F.col("sku_id").alias("_sku")).dropDuplicates()
    return lines.join(links, lines.sku_id == links._sku, "inner").drop("_sku")


def best_promotion(order_detail: DataFrame, cdc: DataFrame) -> DataFrame:
    """Per (order, activity), the met rule with the highest benefit level (ties: smallest rule id)."""
    el = eligible_lines(order_detail, cdc)
    sums = el.groupBy("order_id", "activity_id").agg(
        F.sum(F.col("order_price") * F.col("sku_num")).cast(MONEY).alias("eligible_amount"),
        F.sum("sku_num").cast("bigint").alias("eligible_num"),
    )
    rules = dims.current_rows(cdc, "activity_rule", dims.ACTIVITY_RULE_FIELDS).withColumnRenamed(
        "activity_id", "_aid")
    j = sums.join(rules, sums.activity_id == rules._aid, "inner")
    met = (((F.col("activity_type") == AMOUNT_THRESHOLD) & (F.col("eligible_amount") >= F.col("condition_amount")))
           | ((F.col("activity_type") == QUANTITY_THRESHOLD) & (F.col("eligible_num") >= F.col("condition_num"))))
    reduce = F.when(F.col("activity_type") == AMOUNT_THRESHOLD, F.col("benefit_amount").cast(MONEY)).otherwise(
        rate_reduction(F.col("eligible_amount"), F.col("benefit_discount")))
    cand = j.filter(F.coalesce(met, F.lit(False))).select(
        "order_id", "activity_id", "eligible_amount", "eligible_num",
        F.struct(F.col("id").alias("rule_id"), "activity_type", "benefit_level", "benefit_discount",
                 reduce.alias("reduce_amount")).alias("r"),
        F.struct("benefit_level", (-F.col("id")).alias("neg_id")).alias("rank_key"),
    )
    best = cand.groupBy("order_id", "activity_id", "eligible_amount", "eligible_num").agg(
        F.max_by("r", "rank_key").alias("r"))
    return best.select("order_id", "activity_id", "r.rule_id", "r.activity_type", "r.benefit_level",
                       "eligible_amount", "eligible_num", "r.reduce_amount", "r.benefit_discount")


def allocate_discount(order_detail: DataFrame, cdc: DataFrame) -> DataFrame:
    """Split each chosen activity reduction over its eligible lines to the cent."""
    best = best_promotion(order_detail, cdc)
    el = eligible_lines(order_detail, cdc)
    j = el.join(best.select("order_id", "activity_id", "activity_type", "eligible_amount", "reduce_amount",
                            "benefit_discount"), ["order_id", "activity_id"], "inner")
    w = Window.partitionBy("order_id", "activity_id")
    line_amount = F.col("order_price") * F.col("sku_num")
    s = share_of(line_amount, F.col("reduce_amount"), F.col("eligible_amount"))
    x = j.withColumn("_s", s).withColumn("_last", F.max("id").over(w)).withColumn("_sum", F.sum("_s").over(w))
    fixed = F.when(F.col("id") == F.col("_last"), F.col("reduce_amount") - (F.col("_sum") - F.col("_s"))).otherwise(
        F.col("_s"))
    amount = F.when(F.col("activity_type") == AMOUNT_THRESHOLD, fixed).otherwise(
        rate_reduction(line_amount, F.col("benefit_discount")))
    return x.select(F.col("id").alias("detail_id"), "order_id", "activity_id",
                    amount.cast(MONEY).alias("split_activity_amount"))


def best_coupon(order_info: DataFrame, order_detail: DataFrame, cdc: DataFrame,
                sku_expanded: DataFrame) -> DataFrame:
    """Per placed order, the held unused coupon giving the largest met reduction (ties: smallest id)."""
    orders = placed_orders(order_info).select(F.col("id").alias("order_id"), "user_id")
    lines = distinct_lines(order_detail).select("id", "order_id", "sku_id", "order_price", "sku_num")
    sku = sku_expanded.select(F.col("sku_id").alias("_sku"), "category3_id", "tm_id", "spu_id")
    lx = lines.join(orders, "order_id", "inner").join(sku, lines.sku_id == sku._sku, "inner")
    keys = lx.select("id", "order_id", "user_id", "order_price", "sku_num", F.expr(
        f"stack(3, '{RANGE_CATEGORY3}', category3_id, '{RANGE_BRAND}', tm_id, '{RANGE_SPU}', spu_id) "
        "as (range_type, range_id)"))
    ranges = dims.current_rows(cdc, "coupon_range", dims.COUPON_RANGE_FIELDS).select(
        "coupon_id", "range_type", "range_id")
    held = dims.current_rows(cdc, "coupon_use", dims.COUPON_USE_FIELDS).filter(
        F.col("coupon_status") == COUPON_UNUSED).select("user_id", "coupon_id").distinct()
    # Lines meet only the coupons that their buyer holds, not every coupon that covers them.
    mine = keys.join(held.join(ranges, "coupon_id"), ["user_id", "range_type", "range_id"]).select(
        "id", "order_id", "user_id", "order_price", "sku_num", "coupon_id").dropDuplicates(["id", "coupon_id"])
    sums = mine.groupBy("order_id", "user_id", "coupon_id").agg(
        F.sum(F.col("order_price") * F.col("sku_num")).cast(MONEY).alias("eligible_amount"),
        F.sum("sku_num").cast("bigint").alias("eligible_num"))
    coupons = dims.current_rows(cdc, "coupon_info", dims.COUPON_FIELDS).withColumnRenamed("id", "_cid")
    j = sums.join(coupons, sums.coupon_id == coupons._cid, "inner")
    by_amount = F.col("coupon_type").isin(COUPON_FIXED, COUPON_FIXED_ALT)
    met = ((by_amount & (F.col("eligible_amount") >= F.col("condition_amount")))
           | ((F.col("coupon_type") == COUPON_RATE) & (F.col("eligible_num") >= F.col("condition_num"))))
    reduce = F.when(by_amount, F.col("benefit_amount").cast(MONEY)).otherwise(
        rate_reduction(F.col("eligible_amount"), F.col("benefit_discount")))
    cand = j.filter(F.coalesce(met, F.lit(False))).select(
        "order_id", "user_id",
        F.struct("coupon_id", "coupon_type", "eligible_amount", "eligible_num",
                 reduce.alias("reduce_amount")).alias("c"),
        F.struct(reduce.alias("r"), (-F.col("coupon_id")).alias("neg")).alias("k"))
    best = cand.groupBy("order_id", "user_id").agg(F.max_by("c", "k").alias("c"))
    return best.select("order_id", "user_id", "c.coupon_id", "c.coupon_type", "c.eligible_amount",
                       "c.eligible_num", "c.reduce_amount")
