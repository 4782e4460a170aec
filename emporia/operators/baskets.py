"""What orders say about products and payments: recommendations and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.money import MONEY, zero
from emporia.operators.orders import PLACED, distinct_lines, order_status_latest, placed_orders
from emporia.session import stored_table

CANCELLED = "1003"


#: Entries of each list that first show what a place among the best takes, per place.
SHOWN = 4


def _bits(count: Column) -> Column:
    """How many binary digits a count has, so that counts can be met by their size."""
    return F.length(F.bin(count))


def _ranked(scores: DataFrame) -> DataFrame:
    return scores.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "sku_id")))


def _of_others(owned: DataFrame, rows: DataFrame, *sums: Column) -> DataFrame:
    """``rows`` summed per buyer and product, without the products that the buyer has."""
    keys = ("user_id", "floor", "hidden") if "floor" in rows.columns else ("user_id",)
    # A product that the buyer has carries a mark and drops out with its group.
    marks = owned.select(*keys, F.col("bought").alias("sku_id"), F.lit(True).alias("owned"))
    return rows.unionByName(marks, allowMissingColumns=True).groupBy(*keys, "sku_id").agg(*sums, F.max("owned").alias("owned")).filter("owned is null").drop("owned")


def _same_buyer(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Joined by buyer, a null one included."""
    return left.join(right.withColumnRenamed("user_id", "_user"), F.col("user_id").eqNullSafe(F.col("_user")), how).drop("_user")


def bought_together(lines: DataFrame) -> DataFrame:
    """In how many orders two products lie together, with the place of ``sku_id`` in the list of ``bought``."""
    counted = lines.select("order_id", F.col("sku_id").alias("bought")).join(lines.select("order_id", "sku_id"), "order_id").filter(
        "bought <> sku_id").groupBy("bought", "sku_id").agg(F.count(F.lit(1)).alias("together"))
    place = F.row_number().over(Window.partitionBy("bought").orderBy(F.desc("together"), "sku_id"))
    return counted.select("*", place.alias("place"), _bits(F.col("together")).alias("bits"))


def buyer_lists(owned: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """For each product of a buyer, from which count on its list matters for the best ``size``.

    ``floor`` is a score that the best reach, as the tops of the lists show.
    Counts of fewer than ``from_bits`` binary digits stay unseen: at most
    ``unseen`` in this list, and ``hidden`` in all lists of the buyer, which is
    less than half of ``floor``.
    """
    shown = owned.join(pairs.filter(F.col("place") <= SHOWN * size), "bought").select("user_id", "sku_id", "together")
    floors = _ranked(_of_others(owned, shown, F.sum("together").alias("score"))).filter(
        F.col("rank") == size).select("user_id", F.col("score").alias("floor"))
    tops = owned.join(pairs.filter("place = 1").select("bought", F.col("together").alias("top")), "bought", "left").fillna(0, ["top"])
    # Lists with low tops hide whole; what they leave of the half is shared by the others.
    lists = Window.partitionBy("user_id")
    rising = lists.orderBy("top", "bought")
    spare = F.expr("(floor - 1) div 2") - (F.sum("top").over(rising.rowsBetween(Window.unboundedPreceding, 0)) - F.col("top"))
    left = F.count(F.lit(1)).over(lists) - F.row_number().over(rising) + 1
    shares = _same_buyer(tops, floors, "left").fillna(1, ["floor"]).select("*", spare.alias("spare"), left.alias("left"))
    limits = shares.withColumn("from_bits", _bits(F.max(F.when(F.col("spare") >= 0, F.expr("spare div left"))).over(lists) + 1)).withColumn(
        "unseen", F.least("top", F.expr("shiftleft(1L, from_bits - 1) - 1")))
    return limits.select("user_id", "bought", "top", "floor", "from_bits", "unseen", F.sum("unseen").over(lists).alias("hidden"))


def seen_counts(buyers: DataFrame, pairs: DataFrame) -> DataFrame:
    """The counts that matter in the lists of each buyer."""
    top = _bits(F.col("top"))
    return buyers.filter(F.col("from_bits") <= top).withColumn("bits", F.explode(F.sequence("from_bits", top))).join(
        pairs, ["bought", "bits"]).select("user_id", "floor", "hidden", "sku_id", "together", "unseen")


def recommend_products(order_info: DataFrame, order_detail: DataFrame, size: int = 10) -> DataFrame:
    """For each buyer the ``size`` products most often ordered together with those they bought.

    A product scores the number of orders that hold it beside a product the
    buyer has, summed over those products. Common products were ordered with
    nearly every other one, mostly once or twice, and most buyers have some. So
    small counts are looked up only for products whose other counts bring them
    near the best; the scores are exact.
    """
    orders = placed_orders(order_info).select(F.col("id").alias("order_id"), "user_id")
    lines = stored_table(distinct_lines(order_detail).select("order_id", "sku_id").join(orders, "order_id").distinct(), "bought-lines")
    pairs = stored_table(bought_together(lines), "bought-together")
    buyers = stored_table(buyer_lists(lines.select("user_id", F.col("sku_id").alias("bought")).distinct(), pairs, size), "buyer-lists")
    near = stored_table(_of_others(buyers, seen_counts(buyers, pairs), F.sum("together").alias("together"), F.sum("unseen").alias("unseen")).withColumn(
        "open", F.col("hidden") - F.col("unseen")).filter("together + open >= floor").select("user_id", "sku_id", "together", "open"), "near-best")
    small = _same_buyer(near.filter("open > 0").select("user_id", "sku_id"), buyers.filter("unseen > 0").select("user_id", "bought", "from_bits")).join(
        pairs, ["bought", "sku_id"]).filter("bits < from_bits").select("user_id", "sku_id", "together")
    scores = near.select("user_id", "sku_id", "together").unionByName(small).groupBy("user_id", "sku_id").agg(F.sum("together").alias("score"))
    return _ranked(scores).filter(F.col("rank") <= size).select("user_id", "rank", "sku_id", "score")


def payment_reconciliation(order_info: DataFrame, payment_info: DataFrame, refund_info: DataFrame) -> DataFrame:
    """Every order, payment or refund by order id, with the first thing that disagrees between them."""
    orders = order_status_latest(order_info).select(F.col("id").alias("order_id"), "order_status", "total_amount")
    paid = payment_info.dropDuplicates(["id"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("total_amount").cast(MONEY).alias("paid_amount"))
    back = refund_info.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("refunds"), F.sum("refund_amount").cast(MONEY).alias("refund_amount"))
    found = orders.join(paid, "order_id", "full").join(back, "order_id", "full").select(
        "order_id", "order_status", "total_amount",
        F.coalesce("payments", F.lit(0)).alias("payments"), F.coalesce("paid_amount", zero()).alias("paid_amount"),
        F.coalesce("refunds", F.lit(0)).alias("refunds"), F.coalesce("refund_amount", zero()).alias("refund_amount"))
    is_open = F.col("order_status").isin(PLACED, CANCELLED)
    return found.withColumn("finding", (
        F.when(F.col("order_status").isNull(), "no_order")
        .when((F.col("payments") > 0) & is_open, "paid_but_open")
        .when((F.col("payments") == 0) & ~is_open, "marked_paid")
        .when((F.col("payments") > 0) & (F.col("paid_amount") != F.col("total_amount")), "amount_differs")
        .when(F.col("refund_amount") > F.col("paid_amount"), "over_refunded").otherwise("ok")))
