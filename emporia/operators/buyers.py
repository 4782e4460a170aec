"""What buyers are worth, which channel brings their orders, and whether they paid the listed price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import timecols as tc
from emporia.functions.money import MONEY, zero
from emporia.operators import orders
from emporia.operators.cdc import ROW_TYPES
from emporia.operators.timelines import with_latest
from emporia.session import checkpoint_root, stored_table

BOUGHT = ("1002", "1004")  # paid, finished
SCORES = 5
HOUR_US = 3_600_000_000


def score_floors(values: DataFrame, scores: int = SCORES) -> dict[str, list]:
    """The least value of each score from 1 to ``scores``, for every column of ``values``.

    A value's score is 1 + floor(scores × b / n), where b of the n rows have a smaller value. Values are
    counted in ranges, so that no task meets all of them. Columns must hold no nulls.
    """
    checkpoint_root(values.sparkSession)
    floors = {}
    for c in values.columns:
        parts = values.groupBy(c).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(c).withColumn("part", F.spark_partition_id())
        # Range bounds are sampled, so the ranges are fixed before they are used twice.
        counted = parts.withColumn("upto", F.sum("n").over(Window.partitionBy("part").orderBy(c))).checkpoint()
        sizes = counted.groupBy("part").agg(F.sum("n").alias("size"))  # one row per range
        everything = Window.orderBy("part")
        sizes = sizes.select("part", (F.sum("size").over(everything) - F.col("size")).alias("before"),
                             F.sum("size").over(Window.partitionBy()).alias("all"))
        below = F.col("before") + F.col("upto") - F.col("n")
        score = F.call_function("div", below * F.lit(scores), F.col("all"))
        floors[c] = counted.join(sizes, "part").groupBy(score.alias("score")).agg(F.min(c).alias("least")).collect()
    return floors


def _score(value: str, floors: list) -> Column:
    """The highest score whose least value is reached."""
    return F.array_max(F.array(F.lit(1), *(F.when(F.col(value) >= F.lit(f.least), F.lit(int(f.score) + 1)) for f in floors)))


def buyer_scores(latest: DataFrame, zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Every buyer's last day, number of orders and amount, each also rated from 1 to 5 among all buyers.

    ``latest`` has the current version of each order; only paid and finished ones count.
    """
    buyers = stored_table(latest.filter(F.col("order_status").isin(*BOUGHT)).groupBy("user_id").agg(
        tc.local_date(F.max("create_time"), zone).alias("last_dt"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_amount").cast(MONEY), zero()).alias("amount")), "buyers")
    floors = score_floors(buyers.select("last_dt", "orders", "amount"))
    return buyers.select("*", *(_score(c, floors[c]).alias(f"{name}_score") for c, name in
                                (("last_dt", "recency"), ("orders", "frequency"), ("amount", "amount"))))


def channel_sales(log: DataFrame, order_info: DataFrame, zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Orders, buyers and amount per local day and the app channel that the buyer used last before ordering.

    The channel is null for buyers without a log row up to their order.
    """
    placed = orders.placed_orders(order_info).select(
        F.col("user_id").cast("string").alias("uid"), F.unix_micros("create_time").alias("at"), "user_id", "total_amount",
        tc.local_date("create_time", zone).alias("dt"))
    used = log.filter("common.uid is not null and common.ch is not null").groupBy(
        F.col("common.uid").alias("uid"), (F.col("ts") * 1000).alias("at")).agg(F.min("common.ch").alias("ch"))
    return with_latest(placed, used, "uid", "at", "ch", HOUR_US).groupBy("dt", "ch").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"), F.sum("total_amount").cast(MONEY).alias("amount"))


def listed_prices(changes: DataFrame) -> DataFrame:
    """Every price that the change log gives a SKU: ``sku_id``, ``at`` (microseconds since the epoch) and ``list_price``."""
    row = F.try_parse_json("data")
    number = F.schema_of_variant(F.try_variant_get(row, "$.price", "variant")).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    priced = changes.filter((F.col("table") == "sku_info") & F.col("type").isin(*ROW_TYPES) & number).select(
        F.try_variant_get(row, "$.id", "bigint").alias("sku_id"), (F.col("ts") * 1_000_000).alias("at"), "seq",
        F.try_variant_get(row, "$.price", MONEY).alias("price"))
    return priced.filter("sku_id is not null and price is not null").groupBy("sku_id", "at").agg(F.max_by("price", "seq").alias("list_price"))


def order_price_check(order_detail: DataFrame, changes: DataFrame) -> DataFrame:
    """Every order line with its SKU's listed price at that moment and how far the line's own price is from it."""
    lines = orders.distinct_lines(order_detail).select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", "create_time", "order_price", F.unix_micros("create_time").alias("at"))
    return with_latest(lines, listed_prices(changes), "sku_id", "at", "list_price", HOUR_US).drop("at").withColumn(
        "difference", (F.col("order_price") - F.col("list_price")).cast(MONEY))
