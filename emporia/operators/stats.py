"""Ten-second window statistics: visitors, search keywords, provinces, products.

Windows are epoch-aligned tumbling windows ``[stt, stt + size)``; ``stt`` is
computed arithmetically from event time, which keeps the aggregation a plain
hash aggregate with partial (map-side) aggregation. Measures from several
sources are pre-aggregated per source and key, then unioned and summed, so
exact distinct counts stay per source and no multi-distinct expansion is
needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions import text as T
from emporia.functions import timecols as tc
from emporia.functions.money import MONEY, zero
from emporia.operators import logs
from emporia.operators.relational import measures_to_rows

VISITOR_KEYS = ("vc", "ch", "ar", "is_new")
VISITOR_MEASURES = ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")


def visitor_measure_rows(log: DataFrame, window_ms: int = 10_000, timeout_ms: int = 10_000,
                         zone: str = tc.SHOP_ZONE, claims: DataFrame | None = None) -> DataFrame:
    """Measure rows of the three visitor streams, bag-unioned.

    Pages give ``pv_ct=1``, ``dur_sum`` and ``sv_ct=1`` for entry pages; unique
    visits give ``uv_ct=1``; bounces give ``uj_ct=1``; each in the window of
    its own ``ts``.
    """
    claims = logs.first_claim_days(log, zone) if claims is None else claims
    return visitor_measures(log, claims, logs.unique_visits(log, zone, claims), logs.visit_bounces(log, timeout_ms, zone, claims=claims), zone)


def visitor_measures(log: DataFrame, claims: DataFrame, visits: DataFrame, bounces: DataFrame, zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Measure rows of pages, and of unique visits and bounces that are known already."""
    pages = logs.page_rows(log).select(
        F.col("common.mid").alias("mid"),
        F.col("common.vc").alias("vc"), F.col("common.ch").alias("ch"), F.col("common.ar").alias("ar"),
        F.col("common.is_new").alias("is_new_sent"),
        "ts",
        tc.local_date_ms("ts", zone).alias("dt"),
        F.lit(0).cast("bigint").alias("uv_ct"),
        F.lit(1).cast("bigint").alias("pv_ct"),
        F.when(logs.is_entry_page("page.last_page_id"), 1).otherwise(0).cast("bigint").alias("sv_ct"),
        F.lit(0).cast("bigint").alias("uj_ct"),
        F.coalesce(F.col("page.during_time"), F.lit(0)).cast("bigint").alias("dur_sum"),
    )
    pages = logs.apply_new_flag(pages, claims).drop("is_new_sent", "mid", "dt")
    uv = visits.select(
        "vc", "ch", "ar", "is_new", "ts", F.lit(1).cast("bigint").alias("uv_ct"),
    )
    uj = bounces.select(
        "vc", "ch", "ar", "is_new", "ts", F.lit(1).cast("bigint").alias("uj_ct"),
    )
    measures = pages.unionByName(uv, allowMissingColumns=True).unionByName(uj, allowMissingColumns=True)
    return measures.fillna(0, subset=list(VISITOR_MEASURES))


def visitor_stats_from_measures(measures: DataFrame, window_ms: int = 10_000) -> DataFrame:
    stt = tc.window_start_ms("ts", window_ms)
    agg = measures.groupBy(stt.alias("stt"), *VISITOR_KEYS).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in VISITOR_MEASURES]
    )
    nonzero = F.lit(False)
    for m in VISITOR_MEASURES:
        nonzero = nonzero | (F.col(m) != 0)
    return agg.filter(nonzero).select(
        "stt", tc.plus_ms("stt", window_ms).alias("edt"), *VISITOR_KEYS, *VISITOR_MEASURES
    )


def visitor_stats(log: DataFrame, window_ms: int = 10_000, timeout_ms: int = 10_000,
                  zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Visitor statistics per window and (vc, ch, ar, is_new)."""
    return visitor_stats_from_measures(visitor_measure_rows(log, window_ms, timeout_ms, zone), window_ms)


def search_keyword_stats(log: DataFrame, window_ms: int = 10_000) -> DataFrame:
    """Token occurrences of search phrases per window; ``source='SEARCH'``."""
    toks = logs.search_phrases(log).select("ts", F.explode(T.tokens("page.item")).alias("keyword"))
    stt = tc.window_start_ms("ts", window_ms)
    return toks.groupBy(stt.alias("stt"), "keyword").agg(F.count(F.lit(1)).alias("ct")).select(
        "stt", tc.plus_ms("stt", window_ms).alias("edt"), "keyword",
        F.lit("SEARCH").alias("source"), "ct",
    )


def province_stats(wide: DataFrame, window_ms: int = 10_000) -> DataFrame:
    """Order amount and distinct orders per window and province, from wide order lines."""
    stt = tc.window_start_ts("create_time", window_ms)
    agg = wide.groupBy(stt.alias("stt"), "province_id").agg(
        F.max("province_name").alias("province_name"),
        F.max("province_area_code").alias("area_code"),
        F.max("province_iso_code").alias("iso_code"),
        F.max("province_3166_2_code").alias("iso_3166_2"),
        F.sum("split_total_amount").cast(MONEY).alias("order_amount"),
        F.count_distinct("order_id").alias("order_count"),
    )
    return agg.select(
        "stt", tc.plus_ms("stt", window_ms).alias("edt"), "province_id", "province_name",
        "area_code", "iso_code", "iso_3166_2", "order_amount", "order_count",
    )


PRODUCT_COUNTS = ("display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num", "order_ct",
                  "paid_order_ct", "refund_order_ct", "comment_ct", "good_comment_ct")
PRODUCT_AMOUNTS = ("order_amount", "payment_amount", "refund_amount")


def sku_views() -> Column:
    """What a page row shows of SKUs: ``sku_id`` with 1 as ``d`` for each impression and 1 as ``c`` for a look at its own page.

    Impressions and detail-page clicks thus come from one pass over the log.
    """
    def entry(sku, display, click):
        return F.struct(sku.try_cast("bigint").alias("sku_id"), F.lit(display).alias("d"), F.lit(click).alias("c"))

    shown = F.transform(
        F.filter(F.coalesce(F.col("displays"), F.array()), lambda d: d["item_type"] == "sku_id"),
        lambda d: entry(d["item"], 1, 0))
    is_click = (F.col("page.page_id") == "good_detail") & (F.col("page.item_type") == "sku_id")
    clicked = F.array(entry(F.when(is_click, F.col("page.item")), 0, 1))  # null SKU when no click
    return F.filter(F.concat(shown, clicked), lambda m: m["sku_id"].isNotNull())


def product_measures(log: DataFrame, favor: DataFrame, cart: DataFrame, order_wide: DataFrame,
                     payment_wide: DataFrame, refund: DataFrame, comment: DataFrame,
                     window_ms: int = 10_000) -> DataFrame:
    """Per-source partial statistics per (stt, sku_id), bag-unioned.

    Each source is aggregated on its own first, so an exact distinct count of
    orders is a single-distinct aggregate of that source only.
    """
    def w_ms(c):
        return tc.window_start_ms(c, window_ms)

    def w_ts(c):
        return tc.window_start_ts(c, window_ms)

    pages = logs.page_rows(log)
    views = pages.select(w_ms("ts").alias("stt"), F.explode(sku_views()).alias("m")).groupBy("stt", F.col("m.sku_id").alias("sku_id")).agg(
        F.sum("m.d").cast("bigint").alias("display_ct"), F.sum("m.c").cast("bigint").alias("click_ct"))

    favors = favor.filter(F.coalesce(F.col("is_cancel"), F.lit("")) != "1").groupBy(
        w_ts("create_time").alias("stt"), "sku_id"
    ).agg(F.count(F.lit(1)).alias("favor_ct"))

    carts = cart.groupBy(w_ts("create_time").alias("stt"), "sku_id").agg(F.count(F.lit(1)).alias("cart_ct"))

    orders = order_wide.groupBy(w_ts("create_time").alias("stt"), "sku_id").agg(
        F.sum("sku_num").alias("order_sku_num"),
        F.sum("split_total_amount").alias("order_amount"),
        F.count_distinct("order_id").alias("order_ct"),
    )

    pays = payment_wide.groupBy(w_ts("order_create_time").alias("stt"), "sku_id").agg(
        F.sum("split_total_amount").alias("payment_amount"),
        F.count_distinct("order_id").alias("paid_order_ct"),
    )

    refunds = refund.groupBy(w_ts("create_time").alias("stt"), "sku_id").agg(
        F.sum("refund_amount").alias("refund_amount"),
        F.count_distinct("order_id").alias("refund_order_ct"),
    )

    comments = comment.groupBy(w_ts("create_time").alias("stt"), "sku_id").agg(
        F.count(F.lit(1)).alias("comment_ct"),
        F.count(F.when(F.col("appraise") == "1201", 1)).alias("good_comment_ct"),
    )

    parts = [views, favors, carts, orders, pays, refunds, comments]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def product_stats(measures: DataFrame, sku_expanded: DataFrame, window_ms: int = 10_000) -> DataFrame:
    """Sum per-source partials per (stt, sku_id), then add names (after aggregating)."""
    agg = measures.groupBy("stt", "sku_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in PRODUCT_COUNTS],
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in PRODUCT_AMOUNTS],
    )
    dims = sku_expanded.select(
        "sku_id", "sku_name", F.col("price").alias("sku_price"), "spu_id", "spu_name",
        "tm_id", "tm_name", "category3_id", "category3_name",
    )
    named = agg.join(dims, "sku_id", "left")
    return named.select(
        "stt", tc.plus_ms("stt", window_ms).alias("edt"), "sku_id", "sku_name", "sku_price",
        "spu_id", "spu_name", "tm_id", "tm_name", "category3_id", "category3_name",
        "display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num", "order_amount", "order_ct",
        "payment_amount", "paid_order_ct", "refund_order_ct", "refund_amount", "comment_ct", "good_comment_ct",
    )


def product_keyword_stats(pstats: DataFrame) -> DataFrame:
    """Spread click, cart and order counts onto the tokens of each SPU name.

    A window has no more rows than there are SKUs. They meet before their names
    are cut into words, and the three counts stay in one row until they are
    summed; shuffled after that they would be many times as many.
    """
    counts = {"CLICK": "click_ct", "CART": "cart_ct", "ORDER": "order_ct"}
    # With a fixed number, partitions aren't joined by their size now, which says little about that of the words.
    parts = int(pstats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = pstats.select("stt", "edt", "spu_name", *counts.values()).repartition(parts, "stt")
    words = named.select("stt", "edt", F.explode(T.tokens("spu_name")).alias("keyword"), *counts.values())
    sums = words.groupBy("stt", "edt", "keyword").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts.values()])
    return measures_to_rows(sums, counts, ["stt", "edt", "keyword"])


def _visitor_sums():
    return [F.sum(m).cast("bigint").alias(m) for m in VISITOR_MEASURES]


def visitor_rollup(vstats: DataFrame) -> DataFrame:
    """Five sums for every prefix of (ar, ch, vc, is_new); ``level`` 0 (all four) to 4 (total)."""
    g = vstats.rollup("ar", "ch", "vc", "is_new").agg(
        *_visitor_sums(),
        (F.grouping("ar") + F.grouping("ch") + F.grouping("vc") + F.grouping("is_new")).cast("int").alias("level"),
    )
    return g.select("ar", "ch", "vc", "is_new", "level", *VISITOR_MEASURES)


def visitor_cube(vstats: DataFrame) -> DataFrame:
    """Five sums for all sixteen subsets; ``mask`` bit 8 ar, 4 ch, 2 vc, 1 is_new rolled up."""
    g = vstats.cube("ar", "ch", "vc", "is_new").agg(
        *_visitor_sums(), F.grouping_id("ar", "ch", "vc", "is_new").cast("int").alias("mask"),
    )
    return g.select("ar", "ch", "vc", "is_new", "mask", *VISITOR_MEASURES)


def visitor_totals(vstats: DataFrame) -> DataFrame:
    """Five sums per full combination, plus one grand-total row."""
    g = vstats.groupingSets([["ar", "ch", "vc", "is_new"], []], "ar", "ch", "vc", "is_new").agg(
        *_visitor_sums(), (F.grouping_id("ar", "ch", "vc", "is_new") != 0).alias("is_total"),
    )
    return g.select("ar", "ch", "vc", "is_new", "is_total", *VISITOR_MEASURES)


__all__ = [
    "visitor_stats", "visitor_measure_rows", "visitor_stats_from_measures", "search_keyword_stats",
    "province_stats", "product_measures", "product_stats", "product_keyword_stats",
    "visitor_rollup", "visitor_cube", "visitor_totals",
]
