"""Dashboard reports over the derived tables.

Every report takes an optional ``date``: ``None`` reports every day, grouped
by day; a date keeps only that day (a filter on the stored ``dt`` or on the
window start, which prunes partitions of stored statistics). Rankings break
ties by the group key ascending, so a ``limit`` always has a total order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import timecols as tc
from emporia.functions.money import MONEY, div_half_up, zero
from emporia.operators.relational import rank_all

# Headline rows as the dashboard labels them: (id, name).
HEADLINE_DAU = ("dau", "新增日活")
HEADLINE_NEW_MID = ("new_mid", "新增设备")
HEADLINE_ORDER_AMOUNT = ("order_amount", "新增交易额")

# Keyword score weights per source.
KEYWORD_WEIGHTS = {"SEARCH": 10, "ORDER": 3, "CART": 2, "CLICK": 1}


def _on_date(df: DataFrame, date: _dt.date | None, col: str = "dt") -> DataFrame:
    return df if date is None else df.filter(F.col(col) == F.lit(date))


def _with_stat_day(stats: DataFrame, zone: str) -> DataFrame:
    local = tc.local_micros("stt", zone)
    return stats.withColumn("dt", tc.date_of_local(local)).withColumn("hr", tc.hour_of_local(local))


def all_hours() -> Column:
    return F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0")))


def dau_total(dau: DataFrame, date: _dt.date | None = None) -> DataFrame:
    return _on_date(dau, date).groupBy("dt").agg(F.count(F.lit(1)).alias("dau"))


def dau_by_hour(dau: DataFrame, date: _dt.date | None = None) -> DataFrame:
    return _on_date(dau, date).groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("dau"))


def dau_by_channel(dau: DataFrame, date: _dt.date | None = None) -> DataFrame:
    return _on_date(dau, date).groupBy("dt", "ch").agg(F.count(F.lit(1)).alias("dau"))


def order_amount_total(wide: DataFrame, date: _dt.date | None = None) -> DataFrame:
    return _on_date(wide, date).groupBy("dt").agg(F.sum("final_detail_amount").cast(MONEY).alias("order_amount"))


def order_amount_by_hour(wide: DataFrame, date: _dt.date | None = None, zone: str = tc.SHOP_ZONE) -> DataFrame:
    return _on_date(wide, date).groupBy("dt", tc.local_hour("create_time", zone).alias("hr")).agg(
        F.sum("final_detail_amount").cast(MONEY).alias("order_amount"))


def headline_totals(dau: DataFrame, wide: DataFrame, date: _dt.date | None = None) -> DataFrame:
    """Active devices, new devices and ordered amount per day, three rows per day."""
    actives = dau.groupBy("dt").agg(F.count(F.lit(1)).alias("dau"))
    first_days = dau.groupBy("mid").agg(F.min("dt").alias("dt")).groupBy("dt").agg(
        F.count(F.lit(1)).alias("new_mid"))
    amounts = wide.groupBy("dt").agg(F.sum("final_detail_amount").alias("order_amount"))
    days = actives.join(first_days, "dt", "full").join(amounts, "dt", "full")
    days = _on_date(days, date)
    rows = days.select(
        "dt",
        F.explode(F.array(
            F.struct(F.lit(HEADLINE_DAU[0]).alias("id"), F.lit(HEADLINE_DAU[1]).alias("name"),
                     F.coalesce(F.col("dau"), F.lit(0)).cast(MONEY).alias("value")),
            F.struct(F.lit(HEADLINE_NEW_MID[0]).alias("id"), F.lit(HEADLINE_NEW_MID[1]).alias("name"),
                     F.coalesce(F.col("new_mid"), F.lit(0)).cast(MONEY).alias("value")),
            F.struct(F.lit(HEADLINE_ORDER_AMOUNT[0]).alias("id"), F.lit(HEADLINE_ORDER_AMOUNT[1]).alias("name"),
                     F.coalesce(F.col("order_amount"), zero()).cast(MONEY).alias("value")),
        )).alias("r"),
    )
    return rows.select("dt", "r.id", "r.name", "r.value")


def today_vs_yesterday(hourly: DataFrame, value: str, date: _dt.date | None = None,
                       zero: Column | None = None) -> DataFrame:
    """24 rows per day: the day's hourly value beside the same hour of the day before."""
    zero = F.lit(0) if zero is None else zero
    # Each value counts for its own day and, as yesterday's, for the next one, so the hourly input is computed once.
    both = hourly.filter(F.col("hr").isNotNull()).select("hr", F.col(value).alias("v"), F.explode(F.array(
        F.struct(F.col("dt"), F.lit(True).alias("own")), F.struct(F.date_add("dt", 1).alias("dt"), F.lit(False).alias("own")))).alias("d"))

    def by_hour(own: Column) -> Column:
        return F.map_from_entries(F.collect_list(F.when(own, F.struct("hr", "v"))))

    days = _on_date(both.select("hr", "v", "d.dt", "d.own"), date).groupBy("dt").agg(
        by_hour(F.col("own")).alias("t"), by_hour(~F.col("own")).alias("y")).filter(F.size("t") > 0)
    return days.select("dt", "t", "y", all_hours().alias("hr")).select(
        "dt", "hr", F.coalesce(F.try_element_at("t", F.col("hr")), zero).alias("today"),
        F.coalesce(F.try_element_at("y", F.col("hr")), zero).alias("yesterday"))


def gmv_by_day(pstats: DataFrame, date: _dt.date | None = None, zone: str = tc.SHOP_ZONE) -> DataFrame:
    s = _on_date(_with_stat_day(pstats, zone), date)
    return s.groupBy("dt").agg(F.sum("order_amount").cast(MONEY).alias("gmv"))


def province_amount(pstats: DataFrame, date: _dt.date | None = None, zone: str = tc.SHOP_ZONE) -> DataFrame:
    s = _on_date(_with_stat_day(pstats, zone), date)
    return s.groupBy("dt", "province_id").agg(
        F.max("province_name").alias("province_name"),
        F.sum("order_amount").cast(MONEY).alias("order_amount"),
        F.sum("order_count").cast("bigint").alias("order_count"),
    )


VISITOR_SUMS = ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")


def visitors_by_new_flag(vstats: DataFrame, date: _dt.date | None = None, zone: str = tc.SHOP_ZONE) -> DataFrame:
    s = _on_date(_with_stat_day(vstats, zone), date)
    return s.groupBy("dt", "is_new").agg(*[F.sum(c).cast("bigint").alias(c) for c in VISITOR_SUMS])


def visitor_rates(uv: Column, pv: Column, sv: Column, uj: Column, dur: Column) -> dict[str, Column]:
    """Bounce rate, seconds per visit and pages per visit, rounded half up; 0 without visits.

    Rounding is done on exact integer quotients, so no value is rounded twice.
    """
    none = (sv == 0) | (uv == 0)
    safe_sv = F.when(sv == 0, F.lit(1)).otherwise(sv)
    jump = div_half_up(uj * F.lit(10_000), safe_sv) / F.lit(100)
    per_visit_ms = div_half_up(dur, safe_sv)
    stay = div_half_up(per_visit_ms, F.lit(100)) / F.lit(10)
    pages = div_half_up(pv * F.lit(100), safe_sv) / F.lit(100)
    return {
        "jump_rate": F.when(none, zero()).otherwise(jump).cast(MONEY),
        "stay_seconds": F.when(none, zero()).otherwise(stay).cast(MONEY),
        "pages_per_visit": F.when(none, zero()).otherwise(pages).cast(MONEY),
    }


def new_vs_returning(by_flag: DataFrame) -> DataFrame:
    """Five metric rows per day with ``new`` (is_new '1') and ``old`` (is_new '0') columns."""
    j = by_flag.groupBy("dt").agg(*[
        F.sum(F.when(F.col("is_new") == flag, F.col(c))).alias(f"{name}_{c}")
        for flag, name in (("1", "n"), ("0", "o")) for c in VISITOR_SUMS])

    def metrics(p: str) -> dict[str, Column]:
        c = {k: F.coalesce(F.col(f"{p}_{k}"), F.lit(0)) for k in VISITOR_SUMS}
        r = visitor_rates(c["uv_ct"], c["pv_ct"], c["sv_ct"], c["uj_ct"], c["dur_sum"])
        return {"uv": c["uv_ct"].cast(MONEY), "pv": c["pv_ct"].cast(MONEY), **r}

    n, o = metrics("n"), metrics("o")
    names = ["uv", "pv", "jump_rate", "stay_seconds", "pages_per_visit"]
    rows = j.select("dt", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), n[m].alias("new"), o[m].alias("old")) for m in names
    ])).alias("r"))
    return rows.select("dt", "r.metric", "r.new", "r.old")


def visitors_by_hour(vstats: DataFrame, date: _dt.date | None = None, zone: str = tc.SHOP_ZONE) -> DataFrame:
    s = _on_date(_with_stat_day(vstats, zone), date)
    hourly = s.groupBy("dt", "hr").agg(
        F.sum("uv_ct").alias("uv"), F.sum("pv_ct").alias("pv"), F.sum("uj_ct").alias("uj"),
        F.sum(F.when(F.col("is_new") == "1", F.col("uv_ct")).otherwise(0)).alias("new_uv"),
    )
    # Each day carries its hours, so that the statistics are computed once; hours without any give zeros.
    figures = ("uv", "pv", "uj", "new_uv")
    days = hourly.groupBy("dt").agg(F.map_from_entries(F.collect_list(F.struct("hr", F.struct(*figures)))).alias("by_hour"))
    filled = days.select("dt", "by_hour", all_hours().alias("hr"))
    return filled.select("dt", "hr", *[
        F.coalesce(F.try_element_at("by_hour", F.col("hr"))[c], F.lit(0)).cast("bigint").alias(c) for c in figures])


def pv_uv_total(vstats: DataFrame, date: _dt.date | None = None, zone: str = tc.SHOP_ZONE) -> DataFrame:
    s = _on_date(_with_stat_day(vstats, zone), date)
    return s.groupBy("dt").agg(F.sum("pv_ct").cast("bigint").alias("pv"), F.sum("uv_ct").cast("bigint").alias("uv"))


def ranked(df: DataFrame, by: str, key: str, limit: int | None, part: str | None = "dt") -> DataFrame:
    """Rank 1.. by ``by`` descending, ties by ``key`` ascending (nulls last), keep rank ≤ limit."""
    order = [F.col(by).desc(), F.col(key).asc_nulls_last()]
    if part is None and limit is None:
        return rank_all(df, order)
    # With a limit, Spark keeps only the best ``limit`` rows of each task before the window.
    w = Window.partitionBy(part).orderBy(*order) if part else Window.orderBy(*order)
    r = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return r if limit is None else r.filter(F.col("rank") <= limit)


def top_by_amount(pstats: DataFrame, key: str, name: str, limit: int, date: _dt.date | None,
                  zone: str, extra: dict[str, Column] | None = None) -> DataFrame:
    s = _on_date(_with_stat_day(pstats, zone), date)
    aggs = [F.max(name).alias(name), F.sum("order_amount").cast(MONEY).alias("order_amount")]
    aggs += [v.alias(k) for k, v in (extra or {}).items()]
    g = s.groupBy("dt", key).agg(*aggs).filter(F.col("order_amount") > 0)
    return ranked(g, "order_amount", key, limit)


def top_spu(pstats: DataFrame, date: _dt.date | None = None, limit: int = 10, zone: str = tc.SHOP_ZONE) -> DataFrame:
    r = top_by_amount(pstats, "spu_id", "spu_name", limit, date, zone,
                      {"order_ct": F.sum("order_ct").cast("bigint")})
    return r.select("dt", "rank", "spu_id", "spu_name", "order_amount", "order_ct")


def top_category(pstats: DataFrame, date: _dt.date | None = None, limit: int = 4,
                 zone: str = tc.SHOP_ZONE) -> DataFrame:
    r = top_by_amount(pstats, "category3_id", "category3_name", limit, date, zone)
    return r.select("dt", "rank", "category3_id", "category3_name", "order_amount")


def top_brand(pstats: DataFrame, date: _dt.date | None = None, limit: int = 20, zone: str = tc.SHOP_ZONE) -> DataFrame:
    r = top_by_amount(pstats, "tm_id", "tm_name", limit, date, zone)
    return r.select("dt", "rank", "tm_id", "tm_name", "order_amount")


def top_brand_between(brand_amounts: DataFrame, start: _dt.datetime | None = None,
                      end: _dt.datetime | None = None, n: int = 10) -> DataFrame:
    """Brands by amount with ``start < stat_time < end``, both ends excluded."""
    s = brand_amounts
    if start is not None:
        s = s.filter(F.col("stat_time") > F.lit(start))
    if end is not None:
        s = s.filter(F.col("stat_time") < F.lit(end))
    g = s.groupBy("trademark_id").agg(F.max("trademark_name").alias("trademark_name"),
                                      F.sum("amount").cast(MONEY).alias("amount"))
    return ranked(g, "amount", "trademark_id", n, part=None).select("rank", "trademark_id", "trademark_name", "amount")


def keyword_weight(source: Column) -> Column:
    w = F.lit(0)
    for k, v in reversed(list(KEYWORD_WEIGHTS.items())):
        w = F.when(source == k, F.lit(v)).otherwise(w)
    return w


def top_keywords(kstats: DataFrame, date: _dt.date | None = None, limit: int = 20,
                 zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Keywords per day with a weighted score, ranked by raw count (not score)."""
    s = _on_date(_with_stat_day(kstats, zone), date)
    g = s.groupBy("dt", "keyword").agg(
        F.sum("ct").cast("bigint").alias("ct"),
        F.sum(F.col("ct") * keyword_weight(F.col("source"))).cast("bigint").alias("score"),
    )
    w = Window.partitionBy("dt").orderBy(F.col("ct").desc(), F.col("keyword").asc())
    r = g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= limit)
    return r.select("dt", "rank", "keyword", "ct", "score")


def brand_chart_series(top: DataFrame) -> DataFrame:
    """One category array and one value array per day, in rank order."""
    g = top.groupBy("dt").agg(F.sort_array(F.collect_list(F.struct("rank", "tm_name", "order_amount"))).alias("s"))
    return g.select("dt", F.col("s.tm_name").alias("categories"), F.col("s.order_amount").alias("values"))
