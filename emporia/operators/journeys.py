"""How devices move through the shop: returning after their first day, visits, and the way to a payment.

One device may send a large share of the log, so a device's rows are first
reduced in short slices of time; only those summaries meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import timecols as tc
from emporia.functions.money import percent_of
from emporia.operators import logs
from emporia.operators.timelines import filled_forward
from emporia.session import stored_table

FUNNEL_PAGES = ("good_detail", "cart", "trade", "payment", "payment_done")
FUNNEL_SLICE_MS = 60_000
VISIT_SLICE_MS = 3_600_000


def device_retention(daily: DataFrame) -> DataFrame:
    """Of the devices first active on a day, how many are active so many days later.

    ``daily`` has ``mid`` and ``dt``, the days on which a device is active; rows without a device don't count.
    """
    days = daily.filter(F.col("mid").isNotNull()).groupBy("mid").agg(F.min("dt").alias("first_dt"), F.collect_set("dt").alias("days"))
    counted = days.select("first_dt", F.explode("days").alias("dt")).groupBy(
        "first_dt", F.date_diff("dt", "first_dt").alias("days_after")).agg(F.count(F.lit(1)).alias("devices"))
    # Every device is active on its first day, so day 0 has the whole cohort.
    cohort = F.max("devices").over(Window.partitionBy("first_dt"))
    return counted.withColumn("cohort_devices", cohort).select(
        "first_dt", "days_after", "cohort_devices", "devices", percent_of("devices", "cohort_devices").alias("retention_pct"))


def device_visits(log: DataFrame, zone: str = tc.SHOP_ZONE, slice_ms: int = VISIT_SLICE_MS) -> DataFrame:
    """One row per visit: a device's pages from an entry page until its next one.

    Pages before a device's first entry page belong to no visit. A page's visit
    is found within its slice of time; pages at the start of a slice, before
    any entry page in it, continue the device's last visit of earlier slices.
    """
    pages = logs.page_rows(log).filter(F.col("common.mid").isNotNull()).select(
        F.col("common.mid").alias("mid"), "ts", "page", F.floor(F.col("ts") / F.lit(slice_ms)).alias("slice"))
    once = pages.repartition("mid", "slice").dropDuplicates(["mid", "slice", "ts", "page"])
    entry = F.when(logs.is_entry_page("page.last_page_id"), F.col("ts"))
    started = once.withColumn("start_ts", F.max(entry).over(Window.partitionBy("mid", "slice").orderBy("ts")))
    parts = stored_table(started.groupBy("mid", "slice", "start_ts").agg(
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("pages"),
        F.collect_set(F.when(F.col("page.page_id") == "good_detail", F.col("page.item"))).alias("items"),
        F.sum(F.coalesce("page.during_time", F.lit(0))).alias("during_time"),
        F.max(F.coalesce(F.col("page.page_id") == "payment_done", F.lit(False))).alias("paid")), "visit-parts")

    measures = ("end_ts", "pages", "items", "during_time", "paid")
    slices = parts.groupBy("mid", "slice").agg(
        F.max("start_ts").alias("last_start"),
        F.max(F.when(F.col("start_ts").isNull(), F.struct(*measures))).alias("head"))
    before = Window.partitionBy("mid").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    continued = slices.withColumn("start_ts", F.max("last_start").over(before)).filter("head is not null and start_ts is not null")
    visits = parts.filter("start_ts is not null").select("mid", "start_ts", *measures).unionByName(
        continued.select("mid", "start_ts", "head.*"))
    return visits.groupBy("mid", "start_ts").agg(
        F.max("end_ts").alias("end_ts"), F.sum("pages").alias("pages"),
        F.size(F.array_distinct(F.flatten(F.collect_list("items")))).cast("bigint").alias("products"),
        F.sum("during_time").alias("during_time"), F.max("paid").alias("paid"),
    ).select("mid", "start_ts", "end_ts", tc.local_date_ms("start_ts", zone).alias("dt"), "pages", "products", "during_time", "paid")


def _furthest(rows: Column, start: Column) -> Column:
    """The step reached by going through ``rows`` (``ts``, ``step``; in order of time) from step ``start``."""
    return F.aggregate(
        rows, F.struct(start.cast("int").alias("step"), F.lit(None).cast("bigint").alias("ts")),
        lambda at, row: F.when((row["step"] == at["step"] + 1) & (at["ts"].isNull() | (row["ts"] > at["ts"])),
                               F.struct(row["step"].alias("step"), row["ts"].alias("ts"))).otherwise(at),
        lambda at: at["step"])


def purchase_funnel(log: DataFrame, pages: tuple[str, ...] = FUNNEL_PAGES, zone: str = tc.SHOP_ZONE,
                    slice_ms: int = FUNNEL_SLICE_MS) -> DataFrame:
    """Devices per local day that reach each of ``pages`` in turn, each later than the one before.

    Each slice of time is summed up as the step a device leaves it at, for
    every step at which it may enter. These summaries, in order, give the day's
    furthest step.
    """
    steps = F.array_position(F.lit(list(pages)), F.col("page.page_id")).cast("int")
    rows = logs.page_rows(log).filter(F.col("common.mid").isNotNull() & F.col("page.page_id").isin(*pages)).select(
        F.col("common.mid").alias("mid"), tc.local_date_ms("ts", zone).alias("dt"),
        F.floor(F.col("ts") / F.lit(slice_ms)).alias("slice"), F.struct("ts", steps.alias("step")).alias("row"))
    slices = rows.groupBy("mid", "dt", "slice").agg(F.sort_array(F.collect_set("row")).alias("rows")).select(
        "mid", "dt", "slice", F.transform(F.sequence(F.lit(0), F.lit(len(pages))), lambda s: _furthest(F.col("rows"), s)).alias("leaves"))
    devices = slices.groupBy("mid", "dt").agg(F.sort_array(F.collect_list(F.struct("slice", "leaves"))).alias("slices")).select(
        "dt", F.aggregate("slices", F.lit(0), lambda at, s: F.get(s["leaves"], at)).alias("reached"))
    days = devices.filter("reached > 0").groupBy("dt").agg(
        *[F.count(F.when(F.col("reached") >= k, 1)).alias(f"n{k}") for k in range(1, len(pages) + 1)])
    listed = F.array(*[
        F.struct(F.lit(k).alias("step"), F.lit(page).alias("page_id"), F.col(f"n{k}").alias("devices"), F.col(f"n{max(1, k - 1)}").alias("before"))
        for k, page in enumerate(pages, 1)])
    return days.select("dt", F.inline(listed)).select(
        "dt", "step", "page_id", "devices",
        F.when(F.col("before") == 0, F.lit(0).cast("decimal(5,2)")).otherwise(percent_of("devices", "before")).alias("pct_of_previous"))


def search_phrase(item: Column) -> Column:
    """A phrase in lower case with single spaces between its words; null if nothing is left."""
    return F.nullif(F.regexp_replace(F.regexp_replace(F.lower(item), r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "), F.lit(""))


def search_conversion(log: DataFrame, slice_ms: int = VISIT_SLICE_MS) -> DataFrame:
    """For each search phrase, the visits that search for it and those that later see a product or complete a payment.

    Visits are those of ``device_visits``. A page counts if it is later than the visit's first search for the phrase.
    """
    page, ts = F.col("page.page_id"), F.col("ts")
    pages = logs.page_rows(log).filter("common.mid is not null").select(
        F.col("common.mid").alias("mid"), "ts", F.when(logs.is_entry_page("page.last_page_id"), ts).alias("start_ts"),
        F.when(page == "good_list", search_phrase(F.col("page.item"))).alias("phrase"),
        F.when(page == "good_detail", ts).alias("product_ts"), F.when(page == "payment_done", ts).alias("paid_ts"))
    steps = filled_forward(pages, "mid", "ts", "start_ts", slice_ms).filter(
        "start_ts is not null and (phrase is not null or product_ts is not null or paid_ts is not null)")
    # Pages without a phrase form one row per visit, which tells the others how far the visit went.
    searches = steps.groupBy("mid", "start_ts", "phrase").agg(
        F.min("ts").alias("first_ts"), F.max("product_ts").alias("product_ts"), F.max("paid_ts").alias("paid_ts"))
    visit = Window.partitionBy("mid", "start_ts")
    reached = searches.select("phrase", *(F.coalesce(F.max(c).over(visit) > F.col("first_ts"), F.lit(False)).alias(c) for c in ("product_ts", "paid_ts")))
    counts = reached.filter("phrase is not null").groupBy("phrase").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("product_ts").alias("product_visits"), F.count_if("paid_ts").alias("paid_visits"))
    return counts.withColumn("paid_pct", percent_of("paid_visits", "visits"))
