"""Behaviour-log operators: split, new-device repair, daily actives, visits and bounces.

The app log holds one row per app message: a launch carries a ``start``
struct, every other row is a page row. All operators read event time ``ts``
(epoch ms) and judge late rows by it, never by arrival order.

Scale notes:

* Per-device results are aggregates (``min``/``min_by``) with map-side partial
  aggregation, so a device sending a third of all rows is collapsed in every
  map task before the shuffle.
* The repaired new-device flag is joined back on (device, local day), not on
  the device alone, which spreads a hot device over its days; adaptive
  execution splits what is still skewed.
* Bounces need each device's next page. Instead of one window per device (a
  hot device would land in a single task) rows are cut into short time
  buckets per device; a row near the start of a bucket is copied into the
  bucket before it so every look-ahead stays inside one partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import text as T
from emporia.functions import timecols as tc

COMMON_FIELDS = ("mid", "uid", "ar", "ch", "vc")
PAGE_FIELDS = ("page_id", "last_page_id", "item", "item_type", "during_time", "source_type")


def is_launch(log: DataFrame) -> Column:
    """True when ``start`` has at least one non-null field; an all-null struct is no launch."""
    fields = log.schema["start"].dataType.fieldNames()
    return F.coalesce(reduce(lambda a, b: a | b, [F.col(f"start.{f}").isNotNull() for f in fields]), F.lit(False))


def is_entry_page(last_page_id: Column | str = "last_page_id") -> Column:
    """A visit starts where the previous page is null or empty text."""
    c = F.col(last_page_id) if isinstance(last_page_id, str) else last_page_id
    return F.coalesce(c, F.lit("")) == ""


def page_rows(log: DataFrame) -> DataFrame:
    """Rows with a page and without a launch."""
    return log.filter(F.col("page").isNotNull() & ~is_launch(log))


def row_digest(log: DataFrame) -> Column:
    """A digest of all that a row holds besides its time, equal only for copies; taken from ``digest`` where that is stored."""
    digest = F.unhex(F.sha2(F.to_json(F.struct("common", "start", "page", "displays", "actions", "err")), 256))
    return F.coalesce("digest", digest) if "digest" in log.columns else digest


def first_claim_days(log: DataFrame, zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Per device, the earliest local day on which it claimed to be new.

    Columns ``mid``, ``dt``: exactly the (device, day) pairs whose claim stays '1'.
    """
    return (
        log.filter(F.col("common.is_new") == "1")
        .select(F.col("common.mid").alias("mid"), tc.local_date_ms("ts", zone).alias("dt"))
        .groupBy("mid")
        .agg(F.min("dt").alias("dt"))
    )


def apply_new_flag(rows: DataFrame, claims: DataFrame, sent: str = "is_new_sent",
                   out: str = "is_new") -> DataFrame:
    """Add the repaired flag to rows carrying ``mid``, ``dt`` and the sent flag.

    A claim of '1' holds only on the device's first claiming day and becomes
    '0' later; other values pass through unchanged, null included.
    """
    c = claims.select(F.col("mid").alias("_c_mid"), F.col("dt").alias("_c_dt"), F.lit(True).alias("_c_hit"))
    j = rows.join(c, F.col("mid").eqNullSafe(F.col("_c_mid")) & (F.col("dt") == F.col("_c_dt")), "left")
    flag = F.when(F.col(sent) == "1", F.when(F.col("_c_hit"), F.lit("1")).otherwise(F.lit("0"))).otherwise(F.col(sent))
    return j.withColumn(out, flag).drop("_c_mid", "_c_dt", "_c_hit")


def repair_new_flag(log: DataFrame, zone: str = tc.SHOP_ZONE) -> DataFrame:
    """One row per log row: ``mid, ts, is_new_sent, is_new`` with the claim repaired."""
    rows = log.select(
        F.col("common.mid").alias("mid"),
        "ts",
        F.col("common.is_new").alias("is_new_sent"),
        tc.local_date_ms("ts", zone).alias("dt"),
    )
    return apply_new_flag(rows, first_claim_days(log, zone)).select("mid", "ts", "is_new_sent", "is_new")


def page_stream(log: DataFrame, zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Every non-launch row as a flat page row with the repaired new flag."""
    rows = log.filter(~is_launch(log)).select(
        *[F.col(f"common.{f}").alias(f) for f in COMMON_FIELDS],
        F.col("common.is_new").alias("is_new_sent"),
        *[F.col(f"page.{f}").alias(f) for f in PAGE_FIELDS],
        "ts",
        tc.local_date_ms("ts", zone).alias("dt"),
    )
    return apply_new_flag(rows, first_claim_days(log, zone)).select(
        *COMMON_FIELDS, "is_new", *PAGE_FIELDS, "ts"
    )


def launch_stream(log: DataFrame, zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Launch rows with common fields, start fields, repaired flag and ts."""
    start_fields = log.schema["start"].dataType.fieldNames()
    rows = log.filter(is_launch(log)).select(
        *[F.col(f"common.{f}").alias(f) for f in log.schema["common"].dataType.fieldNames() if f != "is_new"],
        F.col("common.is_new").alias("is_new_sent"),
        *[F.col(f"start.{f}").alias(f) for f in start_fields],
        "ts",
        tc.local_date_ms("ts", zone).alias("dt"),
    )
    return apply_new_flag(rows, first_claim_days(log, zone)).drop("is_new_sent", "dt")


def display_impressions(log: DataFrame) -> DataFrame:
    """One row per displays element of a row with a page, stamped with page, device and time."""
    return display_rows(log.filter(F.col("page").isNotNull()))


def display_rows(rows: DataFrame) -> DataFrame:
    """One row per displays element of ``rows``, whose page may be missing."""
    exploded = rows.select(
        F.col("common.mid").alias("mid"), "ts", F.col("page.page_id").alias("page_id"),
        F.explode("displays").alias("d"),
    )
    return exploded.filter(F.col("d").isNotNull()).select(
        "mid", "ts", "page_id",
        F.col("d.display_type").alias("display_type"),
        F.col("d.item").alias("item"),
        F.col("d.item_type").alias("item_type"),
        F.col("d.order").alias("display_order"),
        F.col("d.pos_id").alias("pos_id"),
    )


def launch_records(log: DataFrame, zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Flatten launches to device launch records with local date, hour and minute."""
    local = tc.local_micros_from_ms("ts", zone)
    return log.filter(is_launch(log)).select(
        *[F.col(f"common.{f}").alias(f) for f in COMMON_FIELDS],
        "ts",
        tc.date_of_local(local).alias("dt"),
        tc.hour_of_local(local).alias("hr"),
        tc.minute_of_local(local).alias("mi"),
        F.col("start.entry").alias("entry"),
        F.col("start.loading_time").alias("loading_time"),
    )


def daily_active_devices(log: DataFrame, zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Each device's first launch of each local day, by event time."""
    launches = log.filter(is_launch(log)).select(
        *[F.col(f"common.{f}").alias(f) for f in COMMON_FIELDS],
        "ts",
        tc.local_date_ms("ts", zone).alias("dt"),
    )
    return first_launch_per_day(launches, zone)


def first_launch_per_day(launches: DataFrame, zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Reduce launch rows (``mid, uid, ar, ch, vc, ts, dt``) to one per (mid, dt)."""
    agg = launches.groupBy("mid", "dt").agg(
        F.min("ts").alias("ts"),
        F.min_by(F.struct("uid", "ar", "ch", "vc"), "ts").alias("a"),
    )
    local = tc.local_micros_from_ms("ts", zone)
    return agg.select(
        "mid", "dt", "a.uid", "a.ar", "a.ch", "a.vc",
        tc.hour_of_local(local).alias("hr"),
        tc.minute_of_local(local).alias("mi"),
        "ts",
    )


def entry_pages(log: DataFrame, zone: str = tc.SHOP_ZONE) -> DataFrame:
    return page_rows(log).filter(is_entry_page("page.last_page_id")).select(
        *[F.col(f"common.{f}").alias(f) for f in COMMON_FIELDS],
        F.col("common.is_new").alias("is_new_sent"),
        F.col("page.page_id").alias("page_id"),
        "ts",
        tc.local_date_ms("ts", zone).alias("dt"),
    )


def unique_visits(log: DataFrame, zone: str = tc.SHOP_ZONE, claims: DataFrame | None = None) -> DataFrame:
    """Each device's first entry page of each local day, with the repaired flag.

    ``claims`` (from ``first_claim_days``) may be given when ``log`` holds only
    some days of the devices' history.
    """
    firsts = entry_pages(log, zone).groupBy("mid", "dt").agg(
        F.min("ts").alias("ts"),
        F.min_by(F.struct("ar", "ch", "vc", "page_id", "is_new_sent"), "ts").alias("a"),
    ).select("mid", "dt", "ts", "a.ar", "a.ch", "a.vc", "a.page_id", "a.is_new_sent")
    claims = first_claim_days(log, zone) if claims is None else claims
    return apply_new_flag(firsts, claims).select(
        "mid", "dt", "ts", "ar", "ch", "vc", "is_new", "page_id"
    )


def visit_bounces(log: DataFrame, timeout_ms: int = 10_000, zone: str = tc.SHOP_ZONE,
                  bucket_ms: int = 120_000, claims: DataFrame | None = None) -> DataFrame:
    """Entry pages after which the device shows no other page within ``timeout_ms``.

    E bounces when no other distinct page row of the device has
    ``E.ts <= ts < E.ts + timeout_ms``. Identical repeated rows count once.
    """
    bucket = max(bucket_ms, timeout_ms)
    home = F.floor(F.col("ts") / F.lit(bucket))
    # A row is also needed by entries of the previous bucket when it lies
    # within the timeout of its own bucket's start.
    spill = F.when(F.col("ts") - home * F.lit(bucket) < F.lit(timeout_ms), F.array(home, home - 1)).otherwise(F.array(home))
    # Other pages than entries only count, so they need no more than their time and digest.
    placed = page_rows(log).select(
        F.col("common.mid").alias("mid"), "ts", row_digest(log).alias("digest"),
        F.when(is_entry_page("page.last_page_id"), F.struct(
            "page.page_id", "common.ar", "common.ch", "common.vc", F.col("common.is_new").alias("is_new_sent"))).alias("entry"),
        F.explode(spill).alias("bucket"),
    )
    w = Window.partitionBy("mid", "bucket").orderBy("ts").rangeBetween(0, timeout_ms - 1)
    judged = placed.repartition("mid", "bucket").distinct().select("*", F.count(F.lit(1)).over(w).alias("n_ahead"))
    bounces = judged.filter((F.col("bucket") == home) & F.col("entry").isNotNull() & (F.col("n_ahead") == 1)).select(
        "mid", "ts", "entry.*", tc.local_date_ms("ts", zone).alias("dt"))
    claims = first_claim_days(log, zone) if claims is None else claims
    return apply_new_flag(bounces, claims).select(
        "mid", "ts", "page_id", "ar", "ch", "vc", "is_new"
    )


def search_phrases(log: DataFrame) -> DataFrame:
    """Product-list pages reached by a search: the phrase is ``page.item``."""
    return log.filter((F.col("page.page_id") == "good_list") & F.col("page.item").isNotNull())


def search_phrase_tokens(log: DataFrame) -> DataFrame:
    """One row per token occurrence of each search phrase, with its position."""
    return search_phrases(log).select(
        F.col("common.mid").alias("mid"), "ts",
        F.posexplode(T.tokens("page.item")).alias("pos", "keyword"),
    )


def json_object(line: str) -> Column:
    """The fields of a text that is exactly one JSON object, else null."""
    # The parser stops after one value, so the line is read as the first of two elements: anything after it changes their number.
    alone = F.from_json(F.concat(F.lit("["), line, F.lit(",0]")), "array<string>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when(F.size(alone) == 2, F.from_json(F.col(line), "map<string,variant>"))


def split_lines(lines: DataFrame, zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Raw collector lines as rows of kind ``launch``, ``page``, ``display`` or ``unusable``.

    A usable line is one JSON object with a text ``common.mid`` and an integer
    ``ts``, plain or quoted. Only unusable rows keep their ``line``.
    ``is_new_sent`` is the device's own claim and ``dt`` the local day.
    """
    def text(of: Column, path: str) -> Column:
        return F.try_variant_get(of, path, "string")

    m = lines.select("line", json_object("line").alias("m")).select(
        "line", *[F.col("m")[k].alias(k) for k in ("common", "start", "page", "displays", "ts")])
    ts_type = F.schema_of_variant("ts")
    read = m.select(
        "line", "page", F.when(F.schema_of_variant(F.try_variant_get("common", "$.mid", "variant")) == "STRING", text(F.col("common"), "$.mid")).alias("mid"),
        F.when(ts_type == "BIGINT", F.try_variant_get("ts", "$", "bigint")).when(
            (ts_type == "STRING") & text(F.col("ts"), "$").rlike("^-?[0-9]+$"), text(F.col("ts"), "$").try_cast("bigint")).alias("ts"),
        text(F.col("common"), "$.is_new").alias("is_new_sent"), text(F.col("start"), "$.entry").alias("entry"),
        F.coalesce(F.exists(F.map_values(F.try_variant_get("start", "$", "map<string,string>")), lambda v: v.isNotNull()), F.lit(False)).alias("is_launch"),
        F.filter(F.coalesce(F.try_variant_get("displays", "$", "array<variant>"), F.array().cast("array<variant>")),
                 lambda d: d.isNotNull() & ~F.is_variant_null(d)).alias("displays"))

    def row(kind: str, page_id: Column | None = None, of: Column | None = None, entry: Column | None = None, line: Column | None = None) -> Column:
        values = {"page_id": page_id, "item": None if of is None else text(of, "$.item"),
                  "item_type": None if of is None else text(of, "$.item_type"), "entry": entry, "line": line}
        return F.struct(F.lit(kind).alias("kind"), *[(F.lit(None) if v is None else v).cast("string").alias(k) for k, v in values.items()])

    page_id = text(F.col("page"), "$.page_id")
    rows = (F.when(F.col("mid").isNull() | F.col("ts").isNull(), F.array(row("unusable", line=F.col("line"))))
            .when(F.col("is_launch"), F.array(row("launch", entry=F.col("entry"))))
            .otherwise(F.concat(F.array(row("page", page_id, F.col("page"))), F.transform("displays", lambda d: row("display", page_id, d)))))
    return read.select("mid", "ts", "is_new_sent", tc.local_date_ms("ts", zone).alias("dt"), F.explode(rows).alias("r")).select(
        "r.kind", "mid", "ts", "is_new_sent", "dt", "r.page_id", "r.item", "r.item_type", "r.entry", "r.line")


def classify_collector_lines(lines: DataFrame, zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Recognise launches, other events and lines that are not JSON objects.

    ``line_kind`` is 'invalid' for anything that is not a JSON object, else
    'start' when a top-level key ``start`` exists (whatever its value), else
    'event'. ``mid`` and ``ts`` are read from the object; ``ts`` accepts a JSON
    integer or quoted integer text, null when it doesn't fit 64 bits. Text
    after the object, single quotes and non-finite numbers make a line invalid.
    """
    ts_text = F.try_variant_get(F.col("_m")["ts"], "$", "string")
    return lines.select("line", "received_at", json_object("line").alias("_m")).select(
        "line", "received_at",
        tc.local_date("received_at", zone).alias("dt"),
        F.when(F.col("_m").isNull(), F.lit("invalid"))
        .when(F.map_contains_key("_m", "start"), F.lit("start"))
        .otherwise(F.lit("event")).alias("line_kind"),
        F.try_variant_get(F.col("_m")["common"], "$.mid", "string").alias("mid"),
        F.when(ts_text.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(ts_text).try_cast("bigint")).alias("ts"),
    )
