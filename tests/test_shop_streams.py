"""Streams over shop tables end equal to the batch jobs, with rows in any order, repeats, and a stop while input is unread."""

import re
import tempfile
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.operators import cdc, dims, orders, stats
from emporia.plans import jobs
from emporia.sources.batches import MERGED_PARTS
from emporia.sources.tables import Tables
from emporia.streaming import jobs as S
from emporia.streaming import shop_streams as shop
from emporia.streaming.order_history import HourTable, apart, together
from tests.compare import diff, rows_of_spark
from tests.conftest import scale_dir

STREAMED = ("app_log", "order_info", "order_detail", "payment_info", "refund_info", "comment_info", "cart_info", "favor_info", "db_changes")


def add_files(spark, scale, folder, part):
    """Half of the rows of every table, chosen by their content and so out of order."""
    for name in STREAMED:
        rows = spark.read.parquet(f"{scale_dir(scale)}/{name}.parquet")
        half = F.pmod(F.xxhash64(F.to_json(F.struct("*"))), F.lit(2)) == part
        rows.filter(half).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def skus_of(t):
    return dims.sku_dimension_expanded(t.db_changes)


CASES = {
    "payment_wide": (
        lambda spark, d, root, t: shop.run_payment_wide_stream(spark, d, root, skus_of(t), available_now=True),
        lambda spark, root, t: shop.with_sku_ids(shop.stored_payments(spark, root), skus_of(t)), jobs.payment_wide),
    "wide_lines": (
        lambda spark, d, root, t: shop.run_order_wide_stream(spark, d, root, available_now=True),
        lambda spark, root, t: orders.enrich_wide(shop.stored_lines(spark, root), t.db_changes), jobs.order_wide_interval),
    "province_stats": (
        lambda spark, d, root, t: shop.run_order_wide_stream(spark, d, root, available_now=True),
        lambda spark, root, t: shop.named_provinces(spark.read.parquet(f"{root}/provinces"), dims.province_dimension(t.db_changes)), jobs.province_stats),
    "brand_amounts": (
        lambda spark, d, root, t: shop.run_brand_amount_stream(spark, d, root, available_now=True),
        lambda spark, root, t: shop.brand_amounts(spark.read.parquet(f"{root}/amounts"), skus_of(t)), jobs.brand_amount_by_window),
    "orders": (
        lambda spark, d, root, t: shop.run_order_info_stream(spark, d, root, orders.order_dimensions(t.db_changes), available_now=True),
        lambda spark, root, t: shop.enriched_orders(shop.stored_orders(spark, root), shop.stored_firsts(spark, root), orders.order_dimensions(t.db_changes)),
        jobs.order_info_enriched),
    "waiting_lines": (
        lambda spark, d, root, t: run_waiting(spark, d, root, t),
        lambda spark, root, t: shop.named_lines(spark.read.parquet(f"{root}/lines/wide"), shop.stored_firsts(spark, f"{root}/orders"),
                                                orders.order_dimensions(t.db_changes), skus_of(t)), jobs.order_wide_allocated),
    "product_stats": (
        lambda spark, d, root, t: shop.run_product_stats_stream(spark, d, root, available_now=True),
        lambda spark, root, t: stats.product_stats(spark.read.parquet(f"{root}/measures"), skus_of(t)), jobs.product_stats),
    "routed_changes": (
        lambda spark, d, root, t: shop.run_change_routing_stream(spark, d, root, t.table_process, available_now=True),
        lambda spark, root, t: shop.routed_outputs(spark, root, t.table_process).select("sink", "sink_table", "seq", F.length("row")),
        lambda spark, d: routed(Tables(spark, d))),
}


def run_waiting(spark, folder, root, t):
    S.await_done(shop.run_order_info_stream(spark, folder, f"{root}/orders", orders.order_dimensions(t.db_changes), available_now=True))
    return shop.run_order_buffered_stream(spark, folder, f"{root}/lines", available_now=True)


def routed(t):
    rows = cdc.route_changes(t.db_changes, t.table_process)
    facts = rows.filter("sink = 'fact'").select("sink", "sink_table", "seq", F.length("payload"))
    return facts.unionByName(cdc.dimension_upsert(rows).select(
        F.lit("dim").alias("sink"), "sink_table", F.lit(None).cast("bigint").alias("seq"), F.length("row").alias("length(payload)")))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_stream_ends_equal_to_the_batch_job(spark, name, scale):
    run, stored, batch_job = CASES[name]
    folder, root = tempfile.mkdtemp(prefix="emporia-in-"), tempfile.mkdtemp(prefix="emporia-out-")
    t = Tables(spark, scale_dir(scale))
    for part in (0, 1):
        # The second run resumes from the saved progress and finds the files that it hasn't read.
        add_files(spark, scale, folder, part)
        S.await_done(run(spark, folder, root, t))
    got, want = stored(spark, root, t), batch_job(spark, scale_dir(scale))
    assert len(got.columns) == len(want.columns)
    got, want = rows_of_spark(got), rows_of_spark(want)
    assert got == want, diff(got, want)


def test_collector_lines_are_split_by_kind(spark):
    # Made-up lines: late first claims, quoted times, empty starts, and some that can't be used.
    day = 86_400_000
    lines = [
        ('{"common":{"mid":"a","is_new":"1"},"start":{"entry":"icon"},"ts":%d}' % (5 * day), [("launch", "a", 5 * day, "0", None, None, None, "icon")]),
        (' {"common":{"mid":"a","is_new":"1"},"start":{"entry":null},"page":{"page_id":"home"},"displays":[null,{"item":"3","item_type":"sku_id"},7],"ts":"%d"}\n' % day,
         [("page", "a", day, "1", "home", None, None, None), ("display", "a", day, "1", "home", "3", "sku_id", None),
          ("display", "a", day, "1", "home", None, None, None)]),
        ('{"common":{"mid":"b"},"ts":7}', [("page", "b", 7, None, None, None, None, None)]),
        ('{"common":{"mid":5},"ts":7}', []), ('{"common":{"mid":"c"},"ts":7.5}', []), ('{"common":{"mid":"c"},"ts":99999999999999999999}', []),
        ('{"common":{"mid":"c"},"ts":7} {}', []), ("", []), ("null", []), (None, []),
    ]
    folder, root = tempfile.mkdtemp(prefix="emporia-in-"), tempfile.mkdtemp(prefix="emporia-out-")
    for part in (lines[:1], lines[1:]):
        spark.createDataFrame([(line,) for line, _ in part], "line string").coalesce(1).write.mode("append").parquet(f"{folder}/log_lines.parquet")
        S.await_done(shop.run_log_split_stream(spark, folder, root, available_now=True))
    assert sorted(map(repr, map(tuple, shop.split_log_rows(spark, root).collect()))) == sorted(repr(r) for _, rows in lines for r in rows)
    assert spark.read.parquet(f"{root}/log").filter("kind = 'unusable'").count() == 7


def order_files(spark, folder, orders_, lines):
    """Write some orders and lines as new input; ids tell the rest. The rows are made up."""
    order = "id bigint, user_id bigint, province_id bigint, order_status string, total_amount decimal(18,2), activity_reduce_amount decimal(18,2), \
        coupon_reduce_amount decimal(18,2), original_total_amount decimal(18,2), feight_fee decimal(18,2), create_time timestamp"
    line = "id bigint, order_id bigint, sku_id bigint, sku_name string, order_price decimal(18,2), sku_num bigint, create_time timestamp, \
        split_total_amount decimal(18,2), split_activity_amount decimal(18,2), split_coupon_amount decimal(18,2)"
    at = datetime(2026, 3, 5, 7, 59, 58)
    ten, none = Decimal(10), Decimal(0)
    for name, schema, rows in (("order_info", order, [(i, 1, 1, "1001", ten, none, none, ten, none, at) for i in orders_]),
                               ("order_detail", line, [(i, o, 1, "a", ten, 1, at + timedelta(seconds=4), ten, none, none) for i, o in lines])):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_a_wait_ends_and_later_partners_do_not_count(spark):
    folder, root = tempfile.mkdtemp(prefix="emporia-in-"), tempfile.mkdtemp(prefix="emporia-out-")
    start = datetime(2026, 3, 6, tzinfo=UTC)
    # Seconds after the start, orders and lines (id, order) that come then.
    for after, orders_, lines in ((0, [1, 2, 3], [(40, 4)]), (500, [], [(10, 1), (50, 5)]), (601, [4], [(20, 2)]), (900, [5], [(11, 1), (10, 1)]), (1502, [6], [])):
        order_files(spark, folder, orders_, lines)
        S.await_done(shop.run_order_buffered_stream(spark, folder, root, available_now=True, clock=lambda after=after: start + timedelta(seconds=after)))
    assert {(r.order_id, r.order_detail_id) for r in spark.read.parquet(f"{root}/wide").collect()} == {(1, 10), (5, 50)}
    gone = [(r.order_id, r.order_detail_id) for r in spark.read.parquet(f"{root}/unmatched").collect()]
    assert sorted(gone, key=str) == sorted([(2, None), (3, None), (4, 40), (2, 20), (4, None), (1, 11)], key=str)
    assert [r.id for r in shop.waiting_rows(spark, root, 4).collect()] == [6]


def test_pairs_count_a_month_apart_and_batches_open_few_files(spark):
    folder, root = tempfile.mkdtemp(prefix="emporia-in-"), tempfile.mkdtemp(prefix="emporia-out-")
    opened = []
    for n in range(12):
        order_files(spark, folder, [n], [(100 + n - 11, n - 11)] if n == 11 else [(1000 + n, n)] if n else [])
        S.await_done(shop.run_order_wide_stream(spark, folder, root, available_now=True))
        opened.append(len(HourTable(spark, f"{root}/history/order_info", T.StructType([T.StructField("dt", T.DateType())])).parts(("2026-03-05",))))
    assert {r.order_id for r in shop.stored_lines(spark, root).collect()} == set(range(11))
    assert max(opened) <= MERGED_PARTS + 1 and opened[-1] < 6


def test_a_batch_is_read_by_table_and_column(spark):
    folder, root = tempfile.mkdtemp(prefix="emporia-in-"), tempfile.mkdtemp(prefix="emporia-out-")
    order_files(spark, folder, [1, 2], [(10, 1), (20, 2), (21, 2)])
    names, seen = ("order_info", "order_detail"), {}
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())

    def write(batch, batch_id):
        for name, rows in apart(batch, names).items():
            ids = rows.select("id")
            seen[name] = sorted(r.id for r in ids.collect()), ids._jdf.queryExecution().executedPlan().toString()

    S.await_done(shop.start(together(spark, folder, names), write, root, "read_by_column", available_now=True))
    assert {name: ids for name, (ids, _) in seen.items()} == {"order_info": [1, 2], "order_detail": [10, 20, 21]}
    for name, (_, plan) in seen.items():
        assert f"ReadSchema: struct<source:string,{name}:struct<id:bigint>>" in plan and f"EqualTo(source,{name})" in plan
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached
    assert not list(Path(root, "arrived").glob("batch=*"))


def test_views_are_summed_apart_from_other_product_events(spark):
    # Made-up events. An order counts once, also when its rows came in two batches; times, SKUs and orders may be missing.
    at = datetime(2026, 3, 5, 8)
    given = [(at, 1, "view", None, {"display_ct": 2}), (at, 1, "view", None, {"display_ct": 3, "click_ct": 1}), (None, 1, "view", None, {"click_ct": 4}),
             (at, 1, "order", 7, {"order_sku_num": 1, "order_amount": 5}), (at, 1, "order", 7, {"order_sku_num": 2, "order_amount": 6}),
             (at, 1, "order", 8, {"order_sku_num": 1}), (at, 1, "payment", 7, {"payment_amount": 11}), (at, 1, "refund", None, {"refund_amount": None}),
             (None, 1, "cart", None, {"cart_ct": 1}), (at, None, "cart", None, {"cart_ct": 1}), (at, None, "cart", None, {"cart_ct": 1})]
    measures = [f"{c} {'decimal(18,2)' if c in stats.PRODUCT_AMOUNTS else 'bigint'}" for c in shop.SUMMED]
    value = lambda c, m: Decimal(m[c]) if c in stats.PRODUCT_AMOUNTS and m.get(c) is not None else m.get(c, Decimal(0) if c in stats.PRODUCT_AMOUNTS else 0)
    events = spark.createDataFrame([(t, sku, kind, order, *(value(c, m) for c in shop.SUMMED)) for t, sku, kind, order, m in given],
                                   f"stt timestamp, sku_id bigint, kind string, order_id bigint, {', '.join(measures)}")
    found = shop.product_measures(events)
    skus = spark.createDataFrame([], "sku_id bigint, sku_name string, price int, spu_id int, spu_name string, tm_id int, tm_name string, category3_id int, category3_name string")
    counted = {(r.stt, r.sku_id): {c: int(r[c]) for c in (*stats.PRODUCT_COUNTS, *stats.PRODUCT_AMOUNTS) if r[c]} for r in stats.product_stats(found, skus).collect()}
    assert counted == {
        (at, 1): {"display_ct": 5, "click_ct": 1, "order_sku_num": 4, "order_ct": 2, "paid_order_ct": 1, "order_amount": 11, "payment_amount": 11},
        (None, 1): {"click_ct": 4, "cart_ct": 1}, (at, None): {"cart_ct": 2}}
    # The sums of views, which are by far the most, hold no measures of other events.
    assert re.search(r"functions=\[partial_sum\(display_ct#\d+L\), partial_sum\(click_ct#\d+L\)\]", found._jdf.queryExecution().executedPlan().toString())
