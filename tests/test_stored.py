"""Storing jobs put every row in its place once, also when a batch is repeated; and small offers with known results."""

import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from emporia.operators import cdc, logs, orders, pricing
from emporia.plans import stored
from emporia.sources import sinks
from emporia.sources.tables import Tables
from emporia.streaming import jobs as S
from tests.compare import rows_of_spark
from tests.conftest import scale_dir


def test_collected_lines_are_stored_once(spark):
    root = tempfile.mkdtemp(prefix="emporia-stored-")
    lines = Tables(spark, scale_dir("odd")).log_lines
    for batch in ("a", "b", "a"):
        found = stored.store_collected_lines(lines.filter((F.crc32("line") % 2 == 0) == (batch == "a")), root, batch)
        assert found.count() > 0
    every = logs.classify_collector_lines(lines.filter("line is not null"))
    kinds = dict(every.groupBy("line_kind").count().collect())
    assert rows_of_spark(sinks.read_archive(spark, f"{root}/archive"), ["value"]) == rows_of_spark(every.withColumnRenamed("line", "value"), ["value"])
    assert any("\n" in r.value for r in sinks.read_archive(spark, f"{root}/archive").collect())
    assert sinks.read_archive(spark, f"{root}/quarantine").count() == kinds["invalid"]
    topics = dict(spark.read.json(f"{root}/topics").groupBy("topic").count().collect())
    assert topics == {"start_log": kinds["start"], "event_log": kinds["event"]}


def test_split_log_and_routed_changes_are_stored_once(spark):
    root, t = tempfile.mkdtemp(prefix="emporia-stored-"), Tables(spark, scale_dir("odd"))
    for _ in range(2):
        pages = stored.store_split_log(t.app_log, root, "all")
        routed = stored.store_routed_changes(t.db_changes, t.table_process, root, "all")
    for name, want in (("launches", logs.launch_stream(t.app_log)), ("pages", pages), ("displays", logs.display_rows(t.app_log.filter("start is null or to_json(start) = '{}'")))):
        assert rows_of_spark(spark.read.parquet(f"{root}/{name}"), want.columns) == rows_of_spark(want)
    facts = routed.filter("sink = 'fact'").groupBy("sink_table").count()
    assert sorted(spark.read.json(f"{root}/facts").groupBy("topic").count().collect()) == sorted(facts.collect())
    assert spark.read.parquet(f"{root}/dimensions").count() == cdc.dimension_upsert(routed).count()


def test_orders_and_buyer_history_grow_by_batch(spark):
    root, t = tempfile.mkdtemp(prefix="emporia-orders-"), Tables(spark, scale_dir("sf0.001"))
    times = sorted(r[0] for r in t.order_info.select("create_time").distinct().collect())
    early = F.col("create_time") < F.lit(times[len(times) // 2])
    # The first batch runs again after the second one and still finds no earlier buyers.
    for batch, part in (("1", early), ("2", ~early), ("1", early)):
        assert stored.store_orders(t.order_info.filter(part), t.db_changes, root, batch).count() > 0
    want = orders.order_info_enriched(t.order_info, t.db_changes).select(*orders.ENRICHED_ORDER_COLUMNS)
    assert rows_of_spark(spark.read.parquet(f"{root}/orders"), want.columns) == rows_of_spark(want)
    history = spark.read.parquet(f"{root}/buyers")
    assert history.count() == history.select("user_id").distinct().count() == want.select("user_id").distinct().count()


def test_rows_are_stored_and_published_once(spark):
    root = tempfile.mkdtemp(prefix="emporia-rows-")
    rows = spark.sql("select id, if(id = 0, null, date_add(date'2026-03-01', int(id % 3))) dt, cast(id as decimal(18,2)) v from range(20)")
    for batch in ("a", "b", "a"):
        kept = stored.store_published(rows, root, batch, "numbers", F.col("dt"))
        assert kept.dtypes == rows.dtypes and rows_of_spark(kept) == rows_of_spark(rows)
    assert spark.read.parquet(f"{root}/rows").count() == spark.read.json(f"{root}/topics").count() == 40


def test_current_rows_are_replaced(spark):
    root = tempfile.mkdtemp(prefix="emporia-current-")
    stored.store_current(spark.range(5), root, "a")
    # What an attempt staged before it failed is used; nothing else of it remains.
    spark.range(3).write.parquet(f"{root}/staged-b")
    assert stored.store_current(spark.range(9), root, "b").count() == 3
    assert stored.store_current(spark.range(0), root, "c").count() == 0


def test_visitor_stream_starts_with_launches_only(spark):
    src, root = tempfile.mkdtemp(prefix="emporia-first-"), tempfile.mkdtemp(prefix="emporia-visitors-")
    log = Tables(spark, scale_dir("sf0.001")).app_log
    launch = logs.is_launch(log)
    for rows in (log.filter(launch), log.filter(~launch)):
        # The second run finds a file that the first one didn't have.
        rows.coalesce(1).write.mode("append").parquet(os.path.join(src, "app_log.parquet"))
        S.await_done(S.run_visitor_stats_stream(spark, src, f"{root}/s", f"{root}/c", available_now=True))
    from emporia.operators import stats

    want = stats.visitor_stats(log)
    assert rows_of_spark(spark.read.parquet(S.VisitorStore(f"{root}/s").stats), want.columns) == rows_of_spark(want)


def changes(spark, tables):
    rows = [("shop", name, "bootstrap-insert", 1, 1, True, json.dumps(row), None, i)
            for i, (name, row) in enumerate((n, r) for n, rs in tables.items() for r in rs)]
    return spark.createDataFrame(rows, "database string, table string, type string, ts bigint, xid bigint, commit boolean, "
                                       "data string, old string, seq bigint")


def test_best_promotion_and_its_shares(spark):
    log = changes(spark, {
        "activity_sku": [{"id": 1, "activity_id": 5, "sku_id": 1}, {"id": 2, "activity_id": 5, "sku_id": 2}],
        "activity_rule": [
            {"id": 1, "activity_id": 5, "activity_type": "3101", "condition_amount": 50.00, "benefit_amount": 5.00, "benefit_level": 1},
            {"id": 2, "activity_id": 5, "activity_type": "3101", "condition_amount": 90.00, "benefit_amount": 10.00, "benefit_level": 2},
            {"id": 3, "activity_id": 5, "activity_type": "3101", "condition_amount": 500.00, "benefit_amount": 99.00, "benefit_level": 3}]})
    lines = spark.createDataFrame(
        [(1, 7, 1, Decimal("30.00"), 1), (2, 7, 2, Decimal("30.00"), 2), (3, 7, 9, Decimal("999.00"), 1), (4, 8, 1, Decimal("49.99"), 1)],
        "id bigint, order_id bigint, sku_id bigint, order_price decimal(18,2), sku_num bigint")
    best = pricing.best_promotion(lines, log).collect()
    assert [(r.order_id, r.rule_id, r.eligible_amount, r.reduce_amount) for r in best] == [(7, 2, Decimal("90.00"), Decimal("10.00"))]
    shares = {r.detail_id: r.split_activity_amount for r in pricing.allocate_discount(lines, log).collect()}
    assert shares == {1: Decimal("3.33"), 2: Decimal("6.67")}


def test_displays_of_rows_without_a_page_are_kept(spark):
    # Made-up log rows: without a page, with one, and a launch.
    log = spark.read.parquet(f"{scale_dir('odd')}/app_log.parquet")
    row = lambda start, page: json.dumps({"common": {"mid": "a"}, "start": start, "page": page, "displays": [{"item": "1"}, {"item": "2"}], "ts": 5})
    rows = spark.createDataFrame([(row(None, None),), (row(None, {"page_id": "home"}),), (row({"entry": "icon"}, None),)], "v string").select(F.from_json("v", log.schema).alias("r")).select("r.*")
    root = tempfile.mkdtemp(prefix="emporia-stored-")
    assert stored.store_split_log(rows, root, "all").count() == 2
    assert sorted((r.page_id or "", r.item) for r in spark.read.parquet(f"{root}/displays").collect()) == [("", "1"), ("", "2"), ("home", "1"), ("home", "2")]
