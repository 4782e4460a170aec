"""Invariants over whole tables: amounts add up, hours add up to days, visit counts are ordered."""

import pytest
from pyspark.sql import functions as F

from emporia.plans import jobs
from emporia.sources.tables import Tables
from emporia.operators import cdc
from tests.conftest import scale_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_allocated_lines_add_up_to_the_order(spark, scale):
    wide = jobs.order_wide_allocated(spark, scale_dir(scale))
    bad = wide.groupBy("order_id").agg(F.sum("final_detail_amount").alias("s"), F.max("final_total_amount").alias("t"))
    assert bad.filter(F.col("s") != F.col("t")).count() == 0
    alloc = jobs.allocate_order_amount(spark, scale_dir(scale))
    bad2 = alloc.groupBy("order_id").agg(F.sum("final_detail_amount").alias("s"), F.max("total_amount").alias("t"))
    assert bad2.filter(F.col("s") != F.col("t")).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_hours_add_up_to_days(spark, scale):
    d = scale_dir(scale)
    total = {r.dt: r.dau for r in jobs.dau_total(spark, d).collect()}
    hours = {}
    for r in jobs.dau_by_hour(spark, d).collect():
        hours[r.dt] = hours.get(r.dt, 0) + r.dau
    assert hours == total
    amount = {r.dt: r.order_amount for r in jobs.order_amount_total(spark, d).collect()}
    by_hour = {}
    for r in jobs.order_amount_by_hour(spark, d).collect():
        by_hour[r.dt] = by_hour.get(r.dt, 0) + r.order_amount
    assert by_hour == amount


@pytest.mark.parametrize("scale", SCALES)
def test_visit_counts_are_ordered(spark, scale):
    per_day = jobs.pv_uv_total(spark, scale_dir(scale))
    v = jobs.visitors_by_new_flag(spark, scale_dir(scale)).groupBy("dt").agg(
        *[F.sum(c).alias(c) for c in ("uv_ct", "pv_ct", "sv_ct", "uj_ct")])
    assert v.filter((F.col("uv_ct") > F.col("sv_ct")) | (F.col("sv_ct") > F.col("pv_ct"))
                    | (F.col("uj_ct") > F.col("sv_ct"))).count() == 0
    assert per_day.count() == v.count()


@pytest.mark.parametrize("scale", SCALES)
def test_one_first_order_per_user(spark, scale):
    f = jobs.first_order_flag(spark, scale_dir(scale)).filter(F.col("if_first_order") == "1")
    assert f.groupBy("user_id").count().filter(F.col("count") > 1).count() == 0
    assert f.count() == jobs.new_buyers(spark, scale_dir(scale)).count()


@pytest.mark.parametrize("scale", SCALES)
def test_replayed_upserts_change_nothing(spark, scale):
    t = Tables(spark, scale_dir(scale))
    once = cdc.dimension_upsert(cdc.route_changes(t.db_changes, t.table_process))
    twice = cdc.dimension_upsert(cdc.route_changes(t.db_changes.unionByName(t.db_changes), t.table_process))
    a = {(r.sink_table, r.pk): r.row for r in once.collect()}
    b = {(r.sink_table, r.pk): r.row for r in twice.collect()}
    assert a == b


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_estimate_within_bounds(spark, scale):
    est = jobs.daily_visitors_estimate(spark, scale_dir(scale))
    from emporia.functions import timecols as tc
    log = Tables(spark, scale_dir(scale)).app_log
    exact = log.groupBy(tc.local_date_ms("ts").alias("dt"), F.col("common.ch").alias("ch")).agg(
        F.count_distinct("common.mid").alias("n"))
    j = est.join(exact, [est.dt == exact.dt, est.ch.eqNullSafe(exact.ch)])
    rows = j.select("devices_est", "n").collect()
    assert len(rows) == exact.count() == est.count()
    for r in rows:
        if r.n < 100:
            assert r.devices_est == r.n
        else:
            assert abs(r.devices_est - r.n) <= 0.05 * r.n
