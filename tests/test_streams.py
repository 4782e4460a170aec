"""Stream jobs end with the batch result, across several input files and a restart."""

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emporia.functions import timecols as tc
from emporia.operators import logs, stats
from emporia.streaming import jobs as S
from emporia.streaming import late
from tests.compare import rows_of_spark
from tests.conftest import scale_dir


def _split_log(spark, src_dir, parts):
    """Write the log as ``parts`` files in time order, with the late rows in the last file."""
    d = tempfile.mkdtemp(prefix="emporia-stream-in-")
    log = spark.read.parquet(f"{src_dir}/app_log.parquet")
    ordered = log.withColumn("_part", F.ntile(parts).over(Window.orderBy("ts")))
    for i in range(1, parts + 1):
        chunk = ordered.filter(F.col("_part") == i).drop("_part")
        if i == parts:
            # Late arrivals: a slice of the earliest rows arrives again at the end.
            chunk = chunk.unionByName(ordered.filter(F.col("_part") == 1).drop("_part").limit(50))
        chunk.coalesce(1).write.mode("append").parquet(f"{d}/app_log.parquet")
    return d, log


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_active_stream_equals_batch(spark, scale):
    src, _ = _split_log(spark, scale_dir(scale), 4)
    root = tempfile.mkdtemp(prefix="emporia-dau-")
    data = spark.read.parquet(f"{src}/app_log.parquet")
    for _ in range(2):
        # Stopped after the first run, restarted from the checkpoint on the second.
        S.await_done(S.run_daily_active_stream(spark, src, f"{root}/t", f"{root}/ck", available_now=True,
                                               max_files_per_trigger=1))
    got = spark.read.parquet(f"{root}/t")
    want = logs.daily_active_devices(data)
    cols = ["mid", "dt", "hr", "mi", "ts"]
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_visitor_stats_stream_equals_batch(spark, scale):
    src, _ = _split_log(spark, scale_dir(scale), 3)
    root = tempfile.mkdtemp(prefix="emporia-vs-")
    data = spark.read.parquet(f"{src}/app_log.parquet")
    S.await_done(S.run_visitor_stats_stream(spark, src, f"{root}/s", f"{root}/ck", available_now=True,
                                            max_files_per_trigger=1))
    got = spark.read.parquet(S.VisitorStore(f"{root}/s").stats).drop("dt")
    want = stats.visitor_stats(data)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want)


def test_edited_rules_hold_from_the_next_batch(spark, tmp_path):
    def rules(sink_table):
        spark.createDataFrame([("sku_info", "insert", "hbase", sink_table, "id", "id", None)],
                              "source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, sink_pk string, sink_extend string"
                              ).write.mode("overwrite").parquet(f"{tmp_path}/rules")

    def arrive(seq):
        spark.createDataFrame([("sku_info", "insert", seq, seq, f'{{"id":{seq}}}')], "table string, type string, ts long, seq long, data string").write.mode(
            "append").parquet(f"{tmp_path}/db_changes.parquet")

    def run():
        S.await_done(S.run_live_rule_routing(spark, str(tmp_path), f"{tmp_path}/rules", f"{tmp_path}/out", f"{tmp_path}/ck", available_now=True))
        return sorted((r.seq, r.sink_table) for r in spark.read.parquet(f"{tmp_path}/out").collect())

    rules("old")
    arrive(1)
    assert run() == [(1, "old")]
    rules("new")
    # Without its commit, the first batch runs again after a restart.
    for name in ("0", ".0.crc"):
        (tmp_path / "ck" / "commits" / name).unlink()
    arrive(2)
    assert run() == [(1, "old"), (2, "new")]


def test_counts_of_three_batches(spark, tmp_path):
    for n in (3, 0, 7):
        spark.range(n).coalesce(1).write.mode("append").parquet(f"{tmp_path}/t.parquet")
    S.await_done(S.run_batch_counts(spark, str(tmp_path), "t", f"{tmp_path}/out", f"{tmp_path}/ck", preview_rows=2, available_now=True, max_files_per_trigger=1))
    got = [(r.row_count, r.preview) for r in spark.read.parquet(f"{tmp_path}/out").orderBy("batch_id").collect()]
    assert [n for n, _ in got] == [3, 0, 7] and all(len(p) == min(n, 2) for n, p in got) and got[0][1][0] == '{"id":0}'


def test_windows_drop_rows_behind_the_watermark(spark, tmp_path):
    at = lambda second: datetime(2026, 3, 5, 10, 0, second, tzinfo=timezone.utc)
    log = spark.read.parquet(f"{scale_dir('odd')}/app_log.parquet").limit(0)
    log.write.parquet(f"{tmp_path}/app_log.parquet")
    versions = "order_status string, create_time timestamp"
    # A batch still takes rows of windows that were open when the batch before it began to close windows: those of order
    # versions close after seconds 12 and 30, those of lines, which wait 3 s longer, only after second 30.
    for seconds in ([1, 12], [5, 30], [5, 31], [5, 29]):
        spark.createDataFrame([("1001", at(s)) for s in seconds] + [("1002", at(5))], versions).coalesce(1).write.mode("append").parquet(f"{tmp_path}/order_info.parquet")
        spark.createDataFrame([(at(s),) for s in seconds], "create_time timestamp").coalesce(1).write.mode("append").parquet(f"{tmp_path}/order_detail.parquet")
    got = late.late_rows_dropped(spark, str(tmp_path), f"{tmp_path}/late", 1)
    assert sorted((r.stream, r.stt.second, r.edt.second, r.dropped) for r in got.collect()) == [
        ("order_wide", 0, 10, 1), ("province_stats", 0, 10, 2), ("province_stats", 20, 30, 1)]


def test_a_batch_finds_visits_and_bounces_once(spark, tmp_path, monkeypatch):
    found = []
    for name in ("unique_visits", "visit_bounces"):
        def counted(*args, _real=getattr(S.logs, name), _name=name, **kwargs):
            found.append(_name)
            return _real(*args, **kwargs)

        monkeypatch.setattr(S.logs, name, counted)
    log = spark.read.parquet(f"{scale_dir('sf0.001')}/app_log.parquet")
    S.visitor_stats_batch(log, 0, S.VisitorStore(f"{tmp_path}/s"))
    assert sorted(found) == ["unique_visits", "visit_bounces"]


def test_pages_stored_whole_still_count(spark, tmp_path):
    log = spark.read.parquet(f"{scale_dir('sf0.001')}/app_log.parquet")
    store, half = S.VisitorStore(f"{tmp_path}/s"), F.pmod(F.xxhash64("ts"), F.lit(2))
    first = log.filter(half == 0)
    S.visitor_stats_batch(first, 0, store)
    assert "displays" not in spark.read.parquet(store.pages).columns
    # The pages of the first batch as they were stored before they had a digest; some rows come again in the second.
    logs.page_rows(first).withColumn("dt", tc.local_date_ms("ts")).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("dt").parquet(f"{store.pages}/batch=0")
    second = log.filter(half == 1).unionByName(first.filter("ts % 3 = 0"))
    S.visitor_stats_batch(second, 1, store)
    want = stats.visitor_stats(first.unionByName(second))
    assert rows_of_spark(spark.read.parquet(store.stats), want.columns) == rows_of_spark(want)
