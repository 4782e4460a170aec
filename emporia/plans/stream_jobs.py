"""Named jobs that run a stream over everything available, then return what it stored.

Each run takes a new folder under the session's checkpoint root for its
checkpoint and outputs; the stream runs with ``availableNow`` and the stored
table is read back. Started with a processing-time trigger instead (the
``run_*`` functions of ``emporia.streaming.jobs``), the same jobs run
continuously in five-second batches and resume from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import dims, orders, stats
from emporia.plans.dimensions import DimensionTables
from emporia.session import scratch_path, stored_table
from emporia.sources.tables import read_table, table_path
from emporia.streaming import jobs as S
from emporia.streaming import late
from emporia.streaming import shop_streams as shop


def daily_active_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily actives computed as a stream: per-day table keyed by device."""
    root = scratch_path(spark, "daily-active")
    S.await_done(S.run_daily_active_stream(spark, data_dir, f"{root}/table", f"{root}/checkpoint",
                                           available_now=True))
    return spark.read.parquet(f"{root}/table").select("mid", "dt", "uid", "ar", "ch", "vc", "hr", "mi", "ts")


def visitor_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor statistics computed as a stream, with unique visits and bounces stored beside them."""
    root = scratch_path(spark, "visitor-stats")
    S.await_done(S.run_visitor_stats_stream(spark, data_dir, f"{root}/store", f"{root}/checkpoint",
                                            available_now=True))
    return spark.read.parquet(S.VisitorStore(f"{root}/store").stats).select(
        "stt", "edt", "vc", "ch", "ar", "is_new", "uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")


def micro_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and a five-row preview of each micro-batch of the behaviour log."""
    root = scratch_path(spark, "batch-counts")
    S.await_done(S.run_batch_counts(spark, data_dir, "app_log", f"{root}/counts", f"{root}/checkpoint",
                                    available_now=True))
    return spark.read.parquet(f"{root}/counts").select("batch_id", "row_count", "preview")


def live_rule_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes routed by a stream that re-reads the routing rules at every batch."""
    root = scratch_path(spark, "live-routing")
    S.await_done(S.run_live_rule_routing(spark, data_dir, table_path(data_dir, "table_process"), f"{root}/routed",
                                         f"{root}/checkpoint", available_now=True))
    return spark.read.parquet(f"{root}/routed").select(
        "batch_id", "seq", "table", "op", "sink", "sink_table", "payload")


def order_wide_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide order lines from streams of orders and lines, with names from the stored dimension tables."""
    root = scratch_path(spark, "order-wide")
    S.await_done(shop.run_order_wide_stream(spark, data_dir, root, available_now=True))
    return orders.enrich_wide(shop.stored_lines(spark, root), stored_dimensions(spark, data_dir))


def province_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province statistics from streams of orders and lines."""
    root = scratch_path(spark, "province-stats")
    S.await_done(shop.run_order_wide_stream(spark, data_dir, root, available_now=True))
    return shop.named_provinces(spark.read.parquet(f"{root}/provinces"), dims.province_dimension(stored_dimensions(spark, data_dir)))


def stored_dimensions(spark: SparkSession, data_dir: str) -> DimensionTables:
    """The dimension tables that the stream of the change log keeps, after all changes of the folder."""
    root, rules = scratch_path(spark, "routing-stream"), read_table(spark, data_dir, "table_process")
    S.await_done(shop.run_change_routing_stream(spark, data_dir, root, rules, available_now=True))
    return DimensionTables(spark, f"{root}/dimensions", rules)


def _skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_table(dims.sku_dimension_expanded(stored_dimensions(spark, data_dir)), "skus")


def payment_wide_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with the lines they pay for, from streams of payments, orders and lines."""
    root, skus = scratch_path(spark, "payment-stream"), _skus(spark, data_dir)
    S.await_done(shop.run_payment_wide_stream(spark, data_dir, root, skus, available_now=True))
    return shop.with_sku_ids(shop.stored_payments(spark, root), skus)


def brand_amount_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocated amounts per brand and five-second window, from streams of orders and lines."""
    root = scratch_path(spark, "brand-stream")
    S.await_done(shop.run_brand_amount_stream(spark, data_dir, root, available_now=True))
    return shop.brand_amounts(spark.read.parquet(f"{root}/amounts"), _skus(spark, data_dir))


def order_info_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched orders from a stream, with first orders flagged from a buyer history that grows with each batch."""
    root = scratch_path(spark, "order-stream")
    dimensions = orders.order_dimensions(stored_dimensions(spark, data_dir))
    S.await_done(shop.run_order_info_stream(spark, data_dir, root, dimensions, available_now=True))
    return shop.enriched_orders(shop.stored_orders(spark, root), shop.stored_firsts(spark, root), dimensions)


def change_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published facts and current dimension rows, from a stream of the change log."""
    root = scratch_path(spark, "routing-stream")
    rules = read_table(spark, data_dir, "table_process")
    S.await_done(shop.run_change_routing_stream(spark, data_dir, root, rules, available_now=True))
    return shop.routed_outputs(spark, root, rules)


def product_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second product statistics from streams of the log and of seven shop tables."""
    root = scratch_path(spark, "product-stream")
    S.await_done(shop.run_product_stats_stream(spark, data_dir, root, available_now=True))
    return stats.product_stats(spark.read.parquet(f"{root}/measures"), _skus(spark, data_dir))


def order_buffered_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocated order lines from streams of orders and lines that wait for each other; the order stream keeps the buyer history."""
    root, buyers = scratch_path(spark, "buffered-stream"), scratch_path(spark, "order-stream")
    tables = stored_dimensions(spark, data_dir)
    dimensions = orders.order_dimensions(tables)
    S.await_done(shop.run_order_info_stream(spark, data_dir, buyers, dimensions, available_now=True))
    S.await_done(shop.run_order_buffered_stream(spark, data_dir, root, available_now=True))
    return shop.named_lines(spark.read.parquet(f"{root}/wide"), shop.stored_firsts(spark, buyers), dimensions, stored_table(dims.sku_dimension_expanded(tables), "skus"))


def log_split_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch, page and display rows from a stream of raw collector lines."""
    root = scratch_path(spark, "log-stream")
    S.await_done(shop.run_log_split_stream(spark, data_dir, root, available_now=True))
    return shop.split_log_rows(spark, root)


def late_rows_dropped(spark: SparkSession, data_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Rows that each statistics stream drops as too late, per window."""
    return late.late_rows_dropped(spark, data_dir, scratch_path(spark, "late-rows"), files_per_batch)
