"""Named warehouse jobs.

Each function takes a session and the folder holding the shop's Parquet
tables and returns the job's result. Jobs that feed a stream, a statistics
table or a dimension also store it, in a new folder under the checkpoint root;
the functions in ``emporia.plans.stored`` take a folder and a batch instead.
Parameters carry the defaults the shop's dashboards use; pass others by keyword.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import timecols as tc
from emporia.functions.money import MONEY
from emporia.operators import baskets, buyers, cdc, dims, journeys, logs, orders, pricing, reports, search, stats
from emporia.operators.estimate import daily_devices_estimate
from emporia.operators.keywords import search_dictionary_keywords
from emporia.plans import stored
from emporia.plans.dimensions import DimensionTables, dimension_tables
from emporia.plans.documents import DocumentTables
from emporia.session import scratch_path, stored_table
from emporia.sources import sinks
from emporia.sources.keyed import KeyedTable
from emporia.sources.tables import Tables

# ---------------------------------------------------------------- changes


def route_db_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route valid changes to fact or dimension outputs, keeping the rule's columns.

    Facts, dimension rows and the report of unrouted changes are stored in a new folder under the checkpoint root.
    """
    t = Tables(spark, data_dir)
    return stored.store_routed_changes(t.db_changes, t.table_process, scratch_path(spark, "routed-changes"), "all").select(
        "seq", "table", "op", "sink", "sink_table", "payload")


def maxwell_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw change rows, published to one stream per source table."""
    rows = cdc.maxwell_fanout(Tables(spark, data_dir).db_changes)
    sinks.publish(rows, scratch_path(spark, "change-topics"), "all")
    return rows


def canal_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted rows of Canal messages, each published to the stream of its source table."""
    rows = cdc.canal_fanout(Tables(spark, data_dir).canal_changes)
    sinks.publish(rows, scratch_path(spark, "insert-topics"), "all")
    return rows


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row of every dimension table, merged column by column, and stored."""
    t = Tables(spark, data_dir)
    rows = cdc.dimension_upsert(cdc.route_changes(t.db_changes, t.table_process)).select("sink_table", "pk", "row")
    return stored.store_current(rows, scratch_path(spark, "dimensions"), "all")


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each dimension row and when it was valid, from tables that keep all changes."""
    t = Tables(spark, data_dir)
    return dimension_tables(t.db_changes, t.table_process, scratch_path(spark, "dimension-history"), keep_versions=True).versions().select(
        "sink_table", "pk", "valid_from", "valid_to", "row")


def canal_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that the Canal feed leaves in each source table."""
    tables = DocumentTables(spark, scratch_path(spark, "documents"))
    tables.apply(Tables(spark, data_dir).canal_changes, 0)
    return tables.documents()


def unrouted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cdc.unrouted_changes(t.db_changes, t.table_process)


def unified_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cdc.unified_change_feed(t.db_changes, t.canal_changes)


def order_table_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table as its changes left it, staged before it replaces the old one."""
    return stored.store_current(cdc.order_table_replay(Tables(spark, data_dir).db_changes), scratch_path(spark, "order-table"), "all")


def user_dimension(spark: SparkSession, data_dir: str, as_of: _dt.date = dims.DEFAULT_AS_OF) -> DataFrame:
    return stored.store_current(dims.user_dimension(Tables(spark, data_dir).db_changes, as_of), scratch_path(spark, "user-dimension"), "all")


def sku_dimension_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.store_current(dims.sku_dimension_expanded(Tables(spark, data_dir).db_changes), scratch_path(spark, "sku-dimension"), "all")


def spu_from_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.spu_from_sku(Tables(spark, data_dir).db_changes)


def tag_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each calendar date of the holiday years tagged with its holiday, or 0."""
    hol = dims.holiday_dimension(Tables(spark, data_dir).db_changes)
    return dims.tag_holidays(dims.calendar_dates(hol), hol)


def calendar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every date of the holiday years."""
    return dims.calendar_dates(dims.holiday_dimension(Tables(spark, data_dir).db_changes))


def _statistics(rows: DataFrame, name: str, window: str = "stt") -> DataFrame:
    """Store statistics by the local day of their window."""
    return stored.store_rows(rows, scratch_path(rows.sparkSession, name), "all", tc.local_date(window, tc.SHOP_ZONE))


# ---------------------------------------------------------------- behaviour log


def collect_app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified collector lines, archived, quarantined and published in a new folder under the checkpoint root."""
    return stored.store_collected_lines(Tables(spark, data_dir).log_lines, scratch_path(spark, "collected-lines"), "all")


def split_app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page rows; launches, pages and displays are stored as tables in a new folder under the checkpoint root."""
    return stored.store_split_log(Tables(spark, data_dir).app_log, scratch_path(spark, "split-log"), "all")


def repair_new_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.repair_new_flag(Tables(spark, data_dir).app_log)


def launch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.launch_records(Tables(spark, data_dir).app_log)


def daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.daily_active_devices(Tables(spark, data_dir).app_log)


def unique_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.unique_visits(Tables(spark, data_dir).app_log)


def visit_bounces(spark: SparkSession, data_dir: str, timeout_ms: int = 10_000) -> DataFrame:
    return logs.visit_bounces(Tables(spark, data_dir).app_log, timeout_ms)


def display_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.display_impressions(Tables(spark, data_dir).app_log)


def search_phrase_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.search_phrase_tokens(Tables(spark, data_dir).app_log)


def visitor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.visitor_stats(Tables(spark, data_dir).app_log)


def search_keyword_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _statistics(stats.search_keyword_stats(Tables(spark, data_dir).app_log), "search-keywords")


def daily_visitors_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_devices_estimate(Tables(spark, data_dir).app_log)


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices by first active day, and how many of them are active again so many days later."""
    return journeys.device_retention(logs.daily_active_devices(Tables(spark, data_dir).app_log))


def device_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's visits: length, pages, products seen and whether a payment was completed."""
    return journeys.device_visits(Tables(spark, data_dir).app_log)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per day that get from a product page to a completed payment, step by step."""
    return journeys.purchase_funnel(Tables(spark, data_dir).app_log)


# ---------------------------------------------------------------- orders


def order_status_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_status_latest(Tables(spark, data_dir).order_info)


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.unpaid_orders(orders.order_status_latest(Tables(spark, data_dir).order_info))


def new_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who become buyers, added to the buyer history."""
    rows = stored_table(orders.new_buyers(Tables(spark, data_dir).order_info), "new-buyers")
    stored.store_buyers(rows, scratch_path(spark, "buyer-history"), "all")
    return rows


def first_order_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.first_order_flag(Tables(spark, data_dir).order_info)


def _orders_enriched(t: Tables) -> DataFrame:
    return orders.order_info_enriched(t.order_info, t.db_changes)


def order_info_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed orders with province and user attributes, stored by day; first-time buyers join the buyer history."""
    t = Tables(spark, data_dir)
    return stored.store_orders(t.order_info, t.db_changes, scratch_path(spark, "orders"), "all")


def _skus(t: Tables, dimensions: DimensionTables | None = None) -> DataFrame:
    return stored_table(dims.sku_dimension_expanded(dimensions or t.db_changes), "skus")


def _lines_enriched(t: Tables, dimensions: DimensionTables | None = None) -> DataFrame:
    return orders.order_detail_enriched(t.order_detail, _skus(t, dimensions))


def order_detail_enriched(spark: SparkSession, data_dir: str, dimensions: DimensionTables | None = None) -> DataFrame:
    """Order lines with the names of their product, published to the line stream.

    Names come from the maintained ``dimensions`` where given, else from the change log.
    """
    return stored.store_published(_lines_enriched(Tables(spark, data_dir), dimensions), scratch_path(spark, "order-lines"), "all", "order_line")


def wide_allocated(t: Tables) -> DataFrame:
    return orders.order_wide_allocated(_orders_enriched(t), _lines_enriched(t))


def order_wide_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with their share of the order's total, stored by day and published for brand statistics."""
    return stored.store_published(wide_allocated(Tables(spark, data_dir)), scratch_path(spark, "allocated-lines"), "all",
                                  "order_wide_allocated", F.col("dt"))


def wide_interval(t: Tables, skus: DataFrame | None = None, dimensions: DimensionTables | None = None) -> DataFrame:
    return orders.order_wide_interval(t.order_info, t.order_detail, dimensions or t.db_changes, skus=skus)


def order_wide_interval(spark: SparkSession, data_dir: str, dimensions: DimensionTables | None = None) -> DataFrame:
    """Order lines placed within seconds of their order, published with all names.

    Names come from the maintained ``dimensions`` where given, else from the change log.
    """
    return stored.store_published(wide_interval(Tables(spark, data_dir), dimensions=dimensions), scratch_path(spark, "wide-lines"), "all", "order_wide")


def payment_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with the lines that they pay for, published."""
    t = Tables(spark, data_dir)
    return stored.store_published(orders.payment_wide(t.payment_info, wide_interval(t)), scratch_path(spark, "payments"), "all", "payment_wide")


def brand_amount_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return _statistics(orders.brand_amount_by_window(wide_allocated(Tables(spark, data_dir))), "brand-amounts", "stat_time")


def order_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.order_window_join(t.order_info, t.order_detail)


def order_buffered_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.order_buffered_join(t.order_info, t.order_detail)


def allocate_order_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.allocate_order_amount(t.order_info, t.order_detail)


def dedupe_order_lines(spark: SparkSession, data_dir: str, ttl_s: int = 600) -> DataFrame:
    return orders.dedupe_order_lines(Tables(spark, data_dir).order_detail, ttl_s)


def order_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.order_totals_check(t.order_info, t.order_detail)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its payments and refunds, and what disagrees."""
    t = Tables(spark, data_dir)
    return baskets.payment_reconciliation(t.order_info, t.payment_info, t.refund_info)


def recommend_products(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """The products each buyer is most likely to add to those they bought."""
    t = Tables(spark, data_dir)
    return baskets.recommend_products(t.order_info, t.order_detail, size)


def multi_line_orders(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    return orders.multi_line_orders(Tables(spark, data_dir).order_detail, min_count)


def best_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pricing.best_promotion(t.order_detail, t.db_changes).drop("benefit_discount")


def best_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pricing.best_coupon(t.order_info, t.order_detail, t.db_changes, dims.sku_dimension_expanded(t.db_changes))


def allocate_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pricing.allocate_discount(t.order_detail, t.db_changes)


# ---------------------------------------------------------------- statistics


def product_stats_of(t: Tables) -> DataFrame:
    skus = _skus(t)
    wide = wide_interval(t, skus)
    measures = stats.product_measures(
        t.app_log, t.favor_info, t.cart_info, wide, orders.payment_wide(t.payment_info, wide),
        t.refund_info, t.comment_info)
    return stats.product_stats(measures, skus)


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _statistics(product_stats_of(Tables(spark, data_dir)), "product-statistics")


def province_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _statistics(stats.province_stats(wide_interval(Tables(spark, data_dir))), "province-statistics")


def product_keyword_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _statistics(stats.product_keyword_stats(product_stats_of(Tables(spark, data_dir))), "product-keywords")


def _vstats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.visitor_stats(Tables(spark, data_dir).app_log)


def visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.visitor_rollup(_vstats(spark, data_dir))


def visitor_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.visitor_cube(_vstats(spark, data_dir))


def visitor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.visitor_totals(_vstats(spark, data_dir))


# ---------------------------------------------------------------- reports


def _dau(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.daily_active_devices(Tables(spark, data_dir).app_log)


def dau_total(spark: SparkSession, data_dir: str, date: _dt.date | None = None) -> DataFrame:
    return reports.dau_total(_dau(spark, data_dir), date)


def dau_by_hour(spark: SparkSession, data_dir: str, date: _dt.date | None = None) -> DataFrame:
    return reports.dau_by_hour(_dau(spark, data_dir), date)


def dau_by_channel(spark: SparkSession, data_dir: str, date: _dt.date | None = None) -> DataFrame:
    return reports.dau_by_channel(_dau(spark, data_dir), date)


def order_amount_total(spark: SparkSession, data_dir: str, date: _dt.date | None = None) -> DataFrame:
    return reports.order_amount_total(wide_allocated(Tables(spark, data_dir)), date)


def order_amount_by_hour(spark: SparkSession, data_dir: str, date: _dt.date | None = None) -> DataFrame:
    return reports.order_amount_by_hour(wide_allocated(Tables(spark, data_dir)), date)


def headline_totals(spark: SparkSession, data_dir: str, date: _dt.date | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.headline_totals(logs.daily_active_devices(t.app_log), wide_allocated(t), date)


def dau_today_vs_yesterday(spark: SparkSession, data_dir: str, date: _dt.date | None = None) -> DataFrame:
    hourly = reports.dau_by_hour(_dau(spark, data_dir))
    r = reports.today_vs_yesterday(hourly, "dau", date)
    return r.select("dt", "hr", F.col("today").cast("bigint"), F.col("yesterday").cast("bigint"))


def order_amount_today_vs_yesterday(spark: SparkSession, data_dir: str, date: _dt.date | None = None) -> DataFrame:
    hourly = reports.order_amount_by_hour(wide_allocated(Tables(spark, data_dir)))
    r = reports.today_vs_yesterday(hourly, "order_amount", date, F.lit(0).cast(MONEY))
    return r.select("dt", "hr", F.col("today").cast(MONEY), F.col("yesterday").cast(MONEY))


def gmv_by_day(spark: SparkSession, data_dir: str, date: _dt.date | None = None) -> DataFrame:
    return reports.gmv_by_day(product_stats_of(Tables(spark, data_dir)), date)


def province_amount(spark: SparkSession, data_dir: str, date: _dt.date | None = None) -> DataFrame:
    return reports.province_amount(stats.province_stats(wide_interval(Tables(spark, data_dir))), date)


def visitors_by_new_flag(spark: SparkSession, data_dir: str, date: _dt.date | None = None) -> DataFrame:
    return reports.visitors_by_new_flag(_vstats(spark, data_dir), date)


def new_vs_returning(spark: SparkSession, data_dir: str, date: _dt.date | None = None) -> DataFrame:
    return reports.new_vs_returning(reports.visitors_by_new_flag(_vstats(spark, data_dir), date))


def visitors_by_hour(spark: SparkSession, data_dir: str, date: _dt.date | None = None) -> DataFrame:
    return reports.visitors_by_hour(_vstats(spark, data_dir), date)


def pv_uv_total(spark: SparkSession, data_dir: str, date: _dt.date | None = None) -> DataFrame:
    return reports.pv_uv_total(_vstats(spark, data_dir), date)


def top_spu(spark: SparkSession, data_dir: str, date: _dt.date | None = None, limit: int = 10) -> DataFrame:
    return reports.top_spu(product_stats_of(Tables(spark, data_dir)), date, limit)


def top_category(spark: SparkSession, data_dir: str, date: _dt.date | None = None, limit: int = 4) -> DataFrame:
    return reports.top_category(product_stats_of(Tables(spark, data_dir)), date, limit)


def top_brand(spark: SparkSession, data_dir: str, date: _dt.date | None = None, limit: int = 20) -> DataFrame:
    return reports.top_brand(product_stats_of(Tables(spark, data_dir)), date, limit)


def top_brand_between(spark: SparkSession, data_dir: str, start: _dt.datetime | None = None,
                      end: _dt.datetime | None = None, n: int = 10) -> DataFrame:
    amounts = orders.brand_amount_by_window(wide_allocated(Tables(spark, data_dir)))
    return reports.top_brand_between(amounts, start, end, n)


def keyword_stats_of(t: Tables) -> DataFrame:
    return stats.search_keyword_stats(t.app_log).unionByName(stats.product_keyword_stats(product_stats_of(t)))


def top_keywords(spark: SparkSession, data_dir: str, date: _dt.date | None = None, limit: int = 20) -> DataFrame:
    return reports.top_keywords(keyword_stats_of(Tables(spark, data_dir)), date, limit)


def brand_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.brand_chart_series(reports.top_brand(product_stats_of(Tables(spark, data_dir))))


# ---------------------------------------------------------------- buyers


def buyer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers rated by how recently, how often and for how much they bought."""
    return buyers.buyer_scores(orders.order_status_latest(Tables(spark, data_dir).order_info))


def channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amounts per day and the channel that brought the buyer."""
    t = Tables(spark, data_dir)
    return buyers.channel_sales(t.app_log, t.order_info)


def order_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines beside the catalogue price of their own time."""
    t = Tables(spark, data_dir)
    return buyers.order_price_check(t.order_detail, t.db_changes)


def search_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a search phrase leads to a product page and to a payment."""
    return journeys.search_conversion(Tables(spark, data_dir).app_log)


# ---------------------------------------------------------------- comment search

DEFAULT_QUERY = "fast delivery"


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).comment_info


def comment_match_text(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    return search.match_text(_comments(spark, data_dir), query).select(*search.MATCH_COLUMNS)


def comment_rank_bm25(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    return search.rank_bm25(_comments(spark, data_dir), query)


def comment_match_exact(spark: SparkSession, data_dir: str, value: str = "ok") -> DataFrame:
    return search.match_exact(_comments(spark, data_dir), value).select(*search.MATCH_COLUMNS)


def comment_match_phrase(spark: SparkSession, data_dir: str, phrase: str = DEFAULT_QUERY) -> DataFrame:
    return search.match_phrase(_comments(spark, data_dir), phrase).select(*search.MATCH_COLUMNS)


def comment_match_fuzzy(spark: SparkSession, data_dir: str, term: str = "delivry") -> DataFrame:
    return search.match_fuzzy(_comments(spark, data_dir), term).select(*search.MATCH_COLUMNS)


def comment_bool_range(spark: SparkSession, data_dir: str, query: str = "product", appraise: str = "1201",
                       gte: _dt.datetime | None = None, lte: _dt.datetime | None = None) -> DataFrame:
    gte = gte or search.local_instant(2026, 3, 5)
    lte = lte or search.local_instant(2026, 3, 10)
    return search.match_bool_range(_comments(spark, data_dir), query, appraise, gte, lte).select(
        "id", "sku_id", "appraise", "create_time")


def comment_search(spark: SparkSession, data_dir: str, query: str = "fast delivery product", appraise: str = "1201", size: int = 20,
                   page: int | None = None) -> DataFrame:
    """Comments with one rating that match a query, in pages, and how many matches each rating has."""
    return search.search_with_facets(_comments(spark, data_dir), query, appraise, size, page)


def comment_highlight(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    return search.highlight(_comments(spark, data_dir), query)


def comment_facet_counts(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    return search.facet_counts(_comments(spark, data_dir), "sku_id", size)


def brand_price_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines_enriched(Tables(spark, data_dir))
    return search.facet_average(lines, "tm_id", "order_price", "tm_name").select(
        "rank", "tm_id", "tm_name", "doc_count", "avg_price")


def comment_update_where(spark: SparkSession, data_dir: str, appraise: str = "1204",
                         new_text: str | None = None) -> DataFrame:
    docs = _comments(spark, data_dir)
    return search.update_where(docs, F.col("appraise") == F.lit(appraise), {"comment_txt": F.lit(new_text)})


def comment_delete_where(spark: SparkSession, data_dir: str, sku_ids: list[int] | None = None) -> DataFrame:
    ids = [7] if sku_ids is None else sku_ids
    return search.delete_where(_comments(spark, data_dir), F.col("sku_id").isin(*ids))


def comment_copy_into(spark: SparkSession, data_dir: str, cut: _dt.datetime | None = None) -> DataFrame:
    """A stored comment table after newer comments were copied into it."""
    cut = cut or search.local_instant(2026, 3, 9)
    source, target = search.comment_copy_split(_comments(spark, data_dir), cut)
    table = KeyedTable(spark, scratch_path(spark, "comments"), target.schema)
    table.copy_from(target)
    table.copy_from(source)
    return table.read()


def sale_detail_search(spark: SparkSession, data_dir: str, keyword: str = "kettle", date: _dt.date | None = None,
                       page: int = 1, size: int = 20) -> DataFrame:
    """A page of order lines matching a product keyword per day, with totals and breakdowns."""
    return search.sale_detail_search(wide_allocated(Tables(spark, data_dir)), keyword, date, page, size)


def dictionary_keywords(spark: SparkSession, data_dir: str, at: _dt.datetime | None = None) -> DataFrame:
    """Search phrases cut into dictionary words, stop words removed, by the dictionary as it is now or was ``at`` an instant."""
    t = Tables(spark, data_dir)
    return search_dictionary_keywords(t.app_log, t.keyword_dictionary, at)


def search_index_words(spark: SparkSession, data_dir: str, at: _dt.datetime | None = None) -> DataFrame:
    """Every dictionary word in each search phrase, also inside longer ones, so that an index finds a phrase by any part."""
    t = Tables(spark, data_dir)
    return search_dictionary_keywords(t.app_log, t.keyword_dictionary, at, "max_word")
