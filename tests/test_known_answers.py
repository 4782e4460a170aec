"""Coupons, holidays, calendar dates and brand rankings on small made-up rows with known answers."""

import json
from datetime import date, datetime
from decimal import Decimal

from emporia.operators import dims, keywords, pricing, reports

CHANGE = "table string, type string, ts long, seq long, data string"


def log_of(spark, **tables):
    rows = [(name, "insert", 1, seq, json.dumps(row)) for name, own in tables.items() for seq, row in enumerate(own)]
    return spark.createDataFrame(rows, CHANGE)


def test_best_coupon(spark):
    orders = spark.createDataFrame([(1, 7, "1001", datetime(2026, 3, 5)), (2, 8, "1001", datetime(2026, 3, 5)), (3, 7, "1001", datetime(2026, 3, 6))],
                                   "id long, user_id long, order_status string, create_time timestamp")
    lines = spark.createDataFrame([(1, 1, 10, Decimal(60), 1), (2, 1, 11, Decimal(20), 2), (3, 2, 10, Decimal(60), 1), (4, 3, 12, Decimal(500), 1)],
                                  "id long, order_id long, sku_id long, order_price decimal(18,2), sku_num long")
    skus = spark.createDataFrame([(10, 5, 1, 100), (11, 5, 2, 101), (12, 6, 3, 102)], "sku_id long, category3_id long, tm_id long, spu_id long")
    fixed = lambda i, least, off: {"id": i, "coupon_type": "3201", "condition_amount": least, "benefit_amount": off}
    log = log_of(spark, coupon_info=[fixed(1, 100, 10), fixed(2, 101, 50), {"id": 3, "coupon_type": "3202", "condition_num": 2, "benefit_discount": 0.5}, fixed(4, 1, 90)],
                 coupon_range=[{"id": 1, "coupon_id": 1, "range_type": "3301", "range_id": 5}, {"id": 2, "coupon_id": 2, "range_type": "3301", "range_id": 5},
                               {"id": 3, "coupon_id": 3, "range_type": "3302", "range_id": 2}, {"id": 4, "coupon_id": 4, "range_type": "3301", "range_id": 5}],
                 coupon_use=[{"id": i, "coupon_id": c, "user_id": u, "coupon_status": s} for i, (c, u, s) in enumerate([(1, 7, "1401"), (2, 7, "1401"), (3, 7, "1401"), (4, 7, "1403"), (1, 8, "1401")])])
    got = [tuple(r) for r in pricing.best_coupon(orders, lines, log, skus).collect()]
    # Half of the 40 for the second brand beats 10 off; 101 isn't reached, coupon 4 is used, and order 2 has only 60 of the 100 needed.
    assert got == [(1, 7, 3, "3202", Decimal("40.00"), 2, Decimal("20.00"))]


def test_calendar_and_holidays(spark):
    log = log_of(spark, holiday_info=[{"id": 1, "year_id": 2026, "holiday_id": 5, "start_date_id": 20260101, "end_date_id": 20260103},
                                      {"id": 2, "year_id": 2026, "holiday_id": 2, "start_date_id": 20260103, "end_date_id": 20260104}])
    holidays = dims.holiday_dimension(log)
    dates = dims.calendar_dates(holidays)
    assert dates.count() == 365
    first = dates.filter("date_id = 20260104").first()
    assert (first.date, first.week_id, first.week_day, first.day, first.month, first.quarter, first.year, first.is_workday) == (date(2026, 1, 4), 1, 1, 4, 1, 1, 2026, 0)
    assert dates.filter("is_workday = 1").count() == 261
    tagged = dict(dims.tag_holidays(dates, holidays).filter("holiday_id > 0").collect())
    assert tagged == {20260101: 5, 20260102: 5, 20260103: 2, 20260104: 2}


def test_brands_between_excludes_both_ends(spark):
    at = lambda h: datetime(2026, 3, 5, h)
    rows = [(at(1), 1, "a", Decimal(100)), (at(2), 1, "a", Decimal(5)), (at(2), 2, "b", Decimal(5)), (at(3), 3, "c", Decimal(9)), (at(4), 2, "b", Decimal(100))]
    amounts = spark.createDataFrame(rows, "stat_time timestamp, trademark_id long, trademark_name string, amount decimal(18,2)")
    got = [tuple(r) for r in reports.top_brand_between(amounts, at(1), at(4), 2).collect()]
    assert got == [(1, 3, "c", Decimal("9.00")), (2, 1, "a", Decimal("5.00"))]


def test_phrases_are_cut_by_the_dictionary_of_their_time(spark):
    at = lambda day: datetime(2026, 3, day)
    entries = [("连衣裙", "word", at(1), None), (" 连衣 ", "word", at(1), None), ("红色", "word", at(1), at(5)), ("的", "stop", at(1), None),
               ("XL", "stop", at(6), None), ("  ", "word", at(1), None), ("连衣裙", "word", at(1), None)]
    dictionary = spark.createDataFrame(entries, "word string, kind string, added_at timestamp, removed_at timestamp")
    log = spark.createDataFrame([(("m",), 1, ("good_list", "红色的连衣裙 xl")), (("m",), 2, ("good_list", None)), (("m",), 3, ("home", "连衣裙"))],
                                "common struct<mid: string>, ts long, page struct<page_id: string, item: string>")
    words = lambda *a: [r.keyword for r in keywords.search_dictionary_keywords(log, dictionary, *a).orderBy("pos").collect()]
    assert words() == ["红", "色", "连衣裙"]
    assert words(at(4)) == ["红色", "连衣裙", "xl"]
    assert words(at(5), "max_word") == ["红", "色", "连衣裙", "连衣", "xl"]
