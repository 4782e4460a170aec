"""Small hand-built cases with known answers, including odd rows (nulls, repeats, ties, edges).

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from emporia.operators import cdc, keywords, logs, orders, reports, stats
from tests.conftest import scale_dir

DAY1 = 1772380800000  # 2026-03-02 00:00 UTC+8, in epoch ms
HOUR = 3_600_000


@pytest.fixture(scope="module")
def log_schema(spark):
    return spark.read.parquet(f"{scale_dir('sf0.001')}/app_log.parquet").schema


def row(mid, ts, is_new="0", page_id=None, last=None, launch=False, during=None, item=None, item_type=None,
        displays=None, ch="web", ar="110000", vc="v1", empty_start=False):
    common = (mid, "1", ar, ch, vc, "ios", "m", "b", is_new)
    start = ("icon", 100, None, None, None) if launch else ((None,) * 5 if empty_start else None)
    page = None if page_id is None else (page_id, last, item, item_type, during, None)
    return (common, start, page, displays, None, None, ts)


def df(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def test_bounce_of_one_page_visits(spark, log_schema):
    # One device leaves after its entry page, one reads on after 4 s, one comes back after 40 s.
    t0 = DAY1
    log = df(spark, log_schema, [
        row("leaves", t0 + 3_000, page_id="cart"),
        row("reads", t0 + 5_000, page_id="search"),
        row("reads", t0 + 9_000, page_id="good_detail", last="search"),
        row("returns", t0 + 7_000, page_id="mine"),
        row("returns", t0 + 47_000, page_id="cart", last="mine"),
    ])
    got = sorted((r.mid, r.ts) for r in logs.visit_bounces(log).collect())
    assert got == [("leaves", t0 + 3_000), ("returns", t0 + 7_000)]


def test_bounce_edges(spark, log_schema):
    t0 = DAY1 + 5 * HOUR
    log = df(spark, log_schema, [
        row("a", t0, page_id="home"), row("a", t0 + 9_999, page_id="x", last="home"),
        row("b", t0, page_id="home"), row("b", t0 + 10_000, page_id="x", last="home"),
        row("c", t0, page_id="home", last=""), row("c", t0 + 3_000, page_id="home"),
        # An identical repeat of an entry counts once, so it is still a bounce.
        row("d", t0, page_id="home"), row("d", t0, page_id="home"),
        # A launch row is not a page and does not stop a bounce.
        row("e", t0, page_id="home"), row("e", t0 + 1_000, launch=True),
        # Near a bucket edge: the next page lies in the following time bucket.
        row("f", DAY1 + 119_995, page_id="home"), row("f", DAY1 + 120_003, page_id="x", last="home"),
    ])
    got = sorted((r.mid, r.ts) for r in logs.visit_bounces(log).collect())
    assert got == [("b", t0), ("c", t0 + 3_000), ("d", t0), ("e", t0)]


def test_bounces_tell_copies_by_a_digest(spark, log_schema):
    t0 = DAY1 + 5 * HOUR
    shown = [("query", "3", "sku_id", 1, 2)]
    log = df(spark, log_schema, [
        # Copies differ in nothing. Rows of one time that differ only in what they show, or in which field a text stands, aren't copies.
        row("copy", t0, page_id="home", displays=shown), row("copy", t0, page_id="home", displays=shown),
        row("shows", t0, page_id="home", displays=shown), row("shows", t0, page_id="home"),
        row("empty", t0, page_id="home", displays=[]), row("empty", t0, page_id="home"),
        row("field", t0, page_id="home", item="3"), row("field", t0, page_id="home", item_type="3"),
        row(None, t0, page_id="home"), row(None, t0, page_id="home"),
    ])
    found = logs.visit_bounces(log)
    assert {(r.mid, r.ts) for r in found.collect()} == {("copy", t0), (None, t0)}
    # What pages show is not sorted or grouped, only its digest.
    plan = found._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate(keys=" in line or "Sort [" in line]
    assert grouped and not any("displays" in line for line in grouped)


def test_new_flag_repair(spark, log_schema):
    d2 = DAY1 + 24 * HOUR
    log = df(spark, log_schema, [
        row("m1", DAY1 + HOUR, is_new="1", page_id="home"),
        row("m1", DAY1 + 2 * HOUR, is_new="1", page_id="home"),
        row("m1", d2 + HOUR, is_new="1", page_id="home"),
        row("m2", DAY1 + HOUR, is_new="0", page_id="home"),
        row("m2", d2 + HOUR, is_new="1", page_id="home"),
        row("m3", DAY1 + HOUR, is_new=None, page_id="home"),
        # Arrives late but is earliest by event time: it decides the first day.
        row("m4", d2 + HOUR, is_new="1", page_id="home"),
        row("m4", DAY1 + HOUR, is_new="1", page_id="home"),
    ])
    got = sorted((r.mid, r.ts, r.is_new) for r in logs.repair_new_flag(log).collect())
    assert got == [
        ("m1", DAY1 + HOUR, "1"), ("m1", DAY1 + 2 * HOUR, "1"), ("m1", d2 + HOUR, "0"),
        ("m2", DAY1 + HOUR, "0"), ("m2", d2 + HOUR, "1"),
        ("m3", DAY1 + HOUR, None),
        ("m4", DAY1 + HOUR, "1"), ("m4", d2 + HOUR, "0"),
    ]


def test_empty_start_is_a_page_and_hours_add_up(spark, log_schema):
    log = df(spark, log_schema, [
        row("x", DAY1 + HOUR, empty_start=True, page_id="home"),
        row("x", DAY1 + 2 * HOUR, launch=True),
        row("x", DAY1 + 3 * HOUR, launch=True),
        row("y", DAY1 + 23 * HOUR + 59 * 60_000, launch=True),
    ])
    assert logs.page_rows(log).count() == 1
    dau = logs.daily_active_devices(log)
    by_hour = {(r.dt, r.hr): r.dau for r in reports.dau_by_hour(dau).collect()}
    assert by_hour == {(dt.date(2026, 3, 2), "02"): 1, (dt.date(2026, 3, 2), "23"): 1}


def test_collector_lines(spark):
    # Made-up collector input, including broken lines.
    lines = spark.createDataFrame([
        ('{"start":{}}', dt.datetime(2026, 3, 1, 16, 0)),
        ('{"common":{"mid":"m"},"ts":"17"}\n', dt.datetime(2026, 3, 1, 15, 0)),
        ('{"common":{"mid":"m"},"ts":1.5}', dt.datetime(2026, 3, 1, 15, 0)),
        ("null", dt.datetime(2026, 3, 1, 15, 0)),
        ('{"a":', dt.datetime(2026, 3, 1, 15, 0)),
        ("GET / HTTP/1.1", dt.datetime(2026, 3, 1, 15, 0)),
        ("", dt.datetime(2026, 3, 1, 15, 0)),
    ], "line string, received_at timestamp")
    got = [(r.line_kind, r.mid, r.ts, r.dt) for r in logs.classify_collector_lines(lines).collect()]
    assert got == [
        ("start", None, None, dt.date(2026, 3, 2)),
        ("event", "m", 17, dt.date(2026, 3, 1)),
        ("event", "m", None, dt.date(2026, 3, 1)),
        ("invalid", None, None, dt.date(2026, 3, 1)),
        ("invalid", None, None, dt.date(2026, 3, 1)),
        ("invalid", None, None, dt.date(2026, 3, 1)),
        ("invalid", None, None, dt.date(2026, 3, 1)),
    ]


def _orders(spark, rows):
    return spark.createDataFrame(rows, (
        "id bigint, user_id bigint, province_id bigint, order_status string, total_amount decimal(18,2), "
        "activity_reduce_amount decimal(18,2), coupon_reduce_amount decimal(18,2), "
        "original_total_amount decimal(18,2), feight_fee decimal(18,2), trade_body string, "
        "create_time timestamp, operate_time timestamp, expire_time timestamp"))


def _lines(spark, rows):
    return spark.createDataFrame(rows, (
        "id bigint, order_id bigint, sku_id bigint, sku_name string, order_price decimal(18,2), sku_num bigint, "
        "create_time timestamp, source_type string, split_total_amount decimal(18,2), "
        "split_activity_amount decimal(18,2), split_coupon_amount decimal(18,2)"))


T0 = dt.datetime(2026, 3, 2, 1, 0, 0)


def _order(i, total, original, user=1, status="1001", t=T0):
    return (i, user, 1, status, Decimal(total), Decimal("0"), Decimal("0"), Decimal(original), None, "b", t, None, t)


def _line(i, order, price, num=1, t=T0, sku=7):
    return (i, order, sku, "s", Decimal(price), num, t, "x", Decimal(price), Decimal("0"), Decimal("0"))


def test_allocation_to_the_cent(spark):
    o = _orders(spark, [_order(1, "10.00", "30.00"), _order(2, "0.00", "0.00"), _order(3, "7.77", "7.77")])
    lines = _lines(spark, [_line(11, 1, "10.00"), _line(12, 1, "10.00"), _line(13, 1, "10.00"),
                           _line(13, 1, "10.00"), _line(21, 2, "0.00"), _line(31, 3, "7.77")])
    got = {r.detail_id: r.final_detail_amount for r in orders.allocate_order_amount(o, lines).collect()}
    assert got == {11: Decimal("3.33"), 12: Decimal("3.33"), 13: Decimal("3.34"), 21: Decimal("0.00"),
                   31: Decimal("7.77")}


def test_first_order_flag_belongs_to_the_order(spark):
    later = T0 + dt.timedelta(hours=1)
    o = _orders(spark, [
        _order(1, "1", "1", user=5, t=later), _order(1, "1", "1", user=5, status="1002", t=later),
        _order(2, "1", "1", user=5, t=T0), _order(3, "1", "1", user=5, t=T0), _order(4, "1", "1", user=6)])
    got = {r.id: r.if_first_order for r in orders.first_order_flag(o).collect()}
    assert got == {1: "0", 2: "1", 3: "0", 4: "1"}
    history = spark.createDataFrame([(6,)], "user_id bigint")
    assert {r.user_id for r in orders.new_buyers(o, history).collect()} == {5}


def test_interval_join_bounds(spark):
    empty_cdc = spark.read.parquet(f"{scale_dir('sf0.001')}/db_changes.parquet").limit(0)
    o = _orders(spark, [_order(1, "4", "4")])
    lines = _lines(spark, [_line(i + 1, 1, "1", t=T0 + dt.timedelta(seconds=s)) for i, s in enumerate([-6, -5, 5, 6])])
    wide = orders.order_wide_interval(o, lines, empty_cdc)
    assert sorted(r.detail_id for r in wide.collect()) == [2, 3]
    pays = spark.createDataFrame(
        [(i + 1, "x", 1, 1, Decimal("4"), "s", "1101", T0 + dt.timedelta(seconds=s), None)
         for i, s in enumerate([-1, 0, 20, 21])],
        "id bigint, out_trade_no string, order_id bigint, user_id bigint, total_amount decimal(18,2), "
        "subject string, payment_type string, create_time timestamp, callback_time timestamp")
    assert sorted({r.payment_id for r in orders.payment_wide(pays, wide).collect()}) == [2, 3]


def test_rates_are_rounded_half_up(spark):
    one = spark.range(1)
    r = reports.visitor_rates(F.lit(2), F.lit(10), F.lit(3), F.lit(1), F.lit(10_000))
    got = one.select(*[v.alias(k) for k, v in r.items()]).first()
    assert (got.jump_rate, got.stay_seconds, got.pages_per_visit) == (Decimal("33.33"), Decimal("3.30"), Decimal("3.33"))
    z = reports.visitor_rates(F.lit(0), F.lit(10), F.lit(3), F.lit(1), F.lit(10_000))
    assert one.select(z["jump_rate"]).first()[0] == Decimal("0.00")


def test_keywords_rank_by_count_not_score(spark):
    ks = spark.createDataFrame([
        (dt.datetime(2026, 3, 2, 1), dt.datetime(2026, 3, 2, 1, 0, 10), "a", "SEARCH", 2),
        (dt.datetime(2026, 3, 2, 1), dt.datetime(2026, 3, 2, 1, 0, 10), "b", "CLICK", 5),
    ], "stt timestamp, edt timestamp, keyword string, source string, ct bigint")
    got = [(r.rank, r.keyword, r.ct, r.score) for r in reports.top_keywords(ks).orderBy("rank").collect()]
    assert got == [(1, "b", 5, 5), (2, "a", 2, 20)]


def test_product_measures_keep_zeros(spark):
    ps = spark.createDataFrame([(dt.datetime(2026, 3, 2, 1), dt.datetime(2026, 3, 2, 1, 0, 10), "Red Phone", 2, 0, 0)],
                               "stt timestamp, edt timestamp, spu_name string, click_ct bigint, cart_ct bigint, "
                               "order_ct bigint")
    got = sorted((r.keyword, r.source, r.ct) for r in stats.product_keyword_stats(ps).collect())
    assert got == [("phone", "CART", 0), ("phone", "CLICK", 2), ("phone", "ORDER", 0),
                   ("red", "CART", 0), ("red", "CLICK", 2), ("red", "ORDER", 0)]


def test_keyword_counts_shuffle_products_not_words(spark):
    # Names repeat words, differ in case or are missing; counts may be 0, and a time may be missing.
    at, end = dt.datetime(2026, 3, 5, 8), dt.datetime(2026, 3, 5, 8, 0, 10)
    rows = [(at, end, "Red red kettle", 1, 0, 2), (at, end, "kettle", 4, 0, 0), (at, end, None, 9, 9, 9), (at, end, "", 9, 9, 9), (None, None, "kettle", 1, 1, 1)]
    found = stats.product_keyword_stats(spark.createDataFrame(
        rows, "stt timestamp, edt timestamp, spu_name string, click_ct bigint, cart_ct bigint, order_ct bigint"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate explode") < plan.index("Exchange")
    want = {(at, end, "red"): (2, 0, 4), (at, end, "kettle"): (5, 0, 2), (None, None, "kettle"): (1, 1, 1)}
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(
        repr((*key, source, n)) for key, counts in want.items() for source, n in zip(("CLICK", "CART", "ORDER"), counts))


def _changes(spark, rows):
    return spark.createDataFrame(rows, "database string, table string, type string, ts bigint, xid bigint, "
                                       "commit boolean, data string, old string, seq bigint")


def test_routing_and_upserts(spark):
    rules = spark.createDataFrame([
        ("base_trademark", "insert", "HBase", "dim_tm", "id,tm_name,logo", "id", None),
        ("base_trademark", "update", "hbase", "dim_tm", "id,tm_name,logo", "id", None),
        ("order_info", "insert", "clickhouse", "x", "id", "id", None),
    ], "source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, "
       "sink_pk string, sink_extend string")
    ch = _changes(spark, [
        ("db", "base_trademark", "bootstrap-insert", 10, 1, True, '{"id":1,"tm_name":"A","logo":"l","x":9}', None, 1),
        ("db", "base_trademark", "update", 11, 2, True, '{"id":1,"tm_name":"B"}', None, 2),
        ("db", "base_trademark", "update", 11, 2, True, '{"id":1,"tm_name":"B"}', None, 2),
        ("db", "base_trademark", "delete", 12, 3, True, '{"id":1}', None, 3),
        ("db", "base_trademark", "update", 11, 4, True, '{"id":2,"logo":null}', None, 4),
        ("db", "unknown", "insert", 12, 5, True, '{"id":9}', None, 5),
        ("db", "order_info", "insert", 12, 6, True, '{"id":9}', None, 6),
        ("db", "base_trademark", "insert", 12, 7, True, "{}", None, 7),
    ])
    routed = cdc.route_changes(ch, rules)
    assert sorted((r.seq, r.op, r.sink) for r in routed.collect()) == [
        (1, "insert", "dim"), (2, "update", "dim"), (2, "update", "dim"), (4, "update", "dim")]
    import json
    dims = {r.pk: json.loads(r.row) for r in cdc.dimension_upsert(routed).collect()}
    assert dims == {"1": {"id": 1, "tm_name": "B", "logo": "l"}, "2": {"id": 2, "logo": None}}
    unrouted = {(r.table, r.type): r.n for r in cdc.unrouted_changes(ch, rules).collect()}
    assert unrouted == {("base_trademark", "delete"): 1, ("unknown", "insert"): 1, ("order_info", "insert"): 1}


def test_order_replay_with_deletes(spark):
    ch = _changes(spark, [
        ("db", "order_info", "insert", 1, 1, True, '{"id":1,"s":"a"}', None, 1),
        ("db", "order_info", "update", 2, 1, True, '{"id":1,"s":"b"}', None, 2),
        ("db", "order_info", "insert", 1, 1, True, '{"id":2,"s":"a"}', None, 3),
        ("db", "order_info", "delete", 2, 1, True, '{"id":2,"s":"a"}', None, 4),
        ("db", "order_info", "insert", 1, 1, True, '{"id":3,"s":"a"}', None, 5),
        ("db", "order_info", "delete", 2, 1, True, '{"id":3,"s":"a"}', None, 6),
        ("db", "order_info", "insert", 3, 1, True, '{"id":3,"s":"c"}', None, 7),
    ])
    got = {r.id: r.row for r in cdc.order_table_replay(ch).collect()}
    assert got == {1: '{"id":1,"s":"b"}', 3: '{"id":3,"s":"c"}'}


TEAS = [(1, "smoky green leaf", 7.5), (2, "smoky black harbour blend", 6.0), (3, "autumn green leaf", 4.0)]


def test_collector_lines_are_strict_json(spark):
    # Made-up lines; only the last three are single JSON objects.
    lines = ['{"a":1} xyz', '{"a":1}{"b":2}', "{'start':1}", '{"a":NaN}', '{"a":1}],["x"', "[1]", "null", "", None,
             ' {"ts":"1234567890123456789"}\n', '{"start":{},"ts":99999999999999999999}', '{"a":1,"a":2}']
    rows_ = spark.createDataFrame([(i, x, T0) for i, x in enumerate(lines)], "i int, line string, received_at timestamp")
    got = [(r.line_kind, r.ts) for r in logs.classify_collector_lines(rows_.coalesce(1).orderBy("i")).collect()]
    assert got == [("invalid", None)] * 9 + [("event", 1234567890123456789), ("start", None), ("event", None)]


def test_ranks_of_many_rows_have_no_gaps(spark):
    from emporia.operators.relational import rank_all

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        t = spark.range(400_000).select("id", F.xxhash64("id").alias("v"), F.concat(F.lit("n"), "id").alias("name"))
        r = rank_all(t, [F.col("v").desc(), F.col("id")])
        assert r.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first() == (400_000, 1, 400_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize("mode", ["smart", "max_word"])
def test_large_dictionaries_give_the_same_words(spark, monkeypatch, mode):
    phrases = spark.createDataFrame([("新手机壳 X9",), ("华为手机",), ("新手机壳 X9",), ("壳",), (None,)], "item string")
    words = spark.createDataFrame([(w,) for w in ("手机", "手机壳", "机壳", "新手", "华为")], "word string")
    want = sorted(keywords.dictionary_tokens(phrases, "item", words, mode=mode).select("item", "pos", "keyword").collect())
    monkeypatch.setattr(keywords, "SHIPPED_WORDS", 1)
    assert sorted(keywords.dictionary_tokens(phrases, "item", words, mode=mode).select("item", "pos", "keyword").collect()) == want


def test_stop_word_wins_over_dictionary(spark):
    phrases = spark.createDataFrame([("手机壳的",), ("新手机",)], "item string")
    words = spark.createDataFrame([("手机",), ("手机壳",), ("的",)], "word string")
    stops = spark.createDataFrame([("的",)], "word string")
    got = sorted((r.item, r.pos, r.keyword) for r in keywords.dictionary_tokens(phrases, "item", words, stops).collect())
    assert got == [("手机壳的", 0, "手机壳"), ("新手机", 0, "新"), ("新手机", 1, "手机")]


def _all_words(text, words):
    """Every dictionary word at every start, longer first, plus ideographs inside no word; the plain way."""
    out, covered = [], set()
    for i in range(len(text)):
        found = [text[i:j] for j in range(len(text), i + 1, -1) if text[i:j] in words]
        out.extend(found)
        for w in found:
            covered.update(range(i, i + len(w)))
        if not found and i not in covered:
            out.append(text[i])
    return out


def test_max_word_mode_gives_overlapping_words(spark):
    vocab = ["手机", "手机壳", "机壳", "新手", "华为"]
    texts = ["新手机壳", "华为手机", "买个手机壳吧", "壳"]
    phrases = spark.createDataFrame([(t,) for t in texts] + [(None,)], "item string")
    words = spark.createDataFrame([(w,) for w in vocab], "word string")
    stops = spark.createDataFrame([], "word string")
    got = {}
    for r in keywords.keywords(phrases, "item", "max_word", words, stops).collect():
        got.setdefault(r.item, []).append((r.pos, r.keyword))
    assert {k: [w for _, w in sorted(v)] for k, v in got.items()} == {t: _all_words(t, set(vocab)) for t in texts}
    assert [w for _, w in sorted(got["新手机壳"])] == ["新手", "手机壳", "手机", "机壳"]


def test_standard_mode_splits_every_ideograph(spark):
    phrases = spark.createDataFrame([("新手机 X9",)], "item string")
    got = [r.keyword for r in keywords.keywords(phrases, "item", "standard").orderBy("pos").collect()]
    assert got == ["新", "手", "机", "x9"]


def test_dedupe_within_ttl(spark):
    lines = _lines(spark, [_line(1, 1, "1", t=T0), _line(1, 1, "1", t=T0), _line(1, 1, "1", t=T0 + dt.timedelta(seconds=300)),
                           _line(1, 1, "1", t=T0 + dt.timedelta(seconds=700)), _line(2, 1, "1", t=T0)])
    got = sorted((r.id, r.create_time) for r in orders.dedupe_order_lines(lines).collect())
    assert got == [(1, T0), (1, T0 + dt.timedelta(seconds=700)), (2, T0)]
