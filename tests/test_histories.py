"""Stored documents and dimension versions equal a plain replay of their changes, one at a time and in any split into batches."""

import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from emporia.operators import buyers, cdc
from emporia.operators.timelines import with_latest
from emporia.plans.dimensions import DimensionTables, dimension_tables
from emporia.plans.documents import DocumentTables
from emporia.session import scratch_path
from emporia.sources.tables import read_table
from tests.conftest import scale_dir


def number(text):
    return Decimal(text).normalize()


def value(text):
    """A JSON value, in which 1.50 equals 1.5."""
    return json.loads(text, parse_float=number, parse_int=number)


def replayed_documents(messages):
    """The documents after applying every change in turn."""
    changes = [(m.es, m.id, pos, m.table, m.type, text) for m in messages if not m.is_ddl and m.type in ("INSERT", "UPDATE", "DELETE")
               for pos, text in enumerate(m.data or [])]
    docs = {}
    for _, _, _, table, kind, text in sorted(changes, key=lambda c: c[:3]):
        try:
            row = value(text)
        except (TypeError, ValueError):
            continue
        if not isinstance(row, dict) or row.get("id") is None:
            continue
        key = (table, str(row["id"]))
        if kind == "DELETE":
            docs.pop(key, None)
        else:
            docs[key] = {**(docs.get(key, {}) if kind == "UPDATE" else {}), **row}
    return docs


def stored_documents(tables):
    rows = tables.documents().collect()
    assert len({(r.table, r.pk) for r in rows}) == len(rows)
    return {(r.table, r.pk): value(r.row) for r in rows}


MESSAGE = "id long, table string, type string, es long, is_ddl boolean, data array<string>"


def test_documents_of_made_up_messages(spark):
    rows = [
        (1, "t", "INSERT", 10, False, ['{"id":"1","a":"x","b":"y"}', '{"id":"2","a":"x"}', '{"a":"no id"}', "[1]", None, '{"id":null}', '{"id":"9"} {}']),
        (2, "t", "UPDATE", 11, False, ['{"id":"1","b":null}', '{"id":"3","a":"new"}']),
        (3, "t", "DELETE", 12, False, ['{"id":"2"}']),
        (4, "t", "UPDATE", 13, False, ['{"id":"2","c":"again"}']),
        (5, "t", "INSERT", 14, False, ['{"id":"3","d":"whole"}']),
        (6, "u", "INSERT", 14, False, ['{"id":"1"}', '{"id":"1","a":"later in the message"}']),
        (7, "t", "QUERY", 15, True, None), (8, "t", "DELETE", 16, False, None),
    ]
    want = {("t", "1"): {"id": "1", "a": "x", "b": None}, ("t", "2"): {"id": "2", "c": "again"}, ("t", "3"): {"id": "3", "d": "whole"},
            ("u", "1"): {"id": "1", "a": "later in the message"}}
    tables = DocumentTables(spark, scratch_path(spark, "documents"))
    for batch, part in enumerate((rows[4:], rows[:2], rows[2:4], rows)):
        tables.apply(spark.createDataFrame(part, MESSAGE), batch)
    assert stored_documents(tables) == want
    assert spark.read.parquet(f"{tables.unusable}/batch=1").count() == 5


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_equal_a_replay(spark, scale):
    feed = read_table(spark, scale_dir(scale), "canal_changes")
    tables = DocumentTables(spark, scratch_path(spark, "documents"))
    tables.apply(feed, 0)
    assert stored_documents(tables) == replayed_documents(feed.collect())


def replayed_versions(changes):
    """Each key's versions, from its changes second by second."""
    keys = {}
    for c in sorted(changes, key=lambda c: (c.ts, c.seq)):
        seconds = keys.setdefault((c.sink_table, c.pk), {})
        before = next(reversed(seconds.values()), {})
        seconds[c.ts] = {**before, **value(c.row)}
    out = {}
    for key, seconds in keys.items():
        kept = [(ts, row) for i, (ts, row) in enumerate(seconds.items()) if row != (list(seconds.values())[i - 1] if i else {})]
        for i, (ts, row) in enumerate(kept):
            out[*key, ts] = (kept[i + 1][0] if i + 1 < len(kept) else None, row)
    return out


def stored_versions(tables):
    rows = tables.versions().selectExpr("*", "unix_seconds(valid_from) f", "unix_seconds(valid_to) t").collect()
    out = {(r.sink_table, r.pk, r.f): (r.t, value(r.row)) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_versions_equal_a_replay(spark, scale):
    changes, rules = (read_table(spark, scale_dir(scale), name) for name in ("db_changes", "table_process"))
    tables = dimension_tables(changes, rules, scratch_path(spark, "history"), keep_versions=True)
    got = stored_versions(tables)
    assert got == replayed_versions(cdc.dimension_changes(cdc.route_changes(changes, rules)).collect())
    current = {(r.sink_table, r.pk): value(r.row) for r in tables.rows().collect()}
    assert {key[:2]: row for key, (until, row) in got.items() if until is None} == current


def test_versions_added_in_parts(spark):
    rules = spark.createDataFrame([("sku_info", op, "HBase", "dim_sku", "id,price,name", "id") for op in ("insert", "update")],
                                  "source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, sink_pk string")
    log = [(1, 100, "insert", {"id": 1, "price": 5.5, "name": "a"}), (2, 200, "update", {"id": 1, "price": 6}), (3, 200, "update", {"id": 1, "price": 7}),
           (4, 300, "update", {"id": 1, "price": 7.0}), (5, 400, "update", {"id": 1, "name": None}), (6, 150, "update", {"id": 1, "name": "b", "other": 1})]
    tables = DimensionTables(spark, scratch_path(spark, "history"), rules, keep_versions=True)
    for batch, part in enumerate((log[:2], log[2:5], log[5:], log[:3])):
        rows = [("sku_info", kind, ts, seq, json.dumps(row)) for seq, ts, kind, row in part]
        tables.upsert(cdc.route_changes(spark.createDataFrame(rows, "table string, type string, ts long, seq long, data string"), rules), batch)
    n = Decimal
    assert stored_versions(tables) == {
        ("dim_sku", "1", 100): (150, {"id": n(1), "price": n("5.5"), "name": "a"}), ("dim_sku", "1", 150): (200, {"id": n(1), "price": n("5.5"), "name": "b"}),
        ("dim_sku", "1", 200): (400, {"id": n(1), "price": n(7), "name": "b"}), ("dim_sku", "1", 400): (None, {"id": n(1), "price": n(7), "name": None})}
    with pytest.raises(ValueError):
        DimensionTables(spark, tables.changes.path, rules).versions()


@pytest.mark.parametrize("slice_size", [1, 7, 1000])
def test_latest_value_before_each_row(spark, slice_size):
    events = {("a", 3): "x", ("a", 20): "y", ("b", 10): "z"}
    asked = [(i, k, at) for i, (k, at) in enumerate([("a", 2), ("a", 3), ("a", 19), ("a", 20), ("a", 99), ("b", 9), ("b", 10), ("c", 50), (None, 50), ("a", None), ("a", 99)])]
    got = with_latest(spark.createDataFrame(asked, "i int, k string, at long"), spark.createDataFrame([(*e, v) for e, v in events.items()], "k string, at long, v string"),
                      "k", "at", "v", slice_size)
    assert [r.v for r in got.orderBy("i").collect()] == [None, "x", "x", "y", "y", None, "z", None, None, None, "y"]


def test_equal_buyers_have_equal_scores(spark):
    at = lambda d: datetime(2026, 3, d, tzinfo=timezone.utc)
    rows = [(u, "1002", at(1 + u // 4), Decimal(10 if u < 6 else u)) for u in range(1, 11)] + [(99, "1001", at(9), Decimal(1)), (99, "1003", at(9), Decimal(1))]
    got = buyers.buyer_scores(spark.createDataFrame(rows, "user_id long, order_status string, create_time timestamp, total_amount decimal(18,2)"))
    scores = {r.user_id: (r.recency_score, r.frequency_score, r.amount_score) for r in got.collect()}
    # Amounts from 6 to 9 are smaller than the five tens and user 10's ten.
    assert scores == {1: (1, 1, 3), 2: (1, 1, 3), 3: (1, 1, 3), 4: (2, 1, 3), 5: (2, 1, 3), 6: (2, 1, 1), 7: (2, 1, 1), 8: (4, 1, 2), 9: (4, 1, 2), 10: (4, 1, 3)}
    assert buyers.buyer_scores(spark.createDataFrame([], "user_id long, order_status string, create_time timestamp, total_amount decimal(18,2)")).count() == 0
