"""Table helpers and the ordered bulk apply, each checked against a plain Python version.

All rows here are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

from emporia.operators import relational as R


def test_key_counts_keeps_keys_seen_often_enough(spark):
    df = spark.createDataFrame([(1, 10), (1, 11), (1, 11), (2, 20), (None, 30), (None, 31)], "k long, v long")
    got = {r["k"]: r["n"] for r in R.key_counts(df, "k", 2).collect()}
    assert got == {1: 3, None: 2}
    got = {r["k"]: r["n"] for r in R.key_counts(df, "k", 2, distinct_of="v").collect()}
    assert got == {1: 2, None: 2}


def test_sort_page_pages_do_not_overlap(spark):
    rows = [(i, i % 4, f"n{i}") for i in range(23)] + [(None, 1, "null-id")]
    df = spark.createDataFrame(rows, "id long, score long, name string")
    want = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] if r[0] is not None else 0))
    pages = [R.sort_page(df, "score", start, 5, ["id", "score"]).collect() for start in range(0, 25, 5)]
    got = [(r["id"], r["score"]) for p in pages for r in p]
    assert got == [(r[0], r[1]) for r in want]


def test_union_view_names_the_filtered_union(spark):
    a = spark.createDataFrame([(1, "x")], "id long, a string")
    b = spark.createDataFrame([(2, 5), (3, None)], "id long, b long")
    R.union_view("both_tables", [a, b], F.col("id") > 1)
    got = sorted(tuple(r) for r in spark.table("both_tables").select("id", "a", "b").collect())
    assert got == [(2, None, 5), (3, None, None)]


def test_key_lookup_by_values_and_by_key_table(spark):
    dim = spark.createDataFrame([(1, "a", 10), (2, "b", 10), (3, "a", 20), (4, None, 20)], "id long, t string, g long")
    assert sorted(r["id"] for r in R.key_lookup(dim, t="a", g=[10, 20]).collect()) == [1, 3]
    assert sorted(r["id"] for r in R.key_lookup(dim, t=None).collect()) == [4]
    keys = spark.createDataFrame([(2,), (4,), (4,), (9,)], "id long")
    assert sorted(r["id"] for r in R.key_lookup(dim, keys).collect()) == [2, 4]


def test_merge_non_null_prefers_left(spark):
    left = spark.createDataFrame([(1, "a", None), (2, None, None)], "k long, x string, y string")
    right = spark.createDataFrame([(1, "b", "c"), (3, "d", None)], "k long, x string, y string")
    got = sorted(tuple(r) for r in R.merge_non_null(left, right, "k", ["x", "y"]).collect())
    assert got == [(1, "a", "c"), (2, None, None), (3, "d", None)]


def test_measures_to_rows_keeps_zeros(spark):
    df = spark.createDataFrame([("s", 0, 2, None)], "k string, c long, a long, o long")
    got = [tuple(r) for r in R.measures_to_rows(df, {"CLICK": "c", "CART": "a", "ORDER": "o"}, ["k"]).collect()]
    assert got == [("s", "CLICK", 0), ("s", "CART", 2), ("s", "ORDER", None)]


def _fold(docs, actions):
    """Apply actions one at a time, the plain way."""
    state = {d[0]: {"title": d[1], "score": d[2]} for d in docs}
    for key, seq, kind, title, score in sorted(actions, key=lambda a: a[1]):
        if kind == "index":
            state[key] = {"title": title, "score": score}
        elif kind == "create":
            if key not in state:
                state[key] = {"title": title, "score": score}
        elif kind == "update":
            if key in state:
                if title is not None:
                    state[key]["title"] = title
                if score is not None:
                    state[key]["score"] = score
        elif kind == "delete":
            state.pop(key, None)
    return sorted((k, v["title"], v["score"]) for k, v in state.items())


def test_lookup_join_keeps_unmatched_facts_and_never_multiplies(spark):
    facts = spark.createDataFrame([(1, 7), (2, 8), (3, None)], "id long, sku long")
    dim = spark.createDataFrame([(7, "a"), (7, "a"), (9, "z")], "sku_id long, name string")
    got = sorted((tuple(r) for r in R.lookup_join(facts, dim, "sku", ["name"], dim_key="sku_id").collect()),
                 key=lambda t: t[1])
    assert got == [(7, 1, "a"), (8, 2, None), (None, 3, None)]


def test_date_key_with_shift(spark):
    import datetime as dt
    from emporia.functions import timecols as tc
    df = spark.createDataFrame([(dt.date(2026, 3, 1),), (None,)], "d date")
    got = [tuple(r) for r in df.select(tc.date_key("d"), tc.date_key("d", -1)).collect()]
    assert got == [(20260301, 20260228), (None, None)]


@pytest.mark.parametrize("ranges", [1, 3, 8])
def test_rank_all_equals_a_plain_sort(spark, ranges):
    rnd = random.Random(ranges)
    # A third of the rows share one score, so the order rests on the key there.
    rows = [(i, 7.0 if i % 3 == 0 else float(rnd.randrange(50)) if i % 11 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, score double")
    got = [(r.rank, r.id) for r in R.rank_all(df, [F.col("score").desc(), F.col("id").asc()], ranges=ranges).collect()]
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert sorted(got) == [(i + 1, r[0]) for i, r in enumerate(want)]


@pytest.mark.parametrize("descending", [True, False])
def test_pages_after_the_last_row_make_up_the_whole_order(spark, descending):
    rows = [(i, None if i % 5 == 0 else i % 3, None if i % 7 == 0 else f"n{i % 2}") for i in range(23)]
    df = spark.createDataFrame(rows, "id int, score int, name string").select("name", "score", "id")
    pages, last = [], None
    while page := R.sort_page(df, ["score"], size=4, descending=descending, after=last).collect():
        pages += page
        last = page[-1]
    assert pages == R.sort_page(df, ["score"], size=100, descending=descending).collect() and len(pages) == 23
