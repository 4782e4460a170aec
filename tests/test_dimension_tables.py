"""Stored dimension tables: batches, late changes, merging, and the joins that read them."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from emporia.operators import cdc, dims
from emporia.plans import jobs
from emporia.plans.dimensions import DimensionTables, dimension_tables
from emporia.sources.batches import MERGED_PARTS
from emporia.sources.tables import Tables
from tests.compare import diff, rows_of_spark
from tests.conftest import scale_dir

RULES = [("user_info", "insert", "hbase", "dim_user", "id,name,level", "id", None), ("user_info", "update", "HBase", "dim_user", "id,name,level", "id", None),
         ("sku_info", "insert", "hbase", "dim_sku", "id,price", "id", None), ("order_info", "insert", "kafka", "orders", "id", "id", None)]
RULE_SCHEMA = "source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, sink_pk string, sink_extend string"


def change(seq, ts, table="user_info", kind="update", **data):
    return (table, kind, ts, json.dumps(data), seq)


def test_each_batch_adds_only_its_changes(spark):
    # Made-up changes of two users; the last one is late.
    rules, root = spark.createDataFrame(RULES, RULE_SCHEMA), tempfile.mkdtemp(prefix="emporia-dims-")
    tables = DimensionTables(spark, root, rules)
    assert tables.provision() == ["dim_sku", "dim_user"] and tables.provision() == []
    assert tables.current_rows("user_info", {"id": "bigint"}).count() == 0
    batches = [[change(1, 10, kind="insert", id=1, name="a", level="1"), change(2, 10, kind="insert", id=2, name="b", level="1")],
               [change(3, 20, id=1, level="2")], [change(5, 40, id=1, name=None)], [change(4, 30, id=1, name="late", level="3")]]
    batches += [[change(10 + n, 50 + n, id=2, name=f"b{n}", level="1")] for n in range(2 * MERGED_PARTS)]
    for n, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "table string, type string, ts long, data string, seq long")
        for _ in range(1 + (n == 3)):
            tables.upsert(cdc.route_changes(df, rules), n)
    got = {r.id: (r.name, r.level) for r in tables.current_rows("user_info", {"id": "bigint", "name": "string", "level": "string"}).collect()}
    assert got == {1: (None, "3"), 2: (f"b{2 * MERGED_PARTS - 1}", "1")}
    assert {r.pk: json.loads(r.row) for r in tables.rows().collect()} == {"1": {"id": 1, "name": None, "level": "3"}, "2": {"id": 2, "name": got[2][0], "level": "1"}}
    assert tables.changes.read().count() < len(batches) and tables.current_rows("order_info", {"id": "bigint"}).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("dimension", [dims.user_dimension, dims.province_dimension, dims.sku_dimension_expanded])
def test_joins_read_the_same_rows_as_from_the_log(spark, dimension, scale):
    t = Tables(spark, scale_dir(scale))
    stored = dimension_tables(t.db_changes, t.table_process, tempfile.mkdtemp(prefix="emporia-dims-"))
    got, want = rows_of_spark(dimension(stored)), rows_of_spark(dimension(t.db_changes).filter(F.lit(True)))
    assert got == want, diff(got, want)


def test_order_lines_get_their_names_without_the_log(spark):
    t = Tables(spark, scale_dir("sf0.001"))
    stored = dimension_tables(t.db_changes, t.table_process, tempfile.mkdtemp(prefix="emporia-dims-"))
    for job in (jobs.order_wide_interval, jobs.order_detail_enriched):
        got, want = rows_of_spark(job(spark, scale_dir("sf0.001"), stored)), rows_of_spark(job(spark, scale_dir("sf0.001")))
        assert got == want, diff(got, want)
