"""Message streams, typed JSON tables, record encoding and table provisioning.

All messages and rules here are made up for the tests.
"""

import json
import os
import tempfile

from pyspark.sql import functions as F

from emporia.sources import sinks, streams


def test_json_table_reads_quoted_numbers_and_ignores_extra_keys(spark):
    raw = spark.createDataFrame([
        ('{"id": 1, "amount": "12.50", "ts": 1772380800000, "extra": true}',),
        ('{"id": "2", "amount": 3, "ts": "1772380801000"}',),
        ('{"id": "x", "amount": null}',),
        ("not json",),
        (None,),
    ], "value string")
    t = streams.json_table(raw, "id bigint, amount decimal(10,2), ts bigint", F.timestamp_millis("ts"))
    got = [tuple(r) for r in t.orderBy(F.col("id").asc_nulls_last(), "ts").collect()]
    assert [g[:3] for g in got] == [(1, 12.5, 1772380800000), (2, 3, 1772380801000),
                                    (None, None, None), (None, None, None), (None, None, None)]
    assert str(got[0][3]) == "2026-03-01 16:00:00"


def test_encode_records_with_and_without_nulls(spark):
    df = spark.createDataFrame([(1, None)], "id long, name string")
    assert streams.encode_records(df).first()[0] == '{"id":1}'
    assert streams.encode_records(df, keep_nulls=True).first()[0] == '{"id":1,"name":null}'


def test_file_topic_stream_to_typed_rows(spark):
    topic = tempfile.mkdtemp(prefix="emporia-topic-")
    out = tempfile.mkdtemp(prefix="emporia-topic-out-")
    for i in range(3):
        with open(os.path.join(topic, f"part-{i}.txt"), "w", encoding="utf-8") as fh:
            for j in range(4):
                fh.write(json.dumps({"mid": f"m{j}", "ts": 1772380800000 + 1000 * (4 * i + j)}) + "\n")
    msgs = streams.stream_source(spark, topic, max_per_trigger=1)
    rows = streams.json_table(msgs, "mid string, ts bigint", F.timestamp_millis("ts"), delay="2 seconds")
    q = (rows.writeStream.format("parquet").option("path", f"{out}/rows")
         .option("checkpointLocation", f"{out}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination(300)
    got = spark.read.parquet(f"{out}/rows")
    assert got.count() == 12
    assert got.select(F.count_distinct("ts")).first()[0] == 12


def test_provision_dims_creates_missing_tables_once(spark):
    root = tempfile.mkdtemp(prefix="emporia-dims-")
    rules = spark.createDataFrame([
        ("sku_info", "insert", "HBase", "DIM_SKU_INFO", "id,spu_id,sku_name", "id"),
        ("sku_info", "update", "hbase", "DIM_SKU_INFO", "id,spu_id,sku_name", "id"),
        ("base_trademark", "insert", "hbase", "dim_trademark", "tm_name", ""),
        ("order_info", "insert", "kafka", "dwd_order_info", "id,total_amount", None),
    ], "source_table string, operate_type string, sink_type string, sink_table string, "
       "sink_columns string, sink_pk string")
    made = sinks.provision_dims(rules, root)
    assert sorted(os.path.basename(p) for p in made) == ["dim_sku_info", "dim_trademark"]
    assert spark.read.parquet(f"{root}/dim_trademark").columns == ["id", "tm_name"]
    assert spark.read.parquet(f"{root}/dim_sku_info").columns == ["id", "spu_id", "sku_name"]
    assert sinks.provision_dims(rules, root) == []
