"""Tables changed in place: only folders with matches are written, and the rows equal the same change made to a plain table."""

import os

import pytest
from pyspark.sql import functions as F
from emporia.sources.keyed import KeyedTable
from tests.compare import rows_of_spark


@pytest.fixture
def table(spark, tmp_path):
    rows = spark.range(1000).select("id", F.concat(F.lit("text "), "id").alias("text"))
    t = KeyedTable(spark, f"{tmp_path}/t", rows.schema, parts=100)
    assert t.read().count() == 0 and t.delete_where(F.lit(True)) == 0
    assert t.copy_from(rows) == 100
    return t


def files(table):
    return {os.path.join(d, f) for d, _, names in os.walk(table.path) for f in names if f.endswith(".parquet")}


def test_one_changed_row_rewrites_one_file(table):
    before = files(table)
    assert len(before) == 100
    assert table.update_where(F.col("id") == 7, {"text": F.lit("new")}) == 1
    assert len(files(table) - before) == len(before - files(table)) == 1
    assert table.read().filter("text = 'new'").collect() == [(7, "new")] and table.read().count() == 1000
    before = files(table)
    assert table.update_where(F.col("id") == -1, {"text": F.lit("new")}) == 0 and files(table) == before
    with pytest.raises(ValueError):
        table.update_where(F.col("id") == 7, {"id": F.lit(8)})


def test_deleted_rows_stay_away_where_a_folder_is_left_empty(table):
    table.delete_where(F.col("id") != 5)
    assert table.read().collect() == [(5, "text 5")]
    table.delete_where(F.lit(True))
    assert table.read().count() == 0
    table.copy_from(table.spark.createDataFrame([(5, None), (None, "no key")], "id long, text string"))
    assert rows_of_spark(table.read()) == {(5, None): 1, (None, "no key"): 1}
