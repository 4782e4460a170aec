"""Tables written batch by batch: merging, repeated batches, and how many folders a reader opens."""

import tempfile

from pyspark.sql import functions as F

from emporia.sources.batches import MERGED_PARTS, BatchTable, Part, live_parts

SCHEMA = "k long, v string, hr string"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_parts_cover_each_batch_once():
    parts = [Part(0, 7, 1), Part(8, 15, 1), *(Part(i, i) for i in range(20))]
    assert live_parts(parts) == [Part(0, 7, 1), Part(8, 15, 1), *(Part(i, i) for i in range(16, 20))]
    assert live_parts(parts, 9) == [Part(0, 7, 1), Part(8, 8), Part(9, 9)]


def test_rows_survive_merges_and_repeated_batches(spark):
    root = tempfile.mkdtemp(prefix="emporia-batches-")
    table, want, opened = BatchTable(spark, root, SCHEMA, ("hr",)), [], []
    for n in range(3 * MERGED_PARTS):
        new = [(n, "x", "07"), (n, None, None)] + ([(n, "y", "08")] if n % 5 == 0 else [])
        if n == MERGED_PARTS:
            # The batch stops after writing other rows, and runs again in a new process.
            table.add(spark.createDataFrame([(99, "lost", "07")], SCHEMA), n)
            table = BatchTable(spark, root, SCHEMA, ("hr",))
        assert rows_of(table.add(spark.createDataFrame(new, SCHEMA), n)) == sorted(new, key=str)
        want += new
        opened.append(len(table.parts(("07",))))
    assert rows_of(table.read()) == sorted(want, key=str)
    assert rows_of(table.read(places=[("08",)])) == sorted([r for r in want if r[2] == "08"], key=str)
    assert max(opened) <= MERGED_PARTS + 2 and rows_of(table.read(20)) == sorted([r for r in want if r[0] <= 20], key=str)


def test_merging_reduces_and_old_folders_go(spark):
    root = tempfile.mkdtemp(prefix="emporia-batches-")
    newest = lambda df: df.groupBy("hr", "v").agg(F.max("k").alias("k"))
    table = BatchTable(spark, root, SCHEMA, ("hr",), newest)
    for n in range(2 * MERGED_PARTS + 1):
        table.add(spark.createDataFrame([(n, "same", "07")], SCHEMA), n)
    assert {r.k for r in table.read().collect()} == {MERGED_PARTS - 1, 2 * MERGED_PARTS - 1, 2 * MERGED_PARTS}
    # Two merged folders, the last batch, and the folders of the second merge, which readers may still use.
    assert spark.read.parquet(root).select("part").distinct().count() == 3 + MERGED_PARTS


def test_nothing_stored_yet(spark):
    table = BatchTable(spark, tempfile.mkdtemp(prefix="emporia-batches-") + "/none", SCHEMA, ("hr",))
    assert table.read().count() == 0 and table.add(table.read(), 0).count() == 0
