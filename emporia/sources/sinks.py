"""Writing results: per-day tables, staged replacement, topic folders, archives and JDBC.

Every write here is idempotent so that a job, a retried task or a replayed
micro-batch can run it again without duplicating rows:

* per-day tables are written with dynamic partition overwrite, so a rerun
  replaces exactly the days it touches;
* merges that read the table they replace are staged first, and a staged
  result that completed is reused on a rerun instead of being recomputed
  from a half-replaced table;
* micro-batch outputs are keyed by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if there is no such folder."""
    fs, p = _fs_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern``, whose ``*`` stands for any name."""
    fs, p = _fs_path(spark, pattern)
    return [f.getPath().toString() for f in fs.globStatus(p) or ()]


def make_folder(spark: SparkSession, path: str) -> bool:
    """Make an empty folder; False if there was one."""
    fs, p = _fs_path(spark, path)
    return not fs.exists(p) and bool(fs.mkdirs(p))


def completed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its success marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this library created earlier in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless an earlier attempt already completed; read it back."""
    spark = df.sparkSession
    if not completed(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def overwrite_days(df: DataFrame, table: str, partition: str = "dt") -> None:
    """Replace the day partitions present in ``df``; other days stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(table))


def read_days(spark: SparkSession, table: str, schema: str, days: DataFrame | None = None,
              partition: str = "dt") -> DataFrame:
    """Rows of a per-day table (empty when it does not exist yet), optionally only some days."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    t = spark.read.schema(schema).parquet(table)
    if days is not None:
        t = t.join(days.select(partition).distinct(), partition, "left_semi")
    return t


def merge_days(new_rows: DataFrame, table: str, schema: str, keys: list[str], reduce, stage_path: str,
               partition: str = "dt") -> None:
    """Merge rows into a per-day table keyed by ``keys``.

    The touched days of the table are read, unioned with ``new_rows``, reduced
    by ``reduce(df) -> df`` (one row per key), staged, and written back over
    exactly those days. Re-running with the same ``stage_path`` reuses the
    staged result, so a failure between staging and replacing loses nothing.
    The staged copy goes once the days are replaced; merging the same rows
    again changes nothing.
    """
    spark = new_rows.sparkSession
    found = completed(spark, stage_path)
    if not found:
        old = read_days(spark, table, schema, new_rows, partition)
        merged = reduce(old.unionByName(new_rows.select(*old.columns)))
        merged.write.mode("overwrite").parquet(stage_path)
    overwrite_days(spark.read.parquet(stage_path), table, partition)
    if not found:
        remove_staging(spark, stage_path)


def replace_table(df: DataFrame, table: str, stage_path: str) -> None:
    """Stage the full new content of a table, then write it over the old one.

    If an earlier attempt ended between the two steps, its staged content is used.
    """
    found = completed(df.sparkSession, stage_path)
    stage(df, stage_path).write.mode("overwrite").parquet(table)
    if not found:
        remove_staging(df.sparkSession, stage_path)


#: A record separator and a line break.
LINE_END = "\x1e\n"


def write_batch(df: DataFrame, table: str, batch: str, partition: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write the rows of one batch under ``table`` by ``partition``; writing the batch again replaces its rows."""
    (df.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch", partition).format(fmt).options(**options or {}).save(table))


def publish(df: DataFrame, target: str, batch: str, topic_col: str = "topic", fmt: str = "json",
            kafka_options: dict | None = None) -> None:
    """Publish the rows of one batch to the stream named in ``topic_col``.

    With ``kafka_options`` (which must include ``kafka.bootstrap.servers``) rows
    go to Kafka as JSON values, the topic taken per row; there a repeated batch
    sends its rows again. Otherwise each topic is a folder under ``target``
    holding the rows as JSON lines, and a repeated batch replaces its rows.
    """
    if kafka_options:
        payload = df.select(F.col(topic_col).alias("topic"),
                            F.to_json(F.struct(*[c for c in df.columns if c != topic_col])).alias("value"))
        payload.write.format("kafka").options(**kafka_options).save()
        return
    write_batch(df, target, batch, topic_col, fmt)


def archive_lines(lines: DataFrame, target: str, batch: str, text_col: str = "line", day_col: str = "dt") -> None:
    """Keep the raw lines of one batch as text, one folder per day.

    A line may hold line breaks itself, so each ends with ``LINE_END``.
    """
    write_batch(lines.select(text_col, day_col), target, batch, day_col, "text", {"lineSep": LINE_END})


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    """Archived lines, exactly as they came, with their day and batch."""
    return spark.read.option("lineSep", LINE_END).text(target)


DIMENSION_SINK_TYPE = "hbase"


def provision_dims(rules: DataFrame, root: str) -> list[str]:
    """Create an empty table under ``root`` for each dimension rule whose table is missing.

    A rule's table has its key (``sink_pk``, ``id`` when blank) and the
    rule's columns, all strings, as the upserted rows carry them. Existing
    tables are left alone; the paths created are returned.
    """
    spark = rules.sparkSession
    dims = rules.filter(F.lower(F.trim("sink_type")) == DIMENSION_SINK_TYPE).select(
        "sink_table", "sink_columns", "sink_pk").dropDuplicates(["sink_table"])
    made = []
    for r in dims.toLocalIterator():
        if not r["sink_table"]:
            continue
        pk = (r["sink_pk"] or "").strip() or "id"
        cols = [c.strip() for c in (r["sink_columns"] or "").split(",") if c.strip()]
        cols = [pk] + [c for c in cols if c != pk]
        path = f"{root.rstrip('/')}/{r['sink_table'].strip().lower()}"
        if path_exists(spark, path):
            continue
        schema = ", ".join(f"`{c}` string" for c in cols)
        spark.createDataFrame([], schema).write.parquet(path)
        made.append(path)
    return made


def jdbc_append(df: DataFrame, url: str, table: str, batch_size: int = 1000, exclude: tuple[str, ...] = (),
                properties: dict | None = None) -> None:
    """Batched append to a database table, leaving out helper columns."""
    (df.drop(*exclude).write.mode("append").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))


def jdbc_scan(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Rows of a SQL query, read in parallel slices when a numeric partition column is given."""
    r = spark.read.format("jdbc").option("url", url).option("query" if partition_column is None else "dbtable",
                                                              query if partition_column is None else f"({query}) q")
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column is not None:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
             .option("upperBound", upper).option("numPartitions", num_partitions or 8))
    return r.load()
