"""Structured Streaming forms of the warehouse jobs.

Each job reads its source as a file stream, keeps its progress in a
checkpoint and writes through ``foreachBatch`` with writes that are
idempotent per batch id, so a stop, a crash or a replayed batch neither loses
nor repeats rows. The batch operators do the work inside every micro-batch.

Late rows are kept: the daily-active and visitor statistics jobs merge each
batch into the stored days it touches instead of closing windows behind a
watermark, so the stored result always equals the batch result over
everything read so far.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from emporia.functions import timecols as tc
from emporia.operators import cdc, logs, stats
from emporia.sources import sinks
from emporia.sources.tables import table_path

DAU_SCHEMA = "mid string, uid string, ar string, ch string, vc string, hr string, mi string, ts bigint, dt date"
CLAIM_SCHEMA = "mid string, dt date"


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the folder as a file stream (new files are new rows), typed like the batch table.

    The table may be a single ``<name>.parquet`` file or a folder of that name.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if sinks.is_directory(spark, path):
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _start(df: DataFrame, fn, checkpoint: str, trigger_seconds: int, available_now: bool,
           name: str) -> StreamingQuery:
    w = df.writeStream.queryName(name).foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()


# ---------------------------------------------------------------- daily actives


def daily_active_batch(batch: DataFrame, batch_id: int, table: str, stage_root: str,
                       zone: str = tc.SHOP_ZONE) -> None:
    """Merge one micro-batch of log rows into the per-day daily-active table."""
    launches = batch.filter(logs.is_launch(batch)).select(
        *[F.col(f"common.{f}").alias(f) for f in logs.COMMON_FIELDS], "ts",
        tc.local_date_ms("ts", zone).alias("dt"))
    firsts = logs.first_launch_per_day(launches, zone)

    def reduce(df: DataFrame) -> DataFrame:
        return logs.first_launch_per_day(df.select("mid", "uid", "ar", "ch", "vc", "ts", "dt"), zone)

    sinks.merge_days(firsts, table, DAU_SCHEMA, ["mid", "dt"], reduce, f"{stage_root}/batch={batch_id}")


def run_daily_active_stream(spark: SparkSession, data_dir: str, table: str, checkpoint: str,
                            trigger_seconds: int = 5, available_now: bool = False,
                            max_files_per_trigger: int | None = None, zone: str = tc.SHOP_ZONE) -> StreamingQuery:
    """Start the daily-active stream: first launch per device and local day, kept per day."""
    src = stream_table(spark, data_dir, "app_log", max_files_per_trigger)
    stage_root = checkpoint.rstrip("/") + "/_staged"

    def fn(batch: DataFrame, batch_id: int) -> None:
        daily_active_batch(batch, batch_id, table, stage_root, zone)

    return _start(src, fn, checkpoint, trigger_seconds, available_now, "daily_active")


# ---------------------------------------------------------------- visitor statistics


class VisitorStore:
    """Folders of the visitor statistics stream under one root.

    ``pages`` and ``claims`` hold the rows each batch read (one folder per
    batch id, by local day); ``stats``, ``unique_visits`` and ``bounces`` are
    per-day tables recomputed for the days a batch touches; ``late`` records
    rows that arrived behind the nominal watermark (they are kept).
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.pages = f"{self.root}/pages"
        self.claims = f"{self.root}/claims"
        self.stats = f"{self.root}/stats"
        self.unique_visits = f"{self.root}/unique_visits"
        self.bounces = f"{self.root}/bounces"
        self.late = f"{self.root}/late_rows"
        self.progress = f"{self.root}/progress"


def visitor_stats_batch(batch: DataFrame, batch_id: int, store: VisitorStore, window_ms: int = 10_000,
                        timeout_ms: int = 10_000, watermark_ms: int = 3_000, zone: str = tc.SHOP_ZONE) -> None:
    spark = batch.sparkSession
    rows = batch.withColumn("dt", tc.local_date_ms("ts", zone))
    # Rows that arrived behind the watermark a closing window would apply.
    prior_max = None
    if sinks.path_exists(spark, store.progress):
        prior = spark.read.parquet(store.progress).filter(F.col("batch_id") < batch_id)
        prior_max = prior.agg(F.max("max_ts")).first()[0]
    if prior_max is not None:
        late = rows.filter(F.col("ts") < F.lit(prior_max - watermark_ms)).groupBy(
            tc.window_start_ms("ts", window_ms).alias("stt")).agg(F.count(F.lit(1)).alias("rows"))
        late.withColumn("batch_id", F.lit(batch_id)).withColumn("stream", F.lit("visitor_stats")).write.mode(
            "overwrite").parquet(f"{store.late}/batch={batch_id}")
    batch_max = rows.agg(F.max("ts")).first()[0]
    spark.createDataFrame([(batch_id, batch_max)], "batch_id long, max_ts long").write.mode("overwrite").parquet(
        f"{store.progress}/batch={batch_id}")

    # Claim days before this batch, to find devices whose first claim moves earlier.
    old_claims = None
    if sinks.path_exists(spark, store.claims):
        old_claims = (spark.read.parquet(store.claims).filter(F.col("batch") < batch_id)
                      .groupBy("mid").agg(F.min("dt").alias("old_dt")))
    new_claims = logs.first_claim_days(batch, zone)
    new_claims.write.mode("overwrite").parquet(f"{store.claims}/batch={batch_id}")
    # What else a page row holds only tells it from its copies; a digest does that in less space.
    page_rows = logs.page_rows(rows).withColumn("digest", logs.row_digest(rows)).drop("displays", "actions", "err")
    page_rows.write.mode("overwrite").partitionBy("dt").parquet(f"{store.pages}/batch={batch_id}")

    touched = rows.select("dt").distinct()
    days = touched.unionByName(touched.select(F.date_sub("dt", 1).alias("dt")))
    if old_claims is not None:
        moved = new_claims.join(old_claims, new_claims.mid.eqNullSafe(old_claims.mid), "inner").filter(
            F.col("dt") < F.col("old_dt")).select(F.col("old_dt").alias("dt"))
        days = days.unionByName(moved)
    affected = sorted({r["dt"] for r in days.distinct().collect() if r["dt"] is not None})
    if not affected:
        return
    claims = spark.read.parquet(store.claims).groupBy("mid").agg(F.min("dt").alias("dt"))
    context = set(affected) | {d + _dt.timedelta(days=1) for d in affected}
    # With their schema given, the pages may also be missing, as after a first batch of launches only, or be stored whole.
    schema = T.StructType([*rows.schema, page_rows.schema["digest"], T.StructField("batch", T.LongType())])
    pages = spark.read.schema(schema).parquet(store.pages).filter(F.col("dt").isin(*sorted(context))).drop("batch")
    # Visits and bounces are found once, for their own tables and for the statistics.
    found = f"{store.root}/found/batch={batch_id}"

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.filter(F.col("dt").isin(*affected)).write.mode("overwrite").parquet(f"{found}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{found}/{name}")

    uv = kept(logs.unique_visits(pages.drop("dt"), zone, claims), "visits")
    uj = kept(logs.visit_bounces(pages.drop("dt"), timeout_ms, zone, claims=claims).withColumn("dt", tc.local_date_ms("ts", zone)), "bounces")
    measures = stats.visitor_measures(pages.filter(F.col("dt").isin(*affected)).drop("dt"), claims, uv, uj, zone)
    vs = stats.visitor_stats_from_measures(measures, window_ms).withColumn("dt", tc.local_date("stt", zone))
    sinks.overwrite_days(vs.filter(F.col("dt").isin(*affected)), store.stats)
    sinks.overwrite_days(uv, store.unique_visits)
    sinks.overwrite_days(uj, store.bounces)
    for name in ("visits", "bounces"):
        sinks.remove_staging(spark, f"{found}/{name}")


def run_visitor_stats_stream(spark: SparkSession, data_dir: str, root: str, checkpoint: str,
                             trigger_seconds: int = 5, available_now: bool = False,
                             max_files_per_trigger: int | None = None, window_ms: int = 10_000,
                             timeout_ms: int = 10_000, zone: str = tc.SHOP_ZONE) -> StreamingQuery:
    """Start the visitor statistics stream writing into a ``VisitorStore`` at ``root``."""
    src = stream_table(spark, data_dir, "app_log", max_files_per_trigger)
    store = VisitorStore(root)

    def fn(batch: DataFrame, batch_id: int) -> None:
        visitor_stats_batch(batch, batch_id, store, window_ms, timeout_ms, zone=zone)

    return _start(src, fn, checkpoint, trigger_seconds, available_now, "visitor_stats")


# ---------------------------------------------------------------- batch counts


def run_batch_counts(spark: SparkSession, data_dir: str, table: str, out: str, checkpoint: str,
                     preview_rows: int = 5, trigger_seconds: int = 5, available_now: bool = False,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Record the row count and a short JSON preview of every micro-batch of a table's stream."""
    src = stream_table(spark, data_dir, table, max_files_per_trigger)

    def fn(batch: DataFrame, batch_id: int) -> None:
        n = batch.count()
        preview = [r[0] for r in batch.limit(preview_rows).select(F.to_json(F.struct("*"))).collect()]
        batch.sparkSession.createDataFrame(
            [(batch_id, n, preview)], "batch_id long, row_count long, preview array<string>"
        ).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return _start(src, fn, checkpoint, trigger_seconds, available_now, "batch_counts")


# ---------------------------------------------------------------- live routing


def run_live_rule_routing(spark: SparkSession, data_dir: str, rules_path: str, out: str, checkpoint: str,
                          trigger_seconds: int = 5, available_now: bool = False,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Route the change stream with rules re-read at every micro-batch.

    Editing the rule table takes effect at the next trigger without a
    restart. Each batch keeps the rules it began with, so a batch that runs
    again gives the same rows. An empty rule table stops the job with an error
    rather than silently dropping every change.
    """
    src = stream_table(spark, data_dir, "db_changes", max_files_per_trigger)

    def fn(batch: DataFrame, batch_id: int) -> None:
        current = batch.sparkSession.read.parquet(rules_path)
        kept = f"{checkpoint.rstrip('/')}/_rules/batch={batch_id}"
        if not sinks.completed(batch.sparkSession, kept) and current.isEmpty():
            raise ValueError(f"routing rule table {rules_path} is empty")
        rules = sinks.stage(current, kept)
        routed = cdc.route_changes(batch, rules)
        routed.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").partitionBy("sink", "sink_table").parquet(
            f"{out}/batch={batch_id}")

    return _start(src, fn, checkpoint, trigger_seconds, available_now, "live_rule_routing")


def await_done(q: StreamingQuery, timeout_s: int = 3600) -> None:
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
