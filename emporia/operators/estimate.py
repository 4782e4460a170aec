"""Cheap distinct-device estimates per local day and channel.

Each (day, channel) gets an HLL sketch (DataSketches, ``lgConfigK`` 14, about
0.8 % relative standard error), merged partially on the map side, so no
device list is ever shuffled. Groups the sketch puts below
``exact_below`` devices are recounted exactly from the rows of those groups
only; their shuffle is bounded by that threshold per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions import timecols as tc


def daily_devices_estimate(log: DataFrame, lg_config_k: int = 14, exact_below: int = 1000,
                           zone: str = tc.SHOP_ZONE) -> DataFrame:
    rows = log.select(tc.local_date_ms("ts", zone).alias("dt"), F.col("common.ch").alias("ch"),
                      F.col("common.mid").alias("mid"))
    sketches = rows.groupBy("dt", "ch").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("mid", lg_config_k)).cast("double").alias("est"))
    small = sketches.filter(F.col("est") < exact_below).select(F.col("dt").alias("_dt"), F.col("ch").alias("_ch"))
    exact = rows.join(small, (rows.dt == small._dt) & rows.ch.eqNullSafe(small._ch), "left_semi").groupBy(
        "dt", "ch").agg(F.count_distinct("mid").cast("double").alias("exact"))
    e = exact.select(F.col("dt").alias("_dt"), F.col("ch").alias("_ch"), "exact")
    j = sketches.join(e, (sketches.dt == e._dt) & sketches.ch.eqNullSafe(e._ch), "left")
    return j.select("dt", "ch", F.coalesce("exact", "est").alias("devices_est"))
