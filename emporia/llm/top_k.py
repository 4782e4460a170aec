"""Exact top-k search by inner product with norm-bucketed retrieval.

Vectors and queries are dealt into cells, each a block of queries against a
slice of vectors. In a cell, vectors are grouped into buckets of similar
length, longest first. The best products found so far give each query a cosine
that a vector of the next bucket must reach. A high cosine prunes by
coordinates, a low one by length; products are computed for what remains.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.sources.tables import read_table

SCALE = 256
#: Largest cell, and the smallest slice worth a task of its own.
QUERIES_IN_BLOCK, VECTORS_IN_SLICE, LEAST_IN_SLICE = 2_048, 32_768, 256
#: A bucket ends at so many vectors, or when lengths fall below this share of its longest.
BUCKET_ROWS, BUCKET_SPREAD = 1_024, 0.9
#: Required cosine from which coordinates prune better than lengths, and how many coordinates are looked at.
COORDINATE_COSINE, FOCUS = 0.8, 3


class Best:
    """The ``k`` best (score, then smaller id) products of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.ids, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(x) for x in ((self.query, query), (self.ids, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.ids, self.score = (x[place < self.k] for x in (query, ids, score))
        last = place == self.k - 1
        self.least[query[last]] = score[last]


def products(q: np.ndarray, v: np.ndarray, safe: bool) -> np.ndarray:
    """Exact integer products; through floating point where all of them fit its 53 bits."""
    return (q @ v.T).astype(np.int64) if safe else q.astype(np.int64) @ v.astype(np.int64).T


def search_cell(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """Best products of every query among ``vectors``, rows with the query's own id left out."""
    best = Best(len(queries), k)
    lengths, q_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    order = np.lexsort((ids, -lengths))
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    safe = bool(len(lengths) and len(q_lengths)) and lengths[0] * q_lengths.max() < 2.0 ** 52
    start = 0
    while start < len(ids):
        longest = lengths[start]
        end = start + min(BUCKET_ROWS, int(np.searchsorted(-lengths[start:], -BUCKET_SPREAD * longest, side="right")))
        v, i, n = vectors[start:end], ids[start:end], lengths[start:end]
        # A little slack keeps rounding from pruning an exact tie.
        need = best.least * (1 - 1e-9 * np.sign(best.least)) - 1e-6
        reach = q_lengths * longest
        active = np.flatnonzero(reach >= need)
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(reach[active] > 0, need[active] / reach[active], -1)
        by_coordinate = cosine >= COORDINATE_COSINE
        for a, c in zip(active[by_coordinate], cosine[by_coordinate], strict=True):
            near = coordinate_candidates(queries[a] / q_lengths[a], v, n, min(c, 1.0))
            near = near[i[near] != query_ids[a]]
            if len(near):
                best.add(np.full(len(near), a), i[near], products(queries[a:a + 1], v[near], safe)[0])
        rest = active[~by_coordinate]
        if len(rest):
            with np.errstate(divide="ignore", invalid="ignore"):
                shortest = np.where(need[rest] > 0, need[rest] / q_lengths[rest], 0).min()
            use = int(np.searchsorted(-n, -shortest, side="right"))
            found = products(queries[rest], v[:use], safe)
            own = query_ids[rest][:, None] == i[None, :use]
            found[own] = np.iinfo(np.int64).min
            bar = np.partition(found, use - k, axis=1)[:, use - k] if use > k else np.full(len(rest), np.iinfo(np.int64).min)
            row, col = np.nonzero((found >= np.maximum(bar, need[rest])[:, None]) & ~own)
            best.add(rest[row], i[col], found[row, col])
        start = end
    return best


def coordinate_candidates(q: np.ndarray, v: np.ndarray, lengths: np.ndarray, cosine: float) -> np.ndarray:
    """Rows of ``v`` whose direction can reach ``cosine`` with the unit vector ``q``, judged by its largest coordinates."""
    possible = np.arange(len(v))
    for f in np.argsort(-np.abs(q))[:FOCUS]:
        share = v[possible, f] / np.maximum(lengths[possible], 1e-300)
        spread = np.sqrt(max(0.0, (1 - q[f] ** 2) * (1 - cosine ** 2))) + 1e-9
        possible = possible[np.abs(share - q[f] * cosine) <= spread] if cosine >= abs(q[f]) else possible[
            share * np.sign(q[f]) >= abs(q[f]) * cosine - spread]
    return possible


def top_products(vectors: DataFrame, is_query: F.Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of each query row with all other rows.

    Components x count as floor(256 * x). Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; ties go to the smaller id. Vectors that are
    null, or hold null or non-finite components, take no part; vectors of
    different lengths are never compared. Rows that share the query's id count
    as the query itself. Fewer than ``k`` other rows give fewer ranks. A query
    row that repeats is answered once; different vectors under one id each
    get their own ranks.
    """
    spark = vectors.sparkSession
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & whole).select(
        F.col(id_col).cast("long").alias("vec_id"), F.size(vector_col).alias("width"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("v"), is_query.alias("is_query"))
    n, asked = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("is_query").cast("long")), F.lit(0))).first()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = max(-(-n // VECTORS_IN_SLICE), min(tasks, n // LEAST_IN_SLICE), 1)
    blocks = max(-(-asked // QUERIES_IN_BLOCK), 1)
    one_of = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    cell = ["width", "block", "slice"]
    asking = rows.filter("is_query").withColumn("vector_hash", F.xxhash64("v")).dropDuplicates(["vec_id", "vector_hash"]).select(
        "vec_id", "vector_hash", "v", "width", one_of(blocks).alias("block"), every(slices).alias("slice"))
    offered = rows.select("vec_id", "v", "width", every(blocks).alias("block"), one_of(slices).alias("slice"))

    def search(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if q.empty or d.empty:
            return pd.DataFrame({"query_id": [], "vector_hash": [], "vec_id": [], "score": []}).astype("int64")
        q_ids = q["vec_id"].to_numpy()
        best = search_cell(np.stack(q["v"].to_numpy()), q_ids, np.stack(d["v"].to_numpy()), d["vec_id"].to_numpy(), k)
        return pd.DataFrame({"query_id": q_ids[best.query], "vector_hash": q["vector_hash"].to_numpy()[best.query], "vec_id": best.ids, "score": best.score})

    found = asking.groupBy(*cell).cogroup(offered.groupBy(*cell)).applyInPandas(search, "query_id long, vector_hash long, vec_id long, score long")
    order = Window.partitionBy("query_id", "vector_hash").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best other vectors for every fiftieth embedding."""
    return top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
