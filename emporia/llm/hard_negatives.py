"""Hard negatives by threshold joins over an index that leaves dimensions out.

An anchor's positives are the rows of its own label that are most like it. Its
hard negatives are rows of other labels whose score lies in a window below a
positive's. Both searches are joins above a threshold. Where what is left of a
vector from some dimension on is too short to reach the threshold alone, the
index leaves those dimensions out. Partial scores grow by the listed ones, and
vectors that the remaining lengths can't lift to the threshold drop out; the
rest are scored in full. A window that isn't full gets a lower threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.common import saved
from emporia.llm.top_k import SCALE, products

#: Largest cell of anchors against vectors, and the smallest slice of vectors worth a task of its own.
ANCHORS_IN_BLOCK, VECTORS_IN_SLICE, LEAST_IN_SLICE = 8_192, 32_768, 4_096
#: Anchors joined at once, and parts into which the dimensions are cut.
ANCHORS_AT_ONCE, PARTS = 128, 4
#: Thresholds tried for a window, as shares of the way from its lowest possible score to its highest.
LEVELS = (0.5, 0.2, 0.0)


@dataclass
class Vectors:
    """Rows of a cell, with the length of each vector from every part of the dimensions on."""

    v: np.ndarray
    ids: np.ndarray
    keys: np.ndarray
    labels: np.ndarray

    def __post_init__(self) -> None:
        width = self.v.shape[1]
        self.cuts = np.linspace(0, width, min(PARTS, max(width, 1)) + 1).astype(int)
        self.rest = np.stack([np.linalg.norm(self.v[:, c:], axis=1) for c in self.cuts], axis=1)

    def parts(self) -> list[tuple[int, slice]]:
        return [(b, slice(lo, hi)) for b, (lo, hi) in enumerate(zip(self.cuts, self.cuts[1:], strict=False))]

    def some(self, rows: np.ndarray) -> Vectors:
        return Vectors(self.v[rows], self.ids[rows], self.keys[rows], self.labels[rows])


def threshold_join(anchors: Vectors, rows: Vectors, need: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows that may score ``need`` with some anchor, and their products with all ``anchors``."""
    with np.errstate(divide="ignore", invalid="ignore"):
        # No anchor can make up the threshold from what is shorter than this.
        reach = np.where(need > 0, need / anchors.rest[:, 0], 0).min() * (1 - 1e-9)
    need = need[:, None] - 1e-9 * np.abs(need[:, None]) - 1e-6
    left = np.flatnonzero(rows.rest[:, 0] >= reach)
    score, seen = np.zeros((len(anchors.v), len(left))), np.zeros(len(left), np.int64)
    for b, part in rows.parts():
        listed = rows.rest[left, b] >= reach
        score[:, listed] += anchors.v[:, part] @ rows.v[left[listed], part].T
        seen[listed] = b + 1
        able = (score + anchors.rest[:, seen] * rows.rest[left, seen] >= need).any(0)
        if not able.all():
            left, score, seen = left[able], score[:, able], seen[able]
    for b, part in rows.parts():
        open_ = seen <= b
        if open_.any():
            score[:, open_] += anchors.v[:, part] @ rows.v[left[open_], part].T
    if len(left) and anchors.rest[:, 0].max() * rows.rest[left, 0].max() >= 2.0 ** 52:
        return left, products(anchors.v, rows.v[left], False)
    return left, score


def best_in_windows(anchors: Vectors, rows: Vectors, low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """For each anchor and window, the ``k`` highest scores from ``low`` to ``high``: anchor, window, row and score.

    Only rows of the anchor's label count, or only those of others. Scores that
    tie with the last of the ``k`` are returned too.
    """
    found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 4]
    if not len(rows.v):
        return found[0]
    most = anchors.rest[:, 0] * rows.rest[:, 0].max() * (1 + 1e-9) + 1
    waiting = (low <= high) & (low <= most[:, None])
    for level in LEVELS:
        asked = np.flatnonzero(waiting.any(1))
        least = np.maximum(np.where(waiting, low, np.inf)[asked].min(1), -most[asked])
        top = np.minimum(np.where(waiting, high, -np.inf)[asked].max(1), most[asked])
        need = least + level * (top - least)
        # Anchors with similar thresholds share an index.
        order = np.argsort(need / np.maximum(anchors.rest[asked, 0], 1e-300), kind="stable")
        for i in range(0, len(order), ANCHORS_AT_ONCE):
            a, n = asked[order[i:i + ANCHORS_AT_ONCE]], need[order[i:i + ANCHORS_AT_ONCE]]
            left, score = threshold_join(anchors.some(a), rows, n)
            fits = ((anchors.labels[a][:, None] == rows.labels[left]) == same_label) & (anchors.keys[a][:, None] != rows.keys[left]) & (score >= n[:, None])
            for w in range(low.shape[1]):
                inside = fits & (score >= low[a, w][:, None]) & (score <= high[a, w][:, None]) & waiting[a, w][:, None]
                full = inside.sum(1) >= k
                done = full | (level == 0)
                if len(left) > k:
                    bar = np.partition(np.where(inside, score, -np.inf), len(left) - k, axis=1)[:, len(left) - k]
                    inside &= score >= bar[:, None]
                at, col = np.nonzero(inside & done[:, None])
                found.append((a[at], np.full(len(at), w), left[col], score[at, col].astype(np.int64)))
                waiting[a[done], w] = False
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def smallest_ids(anchor: np.ndarray, window: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` of each anchor and window, by score and then id."""
    order = np.lexsort((ids, -score, window, anchor))
    group = np.concatenate(([True], (np.diff(anchor[order]) != 0) | (np.diff(window[order]) != 0)))[:len(order)]
    start = np.flatnonzero(group)
    return order[np.arange(len(order)) - start[np.cumsum(group) - 1] < k]


def vectors_of(t: pa.Table) -> Vectors:
    width = t["width"][0].as_py()
    v = t["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return Vectors(v, *(t[c].to_numpy() for c in ("vec_id", "key", "label")))


#: A window that holds every score.
WHOLE = (-1 << 62, 1 << 62)
FOUND = pa.schema([("key", pa.int64()), ("place", pa.int32()), *((c, pa.int64()) for c in ("anchor_id", "positive_id", "positive_score", "vec_id", "score"))])


def joined(asking: DataFrame, rows: DataFrame, slices: int, blocks: int, k: int, share: tuple[int, int] | None) -> DataFrame:
    """The ``k`` best rows of each anchor: of its label, or with ``share`` of other labels in a window for each of its ``positives``.

    A window reaches from one percentage of the positive's score to the other.
    """
    one_of = lambda count: F.pmod(F.xxhash64("key"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    cell = ["width", "block", "slice"]

    def search(a: pa.Table, r: pa.Table) -> pa.Table:
        if not a.num_rows or not r.num_rows:
            return FOUND.empty_table()
        anchors, vectors = vectors_of(a), vectors_of(r)
        if share is None:
            positive = np.zeros((2, a.num_rows, 1), np.int64)
            low, high = (np.full((a.num_rows, 1), x) for x in WHOLE)
        else:
            lists = a["positives"].to_pylist()
            positive = np.zeros((2, len(lists), max(map(len, lists))), np.int64)
            low, high = np.ones(positive.shape[1:], np.int64), np.zeros(positive.shape[1:], np.int64)
            for i, own in enumerate(lists):
                for w, p in enumerate(own):
                    positive[:, i, w] = p["vec_id"], p["score"]
                    low[i, w], high[i, w] = -(-share[0] * p["score"] // 100), share[1] * p["score"] // 100
        anchor, window, row, score = best_in_windows(anchors, vectors, low, high, k, share is None)
        kept = smallest_ids(anchor, window, vectors.ids[row], score, k)
        anchor, window, row, score = anchor[kept], window[kept], row[kept], score[kept]
        return pa.table([anchors.keys[anchor], window.astype(np.int32), anchors.ids[anchor], *positive[:, anchor, window], vectors.ids[row], score], schema=FOUND)

    # New columns, since both sides come from one table.
    a = asking.select(*(F.col(c).alias(c) for c in asking.columns)).withColumn("block", one_of(blocks)).withColumn("slice", every(slices))
    r = rows.withColumn("slice", one_of(slices)).withColumn("block", every(blocks))
    found = a.groupBy(*cell).cogroup(r.groupBy(*cell)).applyInArrow(
        search, "key long, place int, anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    order = Window.partitionBy("key", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90),
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives`` best rows of other labels
    that score from ``share[0]`` to ``share[1]`` percent of the positive.

    Scores are integer inner products, with components x as floor(256 * x).
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; ties go to the smaller id. Rows
    with a null id or label, a null vector, or null or non-finite components
    take no part, and vectors of different lengths are never compared. All rows
    but the anchor's own are candidates, equal ones each for itself; an anchor
    that repeats is answered once. A positive with a score below 0 has no
    negatives, as its window is empty.
    """
    spark = vectors.sparkSession
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    most = max(positives, negatives) + 1
    # Of equal rows only as many as can be returned matter; they are counted before anything is dealt out.
    rows = saved(vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & whole).select(
        F.col(id_col).cast("long").alias("vec_id"), F.xxhash64(label_col).alias("label"), is_anchor.alias("is_anchor"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("v")).groupBy("vec_id", "label", "is_anchor", "v").agg(
            F.least(F.count(F.lit(1)), F.lit(most)).cast("int").alias("copies")).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
                "vec_id", "label", "v", F.size("v").alias("width"), F.xxhash64("vec_id", "label", "v", "copy").alias("key"), (F.col("is_anchor") & (F.col("copy") == 1)).alias("is_anchor")))
    n, asked = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("is_anchor").cast("long")), F.lit(0))).first()
    slices = max(-(-n // VECTORS_IN_SLICE), min(int(spark.conf.get("spark.sql.shuffle.partitions")), n // LEAST_IN_SLICE), 1)
    blocks = max(-(-asked // ANCHORS_IN_BLOCK), 1)
    asking, rows = rows.filter("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    best = joined(asking, rows, slices, blocks, positives, None).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    found = joined(asking.join(best, "key"), rows, slices, blocks, negatives, share)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
