"""Vector search against brute force, with odd vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.llm import top_k


def brute_force(data, k):
    good = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in data if v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, v in good:
        if q % 5 == 0:
            found = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in good if i != q and len(w) == len(v))[:k]
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("kind", ["unit", "lengths", "copies", "few"])
def test_equals_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(top_k, "BUCKET_ROWS", 50)
    monkeypatch.setattr(top_k, "LEAST_IN_SLICE", 150)
    rng = np.random.default_rng(5)
    v = rng.normal(size=(4 if kind == "few" else 600, 8))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    if kind == "lengths":
        v = np.concatenate((v[:20], v[:20] + rng.normal(size=(20, 8)) * 0.05, v[40:])) * rng.lognormal(0, 1.5, (600, 1))
    if kind == "copies":
        v[100:400] = v[100]
    data = [(i, [float(np.float32(x)) for x in row]) for i, row in enumerate(v)]
    data += [(1000, None), (1005, [None] * 8), (1010, [float("nan")] * 8), (1015, [float("inf")] * 8), (1020, [0.0] * 8), (1025, [1.0, 2.0])]
    df = spark.createDataFrame([(i, x, "a", 1) for i, x in data], "vec_id long, embedding array<float>, score string, rank int")
    got = {tuple(r) for r in top_k.top_products(df, F.col("vec_id") % 5 == 0).collect()}
    assert got == brute_force(data, 5)


def test_repeated_queries_are_answered_once(spark):
    data = [(0, [1.0, 0.0])] * 3 + [(1, [0.5, 0.0]), (2, [0.25, 0.0]), (3, [0.0, 1.0])]
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in top_k.top_products(df, F.col("vec_id") == 0, k=2).collect())
    assert got == [(0, 1, 1, 256 * 128), (0, 2, 2, 256 * 64)]


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k.top_products(df, F.col("vec_id") % 50 == 0).count() == 0
