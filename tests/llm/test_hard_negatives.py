"""Hard negatives against a search of all pairs, with odd vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.llm import hard_negatives


def all_pairs(data, positives, negatives):
    good = [(i, lab, [math.floor(256 * float(np.float32(x))) for x in v]) for i, lab, v in data
            if v and i is not None and lab is not None and all(x is not None and math.isfinite(x) for x in v)]
    out, asked = [], set()
    for at, (q, lab, v) in enumerate(good):
        if q % 10 or (q, lab, tuple(v)) in asked:
            continue
        asked.add((q, lab, tuple(v)))
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i, other) for n, (i, other, w) in enumerate(good) if n != at and len(w) == len(v))
        for s, p, _ in [x for x in scored if x[2] == lab][:positives]:
            fitting = [x for x in scored if x[2] != lab and 30 * -s <= 100 * -x[0] <= 90 * -s][:negatives]
            out += [(q, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(fitting, 1)]
    return sorted(out)


@pytest.mark.parametrize("kind", ["unit", "lengths", "copies", "few", "large"])
def test_equals_all_pairs(spark, monkeypatch, kind):
    monkeypatch.setattr(hard_negatives, "LEAST_IN_SLICE", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_BLOCK", 20)
    rng = np.random.default_rng(5)
    n = 8 if kind == "few" else 600
    labels = rng.integers(0, 4, n)
    v = rng.normal(size=(n, 9)) + 1.5 * np.eye(9)[labels]
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    if kind == "lengths":
        v *= rng.lognormal(0, 1.5, (n, 1))
    if kind == "large":
        v *= 1e6
    data = [(i, int(lab), [float(np.float32(x)) for x in row]) for i, (lab, row) in enumerate(zip(labels, v, strict=True))]
    if kind == "copies":
        # A third of all rows are equal, an anchor among them; others repeat their vector only.
        data += [data[10]] * 300 + [(1000 + i, i % 4, data[20][2]) for i in range(100)]
    data += [(1000, 1, None), (1010, 1, [None] * 9), (1020, 1, [float("nan")] * 9), (1030, 1, [float("inf")] * 9), (1040, None, data[0][2]), (None, 1, data[0][2]),
             (1050, 1, [0.0] * 9), (1060, 1, [1.0, 2.0]), (1061, 1, [1.0, 1.0]), (1062, 2, [0.5, 0.5]), (1070, 1, [])]
    df = spark.createDataFrame([(i, x, lab, "a", 1) for i, lab, x in data], "vec_id long, embedding array<float>, label int, score string, rank int").repartition(4)
    got = sorted(tuple(r) for r in hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect())
    assert got == all_pairs(data, 5, 10)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).count() == 0
