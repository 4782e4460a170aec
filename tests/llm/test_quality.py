"""The quality model: its gradients, what it learns from made-up texts, and odd rows."""

import random

import numpy as np
import pytest

from emporia.llm import quality
from tests.llm.texts import prose, table

LABELS = "doc_id long, quality int, text string"


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    model = quality.AttentionModel()
    model.w = {k: v.astype(np.float64) for k, v in model.w.items()}
    x = np.concatenate([np.concatenate(list(quality.features(bytes(rng.integers(32, 127, n, np.uint8))))) for n in (10, 900, 3_000)]).astype(np.float64)
    starts, good = np.array([0, 1, 4]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.score(model.encode(x), starts)
        return -np.mean(good * np.log(p) + (1 - good) * np.log(1 - p))

    for name, found in model.gradients(x, starts, good).items():
        at = np.unravel_index(np.abs(found).argmax(), found.shape)
        old, change = model.w[name][at], []
        for step in (1e-5, -1e-5):
            model.w[name][at] = old + step
            change.append(loss())
        model.w[name][at] = old
        assert np.isclose((change[0] - change[1]) / 2e-5, found[at], rtol=1e-4)


def test_learns_which_passages_spoil_a_text(spark):
    # Made-up texts; bad ones hold one line of junk somewhere.
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(500):
        lines = [prose(rng, "en", 60) for _ in range(rng.randint(1, 8))]
        good = rng.random() < 0.7
        if not good:
            lines.insert(rng.randint(0, len(lines)), " ".join(rng.choices(["$$$", "BUY!!", "&&&", "CLICK!!"], k=30)))
        docs.append((i, "\n".join(lines), None))
        labels.append((i, int(good), "a"))
    labels += [(3, None, "a"), (None, 0, "a"), (7000, 1, "a")]
    docs += [(600, None, None), (601, "", None), (None, "no id", None), (602, "x " * 1_000_000, None)]
    known = spark.createDataFrame([r for r in labels if r[0] is None or r[0] < 400 or r[0] >= 500], LABELS)
    got = {r.doc_id: r.score for r in quality.score_quality(table(spark, docs), known).collect()}
    assert len(got) == len(docs) and all(0 <= s <= 1 for s in got.values()) and got[600] == got[601]
    right = [(got[i] >= 0.5) == bool(good) for i, good, _ in labels[400:500]]
    assert sum(right) >= 95


def test_long_texts_are_encoded_in_parts(monkeypatch):
    text = bytes(np.random.default_rng(1).integers(32, 127, 5_000, np.uint8))
    whole = np.concatenate(list(quality.features(text)))
    monkeypatch.setattr(quality, "PASSAGES_AT_ONCE", 3)
    parts = list(quality.features(text))
    # Only the pair of bytes between two parts isn't counted.
    assert len(parts) == 5 and np.abs(np.concatenate(parts) - whole).max() < 0.1


@pytest.mark.parametrize("labels", [[], [(None, 1, "a"), (1, None, "a")]])
def test_nothing_labelled(spark, labels):
    got = quality.score_quality(table(spark), spark.createDataFrame(labels, LABELS))
    assert {r.score for r in got.collect()} == {0.5}


def test_shared_ids_give_one_text_to_the_sample(spark):
    # Made-up rows that share one id.
    docs = table(spark, [(1, f"text {i}", None) for i in range(3_000)])
    assert len(quality.labelled_sample(docs, spark.createDataFrame([(1, 1, "a")] * 50, LABELS))[0]) == 1


def test_empty_table(spark):
    empty = table(spark, [])
    assert quality.score_quality(empty, spark.createDataFrame([], LABELS)).count() == 0
