"""Quality of documents by attention over their passages.

Labels say whether a whole document is good, not which part of it spoils it. So
each passage is encoded by itself, a gated attention learned from the labels
weighs the passages, and the weighted mean of their encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import documents, text_slices
from emporia.sources.tables import read_table

#: Bytes in a passage, and passages encoded at once.
PASSAGE_BYTES, PASSAGES_AT_ONCE = 384, 2_048
#: Features of a passage: its bytes, and pairs of bytes by a hash.
SINGLE, PAIRS = 256, 768
ENCODING, GATE = 24, 12
#: Labelled documents sampled for training, and the longest taken among them, in bytes.
SAMPLE, LONGEST_SAMPLED = 3_000, 30_000
STEPS, DOCUMENTS_AT_ONCE, RATE = 1_400, 64, 0.004
GOOD = 0.3


def features(text: bytes) -> Iterator[np.ndarray]:
    """Features of a text's passages, some thousand passages at a time; an empty text is one empty passage."""
    step = PASSAGE_BYTES * PASSAGES_AT_ONCE
    for start in range(0, max(len(text), 1), step):
        b = np.frombuffer(text, np.uint8, min(step, len(text) - start), start).astype(np.int64)
        n = max(-(-len(b) // PASSAGE_BYTES), 1)
        row = np.arange(len(b)) // PASSAGE_BYTES * (SINGLE + PAIRS)
        pair = SINGLE + ((b[:-1] << 8 | b[1:]) * 40_503 >> 4) % PAIRS
        found = np.bincount(np.concatenate((row + b, row[:-1] + pair)), minlength=n * (SINGLE + PAIRS)).reshape(n, -1)
        found = np.sqrt(found.astype(np.float32))
        yield found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and scorer, with their weights by name."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        some = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.w = {"encode": some(SINGLE + PAIRS, ENCODING) * 3, "encode_bias": np.zeros(ENCODING, np.float32), "tell": some(ENCODING, GATE), "gate": some(ENCODING, GATE),
                  "attend": some(GATE), "score": some(ENCODING), "score_bias": np.zeros(1, np.float32)}

    def encode(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.w["encode"] + self.w["encode_bias"])

    def weigh(self, h: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """The share of attention of each passage within its document, with what the gates let through."""
        told, gate = np.tanh(h @ self.w["tell"]), sigmoid(h @ self.w["gate"])
        weight = (told * gate) @ self.w["attend"]
        of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(h))))
        share = np.exp(weight - np.maximum.reduceat(weight, starts)[of])
        return share / np.add.reduceat(share, starts)[of], told, gate, of

    def score(self, h: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability that each document is good; ``starts`` has the first of its passages ``h``."""
        share = self.weigh(h, starts)[0]
        return sigmoid(np.add.reduceat(share[:, None] * h, starts) @ self.w["score"] + self.w["score_bias"])

    def gradients(self, x: np.ndarray, starts: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        """How the log loss of some documents changes with each weight."""
        w, h = self.w, self.encode(x)
        share, told, gate, of = self.weigh(h, starts)
        mean = np.add.reduceat(share[:, None] * h, starts)
        error = (sigmoid(mean @ w["score"] + w["score_bias"]) - good) / len(good)
        by_mean = error[:, None] * w["score"]
        by_share = (by_mean[of] * h).sum(1)
        by_weight = share * (by_share - np.add.reduceat(share * by_share, starts)[of])
        by_told = by_weight[:, None] * w["attend"] * gate * (1 - told ** 2)
        by_gate = by_weight[:, None] * w["attend"] * told * gate * (1 - gate)
        by_h = (share[:, None] * by_mean[of] + by_told @ w["tell"].T + by_gate @ w["gate"].T) * (1 - h ** 2)
        return {"encode": x.T @ by_h, "encode_bias": by_h.sum(0), "tell": h.T @ by_told, "gate": h.T @ by_gate, "attend": (told * gate).T @ by_weight,
                "score": mean.T @ error, "score_bias": error.sum(keepdims=True)}


def train(texts: list[bytes], good: np.ndarray) -> AttentionModel:
    """A model fitted to whole texts and their labels by stochastic gradient descent with adaptive steps."""
    model, rng = AttentionModel(), np.random.default_rng(2)
    passages = [np.concatenate(list(features(t))) for t in texts]
    first, second = ({k: np.zeros_like(v) for k, v in model.w.items()} for _ in range(2))
    n = 0
    while n < STEPS:
        order = rng.permutation(len(texts))
        for i in range(0, len(order), DOCUMENTS_AT_ONCE):
            some = order[i:i + DOCUMENTS_AT_ONCE]
            starts = np.cumsum([0, *(len(passages[j]) for j in some[:-1])])
            n += 1
            for k, g in model.gradients(np.concatenate([passages[j] for j in some]), starts, good[some]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                model.w[k] = (model.w[k] - RATE * (first[k] / (1 - 0.9 ** n)) / (np.sqrt(second[k] / (1 - 0.999 ** n)) + 1e-8)).astype(np.float32)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """At most about ``SAMPLE`` labelled texts; one of several texts or labels under an id, and none without an id or label."""
    known = labels.filter("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"))
    share = SAMPLE / max(known.count(), 1)
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < share)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).filter(F.octet_length("text") <= LONGEST_SAMPLED)
    rows = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.min_by("text", F.xxhash64("text")).alias("text"), F.max("quality").alias("quality")).toArrow().sort_by("doc_id")
    return rows["text"].cast(pa.binary()).to_pylist(), rows["quality"].to_numpy().astype(np.float32)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``: the probability, by its whole text, that it is good.

    Learned from ``labels`` (``doc_id``, ``quality`` 1 for good or 0), a bounded
    sample of them. Null and empty texts are scored as an empty passage. If
    nothing is labelled, every score is 0.5.
    """
    texts, good = labelled_sample(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(train(texts, good) if texts else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches):
            if model is None:
                scores = np.full(part.num_rows, 0.5)
            else:
                encoded = [np.concatenate([model.encode(x) for x in features(t)]) for t in part["text"].cast(pa.binary()).to_pylist()]
                scores = model.score(np.concatenate(encoded), np.cumsum([0, *map(len, encoded[:-1])])).astype(np.float64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def held_out() -> F.Column:
    """Whether a document's label is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    labels = read_table(spark, data_dir, "labels")
    return score_quality(documents(spark, data_dir), labels.filter(~held_out())).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
