"""Language identification with string kernels.

Two texts are as similar as the byte n-grams of one to three bytes that both
contain, whatever their counts (a blended-spectrum presence kernel). A bounded
sample of labelled texts trains one-versus-rest kernel ridge regression on a
set of landmark texts of every language (Nyström); all texts are then scored in
batches of matrix products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import documents, text_slices

#: Labelled texts sampled for each language (as an average); with many languages fewer, but so many at least.
SAMPLE_PER_LANGUAGE, SAMPLE, LEAST_SAMPLE = 250, 50_000, 20
#: Landmark texts, shared out evenly, and so many for each language at least.
LANDMARKS, LANDMARKS_PER_LANGUAGE, RIDGE = 256, 4, 1e-3
#: The n-grams found in most landmarks make up the kernel's features, with those most typical of each language.
FEATURES, FEATURES_PER_LANGUAGE = 16_384, 128
ROWS_AT_ONCE = 256
UNKNOWN = "und"

#: ASCII characters that aren't letters count as a space.
PLAIN = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def grams(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all n-grams of one, two and three bytes, each below 2 to the power of 8, 16 and 24."""
    b = np.frombuffer(text, np.uint8).astype(np.int32)
    two = (b[:-1] << 8) | b[1:]
    return b, two, (two[:-1] << 8) | b[2:]


def plain(texts: pa.Array) -> list[bytes]:
    return [t.translate(PLAIN) for t in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()]


@dataclass
class KernelModel:
    """Languages, feature codes by n-gram size, and weight by feature and language."""

    languages: list[str]
    features: list[np.ndarray]
    weights: np.ndarray

    def tables(self) -> list[np.ndarray]:
        """For each n-gram size, the feature of every code; 0 for codes without one."""
        out, at = [], 1
        for size, codes in enumerate(self.features, 1):
            table = np.zeros(1 << (8 * size), np.int32)
            table[codes] = np.arange(at, at + len(codes))
            out.append(table)
            at += len(codes)
        return out

    def presence(self, texts: list[bytes], tables: list[np.ndarray]) -> np.ndarray:
        found = np.zeros((len(texts), sum(map(len, self.features)) + 1), np.float32)
        for row, text in zip(found, texts, strict=True):
            for table, codes in zip(tables, grams(text), strict=True):
                row[table[codes]] = 1
        found = found[:, 1:]
        return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))

    def score(self, texts: list[bytes], tables: list[np.ndarray]) -> np.ndarray:
        return self.presence(texts, tables) @ self.weights


def coded(text: bytes) -> np.ndarray:
    """The distinct n-grams of a text, with their size less one above the lowest 24 bits."""
    return np.unique(np.concatenate([codes | (n << 24) for n, codes in enumerate(grams(text))]))


def train(texts: list[bytes], labels: list[str]) -> KernelModel:
    """Kernel ridge regression of each language against the rest; the first texts of each language serve as landmarks."""
    languages = sorted(set(labels))
    own: dict[str, list[bytes]] = {name: [] for name in languages}
    most = max(LANDMARKS_PER_LANGUAGE, -(-LANDMARKS // len(languages)))
    for text, label in zip(texts, labels, strict=True):
        if len(own[label]) < most:
            own[label].append(text)
    seen = [np.unique(np.concatenate([coded(t) for t in some]), return_counts=True) for some in own.values()]
    codes, place = np.unique(np.concatenate([c for c, _ in seen]), return_inverse=True)
    total = np.bincount(place, np.concatenate([n for _, n in seen]))
    chosen = [codes[np.argsort(-total, kind="stable")[:FEATURES]]]
    for c, n in seen:
        typical = n * n / total[np.searchsorted(codes, c)]
        chosen.append(c[np.argsort(-typical, kind="stable")[:FEATURES_PER_LANGUAGE]])
    features = np.unique(np.concatenate(chosen))
    model = KernelModel(languages, [features[features >> 24 == n] & 0xFFFFFF for n in range(3)], np.zeros((0, 0)))
    tables = model.tables()
    landmarks = model.presence([t for some in own.values() for t in some], tables)
    near = np.concatenate([model.presence(texts[i:i + ROWS_AT_ONCE], tables) @ landmarks.T
                           for i in range(0, len(texts), ROWS_AT_ONCE)]).astype(np.float64)
    among = (landmarks @ landmarks.T).astype(np.float64)
    target = (np.array(labels)[:, None] == np.array(languages)[None, :]).astype(np.float64)
    # Languages weigh the same however many texts each has.
    share = 1 / target.sum(0)[target.argmax(1)][:, None]
    left = near.T @ (near * share) + RIDGE * among + 1e-8 * np.eye(len(among))
    model.weights = landmarks.T @ np.linalg.solve(left, near.T @ (target * share)).astype(np.float32)
    return model


def labelled_sample(docs: DataFrame) -> tuple[list[bytes], list[str]]:
    """A sample of ``text`` and ``lang`` with as many texts of each language, mixed by a hash of their ids."""
    known = docs.filter("lang is not null and text is not null")
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("of_lang"))
    languages = counts.count()
    if not languages:
        return [], []
    most = min(SAMPLE_PER_LANGUAGE, max(LEAST_SAMPLE, SAMPLE // languages))
    # Rows that share an id have places of their own, and equal rows count once.
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    rows = known.select("doc_id", "text", "lang").join(F.broadcast(counts), "lang").filter(place < most / F.col("of_lang")).dropDuplicates(["lang", "text"]).select(
        "text", "lang", F.xxhash64("doc_id", F.lit("order")).alias("o")).toArrow().sort_by([("o", "ascending"), ("text", "ascending")])
    return plain(rows["text"].combine_chunks()), rows["lang"].to_pylist()


#: Texts, and which of them hold a letter, to their languages and scores.
Predictor = Callable[[pa.Array, np.ndarray], tuple[list[str], np.ndarray]]


def predictor(training: DataFrame) -> Callable[[], Predictor]:
    """Learns from ``training``; a task calls the result once and then predicts a column of texts at a time."""
    texts, labels = labelled_sample(training)
    shared = training.sparkSession.sparkContext.broadcast(train(texts, labels) if texts else None)

    def begin() -> Predictor:
        model = shared.value
        tables = model.tables() if model else []

        def predict(texts: pa.Array, with_letters: np.ndarray) -> tuple[list[str], np.ndarray]:
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            rows = np.flatnonzero(with_letters) if model else []
            cleaned = plain(texts)
            for i in range(0, len(rows), ROWS_AT_ONCE):
                some = rows[i:i + ROWS_AT_ONCE]
                found = model.score([cleaned[r] for r in some], tables)
                scores[some] = np.clip(found.max(1), 0, 1)
                for r, best in zip(some, found.argmax(1), strict=True):
                    names[r] = model.languages[best]
            return names, scores

        return predict

    return begin


def identify(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The language of every row of ``docs``, learned from ``training`` (``doc_id``, ``text``, ``lang``).

    Returns ``doc_id``, ``lang_pred`` and ``score`` from 0 to 1. A text that is
    null or has no letter is ``und`` with score 0, and so is every text when
    nothing is labelled. Only ``text`` decides a prediction.
    """
    begin = predictor(training)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = begin()
        for part in text_slices(batches):
            names, scores = predict(part["text"], part["lettered"].to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", lettered().alias("lettered")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def lettered() -> F.Column:
    """Whether a text holds a letter; every such text has a language, known or not."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def held_out(quarter: int = 2) -> F.Column:
    """Whether a document is kept from training: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == quarter, F.lit(False))


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` with the language found in each text as its ``lang``, without those that hold no letter.

    Learned from the rows that come with a language. Where none does, the
    texts stay and ``lang`` stays null.
    """
    begin = predictor(docs)
    at = docs.columns.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = begin()
        for part in text_slices(batches):
            names, _ = predict(part["text"], np.ones(part.num_rows, bool))
            yield part.set_column(at, part.schema.field("lang"), pa.array([None if n == UNKNOWN else n for n in names], part["lang"].type))

    return docs.filter(lettered()).mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, data_dir)
    return identify(docs, docs.filter(~held_out())).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
