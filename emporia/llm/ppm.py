"""Language-model scores by prediction by partial matching.

Counts of byte contexts over the whole training corpus form a trie. A symbol is
predicted from the longest context known; if that never saw it, the model pays
for an escape and tries the next shorter context, with the symbols just
excluded taken out of the counts. A unigram word model gives a base to compare
with.

Inside the tasks both models are tables of bounded size. A trie that fits goes
to every task as a whole. A larger one is split by context, and each part scores
the documents' distinct byte sequences that it decides; tasks then hold the
scores of the most frequent sequences and look up the others by a join, as they
do with rare words. Scores are those of the whole trie at any size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import documents, saved, text_slices

#: Bytes of context. With the byte to predict they fit into a 64-bit integer.
ORDER = 5
#: Trie entries, or scores of byte sequences, in every worker; and entries in a part of a larger trie, as an average.
TRIE_ENTRIES, PART_ENTRIES = 2_000_000, 500_000
#: A word is known in every worker if it makes up this share of the corpus, so at most this many are.
WORD_SHARE = 2_000_000
#: Counts gathered in a task before they are handed to the shuffle.
PENDING = 1_500_000
#: Text read at once in bytes, less than elsewhere since every byte becomes a 64-bit sequence.
READ_AT_ONCE = 2 << 20
#: Bytes scored at once, and slots for scores of recent byte sequences.
SCORED_AT_ONCE, RECENT = 1 << 20, 1 << 21
END = b"\n"


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


def laid_out(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The byte sequences that end at every symbol of the texts, and how many symbols each text has.

    A text's symbols are its words with a space after each, then an end mark;
    what comes before a text counts as end marks.
    """
    bodies = [b" ".join([*words, END]) for words in texts]
    size = np.fromiter(map(len, bodies), np.int64, len(bodies))
    pad = END * ORDER
    data = np.frombuffer(pad + pad.join(bodies), np.uint8)
    ends = np.cumsum(size + ORDER)
    codes = np.zeros(len(data) - ORDER, np.int64)
    for back in range(ORDER + 1):
        codes |= data[ORDER - back:len(data) - back].astype(np.int64) << (8 * back)
    body = np.ones(len(codes), bool)
    for k in range(ORDER):
        body[ends[:-1] - ORDER + k] = False
    return codes[body], size


def sequence_counts(docs: DataFrame) -> DataFrame:
    """``gram`` and ``n``: how often each byte follows each context of full length in the corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            grams, place = np.unique(np.concatenate([g for g, _ in pending]), return_inverse=True)
            return grams, np.bincount(place, np.concatenate([n for _, n in pending])).astype(np.int64)

        for part in text_slices(batches, most=READ_AT_ONCE):
            texts = [words_of(t) for t in part["text"].cast(pa.binary()).to_pylist()]
            pending.append(np.unique(laid_out(texts)[0], return_counts=True))
            if sum(len(g) for g, _ in pending) > PENDING:
                pending = [merged()]
                if len(pending[0][0]) > PENDING // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in pending.pop()], ["gram", "n"])
        if pending:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], ["gram", "n"])

    return docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def gram_counts(docs: DataFrame) -> DataFrame:
    """``level``, ``gram`` and ``n``: how often each byte follows each context of ``level`` bytes in the corpus."""
    levels = F.array(*(F.struct(F.lit(k).alias("level"), F.col("gram").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1)).alias("gram"))
                       for k in range(ORDER + 1)))
    return sequence_counts(docs).select(F.explode(levels).alias("g"), "n").groupBy("g.level", "g.gram").agg(F.sum("n").alias("n"))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (bytes) and ``n`` over the corpus; every text also counts one end mark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for part in text_slices(batches, most=READ_AT_ONCE):
            for t in part["text"].cast(pa.binary()).to_pylist():
                counts.update(words_of(t))
            counts[END] += part.num_rows
            if len(counts) > PENDING // 3:
                yield batch(counts)
                counts = Counter()
        if counts:
            yield batch(counts)

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Rows of ``counts`` with a count ``n`` from a power of two on, at most ``most`` of them."""
    sizes = dict(counts.groupBy(F.floor(F.log2(F.col("n"))).alias("power")).count().collect())
    power, kept = max(sizes, default=0) + 1, 0
    while power > 0 and kept + sizes.get(power - 1, 0) <= most:
        power -= 1
        kept += sizes.get(power, 0)
    return counts.filter(F.col("n") >= (1 << power))


@dataclass
class Level:
    """Contexts of one length: byte sequences with counts, and per context the total, its part that no entry holds, the
    distinct symbols and what they count one level lower."""

    grams: np.ndarray
    count: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    lost: np.ndarray
    distinct: np.ndarray
    lower: np.ndarray


class Trie:
    """A context trie as sorted tables, one per context length."""

    def __init__(self, table: pa.Table):
        level, grams, count = (table[c].to_numpy() for c in ("level", "gram", "n"))
        self.levels: list[Level] = []
        for k in range(ORDER + 1):
            own = np.flatnonzero(level == k)
            own = own[np.argsort(grams[own])]
            g, n = grams[own], count[own].astype(np.float64)
            contexts, place = np.unique(g >> 8, return_inverse=True)
            kept = total = np.bincount(place, n)
            lower = np.zeros(len(contexts))
            if k and len(g):
                below = self.levels[-1]
                at = np.searchsorted(below.grams, contexts).clip(0, len(below.grams) - 1)
                total = np.maximum(kept, np.where(below.grams[at] == contexts, below.count[at], 0))
                lower = np.bincount(place, below.count[np.searchsorted(below.grams, g & ((1 << 8 * k) - 1))])
            self.levels.append(Level(g, n, contexts, total, total - kept, np.bincount(place).astype(np.float64), lower))

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """The log10 probability of each code's last byte after the bytes before it.

        Each distinct symbol of a context gives half a count to the escape.
        """
        out, open_ = np.zeros(len(codes)), np.ones(len(codes), bool)
        gone, gone_symbols = np.zeros(len(codes)), np.zeros(len(codes))
        for k in range(ORDER, -1, -1):
            level = self.levels[k]
            if not len(level.grams):
                continue
            own = codes & ((1 << 8 * (k + 1)) - 1)
            at = np.searchsorted(level.grams, own).clip(0, len(level.grams) - 1)
            seen = open_ & (level.grams[at] == own)
            c = np.searchsorted(level.contexts, own >> 8).clip(0, len(level.contexts) - 1)
            known = level.contexts[c] == own >> 8
            weight = np.where(known, level.total[c] - gone, 0)
            leaving = np.where(known, (level.distinct[c] - gone_symbols) / 2 + level.lost[c], 0)
            out[seen] += np.log10((level.count[at[seen]] - 0.5) / weight[seen])
            escape = open_ & ~seen & (leaving > 0) & (weight > 0)
            out[escape] += np.log10(leaving[escape] / weight[escape])
            open_ &= ~seen
            gone, gone_symbols = np.where(known, level.lower[c], 0), np.where(known, level.distinct[c], 0)
        out[open_] -= np.log10(np.maximum(256 - gone_symbols[open_], 1))
        return out


class KnownScores:
    """Scores of some byte sequences; others have none (NaN)."""

    def __init__(self, table: pa.Table):
        order = np.argsort(table["gram"].to_numpy())
        self.codes, self.values = table["gram"].to_numpy()[order], table["score"].to_numpy()[order]

    def log10(self, codes: np.ndarray) -> np.ndarray:
        if not len(self.codes):
            return np.full(len(codes), np.nan)
        at = np.searchsorted(self.codes, codes).clip(0, len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.values[at], np.nan)


def sequence_scores(sequences: DataFrame, grams: DataFrame, entries: int) -> DataFrame:
    """``gram``, ``n`` and ``score`` of all ``sequences`` by the trie of ``grams``, which has so many ``entries``.

    What decides a sequence's score shares the three bytes before its last one,
    or belongs to the shortest contexts, which every part has.
    """
    short = grams.sparkSession.sparkContext.broadcast(grams.filter("level < 3").select("level", "gram", "n").toArrow())
    context = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFFFF))
    part = F.pmod(F.xxhash64(context), F.lit(entries // PART_ENTRIES + 1)).alias("part")

    def run(some: pa.Table, own: pa.Table) -> pa.Table:
        low = short.value
        trie = Trie(pa.concat_tables([low, own.select(["level", "gram", "n"]).cast(low.schema)]) if own.num_rows else low)
        return pa.table({"gram": some["gram"], "n": some["n"], "score": pa.array(trie.log10(some["gram"].to_numpy()), pa.float64())})

    return sequences.select(part, "gram", "n").groupBy("part").cogroup(
        grams.filter("level >= 3").select(part, "level", "gram", "n").groupBy("part")).applyInArrow(run, "gram long, n long, score double")


class Scorer:
    """Scores codes and remembers recent ones, since few byte sequences make up most of a text."""

    def __init__(self, trie: Trie | KnownScores):
        self.trie = trie
        self.codes, self.values = np.full(RECENT, -1, np.int64), np.zeros(RECENT, np.float32)

    def score(self, codes: np.ndarray) -> np.ndarray:
        slot = (codes * np.int64(0x9E3779B97F4A7C1) >> 20) & (RECENT - 1)
        values = self.values[slot].astype(np.float64)
        missing = np.flatnonzero(self.codes[slot] != codes)
        if len(missing):
            new, place = np.unique(codes[missing], return_inverse=True)
            found = self.trie.log10(new)
            values[missing] = found[place]
            slot = (new * np.int64(0x9E3779B97F4A7C1) >> 20) & (RECENT - 1)
            self.codes[slot] = -1
            self.values[slot] = found
            # Of codes that share a slot the last one stands, with its own value.
            self.codes[slot] = new
        return values


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` with models learned from ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (unigram words with
    one added to each count) and ``score`` (partial matching), both log10
    probabilities of the text. A null text counts as empty. Without training
    texts all bytes are equally likely.
    """
    spark = docs.sparkSession
    words = saved(word_counts(training))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = words.filter(F.col("n") * WORD_SHARE >= total)
    # XXH64 of the bytes; the same function hashes words inside the tasks.
    known = frequent.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array(hashes(b["word"].to_pylist())), b["n"]], ["h", "n"])
                                                 for b in batches), "h long, n long").toArrow()
    order = np.argsort(known["h"].to_numpy())
    grams = saved(gram_counts(training))
    lookup, entries = words.select("word", F.col("n").alias("count"), F.lit(None).cast("double").alias("value")), grams.count()
    if entries <= TRIE_ENTRIES:
        trie = Trie(grams.toArrow())
    else:
        values = saved(sequence_scores(sequence_counts(docs), grams, entries))
        trie = KnownScores(most_frequent(values, TRIE_ENTRIES).select("gram", "score").toArrow())
        # No word begins with a space, so these keys meet no word.
        key = F.concat(F.lit(" "), F.col("gram").cast("string")).cast("binary")
        lookup = lookup.unionByName(values.select(key.alias("word"), F.lit(None).cast("long").alias("count"), F.col("score").alias("value")))
    shared = spark.sparkContext.broadcast((known["h"].to_numpy()[order], known["n"].to_numpy()[order], trie))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_hash, count, trie = shared.value
        scorer = Scorer(trie)
        for part in text_slices(batches, most=READ_AT_ONCE):
            texts = [words_of(t) for t in part["text"].cast(pa.binary()).to_pylist()]
            n = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
            doc = np.repeat(np.arange(len(texts)), n)
            coded = pa.array([w for t in texts for w in (*t, END)], pa.binary()).dictionary_encode()
            index, distinct_words = coded.indices.to_numpy(), coded.dictionary
            h = hashes(distinct_words.to_pylist())
            at = np.searchsorted(by_hash, h).clip(0, max(len(by_hash) - 1, 0))
            c = np.where(by_hash[at] == h, count[at], 0) if len(by_hash) else np.zeros(len(h), np.int64)
            known = np.bincount(doc, c[index] > 0, len(texts)).astype(np.int64)
            base = np.bincount(doc, np.log10(c + 1)[index], len(texts))
            scores = np.zeros(len(texts))
            ends, start = np.cumsum(n), 0
            sizes = np.cumsum([sum(map(len, t)) + len(t) + 1 for t in texts])
            while start < len(texts):
                end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SCORED_AT_ONCE)))
                codes, symbols = laid_out(texts[start:end])
                found, of = scorer.score(codes), np.repeat(np.arange(start, end), symbols)
                scores[start:end] = np.bincount(of - start, np.nan_to_num(found), end - start)
                if len(open_ := np.flatnonzero(np.isnan(found))):
                    order = open_[np.lexsort((codes[open_], of[open_]))]
                    new = np.flatnonzero(np.append(True, (np.diff(codes[order]) != 0) | (np.diff(of[order]) != 0)))
                    at_doc, none = pa.array(of[order[new]]), pa.nulls(len(new), pa.float64())
                    yield pa.RecordBatch.from_arrays([part["row"].take(at_doc), part["doc_id"].take(at_doc), pa.array([b" %d" % c for c in codes[order[new]].tolist()], pa.binary()),
                                                      pa.array(np.diff(np.append(new, len(order)))), pa.nulls(len(new), pa.int64()), none, none], NAMES)
                start = end
            rows = part["row"]
            # A key with a space is no word, so these rows meet no count.
            keys = pa.array([b"row %d" % r for r in rows.to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([rows, part["doc_id"], keys, pa.array(n), pa.array(known), pa.array(base), pa.array(scores)], NAMES)
            rare = np.flatnonzero((c == 0)[index])
            pairs, times = np.unique(doc[rare] * len(distinct_words) + index[rare], return_counts=True)
            of = pa.array(pairs // len(distinct_words))
            none = pa.nulls(len(pairs), pa.float64())
            yield pa.RecordBatch.from_arrays([rows.take(of), part["doc_id"].take(of), distinct_words.take(pa.array(pairs % len(distinct_words))),
                                              pa.array(times), pa.nulls(len(pairs), pa.int64()), none, none], NAMES)

    scored = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "row long, doc_id long, word binary, n long, n_known long, base double, score double")
    scored = scored.join(lookup, "word", "left")
    whole = F.col("score").isNotNull()
    sums = scored.groupBy("row", "doc_id").agg(
        F.sum(F.when(whole, F.col("n"))).alias("n_tokens"),
        F.sum(F.when(whole, F.col("n_known")).when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.when(whole, F.col("base")).otherwise(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 1))).alias("base"),
        F.sum(F.coalesce("score", F.col("n") * F.col("value"))).alias("score"))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"), "score")


NAMES = ["row", "doc_id", "word", "n", "n_known", "base", "score"]


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one in seven, by a checksum of its id, is kept from training."""
    docs = documents(spark, data_dir)
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs, docs.filter(~held)).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
