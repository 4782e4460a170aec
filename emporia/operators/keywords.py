"""Dictionary segmentation of Chinese search phrases.

Han text has no spaces, so words come from a dictionary: within each run of
Han ideographs the longest dictionary word starting at the current position
is taken (forward maximum matching), and an ideograph that starts no word is
a token by itself. Other text is split into letter and digit words as
everywhere else. Stop words are removed afterwards and win over the
dictionary. Because segmentation is a function of the phrase and the
dictionary only, stored phrases can be segmented again after the dictionary
changes.

The matching runs in a vectorised pandas UDF over Arrow batches, with the
dictionary shipped to the executors once. A dictionary of more than
``SHIPPED_WORDS`` words stays a table and is joined with the texts' substrings.
"""

from __future__ import annotations

import datetime as _dt
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from emporia.functions import text as T
from emporia.operators.logs import search_phrases

# Up to this size a dictionary travels to every task; a larger one is joined with the texts' own substrings.
SHIPPED_WORDS = 2_000_000

# Common Chinese function words dropped from search keywords.
DEFAULT_STOP_WORDS = ("的", "了", "和", "是", "在", "与", "及", "或", "也", "就", "都", "而", "着", "个", "之")

_HAN = "㐀-䶿一-鿿豈-﫿\U00020000-\U0003134f"
_TOKEN = re.compile(f"[{_HAN}]+|[^\\W_{_HAN}]+", re.UNICODE)
_HAN_RUN = re.compile(f"^[{_HAN}]+$")


def entries_in_force(dictionary: DataFrame, at: _dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """The words and the stop words of a dictionary at an instant, or as they are now, in lower case and without outer spaces.

    Each entry has ``word``, ``kind`` ("word" or "stop"), ``added_at`` and ``removed_at``, null while it is in force.
    """
    kept = F.col("removed_at").isNull()
    if at is not None:
        kept = (F.col("added_at") <= F.lit(at)) & (kept | (F.col("removed_at") > F.lit(at)))
    entries = dictionary.filter(kept).select("kind", F.trim(F.lower("word")).alias("word")).filter("word != ''").distinct()
    return entries.filter("kind = 'word'").select("word"), entries.filter("kind = 'stop'").select("word")


def with_own_words(df: DataFrame, text_col: str, words: DataFrame) -> DataFrame:
    """``df`` with ``_own``: the dictionary words (``_word``, lower case) that occur in the Han runs of each text."""
    words = words.filter(F.length("_word") > 1).distinct()
    longest = words.agg(F.max(F.length("_word"))).first()[0] or 1
    texts = df.select(F.col(text_col).alias("_text")).distinct()
    runs = texts.select("_text", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("_text"), F.lit(r"\p{IsHan}+"), F.lit(0)))).alias("_run"))
    starts = runs.select("_text", "_run", F.explode(F.sequence(F.lit(1), F.length("_run"))).alias("_at"))
    pieces = starts.filter(F.col("_at") < F.length("_run")).select("_text", F.explode(F.transform(
        F.sequence(F.lit(2), F.least(F.lit(max(longest, 2)), F.length("_run") - F.col("_at") + 1)),
        lambda n: F.substring(F.col("_run"), F.col("_at"), n))).alias("_word"))
    own = pieces.join(words, "_word").groupBy("_text").agg(F.collect_set("_word").alias("_own"))
    return df.join(own, F.col(text_col) == F.col("_text"), "left").drop("_text")


def dictionary_tokens(df: DataFrame, text_col: str, words: DataFrame, stop_words: DataFrame | None = None,
                      word_col: str = "word", mode: str = "smart") -> DataFrame:
    """Rows of ``df`` with ``pos`` and ``keyword`` for each dictionary token of ``text_col``.

    ``mode="smart"`` cuts each Han run into non-overlapping words, longest
    first from the left. ``mode="max_word"`` gives every dictionary word found
    anywhere in the run, overlapping, ordered by start and longer first, plus
    each ideograph that lies inside no word.
    """
    if mode not in ("smart", "max_word"):
        raise ValueError(f"unknown mode {mode!r}")
    spark = df.sparkSession
    # One pass: never more than the bound plus one word reaches the driver.
    got = words.select(word_col).limit(SHIPPED_WORDS + 1).collect()
    joined = len(got) > SHIPPED_WORDS
    if joined:
        df = with_own_words(df, text_col, words.select(F.lower(word_col).alias("_word")))
        got = []
    vocab = frozenset(r[0].lower() for r in got if r[0])
    longest = max((len(w) for w in vocab), default=1)
    shipped = spark.sparkContext.broadcast((vocab, longest))
    token_re, han_re = _TOKEN.pattern, _HAN_RUN.pattern
    overlapping = mode == "max_word"

    # Defined here so that it travels with the UDF to the Python workers.
    def cut(text, words, most, token, han):
        if text is None:
            return None
        out = []
        for run in token.findall(text.lower()):
            if not han.match(run):
                out.append(run)
                continue
            if overlapping:
                covered_to = 0
                for i in range(len(run)):
                    found = [run[i:i + n] for n in range(min(most, len(run) - i), 1, -1) if run[i:i + n] in words]
                    if found:
                        out.extend(found)
                        covered_to = max(covered_to, i + len(found[0]))
                    elif i >= covered_to:
                        out.append(run[i])
                continue
            i = 0
            while i < len(run):
                hit = 1
                for n in range(min(most, len(run) - i), 1, -1):
                    if run[i:i + n] in words:
                        hit = n
                        break
                out.append(run[i:i + hit])
                i += hit
        return out

    @F.pandas_udf(ArrayType(StringType()))
    def segment(texts: pd.Series) -> pd.Series:
        v, m = shipped.value
        token, han = re.compile(token_re), re.compile(han_re)
        return texts.map(lambda t: cut(t, v, m, token, han))

    @F.pandas_udf(ArrayType(StringType()))
    def segment_with(texts: pd.Series, own: pd.Series) -> pd.Series:
        token, han = re.compile(token_re), re.compile(han_re)
        sets = [frozenset(() if w is None else w) for w in own]
        return pd.Series([cut(t, w, max(map(len, w), default=1), token, han) for t, w in zip(texts, sets, strict=True)], dtype=object)

    cuts = segment_with(F.col(text_col), F.col("_own")) if joined else segment(F.col(text_col))
    toks = df.select("*", F.posexplode(cuts).alias("pos", "keyword")).drop("_own")
    if stop_words is None:
        stop_words = spark.createDataFrame([(w,) for w in DEFAULT_STOP_WORDS], "word string")
    stops = stop_words.select(F.lower(F.col(word_col)).alias("keyword")).distinct()
    return toks.join(stops, "keyword", "left_anti")


def keywords(df: DataFrame, text_col: str, mode: str = "smart", words: DataFrame | None = None,
             stop_words: DataFrame | None = None) -> DataFrame:
    """One row per token of ``text_col`` with its ``pos``, repeats kept.

    ``standard`` makes every Han ideograph a token and every letter or digit
    run another (no dictionary, stays in the JVM); ``smart`` and ``max_word``
    segment Han runs with the dictionary ``words`` (see ``dictionary_tokens``).
    """
    if mode == "standard":
        return df.select("*", F.posexplode(T.tokens(text_col)).alias("pos", "keyword"))
    if words is None:
        raise ValueError(f"mode {mode!r} needs a dictionary")
    return dictionary_tokens(df, text_col, words, stop_words, mode=mode)


def search_dictionary_keywords(log: DataFrame, dictionary: DataFrame, at: _dt.datetime | None = None, mode: str = "smart") -> DataFrame:
    """Dictionary tokens of search phrases, by the entries in force ``at`` an instant (see ``dictionary_tokens`` for modes)."""
    phrases = search_phrases(log).select(F.col("common.mid").alias("mid"), "ts", F.col("page.item").alias("item"))
    words, stops = entries_in_force(dictionary, at)
    return dictionary_tokens(phrases, "item", words, stops, mode=mode).select("mid", "ts", F.col("pos").cast("int").alias("pos"), "keyword")
