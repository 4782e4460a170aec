"""Exact duplicates by content-defined chunk recipes.

A text without its white space is cut where its own content says so, so equal
stretches give equal chunks wherever they stand. Every chunk gets a short
identifier, one pass over the chunk dictionary verifies that no identifier
stands for two contents, and texts are then compared by their ordered lists of
identifiers. Long texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import WHITE_SPACE, documents, saved

#: A chunk ends before three characters that repeat at once, as in "onsons", and aren't a longer run of them.
#: That depends on seven characters only, in any script, and holds about once in a thousand characters of prose.
CHUNK_START = r"(?s)(?=(.)(?!\1)(..)\1\2(?!\1))"


def bare_text(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def text_digest(bare: Column) -> Column:
    return F.sha2(F.encode(bare, "UTF-8"), 256)


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``row`` (a number of its own), ``doc_id``, ``n_chars``, ``text_sha256`` and ``chunks``.

    ``chunks`` lists each chunk's short identifier and SHA-256 digest in the
    order of the text. A null text counts as empty.
    """
    return (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"),
                        bare_text(F.col(text_col)).alias("bare"))
            .select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars",
                    text_digest(F.col("bare")).alias("text_sha256"),
                    F.transform(F.split("bare", CHUNK_START, -1), lambda c: F.struct(
                        F.xxhash64(c).alias("id"), F.unhex(F.sha2(F.encode(c, "UTF-8"), 256)).alias("digest"))).alias("chunks")))


def identifiers_are_unique(recipes: DataFrame) -> bool:
    """Whether every short identifier stands for one content in the whole chunk dictionary."""
    dictionary = recipes.select(F.explode("chunks").alias("c")).groupBy("c.id").agg(
        F.min("c.digest").alias("low"), F.max("c.digest").alias("high"))
    return dictionary.filter("low <> high").isEmpty()


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its group of equal texts and whether it stays.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty. Of a group the longest original text stays, then the one
    with the smallest id; of rows that also share the id, the last one read.
    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. An empty table gives an empty result; other columns of
    ``docs`` are not looked at.
    """
    recipes = saved(chunk_recipes(docs, id_col, text_col))
    part = "id" if identifiers_are_unique(recipes) else "digest"
    listed = recipes.select("row", "doc_id", "n_chars", "text_sha256", F.col(f"chunks.{part}").alias("recipe"))
    # Only groups of several rows are joined back; they are written first, so a very large group can be split over tasks.
    groups = saved(listed.groupBy("recipe").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("back"), "row")).alias("best")).filter("group_size > 1"))
    return listed.join(groups, "recipe", "left").select(
        "doc_id", F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(-F.col("best.back")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, also where rows repeat or share an id."""
    # Ids and texts that go, or that several rows share of which one stays.
    marked = saved(exact_groups(docs).filter("group_size > 1").groupBy("doc_id", "text_sha256").agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1 or not kept"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), text_digest(bare_text(F.col("text"))).alias("digest"))
    is_marked = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256"))
    left = rows.join(marked, is_marked, "left_anti").select("doc")
    shared = marked.filter("kept")
    if not shared.isEmpty():
        one = rows.join(shared, is_marked, "left_semi").groupBy("doc.doc_id", "digest").agg(
            F.max_by("doc", F.length("doc.text")).alias("doc"))
        left = left.unionByName(one.select("doc"))
    return left.select("doc.*")


def document_exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_groups(documents(spark, data_dir))
