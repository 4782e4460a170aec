"""From raw documents to packed training sequences.

Each stage reads what the one before it kept: each text's language
is identified and texts without any go, one of several equal or nearly equal texts stays, personal data is masked,
and the rest is packed into sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.llm.common import documents
from emporia.llm.exact_dedup import drop_exact_copies
from emporia.llm.language import keep_identified
from emporia.llm.packing import pack_documents
from emporia.llm.personal_data import mask_personal_data
from emporia.llm.simhash import drop_near_copies
from emporia.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the language found in them; texts without letters go."""
    return keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return drop_near_copies(docs)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with labels in place of personal data."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact_copies", remove_exact_copies),
    ("near_copies", remove_near_copies),
    ("personal_data", mask_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result but the last is written to the shared checkpoint folder and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
