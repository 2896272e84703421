"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before it kept, and the folder of
input tables.  ``run`` writes every stage's result as Parquet and reads it back, so a later
failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import exact_dedup, language, mixing, packing, simhash
from gridlake.llm.queries import documents
from gridlake.session import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language can't be told: those without a letter.

    If no document names its language, nothing can be learnt, and all others stay.
    """
    model = language.learn(docs)
    if not model.langs:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    labelled = language.label(docs, model)
    return labelled.filter(F.col("label.lang") != language.UNKNOWN).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of all documents with equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents of small sources, at most twice, and puts all in training order."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into token sequences, which keep the training order.

    Every text is packed, null and empty ones as a lone separator.
    """
    return packing.pack_in_order(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages over the documents table in ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
