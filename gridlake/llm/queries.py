"""Corpus queries: each reads its tables from a folder and runs one operator over them.

Results carry one row per document (packing: per piece; mixing: per use) with its doc_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import (alignment, exact_dedup, language, licenses, mixing, packing, private_data, quality_model,
                          quality_rules, simhash, toxicity)

GOOD_FROM = 0.7
TOXIC_FROM = 0.3


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def id_remainder(parts: int) -> Column:
    """The CRC-32 of doc_id as text, modulo ``parts``: splits learning from held-out rows."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of every document in the temperature mixture, with its place in training order."""
    return mixing.mix(documents(spark, folder)).select(
        "row.doc_id", "row.source", "tokens", "epoch", "block", "place")


def corpus_mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every source, and its share and epochs at temperature 2."""
    return mixing.mixture_report(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack(documents(spark, folder))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.summarise(licenses.scan(documents(spark, folder)))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies, and which of each group stays."""
    return exact_dedup.mark_copies(documents(spark, folder))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_copies(documents(spark, folder)).select("doc_id", "fingerprint", "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learnt from two thirds of the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    model = language.learn(docs.filter(id_remainder(3) != 1))
    labelled = language.label(docs.select("doc_id", "text"), model)
    return labelled.select("row.doc_id", "label").select(
        "doc_id", (id_remainder(3) == 1).alias("held_out"),
        F.col("label.lang").alias("lang_pred"), F.col("label.score").alias("score"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from three quarters of the labels."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(id_remainder(4) != 2)
    score = quality_model.quality_score(F.col("text"), quality_model.learn(docs, labels))
    return docs.select("doc_id", (id_remainder(4) == 2).alias("held_out"), score.alias("score")).select(
        "*", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return private_data.summarise(private_data.find_private_data(documents(spark, folder)))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether its quality rules, taken together, keep it."""
    return quality_rules.judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "p_good")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return alignment.align(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from three quarters of the labels."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(id_remainder(4) != 2)
    score = toxicity.toxicity(F.col("text"), toxicity.learn(docs, labels))
    return docs.select("doc_id", (id_remainder(4) == 2).alias("held_out"), score.alias("score")).select(
        "*", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
