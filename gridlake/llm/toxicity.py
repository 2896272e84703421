"""Toxicity classifier: a factorization machine over hashed terms.

A text is the set of its words and word beginnings, each hashed to a number.  The machine
gives every term a weight and a short vector.  A text's score adds the weights of its terms
and the products of every two terms' vectors, so that two harmless words can be toxic
together, which weights alone can't express.  The products of all pairs cost no more than
one pass over the terms, as their sum is half of (sum of vectors)^2 - sum of squares.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from gridlake.llm.text import in_small_batches, plain
from gridlake.session import stored

MAX_ROWS = 50_000
MAX_TERMS = 1_024
# A term counts if it stands in at least so many labelled texts, and if its share of toxic
# texts is off by at least this value of the chi-square statistic.
MIN_TEXTS = 4
MIN_CHI_SQUARE = 15.0
BUCKETS = 1 << 22
FACTORS = 8
BATCH = 256
STEPS = 500
RATE = 0.03
DECAY = 2e-4

WORD = re.compile(r"[^\W\d_]+")
# Lengths of word beginnings that are terms of their own; they join a word's inflected forms.
BEGINNINGS = (4, 5, 6)


def hashed_terms(text: str) -> list[int]:
    """The distinct terms of a whole text, as hash buckets."""
    words = set(WORD.findall(text.lower()))
    starts = {word[:n] for n in BEGINNINGS for word in words if len(word) > n}
    terms = [f"{word}." for word in words] + list(starts)
    return list({zlib.crc32(term.encode()) % BUCKETS for term in terms})


@dataclass
class Model:
    """The terms that count, in ascending order, with a weight and a vector each."""

    base: float
    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def known(self, terms: np.ndarray) -> np.ndarray:
        """The places in ``self.terms`` of those ``terms`` that the model knows."""
        at = np.searchsorted(self.terms, terms)
        at[at == len(self.terms)] = 0
        return at[self.terms[at] == terms] if len(self.terms) else at[:0]

    def score(self, text: str) -> float:
        """The probability that ``text`` is toxic."""
        at = self.known(np.array(hashed_terms(text), np.int64))
        vectors = self.vectors[at]
        pairs = (vectors.sum(0) ** 2 - (vectors ** 2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.base + self.weights[at].sum() + pairs, -30, 30))))


def fit(terms: np.ndarray, rows: list[np.ndarray], toxic: np.ndarray) -> Model:
    """Train on labelled texts by small batches (Adam); ``rows`` holds places in ``terms``."""
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    base, rng = float(np.log(share / (1 - share))), np.random.default_rng(1)
    table = np.column_stack([np.zeros(len(terms)), rng.normal(0, 0.05, (len(terms), FACTORS))])
    mean, spread = np.zeros_like(table), np.zeros_like(table)
    for step in range(1, STEPS + 1 if len(terms) and len(toxic) else 1):
        chosen = rng.integers(0, len(rows), BATCH)
        held = np.zeros((BATCH, len(terms)))
        for i, row in enumerate(chosen):
            held[i, rows[row]] = 1
        weights, vectors = table[:, 0], table[:, 1:]
        sums = held @ vectors
        total = base + held @ weights + ((sums ** 2).sum(1) - held @ (vectors ** 2).sum(1)) / 2
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic[chosen]
        pull = held.T @ error
        slope = np.column_stack([pull, held.T @ (error[:, None] * sums) - pull[:, None] * vectors])
        gradient = slope / BATCH + DECAY * table
        mean += 0.1 * (gradient - mean)
        spread += 0.01 * (gradient ** 2 - spread)
        table -= RATE * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        base -= RATE * error.mean()
    return Model(float(base), terms, table[:, 0], table[:, 1:])


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, max_terms: int = MAX_TERMS) -> Model:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    At most ``max_rows`` labels are used, drawn by a hash of doc_id, and the ``max_terms``
    terms that tell toxic texts best, so the fit takes the same memory however many there
    are.  A doc_id with several labels counts as toxic if most of them say so.  Null labels
    and doc_ids are left out.  Without any label, every text scores one half.
    """
    votes = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(
        (F.avg("toxic") > 0.5).cast("double").alias("toxic"))
    chosen = votes.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    @F.pandas_udf(ArrayType(IntegerType()))
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(hashed_terms)

    sample = stored(in_small_batches(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        split(plain(F.col("text"))).alias("terms"), "toxic"), "toxic-terms")
    n, positive = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()

    found = sample.select(F.explode("terms").alias("term"), "toxic").groupBy("term").agg(
        F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).filter(F.col("texts") >= MIN_TEXTS)
    surplus = F.col("toxic") * n - F.col("texts") * positive
    chance = F.col("texts") * (n + 1 - F.col("texts")) * (positive + 1) * (n + 1 - positive)
    told = surplus * surplus * n / chance
    best = found.filter(told >= MIN_CHI_SQUARE).orderBy(told.desc(), "term").limit(max_terms).select("term").toPandas()
    model = Model(0, np.sort(best["term"].to_numpy(np.int64)), np.zeros(0), np.zeros((0, FACTORS)))

    @F.pandas_udf(ArrayType(IntegerType()))
    def known(rows: pd.Series) -> pd.Series:
        return rows.map(model.known)

    rows = sample.select(known("terms").alias("terms"), "toxic").toPandas()
    return fit(model.terms, list(rows["terms"]), rows["toxic"].to_numpy(float))


def toxicity(text: Column, model: Model) -> Column:
    """The probability that ``text`` is toxic; a null text counts as empty."""
    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return score(plain(text))
