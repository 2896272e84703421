"""Quality classifier: a generalised additive model with pairwise interactions.

Every feature of a text falls into one of a few bins, and every bin has a learnt weight; a
text's score is the sum of its bins' weights.  Boosting goes round the features again and
again, each time adding a shallow tree over one feature's bins.  The pairs of features that
explain most of what is left then get tables of their own in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from gridlake.llm.text import in_small_batches, plain

MAX_ROWS = 50_000
BINS = 32
COARSE = 8
PAIRS = 6
ROUNDS = 150
PAIR_ROUNDS = 40
RATE = 0.15
SMOOTHING = 5.0

# Bytes by kind: the share of each kind in a text is a feature.
KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz",
         "digit": b"0123456789", "space": b" \t", "line": b"\n\r", "stop": b".,;:?'\"",
         "exclamation": b"!", "symbol": b"#*$%&|<>@=_~^+{}[]\\/"}


def measure(texts: pd.Series) -> np.ndarray:
    """One row of features per text, over the whole text."""
    kind = np.zeros(256, np.uint8)
    for i, of in enumerate(KINDS.values(), 1):
        kind[list(of)] = i
    rows = []
    for text in texts:
        raw = text.encode()
        words, lines = raw.lower().split(), [x for x in raw.split(b"\n") if x.strip()]
        size, n, n_lines = max(len(raw), 1), max(len(words), 1), max(len(lines), 1)
        counts = np.bincount(kind[np.frombuffer(raw, np.uint8)], minlength=len(KINDS) + 1)
        pairs = set(zip(words, words[1:], strict=False))
        rows.append([*(counts / size), np.log1p(len(words)), size / n, len(set(words)) / n,
                     len(pairs) / max(len(words) - 1, 1), len(set(lines)) / n_lines, n / n_lines])
    return np.array(rows, np.float64).reshape(len(rows), len(KINDS) + 7)


@dataclass
class Model:
    """Bin edges and weights per feature, and weights per pair of coarser bins."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that each row of ``features`` is of good quality."""
        bins = [np.searchsorted(e, x, "right") for e, x in zip(self.edges, features.T, strict=True)]
        total = self.base + sum(table[b] for table, b in zip(self.tables, bins, strict=True))
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total = total + table[coarse(bins[i]), coarse(bins[j])]
        return 1 / (1 + np.exp(-total))


def coarse(bins: np.ndarray) -> np.ndarray:
    """The bins of a pair table: ``BINS / COARSE`` fine bins each."""
    return bins * COARSE // BINS


def leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A leaf's step, by Newton's method."""
    return gradient / (weight + SMOOTHING)


def gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient ** 2 / (weight + SMOOTHING)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of up to three leaves over ordered bins: the best cut, then the best cut of a side."""
    cuts = [0, len(gradient)]
    for _ in range(2):
        best = (0.0, 0)
        for low, high in zip(cuts, cuts[1:], strict=False):
            g, h = np.cumsum(gradient[low:high]), np.cumsum(weight[low:high])
            gains = gain(g[:-1], h[:-1]) + gain(g[-1] - g[:-1], h[-1] - h[:-1]) - gain(g[-1], h[-1])
            if len(gains):
                best = max(best, (float(gains.max()), low + int(gains.argmax()) + 1))
        if best[1]:
            cuts = sorted({*cuts, best[1]})
    step = np.zeros(len(gradient))
    for low, high in zip(cuts, cuts[1:], strict=False):
        step[low:high] = leaf(gradient[low:high].sum(), weight[low:high].sum())
    return step


def four_corners(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree of one cut on each side of a pair table: its gain and its steps."""
    g, h = (np.cumsum(np.cumsum(x, axis=0), axis=1) for x in (gradient, weight))

    def corners(x: np.ndarray) -> list[np.ndarray]:
        inner, right, below = x[:-1, :-1], x[:-1, -1:], x[-1:, :-1]
        return [inner, right - inner, below - inner, x[-1, -1] - right - below + inner]

    parts = list(zip(corners(g), corners(h), strict=True))
    gains = sum(gain(a, b) for a, b in parts)
    at = np.unravel_index(gains.argmax(), gains.shape)
    low, high = (np.arange(COARSE) > x for x in at)
    steps = np.array([leaf(a[at], b[at]) for a, b in parts])
    return float(gains[at]), steps[2 * low[:, None] + high[None, :]]


def fit(features: np.ndarray, good: np.ndarray) -> Model:
    """Boost the tables on labelled rows; ``good`` is 1 or 0 for each."""
    share = (good.sum() + 1) / (len(good) + 2)
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0)
             for x in features.T]
    bins = [np.searchsorted(e, x, "right") for e, x in zip(edges, features.T, strict=True)]
    model = Model(float(np.log(share / (1 - share))), edges, [np.zeros(BINS) for _ in edges], [], [])
    total = np.full(len(good), model.base)

    def pull() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS if len(good) else 0):
        for b, table in zip(bins, model.tables, strict=True):
            step = RATE * shallow_tree(*(np.bincount(b, x, BINS) for x in pull()))
            table += step
            total += step[b]

    squares = {(i, j): coarse(bins[i]) * COARSE + coarse(bins[j]) for i, j in combinations(range(len(bins)), 2)}

    def corner_tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        return four_corners(*(np.bincount(squares[pair], x, COARSE ** 2).reshape(COARSE, COARSE) for x in pull()))

    model.pairs = sorted(squares, key=lambda p: -corner_tree(p)[0])[:PAIRS]
    model.pair_tables = [np.zeros((COARSE, COARSE)) for _ in model.pairs]
    for _ in range(PAIR_ROUNDS if len(good) else 0):
        for pair, table in zip(model.pairs, model.pair_tables, strict=True):
            step = RATE * corner_tree(pair)[1]
            table += step
            total += step.ravel()[squares[pair]]
    return model


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Model:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks.

    At most ``max_rows`` labels are used, drawn by a hash of doc_id, so the fit takes the
    same memory however many there are.  A doc_id with several labels counts as good if most
    of them do.  Null labels and doc_ids are left out.  Without any label, every text scores
    one half.
    """
    votes = labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(
        (F.avg("quality") > 0.5).cast("double").alias("good"))
    chosen = votes.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    features = F.pandas_udf(lambda texts: pd.Series(list(measure(texts))), ArrayType(DoubleType()))
    rows = in_small_batches(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        features(plain(F.col("text"))).alias("features"), "good").toPandas()
    width = measure(pd.Series([""])).shape[1]
    return fit(np.array(rows["features"].tolist(), np.float64).reshape(-1, width), rows["good"].to_numpy(float))


def quality_score(text: Column, model: Model) -> Column:
    """The probability that ``text`` is of good quality; a null text counts as empty."""
    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(measure(texts)))

    return score(plain(text))
