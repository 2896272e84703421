"""Language identification of mixed-language text.

A word's score for a language is the sum of log-probabilities of its three-byte runs, learnt
from labelled texts.  The scripts a word is written in narrow the languages it can belong to.
The best labelling of a whole text is then found with the Viterbi algorithm: changing the
language between two words costs a fixed penalty, so single odd words don't break a span.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField, StructType)

from gridlake.llm.text import in_small_batches, plain

UNKNOWN = "und"
SWITCH_PENALTY = 8.0
CELLS = 1 << 16
# Characters times languages that are worked on at once; a longer text is worked on alone.
SLICE = 1 << 24
# First bytes of UTF-8 letters, by the scripts whose code points they begin.
SCRIPT_BYTES = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC2, 0xCB)], "greek": [(0xCD, 0xCF)],
    "cyrillic": [(0xD0, 0xD4)], "armenian_hebrew": [(0xD5, 0xD7)], "arabic": [(0xD8, 0xDF)],
    "indic_and_other": [(0xE0, 0xE2)], "kana_and_han": [(0xE3, 0xE9)], "hangul": [(0xEA, 0xED)],
    "other": [(0xEE, 0xF4)],
}
# A script belongs to a language if it writes at least this share of the language's words.
SCRIPT_SHARE = 0.01

SPAN = StructType([StructField("start", LongType()), StructField("end", LongType()),
                   StructField("lang", StringType())])
LABEL = StructType([StructField("lang", StringType()), StructField("score", DoubleType()),
                    StructField("spans", ArrayType(SPAN))])


def byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each byte: what it counts as (lower case; a space for what is no letter), and its script."""
    folded, scripts = np.arange(256, dtype=np.uint8), np.zeros(256, np.int64)
    folded[:0x80] = 0x20
    for low in range(ord("a"), ord("z") + 1):
        folded[low] = folded[low - 32] = low
    for i, spans in enumerate(SCRIPT_BYTES.values()):
        for first, last in spans:
            scripts[first:last + 1] = i
    return folded, scripts


@cache
def letter_table() -> np.ndarray:
    """For each code point below 0x20000, whether it is a letter or a mark; the last stands for all beyond."""
    table = np.array([unicodedata.category(chr(point))[0] in "LM" for point in range(0x20000)])
    table[-1] = True
    return table


def blank_symbols(raw: np.ndarray, low: np.ndarray) -> None:
    """Write spaces to ``low`` where ``raw`` (UTF-8) holds quotes, dashes and other symbols beyond ASCII."""
    for first, last, size in ((0xC0, 0xDF, 2), (0xE0, 0xEF, 3), (0xF0, 0xF7, 4)):
        at = np.flatnonzero((raw >= first) & (raw <= last))
        point = (raw[at] & (0x7F >> size)).astype(np.int32)
        for i in range(1, size):
            point = point << 6 | raw[at + i] & 0x3F
        at = at[~letter_table().take(point, mode="clip")]
        for i in range(size):
            low[at + i] = 0x20


def in_slices(texts: pd.Series, langs: int) -> Iterator[pd.Series]:
    """``texts`` in order, cut so that a slice's arrays stay small whatever the batch holds."""
    size = max(SLICE // max(langs, 4), 1)
    yield from (part for _, part in texts.groupby(texts.str.len().cumsum().to_numpy() // size))


@dataclass
class Words:
    """All words of a batch of texts: their byte runs' cells, first cells, scripts, texts and places."""

    cells: np.ndarray
    first: np.ndarray
    script: np.ndarray
    counts: np.ndarray
    start: np.ndarray
    end: np.ndarray


def read_words(texts: pd.Series) -> Words:
    """Split texts into words; ``start`` and ``end`` are code points in each text."""
    folded, scripts = byte_tables()
    encoded = [text.encode() for text in texts]
    # A space on either side of every text ends its first and last word's byte runs.
    raw = np.frombuffer(b" " + b"  ".join(encoded) + b" ", np.uint8)
    begins = np.cumsum([1, *[len(x) + 2 for x in encoded]])
    low = folded[raw]
    blank_symbols(raw, low)
    letters = np.flatnonzero(low != 0x20)
    run = low.astype(np.uint32)
    hashed = (run[:-2] << 16 | run[1:-1] << 8 | run[2:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    first = np.flatnonzero(np.diff(letters, prepend=-1) > 1)
    last = np.append(first[1:], len(letters))[: len(first)] - 1
    at, to = letters[first], letters[last] + 1
    points = np.cumsum((raw & 0xC0) != 0x80)
    text = np.searchsorted(begins, at, "right") - 1
    offset = points[begins[:-1] - 1]
    return Words(hashed[letters - 1], first, scripts[raw[at]], np.bincount(text, minlength=len(texts)),
                 points[at] - 1 - offset[text], points[to - 1] - offset[text])


def count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per language, how often each byte-run cell and (numbered after the cells) each script occurs."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            total = counts.setdefault(lang, np.zeros(CELLS + len(SCRIPT_BYTES), np.int64))
            for part in in_slices(texts, 1):
                words = read_words(part)
                total[:CELLS] += np.bincount(words.cells, minlength=CELLS)
                total[CELLS:] += np.bincount(words.script, minlength=len(SCRIPT_BYTES))
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "cell": seen, "n": total[seen]})


@dataclass
class Model:
    """Log-probabilities of byte runs, and the scripts of each language."""

    langs: list[str]
    scores: np.ndarray
    in_script: np.ndarray


def learn(labelled: DataFrame) -> Model:
    """Count all rows of ``labelled`` (text, lang); rows with a null are left out.

    The driver gets one table of at most 65,545 counts per language.
    """
    rows = in_small_batches(labelled).select("text", "lang").dropna()
    counts = rows.mapInPandas(count_runs, "lang string, cell long, n long").groupBy("lang", "cell").agg(
        F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    if not langs:
        return Model([], np.zeros((CELLS, 0), np.float32), np.zeros((len(SCRIPT_BYTES), 0), bool))
    table = np.zeros((CELLS + len(SCRIPT_BYTES), len(langs)))
    table[counts["cell"], np.searchsorted(langs, counts["lang"])] = counts["n"]
    runs, scripts = table[:CELLS], table[CELLS:]
    scores = np.log((runs + 0.5) / (runs.sum(axis=0) + 0.5 * CELLS))
    return Model(langs, (scores - scores.mean(axis=1, keepdims=True)).astype(np.float32),
                 scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def best_path(scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The best language of every word under the switching penalty, for all texts at once.

    ``counts`` gives each text's words.  Texts are taken longest first, so that the texts
    that still have a word at some position are always the first few.
    """
    order = np.argsort(-counts, kind="stable")
    start = (np.cumsum(counts) - counts)[order]
    longest = int(counts.max(initial=0))
    active = np.searchsorted(-counts[order], -np.arange(longest), "left")
    came_from = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    best = np.zeros((len(counts), scores.shape[1]), np.float32)
    for t in range(longest):
        n = active[t]
        top = best[:n].argmax(axis=1)
        switched = best[np.arange(n), top][:, None] - SWITCH_PENALTY
        came_from[start[:n] + t] = np.where(best[:n] >= switched, own, top[:, None])
        best[:n] = np.maximum(best[:n], switched) + scores[start[:n] + t]
    path = np.zeros(len(scores), np.int64)
    now = best.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        path[start[:n] + t] = now[:n]
        now[:n] = came_from[start[:n] + t, now[:n]]
    return path


def label_texts(texts: pd.Series, model: Model) -> pd.DataFrame:
    """The main language of each text, its share of the words, and the spans of all languages."""
    words = read_words(texts)
    langs, n_texts = np.array(model.langs, object), len(texts)
    text = np.repeat(np.arange(n_texts), words.counts)
    scores = (np.add.reduceat(model.scores[words.cells], words.first, axis=0) if len(words.first)
              else np.zeros((0, len(langs)), np.float32))
    allowed = model.in_script | ~model.in_script.any(axis=1, keepdims=True)
    scores = np.where(allowed[words.script], scores, scores.min(axis=1, keepdims=True) - 50)
    path = best_path(scores, words.counts)
    votes = np.bincount(text * len(langs) + path, minlength=n_texts * len(langs)).reshape(n_texts, -1)
    first = np.flatnonzero((np.diff(path, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    last = np.append(first[1:], len(path))[: len(first)] - 1
    spans: list[list] = [[] for _ in range(n_texts)]
    for i, start, end, lang in zip(text[first].tolist(), words.start[first].tolist(),
                                   words.end[last].tolist(), langs[path[first]], strict=True):
        spans[i].append({"start": start, "end": end, "lang": lang})
    return pd.DataFrame({"lang": langs[votes.argmax(axis=1)],
                         "score": votes.max(axis=1) / np.maximum(words.counts, 1), "spans": spans})


def label(docs: DataFrame, model: Model) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``) and ``label``: lang, score and spans.

    ``lang`` is the language of most words and ``score`` its share of them.  ``spans`` gives
    the start, end (code points, end exclusive) and language of every stretch.  A null text,
    or one without a letter, is ``und`` with score 0 and no spans, as is every text if
    nothing was learnt.  Repeated rows stay; an empty table gives an empty result.
    """
    @F.pandas_udf(LABEL)
    def labelled(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([label_texts(part, model) for part in in_slices(texts, len(model.langs))],
                         ignore_index=True)

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
                       F.array().cast(ArrayType(SPAN)).alias("spans"))
    rows = in_small_batches(docs).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    if not model.langs:
        return rows.withColumn("label", unknown)
    text = plain(F.col("row.text"))
    return rows.withColumn("label", labelled(text)).withColumn(
        "label", F.when(text.rlike(r"\p{L}"), F.col("label")).otherwise(unknown))
