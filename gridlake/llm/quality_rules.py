"""Quality rules combined by weak supervision.

Each rule votes for a text (1), against it (-1) or abstains (0).  No text has to pass all
rules: expectation-maximisation estimates how accurate each rule is from how the rules agree,
and a text is kept if it is probably good given all its votes.  Texts with equal votes are
alike to the estimate, so it works on one count per combination of votes, over all texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridlake.llm.text import in_small_batches, plain
from gridlake.session import stored

WINDOW = 8
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
# Bytes to leave out so that only a text's letters, or its symbols between spaces, remain.  All
# characters beyond ASCII count as letters, each by its first byte.
NOT_LETTERS = bytes(b for b in range(0x80) if not chr(b).isalpha())
NOT_WORDED = bytes(b for b in NOT_LETTERS if chr(b) not in SPACES)
NOT_FIRST = bytes(range(0x80, 0xC0))
NOT_SYMBOLS = bytes(b for b in range(0x100) if chr(b) not in SYMBOLS + SPACES)
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Assumed to begin with: most texts are good, and rules are right more often than not.
PRIOR_GOOD = 0.8
RIGHT, ABSTAIN = 0.7, 0.1
STEPS = 100
KEEP_FROM = 0.5

COUNTS = StructType([StructField(name, LongType()) for name in (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words",
    "n_letters", "n_letter_words", "n_symbol_words")])


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    covered[starts] += 1
    covered[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(covered)[:-1]))


def count_text(text: str) -> tuple[int, ...]:
    """The numbers of ``COUNTS`` for one whole text."""
    raw = text.encode()
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words), len(set(words)),
            len(raw.translate(None, NOT_LETTERS + NOT_FIRST)), len(raw.translate(None, NOT_WORDED).split()),
            len(raw.translate(None, NOT_SYMBOLS).split()))


@F.pandas_udf(COUNTS)
def text_counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(text) for text in texts], columns=COUNTS.names, dtype="int64")


def vote(bad: Column, good: Column) -> Column:
    """-1 if ``bad`` holds, else 1 if ``good`` does, else 0; 0 too if neither can be told."""
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> list[Column]:
    """The rules' votes on a row of counts."""
    words, chars = F.col("n_words"), F.col("word_chars")
    symbols, repeated, distinct, lettered, marked = (F.try_divide(F.col(name), words) for name in (
        "n_symbols", "n_repeat_words", "n_distinct_words", "n_letter_words", "n_symbol_words"))
    letters = F.try_divide("n_letters", "word_chars")
    copied = F.try_divide("n_dup_lines", "n_lines")
    return [
        vote(words < MIN_WORDS, words >= 2 * MIN_WORDS),
        vote((chars < 2 * words) | (chars > 14 * words), (chars > 3 * words) & (chars < 10 * words)),
        vote(symbols > 0.3, symbols < 0.05),
        vote(copied > 0.3, copied < 0.1),
        vote(repeated > 0.3, repeated < 0.05),
        vote(distinct < 0.1, distinct > 0.25),
        vote(marked > 0.2, marked < 0.05),
        vote(letters < 0.75, letters > 0.85),
        vote(lettered < 0.8, lettered > 0.9),
    ]


def estimate(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability of being good for each combination of votes, by expectation-maximisation.

    ``chance[k, r, v]`` is the chance that rule ``r`` votes ``v`` on a text of class ``k``.
    """
    cast = patterns + 1
    chance = np.array([[[RIGHT, ABSTAIN, 1 - RIGHT - ABSTAIN]], [[1 - RIGHT - ABSTAIN, ABSTAIN, RIGHT]]])
    start = chance = np.repeat(chance, patterns.shape[1], axis=1)
    prior = np.array([1 - PRIOR_GOOD, PRIOR_GOOD])
    total = counts.sum()
    for _ in range(STEPS):
        seen = np.log(chance[:, np.arange(patterns.shape[1]), cast]).sum(axis=2) + np.log(prior)[:, None]
        belief = np.exp(seen - seen.max(axis=0))
        belief /= belief.sum(axis=0)
        weight = belief * counts
        # The first guess counts as a hundredth of the texts, so no chance becomes zero.
        tally = np.stack([(weight @ (cast == v)) for v in range(3)], axis=2) + start * total / 100
        chance = tally / tally.sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + total / 100) / (total * 1.02)
    return belief[1]


def judge(docs: DataFrame, rules: Sequence[Column] | None = None) -> DataFrame:
    """Counts, votes and verdict for every row of ``docs`` (doc_id, text).

    Returns doc_id, the counts of ``COUNTS``, ``votes``, ``p_good`` (the probability that the
    text is good), ``base_failed`` (under 20 words, or more than 30 % of the words in repeated
    windows) and ``kept``: not ``base_failed`` and probably good.

    Words are what stands between ASCII white space.  A null text has no words.  Repeated
    rows stay; an empty table gives an empty result; other columns are ignored.
    """
    counted = in_small_batches(docs).select("doc_id", text_counts(plain(F.col("text"))).alias("c")).select("doc_id", "c.*")
    counted = stored(counted.withColumn("votes", F.array(*(votes() if rules is None else rules))), "counts")
    table = counted.groupBy("votes").count().toPandas()
    beliefs = []
    if len(table):
        belief = estimate(np.array(table["votes"].tolist()), table["count"].to_numpy(float))
        beliefs = list(zip(map(list, table["votes"]), map(float, belief), strict=True))
    known = docs.sparkSession.createDataFrame(
        [([int(v) for v in pattern], p) for pattern, p in beliefs], "votes array<int>, p_good double")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.join(F.broadcast(known), "votes").withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= KEEP_FROM))
