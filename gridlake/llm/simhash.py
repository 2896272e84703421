"""SimHash near-deduplication by anchor-point covering.

Every text gets a 64-bit fingerprint; fingerprints that differ in at most two bits are
near copies.  To find them without comparing all pairs, a covering code serves as a set
of anchors: the binary Golay code covers each 23-bit word within three bits, so two of its
blocks give 2**24 anchors over the first 46 bits (the other 18 bits are left to the
comparison).  Each fingerprint lives at its nearest anchor and is also sent to every
anchor within covering radius plus threshold that can be the nearest one of a fingerprint
two bits away.  Near copies therefore always meet at an anchor, where they are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gridlake.llm.text import in_small_batches, lower_ascii, plain, split_words
from gridlake.operators.components import connected_components
from gridlake.session import stored

WORDS = 3
MAX_BITS = 2
SPACES = r"[\x20\x09-\x0D]+"

BLOCK = 23
GOLAY = 0xC75  # generator polynomial of the (23, 12) Golay code
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(words: Column, size: int = WORDS) -> Column:
    """XXH64 (seed 42) of each run of ``size`` words, joined by spaces.

    Fewer words than that form one run; no word, none.
    """
    joined = words
    for i in range(1, size):
        joined = F.zip_with(joined, F.slice(words, i + 1, F.greatest(F.size(words), F.lit(1))),
                            lambda a, b: F.concat_ws(" ", a, b))
    runs = F.slice(joined, 1, F.greatest(F.size(words) - size + 1, F.least(F.size(words), F.lit(1))))
    return F.transform(runs, lambda run: F.xxhash64(run))


@F.pandas_udf(LongType())
def majority_bits(hashes: pd.Series) -> pd.Series:
    """The fingerprint of each array of hashes: bits set in more than half of them."""
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    full = np.flatnonzero(sizes)
    out = np.zeros(len(hashes), np.uint64)
    if len(full):
        flat = np.concatenate([hashes.iloc[i] for i in full]).astype(np.int64).view(np.uint64)
        ends = np.cumsum(sizes[full])
        # A byte lane counts to 255, so sums run over pieces of at most 255 hashes.
        pieces = -(-sizes[full] // 255)
        first = np.cumsum(pieces) - pieces
        nth = np.arange(pieces.sum()) - np.repeat(first, pieces)
        starts = np.repeat(ends - sizes[full], pieces) + 255 * nth
        for bit in range(8):
            lanes = np.add.reduceat((flat >> np.uint64(bit)) & LANES, starts)
            counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
            ones = (2 * counts > sizes[full][:, None]).astype(np.uint64)
            for byte in range(8):
                out[full] |= ones[:, byte] << np.uint64(8 * byte + bit)
    return pd.Series(out.view(np.int64))


def fingerprints(docs: DataFrame, size: int = WORDS) -> DataFrame:
    """doc_id, fingerprint (long) and text_hash of each row of ``docs``."""
    words = split_words(lower_ascii(F.col("text")), SPACES)
    split = in_small_batches(docs).select("doc_id", F.xxhash64(plain(F.col("text"))).alias("text_hash"),
                        F.explode(F.array(words)).alias("words"))
    return split.select("doc_id", "text_hash",
                        majority_bits(shingle_hashes(F.col("words"), size)).alias("fingerprint"))


@cache
def golay_steps() -> tuple[np.ndarray, list[list[np.ndarray]]]:
    """For each syndrome of the Golay code: the error to correct, and, for one and two
    changed bits, the steps from the nearest codeword to the others that may become nearest."""
    power = [1]
    for _ in range(BLOCK - 1):
        x = power[-1] << 1
        power.append(x ^ GOLAY if x >> 11 else x)
    errors = np.zeros(2048, np.int64)
    changes = [[(1 << i, power[i]) for i in range(BLOCK)],
               [(1 << i | 1 << j, power[i] ^ power[j]) for i, j in combinations(range(BLOCK), 2)]]
    for some in (*changes, [(1 << i | 1 << j | 1 << k, power[i] ^ power[j] ^ power[k])
                            for i, j, k in combinations(range(BLOCK), 3)]):
        for error, syndrome in some:
            errors[syndrome] = error
    steps = []
    for s in range(2048):
        one, two = ({int(e ^ errors[s ^ t] ^ errors[s]) for e, t in some} - {0} for some in changes)
        steps.append([np.array(sorted(x), np.int64) for x in (one, two - one)])
    return errors, steps


def syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word by the code's generator."""
    words = words.copy()
    for i in range(BLOCK - 1, 10, -1):
        words ^= (words >> i & 1) * (GOLAY << (i - 11))
    return words


def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each fingerprint at its nearest anchor (home) and at the anchors it must also visit."""
    errors, steps = golay_steps()
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(np.int64)
        blocks = [(prints >> shift) & ((1 << BLOCK) - 1) for shift in (0, BLOCK)]
        found = [syndromes(b) for b in blocks]
        low, high = (b ^ errors[s] for b, s in zip(blocks, found, strict=True))
        home = low | high << BLOCK
        moves = []
        for a, b in zip(*found, strict=True):
            (a1, a2), (b1, b2) = steps[a], steps[b]
            both = (a1[:, None] | b1[None, :] << BLOCK).ravel()
            moves.append(np.concatenate([[0], a1, a2, b1 << BLOCK, b2 << BLOCK, both]))
        sizes = np.fromiter(map(len, moves), np.int64, len(moves))
        if len(sizes):
            nearest = np.zeros(sizes.sum(), bool)
            nearest[np.cumsum(sizes) - sizes] = True
            yield pd.DataFrame({"anchor": np.repeat(home, sizes) ^ np.concatenate(moves),
                                "fingerprint": np.repeat(prints, sizes), "home": nearest})


def links(prints: DataFrame) -> DataFrame:
    """All pairs ``src, dst`` of different fingerprints at most ``MAX_BITS`` bits apart.

    ``prints`` holds distinct fingerprints.  Each pair comes once: the smaller one at its
    home anchor, the larger one as a visitor.

    A fingerprint makes about sixty visits, which Spark can't foresee.  The hint keeps it from
    taking the visits for a small table and broadcasting them through the driver.
    """
    placed = prints.mapInPandas(anchors, "anchor long, fingerprint long, home boolean")
    homes = placed.filter("home").select("anchor", F.col("fingerprint").alias("src"))
    visits = placed.select("anchor", F.col("fingerprint").alias("dst"))
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= MAX_BITS
    return homes.join(visits.hint("merge"), "anchor").filter((F.col("src") < F.col("dst")) & near).select("src", "dst")


def near_copies(docs: DataFrame, size: int = WORDS) -> DataFrame:
    """The group of near copies that each row of ``docs`` (doc_id, text) belongs to.

    Returns doc_id, text_hash, fingerprint (16 hex digits), label (the same for all rows of
    a group) and component_id, the smallest doc_id that can be reached over links.

    A null text counts as empty; texts without a word have fingerprint zero and link like
    any other.  Null doc_ids are ignored when the smallest is taken.  Repeated rows stay.
    An empty table gives an empty result; other columns are ignored.
    """
    marked = stored(fingerprints(docs, size), "fingerprints")
    ids = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "prints")
    groups = connected_components(links(ids.select("fingerprint")))
    labels = ids.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("label", "fingerprint").alias("label"))
    least = labels.groupBy("label").agg(F.min("least").alias("component_id"))
    named = labels.select("fingerprint", "label").join(least, "label")
    return marked.join(named, "fingerprint").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "label", "component_id")


def drop_near_copies(docs: DataFrame, size: int = WORDS) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns kept.

    The row with the smallest doc_id stays, null counting as smaller than any; of several
    such rows, one of the text with the smallest hash.
    """
    stay = near_copies(docs, size).groupBy("label").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("key")).select("key")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.struct("doc_id", F.xxhash64(plain(F.col("text"))).alias("text_hash")).alias("key"))
    return rows.join(stay, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
