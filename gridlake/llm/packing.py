"""Best-fit packing of documents into token sequences of a fixed capacity.

Only the number of pieces of each length matters for the packing, so a table with one count
per length (at most ``capacity`` rows) is all the planner sees, however many documents there
are.  The planner first matches pieces above a third of the capacity, at most two to a
sequence, each with the longest partner that fits.  Shorter pieces then fill the tightest
gap that takes them, longest first.  Spark numbers the pieces of each length and looks up
their places in the plan.

Documents that already stand in training order are packed stretch by stretch instead, so that
the order lasts and both copies of a repeated document never share a sequence.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from gridlake.llm.text import in_small_batches, plain
from gridlake.session import small_side, stored

CAPACITY = 2048
SEPARATOR = 0
RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenisation of byte-level BPE: contractions, words, numbers, symbols, spaces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces of one length that are numbered together.
NUMBERED_TOGETHER = 8_192
# Documents in a row that are packed together when their order is kept.
STRETCH = 512
# Sequence ids set aside for each stretch.
MOST_SEQUENCES = 1 << 31

LONGS = ArrayType(LongType())


@cache
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once per Python worker."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def piece_ends(length: int, capacity: int) -> Iterable[int]:
    """Where the pieces of a document of ``length`` ids end; the first may be shorter than the others."""
    return range((length - 1) % capacity + 1, length + 1, capacity)


def cut_documents(docs: DataFrame, ranks: bytes, capacity: int) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of every row of ``docs``."""

    @F.pandas_udf(StructType([StructField("lengths", LONGS), StructField("crcs", LONGS)]))
    def pieces(texts: pd.Series) -> pd.DataFrame:
        encode, lengths, crcs = encoder(ranks).encode_ordinary, [], []
        for text in texts:
            ids = np.array([*encode(text), SEPARATOR], "<u4")
            ends = list(piece_ends(len(ids), capacity))
            starts = [0, *ends[:-1]]
            lengths.append([end - start for start, end in zip(starts, ends, strict=True)])
            crcs.append([zlib.crc32(ids[start:end]) for start, end in zip(starts, ends, strict=True)])
        return pd.DataFrame({"lengths": lengths, "crcs": crcs})

    cut = in_small_batches(docs).select("doc_id", pieces(plain(F.col("text"))).alias("cut"))
    exploded = cut.select("doc_id", F.posexplode(F.arrays_zip("cut.lengths", "cut.crcs")).alias("piece", "p"),
                          F.get("cut.lengths", F.lit(0)).alias("first"))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity)
    return exploded.select("doc_id", "piece", start.cast("long").alias("start"),
                           F.col("p.lengths").alias("length"), F.col("p.crcs").alias("ids_crc32"))


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, as rows of one table.

    Each row places ``n`` pieces of one length, from the ``first`` on: ``each`` of them side
    by side from ``offset`` in every sequence from ``sequence`` on.
    """
    rows, gaps, open_at, made = [], [], {}, 0
    left, first = dict(counts), dict.fromkeys(counts, 0)

    def place(length: int, n: int, each: int, sequence: int, offset: int) -> None:
        rows.append((length, first[length], n, each, sequence, offset))
        first[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in open_at:
                insort(gaps, gap)
            open_at.setdefault(gap, []).append((sequence, n))

    large = sorted(length for length in counts if 3 * length > capacity)
    for length in reversed(large):
        while left[length]:
            fits = [x for x in large[:bisect_left(large, capacity - length + 1)]
                    if left[x] > (x == length)]
            n, partner = left[length], fits[-1] if fits else 0
            if partner:
                n = n // 2 if partner == length else min(n, left[partner])
                place(length, n, 1, made, 0)
                place(partner, n, 1, made, length)
            else:
                place(length, n, 1, made, 0)
            leave(capacity - length - partner, made, n)
            made += n
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                n = -(-left[length] // (capacity // length))
                leave(capacity, made, n)
                made += n
                continue
            gap = gaps[at]
            sequence, n = open_at[gap].pop()
            if not open_at[gap]:
                del open_at[gap], gaps[at]
            each = min(gap // length, left[length])
            used = min(n, left[length] // each)
            place(length, used * each, each, sequence, capacity - gap)
            leave(gap - each * length, sequence, used)
            leave(gap, sequence + used, n - used)
    return np.array(sorted(rows), np.int64).reshape(-1, 6)


def look_up(plan: np.ndarray, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset that ``plan`` gives to the ``nth`` piece (from 0) of each ``length``."""
    width = int(max(nth.max(initial=0), plan[:, 1].max(initial=0))) + 1
    row = plan[np.searchsorted(plan[:, 0] * width + plan[:, 1], length * width + nth, "right") - 1]
    sequence, within = np.divmod(nth - row[:, 1], row[:, 3])
    return row[:, 4] + sequence, row[:, 5] + within * length


def read_ranks(ranks_file: str | None) -> bytes:
    """The content of ``ranks_file``, by default the one in the folder that TOKENIZER_DIR names."""
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return f.read()


def pack(docs: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The place of every piece of every row of ``docs`` (doc_id, text) in token sequences.

    A document is its token ids and one separator.  Only documents longer than ``capacity``
    are cut.  Returns doc_id, piece (from 0), start (ids of the document before it), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id and offset.

    ``ranks_file`` names a byte-level BPE rank file, read by the driver; by default the
    one in the folder that TOKENIZER_DIR names.  A null text counts as empty, which leaves
    the separator alone.  A special token's name inside a text, such as ``<|endoftext|>``, is
    spelt out like other text, so that no text can end a document.  Repeated rows and rows
    without doc_id are packed like any other.  An empty table gives an empty result; other
    columns are ignored.
    """
    pieces = stored(cut_documents(docs, read_ranks(ranks_file), capacity), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)

    @F.pandas_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        sequence, offset = look_up(plan, length.to_numpy(), nth.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    groups = sum(counts.values()) // NUMBERED_TOGETHER + 1
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("length", "deal").count().select(
        "length", "deal", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    order = Window.partitionBy("length", "deal").orderBy("doc_id", "piece", "ids_crc32")
    numbered = dealt.withColumn("nth", F.row_number().over(order) - 1).join(bases, ["length", "deal"])
    placed = numbered.withColumn("place", place("length", F.col("base") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         "place.sequence_id", "place.offset")


def reading_order(docs: DataFrame) -> tuple[Column, Column]:
    """The file and the row in it that each row of ``docs`` comes from.

    Rows that don't come straight from files have one order, that of their partitions.
    """
    try:
        source = docs.metadataColumn("_metadata")
        docs.select(source.row_index)
    except AnalysisException:
        # The lower 33 bits of these ids number the rows of a partition.
        return F.spark_partition_id(), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return source.file_name, source.row_index


def plan_stretch(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Sequence (from 0) and offset of the ``pieces`` (doc_id, piece, length) of one stretch.

    The second copy of a document is packed with other second copies, the third with third
    ones.  Then the sequences are shuffled, as the packing has sorted them by length.
    """
    copy = pieces.groupby(["doc_id", "piece"], dropna=False).cumcount().where(pieces["doc_id"].notna(), 0)
    nth = pieces.groupby([copy, "length"]).cumcount().to_numpy()
    sequence, offset = np.zeros((2, len(pieces)), np.int64)
    made = 0
    for at in copy.groupby(copy).indices.values():
        lengths = pieces["length"].to_numpy()[at]
        found, counts = np.unique(lengths, return_counts=True)
        plan = plan_sequences(dict(zip(found.tolist(), counts.tolist(), strict=True)), capacity)
        placed, offset[at] = look_up(plan, lengths, nth[at])
        sequence[at] = made + placed
        made = int(sequence[at].max()) + 1
    return pd.DataFrame({"sequence": np.random.default_rng(made).permutation(made)[sequence], "offset": offset})


def pack_stretch(docs: pa.Table, encoding: tiktoken.Encoding, capacity: int) -> pa.Table:
    """The pieces of the ``docs`` (doc_id, text, row, stretch) of one stretch, with ids and places."""
    docs = docs.sort_by("row")
    ids = [np.append(encoding.encode_to_numpy(text.as_py(), disallowed_special=()), SEPARATOR).astype(np.int32)
           for text in docs["text"]]
    ends = [np.array(piece_ends(len(x), capacity)) for x in ids]
    starts = np.concatenate([np.append(0, x[:-1]) for x in ends])
    length = np.concatenate(ends) - starts
    many = np.array([len(x) for x in ends])
    piece = np.arange(len(length)) - np.repeat(np.cumsum(many) - many, many)
    doc_id = docs["doc_id"].take(pa.array(np.repeat(np.arange(len(ids)), many)))
    places = plan_stretch(pd.DataFrame({"doc_id": doc_id.to_pandas(), "piece": piece, "length": length}), capacity)
    # Pieces stand one after another, so their ids need no copying.
    listed = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), np.concatenate(ids))
    return pa.table({
        "doc_id": doc_id, "piece": pa.array(piece, pa.int32()), "start": starts, "length": length, "ids": listed,
        "sequence_id": docs["stretch"][0].as_py() * MOST_SEQUENCES + places["sequence"].to_numpy(),
        "offset": places["offset"].to_numpy()})


def pack_in_order(docs: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY,
                  stretch: int = STRETCH) -> DataFrame:
    """Token sequences of ``docs`` (doc_id, text) in about the order in which its rows are read.

    Each ``stretch`` of rows in a file is packed by itself, as :func:`pack` packs a table, so a
    task holds that many texts.  Reading sequences by ``sequence_id`` (which rises with gaps)
    keeps the order to within a stretch, and no sequence holds two rows with the same doc_id.

    Returns doc_id, piece, start, length, ``ids`` (the piece's token ids), sequence_id and
    offset.  Null and empty texts, special token names and an empty table are treated as in
    :func:`pack`; rows without doc_id don't count as copies of each other.
    """
    ranks = read_ranks(ranks_file)
    file, row = reading_order(docs)
    rows = docs.select("doc_id", plain(F.col("text")).alias("text"), file.alias("file"), row.alias("row"))
    part = F.floor(F.col("row") / stretch)
    # One row per file: how many stretches the files before it have.
    before = F.sum("parts").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = rows.groupBy("file").agg((F.max(part) + 1).alias("parts")).select(
        "file", F.coalesce(before, F.lit(0)).alias("before"))
    dealt = rows.join(small_side(files), "file").select("doc_id", "text", "row", (F.col("before") + part).alias("stretch"))
    schema = StructType([
        docs.schema["doc_id"], StructField("piece", IntegerType()), StructField("start", LongType()),
        StructField("length", LongType()), StructField("ids", ArrayType(IntegerType())),
        StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.groupBy("stretch").applyInArrow(lambda table: pack_stretch(table, encoder(ranks), capacity), schema)
