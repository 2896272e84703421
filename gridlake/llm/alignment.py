"""Cross-tokenizer alignment: which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers read a space and the text.  Where a token of each ends at the same byte, the
text falls apart into groups, and every token of one tokenizer in a group is linked to every
token of the other.

A byte range of a text gives a fragment: the tokens that end in it, and the places where both
tokenizers end one.  What stands before the first such place is an open prefix, what stands
after the last an open suffix, and the groups between are closed.  Fragments compose: the
left one's suffix and the right one's prefix join up.  As the order of composing doesn't
matter, the ranges of a very long text are encoded in different tasks and put together in a
tree of partial results.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.packing import RANKS, encoder
from gridlake.llm.text import in_small_batches, plain
from gridlake.session import small_side, stored

PIECES = "piece_bpe_32k.model"
# Characters in a range of a long text; texts up to this length are one range.
RANGE = 1 << 16
# Fragments that one step of the tree composes.
FAN = 16
# Characters whose tokens a task summarises at once.
SLICE = 1 << 20

# Neither tokenizer has a token that spans a place where a space follows a word and leads
# another, so encoding from such a place on gives the same tokens as encoding the whole text.
SAFE = re.compile(r"(?<=\S) (?=\S)")

FRAGMENT = "a array<int>, b array<int>, ends_a array<int>, ends_b array<int>, valid boolean"
SUMMARY = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "links array<struct<pair: long, times: int>>")


@dataclass
class Fragment:
    """Token ids of both tokenizers, and how many of each stand before every shared end.

    ``valid`` is false if the tokens don't spell the text, as with characters that a
    tokenizer rewrites.
    """

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    valid: bool = True


@dataclass
class Tokenizers:
    """The two tokenizers, and the bytes and the length of each of their tokens."""

    encode: list
    spelling: list[list[bytes]]
    size: list[np.ndarray]

    def fragment(self, text: str, low: int, high: int) -> Fragment:
        """The fragment of bytes ``low`` to ``high`` of ``text``, which starts with a space."""
        raw, ids, ends = text.encode(), [], []
        for encode, spelling, size, part in zip(self.encode, self.spelling, self.size, (text, text[1:]), strict=True):
            tokens = encode(part)
            if b"".join(map(spelling.__getitem__, tokens)) != raw:
                nothing = np.zeros(0, np.int32)
                return Fragment(nothing, nothing, nothing, nothing, valid=False)
            found = np.array(tokens, np.int32)
            end = np.cumsum(size[found])
            inside = slice(*np.searchsorted(end, (low, high), "right"))
            ids.append(found[inside])
            ends.append(end[inside])
        at = np.searchsorted(ends[1], ends[0])
        at[at == len(ends[1])] = 0
        shared = np.flatnonzero(ends[1][at] == ends[0]) if len(ends[1]) else at[:0]
        return Fragment(*ids, (shared + 1).astype(np.int32), (at[shared] + 1).astype(np.int32))


@cache
def tokenizers(ranks: bytes, pieces: bytes) -> Tokenizers:
    """Both tokenizers from their files' content, built once per Python worker."""
    first = encoder(ranks)
    second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    spelling = [[first.decode_single_token_bytes(i) for i in range(first.n_vocab)],
                [bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()
                 for i, piece in enumerate(map(second.id_to_piece, range(len(second))))]]
    return Tokenizers([first.encode_ordinary, second.encode], spelling,
                      [np.array([len(x) for x in tokens]) for tokens in spelling])


@cache
def written(size: int) -> np.ndarray:
    """Every id below ``size`` as text, with the comma or other mark that follows it."""
    return np.array([[f"{i}{mark}" for i in range(size)] for mark in ",|;"], object)


def starts(counts: np.ndarray) -> np.ndarray:
    """Where each of several runs laid end to end starts."""
    return np.cumsum(counts) - counts


def count_equal(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` in order, and how many times each occurs."""
    if times is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(times, first) if len(first) else times[:0]


def summarise(fragments: list[Fragment]) -> dict[str, pa.Array]:
    """Columns of ``SUMMARY`` but doc_id, for the fragments of whole texts."""
    a, b = (np.concatenate([getattr(f, side) for f in fragments]).astype(np.int64) for side in "ab")
    n_a, n_b, n_groups = (np.array([len(getattr(f, x)) for f in fragments]) for x in ("a", "b", "ends_a"))
    in_a, in_b = (np.concatenate([np.diff(getattr(f, x), prepend=0) for f in fragments]).astype(np.int64)
                  for x in ("ends_a", "ends_b"))
    text_of = np.repeat(np.arange(len(fragments)), n_groups)
    n_links = np.bincount(text_of, in_a * in_b, len(fragments)).astype(np.int64)

    # The groups as text: each group's tokens of both sides, one after the other.
    group_a, group_b = np.repeat(np.arange(len(in_a)), in_a), np.repeat(np.arange(len(in_b)), in_b)
    last_a, last_b = np.cumsum(in_a) - 1, np.cumsum(in_b) - 1
    mark_a, mark_b = np.zeros(len(a), np.int8), np.zeros(len(b), np.int8)
    mark_a[last_a], mark_b[last_b] = 1, 2
    words = np.empty(len(a) + len(b), object)
    words[np.arange(len(a)) + starts(in_b)[group_a]] = written(1 << 16)[mark_a, a]
    words[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = written(1 << 16)[mark_b, b]
    bounds = np.cumsum(n_a + n_b)
    digests = [hashlib.sha256("".join(words[low:high].tolist())[:-1].encode()).hexdigest() if high > low else ""
               for low, high in zip([0, *bounds], bounds, strict=False)]

    # Links: every distinct token of one side of a group with every one of the other.
    key_a, times_a = count_equal(group_a << 16 | a)
    key_b, times_b = count_equal(group_b << 16 | b)
    kinds_b = np.bincount(key_b >> 16, minlength=len(in_b))
    partners = kinds_b[key_a >> 16]
    left = np.repeat(np.arange(len(key_a)), partners)
    right = starts(kinds_b)[key_a[left] >> 16] + np.arange(len(left)) - starts(partners)[left]
    links, times = count_equal(text_of[key_a[left] >> 16] << 32 | (key_a[left] & 0xFFFF) << 16 | key_b[right] & 0xFFFF,
                               times_a[left] * times_b[right])
    ends = np.cumsum(np.bincount(links >> 32, minlength=len(fragments)))
    pairs = pa.StructArray.from_arrays([pa.array(links & 0xFFFFFFFF), pa.array(times.astype(np.int32))],
                                       ["pair", "times"])
    return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups), "n_links": pa.array(n_links),
            "groups_sha256": pa.array(digests, pa.string()),
            "links": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pairs)}


def in_slices(batches: Iterable[pa.RecordBatch], size: str) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that column ``size`` adds up to about ``SLICE`` in each."""
    for batch in batches:
        part = np.cumsum(batch.column(size).to_numpy()) // SLICE
        bounds = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
        for low, high in zip(bounds, bounds[1:], strict=False):
            yield batch.slice(low, high - low)


def range_texts(text: str) -> list[dict]:
    """The ranges of a long text: for each, the stretch to encode and its bytes there.

    A stretch begins and ends at safe places.  Where none is near, the range goes on.
    """
    whole, ranges, low = f" {text}", [], 0
    while low < len(whole):
        start = low
        while start and not SAFE.match(whole, start):
            start -= 1
        high = low + RANGE
        while high < len(whole) and not SAFE.search(whole, high - RANGE // 2, high + 1):
            high += RANGE
        after = SAFE.search(whole, high)
        part = whole[start:after.start() if after else len(whole)]
        ranges.append({"text": part, "low": len(whole[start:low].encode()), "high": len(whole[start:high].encode())})
        low = high
    return ranges


def compose(left: Column, right: Column) -> Column:
    """The fragment of two adjacent byte ranges together."""
    return F.struct(
        F.concat(left.a, right.a).alias("a"), F.concat(left.b, right.b).alias("b"),
        F.concat(left.ends_a, F.transform(right.ends_a, lambda n: n + F.size(left.a))).alias("ends_a"),
        F.concat(left.ends_b, F.transform(right.ends_b, lambda n: n + F.size(left.b))).alias("ends_b"),
        (left.valid & right.valid).alias("valid"))


def compose_texts(fragments: DataFrame) -> DataFrame:
    """One fragment per ``text_id``, from its numbered parts, in a tree of ``FAN`` parts a step."""
    left = fragments.agg(F.max("part")).first()[0] or 0
    columns = [name.split()[0] for name in FRAGMENT.split(", ")]
    level = fragments.select("text_id", "doc_id", "part", F.struct(*columns).alias("fragment"))
    while left:
        grouped = level.groupBy("text_id", "doc_id", F.floor(F.col("part") / FAN).alias("part")).agg(
            F.array_sort(F.collect_list(F.struct("part", "fragment"))).alias("parts"))
        parts = F.transform("parts", lambda x: x.fragment)
        level = grouped.select("text_id", "doc_id", "part", F.reduce(
            F.slice(parts, 2, FAN), F.get(parts, F.lit(0)), compose).alias("fragment"))
        left //= FAN
    return level.select("doc_id", "fragment.*")


def align_texts(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """One row of ``SUMMARY`` per row of ``docs`` (doc_id, text)."""
    names = [name.split()[0] for name in SUMMARY.split(", ")[:6]] + ["links"]

    def summaries(ids: pa.Array, fragments: list[Fragment]) -> pa.RecordBatch:
        columns = {"doc_id": ids} | summarise(fragments)
        return pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    def whole_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, nothing = tokenizers(ranks, pieces), np.zeros(0, np.int32)
        for batch in in_slices(batches, "chars"):
            yield summaries(batch.column("doc_id"), [
                tools.fragment(f" {text}", 0, 5 * len(text) + 1) if text else Fragment(*[nothing] * 4)
                for text in batch.column("text").to_pylist()])

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, ids = tokenizers(ranks, pieces), pa.list_(pa.int32())
        schema = pa.schema({"text_id": pa.int64(), "doc_id": pa.int64(), "part": pa.int32(), "a": ids, "b": ids,
                            "ends_a": ids, "ends_b": ids, "valid": pa.bool_()})
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [row | vars(tools.fragment(row["text"], row["low"], row["high"]))], schema)

    def composed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int32)
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                arrays = [np.array(row[x], np.int32) if row["valid"] else nothing for x in ("a", "b", "ends_a", "ends_b")]
                yield summaries(batch.column("doc_id").slice(i, 1), [Fragment(*arrays)])

    texts = in_small_batches(docs).select(F.col("doc_id").cast("long"), plain(F.col("text")).alias("text"))
    sized = texts.withColumn("chars", F.length("text"))
    short = sized.filter(F.col("chars") < RANGE).mapInArrow(whole_texts, SUMMARY)

    cut = F.udf(range_texts, "array<struct<text: string, low: int, high: int>>")
    long = sized.filter(F.col("chars") >= RANGE).withColumn("text_id", F.monotonically_increasing_id())
    ranges = stored(long.select("text_id", "doc_id", F.posexplode(cut("text")).alias("part", "range"))
                    .select("text_id", "doc_id", "part", "range.*"), "ranges")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fragments = stored(ranges.repartition(tasks, "text_id", "part").mapInArrow(
        parts, f"text_id long, doc_id long, part int, {FRAGMENT}"), "fragments")
    return short.unionByName(compose_texts(fragments).mapInArrow(composed, SUMMARY))


def align(docs: DataFrame, ranks_file: str | None = None, pieces_file: str | None = None) -> DataFrame:
    """Align the tokens of every row of ``docs`` (doc_id, text), and rate each link.

    A link's count is how many documents hold a link of the same two token ids.  Returns
    doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose count is the highest
    that their first token has anywhere), count_sum (of all links' counts) and groups_sha256
    (of the groups written as ``a1,a2|b1;a3|b2,b3``).

    The files are a byte-level BPE rank file and a SentencePiece model, read by Spark's
    driver; by default those in the folder that TOKENIZER_DIR names.  Special tokens' names
    in a text are ordinary text.  Null and empty texts, and texts that a tokenizer rewrites,
    have no tokens: all numbers are 0 and the digest is empty.  Repeated rows count each.  An
    empty table gives an empty result; other columns are ignored.  A text of any length is
    encoded whole, in ranges, but its tokens must fit in one row.
    """
    contents = []
    for path, default in ((ranks_file, RANKS), (pieces_file, PIECES)):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], default), "rb") as f:
            contents.append(f.read())
    aligned = stored(align_texts(docs, *contents).withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    counts = links.groupBy("pair").agg(F.count("*").alias("docs"))
    same_first = Window.partitionBy(F.shiftright("pair", 16))
    rated = stored(counts.select("pair", "docs", (F.col("docs") == F.max("docs").over(same_first)).alias("best")), "links")
    sums = links.join(small_side(rated), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return aligned.join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
