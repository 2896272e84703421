"""Exact deduplication with a Bloom filter in front of the shuffle.

The first pass counts how often each cell of a fixed-size Bloom filter is hit and keeps
the cells hit twice or more.  The second pass looks every text up: a repeated text finds
all its cells, so only rows that do are possibly repeated.  Those rows alone are shuffled
and compared by SHA-256; all others pass straight through.

The filter is broadcast.  Its size is set by ``blocks`` (4 KiB each) and doesn't grow with
the corpus: with more texts than it can tell apart, more rows take the shuffle, and the
result stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.text import lower_ascii
from gridlake.session import stored

BLOCK_BITS = 32_768
BLOCKS = 4_096
PROBES = 3


def cells(digest: Column) -> Column:
    """The positions (from 1) of a digest in its block: ``PROBES`` of them."""
    return F.array(*[F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(BLOCK_BITS)) + 1
                     for i in range(1, PROBES + 1)])


def bit_is_set(bitmap: Column, cell: Column) -> Column:
    """Whether position ``cell`` (from 1) is set in a bitmap made by ``bitmap_construct_agg``."""
    at = F.bitmap_bit_position(cell).cast("int")
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.getbit(byte.cast("int"), at % 8) == 1


def flag_repeats(rows: DataFrame, digest: str, blocks: int = BLOCKS) -> DataFrame:
    """``rows`` with a boolean ``repeated``: false only for digests that occur once.

    ``rows`` needs the column named by ``digest``, and none named ``block``, ``probes``
    or ``bitmap``.
    """
    placed = rows.withColumns({"block": F.pmod(F.xxhash64(digest), F.lit(blocks)),
                               "probes": cells(F.col(digest))})
    hits = placed.select("block", F.explode("probes").alias("cell")).groupBy("block", "cell").count()
    twice = hits.filter("count > 1").groupBy("block").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bitmap"))
    looked_up = placed.join(F.broadcast(twice), "block", "left")
    repeated = F.forall("probes", lambda cell: bit_is_set(F.col("bitmap"), cell))
    return looked_up.withColumn("repeated", F.coalesce(repeated, F.lit(False))).drop(
        "block", "probes", "bitmap")


def mark_copies(docs: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), telling which text each is a copy of.

    Texts are equal when they match after lower-casing A-Z.  Of equal texts the one with
    the largest doc_id stays.  Returns doc_id, keep_id (the doc_id that stays), group_size,
    kept, and text_sha256 (of the lower-cased text).

    A null text counts as empty.  Of rows that repeat both text and doc_id, one stays.  A
    null doc_id is smaller than any other.  An empty table gives an empty result; other
    columns are ignored.
    """
    digests = docs.select("doc_id", F.sha2(lower_ascii(F.col("text")), 256).alias("text_sha256"))
    flagged = stored(flag_repeats(digests, "text_sha256", blocks), "digests")
    single = flagged.filter("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    ids = flagged.filter("repeated").groupBy("text_sha256", "doc_id").agg(F.count(F.lit(1)).alias("rows"))
    # Stored, so that the join stands alone and adaptive execution can split a large group.
    groups = stored(ids.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size")), "groups")
    copies = (ids.join(groups, "text_sha256")
              .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("nth"))
              .select("doc_id", "keep_id", "group_size",
                      (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
                      "text_sha256"))
    return single.union(copies)


def drop_copies(docs: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """``docs`` without the copies that :func:`mark_copies` would drop, all columns kept.

    Rows that repeat text and doc_id but differ in another column are told apart by a hash
    of their other columns, so the same one stays each time.  Copies are combined before
    the shuffle, so a text that fills a third of the table moves once per task.
    """
    others = [F.col(f"row.`{c.name}`") for c in docs.schema
              if c.name != "doc_id" and "map<" not in c.dataType.simpleString()]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.sha2(lower_ascii(F.col("text")), 256).alias("digest"))
    flagged = flag_repeats(rows, "digest", blocks)
    order = F.struct(F.col("row.doc_id"), F.xxhash64(*others))
    kept = flagged.filter("repeated").groupBy("digest").agg(F.max_by("row", order).alias("row"))
    return flagged.filter("not repeated").select("row.*").union(kept.select("row.*"))
