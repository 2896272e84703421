"""Prefix trie of conversations: which openings are shared, and how much that can save.

A node stands for a distinct sequence of first turns; a conversation is a member of every node
it starts with.  In sorted order, a node's members lie side by side, and two neighbours share
as many turns as their longest common prefix (LCP).  So a node's members reach as far as the
LCPs are at least its depth.  A sparse table answers the least LCP of any stretch at once, and
each node searches its left and right end by halving steps, independently of all others.

Copies count as one sequence with a weight, and the sorted sequences are dealt into blocks of
bounded size.  What a node sums over its members adds up over blocks, so only the nodes that
cross the edge of a block, a few per block, are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.text import plain, split_words
from gridlake.session import small_side, stored

# Distinct conversations that are searched together.
BLOCK = 20_000
SPACES = r"[\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODES = ("path string, parent_path string, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def sparse_minimum(values: np.ndarray) -> list[np.ndarray]:
    """Row ``k`` holds the least of every 2^k ``values`` in a row."""
    table = [values]
    while 2 ** len(table) <= len(values):
        half = 2 ** (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def least(table: list[np.ndarray], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least value of each stretch from ``low`` up to, not including, ``high``."""
    found, steps = np.empty(len(low), np.int64), np.frexp(high - low)[1] - 1
    for k in np.unique(steps):
        at = steps == k
        found[at] = np.minimum(table[k][low[at]], table[k][high[at] - 2 ** k])
    return found


def extents(table: list[np.ndarray], member: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sequences that share the first ``depth`` turns of ``member`` begin and end.

    ``table`` is the sparse table of the LCPs of neighbours: place i is for i and i + 1.
    """
    low, high = member.copy(), member.copy()
    for k in reversed(range(len(table))):
        row, step = table[k], 2 ** k
        at = np.flatnonzero(low >= step)
        low[at[row[low[at] - step] >= depth[at]]] -= step
        at = np.flatnonzero(high < len(row))
        high[at[row[high[at]] >= depth[at]]] += step
    return low, high + 1


def paths(keys: list[str]) -> np.ndarray:
    """The name of every prefix of a sequence, from the empty one on."""
    digest, names = hashlib.md5(usedforsecurity=False), []
    for key in ["", *keys]:
        digest.update(key.encode())
        names.append(f"{len(names)}:{digest.hexdigest()}")
    return np.array(names, object)


def block_nodes(block: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one block of sequences, or their part in it.

    ``before`` and ``after`` are the LCPs of the block's ends with the neighbouring blocks.  A
    node that goes on there has its name in ``path``, and so has a parent in ``parent_path``.
    """
    keys = [list(x) for x in block["keys"]]
    order = sorted(range(len(keys)), key=keys.__getitem__)
    keys, block = [keys[i] for i in order], block.iloc[order]
    n, length = len(keys), np.array([len(x) for x in keys])
    lcp = np.array([block["before"].iloc[0], *(
        next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        for a, b in zip(keys, keys[1:], strict=False)), block["after"].iloc[0]], np.int64)
    table = sparse_minimum(lcp[1:-1]) if n > 1 else []

    # Words of every prefix of every sequence, end to end.
    words = np.array([w for x in block["words"] for w in accumulate(x, initial=0)], np.int64)
    at = np.cumsum(length + 1) - length - 1
    total, copies = words[at + length], block["copies"].to_numpy()

    def sums(values: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(values))

    members, spoken = sums(copies), sums(copies * total)
    added, leaves = sums(total - words[at + np.maximum(lcp[:-1], 0)]), sums(lcp[1:] < length)
    branches = np.sort(lcp[:-1] * (n + 1) + np.arange(n))
    smallest = sparse_minimum(block["conv_id"].to_numpy())

    # Every sequence proposes the prefixes that it doesn't share with the one before it.
    known = lcp[:-1] + 1
    known[0] = 0
    counts = length + 1 - known
    member = np.repeat(np.arange(n), counts)
    depth = np.arange(len(member)) - np.repeat(np.cumsum(counts) - counts - known, counts)

    def cut_off(low: np.ndarray, high: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (low == 0) & (depth <= lcp[0]), (high == n) & (depth <= lcp[n])

    edges = paths(keys[0]), paths(keys[-1])

    def names(low: np.ndarray, high: np.ndarray, depth: np.ndarray) -> np.ndarray:
        found = np.full(len(depth), None, object)
        for cut, path in zip(cut_off(low, high, depth), edges, strict=True):
            found[cut] = path[depth[cut]]
        return found

    low, high = extents(table, member, depth)
    begun = cut_off(low, high, depth)[0]
    above = np.maximum(depth - 1, 0)
    base, n_convs = words[at[low] + above], members[high] - members[low]
    own = total[low] - words[at[low] + np.maximum(lcp[low], above)]
    up_low, up_high = extents(table, member, above)
    parent_path, parent = names(up_low, up_high, above), least(smallest, up_low, up_high).astype(object)
    parent_path[depth == 0] = parent[depth == 0] = None
    children = (np.searchsorted(branches, depth * (n + 1) + high) - np.searchsorted(branches, depth * (n + 1) + low + 1)
                + np.where(begun, lcp[low] == depth, length[low] > depth))
    ends = np.where(~begun & (length[low] == depth), block["ends"].to_numpy()[low], None)
    return pd.DataFrame({
        "path": names(low, high, depth), "parent_path": parent_path, "conv_id": least(smallest, low, high),
        "depth": depth, "parent_conv_id": pd.array(parent, "Int64"), "n_convs": n_convs, "n_children": children,
        "n_leaves": leaves[high] - leaves[low],
        "saved_tokens": spoken[high] - spoken[low] - n_convs * base - (added[high] - added[low + 1]) - own,
        "ends_sha256": ends})


def end_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each sequence's conv_ids, comma-joined, from rows sorted by both.

    The ids run through the digest one by one, so any number of copies takes no memory.
    """
    def row(whole: str, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"whole": [whole], "ends": [digest.hexdigest()]})

    current, digest = None, None
    for batch in batches:
        for whole, conv_id in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if whole != current:
                if digest:
                    yield row(current, digest)
                current, digest = whole, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
    if digest:
        yield row(current, digest)


def sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each distinct conversation: keys and words of its turns, its copies, and their ids."""
    role, text = plain(F.col("role")), plain(F.col("text"))
    row = turns.select("conv_id", F.struct(
        "turn", F.md5(F.concat_ws(":", F.length(role), role, text)).alias("key"),
        F.size(split_words(text, SPACES)).alias("words")).alias("turn"))
    listed = row.unionByName(conversations.select("conv_id"), allowMissingColumns=True).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))
    keyed = stored(listed.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turns.key").alias("keys"), F.col("turns.words").alias("words"))
        .withColumn("whole", F.md5(F.array_join("keys", ""))), "conversations")
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = keyed.select("whole", "conv_id").repartition(tasks, "whole").sortWithinPartitions("whole", "conv_id")
    distinct = keyed.groupBy("whole").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    # The smallest id of each group of copies stands for its turns.
    return (keyed.join(distinct, ["whole", "conv_id"])
            .join(ends.mapInArrow(end_digests, "whole string, ends string"), "whole").drop("whole"))


def shared_turns(left: Column, right: Column) -> Column:
    """How many first keys two different sequences have in common; -1 if one is missing."""
    same = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.coalesce(F.array_position(same, F.lit(False)) - 1, F.lit(-1)).cast("long")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    Returns conv_id (the smallest member), depth (turns), parent_conv_id (null at the root),
    n_convs (members), n_children, n_leaves (childless nodes in its subtree, itself included),
    saved_tokens (words that its subtree needn't repeat when every node is kept once) and
    ends_sha256 (of the sorted conv_ids that end at the node).

    ``conversations`` (conv_id) may name further ones without turns: they end at the root.
    Turns go by ``turn``, null first, equal ones in a fixed order.  Null roles and texts count
    as empty; repeated rows are turns of their own; rows without conv_id are left out.  An
    empty table gives an empty result.  Other columns are ignored.  A conversation must fit
    in a task as 40 bytes a turn, whatever its texts' length.
    """
    named = turns if conversations is None else conversations
    distinct = stored(sequences(turns, named.select("conv_id").distinct()), "sequences")
    blocks = stored(distinct.repartitionByRange(distinct.count() // BLOCK + 1, "keys")
                    .withColumn("block", F.spark_partition_id()), "blocks")
    # One row per block.
    order = Window.orderBy("block")
    edges = blocks.groupBy("block").agg(F.min("keys").alias("first"), F.max("keys").alias("last")).select(
        "block", shared_turns(F.lag("last").over(order), F.col("first")).alias("before"),
        shared_turns(F.col("last"), F.lead("first").over(order)).alias("after"))
    nodes = stored(blocks.join(small_side(edges), "block").groupBy("block").applyInPandas(block_nodes, NODES), "nodes")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joined = stored(nodes.filter(F.col("path").isNotNull()).groupBy("path", "parent_path", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), *sums,
        F.max("ends_sha256").alias("ends_sha256")), "edge-nodes")
    parents = joined.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("found"))
    every = nodes.filter(F.col("path").isNull()).unionByName(joined).join(small_side(parents), "parent_path", "left")
    return every.select(
        "conv_id", "depth", F.coalesce("found", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
