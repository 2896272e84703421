"""Connected components of a graph too large for one machine.

Every round replaces the edges by shorter ones: first each node links its larger
neighbours to the smallest node it knows, then its smaller ones (alternating large-star
and small-star steps).  The graph ends as stars around each component's smallest node.
Both steps need only a grouped minimum, which Spark combines before the shuffle, and a
join that adaptive execution can split, so a node with very many neighbours does not
load one task.  Edges are written to the shared folder between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of an undirected graph of edges ``src, dst``.

    Returns ``node, label``, the label being the component's smallest node.  Edges
    with a null end are ignored; a node that only links to itself is its own component.
    """
    edges = edges.select("src", "dst").dropna()
    down = stored(edges.select(F.greatest("src", "dst").alias("src"),
                               F.least("src", "dst").alias("dst")).distinct(), "edges")
    links = down.filter("src <> dst")
    before = fingerprint(links)
    while before[0]:
        links = stored(small_star(large_star(links)), "edges")
        after = fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select("dst").union(down.filter("src = dst").select("dst")).distinct()
    alone = roots.join(links.select("src"), F.col("dst") == F.col("src"), "left_anti")
    return links.select(F.col("src").alias("node"), F.col("dst").alias("label")).union(
        alone.select("dst", "dst"))


def fingerprint(links: DataFrame) -> tuple:
    """Edge count and an order-free hash sum: equal for equal sets of edges."""
    total = F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())


def large_star(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the smallest node among itself and its neighbours."""
    both = links.select("src", "dst").union(links.select("dst", "src"))
    least = both.groupBy("src").agg(F.min("dst").alias("low")).select(
        F.col("src").alias("node"), F.least("src", "low").alias("low"))
    return (both.filter("dst > src").join(least, F.col("src") == F.col("node"))
            .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())


def small_star(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest of them."""
    least = links.groupBy("src").agg(F.min("dst").alias("low")).withColumnRenamed("src", "node")
    moved = (links.join(least, F.col("src") == F.col("node")).filter("dst <> low")
             .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
    return moved.union(least.select("node", "low")).distinct()
