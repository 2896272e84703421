"""Mixes of other indexes that come closest to an index.

Spark sums the products of every two indexes' weights over all tickers.  These sums, one per
pair of indexes, are all that the search for the best mix needs, so its cost doesn't depend
on the number of tickers.  The search runs per index, in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators.composition import code_rows
from gridlake.session import cut_lineage

# The squared distance found exceeds the least possible by at most this, or this share of it.
SQUARE_GAP, SQUARE_SHARE = 5e-9, 0.005


def best_mix(products: np.ndarray, own: np.ndarray, square: float) -> tuple[np.ndarray, float]:
    """Shares (none negative, sum 1) of the mix closest to an index, and its distance.

    ``products`` holds the products of the other indexes with each other, ``own`` those with
    the index itself, whose square is ``square``.  Each step moves share from the index that
    adds most to the distance to the one that lowers it most, as far as that helps.  The
    gradient bounds how much can still be gained, which tells when to stop.
    """
    shares = np.full(len(own), 1 / len(own))
    while True:
        gradient = products @ shares - own
        squared = max(square - 2 * own @ shares + shares @ products @ shares, 0.0)
        to = int(gradient.argmin())
        if 2 * (gradient @ shares - gradient[to]) <= max(SQUARE_GAP, SQUARE_SHARE * squared):
            return shares, float(np.sqrt(squared))
        away = int(np.where(shares > 0, gradient, -np.inf).argmax())
        bend = products[to, to] + products[away, away] - 2 * products[to, away]
        gain = gradient[away] - gradient[to]
        step = shares[away] if gain >= bend * shares[away] else gain / bend
        shares[to] += step
        shares[away] = 0.0 if step == shares[away] else shares[away] - step


def index_replication(current: DataFrame) -> DataFrame:
    """For each index in ``current`` (one table per source), the shares of its best mix.

    Weights are scaled to sum to 1.  Missing, negative and infinite ones count as 0, and an
    index without a positive weight is left out, as is a lone one.  ``distance`` is the root
    of the summed squared differences between the weights of index and mix.
    """
    weights = code_rows(current).filter((F.col("weight_pct") > 0) & (F.col("weight_pct") < float("inf")))
    totals = weights.groupBy("source").agg(F.sum("weight_pct").alias("total"))
    scaled = cut_lineage(weights.join(totals, "source").select(
        "source", "code", (F.col("weight_pct") / F.col("total")).alias("weight")))
    other = scaled.select(F.col("source").alias("component"), "code", F.col("weight").alias("other"))
    # One sum per pair of indexes that share a ticker: the driver's table is as long as the list of pages squared.
    sums = scaled.join(other, "code").groupBy("source", "component").agg(
        F.sum(F.col("weight") * F.col("other")).alias("product")).toPandas()
    names = sorted(set(sums["source"]))
    products = np.zeros((len(names), len(names)))
    products[np.searchsorted(names, sums["source"]), np.searchsorted(names, sums["component"])] = sums["product"]

    def search(batches):
        for batch in batches:
            for source in batch["source"] if len(names) > 1 else ():
                at = names.index(source)
                rest = np.delete(np.arange(len(names)), at)
                shares, distance = best_mix(products[np.ix_(rest, rest)], products[at, rest], products[at, at])
                yield pd.DataFrame({"source": source, "component": [names[i] for i in rest], "share": shares,
                                    "distance": distance})

    return scaled.select("source").distinct().mapInPandas(
        search, "source string, component string, share double, distance double")
