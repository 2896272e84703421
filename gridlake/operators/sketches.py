"""Distinct tickers over any range of days, from stored daily sketches.

A sketch (HyperLogLog) of a day's tickers takes a few kilobytes, and sketches merge.  So a
count over months reads one small row per source and day, never the holdings again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def daily_sketches(snapshots: DataFrame) -> DataFrame:
    """One sketch of the tickers of every source and day that shows any."""
    return snapshots.filter(F.col("code").isNotNull()).groupBy("source", "snapshot_date").agg(
        F.hll_sketch_agg("code").alias("tickers"))


def distinct_tickers(sketches: DataFrame, *by: Column | str, first: date | None = None,
                     last: date | None = None) -> DataFrame:
    """About how many different tickers the days from ``first`` to ``last`` show, for each group ``by``."""
    day = F.col("snapshot_date")
    within = sketches if first is None else sketches.filter(day >= F.lit(first))
    within = within if last is None else within.filter(day <= F.lit(last))
    merged = within.groupBy(*by).agg(F.count(F.lit(1)).alias("tables"), F.hll_union_agg("tickers").alias("_all"))
    return merged.withColumn("approx_tickers", F.hll_sketch_estimate("_all")).drop("_all")
