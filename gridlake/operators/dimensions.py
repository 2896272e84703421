"""Ticker dimensions derived from the snapshot table: issuer groups and SCD2 history.

Issuer groups are the connected components of a graph whose nodes are tickers,
issuer roots and lower-cased issuer names; a ticker links to its root and to every
name it was listed under.

The slowly changing dimension keeps one row per version of a ticker's attributes.
It is built in one pass with a window per ticker (a ticker has one row per day, so
its window is bounded by the number of days).  ``merge_days`` brings it up to date from the
first changed day on, which gives the same table without reading earlier days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators.components import connected_components

# Node names in the issuer graph: a prefix keeps tickers, roots and names apart.
CODE, ROOT, NAME = "c:", "r:", "n:"


def issuer_root(code):
    """The ticker without its trailing class digits (``PETR4`` -> ``PETR``)."""
    return F.regexp_replace(code, r"[0-9]+$", "")


def issuer_groups(snapshots: DataFrame) -> DataFrame:
    """Tickers grouped into issuers: shared root, or listed under the same name anywhere.

    ``group_code`` is the smallest ticker of the group and ``group_size`` its tickers.
    """
    rows = snapshots.filter(F.col("code").isNotNull()).select("code", "name")
    code_node = F.concat(F.lit(CODE), F.col("code"))
    by_root = rows.select(code_node.alias("src"),
                          F.concat(F.lit(ROOT), issuer_root(F.col("code"))).alias("dst"))
    by_name = rows.filter(F.col("name").isNotNull()).select(
        code_node.alias("src"), F.concat(F.lit(NAME), F.lower(F.col("name"))).alias("dst"))
    labels = connected_components(by_root.union(by_name).distinct())
    codes = (labels.filter(F.col("node").startswith(CODE))
             .select(F.expr(f"substring(node, {len(CODE) + 1})").alias("code"), "label"))
    groups = codes.groupBy("label").agg(F.min("code").alias("group_code"),
                                        F.count(F.lit(1)).alias("group_size"))
    return codes.join(groups, "label").select("code", "group_code", "group_size")


def daily_attributes(snapshots: DataFrame) -> DataFrame:
    """Per (code, snapshot_date) the smallest (name, share_type) pair among its rows."""
    pair = F.min(F.struct("name", "share_type"))
    return (snapshots.filter(F.col("code").isNotNull())
            .groupBy("code", "snapshot_date").agg(pair.alias("_a"))
            .select("code", "snapshot_date", F.col("_a.name").alias("name"),
                    F.col("_a.share_type").alias("share_type")))


def ticker_dimension_scd2(snapshots: DataFrame) -> DataFrame:
    """Type-2 dimension of tickers: a version per run of unchanged (name, share_type)."""
    return versions(daily_attributes(snapshots))


def versions(days: DataFrame) -> DataFrame:
    """The versions that ``days`` (code, snapshot_date, name, share_type) imply."""
    by_date = Window.partitionBy("code").orderBy("snapshot_date")
    prev = F.lag(F.struct("name", "share_type")).over(by_date)
    starts = (days.withColumn("_prev", prev)
              .filter(F.col("_prev").isNull()
                      | ~F.col("_prev").eqNullSafe(F.struct("name", "share_type"))))
    nxt = F.lead("snapshot_date").over(by_date)
    return starts.withColumn("_next", nxt).select(
        "code", F.col("snapshot_date").alias("valid_from"),
        F.date_sub(F.col("_next"), 1).alias("valid_to"),
        "name", "share_type", F.col("_next").isNull().alias("is_current"))


def merge_days(dimension: DataFrame, snapshots: DataFrame, since: date) -> DataFrame:
    """The dimension after the snapshot table changed on ``since`` and perhaps on later days.

    Versions that start before ``since`` stand; a version's start says all about the days up
    to the next one.  What follows is built anew from the days since, so a late or refreshed
    day ends in the same table as a build from all days.
    """
    earlier = dimension.filter(F.col("valid_from") < F.lit(since)).select(
        "code", F.col("valid_from").alias("snapshot_date"), "name", "share_type")
    return versions(earlier.unionByName(daily_attributes(snapshots.filter(F.col("snapshot_date") >= F.lit(since)))))
