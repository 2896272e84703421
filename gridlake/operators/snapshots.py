"""Daily snapshots: the last good capture of each source and day, taken whole.

A day's table is the whole table of its winning capture: the good capture with the
greatest ``captured_at``, ties to the greatest ``capture_id``.  Arrival order does
not matter, and a ticker absent from the winner is absent from the day (this is a
per-table replacement, never a per-ticker upsert).

Choosing winners is a rank-1 filter over ``(source, snapshot_date)``.  Spark plans it
with a partial group limit before the shuffle, so each map task sends at most one
grid per day it saw; a source that holds a large share of the pages does not make
one task heavy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators import grids as G
from gridlake.operators.records import SNAPSHOT_COLUMNS, typed_rows

DAY = ("source", "snapshot_date")


def newest_first() -> list:
    return [F.col("captured_at").desc(), F.col("capture_id").desc()]


def day_winners(good_grids: DataFrame) -> DataFrame:
    """One grid per ``(source, snapshot_date)``: the last good capture of the day."""
    w = Window.partitionBy(*DAY).orderBy(*newest_first())
    return (good_grids.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def snapshot_table(grid_df: DataFrame) -> DataFrame:
    """The daily snapshot table: typed rows of each day's winning capture.

    Replayed captures need no removal: copies are identical, so the rank-1 filter
    keeps one of them.
    """
    slim = G.good(grid_df).select(*DAY, "capture_id", "captured_at", "headers", "rows",
                                  "string_headers")
    return typed_rows(day_winners(slim)).select(*SNAPSHOT_COLUMNS)


def day_summary(grid_df: DataFrame) -> DataFrame:
    """Per source and day: the winner, its capture time, good and all distinct captures.

    Works on the narrow capture keys only, with a single grouped aggregation.
    """
    keys = G.distinct_captures(
        grid_df.select("capture_id", *DAY, "captured_at", (F.col("error").isNull()).alias("ok")))
    best = F.max(F.when(F.col("ok"), F.struct("captured_at", "capture_id")))
    agg = keys.groupBy(*DAY).agg(
        best.alias("_best"),
        F.sum(F.col("ok").cast("long")).alias("good_captures"),
        F.count(F.lit(1)).alias("all_captures"),
    )
    return agg.filter(F.col("good_captures") > 0).select(
        *DAY,
        F.col("_best.capture_id").alias("winner_id"),
        F.col("_best.captured_at").alias("winner_captured_at"),
        "good_captures", "all_captures",
    )


def versioned(good_grids: DataFrame) -> DataFrame:
    """Distinct good grids numbered per day, 1, 2, ... in capture order.

    One shuffle on the day: replays share their rank and are dropped in the same
    partitioning, and ``is_latest`` marks the day's last version.
    """
    by_day = Window.partitionBy(*DAY).orderBy("captured_at", "capture_id")
    copies = Window.partitionBy(*DAY, "capture_id").orderBy("captured_at")
    whole_day = Window.partitionBy(*DAY)
    ranked = (good_grids
              .withColumn("version", F.dense_rank().over(by_day).cast("int"))
              .withColumn("_copy", F.row_number().over(copies))
              .filter(F.col("_copy") == 1).drop("_copy"))
    return ranked.withColumn("is_latest", F.col("version") == F.max("version").over(whole_day))


def snapshot_history(grid_df: DataFrame) -> DataFrame:
    """Typed rows of every distinct good capture with its day version number."""
    slim = G.good(grid_df).select(*DAY, "capture_id", "captured_at", "headers", "rows",
                                  "string_headers")
    v = versioned(slim)
    rows = typed_rows(v, keys=(*DAY, "capture_id", "captured_at", "version", "is_latest"))
    return rows.select(*SNAPSHOT_COLUMNS, "version", "is_latest")
