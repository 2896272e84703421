"""What the store held for each day at any past moment.

A table with two time axes: the day that a row belongs to, and the span of time over which the
store said so.  A day's table changes only when a page lands that was captured later than the
one held, so the landing times of these pages cut the day's past into versions.  A code whose
values stay equal over several versions takes one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators.periods import VALUES, join_runs
from gridlake.operators.records import typed_rows

DAY = ("source", "snapshot_date")


def held_versions(good_grids: DataFrame) -> DataFrame:
    """Every capture that ever stood for its day, numbered, with the time from and to which it did."""
    by_landing = Window.partitionBy(*DAY).orderBy("received_at")
    # Pages that land at the same moment arrive together.
    landed = good_grids.groupBy(*DAY, "received_at").agg(F.max(F.struct("captured_at", "capture_id")).alias("newest"))
    held = landed.withColumn("held", F.max("newest").over(by_landing))
    began = held.withColumn("before", F.lag("held").over(by_landing)).filter(
        F.col("before").isNull() | (F.col("before") != F.col("held")))
    return began.select(*DAY, "held.capture_id", F.row_number().over(by_landing).alias("version"),
                        F.col("received_at").alias("known_from"), F.lead("received_at").over(by_landing).alias("known_to"))


def snapshot_as_known(good_grids: DataFrame) -> DataFrame:
    """One row per day, code and span of time over which the store showed the same values.

    Rows with ``known_from <= t`` and ``known_to`` null or later than ``t`` are what the store
    held at ``t``.  A code's first row on a page stands for it.  ``good_grids`` is read twice,
    so it should be a stored table.
    """
    versions = held_versions(good_grids)
    grids = good_grids.select("capture_id", "headers", "rows", "string_headers").join(versions, "capture_id")
    keys = (*DAY, "capture_id", "version", "known_from", "known_to")
    shown = typed_rows(grids, keys).filter(F.col("code").isNotNull()).groupBy(*keys, "code").agg(
        F.min_by(F.struct(*VALUES), "row_pos").alias("held"))
    single = shown.select(
        *DAY, "code", "held", F.col("capture_id").alias("first_capture_id"), F.col("known_from").alias("valid_from"),
        F.col("known_to").alias("valid_to"), F.lit(1).alias("captures"), F.col("version").alias("first"),
        F.col("version").alias("last"))
    return join_runs(single, *DAY, "code").select(
        *DAY, "code", F.col("valid_from").alias("known_from"), F.col("valid_to").alias("known_to"), "held.*")
