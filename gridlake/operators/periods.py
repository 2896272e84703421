"""Composition periods: each index row stored once with the time its pages showed it unchanged.

Good captures of a source are numbered in capture order.  A code's rows on consecutive
captures with equal values form a run.  Runs are first joined within a day, which leaves
about one row per code and day, and then across days, so no task orders all captures of a
source's code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators.ordered import utc_day
from gridlake.operators.records import typed_rows
from gridlake.session import small_side

VALUES = ("name", "share_type", "sector", "theoretical_qty", "weight_pct")


def numbered_captures(captures: DataFrame) -> DataFrame:
    """capture_id with its day, its number in the source's order, and the next capture's time.

    ``captures`` holds capture_id, source and captured_at; repeated rows count once.
    """
    dated = captures.distinct().withColumn("day", utc_day(F.col("captured_at")))
    days = dated.groupBy("source", "day").agg(F.count(F.lit(1)).alias("n"), F.min("captured_at").alias("first_at"))
    by_day = Window.partitionBy("source").orderBy("day")
    before = F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("source", "day", F.coalesce(before, F.lit(0)).alias("before"),
                       F.lead("first_at").over(by_day).alias("next_day_at"))
    order = Window.partitionBy("source", "day").orderBy("captured_at", "capture_id")
    placed = dated.select("*", F.row_number().over(order).alias("nth"),
                          F.lead("captured_at").over(order).alias("next_at"))
    return placed.join(small_side(days), ["source", "day"]).select(
        "capture_id", "day", (F.col("before") + F.col("nth")).alias("number"),
        F.coalesce("next_at", "next_day_at").alias("next_at"))


def join_runs(runs: DataFrame, *key: str) -> DataFrame:
    """Runs of one ``key`` that follow each other without a gap and with equal values, made one."""
    order = Window.partitionBy(*key).orderBy("first")
    before = F.lag(F.struct("last", "held")).over(order)
    follows = (before["last"] + 1 == F.col("first")) & before["held"].eqNullSafe(F.col("held"))
    marked = runs.withColumn("starts", F.when(follows, 0).otherwise(1))
    return marked.withColumn("run", F.sum("starts").over(order)).groupBy(*key, "run").agg(
        F.min_by("first_capture_id", "first").alias("first_capture_id"),
        F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "last").alias("valid_to"),
        F.sum("captures").alias("captures"), F.first("held").alias("held"),
        F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def composition_periods(good_grids: DataFrame) -> DataFrame:
    """One row per maximal run of good captures that show a code with the same values.

    ``valid_to`` is the time of the source's next good capture after the run, null when
    there is none.  A code's first row on a page stands for it; rows without a code are
    left out.  Replayed captures and arrival order change nothing.  ``good_grids`` is read
    twice, so it should be a stored table.
    """
    captures = numbered_captures(good_grids.select("capture_id", "source", "captured_at"))
    rows = typed_rows(good_grids.join(captures, "capture_id"),
                      ("source", "capture_id", "captured_at", "day", "number", "next_at"))
    shown = rows.filter(F.col("code").isNotNull()).groupBy(
        "capture_id", "source", "captured_at", "day", "number", "next_at", "code").agg(
        F.min_by(F.struct(*VALUES), "row_pos").alias("held"))
    single = shown.select(
        "source", "code", "day", "held", F.col("capture_id").alias("first_capture_id"),
        F.col("captured_at").alias("valid_from"), F.col("next_at").alias("valid_to"),
        F.lit(1).cast("long").alias("captures"), F.col("number").alias("first"), F.col("number").alias("last"))
    daily = join_runs(single, "source", "code", "day")
    return join_runs(daily, "source", "code").select(
        "source", "code", "first_capture_id", "valid_from", "valid_to", "captures", "held.*")
