"""Weights that pages failed to print, estimated from an earlier day.

A cell without a number is stored as 0, which looks like a crash of the ticker.  Had no price
moved since an earlier day, a ticker's weight would follow its share count alone; the day's
other tickers tell how the index as a whole was scaled since then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.numbers import is_fallback
from gridlake.operators import grids as G
from gridlake.operators.composition import DAY, code_rows
from gridlake.operators.records import RECORD_COLUMNS, SNAPSHOT_COLUMNS, last_position, typed_rows
from gridlake.operators.snapshots import day_winners
from gridlake.session import small_side

WEIGHT_HEADER = {name: header for name, header, _ in RECORD_COLUMNS}["weight_pct"]


def usable(*columns: str) -> Column:
    """Whether all ``columns`` are positive and finite."""
    found = F.lit(True)
    for c in columns:
        found &= F.coalesce((F.col(c) > 0) & (F.col(c) < float("inf")), F.lit(False))
    return found


def marked_snapshots(grid_df: DataFrame) -> DataFrame:
    """The daily snapshot table plus ``weight_lost``: the weight is 0 as its cell holds no number."""
    slim = G.good(grid_df).select(*DAY, "capture_id", "captured_at", "headers", "rows", "string_headers")
    at = last_position(F.col("headers"), WEIGHT_HEADER)
    # Positions of the rows, few if any, so that no cell text has to follow the typed rows.
    lost = F.array_compact(F.transform("rows", lambda cells, i: F.when(is_fallback(F.get(cells, at)), i)))
    rows = typed_rows(day_winners(slim).withColumn("lost", lost),
                      keys=(*DAY, "capture_id", "captured_at", "lost"))
    return rows.select(*SNAPSHOT_COLUMNS, (F.array_contains("lost", F.col("row_pos")) & F.coalesce(
        F.col("weight_pct") == 0, F.lit(False))).alias("weight_lost"))


def restore_lost_weights(marked: DataFrame) -> DataFrame:
    """One row per source, day and code whose weight was lost, with an estimate of it.

    ``marked`` is a stored result of :func:`marked_snapshots`.  ``base_date`` is the latest
    earlier day that shows the code's weight and share count.  The estimate is null without
    one, and where the code's own share count of the day is unknown.
    """
    codes = code_rows(marked).select(*DAY, "code", "row_pos", "weight_lost", F.col("weight_pct").alias("w"),
                                     F.col("theoretical_qty").alias("q"))
    before = Window.partitionBy("source", "code").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    shown = F.when(usable("w", "q"), F.struct(F.col("snapshot_date").alias("base_date"), F.col("w").alias("w0"),
                                              F.col("q").alias("q0")))
    lost = codes.withColumn("base", F.last(shown, ignorenulls=True).over(before)).filter("weight_lost").select(
        *DAY, "code", "row_pos", "q", "base.*")

    # How the index was scaled since each base date, from the codes that both days show.
    known = codes.filter(usable("w", "q")).select(*DAY, "code", "w", "q")
    spans = lost.select(*DAY, "base_date").filter("base_date is not null").distinct()
    then = known.select("source", F.col("snapshot_date").alias("base_date"), "code", F.col("w").alias("w0"),
                        F.col("q").alias("q0"))
    scales = known.join(small_side(spans), list(DAY)).join(then, ["source", "base_date", "code"]).groupBy(
        *DAY, "base_date").agg((F.sum("w") / F.sum(F.col("q") * F.col("w0") / F.col("q0"))).alias("scale"))
    estimate = F.when(usable("q"), F.col("q") * F.col("w0") / F.col("q0") * F.col("scale"))
    return lost.join(small_side(scales), [*DAY, "base_date"], "left").select(
        *DAY, "code", "row_pos", "base_date", estimate.alias("restored_weight"))


def with_restored(marked: DataFrame, restored: DataFrame) -> DataFrame:
    """The snapshot table with the estimates filled in; ``weight_restored`` marks them."""
    filled = marked.join(small_side(restored.select(*DAY, "row_pos", "restored_weight")), [*DAY, "row_pos"], "left")
    return filled.withColumns({"weight_pct": F.coalesce("restored_weight", "weight_pct"),
                               "weight_restored": F.col("restored_weight").isNotNull()}).select(
        *SNAPSHOT_COLUMNS, "weight_restored")
