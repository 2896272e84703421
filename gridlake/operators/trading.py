"""The exchange's trading days, told from when its pages changed, and the table of each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators import grids as G
from gridlake.operators.records import RECORD_NAMES, typed_rows
from gridlake.session import cut_lineage, small_side

DAY = ("source", "snapshot_date")


def daily_contents(grid_df: DataFrame) -> DataFrame:
    """The first and last table that a source showed on each day, and whether they changed.

    Tables are compared by digest.  ``first_id`` and ``last_id`` name their captures.
    """
    content = F.sha2(F.to_json(F.struct("headers", "rows")), 256)
    shown = G.good(grid_df).select(*DAY, F.struct("captured_at", "capture_id").alias("at"), content.alias("content"))
    return shown.groupBy(*DAY).agg(F.min_by("content", "at").alias("first"), F.max_by("content", "at").alias("last"),
                                   F.min("at").capture_id.alias("first_id"), F.max("at").capture_id.alias("last_id"),
                                   (F.min("content") != F.max("content")).alias("changed"))


def on_every_date(days: DataFrame) -> DataFrame:
    """``days`` with a row for every source and date; columns of days without a page are null.

    A source then has as many rows as the calendar has dates.
    """
    first, last = days.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    dates = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("snapshot_date")
    return days.select("source").distinct().select("source", dates).join(days, list(DAY), "left")


def trading_calendar(grid_df: DataFrame) -> DataFrame:
    """One row per calendar date: how many sources speak for and against a trading day.

    A source whose table changed during the date speaks for it.  One that shows the same
    table before and after the date speaks against it.  ``is_trading_day`` is null in a tie.
    """
    return calendar_of(cut_lineage(daily_contents(grid_df)))


def calendar_of(days: DataFrame) -> DataFrame:
    """The trading calendar told from the result of :func:`daily_contents`."""
    every = on_every_date(days)
    by_date = Window.partitionBy("source").orderBy("snapshot_date")
    before = F.last("last", ignorenulls=True).over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("first", ignorenulls=True).over(by_date.rowsBetween(1, Window.unboundedFollowing))
    told = every.select("snapshot_date", F.coalesce("changed", F.lit(False)).alias("changed"),
                        F.coalesce(before == after, F.lit(False)).alias("same"))
    counts = told.groupBy(F.col("snapshot_date").alias("calendar_date")).agg(
        F.count_if("changed").alias("changed"), F.count_if(F.col("same") & ~F.col("changed")).alias("unchanged"))
    return counts.withColumn("is_trading_day", F.when(F.col("changed") != F.col("unchanged"),
                                                      F.col("changed") > F.col("unchanged")))


def chosen_captures(days: DataFrame) -> DataFrame:
    """The capture whose table belongs to each source and trading day, where one can be told.

    A table appears on the evening of its day or later, and stays until the next one.  The
    last capture up to a trading day's end shows the day's table if the next capture still
    does, or if the table changed during the day.  Otherwise the table came up later: the next
    capture shows it if it comes before the next trading day, or on that day before a change.
    """
    calendar = calendar_of(days)
    later = Window.orderBy("calendar_date").rowsBetween(1, Window.unboundedFollowing)
    # One row per calendar date, so the window stays short.
    open_days = calendar.select("calendar_date", "is_trading_day", F.coalesce(
        F.min(F.when(F.coalesce("is_trading_day", F.lit(True)), F.col("calendar_date"))).over(later),
        F.date_add(F.max("calendar_date").over(Window.orderBy("calendar_date").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)), 1)).alias("next_open")).filter("is_trading_day")

    def page(content: str, capture: str) -> Column:
        return F.when(F.col(capture).isNotNull(), F.struct(
            F.col("snapshot_date").alias("date"), F.col(content).alias("content"),
            F.col(capture).alias("capture_id"), "changed"))

    by_date = Window.partitionBy("source").orderBy("snapshot_date")
    around = on_every_date(days).select(
        "source", F.col("snapshot_date").alias("trading_date"),
        F.last(page("last", "last_id"), ignorenulls=True).over(
            by_date.rowsBetween(Window.unboundedPreceding, 0)).alias("a"),
        F.first(page("first", "first_id"), ignorenulls=True).over(
            by_date.rowsBetween(1, Window.unboundedFollowing)).alias("b"))
    dated = around.join(small_side(open_days), F.col("trading_date") == F.col("calendar_date"))
    own = (F.col("a.content") == F.col("b.content")) | ((F.col("a.date") == F.col("trading_date")) & F.col("a.changed"))
    late = (F.col("b.date") < F.col("next_open")) | ((F.col("b.date") == F.col("next_open")) & F.col("b.changed"))
    return dated.select("source", "trading_date", F.when(own, F.col("a.capture_id")).when(
        late, F.col("b.capture_id")).alias("capture_id")).filter("capture_id is not null")


def trading_day_history(grid_df: DataFrame) -> DataFrame:
    """Typed rows of the table that belongs to each source and trading day.

    Pages show a day's table late and repeat it on closed days; here each table stands once,
    under its own day.  Days whose table was never shown for certain have no rows.
    """
    slim = G.good(grid_df).select("capture_id", *DAY, "captured_at", "headers", "rows", "string_headers", "error")
    pages = cut_lineage(G.distinct_captures(slim))
    chosen = cut_lineage(chosen_captures(cut_lineage(daily_contents(pages))))
    tables = pages.drop("source").join(small_side(chosen), "capture_id")
    return typed_rows(tables, keys=("source", "trading_date", "capture_id")).select(
        "source", "trading_date", "capture_id", "row_pos", *RECORD_NAMES)
