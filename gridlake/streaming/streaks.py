"""Failure streaks kept in a stored table and repaired only where a batch touches them.

A streak lies between two good captures, so a new capture can only change what lies between
the last good capture of an earlier day and the first one of a later day.  A small table with
the first and last good capture of every source and day gives these limits.  Only the status
rows between them are read again.

The streaks are a log: a batch appends those it changed, and a row without failures for one
that is gone.  The newest row of each streak counts.  Streaks that a batch doesn't touch are
never written again, and a batch that runs twice replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.operators import captures as C
from gridlake.plans import ingest as I
from gridlake.plans import store
from gridlake.session import cut_lineage, small_side

DAY = store.DAY
CAPTURE = T.StructType([T.StructField("captured_at", T.TimestampType()), T.StructField("capture_id", T.LongType())])

DAY_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("first_good", CAPTURE), T.StructField("last_good", CAPTURE),
    T.StructField("snapshot_date", T.DateType()),
])

STREAKS = ("source", "first_capture_id", "last_capture_id", "failures", "started_at", "ended_at")
LOG_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("first_capture_id", T.LongType()),
    T.StructField("last_capture_id", T.LongType()), T.StructField("failures", T.LongType()),
    T.StructField("started_at", T.TimestampType()), T.StructField("ended_at", T.TimestampType()),
    T.StructField("batch", T.LongType()),
])


def refresh_days(spark: SparkSession, status: DataFrame, path: str, days: DataFrame) -> None:
    """Find the first and last good capture of each source on the touched ``days`` again."""
    good = F.when(F.col("status_code") == 200, F.struct("captured_at", "capture_id"))
    limits = store.on_days(status, days).groupBy(*DAY).agg(
        F.min(good).alias("first_good"), F.max(good).alias("last_good"))
    store.replace_partitions(limits.select(*DAY_SCHEMA.names), path, ("snapshot_date",))


def touched_ranges(days: DataFrame, touched: DataFrame) -> DataFrame:
    """For every touched source and day, the good captures around it and their days.

    ``low`` and ``high`` are null where no good capture lies before or after.
    """
    by_day = Window.partitionBy("source").orderBy("snapshot_date")
    before, after = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(1, Window.unboundedFollowing)
    whole = Window.partitionBy("source")
    good = F.col("last_good").isNotNull()
    placed = days.select(
        *DAY, F.max("last_good").over(before).alias("low"), F.min("first_good").over(after).alias("high"),
        F.coalesce(F.max(F.when(good, F.col("snapshot_date"))).over(before), F.min("snapshot_date").over(whole)).alias("low_day"),
        F.coalesce(F.min(F.when(good, F.col("snapshot_date"))).over(after), F.max("snapshot_date").over(whole)).alias("high_day"))
    return placed.join(touched, list(DAY), "left_semi")


def within(rows: DataFrame, ranges: DataFrame, captured_at: str, capture_id: str) -> DataFrame:
    """The ``rows`` of captures in any of ``ranges``, ends included."""
    at = F.struct(F.col(captured_at).alias("captured_at"), F.col(capture_id).alias("capture_id"))
    limits = small_side(ranges.select(F.col("source").alias("_source"), "low", "high").distinct())
    inside = ((F.col("source") == F.col("_source")) & (F.col("low").isNull() | (at >= F.col("low")))
              & (F.col("high").isNull() | (at <= F.col("high"))))
    return rows.join(limits, inside, "left_semi")


def current(log: DataFrame) -> DataFrame:
    """The streaks that a log now holds."""
    newest = log.groupBy("source", "first_capture_id").agg(F.max_by(F.struct(*STREAKS[2:]), "batch").alias("_now"))
    return newest.select("source", "first_capture_id", "_now.*").filter(F.col("failures") > 0)


def repair_streaks(spark: SparkSession, st: I.Store, touched: DataFrame, batch: int) -> None:
    """Bring the streaks up to date with the captures of one ``batch``.

    ``touched`` holds source and snapshot_date of its captures, which the status table of
    ``st`` already includes.
    """
    touched = small_side(cut_lineage(touched.select(*DAY).distinct()))
    status = store.read_or_empty(spark, st.status, I.STATUS_SCHEMA)
    refresh_days(spark, status, f"{st.root}/good_days", touched)
    ranges = cut_lineage(touched_ranges(store.read_or_empty(spark, f"{st.root}/good_days", DAY_SCHEMA), touched))
    spans = ranges.select(F.explode(F.sequence("low_day", "high_day")).alias("snapshot_date"))
    outcomes = within(store.on_days(status, spans), ranges, "captured_at", "capture_id").select(
        "capture_id", "source", "captured_at", (F.col("status_code") != 200).alias("failed"))
    found = cut_lineage(C.failure_streaks(outcomes)).select(*STREAKS)

    log = store.read_or_empty(spark, f"{st.root}/streak_log", LOG_SCHEMA).filter(F.col("batch") < batch)
    held = cut_lineage(within(current(log), ranges, "started_at", "first_capture_id")).select(*STREAKS)
    gone = held.join(found, ["source", "first_capture_id"], "left_anti").withColumn("failures", F.lit(0).cast("long"))
    changes = found.exceptAll(held).unionByName(gone).withColumn("batch", F.lit(batch).cast("long"))
    store.replace_partitions(changes.select(*LOG_SCHEMA.names), f"{st.root}/streak_log", ("batch",))


def read_repaired_streaks(spark: SparkSession, st: I.Store) -> DataFrame:
    return current(store.read_or_empty(spark, f"{st.root}/streak_log", LOG_SCHEMA)).select(*STREAKS)
