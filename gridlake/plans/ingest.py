"""The ingest job: captured pages in, daily snapshot tables out.

One batch (the whole captures table, or one streaming micro-batch) runs:

1. Extract, trim and check every page once (narrow), deduplicate replays on the
   grid, and cut the lineage with a checkpoint in the shared folder, so the page
   text is read once and a lost executor does not re-read it.
2. Append the batch's good grids to the history; ids already there are skipped.
3. For each day the batch touched, choose the winner from the whole history of
   that day, so a late page older than the stored winner changes nothing and a
   newer one replaces the day whole.
4. Type the winners and overwrite only those days of the snapshot table.
5. Append one status row per capture and quarantine the rejected ones.

A failed capture adds nothing to the history and never touches a stored day.  All
steps are idempotent, so a re-run batch (after a failure or a restart) leaves the
store as one run would.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.operators import grids as G
from gridlake.operators.captures import ingest_status
from gridlake.operators.records import SNAPSHOT_COLUMNS, typed_rows
from gridlake.operators.snapshots import DAY, day_winners, versioned
from gridlake.plans import store
from gridlake.session import cut_lineage, small_side

STATUS_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("output_key", T.StringType()),
    T.StructField("rows_seen", T.IntegerType()),
    T.StructField("rows_kept", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
])


@dataclass
class Store:
    """Folders of one snapshot store under ``root``."""

    root: str
    snapshots: str = field(init=False)
    history: str = field(init=False)
    status: str = field(init=False)
    quarantine: str = field(init=False)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self.snapshots = f"{self.root}/snapshots"
        self.history = f"{self.root}/history"
        self.status = f"{self.root}/status"
        self.quarantine = f"{self.root}/quarantine"


@dataclass
class BatchReport:
    """What one batch did: capture counts, row totals, the days it replaced, and the keys
    (capture_id, source, captured_at, snapshot_date) of its captures."""

    captures: int = 0
    good: int = 0
    rows_seen: int = 0
    rows_kept: int = 0
    days_replaced: int = 0
    touched: DataFrame | None = None


def history_grids(spark: SparkSession, st: Store, days: DataFrame | None = None) -> DataFrame:
    """Good grids from the history, optionally only those of the given days."""
    hist = store.read_history(spark, st.history)
    if days is not None:
        days = small_side(days.select(*DAY).distinct())
        hist = store.on_days(hist, days).join(days, list(DAY), "left_semi")
    return hist


def rebuild_days(spark: SparkSession, st: Store, days: DataFrame) -> int:
    """Re-choose the winners of ``days`` from the history and overwrite those days.

    ``days`` holds ``(source, snapshot_date)`` pairs; a pair without history has no
    winner and leaves its stored day as it was.  Returns the number of days written.
    """
    grids = history_grids(spark, st, days)
    # Winners are chosen by their keys, so that no grid of another capture is moved or sorted.
    last = day_winners(grids.select(*DAY, "capture_id", "captured_at")).select(*DAY, "capture_id")
    winners = cut_lineage(grids.join(small_side(last), [*DAY, "capture_id"], "left_semi"))
    n = winners.count()
    if n:
        store.overwrite_days(typed_rows(winners).select(*SNAPSHOT_COLUMNS), st.snapshots)
    return n


def ingest_batch(captures: DataFrame, page_sources: DataFrame, st: Store) -> BatchReport:
    """Ingest one batch of captures into the store (see the module description)."""
    spark = captures.sparkSession
    staged = cut_lineage(G.distinct_captures(G.grids(captures, page_sources)))
    metrics = staged.agg(
        F.count(F.lit(1)).alias("captures"),
        F.sum(F.col("error").isNull().cast("long")).alias("good"),
        F.sum("rows_seen").alias("rows_seen"),
        F.sum("rows_kept").alias("rows_kept"),
    ).first().asDict()

    good = G.good(staged)
    store.append_new(spark, good, st.history, store.HISTORY_SCHEMA)
    days = good.select(*DAY).distinct()
    replaced = rebuild_days(spark, st, days)

    status = ingest_status(staged)
    store.append_new(spark, status, st.status, STATUS_SCHEMA)
    rejected = staged.filter(F.col("error").isNotNull())
    store.append_new(spark, rejected, st.quarantine, QUARANTINE_SCHEMA)
    return BatchReport(
        captures=int(metrics.get("captures") or 0), good=int(metrics.get("good") or 0),
        rows_seen=int(metrics.get("rows_seen") or 0), rows_kept=int(metrics.get("rows_kept") or 0),
        days_replaced=replaced,
        touched=staged.select("capture_id", "source", "captured_at", "snapshot_date"),
    )


def read_status(spark: SparkSession, st: Store) -> DataFrame:
    """The status table, with ``is_winner`` true for the capture that each day now holds.

    A later batch can replace a day's winner, so the flag is never stored.
    """
    status = store.read_or_empty(spark, st.status, STATUS_SCHEMA)
    winners = store.read_snapshots(spark, st.snapshots).select(*DAY, "capture_id").distinct()
    flagged = status.join(winners.withColumn("won", F.lit(True)), [*DAY, "capture_id"], "left")
    return flagged.select(
        "capture_id", *DAY, "status_code", "status", "error_code", "output_key", "rows_seen",
        "rows_kept", F.coalesce("won", F.lit(False)).alias("is_winner"), "body")


def ingest(captures: DataFrame, page_sources: DataFrame, root: str) -> Store:
    """Run the batch ingest of ``captures`` into the store at ``root``."""
    st = Store(root)
    ingest_batch(captures, page_sources, st)
    return st


def backfill(spark: SparkSession, st: Store, first_day: str, last_day: str) -> int:
    """Rebuild the snapshot days from ``first_day`` to ``last_day`` from the history.

    Pages are not fetched or parsed again; days outside the range, and days in it
    without any good capture, stay as they are.  Returns the number of days written.
    """
    hist = store.read_history(spark, st.history)
    days = (hist.filter(F.col("snapshot_date").between(F.lit(first_day).cast("date"),
                                                       F.lit(last_day).cast("date")))
            .select(*DAY).distinct())
    return rebuild_days(spark, st, days)


def source_report(spark: SparkSession, st: Store, captures: DataFrame) -> DataFrame:
    """Per source of ``captures``, what the store holds of them: one row for each source.

    The table rows come from the status table and the stored days from the snapshots, so
    no page is parsed again.
    """
    delivered = captures.groupBy("source").agg(F.count(F.lit(1)).alias("deliveries"))
    outcomes = store.read_or_empty(spark, st.status, STATUS_SCHEMA).groupBy("source").agg(
        F.count(F.lit(1)).alias("captures"), F.count_if(F.col("status_code") != 200).alias("rejected"),
        F.sum("rows_seen").alias("rows_seen"), F.sum("rows_kept").alias("rows_kept"))
    days = store.read_snapshots(spark, st.snapshots).groupBy(*DAY).count().groupBy("source").agg(
        F.count(F.lit(1)).alias("days_stored"), F.sum("count").alias("rows_stored"))
    joined = delivered.join(outcomes, "source", "left").join(days, "source", "left")
    return joined.na.fill(0).select("source", "deliveries", "captures", "rejected", "rows_seen", "rows_kept",
                                    "days_stored", "rows_stored")


def read_history_versions(spark: SparkSession, st: Store) -> DataFrame:
    """The history as typed rows with day version numbers and the latest flag."""
    hist = store.read_history(spark, st.history)
    v = versioned(hist)
    rows = typed_rows(v, keys=(*DAY, "capture_id", "captured_at", "version", "is_latest"))
    return rows.select(*SNAPSHOT_COLUMNS, "version", "is_latest")
