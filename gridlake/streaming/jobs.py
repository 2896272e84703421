"""Streaming jobs: landing folders read as streams, stores kept current per micro-batch.

Every job reads a landing folder of Parquet files with a declared schema and hands
each micro-batch to a ``foreachBatch`` function that updates a store with
idempotent writes only: rows are appended when their key is new, and derived tables
are rewritten for exactly the days a batch touched, from the store's own history.
A batch that is run again after a failure therefore leaves the store as one run
would, and Spark's checkpoint (progress of the file source) lets a stopped job
resume where it stopped.  Arrival order does not matter: a late page older than a
day's winner changes nothing, a newer one replaces the day whole.

``trigger`` is ``"availableNow"`` to process what has landed and stop, or a
processing-time interval such as ``"5 minutes"`` to run on the fetch schedule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridlake.operators import captures as C
from gridlake.operators import composition as M
from gridlake.operators import gridfiles as GF
from gridlake.operators import runs as R
from gridlake.operators.ordered import utc_day
from gridlake.operators.records import RECORD_COLUMNS
from gridlake.plans import ingest as I
from gridlake.plans import store
from gridlake.session import cut_lineage, small_side, temporary_tables
from gridlake.sources import tables
from gridlake.streaming.streaks import repair_streaks

DAY = ("source", "snapshot_date")

STATUS_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("captures", T.LongType()),
    T.StructField("good", T.LongType()),
    T.StructField("failed", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("window_date", T.DateType()),
])

STREAK_SCHEMA = T.StructType([
    T.StructField("first_capture_id", T.LongType()),
    T.StructField("last_capture_id", T.LongType()),
    T.StructField("failures", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

ALERT_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("change", T.StringType()),
    T.StructField("prev_date", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
])


def _start(spark: SparkSession, landing: str, schema: T.StructType,
           handle: Callable[[DataFrame, int], None], checkpoint: str, trigger: str,
           max_files_per_trigger: int | None) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(landing).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if trigger == "availableNow"
              else writer.trigger(processingTime=trigger))
    return writer.start()


# Captures -------------------------------------------------------------------------------

class CaptureStore(I.Store):
    """An ingest store plus the tables that only the streaming jobs keep."""

    def __post_init__(self) -> None:
        super().__post_init__()
        self.status_counts = f"{self.root}/status_counts"
        self.alerts = f"{self.root}/alerts"
        self.streaks = f"{self.root}/streaks"
        self.checkpoint = f"{self.root}/_checkpoint"


def refresh_status_counts(spark: SparkSession, st: CaptureStore, touched: DataFrame) -> None:
    """Recount the UTC days of capture time that ``touched`` (``captured_at``) falls in.

    Counts come from the status table, which holds one row per distinct capture, so
    a replayed capture is never counted twice and a late one lands in its window.
    """
    days = small_side(touched.select(utc_day(F.col("captured_at")).alias("window_date"))
                      .distinct())
    status = store.read_or_empty(spark, st.status, I.STATUS_SCHEMA)
    # A capture's local date can be the day before or after its UTC date.
    status = store.on_days(status, days.select(F.col("window_date").alias("snapshot_date")), around=1)
    s = status.withColumn("window_date", utc_day(F.col("captured_at"))).join(
        days, "window_date", "left_semi")
    ok = F.col("status_code") == 200
    counts = (s.groupBy("source", F.date_trunc("hour", "captured_at").alias("window_start"))
              .agg(F.count(F.lit(1)).alias("captures"),
                   F.sum(ok.cast("long")).alias("good"),
                   F.sum((~ok).cast("long")).alias("failed"))
              .withColumn("window_date", utc_day(F.col("window_start"))))
    store.replace_partitions(counts.select(*[f.name for f in STATUS_COUNT_SCHEMA.fields]),
                          st.status_counts, ("source", "window_date"))


def refresh_alerts(spark: SparkSession, st: CaptureStore, touched: DataFrame) -> None:
    """Rewrite the membership alerts of the touched days and of the day after each.

    Alerts of a day depend on its table and its previous day's, so the day after a
    replaced day is rewritten too; alerts of a displaced winner are thereby retracted.
    """
    snaps = store.read_snapshots(spark, st.snapshots)
    days = snaps.select(*DAY).distinct()
    ordered = days.withColumn("_next", F.lead("snapshot_date").over(
        Window.partitionBy("source").orderBy("snapshot_date")))
    hit = small_side(touched.select(*DAY).distinct())
    after = (ordered.join(hit, list(DAY), "left_semi")
             .select("source", F.col("_next").alias("snapshot_date"))
             .filter(F.col("snapshot_date").isNotNull()))
    affected = small_side(cut_lineage(hit.unionByName(after).distinct()))
    prev_of = (ordered.select("source", F.col("snapshot_date").alias("_prev"),
                              F.col("_next").alias("snapshot_date"))
               .join(affected, list(DAY), "left_semi")
               .select("source", F.col("_prev").alias("snapshot_date")))
    needed = small_side(affected.unionByName(prev_of).distinct())
    subset = store.on_days(snaps, needed).join(needed, list(DAY), "left_semi")
    alerts = M.membership_changes(subset).join(affected, list(DAY), "left_semi")
    # A day whose alerts all went away gets one empty marker row (null code), so the
    # overwrite replaces its old alerts; readers skip the markers.
    emptied = affected.join(alerts.select(*DAY).distinct(), list(DAY), "left_anti").select(
        *DAY, F.lit(None).cast("string").alias("code"), F.lit(None).cast("string").alias("change"),
        F.lit(None).cast("date").alias("prev_date"))
    store.replace_partitions(alerts.unionByName(emptied)
                          .select(*[f.name for f in ALERT_SCHEMA.fields]), st.alerts, DAY)


def refresh_streaks(spark: SparkSession, st: CaptureStore, touched: DataFrame) -> None:
    """Recompute the failure streaks of the touched sources from the status table.

    A late capture can split or join runs anywhere in a source's past, so a touched
    source is recomputed whole; a source left without streaks gets an empty marker
    row (null ids) that readers skip.
    """
    sources = small_side(touched.select("source").distinct())
    status = (store.read_or_empty(spark, st.status, I.STATUS_SCHEMA)
              .join(sources, "source", "left_semi"))
    outcomes = status.select("capture_id", "source", "captured_at",
                             (F.col("status_code") != 200).alias("failed"))
    streaks = C.failure_streaks(outcomes)
    emptied = sources.join(streaks.select("source").distinct(), "source", "left_anti").select(
        "source", *[F.lit(None).cast(f.dataType).alias(f.name) for f in STREAK_SCHEMA.fields
                    if f.name != "source"])
    store.replace_partitions(streaks.unionByName(emptied)
                          .select(*[f.name for f in STREAK_SCHEMA.fields]), st.streaks, ("source",))


def capture_batch_handler(spark: SparkSession, page_sources: DataFrame, st: CaptureStore,
                          status_counts: bool = False, alerts: bool = False,
                          streaks: bool = False,
                          repaired_streaks: bool = False) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the capture stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            touched = I.ingest_batch(batch, page_sources, st).touched
            if status_counts:
                refresh_status_counts(spark, st, touched)
            if streaks:
                refresh_streaks(spark, st, touched)
            if repaired_streaks:
                repair_streaks(spark, st, touched, batch_id)
            if alerts:
                refresh_alerts(spark, st, touched.select(*DAY).distinct())

    return handle


def stream_captures(spark: SparkSession, landing: str, page_sources: DataFrame,
                    st: CaptureStore, trigger: str = "availableNow",
                    max_files_per_trigger: int | None = None, status_counts: bool = False,
                    alerts: bool = False, streaks: bool = False,
                    repaired_streaks: bool = False) -> StreamingQuery:
    """Start the capture stream from ``landing`` into the store ``st``.

    The flags choose which derived tables are kept current besides the snapshots.
    """
    handle = capture_batch_handler(spark, page_sources, st, status_counts, alerts, streaks, repaired_streaks)
    return _start(spark, landing, tables.CAPTURES, handle, st.checkpoint, trigger,
                  max_files_per_trigger)


def read_status_counts(spark: SparkSession, st: CaptureStore) -> DataFrame:
    return store.read_or_empty(spark, st.status_counts, STATUS_COUNT_SCHEMA).select(
        "source", "window_start", "captures", "good", "failed")


def read_streaks(spark: SparkSession, st: CaptureStore) -> DataFrame:
    return (store.read_or_empty(spark, st.streaks, STREAK_SCHEMA)
            .filter(F.col("first_capture_id").isNotNull())
            .select("source", "first_capture_id", "last_capture_id", "failures",
                    "started_at", "ended_at"))


def read_alerts(spark: SparkSession, st: CaptureStore) -> DataFrame:
    return (store.read_or_empty(spark, st.alerts, ALERT_SCHEMA)
            .filter(F.col("code").isNotNull()).select(*DAY, "code", "change", "prev_date"))


# Fetch log ------------------------------------------------------------------------------

RUN_SCHEMA = T.StructType([*tables.RUN_LOG.fields, T.StructField("run_date", T.DateType())])

MONITOR_SCHEMA = T.StructType([
    T.StructField("attempts", T.LongType()), T.StructField("successes", T.LongType()),
    T.StructField("errors", T.LongType()), T.StructField("timeouts", T.LongType()),
    T.StructField("ticks_attempted", T.LongType()), T.StructField("ticks_succeeded", T.LongType()),
    T.StructField("ticks_missing", T.LongType()), T.StructField("max_duration_s", T.DoubleType()),
    T.StructField("source", T.StringType()), T.StructField("run_date", T.DateType()),
])


def run_batch_handler(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    """Append new runs, then recompute the health rows of the touched source-days."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            runs = cut_lineage(R.distinct_runs(batch).withColumn(
                "run_date", utc_day(F.col("scheduled_at"))))
            store.append_new(spark, runs, f"{root}/runs", RUN_SCHEMA, key="run_id",
                             partition_by=("run_date",))
            touched = small_side(runs.select("source", "run_date").distinct())
            stored = (store.on_days(spark.read.schema(RUN_SCHEMA).parquet(f"{root}/runs"), touched, "run_date")
                      .join(touched, ["source", "run_date"], "left_semi"))
            report = R.run_monitor_daily(stored.drop("run_date"))
            store.replace_partitions(report.select(*[f.name for f in MONITOR_SCHEMA.fields]),
                                  f"{root}/monitor", ("source", "run_date"))

    return handle


def stream_runs(spark: SparkSession, landing: str, root: str, trigger: str = "availableNow",
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    return _start(spark, landing, tables.RUN_LOG, run_batch_handler(spark, root),
                  f"{root}/_checkpoint", trigger, max_files_per_trigger)


def read_monitor(spark: SparkSession, root: str) -> DataFrame:
    return store.read_or_empty(spark, f"{root}/monitor", MONITOR_SCHEMA).select(
        "source", "run_date", "attempts", "successes", "errors", "timeouts", "ticks_attempted",
        "ticks_succeeded", "ticks_missing", "max_duration_s")


# JSON grid files ------------------------------------------------------------------------

GRID_DAY_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("written_at", T.TimestampType()), T.StructField("row_pos", T.IntegerType()),
    *[T.StructField(name, T.StringType() if kind == "string" else T.DoubleType())
      for name, _, kind in RECORD_COLUMNS],
    T.StructField("error", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("snapshot_date", T.DateType()),
])

WRITE_SCHEMA = T.StructType([*tables.GRID_FILES.fields, T.StructField("source", T.StringType()),
                             T.StructField("snapshot_date", T.DateType())])


def grid_batch_handler(spark: SparkSession, page_sources: DataFrame,
                       root: str) -> Callable[[DataFrame, int], None]:
    """Append new writes, then re-type the touched days from their last write."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            dated = cut_lineage(GF.dated_files(batch, page_sources)
                                .select(*[f.name for f in WRITE_SCHEMA.fields]))
            store.append_new(spark, dated, f"{root}/writes", WRITE_SCHEMA, key="file_id")
            touched = small_side(dated.select(*DAY).distinct())
            writes = (store.on_days(spark.read.schema(WRITE_SCHEMA).parquet(f"{root}/writes"), touched)
                      .join(touched, list(DAY), "left_semi")
                      .select(*[f.name for f in tables.GRID_FILES.fields]))
            checked = cut_lineage(GF.checked_winners(writes, page_sources))
            typed = GF.typed_rows(checked.filter(F.col("error").isNull()), keys=GF.GRID_FILE_KEYS)
            # A day holds either the typed rows of its good winner or one row naming its
            # failed winner and the reason; overwriting the touched days keeps each day
            # at its last write.
            failed = checked.filter(F.col("error").isNotNull()).select(
                *GF.GRID_FILE_KEYS, F.lit(None).cast("int").alias("row_pos"),
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in GRID_DAY_SCHEMA.fields
                  if f.name in GF.RECORD_NAMES], "error")
            rows = typed.withColumn("error", F.lit(None).cast("string")).unionByName(failed)
            store.replace_partitions(rows.select(*[f.name for f in GRID_DAY_SCHEMA.fields]),
                                  f"{root}/days", DAY)

    return handle


def stream_grid_files(spark: SparkSession, landing: str, page_sources: DataFrame, root: str,
                      trigger: str = "availableNow",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    return _start(spark, landing, tables.GRID_FILES,
                  grid_batch_handler(spark, page_sources, root), f"{root}/_checkpoint",
                  trigger, max_files_per_trigger)


def read_grid_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every day whose last write is good."""
    days = store.read_or_empty(spark, f"{root}/days", GRID_DAY_SCHEMA)
    return days.filter(F.col("error").isNull()).select(*GF.GRID_FILE_KEYS, "row_pos",
                                                       *GF.RECORD_NAMES)


def read_grid_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The days whose last write cannot be typed, with the reason."""
    days = store.read_or_empty(spark, f"{root}/days", GRID_DAY_SCHEMA)
    return days.filter(F.col("error").isNotNull()).select(*GF.GRID_FILE_KEYS, "error")
