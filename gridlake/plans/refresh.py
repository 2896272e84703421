"""The recurring job: stored tables brought up to date with the pages that have just landed.

The tables outlast a run.  What the pages say lies under ``raw``: the ingest store with its
daily snapshots and their history.  What follows from it lies apart, under ``derived``:

``current/``  each source's most recent day.
``tickers/``  the ticker dimension.
``periods/``  composition periods, one folder per source.
``changes/``  which days each run changed, one folder per run.

A run compares the winners of the days that its pages belong to before and after the ingest.
Only days with a new winner are merged into the derived tables.  Running again with the same
pages finds no such day and changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.operators import captures as C
from gridlake.operators import periods
from gridlake.plans import ingest as I
from gridlake.plans import store
from gridlake.session import cut_lineage, small_side

DAY = store.DAY
RAW = "raw"
SNAPSHOTS = f"{RAW}/snapshots"

CHANGE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("snapshot_date", T.DateType()),
    T.StructField("prev_capture_id", T.LongType()), T.StructField("capture_id", T.LongType()),
    T.StructField("rows_stored", T.LongType()), T.StructField("run", T.IntegerType()),
])


@dataclass
class Tables:
    """The stored tables under ``root``."""

    root: str

    @property
    def raw(self) -> I.Store:
        return I.Store(f"{self.root}/{RAW}")

    def derived(self, name: str) -> str:
        return f"{self.root}/derived/{name}"


def winners(spark: SparkSession, tables: Tables, days: DataFrame) -> DataFrame:
    """The capture and the rows that each of ``days`` now holds."""
    held = store.on_days(store.read_snapshots(spark, tables.raw.snapshots), days)
    return held.join(days, list(DAY), "left_semi").groupBy(*DAY).agg(
        F.first("capture_id").alias("capture_id"), F.count(F.lit(1)).alias("rows_stored"))


def refresh(captures: DataFrame, page_sources: DataFrame, tables: Tables, run: int) -> None:
    """Take newly landed ``captures`` into all stored tables, as run number ``run``."""
    spark = captures.sparkSession
    days = small_side(cut_lineage(C.dated_keys(captures, page_sources).select(*DAY).distinct()))
    before = cut_lineage(winners(spark, tables, days))
    good_sources = I.ingest_batch(captures, page_sources, tables.raw).touched.select("source").distinct()

    old = before.select(*DAY, F.col("capture_id").alias("prev_capture_id"))
    changed = cut_lineage(winners(spark, tables, days).join(old, list(DAY), "left").filter(
        ~F.col("capture_id").eqNullSafe(F.col("prev_capture_id"))))
    since = changed.agg(F.min("snapshot_date")).first()[0]
    if since is not None:
        snapshots = store.read_snapshots(spark, tables.raw.snapshots)
        touched = store.on_days(snapshots, changed).join(small_side(changed.select(*DAY)), list(DAY), "left_semi")
        store.upsert_current(touched, tables.derived("current"))
        store.merge_dimension(snapshots, tables.derived("tickers"), since)
        store.replace_partitions(changed.withColumn("run", F.lit(run)).select(*CHANGE_SCHEMA.names),
                                 tables.derived("changes"), ("run",))
    # A capture that didn't win its day still ends or lengthens periods of its source.
    history = store.read_history(spark, tables.raw.history).join(small_side(good_sources), "source", "left_semi")
    store.replace_partitions(periods.composition_periods(history), tables.derived("periods"), ("source",))


def read_changes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Every day that a run changed, with its winner before and after."""
    return store.read_or_empty(spark, tables.derived("changes"), CHANGE_SCHEMA).select(
        "run", *DAY, "prev_capture_id", "capture_id", "rows_stored")
