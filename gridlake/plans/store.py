"""Tables of a snapshot store and the writes that keep them consistent.

A store is a folder holding:

``snapshots/``  the daily snapshot table, partitioned by ``source`` and
                ``snapshot_date``; each partition is the whole table of that day's
                winning capture.
``history/``    every distinct good grid ever ingested (append-only, one row per
                capture), partitioned the same way; day versions are numbered on read.
``status/``     one outcome row per distinct capture; whether it won its day is told on
                reading, from the snapshot table.
``quarantine/`` one row per distinct rejected capture with its reason.

Writes assume a single writer per store.  Parquet overwrite is not atomic for
concurrent readers, so readers should not run while a batch replaces a day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.operators import dimensions
from gridlake.operators.records import RECORD_COLUMNS
from gridlake.session import stored

DAY = ("source", "snapshot_date")

# Folders of the history, status and quarantine tables: one per day, with the rows
# of a day sorted by source, so a day rebuild prunes folders by date and row groups
# by source.  Per-source folders would multiply the files of every write by the
# number of sources.
LOG_PARTITION = ("snapshot_date",)

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("row_pos", T.IntegerType()),
    *[T.StructField(name, T.StringType() if kind == "string" else T.DoubleType())
      for name, _, kind in RECORD_COLUMNS],
    T.StructField("source", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("string_headers", T.ArrayType(T.StringType())),
    T.StructField("source", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local disk or object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` with ``schema``, or an empty frame when it does not exist."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def balanced(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """``df`` rebalanced on its partition columns before a partitioned write.

    Each task then writes few partition folders, so a day is a few files instead of
    one per task; adaptive execution splits a day too large for one task and merges
    small ones.  Rows are sorted by source inside each task.
    """
    return df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, "source")


def on_days(table: DataFrame, days: DataFrame, column: str = "snapshot_date", around: int = 0) -> DataFrame:
    """``table`` restricted to the dates in ``days``, and to ``around`` days on either side.

    The dates become literals of the plan, so only their folders are read.  There is one
    value per calendar day, so the list stays short.  Another partition column than a date
    works too, without ``around``.
    """
    found = {row[0] for row in days.select(column).distinct().collect()}
    dates = found - {None}
    if around:
        dates = {day + timedelta(days=n) for day in dates for n in range(-around, around + 1)}
    keep = F.col(column).isin(sorted(dates))
    return table.filter(keep | F.col(column).isNull() if None in found else keep)


def append_new(spark: SparkSession, batch: DataFrame, path: str, schema: T.StructType,
               key: str = "capture_id", partition_by: tuple[str, ...] = LOG_PARTITION) -> None:
    """Append the rows of ``batch`` whose ``key`` the table at ``path`` lacks.

    Only the key and partition columns of the existing table are read, restricted to
    the partitions the batch touches, so a replayed batch adds nothing.
    """
    cols = [f.name for f in schema.fields]
    rows = batch.select(*cols)
    if path_exists(spark, path):
        table = spark.read.schema(schema).parquet(path).select(*partition_by, key)
        existing = on_days(table, rows, partition_by[0])
        rows = rows.join(existing, [*partition_by, key], "left_anti")
    balanced(rows, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def overwrite_days(frame: DataFrame, path: str) -> None:
    """Replace exactly the ``(source, snapshot_date)`` partitions present in ``frame``.

    Dynamic partition overwrite leaves every other day as it was; an empty frame
    replaces nothing.  The first write of a table has no day to keep, so it writes
    in place and skips the staging folder that dynamic overwrite renames day by day.
    """
    cols = [f.name for f in SNAPSHOT_SCHEMA.fields]
    # One task per day: a day is one table, so its rows are bounded.
    tasks = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = frame.select(*cols).repartition(tasks, *DAY)
    if not path_exists(frame.sparkSession, path):
        rows.write.mode("errorifexists").partitionBy(*DAY).parquet(path)
        return
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*DAY).parquet(path))


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot table with its declared schema, in the library's column order."""
    from gridlake.operators.records import SNAPSHOT_COLUMNS
    return read_or_empty(spark, path, SNAPSHOT_SCHEMA).select(*SNAPSHOT_COLUMNS)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, HISTORY_SCHEMA)


def replace_partitions(frame: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace exactly the partitions present in ``frame``; others stay as they are."""
    (balanced(frame, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def register(spark: SparkSession, table: str, path: str) -> None:
    """Make the Parquet table at ``path`` known to the catalog as ``table``.

    A table of that name is pointed at ``path``; its earlier files stay.
    """
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet")


def upsert_current(snapshots: DataFrame, path: str) -> None:
    """Keep each source's most recent day at ``path``.

    A source's table is replaced whole when ``snapshots`` holds the stored day again or a
    newer one; an older day changes nothing.
    """
    spark = snapshots.sparkSession
    newest = snapshots.groupBy("source").agg(F.max("snapshot_date").alias("snapshot_date"))
    held = read_or_empty(spark, path, SNAPSHOT_SCHEMA).groupBy("source").agg(
        F.max("snapshot_date").alias("held"))
    due = newest.join(held, "source", "left").filter(
        F.col("held").isNull() | (F.col("snapshot_date") >= F.col("held"))).drop("held")
    rows = stored(snapshots.join(due, list(DAY), "left_semi"), "current")
    replace_partitions(rows.select(*SNAPSHOT_SCHEMA.names), path, ("source",))


def merge_dimension(snapshots: DataFrame, path: str, since: date | None = None) -> DataFrame:
    """Bring the ticker dimension at ``path`` up to date with the snapshot table, and return it.

    ``since`` is the first day that changed since the last merge; without it, or without a
    table at ``path``, all days are read.
    """
    spark = snapshots.sparkSession
    if since is None or not path_exists(spark, path):
        merged = dimensions.ticker_dimension_scd2(snapshots)
    else:
        merged = dimensions.merge_days(spark.read.parquet(path), snapshots, since)
    stored(merged, "tickers").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
