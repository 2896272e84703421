"""Session settings and shared working folders.

Jobs that write intermediate tables put them under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by every executor, so a table written
there survives the loss of any one of them.  Only a local session without such a
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import atexit
import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest size, written as JSON, of a dimension-like side that is broadcast to every task.
BROADCAST_BYTES = 32 << 20

# Session setting: how many tasks share the page parsing of a small input.
SPREAD_SETTING = "spark.gridlake.parseTasks"

# Session setting: the folder of tables that outlast a run, such as the daily snapshots.
TABLES_SETTING = "spark.gridlake.tables"

_tables = threading.local()


def local_session(app: str = "gridlake", cores: str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured as the library expects: UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config(SPREAD_SETTING, str(os.cpu_count()))
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A local
    session without one gets a new temporary folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="gridlake-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, name: str) -> str | None:
    """The folder of table ``name`` among those that outlast a run, if the session names a place for them."""
    root = spark.conf.get(TABLES_SETTING, None)
    return f"{root.rstrip('/')}/{name}" if root else None


def small_side(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its rows take at most ``limit`` bytes, else unchanged.

    The size is summed on the small side only; above the limit the join shuffles.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= limit else df


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over as many tasks as the session sets in ``spark.gridlake.parseTasks``.

    A small input file scans as one split, which leaves all but one core idle during a
    CPU-heavy step such as parsing pages.  Without the setting nothing is shuffled, which
    is right for inputs that scan in many splits.
    """
    tasks = df.sparkSession.conf.get(SPREAD_SETTING, None)
    return df.repartition(int(tasks)) if tasks else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder, and read back.

    Later jobs start from the files, so a lost executor costs no earlier work, and
    Spark plans their joins from the true size.  The folder goes at the end of the
    surrounding :func:`temporary_tables` block, or else when the Python process ends.
    """
    spark = df.sparkSession
    folder = job_folder(spark, name)
    df.write.parquet(folder)
    kept_for = getattr(_tables, "folders", None)
    if kept_for is None:
        atexit.register(remove_folder, spark, folder)
    else:
        kept_for.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run made, through Spark's own file system client."""
    sc = spark.sparkContext
    if sc._jsc is None or sc._jsc.sc().isStopped():
        return
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what :func:`stored` writes within the block as soon as the block ends.

    For work whose results are complete by then, such as one batch of a stream.
    """
    outer, _tables.folders = getattr(_tables, "folders", None), []
    try:
        yield
    finally:
        for folder in _tables.folders:
            remove_folder(spark, folder)
        _tables.folders = outer


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared folder, so that later steps don't repeat its work."""
    return stored(df, "cut")
