"""Alerts for pages that a successful fetch promised but that didn't land in time.

The fetch log and the landed pages are read together as one stream.  A promise is due one
schedule period after its fetch ended.  It is judged once, when a page has landed later than
that: from then on, no page in time can come any more.  Promises and arrivals are stored, so
either side may run ahead of the other by any length.

Every step of a batch can run again without a second effect: rows are added by their key, and
the clock, which says how far promises have been judged, moves last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridlake.operators.captures import SCHEDULE_PERIOD_S
from gridlake.operators.ordered import utc_day
from gridlake.plans import store
from gridlake.session import cut_lineage, temporary_tables
from gridlake.sources import tables

# Page ids that share a folder of the arrivals table; ids follow arrival roughly.
BLOCK = 1 << 16

PROMISE_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("capture_id", T.LongType()), T.StructField("due_at", T.TimestampType()),
    T.StructField("due_date", T.DateType()),
])
ARRIVAL_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()), T.StructField("block", T.LongType()),
])
CLOCK_SCHEMA = T.StructType([T.StructField("judged_to", T.TimestampType())])


def in_block(rows: DataFrame) -> DataFrame:
    return rows.withColumn("block", F.floor(F.col("capture_id") / BLOCK))


def promised_pages(runs: DataFrame) -> DataFrame:
    """The page that each successful run names, and when it is due."""
    kept = runs.filter((F.col("status_code") == 200) & F.col("capture_id").isNotNull() & F.col("ended_at").isNotNull())
    due_at = F.col("ended_at") + F.make_dt_interval(secs=F.lit(SCHEDULE_PERIOD_S))
    return kept.dropDuplicates(["run_id"]).withColumn("due_at", due_at).select(
        "run_id", "source", "capture_id", "due_at", utc_day(F.col("due_at")).alias("due_date"))


def judge(spark: SparkSession, root: str, new: DataFrame, latest) -> None:
    """Add an alert for every promise that ``latest``, the newest landing time, shows to be broken.

    Promises that were due by the time of the last judgement are done, unless they are ``new``.
    """
    clock = store.read_or_empty(spark, f"{root}/clock", CLOCK_SCHEMA).first()
    judged_to = clock.judged_to if clock else None
    now = max((t for t in (latest, judged_to) if t), default=None)
    if now is None:
        return
    open_since = store.read_or_empty(spark, f"{root}/promises", PROMISE_SCHEMA)
    if judged_to:
        open_since = open_since.filter((F.col("due_date") >= utc_day(F.lit(judged_to))) & (F.col("due_at") >= F.lit(judged_to)))
    due = cut_lineage(in_block(open_since.unionByName(new).dropDuplicates(["run_id"]).filter(F.col("due_at") < F.lit(now))))
    landed = store.on_days(store.read_or_empty(spark, f"{root}/arrivals", ARRIVAL_SCHEMA), due, "block")
    kept = landed.select(F.col("capture_id").alias("landed_id"), "received_at")
    broken = due.join(kept, (F.col("capture_id") == F.col("landed_id")) & (F.col("received_at") <= F.col("due_at")), "left_anti")
    store.append_new(spark, broken, f"{root}/alerts", PROMISE_SCHEMA, key="run_id", partition_by=("due_date",))
    spark.createDataFrame([(now,)], CLOCK_SCHEMA).write.mode("overwrite").parquet(f"{root}/clock")


def handle_batch(batch: DataFrame, root: str) -> None:
    """Store a batch of runs and landed pages, then judge what is due."""
    spark = batch.sparkSession
    with temporary_tables(spark):
        rows = cut_lineage(batch)
        promises = cut_lineage(promised_pages(rows.filter(F.col("run_id").isNotNull())))
        store.append_new(spark, promises, f"{root}/promises", PROMISE_SCHEMA, key="run_id", partition_by=("due_date",))
        arrivals = in_block(rows.filter(F.col("received_at").isNotNull()).dropDuplicates(["capture_id"]))
        store.append_new(spark, arrivals, f"{root}/arrivals", ARRIVAL_SCHEMA, partition_by=("block",))
        judge(spark, root, promises, rows.agg(F.max("received_at")).first()[0])


def stream_missing_pages(spark: SparkSession, runs: str, captures: str, root: str, trigger: str = "availableNow",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the alert stream over the landing folders ``runs`` and ``captures`` into ``root``.

    Each folder must receive its files in order of landing.  The page texts aren't read.
    """
    def read(folder: str, schema: T.StructType, *columns: str) -> DataFrame:
        reader = spark.readStream.schema(T.StructType([schema[name] for name in columns]))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(folder)

    log = read(runs, tables.RUN_LOG, "run_id", "source", "capture_id", "status_code", "ended_at")
    landed = read(captures, tables.CAPTURES, "capture_id", "source", "received_at")
    writer = (log.unionByName(landed, allowMissingColumns=True).writeStream
              .foreachBatch(lambda batch, _: handle_batch(batch, root)).option("checkpointLocation", f"{root}/_checkpoint"))
    return (writer.trigger(availableNow=True) if trigger == "availableNow"
            else writer.trigger(processingTime=trigger)).start()


def read_missing_pages(spark: SparkSession, root: str) -> DataFrame:
    return store.read_or_empty(spark, f"{root}/alerts", PROMISE_SCHEMA).select("run_id", "source", "capture_id", "due_at")
