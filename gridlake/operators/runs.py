"""The fetch log: one row per scheduled fetch attempt, joined with what landed.

Replayed log rows are exact copies of one ``run_id``.  Reports aggregate per source
and day, so partial aggregation reduces a busy source to one row per day and map
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions import dates, json
from gridlake.operators.ordered import utc_day, with_running_agg

TICKS_PER_DAY = 288  # one fetch every five minutes

# SQL of the daily fetch-health report over the ``run_log`` table, as a check.
RUN_MONITOR_DAILY_SQL = """
WITH r AS (SELECT DISTINCT * FROM run_log)
SELECT source, CAST(scheduled_at AS DATE) AS run_date,
       count(DISTINCT run_id) AS attempts,
       count(DISTINCT CASE WHEN status_code = 200 THEN run_id END) AS successes,
       count(DISTINCT CASE WHEN status_code = 500 THEN run_id END) AS errors,
       count(DISTINCT CASE WHEN ended_at IS NULL THEN run_id END) AS timeouts,
       count(DISTINCT scheduled_at) AS ticks_attempted,
       count(DISTINCT CASE WHEN status_code = 200 THEN scheduled_at END) AS ticks_succeeded,
       288 - count(DISTINCT CASE WHEN status_code = 200 THEN scheduled_at END) AS ticks_missing,
       max(CASE WHEN ended_at IS NOT NULL
                THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END) AS max_duration_s
FROM r GROUP BY source, CAST(scheduled_at AS DATE)
"""

# SQL of the capture reconciliation over ``run_log`` and ``captures``, as a check.
RUN_CAPTURE_MATCH_SQL = """
WITH claimed AS (
  SELECT capture_id, min(source) AS source FROM run_log
  WHERE status_code = 200 AND capture_id IS NOT NULL GROUP BY capture_id
), landed AS (
  SELECT capture_id, min(source) AS source FROM captures GROUP BY capture_id
)
SELECT coalesce(l.capture_id, c.capture_id) AS capture_id,
       coalesce(l.source, c.source) AS source,
       c.capture_id IS NOT NULL AS in_run_log,
       l.capture_id IS NOT NULL AS in_captures
FROM claimed c FULL OUTER JOIN landed l ON c.capture_id = l.capture_id
WHERE c.capture_id IS NULL OR l.capture_id IS NULL
"""


# SQL of the timeout list over the ``run_log`` table, as a check.
RUN_TIMEOUTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM run_log),
t AS (SELECT * FROM r WHERE ended_at IS NULL)
SELECT t.run_id, t.source, t.scheduled_at, t.started_at,
       min(s.started_at) AS next_success_at,
       (epoch_us(min(s.started_at)) - epoch_us(t.started_at)) / 1e6 AS wait_s
FROM t LEFT JOIN r AS s ON s.source = t.source AND s.status_code = 200
                       AND s.started_at > t.started_at
GROUP BY t.run_id, t.source, t.scheduled_at, t.started_at
"""


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per ``run_id``; replayed rows are exact copies, so any one stands."""
    return runs.dropDuplicates(["run_id"])


def run_monitor_daily(runs: DataFrame) -> DataFrame:
    """Per source and UTC run date: attempts, outcomes, ticks covered, slowest run.

    Replayed rows go first.  Runs are then grouped by tick, and ticks by day, so no count
    needs distinct values and no row is multiplied.
    """
    ok = F.col("status_code") == 200
    duration = dates.seconds_between(F.col("ended_at"), F.col("started_at"))
    ticks = distinct_runs(runs).groupBy("source", "scheduled_at").agg(
        F.count("run_id").alias("attempts"),
        F.count_if(ok).alias("successes"),
        F.count_if(F.col("status_code") == 500).alias("errors"),
        F.count_if(F.col("ended_at").isNull()).alias("timeouts"),
        F.max(F.when(F.col("ended_at").isNotNull(), duration)).alias("max_duration_s"),
    )
    agg = ticks.groupBy("source", utc_day(F.col("scheduled_at")).alias("run_date")).agg(
        *[F.sum(c).alias(c) for c in ("attempts", "successes", "errors", "timeouts")],
        F.count("scheduled_at").alias("ticks_attempted"),
        F.count_if(F.col("successes") > 0).alias("ticks_succeeded"),
        F.max("max_duration_s").alias("max_duration_s"),
    )
    return agg.select("source", "run_date", "attempts", "successes", "errors", "timeouts",
                      "ticks_attempted", "ticks_succeeded",
                      (F.lit(TICKS_PER_DAY) - F.col("ticks_succeeded")).alias("ticks_missing"),
                      "max_duration_s")


def parse_run_bodies(runs: DataFrame) -> DataFrame:
    """Each distinct run's JSON result as columns, flagged where it disagrees with the log.

    Fields of the wrong JSON type, or a body that is not one JSON document, read as null.
    """
    base = distinct_runs(runs).select("run_id", "status_code", "capture_id",
                                      json.document(F.col("body")).alias("doc"))
    out = base.select(
        "run_id", "status_code",
        json.field(F.col("doc"), "status", "string").alias("body_status"),
        json.field(F.col("doc"), "message", "string").alias("body_message"),
        json.field(F.col("doc"), "captureId", "bigint").alias("body_capture_id"),
        "capture_id",
    )
    status = F.col("body_status")
    mismatch = (
        ((F.col("status_code") == 200) & ~F.coalesce(status == "success", F.lit(False)))
        | ((F.col("status_code") == 500) & ~F.coalesce(status == "error", F.lit(False)))
        | F.coalesce(F.col("body_capture_id") != F.col("capture_id"), F.lit(False))
    )
    return out.withColumn("mismatch", F.coalesce(mismatch, F.lit(False)))


def run_capture_match(runs: DataFrame, captures: DataFrame) -> DataFrame:
    """Capture ids claimed by a successful run or landed, but not both.

    Two grouped aggregations on the id (one row per id each) and a full outer join
    on it; the page text is never read.
    """
    claimed = (runs.filter((F.col("status_code") == 200) & F.col("capture_id").isNotNull())
               .groupBy("capture_id").agg(F.min("source").alias("run_source"))
               .withColumn("in_run_log", F.lit(True)))
    landed = (captures.select("capture_id", "source").groupBy("capture_id")
              .agg(F.min("source").alias("capture_source"))
              .withColumn("in_captures", F.lit(True)))
    both = claimed.join(landed, "capture_id", "full")
    in_log = F.coalesce("in_run_log", F.lit(False))
    in_cap = F.coalesce("in_captures", F.lit(False))
    return both.filter(~(in_log & in_cap)).select(
        "capture_id", F.coalesce("capture_source", "run_source").alias("source"),
        in_log.alias("in_run_log"), in_cap.alias("in_captures"))


def run_timeouts(runs: DataFrame) -> DataFrame:
    """Runs that hit the timeout, with the source's next successful start after each.

    An as-of lookup forward in time: timed-out runs ask, successful runs answer with
    their start, and the earliest start strictly later wins.
    """
    r = distinct_runs(runs)
    asking = r.filter(F.col("ended_at").isNull()).select(
        "run_id", "source", "scheduled_at", "started_at",
        F.lit(None).cast("timestamp").alias("_success_at"))
    answering = r.filter(F.col("status_code") == 200).select(
        F.lit(None).cast("string").alias("run_id"), "source",
        F.lit(None).cast("timestamp").alias("scheduled_at"), "started_at",
        F.col("started_at").alias("_success_at"))
    both = asking.unionByName(answering)
    found = with_running_agg(both, "source", utc_day(F.col("started_at")),
                             F.unix_micros("started_at"), "_success_at", "next_success_at",
                             agg="min", later=True)
    return found.filter(F.col("run_id").isNotNull()).select(
        "run_id", "source", "scheduled_at", "started_at", "next_success_at",
        dates.seconds_between(F.col("next_success_at"), F.col("started_at")).alias("wait_s"))


def composition_asof(runs: DataFrame, good_captures: DataFrame) -> DataFrame:
    """For every distinct run, the latest good capture of its source at or before its tick.

    ``good_captures`` holds ``capture_id, source, captured_at`` of captures that
    pass every check.  Ties on capture time go to the greater id.
    """
    asking = distinct_runs(runs).select(
        "run_id", "source", F.col("scheduled_at").alias("_t"),
        F.lit(None).cast("struct<captured_at:timestamp,capture_id:bigint>").alias("_c"))
    answering = good_captures.select(
        F.lit(None).cast("string").alias("run_id"), "source", F.col("captured_at").alias("_t"),
        F.struct("captured_at", "capture_id").alias("_c"))
    both = asking.unionByName(answering)
    found = with_running_agg(both, "source", utc_day(F.col("_t")), F.unix_micros("_t"),
                             "_c", "_in_effect", agg="max", inclusive=True)
    return found.filter(F.col("run_id").isNotNull()).select(
        "run_id", "source", F.col("_t").alias("scheduled_at"),
        F.col("_in_effect.capture_id").alias("capture_id"),
        F.col("_in_effect.captured_at").alias("captured_at"),
        dates.seconds_between(F.col("_t"), F.col("_in_effect.captured_at")).alias("age_s"))
