"""Per-capture reports: grids, trimming, rejections, outcomes, keys and arrival.

These work on the grid frame of ``grids.grids`` (or on the capture columns alone
when the page text is not needed, so the scan never reads it).  Replayed captures
are exact copies of one ``capture_id``; reports that count or list captures
deduplicate on that id after the page text has been reduced to a grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from gridlake.functions import dates
from gridlake.functions.numbers import is_fallback, normalize_separators, parse_number
from gridlake.operators import grids as G
from gridlake.operators.ordered import (utc_day, with_previous, with_running_agg,
                                        with_running_max_before)
from gridlake.operators.records import typed_rows, SNAPSHOT_COLUMNS
from gridlake.operators.snapshots import DAY, day_summary

SCHEDULE_PERIOD_S = 300

# SQL of the arrival-lag report over the ``captures`` table, as a check.
ARRIVAL_LAG_SQL = """
WITH c AS (SELECT DISTINCT capture_id, source, captured_at, received_at FROM captures)
SELECT source, CAST(captured_at AS DATE) AS capture_date, count(*) AS captures,
       max((epoch_us(received_at) - epoch_us(captured_at)) / 1e6) AS max_lag_s,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(captured_at)) / 1e6 > 300)
         AS late_captures
FROM c GROUP BY source, CAST(captured_at AS DATE)
"""

# SQL of the replay list over the ``captures`` table, as a check.
REPLAYED_CAPTURES_SQL = """
SELECT capture_id, min(source) AS source, count(*) AS deliveries
FROM captures GROUP BY capture_id HAVING count(*) > 1
"""

# SQL of the out-of-order arrivals over the ``captures`` table, as a check: a
# pairwise statement of the rule, which the job answers with one running max.
OUT_OF_ORDER_CAPTURES_SQL = """
WITH c AS (SELECT DISTINCT capture_id, source, captured_at, received_at FROM captures)
SELECT c.capture_id, c.source, c.captured_at, c.received_at, max(d.captured_at) AS newest_before
FROM c JOIN c AS d ON d.source = c.source AND d.captured_at > c.captured_at
                  AND d.received_at < c.received_at
GROUP BY c.capture_id, c.source, c.captured_at, c.received_at
"""


def extract_grids(captures: DataFrame) -> DataFrame:
    """The text grid of each distinct capture's first table (rows before trimming)."""
    g = G.extract_table(captures.select("capture_id", "source", "captured_at", "html"))
    return G.distinct_captures(g).select("capture_id", "source", "captured_at", "has_table",
                                         "has_nested", "headers", "rows", "rows_seen")


def readable(grid_df: DataFrame) -> DataFrame:
    """Distinct captures whose first table exists and holds no other table."""
    return G.distinct_captures(grid_df.filter(F.col("has_table") & ~F.col("has_nested")))


def drop_footer_rows(captures: DataFrame, page_sources: DataFrame) -> DataFrame:
    """Each readable table without its footer rows (the source's footer setting)."""
    g = readable(G.grids(captures, page_sources, keep_uncapped=True))
    return g.select("capture_id", "source", F.col("body_rows").alias("rows"), "rows_kept")


def limit_rows(captures: DataFrame, page_sources: DataFrame) -> DataFrame:
    """Each readable table cut to its source's row cap (all rows without a cap)."""
    g = readable(G.grids(captures, page_sources))
    return g.select("capture_id", "source", "rows", F.col("rows_kept").alias("rows_before"),
                    F.col("rows_capped").alias("rows_after"))


def row_counts(captures: DataFrame, page_sources: DataFrame,
               observation: Observation | None = None) -> DataFrame:
    """Rows seen and kept per capture; job totals are reported through ``observation``.

    The totals (``rows_seen``, ``rows_kept``, ``captures``) are filled in when the
    returned frame is first computed.
    """
    g = G.distinct_captures(G.grids(captures, page_sources).select(
        "capture_id", "source", "rows_seen", "rows_kept"))
    out = g.select("capture_id", "source", F.col("rows_seen").cast("long").alias("rows_seen"),
                   F.col("rows_kept").cast("long").alias("rows_kept"))
    if observation is not None:
        out = out.observe(observation,
                          F.coalesce(F.sum("rows_seen"), F.lit(0)).alias("rows_seen"),
                          F.coalesce(F.sum("rows_kept"), F.lit(0)).alias("rows_kept"),
                          F.count(F.lit(1)).alias("captures"))
    return out


def reject_malformed(grid_df: DataFrame) -> DataFrame:
    """Every distinct capture that fails, with the first reason that applies."""
    bad = grid_df.filter(F.col("error").isNotNull()).select("capture_id", "source",
                                                            "captured_at", "error")
    return G.distinct_captures(bad)


def header_layouts(grid_df: DataFrame) -> DataFrame:
    """Each distinct header layout of good captures per source, with its column types."""
    good = G.distinct_captures(G.good(grid_df).select("capture_id", "source", "captured_at",
                                                      "headers", "string_headers"))
    agg = good.groupBy("source", "headers").agg(
        F.first("string_headers").alias("_text"),
        F.count(F.lit(1)).alias("captures"),
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
    )
    columns = F.array_distinct("headers")
    types = F.transform(columns, lambda c: F.when(F.array_contains(F.col("_text"), c), "string")
                        .otherwise("double"))
    return agg.select("source", "headers", columns.alias("columns"), types.alias("types"),
                      "captures", "first_seen", "last_seen")


def typed_records(grid_df: DataFrame) -> DataFrame:
    """Typed rows of every distinct good capture, winners or not."""
    good = G.distinct_captures(G.good(grid_df).select(
        *DAY, "capture_id", "captured_at", "headers", "rows", "string_headers"))
    return typed_rows(good).select(*SNAPSHOT_COLUMNS)


def parse_number_cells(grid_df: DataFrame) -> DataFrame:
    """Every numeric cell of good captures: raw, normalised, value and fallback flag."""
    good = G.distinct_captures(G.good(grid_df).select("capture_id", "headers", "rows",
                                                      "string_headers"))
    rows = good.select("capture_id", "headers", "string_headers",
                       F.posexplode("rows").alias("row_pos", "cells"))
    cells = rows.select("capture_id", "row_pos", "headers", "string_headers",
                        F.posexplode(F.slice("cells", 1, F.size("headers"))).alias("col_pos", "raw"))
    numeric = cells.withColumn("header", F.get(F.col("headers"), F.col("col_pos"))).filter(
        ~F.array_contains(F.col("string_headers"), F.col("header")))
    return numeric.select(
        "capture_id", "row_pos", F.col("col_pos").cast("int").alias("col_pos"), "header", "raw",
        normalize_separators(F.col("raw")).alias("normalized"),
        parse_number(F.col("raw")).alias("value"),
        is_fallback(F.col("raw")).alias("is_fallback"),
    )


def latest_per_day(grid_df: DataFrame) -> DataFrame:
    """The winning capture of each source and local day, with capture counts."""
    return day_summary(grid_df)


def dated_keys(captures: DataFrame, page_sources: DataFrame) -> DataFrame:
    """Snapshot date, partition path and original object key of each distinct capture.

    Reads only the capture keys, never the page text.
    """
    keys = G.with_source_settings(captures.select("capture_id", "source", "captured_at"),
                                  page_sources)
    day = dates.local_date(F.col("captured_at"), F.col("tz"))
    out = keys.select("capture_id", "source", day.alias("snapshot_date"), "file_prefix")
    out = G.distinct_captures(out)
    return out.select("capture_id", "source", "snapshot_date",
                      dates.dated_key(F.col("snapshot_date"), F.col("file_prefix")).alias("output_key"),
                      dates.partition_path(F.col("source"), F.col("snapshot_date")).alias("partition_path"))


def ingest_status(grid_df: DataFrame) -> DataFrame:
    """One outcome row per distinct capture, in the shape of the original run result.

    200 and ``success`` with the snapshot key for a good capture, 500 and ``error``
    with the reason otherwise; ``is_winner`` marks the captures that stand for their
    day.  ``body`` is the JSON result, with ``parquetKey`` on success only.
    """
    keys = G.distinct_captures(grid_df.select(
        "capture_id", *DAY, "captured_at", "file_prefix", "error", "rows_seen", "rows_kept"))
    winners = day_summary(grid_df).select(F.col("winner_id").alias("capture_id"),
                                          F.lit(True).alias("_won"))
    ok = F.col("error").isNull()
    key = dates.dated_key(F.col("snapshot_date"), F.col("file_prefix"))
    message = F.when(ok, F.lit("Snapshot stored")).otherwise(
        F.concat(F.lit("Capture rejected: "), F.col("error")))
    out = keys.join(winners, "capture_id", "left").select(
        "capture_id", *DAY, "captured_at",
        F.when(ok, 200).otherwise(500).alias("status_code"),
        F.when(ok, "success").otherwise("error").alias("status"),
        F.col("error").alias("error_code"),
        F.when(ok, key).alias("output_key"),
        "rows_seen", "rows_kept",
        F.coalesce("_won", F.lit(False)).alias("is_winner"),
        message.alias("_message"),
    )
    body = F.to_json(F.struct(F.col("status"), F.col("_message").alias("message"),
                              F.col("output_key").alias("parquetKey")))
    return out.withColumn("body", body).drop("_message")


def json_grid_docs(grid_df: DataFrame) -> DataFrame:
    """Each distinct good capture's text grid as one compact JSON document.

    The document holds exactly ``headers`` and ``rows``, in that order.
    """
    good = G.distinct_captures(G.good(grid_df).select("capture_id", *DAY, "headers", "rows"))
    return good.select("capture_id", *DAY,
                       F.to_json(F.struct("headers", "rows")).alias("doc"))


def error_rates_daily(grid_df: DataFrame) -> DataFrame:
    """Per source and local day: captures, good ones, and one count per rejection reason."""
    keys = G.distinct_captures(grid_df.select("capture_id", *DAY, "error"))
    counts = [F.sum((F.col("error") == code).cast("long")).alias(code) for code in G.ERROR_CODES]
    agg = keys.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("captures"),
        F.sum(F.col("error").isNull().cast("long")).alias("good"),
        *counts,
    )
    return agg.select(*DAY, "captures", "good",
                      *[F.coalesce(code, F.lit(0)).cast("long").alias(code) for code in G.ERROR_CODES])


def _good_in_order(grid_df: DataFrame, *cols: str) -> DataFrame:
    return G.distinct_captures(G.good(grid_df).select("capture_id", "source", "captured_at", *cols))


def intraday_versions(grid_df: DataFrame) -> DataFrame:
    """Per source and day: distinct tables shown and how often the page switched.

    Contents are compared through the SHA-256 digest of headers and rows, so the
    window moves fixed-size keys rather than whole tables.
    """
    content = F.sha2(F.to_json(F.struct("headers", "rows")), 256)
    keyed = G.distinct_captures(G.good(grid_df).select(
        "capture_id", *DAY, "captured_at", content.alias("content")))
    w = Window.partitionBy(*DAY).orderBy("captured_at", "capture_id")
    prev = F.lag("content").over(w)
    marked = keyed.withColumn("_switch", prev.isNotNull() & (prev != F.col("content")))
    return marked.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("good_captures"),
        F.countDistinct("content").alias("versions"),
        F.sum(F.col("_switch").cast("long")).alias("switches"),
        F.max(F.when(F.col("_switch"), F.col("captured_at"))).alias("last_switch_at"),
    )


def schema_drift(grid_df: DataFrame) -> DataFrame:
    """Each change of a source's header layout between consecutive good captures.

    Consecutive captures are found per source across days: each source-day is
    ordered in one task and the last capture of a day is handed to the next day.
    """
    good = _good_in_order(grid_df, "headers")
    paired = with_previous(good, "source", utc_day(F.col("captured_at")),
                           ["captured_at", "capture_id"], ["headers"])
    changed = paired.filter(F.col("prev_headers").isNotNull()
                            & (F.col("prev_headers") != F.col("headers")))
    return changed.select(
        "source", "capture_id", "captured_at", "prev_headers", "headers",
        F.array_except("headers", "prev_headers").alias("added"),
        F.array_except("prev_headers", "headers").alias("removed"),
    )


def capture_gaps(grid_df: DataFrame, max_gap_s: int = 2 * SCHEDULE_PERIOD_S) -> DataFrame:
    """Consecutive good captures of a source more than ``max_gap_s`` seconds apart."""
    good = _good_in_order(grid_df)
    paired = with_previous(good, "source", utc_day(F.col("captured_at")),
                           ["captured_at", "capture_id"], ["captured_at", "capture_id"])
    paired = paired.select("source", "capture_id", "captured_at", "prev_capture_id",
                           "prev_captured_at")
    gap = dates.seconds_between(F.col("captured_at"), F.col("prev_captured_at"))
    return paired.withColumn("gap_s", gap).filter(F.col("gap_s") > max_gap_s)


def sample_captures(grid_df: DataFrame, per_day: int = 2, seed: int = 7) -> DataFrame:
    """A seeded uniform sample of ``per_day`` good captures per source and day.

    Each capture gets a hash of its id and the seed as a random key; the lowest keys
    of a day are taken, so the same seed gives the same sample again.
    """
    good = G.distinct_captures(G.good(grid_df).select("capture_id", *DAY, "captured_at"))
    key = F.xxhash64(F.col("capture_id"), F.lit(seed))
    w = Window.partitionBy(*DAY).orderBy(key, F.col("capture_id"))
    ranked = good.withColumn("_pick", F.row_number().over(w))
    return ranked.filter(F.col("_pick") <= per_day).select("capture_id", *DAY, "captured_at")


def approx_distinct_tickers(grid_df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct codes each source ever showed in a good capture.

    A replayed capture shows no new code, so replays need not be removed first.
    """
    good = G.good(grid_df).select(*DAY, "capture_id", "captured_at", "headers", "rows", "string_headers")
    rows = typed_rows(good).filter(F.col("code").isNotNull())
    return rows.groupBy("source").agg(
        F.approx_count_distinct("code", rsd).cast("double").alias("approx_codes"))


# Arrival of pages at the landing zone ------------------------------------------------

def _capture_times(captures: DataFrame) -> DataFrame:
    return G.distinct_captures(captures.select("capture_id", "source", "captured_at",
                                               "received_at"))


def arrival_lag(captures: DataFrame, late_after_s: int = SCHEDULE_PERIOD_S) -> DataFrame:
    """How late captures reached the landing zone, per source and UTC capture day."""
    c = _capture_times(captures)
    lag = dates.seconds_between(F.col("received_at"), F.col("captured_at"))
    return c.select("source", utc_day(F.col("captured_at")).alias("capture_date"), lag.alias("lag_s")).groupBy(
        "source", "capture_date").agg(
        F.count(F.lit(1)).alias("captures"),
        F.max("lag_s").alias("max_lag_s"),
        F.sum((F.col("lag_s") > late_after_s).cast("long")).alias("late_captures"),
    )


def out_of_order_captures(captures: DataFrame) -> DataFrame:
    """Captures that arrived after a newer page of the same source had arrived.

    A capture c is out of order when some d has a later ``captured_at`` and arrived
    strictly before c.  Ordered by arrival per source, the greatest ``captured_at``
    among strictly earlier arrivals answers this, so one running max replaces any
    pairwise comparison; it is computed per arrival day and carried across days.
    """
    c = _capture_times(captures)
    marked = with_running_max_before(c, "source", utc_day(F.col("received_at")),
                                     F.unix_micros("received_at"), "captured_at",
                                     "newest_before")
    return marked.filter(F.col("newest_before") > F.col("captured_at")).select(
        "capture_id", "source", "captured_at", "received_at", "newest_before")


def replayed_captures(captures: DataFrame) -> DataFrame:
    """Capture ids delivered more than once, with the number of deliveries."""
    return (captures.groupBy("capture_id").agg(F.first("source").alias("source"),
                                               F.count(F.lit(1)).alias("deliveries"))
            .filter(F.col("deliveries") > 1))


def duplicate_content_captures(captures: DataFrame) -> DataFrame:
    """Distinct captures of a source whose pages are byte-for-byte identical.

    Pages are grouped by the SHA-256 digest and length of their text, so the shuffle
    moves fixed-size keys instead of pages.  The id list of a group is part of the
    result, so it grows with the number of identical copies.
    """
    c = captures.filter(F.col("html").isNotNull()).select(
        "capture_id", "source", "captured_at",
        F.sha2("html", 256).alias("_digest"), F.length("html").alias("_len"))
    c = G.distinct_captures(c)
    agg = c.groupBy("source", "_digest", "_len").agg(
        F.min("capture_id").alias("first_capture_id"),
        F.array_sort(F.collect_list("capture_id")).alias("capture_ids"),
        F.count(F.lit(1)).alias("n_captures"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
    )
    return agg.filter(F.col("n_captures") >= 2).select(
        "source", "first_capture_id", "capture_ids", "n_captures", "first_captured_at",
        "last_captured_at")


def failure_streaks(outcomes: DataFrame, min_failures: int = 3) -> DataFrame:
    """Maximal runs of at least ``min_failures`` consecutive failed captures per source.

    ``outcomes`` holds one row per distinct capture: ``capture_id, source,
    captured_at, failed``.  Captures are ordered by (captured_at, capture_id).  A
    run of failures is keyed by the last good capture before it, found with a
    day-bucketed running max (strictly earlier capture times) and, for captures
    sharing one capture time, a window over those peers alone; the failures are
    then grouped by source and key.  No window spans a whole source.
    """
    good_key = F.when(~F.col("failed"), F.struct("captured_at", "capture_id"))
    o = outcomes.withColumn("_good", good_key)
    earlier = with_running_agg(o, "source", utc_day(F.col("captured_at")),
                               F.unix_micros("captured_at"), "_good", "_good_before")
    peers = Window.partitionBy("source", "captured_at").orderBy("capture_id").rowsBetween(
        Window.unboundedPreceding, -1)
    keyed = earlier.withColumn("_run", F.greatest(F.col("_good_before"),
                                                  F.max("_good").over(peers)))
    runs = keyed.filter("failed").groupBy("source", "_run").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min(F.struct("captured_at", "capture_id")).alias("_first"),
        F.max(F.struct("captured_at", "capture_id")).alias("_last"),
    )
    return runs.filter(F.col("failures") >= min_failures).select(
        "source",
        F.col("_first.capture_id").alias("first_capture_id"),
        F.col("_last.capture_id").alias("last_capture_id"),
        "failures",
        F.col("_first.captured_at").alias("started_at"),
        F.col("_last.captured_at").alias("ended_at"),
    )


def capture_outcomes(grid_df: DataFrame) -> DataFrame:
    """One row per distinct capture with whether it failed the checks."""
    return G.distinct_captures(grid_df.select(
        "capture_id", "source", "captured_at", F.col("error").isNotNull().alias("failed")))
