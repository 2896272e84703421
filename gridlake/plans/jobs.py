"""Ready-to-run jobs: each takes a session and the folder of input tables.

The folder holds one ``<name>.parquet`` per table (``captures``, ``page_sources``,
``grid_files``, ``legacy_objects``, ``run_log``).  Jobs that must store tables write
them under a new folder in the session's shared checkpoint location and return what
they stored, read back; the others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridlake.operators import captures as C
from gridlake.operators import composition as M
from gridlake.operators import dimensions as D
from gridlake.operators import gridfiles as GF
from gridlake.operators import known as K
from gridlake.operators import layouts as Y
from gridlake.operators import legacy as L
from gridlake.operators import periods as P
from gridlake.operators import refined as RH
from gridlake.operators import replication as X
from gridlake.operators import restored as W
from gridlake.operators import runs as R
from gridlake.operators import sketches as S
from gridlake.operators import trading as T
from gridlake.operators import grids as G
from gridlake.operators.records import all_cells, page_columns, page_rows
from gridlake.operators.snapshots import day_winners, snapshot_table
from gridlake.plans import ingest as I
from gridlake.plans import refresh, store
from gridlake.session import cut_lineage, job_folder, lasting_folder
from gridlake.sources import tables


def _grids(spark: SparkSession, root: str, keep_uncapped: bool = False) -> DataFrame:
    return G.grids(tables.read_captures(spark, root), tables.read_page_sources(spark, root),
                   keep_uncapped=keep_uncapped)


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The daily snapshot table that the reports read.

    Where the session names a folder of lasting tables (``spark.gridlake.tables``) that
    ``refresh`` has filled, this is the table stored there, and no page is parsed.  Otherwise
    it is computed from the captures and materialised once in the shared checkpoint folder.
    """
    kept = lasting_folder(spark, refresh.SNAPSHOTS)
    if kept and store.path_exists(spark, kept):
        return store.read_snapshots(spark, kept)
    return cut_lineage(snapshot_table(_grids(spark, root)))


# Page extraction and checks ----------------------------------------------------------

def extract_grids(spark: SparkSession, root: str) -> DataFrame:
    return C.extract_grids(tables.read_captures(spark, root))


def drop_footer_rows(spark: SparkSession, root: str) -> DataFrame:
    return C.drop_footer_rows(tables.read_captures(spark, root), tables.read_page_sources(spark, root))


def limit_rows(spark: SparkSession, root: str) -> DataFrame:
    return C.limit_rows(tables.read_captures(spark, root), tables.read_page_sources(spark, root))


def row_counts(spark: SparkSession, root: str, observation: Observation | None = None) -> DataFrame:
    """Rows seen and kept per capture; pass an ``Observation`` to receive job totals."""
    return C.row_counts(tables.read_captures(spark, root), tables.read_page_sources(spark, root),
                        observation or Observation("row_counts"))


def reject_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Rejected captures, written as a quarantine table and read back."""
    out = job_folder(spark, "quarantine")
    C.reject_malformed(_grids(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def header_layouts(spark: SparkSession, root: str) -> DataFrame:
    return C.header_layouts(_grids(spark, root))


def typed_records(spark: SparkSession, root: str) -> DataFrame:
    return C.typed_records(_grids(spark, root))


def parse_number_cells(spark: SparkSession, root: str) -> DataFrame:
    return C.parse_number_cells(_grids(spark, root))


def latest_per_day(spark: SparkSession, root: str) -> DataFrame:
    return C.latest_per_day(_grids(spark, root))


def dated_keys(spark: SparkSession, root: str) -> DataFrame:
    return C.dated_keys(tables.read_captures(spark, root), tables.read_page_sources(spark, root))


def error_rates_daily(spark: SparkSession, root: str) -> DataFrame:
    return C.error_rates_daily(_grids(spark, root))


def intraday_versions(spark: SparkSession, root: str) -> DataFrame:
    return C.intraday_versions(_grids(spark, root))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return C.schema_drift(_grids(spark, root))


def capture_gaps(spark: SparkSession, root: str) -> DataFrame:
    return C.capture_gaps(_grids(spark, root))


def sample_captures(spark: SparkSession, root: str) -> DataFrame:
    return C.sample_captures(_grids(spark, root))


def approx_distinct_tickers(spark: SparkSession, root: str) -> DataFrame:
    return C.approx_distinct_tickers(_grids(spark, root))


def arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    return C.arrival_lag(tables.read_captures(spark, root))


def out_of_order_captures(spark: SparkSession, root: str) -> DataFrame:
    return C.out_of_order_captures(tables.read_captures(spark, root))


def replayed_captures(spark: SparkSession, root: str) -> DataFrame:
    return C.replayed_captures(tables.read_captures(spark, root))


def duplicate_content_captures(spark: SparkSession, root: str) -> DataFrame:
    return C.duplicate_content_captures(tables.read_captures(spark, root))


# The ingest job and its stored tables --------------------------------------------------

def run_ingest(spark: SparkSession, root: str) -> I.Store:
    """Ingest every capture under ``root`` into a new store; returns its folders."""
    return I.ingest(tables.read_captures(spark, root), tables.read_page_sources(spark, root),
                    job_folder(spark, "store"))


def ingest_captures(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch ingest and return the stored snapshot table."""
    st = run_ingest(spark, root)
    return store.read_snapshots(spark, st.snapshots)


def ingest_status(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch ingest and return the status table stored beside the snapshots."""
    return I.read_status(spark, run_ingest(spark, root))


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch ingest and report what it did per source; the sums are the job's totals."""
    captures = tables.read_captures(spark, root)
    return I.source_report(spark, run_ingest(spark, root), captures)


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch ingest and return its history table as numbered day versions."""
    st = run_ingest(spark, root)
    return I.read_history_versions(spark, st)


def backfill_days(spark: SparkSession, root: str, first_day: str = "2026-01-12",
                  last_day: str = "2026-01-18") -> DataFrame:
    """Rebuild a range of days from the stored history and return those days.

    The store is first filled by the batch ingest; the range is then rebuilt from
    the history table alone, and only its days are overwritten.
    """
    st = run_ingest(spark, root)
    I.backfill(spark, st, first_day, last_day)
    snaps = store.read_snapshots(spark, st.snapshots)
    return snaps.filter(snaps.snapshot_date.between(first_day, last_day))


def snapshot_all_columns(spark: SparkSession, root: str) -> DataFrame:
    """Store each day's final table with all columns its page shows; return the cells.

    Pages with the same columns share a table, partitioned by source and day.  Its ``page``
    column has one typed field per header, named as on the page.
    """
    keys = (*store.DAY, "capture_id")
    slim = G.good(_grids(spark, root)).select(*keys, "captured_at", "rows",
                                              page_columns(F.col("headers"), F.col("string_headers")).alias("columns"))
    winners = cut_lineage(day_winners(slim).withColumn("layout", F.xxhash64("columns")))
    out = job_folder(spark, "all_columns")
    # One write per page layout; there are few, as indexes share their page design.
    for layout in winners.select("layout", "columns").distinct().collect():
        rows = page_rows(winners.filter(F.col("layout") == layout["layout"]), layout["columns"], keys)
        store.balanced(rows, store.DAY).write.partitionBy(*store.DAY).parquet(f"{out}/layout={layout['layout']}")
    return all_cells(winners, keys)


def composition_periods(spark: SparkSession, root: str) -> DataFrame:
    """Condense the capture history to periods, kept as a table, and read back."""
    slim = G.good(_grids(spark, root)).select("capture_id", "source", "captured_at", "headers", "rows",
                                              "string_headers")
    out = job_folder(spark, "periods")
    P.composition_periods(cut_lineage(slim)).write.parquet(out)
    return spark.read.parquet(out)


def snapshot_as_known(spark: SparkSession, root: str) -> DataFrame:
    """What the store held for each day at any past moment, kept as a table, and read back."""
    slim = G.good(_grids(spark, root)).select("capture_id", *store.DAY, "captured_at", "received_at", "headers",
                                              "rows", "string_headers")
    out = job_folder(spark, "as_known")
    K.snapshot_as_known(cut_lineage(slim)).write.parquet(out)
    return spark.read.parquet(out)


def header_matches(spark: SparkSession, root: str) -> DataFrame:
    return Y.header_matches(cut_lineage(G.good(_grids(spark, root)).select("source", "headers", "rows", "string_headers")))


def footer_detection(spark: SparkSession, root: str) -> DataFrame:
    return Y.footer_detection(tables.read_captures(spark, root), tables.read_page_sources(spark, root))


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    return T.trading_calendar(_grids(spark, root))


def trading_day_history(spark: SparkSession, root: str) -> DataFrame:
    """Each trading day's own table, kept by source and trading day, and read back."""
    rows = T.trading_day_history(_grids(spark, root))
    out = lasting_folder(spark, "derived/trading_days") or job_folder(spark, "trading_days")
    store.balanced(rows, ("source", "trading_date")).write.mode("overwrite").partitionBy(
        "source", "trading_date").option("partitionOverwriteMode", "static").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


def restore_lost_weights(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the weights that pages failed to print, and return the estimates.

    The daily tables with the estimates filled in and marked are kept apart from the raw ones.
    """
    marked = cut_lineage(W.marked_snapshots(_grids(spark, root)))
    restored = cut_lineage(W.restore_lost_weights(marked))
    out = lasting_folder(spark, "derived/restored") or job_folder(spark, "restored")
    store.balanced(W.with_restored(marked, restored), ("snapshot_date",)).write.mode("overwrite").partitionBy(
        "snapshot_date").option("partitionOverwriteMode", "static").parquet(out)
    return restored.drop("row_pos")


def json_grid_dump(spark: SparkSession, root: str) -> DataFrame:
    """Write each good grid as a JSON line, partitioned by source and day, and return them."""
    docs = C.json_grid_docs(_grids(spark, root))
    out = job_folder(spark, "grid_json")
    staged = job_folder(spark, "grid_json_rows")
    docs.write.parquet(staged)
    docs = spark.read.parquet(staged)
    lines = store.balanced(docs.select("doc", *store.DAY), store.DAY)
    lines.write.partitionBy(*store.DAY).text(out)
    return docs.select("capture_id", "source", "snapshot_date", "doc")


def refresh_stored_tables(spark: SparkSession, root: str,
                          moments: tuple[str, ...] = ("2026-01-19", "2026-02-02", "2026-02-16")) -> DataFrame:
    """Fill new stored tables in several runs, and return every day that each run changed.

    Each run takes the pages that landed since the one before, up to its moment (midnight,
    UTC); a last run takes the rest.
    """
    captures, sources = tables.read_captures(spark, root), tables.read_page_sources(spark, root)
    kept = refresh.Tables(job_folder(spark, "tables"))
    landed, bounds = F.col("received_at"), [F.to_timestamp(F.lit(f"{m}T00:00:00Z")) for m in moments]
    for run, (low, high) in enumerate(zip([None, *bounds], [*bounds, None], strict=True), 1):
        due = captures if low is None else captures.filter(landed >= low)
        refresh.refresh(due if high is None else due.filter(landed < high), sources, kept, run)
    return refresh.read_changes(spark, kept)


# Reports over the snapshot table -------------------------------------------------------

def share_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.share_type_summary(snapshots(spark, root))


def daily_weight_totals(spark: SparkSession, root: str) -> DataFrame:
    return M.daily_weight_totals(snapshots(spark, root))


def membership_changes(spark: SparkSession, root: str) -> DataFrame:
    return M.membership_changes(snapshots(spark, root))


def weight_changes(spark: SparkSession, root: str) -> DataFrame:
    return M.weight_changes(snapshots(spark, root))


def weight_attribution(spark: SparkSession, root: str) -> DataFrame:
    return M.weight_attribution(snapshots(spark, root))


def ticker_correlations(spark: SparkSession, root: str) -> DataFrame:
    return M.ticker_correlations(snapshots(spark, root))


def weight_drift_by_issuer(spark: SparkSession, root: str) -> DataFrame:
    """Weight of each issuer group, formed over the whole snapshot table, per index and day."""
    snaps = snapshots(spark, root)
    return M.weight_drift_by_issuer(snaps, D.issuer_groups(snaps))


def qty_rebalances(spark: SparkSession, root: str) -> DataFrame:
    return M.qty_rebalances(snapshots(spark, root))


def top_weights(spark: SparkSession, root: str) -> DataFrame:
    return M.top_weights(snapshots(spark, root))


def concentration(spark: SparkSession, root: str) -> DataFrame:
    return M.concentration(snapshots(spark, root))


def membership_spells(spark: SparkSession, root: str) -> DataFrame:
    return M.membership_spells(snapshots(spark, root))


def cross_index_membership(spark: SparkSession, root: str) -> DataFrame:
    return M.cross_index_membership(snapshots(spark, root))


def issuer_classes(spark: SparkSession, root: str) -> DataFrame:
    return M.issuer_classes(snapshots(spark, root))


def sector_weights(spark: SparkSession, root: str) -> DataFrame:
    return M.sector_weights(snapshots(spark, root))


def approx_weight_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_weight_quantiles(snapshots(spark, root))


def source_overlap(spark: SparkSession, root: str) -> DataFrame:
    return M.source_overlap(snapshots(spark, root))


def ticker_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tickers per source and month, merged from daily sketches that are kept as a table."""
    table = lasting_folder(spark, "derived/sketches") or job_folder(spark, "sketches")
    S.daily_sketches(snapshots(spark, root)).write.mode("overwrite").parquet(table)
    month = F.trunc("snapshot_date", "month").alias("month")
    return S.distinct_tickers(spark.read.parquet(table), "source", month)


def current_composition(spark: SparkSession, root: str) -> DataFrame:
    """Each source's most recent day, kept in a table of its own and read back."""
    table = lasting_folder(spark, "derived/current") or job_folder(spark, "current")
    store.upsert_current(snapshots(spark, root), table)
    return store.read_snapshots(spark, table)


def index_replication(spark: SparkSession, root: str) -> DataFrame:
    """The mix of other indexes that comes closest to each index's current weights."""
    return X.index_replication(current_composition(spark, root))


def weight_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return M.weight_anomalies(snapshots(spark, root))


# The old versioned store ------------------------------------------------------------

def import_legacy_store(spark: SparkSession, root: str) -> DataFrame:
    return L.import_legacy_store(tables.read_legacy_objects(spark, root),
                                 tables.read_page_sources(spark, root))


def legacy_versions(spark: SparkSession, root: str) -> DataFrame:
    return L.legacy_versions(tables.read_legacy_objects(spark, root))


def legacy_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return L.legacy_reconcile(import_legacy_store(spark, root), snapshots(spark, root))


def unified_daily_history(spark: SparkSession, root: str) -> DataFrame:
    return L.unified_daily_history(snapshots(spark, root), import_legacy_store(spark, root))


# Stored JSON grid files ---------------------------------------------------------------

def import_grid_files(spark: SparkSession, root: str) -> DataFrame:
    """Type the last write of each source-day into the partitioned snapshot layout.

    Failing winners are written to a quarantine table beside it; the typed rows are
    returned as stored.
    """
    files = tables.read_grid_files(spark, root)
    checked = cut_lineage(GF.checked_winners(files, tables.read_page_sources(spark, root)))
    out = job_folder(spark, "grid_import")
    (checked.filter(F.col("error").isNotNull())
     .select("source", "snapshot_date", "file_id", "path", "written_at", "error")
     .write.parquet(f"{out}/quarantine"))
    typed = GF.typed_rows(checked.filter(F.col("error").isNull()), keys=GF.GRID_FILE_KEYS)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (typed.repartition(tasks, "source", "snapshot_date").write
     .partitionBy("source", "snapshot_date").parquet(f"{out}/snapshots"))
    stored = spark.read.parquet(f"{out}/snapshots")
    return stored.select(*GF.GRID_FILE_KEYS, "row_pos", *GF.RECORD_NAMES)


def grid_file_versions(spark: SparkSession, root: str) -> DataFrame:
    return GF.grid_file_versions(tables.read_grid_files(spark, root))


def grid_file_errors(spark: SparkSession, root: str) -> DataFrame:
    """Failing grid writes, written as a quarantine table and read back."""
    out = job_folder(spark, "grid_quarantine")
    GF.grid_file_errors(tables.read_grid_files(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def grid_path_dates(spark: SparkSession, root: str) -> DataFrame:
    return GF.grid_path_dates(tables.read_grid_files(spark, root))


def refined_history(spark: SparkSession, root: str, table: str = "refined_history") -> DataFrame:
    """Merge all stored daily tables into the refined one, and register it as ``table``.

    Where the session names a folder of lasting tables, the refined table is replaced there;
    otherwise each run writes a new folder and then points the table's name at it.
    """
    history = RH.with_grid_files(unified_daily_history(spark, root), import_grid_files(spark, root))
    out = lasting_folder(spark, "derived/refined") or job_folder(spark, "refined")
    store.balanced(RH.refine(cut_lineage(history)), ("snapshot_date",)).write.mode("overwrite").parquet(out)
    store.register(spark, table, out)
    return spark.read.parquet(out)


# The fetch log -------------------------------------------------------------------------

def run_monitor_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.run_monitor_daily(tables.read_run_log(spark, root))


def run_timeouts(spark: SparkSession, root: str) -> DataFrame:
    return R.run_timeouts(tables.read_run_log(spark, root))


def parse_run_bodies(spark: SparkSession, root: str) -> DataFrame:
    return R.parse_run_bodies(tables.read_run_log(spark, root))


def run_capture_match(spark: SparkSession, root: str) -> DataFrame:
    return R.run_capture_match(tables.read_run_log(spark, root), tables.read_captures(spark, root))


def composition_asof(spark: SparkSession, root: str) -> DataFrame:
    good = G.good(_grids(spark, root)).select("capture_id", "source", "captured_at")
    return R.composition_asof(tables.read_run_log(spark, root), good)


# Ticker dimensions -----------------------------------------------------------------------

def issuer_groups(spark: SparkSession, root: str) -> DataFrame:
    return D.issuer_groups(snapshots(spark, root))


def ticker_dimension_scd2(spark: SparkSession, root: str) -> DataFrame:
    """The ticker dimension, built and kept as a table, and read back."""
    table = lasting_folder(spark, "derived/tickers") or job_folder(spark, "tickers")
    return store.merge_dimension(snapshots(spark, root), table)


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of three or more consecutive failed captures per source."""
    return C.failure_streaks(C.capture_outcomes(_grids(spark, root)))
