"""Stored tables after each run equal a build from all pages so far."""

import datetime as dt

import pytest

from gridlake.operators import dimensions, periods
from gridlake.operators import grids as G
from gridlake.operators.snapshots import snapshot_table
from gridlake.plans import jobs, refresh, store
from gridlake.session import TABLES_SETTING, cut_lineage, job_folder
from tests.test_html_grids import FOOT, page, row
from tests.test_ingest import CAPS, sources
from tests.test_plans import plan_text


def at(day, hour):
    return dt.datetime(2026, 1, day, hour)


def capture(capture_id, day, hour, landed, *names):
    body = "".join(row(code, name, "ON", "1", "1") for code, name in names)
    return capture_id, "X", at(day, hour), at(landed, 20), page(body + FOOT)


# Made up for the test: a normal day, a renamed issuer, a late day, a refreshed day, a replay.
RUNS = [
    [capture(1, 6, 9, 6, ("AAAA3", "Alfa")), capture(2, 9, 9, 9, ("AAAA3", "Alfa SA"), ("BBBB4", "Beta"))],
    [capture(3, 8, 9, 10, ("AAAA3", "Alfa"), ("CCCC3", "Gama"))],
    [capture(4, 9, 12, 11, ("AAAA3", "Alfa")), capture(5, 9, 8, 11, ("DDDD3", "Delta"))],
    [capture(3, 8, 9, 10, ("AAAA3", "Alfa"), ("CCCC3", "Gama"))],
]


def rows(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)


@pytest.fixture(scope="module")
def kept(spark):
    """The tables after all runs, checked after each."""
    kept, seen = refresh.Tables(job_folder(spark, "t-refresh")), []
    for run, landed in enumerate(RUNS, 1):
        seen += landed
        refresh.refresh(spark.createDataFrame(landed, CAPS), sources(spark), kept, run)
        good = cut_lineage(G.good(G.distinct_captures(G.grids(spark.createDataFrame(seen, CAPS), sources(spark)))))
        whole = snapshot_table(good)
        assert rows(store.read_snapshots(spark, kept.raw.snapshots)) == rows(whole)
        assert rows(spark.read.parquet(kept.derived("tickers"))) == rows(dimensions.ticker_dimension_scd2(whole))
        assert rows(spark.read.parquet(kept.derived("periods"))) == rows(periods.composition_periods(good))
        newest = max(r.snapshot_date for r in whole.collect())
        current = store.read_snapshots(spark, kept.derived("current"))
        assert rows(current) == rows(whole.filter(whole.snapshot_date == newest))
    return kept


def test_only_days_with_a_new_winner_count_as_changed(spark, kept):
    changes = sorted((r.run, r.snapshot_date.day, r.prev_capture_id, r.capture_id, r.rows_stored)
                     for r in refresh.read_changes(spark, kept).collect())
    assert changes == [(1, 6, None, 1, 1), (1, 9, None, 2, 2), (2, 8, None, 3, 2), (3, 9, 2, 4, 1)]


def test_reports_read_the_stored_table_and_no_page(spark, kept):
    spark.conf.set(TABLES_SETTING, kept.root)
    try:
        report = jobs.share_type_summary(spark, "/no/such/folder")
        assert "html" not in plan_text(report)
        assert report.count() == 3
    finally:
        spark.conf.unset(TABLES_SETTING)
