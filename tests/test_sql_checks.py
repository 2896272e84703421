"""Queries compared with their SQL statement of the same result, run by DuckDB."""

import math
import os

import duckdb
import pytest

from gridlake.operators import captures, gridfiles, legacy, runs
from gridlake.plans import jobs

TABLES = ("captures", "page_sources", "grid_files", "legacy_objects", "run_log")

CASES = [
    (jobs.legacy_versions, legacy.LEGACY_VERSIONS_SQL),
    (jobs.grid_path_dates, gridfiles.GRID_PATH_DATES_SQL),
    (jobs.run_monitor_daily, runs.RUN_MONITOR_DAILY_SQL),
    (jobs.run_capture_match, runs.RUN_CAPTURE_MATCH_SQL),
    (jobs.run_timeouts, runs.RUN_TIMEOUTS_SQL),
    (jobs.arrival_lag, captures.ARRIVAL_LAG_SQL),
    (jobs.replayed_captures, captures.REPLAYED_CAPTURES_SQL),
    (jobs.out_of_order_captures, captures.OUT_OF_ORDER_CAPTURES_SQL),
    (jobs.import_legacy_store, legacy.IMPORT_LEGACY_STORE_SQL),
]


def normalise(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, job, sql):
    folder = os.path.join(data_root, sf)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    df = job(spark, folder)
    expected = con.execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall()
    got = [tuple(r) for r in df.collect()]
    assert rows_of(got) == rows_of(expected)
