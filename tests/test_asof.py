"""As-of lookups over the fetch log against brute-force versions."""

import os

import pandas as pd

from gridlake.operators import grids as G
from gridlake.plans import jobs
from gridlake.sources import tables


def test_run_timeouts_brute_force(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    runs = tables.read_run_log(spark, root).toPandas().drop_duplicates("run_id")
    ok = runs[runs.status_code == 200]
    expected = {}
    for r in runs[runs.ended_at.isna()].itertuples():
        later = ok[(ok.source == r.source) & (ok.started_at > r.started_at)].started_at
        expected[r.run_id] = later.min() if len(later) else None
    got = {r.run_id: r.next_success_at for r in jobs.run_timeouts(spark, root).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert (got[k] is None and v is None) or pd.Timestamp(got[k]) == pd.Timestamp(v)


def test_composition_asof_brute_force(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    good = (G.good(jobs._grids(spark, root)).select("capture_id", "source", "captured_at")
            .distinct().toPandas())
    runs = tables.read_run_log(spark, root).toPandas().drop_duplicates("run_id")
    expected = {}
    for r in runs.itertuples():
        c = good[(good.source == r.source) & (good.captured_at <= r.scheduled_at)]
        if len(c):
            best = c.sort_values(["captured_at", "capture_id"]).iloc[-1]
            expected[r.run_id] = int(best.capture_id)
        else:
            expected[r.run_id] = None
    got = {r.run_id: r.capture_id for r in jobs.composition_asof(spark, root).collect()}
    assert got == expected


def test_failure_streaks_brute_force(spark, data_root):
    from gridlake.operators import captures as C
    root = os.path.join(data_root, "sf0.01")
    out = C.capture_outcomes(jobs._grids(spark, root)).toPandas()
    expected = set()
    for src, g in out.sort_values(["captured_at", "capture_id"]).groupby("source"):
        run = []
        for r in list(g.itertuples()) + [None]:
            if r is not None and r.failed:
                run.append(r)
                continue
            if len(run) >= 3:
                expected.add((src, run[0].capture_id, run[-1].capture_id, len(run)))
            run = []
    got = {(r.source, r.first_capture_id, r.last_capture_id, r.failures)
           for r in jobs.failure_streaks(spark, root).collect()}
    assert got == expected


def test_failure_streaks_with_equal_capture_times(spark):
    import datetime as dt
    from gridlake.operators import captures as C
    t = dt.datetime(2026, 1, 5, 23, 58)
    nxt = dt.datetime(2026, 1, 6, 0, 3)
    rows = [(1, "X", t, True), (2, "X", t, True), (3, "X", t, False), (4, "X", t, True),
            (5, "X", nxt, True), (6, "X", nxt, True), (7, "Y", t, True)]
    df = spark.createDataFrame(rows, "capture_id long, source string, captured_at timestamp, failed boolean")
    got = sorted((r.source, r.first_capture_id, r.last_capture_id, r.failures)
                 for r in C.failure_streaks(df).collect())
    assert got == [("X", 4, 6, 3)]
