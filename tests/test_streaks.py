"""Repaired failure streaks after every batch, on outcomes made up for the test."""

import datetime as dt
import random

from gridlake.operators import captures as C
from gridlake.plans import ingest as I
from gridlake.plans import store
from gridlake.session import job_folder
from gridlake.streaming import streaks as R


def test_streaks_equal_a_full_search_after_every_batch(spark):
    random.seed(4)
    st, rows = I.Store(job_folder(spark, "t-streaks")), []
    for i in range(240):
        # Source Y shares capture times and has days on which every capture fails.
        source, at = random.choice("XY"), dt.datetime(2026, 1, 5 + i // 40, i % 40 // 2)
        failed = random.random() < 0.6 or (source == "Y" and i // 40 in (2, 3))
        rows.append((i, at, 500 if failed else 200, source, at.date()))
    # A quarter arrives out of order, and some captures twice.
    rows.sort(key=lambda row: row[0] + random.choice([0, 0, 0, 90]))
    frame = "capture_id long, captured_at timestamp, status_code int, source string, snapshot_date date"
    for batch in range(4):
        landed = spark.createDataFrame(rows[max(batch * 60 - 5, 0):batch * 60 + 60], frame)
        full = landed.selectExpr("*", *[f"cast(null as {f.dataType.simpleString()}) as {f.name}"
                                        for f in I.STATUS_SCHEMA if f.name not in landed.columns])
        store.append_new(spark, full, st.status, I.STATUS_SCHEMA)
        for _ in range(2 if batch == 2 else 1):  # the third batch runs again, as after a failure
            R.repair_streaks(spark, st, landed, batch)
        so_far = spark.createDataFrame(rows[:batch * 60 + 60], frame).selectExpr(
            "capture_id", "source", "captured_at", "status_code != 200 as failed")
        found, expected = R.read_repaired_streaks(spark, st), C.failure_streaks(so_far)
        assert sorted(found.collect()) == sorted(expected.select(*found.columns).collect())

    # One more good capture in one streak changes that streak alone.
    first = min(found.collect(), key=lambda r: (r.source, r.started_at))
    at = first.started_at + dt.timedelta(minutes=1)
    split = spark.createDataFrame([(999, at, 200, first.source, at.date())], frame)
    full = split.selectExpr("*", *[f"cast(null as {f.dataType.simpleString()}) as {f.name}"
                                   for f in I.STATUS_SCHEMA if f.name not in split.columns])
    store.append_new(spark, full, st.status, I.STATUS_SCHEMA)
    R.repair_streaks(spark, st, split, 9)
    written = spark.read.parquet(f"{st.root}/streak_log/batch=9").collect()
    assert written and all(first.started_at <= r.started_at <= first.ended_at for r in written)
