"""The ingest job on pages made up for the tests: winners, failures, replays, reruns."""

import datetime as dt

from gridlake.plans import ingest as I
from gridlake.plans import store
from gridlake.session import job_folder
from tests.test_html_grids import FOOT, SOURCES, page, row

CAPS = "capture_id long, source string, captured_at timestamp, received_at timestamp, html string"


def at(h, m=0):
    return dt.datetime(2026, 1, 6, h, m)


def sources(spark):
    return spark.createDataFrame(
        [("X", "u", "n", "UTC", 2, None, ["Código", "Ação", "Tipo"], "x")], SOURCES)


def table(*codes):
    return page("".join(row(c, "n", "ON", "1", "1") for c in codes) + FOOT)


def snap(spark, st):
    return sorted((r.snapshot_date, r.capture_id, r.row_pos, r.code)
                  for r in store.read_snapshots(spark, st.snapshots).collect())


def test_last_good_capture_wins_whole_day(spark):
    caps = spark.createDataFrame([
        (1, "X", at(9), at(9), table("A1", "B1")),
        (3, "X", at(10), at(13), table("A1")),            # arrives late, still newest
        (2, "X", at(11), at(11), "<html>maintenance</html>"),  # failed, never wins
        (3, "X", at(10), at(13), table("A1")),            # replayed delivery
    ], CAPS)
    st = I.ingest(caps, sources(spark), job_folder(spark, "t-ingest"))
    assert snap(spark, st) == [(dt.date(2026, 1, 6), 3, 0, "A1")]
    status = {r.capture_id: r.status_code for r in
              store.read_or_empty(spark, st.status, I.STATUS_SCHEMA).collect()}
    assert status == {1: 200, 2: 500, 3: 200}


def test_older_late_page_changes_nothing_and_rerun_is_idempotent(spark):
    st = I.Store(job_folder(spark, "t-ingest"))
    first = spark.createDataFrame([(5, "X", at(12), at(12), table("C1", "D1"))], CAPS)
    I.ingest_batch(first, sources(spark), st)
    late = spark.createDataFrame([(6, "X", at(8), at(20), table("E1"))], CAPS)
    I.ingest_batch(late, sources(spark), st)
    before = snap(spark, st)
    assert before == [(dt.date(2026, 1, 6), 5, 0, "C1"), (dt.date(2026, 1, 6), 5, 1, "D1")]
    I.ingest_batch(late, sources(spark), st)
    I.ingest_batch(first, sources(spark), st)
    assert snap(spark, st) == before
    hist = store.read_history(spark, st.history)
    assert sorted(r.capture_id for r in hist.collect()) == [5, 6]
