"""Missing-page alerts, with either stream ahead, on runs and pages made up for the test."""

import datetime as dt

import pytest

from gridlake.session import job_folder
from gridlake.sources import tables
from gridlake.streaming import promises


def at(minute):
    return dt.datetime(2026, 1, 6, 9 + minute // 60, minute % 60)


def run(run_id, capture_id, ended, code=200):
    return run_id, "X", at(0), at(0), ended, code, capture_id, None


# Run b's page is late, c's never lands, d's is promised twice, f's deadline is still open.
RUNS = [[run("a", 1, at(1)), run("a", 1, at(1)), run("b", 2, at(2)), run("c", 3, at(3)), run("x", 9, None)],
        [run("d", 4, at(4)), run("e", 4, at(30)), run("y", 8, at(4), 500), run("z", None, at(4)), run("f", 7, at(115))]]
PAGES = [[(1, at(6)), (1, at(6)), (4, at(10))], [(2, at(12)), (6, at(120))]]
BROKEN = [("b", at(7)), ("c", at(8)), ("d", at(9))]


@pytest.mark.parametrize("order", ["rrpp", "pprr", "rprp"])
def test_each_broken_promise_gives_one_alert(spark, order):
    root, runs, pages = (job_folder(spark, f"t-{name}") for name in ("alerts", "runs", "pages"))
    left = {"r": list(RUNS), "p": list(PAGES)}
    for folder, schema in ((runs, tables.RUN_LOG), (pages, tables.CAPTURES)):
        spark.createDataFrame([], schema).write.parquet(folder)
    for side in order:
        landed = left[side].pop(0)
        if side == "r":
            spark.createDataFrame(landed, tables.RUN_LOG).coalesce(1).write.mode("append").parquet(runs)
        else:
            rows = [{"capture_id": i, "received_at": received} for i, received in landed]
            spark.createDataFrame(rows, tables.CAPTURES).coalesce(1).write.mode("append").parquet(pages)
        promises.stream_missing_pages(spark, runs, pages, root).awaitTermination()
    assert sorted((r.run_id, r.due_at) for r in promises.read_missing_pages(spark, root).collect()) == BROKEN
