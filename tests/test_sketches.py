"""Merged daily sketches against exact counts, on holdings made up for the test."""

import datetime as dt
import random

from gridlake.operators import sketches


def test_merged_sketches_count_each_ticker_once(spark):
    random.seed(2)
    rows = [(source, dt.date(2026, 1, day), f"T{random.randrange(900)}") for source in "XY"
            for day in range(1, 21) for _ in range(80)] + [("X", dt.date(2026, 1, 1), None)]
    daily = sketches.daily_sketches(spark.createDataFrame(rows, "source string, snapshot_date date, code string"))
    first, last = dt.date(2026, 1, 4), dt.date(2026, 1, 15)
    for row in sketches.distinct_tickers(daily, "source", first=first, last=last).collect():
        exact = len({code for source, day, code in rows if source == row.source and first <= day <= last})
        assert row.tables == 12 and abs(row.approx_tickers - exact) <= 0.05 * exact
    assert sketches.distinct_tickers(daily.limit(0), "source").count() == 0
