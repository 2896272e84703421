"""Stored tables over several batches, on rows made up for the tests."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from gridlake.functions import json
from gridlake.operators import gridfiles, runs
from gridlake.plans import ingest as I
from gridlake.plans import store
from gridlake.session import job_folder, small_side, stored, temporary_tables
from tests.test_ingest import CAPS, at, sources, table
from tests.test_plans import plan_text


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_one_winner_a_day_in_either_arrival_order(spark, order):
    st = I.Store(job_folder(spark, "t-winner"))
    for capture in order:
        batch = spark.createDataFrame([(capture, "X", at(8 + capture), at(20), table("A1"))], CAPS)
        I.ingest_batch(batch, sources(spark), st)
    assert {r.capture_id: r.is_winner for r in I.read_status(spark, st).collect()} == {1: False, 2: True}


def test_history_scan_names_the_days_it_needs(spark):
    st = I.Store(job_folder(spark, "t-days"))
    I.ingest_batch(spark.createDataFrame([(1, "X", at(9), at(9), table("A1"))], CAPS), sources(spark), st)
    days = spark.createDataFrame([("X", dt.date(2026, 1, 6))], "source string, snapshot_date date")
    plan = plan_text(I.history_grids(spark, st, days))
    assert re.search(r"PartitionFilters: \[[^\]]*2026-01-06", plan)


def test_tables_of_a_block_go_when_it_ends(spark):
    with temporary_tables(spark):
        path = stored(spark.range(3), "t-block").inputFiles()[0].rsplit("/", 1)[0]
        assert store.path_exists(spark, path)
    assert not store.path_exists(spark, path)


def test_a_side_above_the_limit_gives_the_same_rows_without_broadcast(spark):
    left, right = spark.range(50), spark.range(20, 60)
    small, large = (left.join(small_side(right, limit), "id") for limit in (1 << 20, 10))
    assert sorted(small.collect()) == sorted(large.collect())


def test_current_table_keeps_the_newest_day(spark):
    path = job_folder(spark, "t-current")
    for day, code in ((7, "NEW"), (6, "OLD"), (8, "NEWEST"), (8, "NEWEST")):
        rows = spark.createDataFrame([{"source": "X", "snapshot_date": dt.date(2026, 1, day), "code": code}],
                                     store.SNAPSHOT_SCHEMA)
        store.upsert_current(rows, path)
    assert [r.code for r in store.read_snapshots(spark, path).collect()] == ["NEWEST"]


# Bodies made up for the test: what a lenient reader would let pass.
BODIES = {
    '{"headers": ["a"], "rows": [["1"]]}': (None, True),
    '{"headers": ["a"], "rows": [["1"]]} x': ("invalid_json", False),
    "{'headers': ['a'], 'rows': [['1']]}": ("invalid_json", False),
    '{"headers": ["a"], "rows": [[NaN]]}': ("invalid_json", False),
    '{"headers": ["a"], "rows": [[1]]}': ("invalid_json", True),
    '{"headers": ["a"], "rows": [[null]]}': ("invalid_json", True),
    '{"headers": ["a"], "rows": [{"b": "1"}]}': ("invalid_json", True),
    '{"headers": ["a"], "rows": []}': ("no_rows", True),
    '{"headers": [], "rows": []}': ("no_headers", True),
}


def test_grid_bodies_are_read_strictly(spark):
    files = spark.createDataFrame([(i, f"p{i}", dt.datetime(2026, 1, 6), body) for i, body in enumerate(BODIES)],
                                  "file_id long, path string, written_at timestamp, body string")
    errors = {r.file_id: r.error for r in gridfiles.grid_file_errors(files).collect()}
    valid = {r.last_file_id: r.last_valid for r in gridfiles.grid_file_versions(files).collect()}
    assert [(errors.get(i), valid[i]) for i in range(len(BODIES))] == list(BODIES.values())


def test_run_fields_need_their_type(spark):
    bodies = ['{"status": "success", "captureId": 7}', '{"status": 200}', "{'status': 'success'}",
              '{"status": "success"} x', None]
    doc = json.document(F.col("value"))
    read = spark.createDataFrame([(b,) for b in bodies], "value string").select(
        json.field(doc, "status", "string"), json.field(doc, "captureId", "bigint"))
    assert list(map(tuple, read.collect())) == [("success", 7), *[(None, None)] * 4]


def test_run_monitor_multiplies_no_rows(spark, small_dir):
    report = runs.run_monitor_daily(spark.read.parquet(f"{small_dir}/run_log.parquet"))
    assert "Expand" not in plan_text(report)
