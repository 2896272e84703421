"""The refined history, tables with all page columns, and correlations, on rows made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlake.operators import composition, records, refined
from gridlake.plans import store
from gridlake.session import job_folder

D6, D7 = dt.date(2026, 1, 6), dt.date(2026, 1, 7)
HISTORY = ("source string, snapshot_date date, origin string, row_pos int, code string, name string, "
           "share_type string, sector string, theoretical_qty double, weight_pct double")


def test_codes_and_sectors_are_restored_where_they_can_be_told(spark):
    rows = [("X", D6, "legacy", 0, None, "Alfa", "ON  EJ NM", None), ("X", D7, "capture", 0, "A3", "Alfa", "ON  EJ NM", None),
            ("Y", D6, "capture", 0, "A3", "Other", "ON", "Old"), ("Y", D7, "capture", 0, "A3", "Other", "ON", "New"),
            ("Z", D7, "capture", 0, "A3", "Other", None, "Newer"),
            ("X", D6, "legacy", 1, None, "Beta", "PN", None), ("X", D7, "capture", 1, "B3", "Beta", "PN", None),
            ("X", D7, "capture", 2, "B4", "Beta", "PN", None), ("Z", D6, "legacy", 1, None, "Other", None, None)]
    history = spark.createDataFrame([(*r, 1.0, 1.0) for r in rows], HISTORY)
    found = {(r.source, r.snapshot_date, r.row_pos): (r.code, r.code_restored, r.share_class, r.flags, r.sector)
             for r in refined.refine(history).collect()}
    assert len(found) == len(rows)
    assert found["X", D6, 0] == ("A3", True, "ON", ["EJ", "NM"], "New")
    assert found["X", D7, 0] == ("A3", False, "ON", ["EJ", "NM"], "New")
    assert found["Y", D6, 0] == ("A3", False, "ON", [], "Old")
    assert found["X", D6, 1] == (None, False, "PN", [], None)  # two codes share the name
    assert found["Z", D6, 1] == (None, False, None, [], None)  # a null share type equals nothing


def test_grid_files_add_only_missing_days(spark):
    history = spark.createDataFrame([("X", D6, "capture", 0, "A", "n", "ON", None, 1.0, 1.0)], HISTORY)
    files = spark.createDataFrame([("X", day, None, 0, "B", "n", "ON", None, 1.0, 1.0) for day in (D6, D7)], HISTORY)
    rows = refined.with_grid_files(history, files.drop("origin")).collect()
    assert sorted((r.snapshot_date, r.origin, r.code) for r in rows) == [(D6, "capture", "A"), (D7, "grid_file", "B")]


def test_a_registered_name_follows_the_newest_folder(spark):
    for n in (2, 3):
        folder = job_folder(spark, "t-register")
        spark.range(n).write.parquet(folder)
        store.register(spark, "registered_for_test", folder)
        assert spark.table("registered_for_test").count() == n


def test_every_header_becomes_a_typed_column(spark):
    # "Peso" stands twice: it is one column, read from its last place. The last cell has no header.
    grid = spark.createDataFrame([(1, ["Codigo", "Peso", "source", "Peso"], [["A", "1", "2,5", "1.000,5", "x"]])],
                                 "capture_id long, headers array<string>, rows array<array<string>>")
    grid = grid.withColumn("columns", records.page_columns(F.col("headers"), F.array(F.lit("Codigo"))))
    cells = records.all_cells(grid, ("capture_id",)).collect()
    assert sorted(tuple(c)[2:] for c in cells) == [
        ("Codigo", 0, "A", None), ("Peso", 1, None, 1000.5), ("source", 2, None, 2.5)]
    page = records.page_rows(grid, grid.first().columns, ("capture_id",)).select("page.*")
    assert page.dtypes == [("Codigo", "string"), ("Peso", "double"), ("source", "double")]
    assert tuple(page.first()) == ("A", 1000.5, 2.5)


def test_correlation_of_price_moves(spark):
    prices = {"A": [1, 2, 3, 2, 5], "B": [2, 3, 5, 3, 4], "C": [1, 2, 4, 8, 16], "D": [1, 2, 3, None, None]}
    rows = [("X", D6 + dt.timedelta(days=i), 0, code, float(p), 1.0)
            for code, path in prices.items() for i, p in enumerate(path) if p]
    table = spark.createDataFrame(rows, "source string, snapshot_date date, row_pos int, code string, "
                                        "weight_pct double, theoretical_qty double")
    found = {(r.code_a, r.code_b): (r.days, r.corr) for r in composition.ticker_correlations(table).collect()}
    a, b = (np.diff(np.log(prices[c])) for c in "AB")
    assert found == {("A", "B"): (4, pytest.approx(np.corrcoef(a, b)[0, 1])), ("A", "C"): (4, None), ("B", "C"): (4, None)}
