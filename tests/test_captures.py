"""Layouts, dated keys and JSON documents of pages made up for the tests."""

import datetime as dt
import json

from gridlake.operators import captures as C
from gridlake.operators import grids as G
from tests.test_html_grids import SOURCES
from tests.test_ingest import CAPS

TEXTS = ["Código", "Ação", "Tipo"]
NIGHT = dt.datetime(2026, 1, 7, 1, 30)  # still the evening before in São Paulo


def captured(spark, html, tz="America/Sao_Paulo"):
    captures = spark.createDataFrame([(1, "X", NIGHT, NIGHT, html), (1, "X", NIGHT, NIGHT, html)], CAPS)
    return captures, spark.createDataFrame([("X", "u", "n", tz, 1, None, TEXTS, "índice")], SOURCES)


def html_table(headers, *rows):
    def line(cells, tag):
        return "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells) + "</tr>"
    return "<table>" + line(headers, "th") + "".join(line(row, "td") for row in rows) + "</table>"


def test_a_layout_lists_each_header_once_with_its_type(spark):
    headers = ["Código", "Part. (%)", "Tipo", "Part. (%)", "Codigo"]
    grids = G.grids(*captured(spark, html_table(headers, ["A", "1", "ON", "2", "B"], ["total"] * 5)))
    (row,) = C.header_layouts(grids).collect()
    assert (row.headers, row.captures) == (headers, 1)
    assert row.columns == ["Código", "Part. (%)", "Tipo", "Codigo"]
    assert row.types == ["string", "double", "string", "double"]


def test_keys_use_the_date_where_the_page_was_captured(spark):
    keys = {tz: C.dated_keys(*captured(spark, None, tz)).collect() for tz in ("America/Sao_Paulo", "UTC")}
    assert [tuple(row) for row in keys["America/Sao_Paulo"]] == [
        (1, "X", dt.date(2026, 1, 6), "raw/2026/01/06/índice_2026-01-06.parquet", "source=X/snapshot_date=2026-01-06")]
    assert [tuple(row)[2:] for row in keys["UTC"]] == [
        (dt.date(2026, 1, 7), "raw/2026/01/07/índice_2026-01-07.parquet", "source=X/snapshot_date=2026-01-07")]


def test_a_grid_is_written_as_one_exact_json_document(spark):
    page = html_table(["Código", "Ação"], ['A "B"', "Ação \\ d'água &amp; cia"], ["", "1.234,5"], ["total", "2"])
    (row,) = C.json_grid_docs(G.grids(*captured(spark, page))).collect()
    assert row.doc == ('{"headers":["Código","Ação"],'
                       '"rows":[["A \\"B\\"","Ação \\\\ d\'água & cia"],["","1.234,5"]]}')
    assert json.loads(row.doc)["rows"][0] == ['A "B"', "Ação \\ d'água & cia"]
