"""Page extraction on small pages made up for the tests."""

from pyspark.sql import types as T

from gridlake.operators import grids as G

SOURCES = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("index_name", T.StringType()), T.StructField("tz", T.StringType()),
    T.StructField("footer_rows", T.IntegerType()), T.StructField("row_cap", T.IntegerType()),
    T.StructField("string_headers", T.ArrayType(T.StringType())),
    T.StructField("file_prefix", T.StringType()),
])

HEAD = ("<tr><th>Código</th><th>Ação</th><th>Tipo</th><th>Qtde. Teórica</th>"
        "<th>Part. (%)</th></tr>")


def row(*cells):
    return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


def page(body, before=""):
    return f"<html><body>{before}<table class=\"t\">{HEAD}{body}</table></body></html>"


FOOT = row("Quantidade Teórica Total", "", "", "1.000", "100,000") + row("Redutor", "", "", "", "")


def grid_rows(spark, pages, footer=2, cap=None):
    caps = spark.createDataFrame(
        [(i, "X", None, None, p) for i, p in enumerate(pages)],
        "capture_id long, source string, captured_at timestamp, received_at timestamp, html string")
    src = spark.createDataFrame(
        [("X", "u", "n", "UTC", footer, cap, ["Código", "Ação", "Tipo"], "x")], SOURCES)
    out = G.grids(caps, src).orderBy("capture_id").collect()
    return {r.capture_id: r for r in out}


def test_cells_are_cleaned_and_footer_dropped(spark):
    body = (row("\n  ABCD3&nbsp;", "<b>Foo &amp; Bar</b>", "ON<!-- -->  NM", "1.234", "0,5")
            + row("EFGH4", "Baz", "PN", "10", "99,5") + FOOT)
    g = grid_rows(spark, [page(body)])[0]
    assert g.error is None
    assert g.headers == ["Código", "Ação", "Tipo", "Qtde. Teórica", "Part. (%)"]
    assert g.rows_seen == 4 and g.rows_kept == 2
    assert g.rows[0] == ["ABCD3", "Foo & Bar", "ON  NM", "1.234", "0,5"]


def test_tables_in_comments_and_scripts_are_ignored(spark):
    hidden = "<!-- <table><tr><th>old</th></tr></table> --><script>var t='<table>';</script>"
    g = grid_rows(spark, [page(row("A1", "a", "ON", "1", "1") + FOOT, before=hidden)])[0]
    assert g.error is None and g.headers[0] == "Código"


def test_rejections_in_order(spark):
    pages = [
        "<html><body>maintenance</body></html>",
        page(row("<table><tr><td>x</td></tr></table>", "a", "ON", "1", "1") + FOOT),
        "<table><tr><td>Código</td></tr>" + row("A1") + FOOT + "</table>",
        page(FOOT).replace("<th>Tipo</th>", "<th>Tipo</th><th>TIPO</th>"),
        page(FOOT),
        page(row("A1", "a", "ON", "1") + FOOT),
    ]
    got = [grid_rows(spark, pages)[i].error for i in range(len(pages))]
    assert got == ["no_table", "nested_table", "no_headers", "ambiguous_headers", "no_rows",
                   "short_row"]


def test_row_cap_keeps_first_rows(spark):
    body = "".join(row(f"T{i}", "n", "ON", "1", "1") for i in range(5)) + FOOT
    g = grid_rows(spark, [page(body)], cap=3)[0]
    assert [r[0] for r in g.rows] == ["T0", "T1", "T2"]
    assert g.rows_kept == 5 and g.rows_capped == 3


def test_cell_texts_match_a_plain_reading(spark):
    # Made-up cells: tags, entities, ">" in a quoted value, and every white space at the ends.
    blanks = " \t\n\x0b\f\r\u00a0\u1680\u2003\u202f\u205f\u3000\u2028\u2029\ufeff"
    cells = ["1.234,5", f"{blanks}a b{blanks}", blanks, "", "&nbsp;x&nbsp;", "&amp;lt;", "a &lt; b", "<b>x</b> y",
             '<i title="a > b">z</i>', "\u200bk\u0085", "a<br>b", " </t d> "]
    want = ["1.234,5", "a b", "", "", "x", "&lt;", "a < b", "x y", "z", "\u200bk\u0085", "ab", ""]
    found = grid_rows(spark, [page(row(*cells) + FOOT)])
    assert found[0].rows == [want]


def test_pages_are_searched_once_for_nested_tables(spark):
    captures = spark.createDataFrame([(1, page(FOOT))], "capture_id long, html string")
    plan = G.extract_table(captures)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1


def test_hidden_text_is_cut_from_the_table_only(spark):
    captures = spark.createDataFrame([(1, page(FOOT))], "capture_id long, html string")
    plan = G.extract_table(captures)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract(html" in plan and "regexp_replace(html" not in plan


def test_hidden_text_and_late_headers_in_tables(spark):
    # Made-up pages: cells and end tags in hidden text, tags in capitals, and a header after the cells.
    pages = [
        page(row("A1<!---->", "a<!-- <!----><script>'</table>'</script>", "ON", "1", "1<!-- </td><td>2 -->") + FOOT),
        page(row("A1", "a", "ON", "1", "1") + FOOT + "<tr><TH>Late</TH></tr>"),
        page(row("A1", "a", "ON", "1", "1") + "<TABLE ></TABLE>" + FOOT),
        page(FOOT).replace("</table>", "<!-- </table> -->"),
    ]
    captures = spark.createDataFrame([*enumerate(pages)], "capture_id int, html string")
    found = G.extract_table(captures).orderBy("capture_id").collect()
    assert found[0].rows[0] == ["A1", "a", "ON", "1", "1"] and len(found[0].rows) == 3
    assert found[1].headers[-1] == "Late" and len(found[1].headers) == 6
    assert [(f.has_table, f.has_nested) for f in found] == [(True, False), (True, False), (True, True), (False, False)]


def test_tables_are_searched_once_for_rows(spark):
    captures = spark.createDataFrame([(1, page(FOOT))], "capture_id long, html string")
    plan = G.extract_table(captures)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("<tr(?=") == 1


def test_rows_with_and_without_tags_are_trimmed_alike(spark):
    # Made-up rows: the first holds neither a tag nor an entity.
    found = grid_rows(spark, [page(row("\n A1 ", " b  c ", "ON", "", "1") + row(" A2", "<b> d </b>", "PN", "&nbsp;", "2 ") + FOOT)])
    assert found[0].rows == [["A1", "b  c", "ON", "", "1"], ["A2", "d", "PN", "", "2"]]
