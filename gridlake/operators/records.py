"""Typed records: cells bound to their headers by position.

A cell binds to the header at its position; extra cells are ignored and a repeated
header takes the cell of its last position.  Headers that a source lists as text
keep the cell text; every other header is a number read by the Brazilian rule.

The snapshot table has one fixed set of named columns, each filled from one page
header.  A header missing from a page gives null in that page's rows; other
headers are not carried.  Positions are resolved once per grid, before the rows are
exploded, so the per-row work is a few array lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.numbers import parse_number

# Output column, page header it is read from, and its type.
RECORD_COLUMNS = (
    ("code", "Código", "string"),
    ("name", "Ação", "string"),
    ("share_type", "Tipo", "string"),
    ("sector", "Setor", "string"),
    ("theoretical_qty", "Qtde. Teórica", "double"),
    ("weight_pct", "Part. (%)", "double"),
    ("weight_cum_pct", "Part. (%) Acum.", "double"),
)
RECORD_NAMES = tuple(name for name, _, _ in RECORD_COLUMNS)

SNAPSHOT_KEYS = ("source", "snapshot_date", "capture_id", "captured_at", "row_pos")
SNAPSHOT_COLUMNS = SNAPSHOT_KEYS + RECORD_NAMES


def last_position(headers: Column, header: str) -> Column:
    """0-based position of the last ``header`` in ``headers``, null when absent."""
    from_end = F.array_position(F.reverse(headers), F.lit(header))
    return F.when(from_end > 0, (F.size(headers) - from_end).cast("int"))


def typed_cell(cells: Column, pos: Column, is_text: Column, kind: str) -> Column:
    """One cell typed by its header: text kept for text headers, else a number."""
    raw = F.get(cells, pos)
    if kind == "string":
        value = F.when(is_text, raw).otherwise(parse_number(raw).cast("string"))
    else:
        value = F.when(~is_text, parse_number(raw))
    return F.when(pos.isNotNull(), value)


def typed_rows(grid_df: DataFrame, keys: tuple[str, ...] = ("source", "snapshot_date",
                                                             "capture_id", "captured_at")) -> DataFrame:
    """One typed row per kept data row of each grid, ``row_pos`` 0-based.

    ``grid_df`` needs ``headers``, ``rows`` and ``string_headers`` besides ``keys``.
    """
    resolved = grid_df.select(
        *keys, "rows",
        *[last_position(F.col("headers"), header).alias(f"_pos_{name}")
          for name, header, _ in RECORD_COLUMNS],
        *[F.array_contains("string_headers", header).alias(f"_text_{name}")
          for name, header, _ in RECORD_COLUMNS],
    )
    exploded = resolved.select(
        *keys, *[c for c in resolved.columns if c.startswith("_")],
        F.posexplode("rows").alias("row_pos", "cells"),
    )
    return exploded.select(
        *keys, "row_pos",
        *[typed_cell(F.col("cells"), F.col(f"_pos_{name}"), F.col(f"_text_{name}"), kind).alias(name)
          for name, _, kind in RECORD_COLUMNS],
    )


def page_columns(headers: Column, string_headers: Column) -> Column:
    """Every distinct header with its first position, the position it reads, and whether it is text."""
    return F.transform(F.array_distinct(headers), lambda h: F.struct(
        h.alias("header"), (F.array_position(headers, h) - 1).cast("int").alias("col_pos"),
        (F.size(headers) - F.array_position(F.reverse(headers), h)).cast("int").alias("at"),
        F.coalesce(F.array_contains(string_headers, h), F.lit(False)).alias("is_text")))


def all_cells(grid_df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per data row and distinct header of each grid, whatever the headers are.

    ``grid_df`` needs ``rows`` and ``columns`` (from :func:`page_columns`) besides ``keys``.
    """
    rows = grid_df.select(*keys, "columns", F.posexplode("rows").alias("row_pos", "cells"))
    cells = rows.select(*keys, "row_pos", "cells", F.explode("columns").alias("c"))
    raw = F.get("cells", F.col("c.at"))
    return cells.select(*keys, "row_pos", "c.header", "c.col_pos", F.when(F.col("c.is_text"), raw).alias("text_value"),
                        F.when(~F.col("c.is_text"), parse_number(raw)).alias("number_value"))


def page_rows(grid_df: DataFrame, columns: list, keys: tuple[str, ...]) -> DataFrame:
    """The data rows of grids that all have ``columns``: ``page`` has one typed field per header."""
    rows = grid_df.select(*keys, F.posexplode("rows").alias("row_pos", "cells"))
    cells = [(c, F.get("cells", F.lit(c.at))) for c in columns]
    return rows.select(*keys, "row_pos", F.struct(*[
        (raw if c.is_text else parse_number(raw)).alias(c.header) for c, raw in cells]).alias("page"))
