"""What a page's table says about itself: renamed columns and summary rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.numbers import parse_number
from gridlake.operators import grids as G
from gridlake.operators.records import RECORD_COLUMNS, page_columns
from gridlake.session import cut_lineage

KNOWN_HEADERS = tuple(header for _, header, _ in RECORD_COLUMNS)
# A total may differ from the sum by this share of it.
ROUNDING = 1e-9


def column_values(good_grids: DataFrame) -> DataFrame:
    """The distinct texts that ever stood under each header of a source, empty ones left out.

    Repeated texts go within each page first, so little is shuffled.
    """
    columns = good_grids.select("source", "rows", F.explode(page_columns(F.col("headers"), F.col("string_headers"))).alias("c"))
    texts = F.array_distinct(F.transform("rows", lambda cells: F.get(cells, F.col("c.at"))))
    return columns.select("source", "c.header", F.explode(texts).alias("value")).filter("value != ''").distinct()


def header_matches(good_grids: DataFrame) -> DataFrame:
    """For each header that the library doesn't read, the known one whose values it shares.

    A known header that ever stands on a page together with the other can't be meant.  Of the
    rest, the one with the most common values is named.
    """
    values = cut_lineage(column_values(good_grids))
    pages = cut_lineage(good_grids.select("source", "headers").distinct())
    known = F.col("header").isin(*KNOWN_HEADERS)
    others = pages.select("source", F.explode("headers").alias("header")).filter(~known).distinct()
    together = pages.select("source", "headers", F.explode("headers").alias("header")).filter(~known).select(
        "source", "header", F.explode("headers").alias("known_header")).distinct()

    candidates = values.filter(known).withColumnRenamed("header", "known_header")
    shared = values.filter(~known).join(candidates, ["source", "value"]).groupBy("source", "header", "known_header").agg(
        F.count(F.lit(1)).alias("n_shared")).join(together, ["source", "header", "known_header"], "left_anti")
    best = shared.groupBy("source", "header").agg(F.min(F.struct(-F.col("n_shared"), "known_header")).alias("best")).select(
        "source", "header", "best.known_header", (-F.col("best.col1")).alias("n_shared"))
    counts = values.groupBy("source", "header").agg(F.count(F.lit(1)).alias("n_values"))
    rows = others.join(counts, ["source", "header"], "left").join(best, ["source", "header"], "left").na.fill(0)
    return rows.select("source", "header", "known_header", "n_values", "n_shared",
                       F.when(F.col("n_values") > 0, F.col("n_shared") / F.col("n_values")).alias("overlap"))


def last_total(rows: Column) -> Column:
    """Position of the last row that holds the sum of a column over all rows above it, else null.

    The sums of all columns are kept while going down the rows, so each cell is read once.
    """
    numbers = F.transform(rows, lambda cells: F.transform(cells, lambda x: parse_number(x)))

    def equal(total: Column, cell: Column) -> Column:
        return F.abs(total - cell) <= ROUNDING * cell

    def step(seen: Column, cells: Column) -> Column:
        is_total = F.exists(cells, lambda x: (x > 0) & (x < float("inf")) & F.exists(seen.sums, lambda s: equal(s, x)))
        return F.struct(
            F.zip_with(seen.sums, cells, lambda s, x: F.coalesce(s, F.lit(0.0)) + F.coalesce(x, F.lit(0.0))).alias("sums"),
            (seen.at + 1).alias("at"),
            F.when((seen.at >= 2) & is_total, seen.at).otherwise(seen.found).alias("found"))

    start = F.struct(F.array().cast("array<double>").alias("sums"), F.lit(0).alias("at"),
                     F.lit(None).cast("int").alias("found"))
    return F.aggregate(numbers, start, step, lambda seen: seen.found)


def footer_detection(captures: DataFrame, page_sources: DataFrame) -> DataFrame:
    """Where each page's summary rows begin, told by their sums, beside the source's setting."""
    grids = G.extract_table(G.with_source_settings(captures, page_sources)).filter(F.col("has_table") & ~F.col("has_nested"))
    found = G.distinct_captures(grids.select("capture_id", "source", "footer_rows", F.size("rows").alias("n_rows"),
                                             F.explode(F.array(last_total(F.col("rows")))).alias("total_pos")))
    footer = F.col("n_rows") - F.col("total_pos")
    return found.select("capture_id", "source", "total_pos", footer.alias("footer_found"), "footer_rows",
                        (footer == F.col("footer_rows")).alias("agrees"))
