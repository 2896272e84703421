"""From captured pages to text grids, and the checks that reject a page.

A grid is the text of a page's first table: the texts of all its ``<th>`` cells as
headers, and for every ``<tr>`` after the first, the texts of its ``<td>`` cells.
The last rows are summary rows and are dropped by position, a per-source cap may
shorten the table, and a page that cannot yield a whole table is rejected with the
first reason that applies.

Everything here is a narrow, per-row projection of built-in expressions: it runs
where the pages are read and never shuffles.  The page text is dropped as soon as
the grid is built, so later shuffles move grids, not pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions import dates, html
from gridlake.session import small_side, spread

# Rejection reasons, in the order they are checked; the first that applies wins.
ERROR_CODES = ("no_table", "nested_table", "no_headers", "ambiguous_headers",
               "no_rows", "short_row")

# Settings used for a source that has no row in the source table: those of the
# original single-page crawler.
DEFAULT_FOOTER_ROWS = 2
DEFAULT_STRING_HEADERS = ("Código", "Ação", "Tipo")
DEFAULT_TZ = "UTC"
DEFAULT_FILE_PREFIX = "snapshot"

SOURCE_SETTINGS = ("tz", "footer_rows", "row_cap", "string_headers", "file_prefix")


def with_source_settings(df: DataFrame, page_sources: DataFrame) -> DataFrame:
    """Attach each row's source settings (time zone, footer size, cap, text headers).

    The source table is a dimension of one row per index page, so it is broadcast
    after a size check; a source without settings gets the defaults.
    """
    settings = small_side(page_sources.select("source", *SOURCE_SETTINGS))
    joined = df.join(settings, "source", "left")
    return joined.select(
        *[c for c in df.columns],
        F.coalesce("tz", F.lit(DEFAULT_TZ)).alias("tz"),
        F.coalesce("footer_rows", F.lit(DEFAULT_FOOTER_ROWS)).alias("footer_rows"),
        F.col("row_cap"),
        F.coalesce("string_headers",
                   F.array(*[F.lit(h) for h in DEFAULT_STRING_HEADERS])).alias("string_headers"),
        F.coalesce("file_prefix", F.lit(DEFAULT_FILE_PREFIX)).alias("file_prefix"),
    )


def drop_footer(rows: Column, footer_rows: Column) -> Column:
    """Rows without the last ``footer_rows`` of them; empty when there are no more."""
    return F.slice(rows, 1, F.greatest(F.size(rows) - footer_rows, F.lit(0)))


def cap_rows(rows: Column, row_cap: Column) -> Column:
    """The first ``row_cap`` rows, or all of them when the cap is null."""
    return F.when(row_cap.isNull(), rows).otherwise(
        F.slice(rows, 1, F.greatest(row_cap, F.lit(0))))


def rejection(has_table: Column, has_nested: Column, headers: Column, rows: Column) -> Column:
    """First rejection reason of a grid, null for a good one."""
    lowered = F.transform(headers, lambda h: F.lower(h))
    ambiguous = F.size(F.array_distinct(headers)) != F.size(F.array_distinct(lowered))
    short = F.exists(rows, lambda r: F.size(r) < F.size(headers))
    return (
        F.when(~has_table, F.lit("no_table"))
        .when(has_nested, F.lit("nested_table"))
        .when(F.size(headers) == 0, F.lit("no_headers"))
        .when(ambiguous, F.lit("ambiguous_headers"))
        .when(F.size(rows) == 0, F.lit("no_rows"))
        .when(short, F.lit("short_row"))
    )


def extract_table(df: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the page column by the grid of its first table.

    Adds ``has_table``, ``has_nested``, ``headers``, ``rows`` (every row after the
    first) and ``rows_seen``.  Headers and rows are null without a table or with a
    nested one.  The page is searched once; later steps read only the table text.

    The grid leaves the page through a one-row generator.  Catalyst does not push a
    filter on a generator's output below the generator, so a later filter such as
    ``error IS NULL`` is evaluated on the finished grid instead of being rewritten
    into the page parse (which would repeat the parse once per reference).
    """
    keep = [c for c in df.columns if c != html_col]
    found = spread(df).select(*keep, html.first_table(F.col(html_col)).alias("_found"))
    found = found.withColumn("_bare", html.strip_empty_comments(F.col("_found")))
    tabled = found.select(*keep, html.strip_hidden(F.col("_found"), F.col("_bare")).alias("_table"))
    table = F.col("_table")
    has_table = F.coalesce(table.isNotNull() & (table != ""), F.lit(False))
    # A column of its own, as the generator would search the table at every mention.
    tabled = tabled.withColumn("_nested", F.coalesce(has_table & html.has_nested_table(table), F.lit(False)))
    has_nested = F.col("_nested")
    readable = has_table & ~has_nested
    grid = F.struct(
        has_table.alias("has_table"),
        has_nested.alias("has_nested"),
        F.when(readable, html.header_texts(table)).alias("headers"),
        F.when(readable, html.row_cells(html.table_rows(table))).alias("rows"),
    )
    gridded = tabled.select(*keep, F.inline(F.array(grid)))
    return gridded.withColumn("rows_seen", F.when(F.col("rows").isNotNull(), F.size("rows")))


def grids(captures: DataFrame, page_sources: DataFrame, keep_uncapped: bool = False) -> DataFrame:
    """Every capture row as a checked grid, with its source settings and local date.

    Columns: the capture's own columns except ``html``; the source settings;
    ``snapshot_date``; ``has_table``, ``has_nested``, ``headers``, ``rows_seen``;
    ``rows_kept`` (after footer removal, before the cap); ``rows`` (after footer
    removal and cap); ``rows_capped`` (size of ``rows``); ``error``.  With
    ``keep_uncapped`` the rows before the cap are kept as ``body_rows``.

    Replayed captures are not removed here; callers deduplicate on ``capture_id``
    where they count or store captures.
    """
    withs = with_source_settings(captures, page_sources)
    base = extract_table(withs)
    body = drop_footer(F.col("rows"), F.col("footer_rows"))
    staged = base.select(
        *[c for c in base.columns if c != "rows"],
        dates.local_date(F.col("captured_at"), F.col("tz")).alias("snapshot_date"),
        body.alias("body_rows"),
    )
    capped = cap_rows(F.col("body_rows"), F.col("row_cap"))
    out = staged.select(
        *[c for c in staged.columns if c != "body_rows"],
        F.size("body_rows").alias("_kept"),
        *(["body_rows"] if keep_uncapped else []),
        capped.alias("rows"),
    )
    out = out.withColumn("rows_kept", F.when(F.col("rows").isNotNull(), F.col("_kept"))).drop("_kept")
    out = out.withColumn("rows_capped", F.when(F.col("rows").isNotNull(), F.size("rows")))
    return out.withColumn(
        "error",
        rejection(F.col("has_table"), F.col("has_nested"), F.col("headers"), F.col("rows")),
    )


def good(grid_df: DataFrame) -> DataFrame:
    """Grids that pass every check."""
    return grid_df.filter(F.col("error").isNull())


def distinct_captures(df: DataFrame) -> DataFrame:
    """One row per ``capture_id``; replayed rows are exact copies, so any one stands.

    Rows first move to the task of their id.  Few are copies, so looking for some before the
    move would only sort all rows twice.
    """
    return df.repartition("capture_id").dropDuplicates(["capture_id"])
