"""Stored JSON grid files: ``downloads/YYYY/MM/DD/<prefix>_YYYY-MM-DD.json``.

Each row of ``grid_files`` is one write of a path; a path is rewritten many times a
day and its last write is the file's content.  A body is one whole indented JSON
document ``{"headers": [...], "rows": [[...], ...]}`` of cell texts with the footer
already removed.

The directory carries the source's local date and the file name the UTC date; the
directory date is the day a file stands for.  Winners are chosen on the narrow key
columns first, and only winning bodies are parsed where a report needs no more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.functions import dates, json
from gridlake.operators import grids as G
from gridlake.operators.records import RECORD_NAMES, typed_rows
from gridlake.session import small_side

DAY = ("source", "snapshot_date")
GRID_FILE_KEYS = ("source", "snapshot_date", "file_id", "path", "written_at")

# Shape of a body; a document that does not fit lands in ``_corrupt``.
GRID_DOC = T.StructType([
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("_corrupt", T.StringType()),
])

# Rejection reasons of a write, in the order they are checked.
FILE_ERROR_CODES = ("null_body", "invalid_json", "no_headers", "ambiguous_headers",
                    "no_rows", "short_row")

# SQL of the path date check over the ``grid_files`` table, as a check.
GRID_PATH_DATES_SQL = r"""
SELECT path,
       CAST(strptime(regexp_extract(path, 'downloads/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS dir_date,
       CAST(strptime(regexp_extract(path, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1), '%Y-%m-%d') AS DATE) AS file_date,
       CAST(strptime(regexp_extract(path, 'downloads/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE)
         <> CAST(strptime(regexp_extract(path, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1), '%Y-%m-%d') AS DATE) AS mismatch,
       count(DISTINCT file_id) AS writes
FROM grid_files GROUP BY path
"""


def parsed(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``headers``, ``rows``, ``json_ok`` and ``has_arrays`` parsed from the JSON ``body``.

    ``json_ok`` is true for a non-null body that is one JSON object holding a
    ``headers`` array of strings and a ``rows`` array of arrays of strings;
    ``has_arrays`` asks only that both are arrays, whatever they hold.  The
    parsed fields leave through a one-row generator, so later filters on them do
    not repeat the parse.
    """
    doc = F.from_json(F.col(body), GRID_DOC,
                      {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    keep = [c for c in df.columns if c != body]
    strict = df.select("*", F.explode(F.array(json.document(F.col(body)))).alias("_json"))
    staged = strict.select(*keep, F.col(body).isNull().alias("null_body"), doc.alias("_doc"),
                           json.kind(F.col("_json"), "headers").alias("_headers"),
                           json.kind(F.col("_json"), "rows").alias("_rows"))
    d = F.col("_doc")
    ok = (~F.col("null_body") & d.isNotNull() & d["_corrupt"].isNull()
          & d["headers"].isNotNull() & d["rows"].isNotNull()
          & ~F.exists(d["headers"], lambda h: h.isNull())
          & ~F.exists(d["rows"], lambda r: r.isNull() | F.exists(r, lambda c: c.isNull())))
    texts = F.col("_headers").isin("ARRAY<STRING>", "ARRAY<VOID>") & F.col("_rows").isin(
        "ARRAY<ARRAY<STRING>>", "ARRAY<ARRAY<VOID>>", "ARRAY<VOID>")
    ok = F.coalesce(ok & texts, F.lit(False))
    arrays = F.col("_headers").startswith("ARRAY<") & F.col("_rows").startswith("ARRAY<")
    grid = F.struct(
        ok.alias("json_ok"), F.coalesce(arrays, F.lit(False)).alias("has_arrays"),
        F.when(ok, d["headers"]).alias("headers"),
        F.when(ok, d["rows"]).alias("rows"),
    )
    return staged.select(*keep, "null_body", F.inline(F.array(grid)))


def file_error(null_body: Column, json_ok: Column, headers: Column, rows: Column) -> Column:
    """First rejection reason of a parsed write, null for a good one."""
    lowered = F.transform(headers, lambda h: F.lower(h))
    ambiguous = F.size(F.array_distinct(headers)) != F.size(F.array_distinct(lowered))
    short = F.array_min(F.transform(rows, lambda r: F.size(r))) < F.size(headers)
    return (
        F.when(null_body, F.lit("null_body"))
        .when(~json_ok, F.lit("invalid_json"))
        .when(F.size(headers) == 0, F.lit("no_headers"))
        .when(ambiguous, F.lit("ambiguous_headers"))
        .when(F.size(rows) == 0, F.lit("no_rows"))
        .when(short, F.lit("short_row"))
    )


def grid_file_errors(files: DataFrame) -> DataFrame:
    """Every distinct write that cannot be typed, with the first reason that applies.

    Bodies are parsed where they are read; only failing writes, without their
    bodies, are shuffled to drop repeated ids.
    """
    p = parsed(files.select("file_id", "path", "written_at", "body"))
    err = file_error(F.col("null_body"), F.col("json_ok"), F.col("headers"), F.col("rows"))
    bad = p.select("file_id", "path", "written_at", err.alias("error")).filter(
        F.col("error").isNotNull())
    return bad.dropDuplicates(["file_id"])


def grid_path_dates(files: DataFrame) -> DataFrame:
    """Per distinct path: directory date, file-name date, whether they differ, writes."""
    agg = files.groupBy("path").agg(F.count_distinct("file_id").alias("writes"))
    dir_date = dates.path_date(F.col("path"), "downloads")
    file_date = dates.file_name_date(F.col("path"), "json")
    return agg.select("path", dir_date.alias("dir_date"), file_date.alias("file_date"),
                      (dir_date != file_date).alias("mismatch"), "writes")


def grid_file_versions(files: DataFrame) -> DataFrame:
    """Per path: writes, first and last write, the last write and whether it reads.

    The last body travels inside the max aggregate, whose partial aggregation keeps
    one body per path and map task, so only the winners' bodies are shuffled and
    parsed.
    """
    last = F.max(F.struct("written_at", "file_id", "body"))
    agg = files.groupBy("path").agg(
        F.count_distinct("file_id").alias("writes"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
        last.alias("_last"),
    )
    flat = agg.select("path", "writes", "first_written_at", "last_written_at",
                      F.col("_last.file_id").alias("last_file_id"),
                      F.col("_last.body").alias("body"))
    return parsed(flat).select("path", "writes", "first_written_at", "last_written_at",
                               "last_file_id", F.col("has_arrays").alias("last_valid"))


def dated_files(files: DataFrame, page_sources: DataFrame) -> DataFrame:
    """Writes with their source (by file-name prefix) and day (by directory).

    Files whose prefix matches no source are dropped.  Adds the source's text
    headers and row cap.
    """
    settings = small_side(page_sources.select(
        F.col("file_prefix").alias("_prefix"), "source", "string_headers", "row_cap"))
    keyed = files.withColumn("_prefix", dates.file_prefix(F.col("path"), "json"))
    named = keyed.join(settings, "_prefix", "inner").drop("_prefix")
    return named.withColumn("snapshot_date", dates.path_date(F.col("path"), "downloads"))


def day_winner_files(files: DataFrame, page_sources: DataFrame) -> DataFrame:
    """Per (source, snapshot_date) the last write, across all its paths, with its body.

    A grouped max over a struct that holds the body: partial aggregation keeps one
    body per day and map task before the shuffle.
    """
    dated = dated_files(files, page_sources)
    last = F.max(F.struct("written_at", "file_id", "path", "body", "string_headers", "row_cap"))
    agg = dated.groupBy(*DAY).agg(last.alias("_w"))
    return agg.select(*DAY, *[F.col(f"_w.{c}").alias(c) for c in
                              ("file_id", "path", "written_at", "body", "string_headers",
                               "row_cap")])


def checked_winners(files: DataFrame, page_sources: DataFrame) -> DataFrame:
    """Winning writes parsed and checked: ``error`` is null for a typable winner.

    The source's row cap applies before the checks; no footer is removed (the
    files hold data rows only).
    """
    p = parsed(day_winner_files(files, page_sources))
    capped = p.withColumn("rows", G.cap_rows(F.col("rows"), F.col("row_cap")))
    return capped.withColumn(
        "error", file_error(F.col("null_body"), F.col("json_ok"), F.col("headers"), F.col("rows")))


def import_grid_files(files: DataFrame, page_sources: DataFrame) -> DataFrame:
    """Typed daily rows from the last write of each source-day (good winners only)."""
    good = checked_winners(files, page_sources).filter(F.col("error").isNull())
    return typed_rows(good, keys=GRID_FILE_KEYS).select(*GRID_FILE_KEYS, "row_pos", *RECORD_NAMES)
