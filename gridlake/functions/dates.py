"""Dates, dated object keys and partition paths of captures.

A capture belongs to the calendar day of its capture instant in its source's time
zone.  That is the capture date, not a trading date: weekends are days too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_date(ts: Column, tz: Column) -> Column:
    """Calendar date of an instant in the time zone ``tz``.

    Independent of the session time zone: the instant is first written as the
    session's wall clock, then moved to ``tz``.
    """
    wall = F.convert_timezone(F.current_timezone(), tz, ts.cast("timestamp_ntz"))
    return wall.cast("date")


def dated_key(snapshot_date: Column, prefix: Column, ext: str = "parquet",
              root: str = "raw") -> Column:
    """Original object key ``raw/YYYY/MM/DD/<prefix>_YYYY-MM-DD.<ext>``."""
    return F.concat(
        F.lit(f"{root}/"), F.date_format(snapshot_date, "yyyy/MM/dd"), F.lit("/"),
        prefix, F.lit("_"), F.date_format(snapshot_date, "yyyy-MM-dd"), F.lit(f".{ext}"),
    )


def partition_path(source: Column, snapshot_date: Column) -> Column:
    """Relative folder of a day in the snapshot table: ``source=X/snapshot_date=D``."""
    return F.concat(F.lit("source="), source, F.lit("/snapshot_date="),
                    F.date_format(snapshot_date, "yyyy-MM-dd"))


def path_date(path: Column, folder: str) -> Column:
    """Date of the ``<folder>/YYYY/MM/DD/`` part of a path, null when absent."""
    parts = F.regexp_extract(path, rf"(?:^|/){folder}/([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/", 0)
    digits = F.regexp_extract(parts, r"([0-9]{4})/([0-9]{2})/([0-9]{2})", 0)
    return F.when(digits != "", F.try_to_date(digits, "yyyy/MM/dd"))


def file_name_date(path: Column, ext: str) -> Column:
    """Date in a file name ending ``_YYYY-MM-DD.<ext>``, null when absent."""
    digits = F.regexp_extract(path, rf"_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\.{ext}$", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyy-MM-dd"))


def file_prefix(path: Column, ext: str) -> Column:
    """File name without its final ``_YYYY-MM-DD.<ext>``, null when it has no such end."""
    name = F.regexp_extract(path, rf"([^/]*)_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\.{ext}$", 1)
    return F.when(name != "", name)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6
